"""Content-defined chunks against a byte-by-byte version, and their likeness after edits."""

import numpy as np
import pytest

from larder.llm.chunk_fingerprints import BITS_AFTER, BITS_BEFORE, GEAR, LEAST, LENGTH_BITS, MOST, WANTED, Fingerprinter, decode, encode, fingerprint_texts, likeness


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghé"), rng.integers(2, 7))) for _ in range(n))


def chunks(text):
    """The chunks of a text, cut while its bytes are read one by one."""
    h = 0
    for _ in range(32):
        h = (2 * h + int(GEAR[0])) % 2**32
    out, start = [], 0
    for i, byte in enumerate(text):
        h = (2 * h + int(GEAR[byte])) % 2**32
        size = i + 1 - start
        bits = BITS_BEFORE if size < WANTED else BITS_AFTER
        if size == MOST or (size >= LEAST and h >> (32 - bits) == 0):
            out.append(text[start : i + 1])
            start = i + 1
    return out + ([text[start:]] if start < len(text) else [])


@pytest.fixture(scope="module")
def texts():
    made = [prose(i, n) for i, n in enumerate((1, 3, 8, 40, 300, 5000))]
    return [t.encode() for t in [*made, "", "-" * 5000, "ab" * 700, made[4] + made[3]]]


def test_chunks_match_a_bytewise_cut(texts):
    for text, found in zip(texts, Fingerprinter().sets(texts)):
        expected = set(chunks(text))
        assert len(found) == len(expected)
        assert sorted((found & LENGTH_BITS).tolist()) == sorted(map(len, expected))
        assert (decode(encode(found)) == found).all()


def test_likeness_survives_shifts():
    text = prose(9, 2000)
    edits = [text, "new start " + text, text[:3000] + " wedged in " + text[3000:], text[: len(text) // 2], text[500:4000], prose(10, 2000), "", ""]
    base, *others = Fingerprinter().sets([t.encode() for t in [text, *edits]])
    found = [likeness(base, other) for other in others]
    assert found[0] == 1 and min(found[1:5]) > 0.95 and found[5:] == [0, 0, 0]
    assert likeness(others[-1], others[-2]) == 1


def test_fingerprints_in_a_table(spark):
    text = prose(3, 200)
    rows = [(1, text, text, 5), (1, None, "", 6), (None, text + " more", text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `other text` string, c0 int")
    found = fingerprint_texts(docs, {"text": "a", "other text": "b"}, {"near": ("text", "other text")})
    assert found.columns == ["doc_id", "c0", "a", "b", "near"]
    by = {r.c0: r for r in found.collect()}
    assert by[5].a == by[5].b == by[7].b != by[7].a and by[6].a == by[6].b == ""
    assert by[5].near == by[6].near == 1 and 0.9 < by[7].near <= 1
    assert fingerprint_texts(docs.limit(0), {"text": "a"}).count() == 0
