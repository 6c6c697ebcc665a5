"""Corpus operators from end to end: exact round trips, held-out accuracy and odd tables."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from larder.llm.decontamination import contamination, decontaminate
from larder.llm.ngram_join import similar_documents
from larder.llm.packing import END, pack_documents
from larder.llm.personal_data import find_personal_data
from larder.llm.quality_model import judge_quality
from larder.llm.secrets import find_secrets, redact_secrets
from larder.llm.suffix_dedup import remove_repeats
from larder.llm.web_archives import convert_arc, read_warc, record_key
from larder.session import fresh_dir


@pytest.fixture(scope="module")
def letters(tmp_path_factory):
    """A byte-level vocabulary of single letters, without any merges."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocab = {t: i for i, t in enumerate(alphabet + [a + "</w>" for a in alphabet])}
    tokenizer = Tokenizer(models.BPE(vocab, [], end_of_word_suffix="</w>"))
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
    words = pre_tokenizers.Split(Regex(r"'s|'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), "removed", invert=True)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([words, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    path = str(tmp_path_factory.mktemp("vocabulary") / "letters.json")
    tokenizer.save(path)
    return path


def test_packed_pieces_make_up_every_document(spark, letters, monkeypatch):
    monkeypatch.setattr("larder.llm.packing.REMEMBERED_WORDS", 3)
    texts = ["Ünïcode ©2 don't stop. It's", None, "", "a\x1cb  c", "é É ÿ ß", "One two. Three! " * 900, "x" * 5000, "same", "word, " * 7]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = pack_documents(docs, letters).collect()
    tokenizer = Tokenizer.from_file(letters)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [END], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_quality_is_learnt_and_holds_on_unseen_documents(spark):
    # made-up documents: sentences of common words, and strings of symbols and digits
    rng = np.random.default_rng(5)
    words = ["the", "market", "river", "opened", "slowly", "after", "rain", "people", "walked", "home"]
    good = [" ".join(rng.choice(words, 12)).capitalize() + ". " + " ".join(rng.choice(words, 9)) + "." for _ in range(150)]
    bad = ["".join(rng.choice(list("#$%&0123 =|"), 90)) + "x" for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (3, None)], "doc_id long, quality int")
    found = judge_quality(docs, labels).collect()
    truth = {i: q for i, _, q in rows}
    unseen = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(unseen) > 50 and np.mean([r.predicted == truth[r.doc_id] for r in unseen]) >= 0.95
    assert len(found) == 303 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in judge_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_archives_keep_every_payload(spark):
    # made-up pages; the second and third share a payload long enough to be stored once
    payloads = {1: b"short", 2: b"long " * 30, 3: b"long " * 30, 4: b"short", 5: b"", 6: "é\r\n\r\nhttp://x 1 2".encode()}
    about = b"1 0 pages\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://pages.arc 0.0.0.0 20050101000000 text/plain %d\n%s\n" % (len(about), about)
    for key, payload in payloads.items():
        block = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n%s" % (key, payload)
        data += b"http://example.org/%d 0.0.0.0 20050101000000 text/html %d\n%s\n" % (key, len(block), block)
    source, target = fresh_dir(spark, "arc").removeprefix("file:"), fresh_dir(spark, "warc")
    os.makedirs(source)
    with open(f"{source}/pages.arc", "wb") as f:
        f.write(data)
    convert_arc(spark, source, target, key_header="X-Key")
    found = read_warc(spark, target).select(
        record_key(F.col("record_id")).alias("key"), "payload_bytes", "payload_digest", "record_type", record_key(F.col("refers_to_id")).alias("first")
    )
    expected = {(k, len(p), hashlib.sha256(p).hexdigest(), "revisit" if k == 3 else "response", 2 if k == 3 else None) for k, p in payloads.items()}
    assert {(int(r.key), r.payload_bytes, r.payload_digest, r.record_type, r.first and int(r.first)) for r in found.collect()} == expected


EXTRA = ["component", "node", "set_key", "text_key", "hit_id", "row", "owner", "found", "words", "_id", "spaced"]
OPERATORS = {
    "similar": lambda docs, bench, letters: similar_documents(docs),
    "repeats": lambda docs, bench, letters: remove_repeats(docs),
    "contamination": lambda docs, bench, letters: contamination(docs, bench),
    "secrets": lambda docs, bench, letters: find_secrets(docs),
    "personal": lambda docs, bench, letters: find_personal_data(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables_give_one_row_each(spark, letters, name):
    rows = [(1, None, None), (1, None, None), (None, "one two three", "s"), (2, "", "s"), (2, "other text", None), (3, "word " * 50_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit("x").alias(c) for c in EXTRA])
    bench = spark.createDataFrame([(1, "one two three"), (None, None)], "item_id long, text string").withColumn("window", F.lit(0))
    out = OPERATORS[name](docs, bench, letters)
    assert sorted(str(r.doc_id) for r in out.collect()) == ["1", "1", "2", "2", "3", "None"]
    assert OPERATORS[name](docs.limit(0), bench, letters).count() == 0


def test_filters_keep_the_columns_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "one two three", "s"), (3, "clean text", None)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit("x").alias(c) for c in EXTRA if c != "_id"])
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontaminate(docs, bench).columns == docs.columns
    assert {r.doc_id for r in decontaminate(docs, bench).collect()} == {1, 3}
    assert redact_secrets(docs).collect() == docs.collect()
