"""Moved middles against plain string work, on texts made up for the tests."""

import hashlib
import re

import pytest

from larder.llm.fill_in_middle import as_texts, draws, move_middles, restore, store_frames, with_digests


def expected(doc_id, text, seed=7, fim=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    h1, h2, h3, h4 = draws(seed, doc_id)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= fim:
        return (n, "plain", None, None, text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < spm:
        return (n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
    return (n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


@pytest.fixture(scope="module")
def texts():
    base = ["", None, "\n", "one line", "one line\n", "\n\n\n", "holds <S> itself\nand more", "é\nüü\n€ 😀\n\nend", "a\r\nb\r\nc", "x" * 500 + "\n" + "y" * 300]
    long = "".join(f"Línea {i} " + "ß" * (i % 50) + "\n" * (i % 3) for i in range(3000))
    return dict(enumerate(base * 12 + [long] * 5)) | {None: "no id\nat all\n"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, n string, frames int")


@pytest.mark.parametrize(("size", "fim", "spm"), [(64, 100, 50), (1 << 16, 60, 20)])
def test_moved_texts_match_string_work(docs, texts, size, fim, spm):
    moved = move_middles(store_frames(docs, size), fim_percent=fim, spm_percent=spm)
    want = {i: expected(i, t, fim=fim, spm=spm) for i, t in texts.items()}
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in as_texts(moved).collect()} == want
    assert {form for _, form, *_ in want.values()} == {"plain", "psm", "spm"}
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in with_digests(moved).collect()}
    assert digests == {i: tuple(hashlib.sha256(t.encode()).hexdigest() for t in (want[i][-1], text or "")) for i, text in texts.items()}


def test_restore_undoes_each_form():
    assert restore(b"<P>a<S>c<M>b", "psm") == restore(b"<S>c<P>a<M>b", "spm") == restore(b"abc", "plain") == b"abc"


def test_no_rows(docs):
    assert with_digests(move_middles(store_frames(docs.limit(0)))).count() == 0
