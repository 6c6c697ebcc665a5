"""The corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import io
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each
from larder.llm.decontamination import contamination, decontaminate
from larder.llm.ngram_join import similar_documents
from larder.llm.personal_data import find_in_text, luhn, mod_97
from larder.llm.packing import choose_cuts
from larder.llm.secrets import find_secrets, redact_secrets
from larder.llm.suffix_dedup import LENGTH, remove_repeats
from larder.llm.topk_search import integer_weights, top_k
from larder.llm.url_filter import declared_links, filter_urls
from larder.llm.web_archives import parse_arc

SCHEMA = "doc_id long, text string, source string, item_id string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, other = prose(1, 120), prose(2, 90)
    words = base.split()
    near = " ".join(["changed", *words[1:]])
    texts = [base, base, near, " ".join(words[:60]), other, other + " " + prose(3, 200), "one two", "One  two", "", None, " \n", "é" * 150 + other]
    return [(i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == {i: (len(s), low[i]) for i, s in sets.items()}
    assert similar_documents(docs.limit(0)).count() == 0


def test_links_count_once_however_a_cluster_is_dealt(spark, monkeypatch):
    words = prose(4, 200).split()
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for tile in (2_000_000, 200):  # one part, and several of which some stay empty
        monkeypatch.setattr("larder.llm.ngram_join.TILE_SHINGLES", tile)
        assert {(r.component_id, r.n_links) for r in similar_documents(docs).collect()} == {(0, 5)}


def test_one_of_each_class_stays_under_repeated_ids(spark):
    base, own = prose(5, 120), prose(6, 80)
    near = base + " more"
    data = [(1, base), (1, base), (2, near), (2, own), (3, base), (4, None), (4, None), (None, base)]
    kept = keep_one_of_each(spark, spark.createDataFrame(data, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, base), (2, own), (4, None), (None, base)])


def test_repeated_passages_match_all_positions(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[k : k + LENGTH] for t in texts.values() for k in range(len(t) - LENGTH + 1))
    expected = {}
    for i, t in texts.items():
        gone = {b for k in range(len(t) - LENGTH + 1) if seen[t[k : k + LENGTH]] > 1 for b in range(k, k + LENGTH)}
        expected[i] = (len(gone), hashlib.sha256(bytes(c for b, c in enumerate(t) if b not in gone)).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()} == expected


def test_contamination_counts_hit_words(spark, docs, rows):
    item = " ".join(rows[4][1].split()[10:30])
    bench = spark.createDataFrame([(1, item.upper()), (2, "one two"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, bench).collect()}
    assert (found[4].n_hit, found[4].n_items, found[4].contaminated) == (20, 1, True)
    assert (found[5].n_hit, found[5].n_words) == (20, 290)
    assert found[7].n_hit == 2 and found[0].n_hit == 0 and found[9].n_words == 0
    assert {r.doc_id for r in decontaminate(docs, bench).collect()} == {0, 1, 2, 3, 8, 9, 10}
    assert decontaminate(docs, bench, "spans").where("doc_id = 7").first().text == ""
    assert contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_by_owner(spark):
    # credentials made up for the test
    live, shared = "Zx9kQ2mW7pLr4TnB8vYc", "token = abcdefghijklmnop"
    data = [(1, f"é {live} end", "a", "x"), (2, shared, "a", "x"), (3, shared, "b", "x"), (4, None, None, None)]
    guides = [(100 + i, f"{shared} in guide {i}", f"s{i % 15}", "x") for i in range(30)]
    docs = spark.createDataFrame(data + guides, SCHEMA)
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert found[1].spans == "opaque:2:22" and found[1].n_live == 1
    assert (found[2].n_assign, found[2].spans, found[2].n_copied) == (1, "assign:0:24", 1)
    assert found[4].spans == ""
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == {1: "é [SECRET] end", 2: shared, 3: shared, 4: None} | {g[0]: g[1] for g in guides}


def test_secrets_stay_live_until_widely_copied(spark):
    # credentials made up for the test
    leaked, opaque, mirrored = "password = abcdefghijklmnop", "Qx9kQ2mW7pLr4TnB8vYc", "secret = ponmlkjihgfedcba"
    data = [(1, f"one {leaked}", "a", "x"), (2, f"two {leaked}", "b", "x"), (3, f"one {opaque}", "a", "x"), (4, f"two {opaque}", "b", "x")]
    copies = [(100 + i, mirrored, f"s{i}", "x") for i in range(30)]
    docs = spark.createDataFrame(data + copies, SCHEMA)
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert {(r.n_live, r.n_copied) for r in found.values()} == {(1, 0)}
    assert found[4].spans == "opaque:4:24" and found[2].repositories == 2 and found[100].repositories == 1
    assert {r.text for r in redact_secrets(docs).collect()} == {"one [SECRET]", "two [SECRET]", "[SECRET]"}


def test_personal_data_checks():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432")
    # contact data made up for the test
    found = find_in_text("mail a@b.com@c.org, host 1.2.3.4, 300.1.1.1, iban GB82 WEST 1234 5698 7654 32")
    assert [(f.kind, f.start, f.end) for f in found] == [(0, 5, 12), (1, 25, 32), (4, 50, 77)]


def test_account_numbers_end_at_their_length():
    # account numbers from public examples, in text made up for the test
    spanish, german = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"
    for text, expected in ((f"{spanish} EUR", [spanish]), (f"{spanish} {german} 12", [spanish, german]), (f"AB12 CDEF {german}", [german]), (f"{spanish}7", [])):
        assert [text[f.start : f.end] for f in find_in_text(text) if f.kind == 4] == expected


def test_top_k_breaks_ties_by_id(spark):
    data = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 5.0]), (3, [0.5, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0])]
    vectors = integer_weights(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    found = sorted(map(tuple, top_k(vectors.where("vec_id = 0"), vectors, 2).collect()))
    assert found == [(0, 1, 1, 65536), (0, 2, 2, 65536)]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link = '<link rel="canonical" href="http://bad.org/x">'
    pages = [(1, "http://bad.org/x", ""), (2, "http://mirror.org/y", link), (3, "http://free.org/z", ""), (4, None, None), (5, "http://m.mirror.org/y/", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [("bad.org", "/", "block")]
    schema = "host string, path string, action string"

    def verdicts(more):
        return {r.page_id: r.verdict for r in filter_urls(pages, spark.createDataFrame(rules + more, schema), declared_links(pages)).collect()}

    assert verdicts([]) == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block"}
    assert verdicts([("m.mirror.org", "/y", "allow")]) == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}


def test_cuts_are_the_cheapest():
    places = np.array([0, 3, 5, 8, 9, 14])
    cuts = choose_cuts(places, np.zeros(6), 8, True)
    assert places[cuts][0] == 0 and places[cuts][-1] == 14 and np.diff(places[cuts]).max() <= 8


def test_arc_records_are_found_by_length():
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    body = b"a\nhttp://x 1 2 3 4\n\n"
    data = b"filedesc://t 0 0 text/plain %d\n%s\nhttp://a 0 2005 text/html %d\n%s\n" % (len(about), about, len(body), body)
    (record,) = parse_arc(io.BytesIO(data))
    assert record["payload"] == body and record["url"] == "http://a"
    with pytest.raises(ValueError):
        list(parse_arc(io.BytesIO(data[:-5])))
