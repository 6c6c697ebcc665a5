"""Corpus operators against plain-Python statements of what they find, on the small odd tables and on
rows made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import topk_search
from larder.llm.decontamination import contamination
from larder.llm.packing import SEQUENCE_COST, choose_cuts
from larder.llm.personal_data import find_personal_data
from larder.llm.secrets import find_secrets
from larder.llm.url_filter import filter_urls
from larder.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL").collect()}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 9}") for i, t in texts.items()], "doc_id long, text string, source string")


def test_contamination(spark, odd, docs, texts):
    bench = read_table(spark, odd, "benchmark")
    windows = {}
    for r in bench.collect():
        words = WORD.findall(lowered(r.text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(r.item_id)
    sizes = {len(w) for w in windows}
    expected = {}
    for i, text in texts.items():
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                found = windows.get(tuple(words[k : k + size]))
                if found:
                    hit |= set(range(k, k + size))
                    items |= found
        items = sorted(str(x) for x in items if x is not None)
        expected[i] = (len(words), len(hit), len(items), digest(items), bool(hit) and 20 * len(hit) >= len(words))
    got = contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected
    assert any(e[-1] for e in expected.values())


def test_strict_credentials(docs, texts):
    kinds = {
        "assign": (re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[2]) >= 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    }
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    for i, text in texts.items():
        found = sorted((m.start(), n, m.end(), kind) for n, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in pattern.finditer(text) if fits(m))
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        assert got[i].base_sha256 == digest(listed) and set(listed) <= set(got[i].spans.split(","))
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(f[3] == k for f in found) for k in kinds]


def passes_luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_strict_personal_data(docs, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(c.isdigit() for c in t) <= 15),
    }
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in texts.items():
        listed = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]
        assert got[i].base_sha256 == digest(listed) and set(listed) <= set(got[i].spans.split(","))


@pytest.mark.parametrize(("queries", "candidates"), [(7, 11), (1024, 8192)])
def test_best_matches_in_any_blocks(spark, monkeypatch, queries, candidates):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", queries)
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", candidates)
    x = np.random.default_rng(5).integers(-2, 3, (120, 6))
    rows = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(x.tolist())], "vec_id long, weights array<long>, q string, rank int")
    found = topk_search.top_k(rows.where("vec_id % 10 = 0"), rows).collect()
    expected = set()
    for q in range(0, 120, 10):
        best = sorted((-int(x[q] @ x[c]), c) for c in range(120) if c != q)[:5]
        expected |= {(q, rank, c, -score) for rank, (score, c) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk_search.top_k(rows.limit(0), rows).count() == topk_search.top_k(rows, rows.limit(0)).count() == 0


def test_longest_rule_wins(spark, odd):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    pages = read_table(spark, odd, "pages").select("page_id", "url", F.lit("x").alias("host"), F.lit("x").alias("rule"))
    links = spark.createDataFrame([], "src string, dst string")
    got = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), links)
    expected = []
    for r in pages.collect():
        address = re.split("[?#]", (r.url or "").split("://", 1)[1])[0] if "://" in (r.url or "") else ""
        host, slash, path = address.partition("/")
        host, path = lowered(host), slash + path
        fits = [h + p for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append((r.page_id, host, path, max(fits, key=len, default=None)))
    assert sorted(map(repr, ((r.page_id, r.host, r.path, r.rule) for r in got.collect()))) == sorted(map(repr, expected))


def test_no_other_cuts_are_cheaper():
    rng = np.random.default_rng(8)
    for _ in range(60):
        length = int(rng.integers(6, 20))
        places = np.append(0, np.cumsum(rng.integers(1, length // 2, 9)))
        costs = rng.integers(0, 9, 10).astype(float)

        def price(cuts):
            sizes = np.diff(places[list(cuts)])
            if sizes.max() > length:
                return np.inf
            padding = sum(0 if size & (size - 1) == 0 else length - size for size in sizes.tolist())
            return padding + sum(costs[j] + SEQUENCE_COST for j in cuts[1:])

        every = (tuple([0, *inner, 9]) for n in range(9) for inner in itertools.combinations(range(1, 9), n))
        assert price(choose_cuts(places, costs, length, True)) == pytest.approx(min(map(price, every)))
