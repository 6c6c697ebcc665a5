"""Removing long passages that occur more than once anywhere in a corpus, byte by byte.

Each task turns its texts into a sparse suffix array: of the suffixes in a text it keeps those
that start at anchors, places chosen by content alone so that equal passages have equal anchors,
and sorts them by a fingerprint of their first bytes. The arrays are split by fingerprint range.
Within a range they form a logarithmic family of levels: an array that arrives is merged with the
levels that are no larger than it, so each suffix is moved a logarithmic number of times, and equal
suffixes end up side by side.

Every passage of ``LENGTH`` bytes belongs to one anchor. Where all text around an anchor occurs
again, all its passages do. Only at the edges of a repeated region, where texts begin to differ,
are passages compared one by one, by fingerprints of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shingles import GROUP_BYTES, RollingHash, mix
from larder.llm.staging import in_slices, staged

LENGTH = 200
#: Bytes whose fingerprint chooses anchors, and the number of such starts within one passage.
GRAM = 48
SPAN = LENGTH - GRAM + 1
#: Low bits of an anchor's sort key that hold its position.
PLACE_BITS = 24
#: Text behind one fingerprint range, and suffixes or bytes that a task sorts or sends together.
RANGE_BYTES = 6 << 20
RUN_SUFFIXES = 1 << 17
RUN_BYTES = 4 << 20

SUFFIX = np.dtype([("start", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("lo", "<u4"), ("hi", "<u4")])
PASSAGE = np.dtype([("start", "<u8"), ("doc", "<i8"), ("lo", "<u4")])
REPEATED, COMPARED = 1, 2


def _grouped(keys: list[int], texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers of some size: keys, offsets and bytes."""
    held: list[bytes] = []
    own: list[int] = []
    size = 0
    for i, (key, text) in enumerate(zip(keys, texts)):
        raw = text.encode("utf-8", "surrogatepass")
        if len(raw) >= LENGTH:
            held.append(raw)
            own.append(key)
            size += len(raw)
        if held and (size >= GROUP_BYTES or i == len(texts) - 1):
            yield np.array(own, np.int64), np.cumsum([0, *map(len, held)]), np.frombuffer(b"".join(held), np.uint8)
            held, own, size = [], [], 0


def sparse_suffixes(keys: np.ndarray, first: np.ndarray, buf: np.ndarray, rolling: RollingHash) -> np.ndarray:
    """The anchored suffixes of some texts: fingerprints of the first bytes and of all text around,
    and the first and last start of the passages that belong to the anchor."""
    rolling.load(buf)
    starts = np.arange(len(buf) - GRAM + 1)
    grams = rolling.part(starts, starts + GRAM)
    bits = np.uint64(max(PLACE_BITS, len(buf).bit_length()))
    keyed = np.full(-(-len(grams) // SPAN) * SPAN, np.iinfo(np.uint64).max)
    keyed[: len(grams)] = (grams >> bits << bits) | starts.astype(np.uint64)
    # lowest key of each window, from running minima of blocks as long as the window
    blocks = keyed.reshape(-1, SPAN)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(buf) - LENGTH + 1
    anchor = (np.minimum(behind[:n], ahead[SPAN - 1 : SPAN - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(keys)), np.diff(first))[:n]
    inside = np.flatnonzero(starts[:n] + LENGTH <= first[doc + 1])
    anchor = anchor[inside]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)))
    lo, hi = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    out = np.empty(len(new), SUFFIX)
    # anchors have low keys, so their fingerprints are mixed again to spread over all ranges
    out["start"], out["around"] = mix(grams[anchor[new]]), rolling.part(lo, hi + LENGTH)
    out["doc"], out["lo"], out["hi"] = keys[doc[lo]], lo - first[doc[lo]], hi - first[doc[lo]]
    return out


def _range_of(start: np.ndarray, ranges: int) -> np.ndarray:
    return (start >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _deal(entries: np.ndarray, ranges: int) -> pa.RecordBatch:
    """A sorted array cut at the borders of the fingerprint ranges."""
    entries = entries[np.argsort(entries["start"])]
    part = _range_of(entries["start"], ranges)
    held, first = np.unique(part, return_index=True)
    cut = np.append(first, len(entries)).tolist()
    return pa.RecordBatch.from_pydict(
        {"range": pa.array(held.astype(np.int32)), "entries": pa.array([entries[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())}
    )


def _suffix_rows(ranges: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, held, size = RollingHash(), [], 0
        for batch in in_slices(batches):
            for group in _grouped(batch["key"].to_pylist(), batch["text"].to_pylist()):
                held.append(sparse_suffixes(*group, rolling))
                size += len(held[-1])
                if size >= RUN_SUFFIXES:
                    yield _deal(np.concatenate(held), ranges)
                    held, size = [], 0
        if size:
            yield _deal(np.concatenate(held), ranges)

    return rows


def merge_levels(arrays: Iterator[np.ndarray]) -> np.ndarray:
    """One sorted array from many: each that arrives absorbs the levels no larger than it."""

    def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = np.concatenate([a, b])
        return both[np.argsort(both["start"], kind="stable")]  # linear for two sorted runs

    levels: list[np.ndarray] = []
    for new in arrays:
        while levels and len(levels[-1]) <= len(new):
            new = merged(levels.pop(), new)
        levels.append(new)
    while len(levels) > 1:
        levels.append(merged(levels.pop(), levels.pop()))
    return levels[0]


def _by_document(doc: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    keys, first = np.unique(doc, return_index=True)
    offsets = pa.array(np.append(first, len(doc)).astype(np.int32))
    return pa.table({"key": pa.array(keys, pa.int64()), **{n: pa.ListArray.from_arrays(offsets, pa.array(c)) for n, c in columns.items()}})


def _shared_suffixes(table: pa.Table) -> pa.Table:
    """Of one range: the anchors that occur again, and what is known about their passages."""
    s = merge_levels(np.frombuffer(e.as_py(), SUFFIX) for e in table["entries"])
    same = s["start"][1:] == s["start"][:-1]
    s = s[np.append(same, False) | np.insert(same, 0, False)]
    s = s[np.lexsort((s["lo"], s["doc"], s["around"], s["start"]))]
    start, text = (np.ones(len(s), bool) for _ in range(2))
    start[1:] = s["start"][1:] != s["start"][:-1]
    text[1:] = start[1:] | (s["around"][1:] != s["around"][:-1])
    copies = np.diff(np.append(np.flatnonzero(text), len(s)))
    kinds = np.add.reduceat(text.astype(int), np.flatnonzero(start)) if len(s) else copies
    anchors = np.diff(np.append(np.flatnonzero(start), len(s)))
    # of texts that differ around an anchor, one copy each takes part in the comparison
    state = np.where(np.repeat(copies, copies) > 1, REPEATED, 0) + np.where(text & (np.repeat(kinds, anchors) > 1), COMPARED, 0)
    s, state = s[state > 0], state[state > 0]
    order = np.argsort(s["doc"], kind="stable")
    s, state = s[order], state[order]
    return _by_document(s["doc"], {"lo": s["lo"].astype(np.int32), "hi": s["hi"].astype(np.int32), "state": state.astype(np.int32), "start": s["start"].view(np.int64)})


def _around_rows(ranges: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around each anchor whose passages must be compared, by its fingerprint range."""
        held: dict[int, list[tuple[int, int, bytes]]] = {}
        size = 0

        def send() -> pa.RecordBatch:
            parts = held.values()
            return pa.RecordBatch.from_pydict(
                {
                    "range": pa.array(held, pa.int32()),
                    "doc": pa.array([[p[0] for p in part] for part in parts], pa.list_(pa.int64())),
                    "lo": pa.array([[p[1] for p in part] for part in parts], pa.list_(pa.int32())),
                    "size": pa.array([[len(p[2]) for p in part] for part in parts], pa.list_(pa.int32())),
                    "around": pa.array([b"".join(p[2] for p in part) for part in parts], pa.binary()),
                }
            )

        for batch in in_slices(batches):
            for key, text, lo, hi, state, start in zip(*(batch[c].to_pylist() for c in ("key", "text", "lo", "hi", "state", "start"))):
                raw = text.encode("utf-8", "surrogatepass")
                to = _range_of(np.array(start, np.int64).view(np.uint64), ranges).tolist()
                for a, b, kind, part in zip(lo, hi, state, to):
                    if kind & COMPARED:
                        held.setdefault(part, []).append((key, a, raw[a : b + LENGTH]))
                        size += b - a + LENGTH
                if size >= RUN_BYTES:
                    yield send()
                    held, size = {}, 0
        if held:
            yield send()

    return rows


def _passages(row: dict, rolling: RollingHash) -> np.ndarray:
    """All passages in the texts around some anchors, sorted by fingerprint."""
    size = np.array(row["size"])
    first = np.cumsum(size) - size
    count = size - LENGTH + 1
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(first, count) + within
    rolling.load(np.frombuffer(row["around"], np.uint8))
    found = np.empty(len(at), PASSAGE)
    found["start"] = rolling.part(at, at + LENGTH)
    found["doc"], found["lo"] = np.repeat(row["doc"], count), np.repeat(row["lo"], count) + within
    return found[np.argsort(found["start"])]


def _repeated_passages(table: pa.Table) -> pa.Table:
    rolling = RollingHash()
    p = merge_levels(_passages(row, rolling) for batch in table.to_batches(max_chunksize=1) for row in batch.to_pylist())
    same = p["start"][1:] == p["start"][:-1]
    p = p[np.append(same, False) | np.insert(same, 0, False)]
    p = p[np.lexsort((p["lo"], p["doc"]))]
    # neighbouring passages of a text are told as one run
    new = np.ones(len(p), bool)
    new[1:] = (p["doc"][1:] != p["doc"][:-1]) | (p["lo"][1:] != p["lo"][:-1] + 1)
    last = np.append(new[1:], True)[: len(p)]
    return _by_document(p["doc"][new], {"from": p["lo"][new].astype(np.int32), "to": p["lo"][last].astype(np.int32)})


def covered(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs of bytes in passages that start between each ``lo`` and ``hi``."""
    order = np.argsort(lo, kind="stable")
    lo, end = lo[order], np.maximum.accumulate(hi[order] + LENGTH)
    new = np.append(True, lo[1:] > end[:-1])
    return lo[new], end[np.append(new[1:], True)]


def _verdict(raw: bytes, lo: np.ndarray, hi: np.ndarray) -> tuple[int, int, int, str]:
    kept, removed, at, spans = hashlib.sha256(), 0, 0, 0
    if len(lo):
        starts, ends = covered(lo, hi)
        removed, spans = int((ends - starts).sum()), len(starts)
        for a, b in zip(starts.tolist(), ends.tolist()):
            kept.update(raw[at:a])
            at = b
    kept.update(raw[at:])
    return len(raw), removed, spans, kept.hexdigest()


_RESULT = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
_RESULT_SCHEMA = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _result_columns(rows: list) -> dict[str, pa.Array]:
    return {n: pa.array([r and r[i] for r in rows], t) for i, (n, t) in enumerate(_RESULT.items())}


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results where all passages are known; the text goes on where some must be compared."""
    for batch in in_slices(batches):
        results, texts = [], []
        for text, lo, hi, state in zip(*(batch[c].to_pylist() for c in ("text", "lo", "hi", "state"))):
            lo, hi, state = (np.array(v or [], np.int64) for v in (lo, hi, state))
            known = state & REPEATED > 0
            results.append(_verdict(text.encode("utf-8", "surrogatepass"), lo[known], hi[known]) if known.all() else None)
            texts.append(text if (state & COMPARED).any() else None)
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "key": batch["key"], "text": pa.array(texts, pa.string()), **{c: batch[c] for c in ("lo", "hi", "state", "start")}, **_result_columns(results)}
        )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        results = []
        for text, lo, hi, state, more_lo, more_hi in zip(*(batch[c].to_pylist() for c in ("text", "lo", "hi", "state", "from", "to"))):
            known = np.array(state) & REPEATED > 0
            lo, hi = (np.append(np.array(a)[known], np.array(b or [], np.int64)) for a, b in ((lo, more_lo), (hi, more_hi)))
            results.append(_verdict(text.encode("utf-8", "surrogatepass"), lo, hi))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **_result_columns(results)})


def _matched(dealt: DataFrame, find: Callable, lists: str) -> DataFrame:
    """What ``find`` reports for each document, over all fingerprint ranges."""
    found = dealt.groupBy("range").applyInArrow(find, f"key long, {lists}")
    columns = [F.flatten(F.collect_list(c)).alias(c) for c in found.columns[1:]]
    return staged(found.groupBy(F.col("key").alias("match_key")).agg(*columns), "matches")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the bytes of passages that occur elsewhere.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere else in the
    corpus, in the same text or another. Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``
    (of the text in UTF-8), ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the
    remaining bytes).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Null and empty texts have
    no bytes. Repeated rows count as documents of their own, so all their passages occur elsewhere.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(64, total // RANGE_BYTES)
    lists = "lo array<int>, hi array<int>, state array<int>, start array<long>"
    shared = _matched(docs.select("key", "text").mapInArrow(_suffix_rows(ranges), "range int, entries binary"), _shared_suffixes, lists)
    marks = f"key long, text string, {lists}"
    settled = staged(
        docs.join(shared, docs.key == shared.match_key, "left").select("doc_id", "key", "text", "lo", "hi", "state", "start").mapInArrow(_settle, f"doc_id long, {marks}, {_RESULT_SCHEMA}"),
        "settled",
    )
    around = settled.where("text IS NOT NULL").mapInArrow(_around_rows(ranges), "range int, doc array<long>, lo array<int>, size array<int>, around binary")
    repeated = _matched(around, _repeated_passages, "from array<int>, to array<int>")
    unsettled = settled.where("n_bytes IS NULL").join(repeated, settled.key == repeated.match_key, "left").select("doc_id", "text", "lo", "hi", "state", "from", "to")
    results = [c.split()[0] for c in _RESULT_SCHEMA.split(", ")]
    return settled.where("n_bytes IS NOT NULL").select("doc_id", *results).union(unsettled.mapInArrow(_finish, f"doc_id long, {_RESULT_SCHEMA}"))
