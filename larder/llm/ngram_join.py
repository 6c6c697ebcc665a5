"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join is a sparse matrix product of the document-by-shingle incidence with its transpose,
taken in blocks. Three bounds keep it small without losing a link:

1. Shingles are dealt into column blocks. A shingle found in one distinct document only adds
   nothing to any product, so each block returns just the shared ones, with their frequency.
2. Two sets of sizes a and b can only reach the threshold when they share enough members. So
   among the rarest ``size - needed + 1`` shingles of both, one must be common. Documents whose
   rarest shingles are all their own leave here, usually nine in ten.
3. The others fall into clusters connected by such rare shared shingles. Only within a cluster
   are overlaps counted, in tiles of bounded size, and every pair is tested on exact counts.

Copies count once throughout: documents with the same shingle set share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.shingles import ShingleHasher, set_fingerprint
from larder.llm.staging import in_slices, staged

#: Text behind one column block, and shingles in one tile of a cluster: what a task holds.
BLOCK_BYTES = 8 << 20
TILE_SHINGLES = 2_000_000
#: Text gathered before its shingles are dealt to the blocks.
DEAL_BYTES = 8 << 20


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        for batch in in_slices(batches):
            sets = hasher.sets(batch["text"].to_pylist())
            found = [(len(s), set_fingerprint(s) if len(s) else None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
                ["doc_id", "n_shingles", "set_key"],
            )

    return rows


def _deal(keys: list[int], sets: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Shingles of many sets, one row for each column block that has some."""
    shingles = np.concatenate(sets)
    owner = np.repeat(np.array(keys, np.int64), [len(s) for s in sets])
    block = (shingles % np.uint64(blocks)).astype(np.uint16 if blocks <= 1 << 16 else np.uint32)
    order = np.argsort(block, kind="stable")
    held, first = np.unique(block[order], return_index=True)
    cut = np.append(first, len(order))
    shingles, owner = shingles[order], owner[order]
    spans = list(zip(cut[:-1].tolist(), cut[1:].tolist()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(held.astype(np.int32)),
            pa.array([owner[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([shingles[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        ["block", "owners", "shingles"],
    )


def _incidence_rows(size: int, blocks: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in in_slices(batches):
            for s in hasher.sets(batch["text"].to_pylist()):
                if len(s) and (key := set_fingerprint(s)) not in sets:
                    sets[key] = s
                    held += len(s) * 8
                    if held >= DEAL_BYTES:
                        yield _deal(list(sets), list(sets.values()), blocks)
                        sets, held = {}, 0
        if sets:
            yield _deal(list(sets), list(sets.values()), blocks)

    return rows


def _shared_in_block(table: pa.Table) -> pa.Table:
    """Of one column block: the shingles that several distinct sets hold, listed by set."""
    shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
    owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    same = shingles[1:] == shingles[:-1]
    repeated = np.append(same, False) | np.insert(same, 0, False)
    shingles, owner = shingles[repeated], owner[repeated]
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]  # a set dealt by several tasks counts once
    _, inverse, count = np.unique(shingles, return_inverse=True, return_counts=True)
    spread = count[inverse] if len(shingles) else count
    keep = spread > 1
    order = np.argsort(owner[keep], kind="stable")
    shingles, owner, spread = shingles[keep][order], owner[keep][order], spread[keep][order]
    keys, first = np.unique(owner, return_index=True)
    offsets = pa.array(np.append(first, len(owner)).astype(np.int32))
    return pa.table(
        {
            "set_key": pa.array(keys, pa.int64()),
            "shingles": pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64))),
            "spread": pa.ListArray.from_arrays(offsets, pa.array(spread.astype(np.int32))),
        }
    )


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices of the ranges [start, start + length), one after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def _tile_product(percent: int):
    def product(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Overlap counts of every pair of the tile, row by row; linked sets are united."""
        _, lo, hi = (k.as_py() for k in key)
        rep, size, copies, part = (table[c].to_numpy() for c in ("rep", "n_shingles", "copies", "part"))
        lists = table["shingles"].combine_chunks()
        values, length = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        m, first = len(rep), np.cumsum(length) - length
        owner = np.repeat(np.arange(m), length)
        _, column, spread = np.unique(values, return_inverse=True, return_counts=True)
        postings, column_first = owner[np.argsort(column, kind="stable")], np.cumsum(spread) - spread
        apart = lo != hi  # a tile of two parts tests only pairs across them, even when one is empty
        root, links = np.arange(m), np.zeros(m, np.int64)

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in range(m):
            mine = column[first[i] : first[i] + length[i]]
            overlap = np.bincount(postings[_ranges(column_first[mine], spread[mine])], minlength=m)
            linked = 100 * overlap >= percent * (size[i] + size - overlap)
            linked[i] = False
            if apart:
                linked &= part != part[i]
            for j in {find(j) for j in np.flatnonzero(linked).tolist()} | {find(i)}:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
            links[i] = copies[linked].sum()
        tops = rep[[find(i) for i in range(m)]]
        return pa.table({"rep": pa.array(rep, pa.int64()), "top": pa.array(tops, pa.int64()), "links": pa.array(links)})

    return product


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The near-duplicate class of every document.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (its
    set's size), ``component_id`` (the smallest ``doc_id`` it reaches through links, its own
    included) and ``n_links`` (documents it links with directly, exact copies included).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Null, empty and
    blank texts have no shingles and no links. A row without a ``doc_id`` links with nothing and
    has a null component. Rows repeated under one id count as copies. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = staged(docs.mapInArrow(_set_rows(size), "doc_id long, n_shingles long, set_key long"), "shingle_sets")
    sets = staged(
        members.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")),
        "distinct_sets",
    )
    named = docs.where("doc_id IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, total // BLOCK_BYTES)
    shared = staged(
        named.mapInArrow(_incidence_rows(size, blocks), "block int, owners binary, shingles binary")
        .groupBy("block")
        .applyInArrow(_shared_in_block, "set_key long, shingles array<long>, spread array<int>"),
        "shared_shingles",
    )
    # own shingles come first in the order of rarity; what is left of the prefix is shared ones
    prefix = F.expr(f"n_shingles - CAST(({percent} * n_shingles + 99) DIV 100 AS INT) + 1")
    counted = shared.groupBy("set_key").agg(F.sum(F.size("shingles")).alias("n_shared"))
    open_sets = staged(
        sets.join(counted, "set_key").withColumn("slots", prefix - F.col("n_shingles") + F.col("n_shared")).where("slots > 0"),
        "open_sets",
    )
    rows = staged(
        shared.join(open_sets.select("set_key"), "set_key")
        .groupBy("set_key")
        .agg(F.flatten(F.collect_list(F.arrays_zip("spread", "shingles"))).alias("shared"))
        .join(open_sets, "set_key")
        .select(
            "rep",
            "n_shingles",
            "copies",
            F.col("shared.shingles").alias("shingles"),
            F.expr("slice(sort_array(shared), 1, CAST(slots AS INT)).shingles").alias("rarest"),
        ),
        "open_rows",
    )
    rare = staged(rows.select("rep", F.explode("rarest").alias("shingle")), "rare_shingles")
    lowest = staged(rare.groupBy("shingle").agg(F.min("rep").alias("low"), F.count("*").alias("n")).where("n > 1"), "rare_groups")
    clusters = connected_components(rare.join(lowest, "shingle").select(F.col("rep").alias("src"), F.col("low").alias("dst")).distinct())
    placed = staged(rows.drop("rarest").join(clusters, rows.rep == clusters.node).drop("node"), "clustered_rows")
    parts = placed.groupBy("component").agg(F.ceil(F.sum(F.size("shingles")) / TILE_SHINGLES).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    tiles = (
        placed.join(parts, "component")
        .withColumn("part", F.expr("CAST(pmod(xxhash64(rep), parts) AS INT)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("lo", F.least("part", "other"))
        .withColumn("hi", F.greatest("part", "other"))
    )
    found = staged(
        tiles.groupBy("component", "lo", "hi")
        .applyInArrow(_tile_product(percent), "rep long, top long, links long")
        .where("links > 0 OR rep <> top"),
        "links",
    )
    classes = connected_components(found.select(F.col("rep").alias("src"), F.col("top").alias("dst")))
    linked = staged(
        found.groupBy("rep").agg(F.sum("links").alias("links")).join(classes, F.col("rep") == F.col("node")).select("rep", "component", "links"),
        "classes",
    )
    named_sets = staged(sets.join(linked, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("class_links")), "set_classes")
    out = members.join(named_sets, "set_key", "left")
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
    )
