"""Exact top-k search by inner product, term at a time.

Queries and candidates are dealt into blocks, and every query block meets every candidate block.
There each term (vector component) of the queries scatters its weight times the weights in that
term's postings into a dense array of scores; a partition selection keeps the best of the block,
and the best of all blocks are merged per query. All candidates are scored: nothing is pruned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import staged

#: Rows of one block. Each candidate is sent once per query block, so these are large; a task holds the dense
#: scores of SCORED_TOGETHER x CANDIDATE_BLOCK pairs at a time.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
SCORED_TOGETHER = 512


def _postings(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Row ids, and for each term the rows that have it with their weights."""
    lists = vectors.combine_chunks()
    values, length = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(length)), length)
    term = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    terms, first = np.unique(term[order], return_index=True)
    parts = np.split(order, first[1:]) if len(terms) else []
    return ids.to_numpy(), {t: (row[p], values[p]) for t, p in zip(terms.tolist(), parts)}


def _score_block(k: int):
    def score(table: pa.Table) -> pa.Table:
        asked = table["is_query"]
        queries, candidates = table.filter(asked), table.filter(pa.compute.invert(asked))
        c_ids, c_terms = _postings(candidates["vec_id"], candidates["weights"])
        out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        for first in range(0, len(queries) if len(c_ids) else 0, SCORED_TOGETHER):
            some = queries.slice(first, SCORED_TOGETHER)
            q_ids, q_terms = _postings(some["vec_id"], some["weights"])
            scores = np.zeros((len(q_ids), len(c_ids)), np.int64)
            for term, (rows, weights) in q_terms.items():
                if term in c_terms:
                    at, held = c_terms[term]
                    if len(rows) == len(q_ids) and len(at) == len(c_ids):
                        scores += weights[:, None] * held
                    else:
                        scores[np.ix_(rows, at)] += weights[:, None] * held
            for i, query in enumerate(q_ids.tolist()):
                row, fits = scores[i], c_ids != query
                if fits.sum() > k:  # everything at or above the k-th best score, ties included
                    fits &= row >= np.partition(row[fits], -k)[-k]
                at = np.flatnonzero(fits)
                at = at[np.lexsort((c_ids[at], -row[at]))][:k]
                out["query_id"].append(np.full(len(at), query))
                out["vec_id"].append(c_ids[at])
                out["score"].append(row[at])
        return pa.table({c: pa.array(np.concatenate(v) if v else np.zeros(0, np.int64), pa.int64()) for c, v in out.items()})

    return score


def integer_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``, each component x turned into floor(scale * x). Vectors that are
    null, or hold a null, NaN or infinite component, and rows without an id are left out."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("weights"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, never the query's own id.

    Both tables have ``vec_id`` (long) and ``weights`` (array of long; a missing tail counts as 0).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by the smaller
    ``vec_id``. A query with fewer candidates gets all of them, with none no row. Rows repeated under
    one id count once; if their weights differ, the list that sorts first counts.
    """
    queries, candidates = (staged(t.groupBy("vec_id").agg(F.min("weights").alias("weights")), "weights") for t in (queries, candidates))
    q_blocks, c_blocks = (-(-t.count() // n) or 1 for t, n in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK)))

    def deal(rows: DataFrame, is_query: bool) -> DataFrame:
        own, other, blocks, others = ("q", "c", q_blocks, c_blocks) if is_query else ("c", "q", c_blocks, q_blocks)
        placed = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).select("q", "c", F.lit(is_query).alias("is_query"), "vec_id", "weights")

    best = (
        deal(queries, True)
        .union(deal(candidates, False))
        .groupBy("q", "c")
        .applyInArrow(_score_block(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
