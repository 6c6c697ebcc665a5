"""Whether a number of clusters holds up on unseen rows.

Two halves of the rows are clustered separately and both fits label all rows. When the clusters are real
both labellings group the rows alike; when K-Means only cut through a cloud of rows they differ. The
likeness is the adjusted Rand index, which needs only the counts of each pair of labels.
"""

from __future__ import annotations

import json
from collections import Counter
from math import comb

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.vectors import nearest
from larder.operators.clustering import fit_kmeans_model, stable_layout
from larder.schema import DEFAULT_SEED
from larder.side_by_side import run_side_by_side

#: Fits of one half with one k, from different starts; the one with the least cost counts.
STARTS = 3


def adjusted_rand(pairs: dict[tuple[int, int], int]) -> float:
    """The adjusted Rand index of two labellings, from the rows that have each pair of labels: 1 when they
    group the rows alike, about 0 when they agree by chance."""
    sides = Counter(), Counter()
    for labels, rows in pairs.items():
        for side, label in zip(sides, labels):
            side[label] += rows
    first, second = (sum(comb(n, 2) for n in side.values()) for side in sides)
    both, total = sum(comb(n, 2) for n in pairs.values()), comb(sum(pairs.values()), 2)
    # whole numbers up to the last division, so equal groupings give exactly 1
    above, below = 2 * (both * total - first * second), (first + second) * total - 2 * first * second
    return above / below if below else 1.0


def half_fits(rows: DataFrame, half: Column, ks: list[int], vec: str = "scaled", seed: int = DEFAULT_SEED, starts: int = STARTS) -> dict[tuple[int, int], list[list[float]]]:
    """The centres of each k and half (0 or 1), in lexicographic order. A half with no more distinct rows
    than k has them as its centres."""
    found: dict[tuple[int, int], list[list[float]]] = {}
    held = []
    for h in (0, 1):
        part = rows.where(half == h).select(vec)
        distinct = sorted(list(r[0]) for r in part.distinct().limit(max(ks) + 1).collect())
        found |= {(k, h): distinct for k in ks if len(distinct) <= k}
        held.append(stable_layout(part, vec).select(array_to_vector(F.col(vec)).alias("_v")).persist())

    def fit(task: tuple[int, int, int]):
        k, h, start = task
        model, centres, _ = fit_kmeans_model(held[h], k, vec, seed + start, vector_col="_v")
        return (k, h), (-len(centres), model.summary.trainingCost, centres)

    try:
        tasks = [(k, h, start) for k in ks for h in (0, 1) if (k, h) not in found for start in range(starts)]
        fits = run_side_by_side(rows.sparkSession, fit, tasks, 8)
    finally:
        for part in held:
            part.unpersist()
    best: dict[tuple[int, int], tuple] = {}
    for task, result in fits:
        best[task] = min(best.get(task, result), result)
    return found | {task: centres for task, (_, _, centres) in best.items()}


def k_agreement(rows: DataFrame, half: Column, ks: list[int], vec: str = "scaled", seed: int = DEFAULT_SEED) -> list[tuple]:
    """(k, half, cluster_id, centre, products, agreement) for each k, half and centre.

    ``products`` counts all rows nearest to the centre, ``agreement`` is that of both halves' fits, None when
    one half is empty. All labels of all k come from one pass over the rows.
    """
    fits = half_fits(rows, half, ks, vec, seed)
    pairs: dict[int, dict[tuple[int, int], int]] = {k: {} for k in ks}

    def label(k: int, h: int) -> Column:
        # looked through as an array: the centres of all fits would be too much code for one expression
        centres = F.from_json(F.lit(json.dumps([{"slot": i, "vals": c} for i, c in enumerate(fits[k, h])])), "array<struct<slot: int, vals: array<double>>>")
        return nearest(vec, centres)["slot"]

    labels = [F.struct(F.lit(k).alias("k"), label(k, 0).alias("label_0"), label(k, 1).alias("label_1")) for k in ks]
    for k, a, b, n in rows.select(F.inline(F.array(*labels))).groupBy("k", "label_0", "label_1").count().collect():
        pairs[k][a, b] = n
    out = []
    for k in ks:
        agreement = adjusted_rand(pairs[k]) if fits[k, 0] and fits[k, 1] else None
        for h in (0, 1):
            sizes = Counter()
            for labels_of_row, n in pairs[k].items():
                sizes[labels_of_row[h]] += n
            out += [(k, h, i, centre, sizes[i], agreement) for i, centre in enumerate(fits[k, h])]
    return out
