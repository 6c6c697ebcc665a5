"""Vector arithmetic on ``array<double>`` columns with higher-order functions (JVM side)."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centres compared in one compiled expression; its code grows with their number.
MAX_UNROLLED = 64


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def scaled_vector(features: Sequence[str], scale: Sequence[float] | Column) -> Column:
    """Features divided element-wise by ``scale``; a zero divisor gives 0, no centring.

    ``scale`` is either a list of literals (one fitted scaler) or an ``array<double>`` column
    (a scaler per row, e.g. joined by run id).
    """
    if isinstance(scale, Column):
        vals = [F.col(f).cast("double") for f in features]
        return F.zip_with(
            F.array(*vals), scale, lambda x, s: F.when(s == 0, F.lit(0.0)).otherwise(x / s)
        )
    out = []
    for f, s in zip(features, scale):
        out.append(F.lit(0.0) if s == 0 else F.col(f).cast("double") / F.lit(float(s)))
    return F.array(*out)


def squared_norm(v: Column | str) -> Column:
    """Sum of squares of an array."""
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two arrays of equal length."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(v: Column | str, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a literal point."""
    v = _col(v)
    terms = [(v[i] - F.lit(float(c))) * (v[i] - F.lit(float(c))) for i, c in enumerate(centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(v: Column | str, centres: Column) -> Column:
    """The nearest of an array of centres (``slot`` and ``vals``): a struct of its squared Euclidean
    distance ``d`` and its ``slot``. Ties go to the lowest slot."""

    def distance(c: Column) -> Column:
        return squared_norm(F.zip_with(_col(v), c["vals"], lambda x, y: x - y))

    return F.array_min(F.transform(centres, lambda c: F.struct(distance(c).alias("d"), c["slot"].alias("slot"))))


def nearest_slot(v: Column | str, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Slot of the nearest centre by squared Euclidean distance, ties to the lowest slot.

    ``centres`` holds the ``(slot, coordinates)`` of one fitted model. Up to ``MAX_UNROLLED`` of them
    compile into one expression; more are looked through as one array.
    """
    if len(centres) > MAX_UNROLLED:
        text = json.dumps([{"slot": int(s), "vals": [float(x) for x in c]} for s, c in centres])
        return nearest(v, F.from_json(F.lit(text), "array<struct<slot: int, vals: array<double>>>"))["slot"]
    cands = [
        F.struct(squared_distance(v, c).alias("d"), F.lit(int(s)).alias("slot"))
        for s, c in sorted(centres, key=lambda sc: sc[0])
    ]
    return F.array_min(F.array(*cands))["slot"].cast("int")
