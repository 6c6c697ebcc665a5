"""Bounded, repeatable samples and the sample budget.

``orderBy(...).limit(n)`` with a large ``n`` funnels every candidate row through one task. The
exact samples here instead bucket rows by a prefix of their sort key (65,536 buckets at most),
collect only the bucket counts, keep every bucket that lies wholly below the cut, and sort just
the one bucket the cut falls into. While that bucket is large it is first split by the next 16
bits of the key, again 65,536 buckets at most, so neither the driver nor the final sort ever
holds more than a bounded number of rows. The result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.schema import DEFAULT_MAX_ROWS, DEFAULT_SEED, KEY

BUCKETS_HEX_CHARS = 4  # 16**4 = 65,536 buckets per level

# Largest number of rows sorted in one task when taking the rows around the cut.
MAX_EDGE_ROWS = 1_000_000


def smallest_n(
    df: DataFrame,
    n: int,
    bucket: Column | Sequence[Column],
    order: Sequence[Column],
    max_edge: int = MAX_EDGE_ROWS,
) -> DataFrame:
    """The ``n`` rows that come first in ``order`` (a total order), exactly.

    ``bucket`` is a coarse, order-preserving prefix of ``order`` with a bounded number of values
    (or a list of ever finer prefixes); only one count per bucket reaches the driver. Buckets
    wholly below the cut are kept as they are; the bucket the cut falls into is refined with the
    next, finer prefix while it holds more than ``max_edge`` rows, and only then sorted.
    """
    buckets = list(bucket) if isinstance(bucket, (list, tuple)) else [bucket]
    first = buckets[0]
    hist = df.groupBy(first.alias("_b")).agg(F.count("*").alias("_n")).collect()
    total = sum(r["_n"] for r in hist)
    if total <= n:
        return df
    seen = 0
    cut, cut_rows = None, 0
    for r in sorted(hist, key=lambda r: r["_b"]):
        if seen + r["_n"] >= n:
            cut, cut_rows = r["_b"], r["_n"]
            break
        seen += r["_n"]
    below = df.filter(first < F.lit(cut))
    at_cut = df.filter(first == F.lit(cut))
    if cut_rows > max_edge and len(buckets) > 1:
        edge = smallest_n(at_cut, n - seen, buckets[1:], order, max_edge)
    else:
        edge = at_cut.orderBy(*order).limit(n - seen)
    return below.unionByName(edge)


def hash_key(key: str = KEY, seed: int = DEFAULT_SEED) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def hash_sample(df: DataFrame, n: int, key: str = KEY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest ``md5(seed:key)``, then ``key``.

    The same rows on every run and partitioning. ``df`` is read twice (bucket counts, then the
    rows), so pass a stored or checkpointed table.
    """
    if n <= 0:
        raise InvalidInput("the sample size must be positive")
    h = hash_key(key, seed)
    prefixes = [F.substring(h, 1, BUCKETS_HEX_CHARS * i) for i in range(1, 33 // BUCKETS_HEX_CHARS)]
    return smallest_n(df, n, prefixes, [h, F.col(key)])


def uniform(key: str = KEY, seed: int = DEFAULT_SEED) -> Column:
    """A repeatable uniform value in [0, 1) per key, independent of partitioning."""
    bits = F.xxhash64(F.lit(int(seed)), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def bernoulli_sample(df: DataFrame, n: int, key: str = KEY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row with probability ``min(1, 1.1 n / rows)``, then at most ``n`` of the kept
    rows (those with the smallest draw). All rows when ``rows <= n``. Repeatable per key."""
    if n <= 0:
        raise InvalidInput("the sample size must be positive")
    rows = df.count()
    if rows <= n:
        return df
    f = min(1.0, 1.1 * n / rows)
    u = uniform(key, seed)
    kept = df.filter(u < F.lit(f))
    levels = [F.floor(u * F.lit(float(1 << bits))) for bits in (16, 32, 48)]
    return smallest_n(kept, n, levels, [u, F.col(key)])


def budget_columns(total: Column, caps: Sequence[tuple[str, int | None]]) -> list[Column]:
    """``target_rows`` (smallest present cap) and ``limited_by`` (earliest cap reaching it).

    ``caps`` lists named caps after the implicit ``all_rows`` cap (the row count); absent caps
    are None.
    """
    named = [("all_rows", total)] + [(name, F.lit(int(v)).cast("bigint")) for name, v in caps if v is not None]
    target = F.least(*[c for _, c in named]) if len(named) > 1 else named[0][1]
    limited = F.lit(None).cast("string")
    for name, c in reversed(named):
        limited = F.when(c == target, F.lit(name)).otherwise(limited)
    return [target.cast("bigint").alias("target_rows"), limited.alias("limited_by")]


def budget_caps(max_rows: int = DEFAULT_MAX_ROWS, cpu_rows: int | None = None, memory_rows: int | None = None):
    if max_rows is None or max_rows <= 0:
        raise InvalidInput("max_rows must be positive")
    return [("cpu", cpu_rows), ("memory", memory_rows), ("max_rows", max_rows)]


def sample_budget(cleaned: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, cpu_rows: int | None = None,
                  memory_rows: int | None = None) -> DataFrame:
    """One row: total_rows, target_rows and the cap that limited it."""
    caps = budget_caps(max_rows, cpu_rows, memory_rows)
    counted = cleaned.agg(F.count("*").cast("bigint").alias("total_rows"))
    return counted.select("total_rows", *budget_columns(F.col("total_rows"), caps))
