"""Row predicates of the cleaning rules, as Columns that Catalyst can push and fuse.

Spark orders NaN above every number and treats NaN = NaN as true, so ``>= 0`` passes NaN and
``> 0`` is true for NaN; ``complete`` is the rule that removes NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schema import MAX_KEY_LENGTH


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def valid_key(key: str = "code", max_len: int = MAX_KEY_LENGTH) -> Column:
    """The key is present and at most ``max_len`` characters; no trimming or format check."""
    return F.col(key).isNotNull() & (F.char_length(F.col(key)) <= max_len)


def complete(features) -> Column:
    """Every feature is neither null nor NaN."""
    return reduce(lambda a, b: a & b, [c.isNotNull() & ~F.isnan(c) for c in _cols(features)])


def non_negative(features) -> Column:
    """Every feature is >= 0; null fails, NaN passes."""
    return reduce(lambda a, b: a & b, [F.coalesce(c >= 0, F.lit(False)) for c in _cols(features)])


def any_positive(features) -> Column:
    """At least one feature is > 0; nulls never satisfy the test."""
    return reduce(lambda a, b: a | b, [F.coalesce(c > 0, F.lit(False)) for c in _cols(features)])


def at_most(part: str, whole: str) -> Column:
    """``part <= whole``; a null on either side fails."""
    return F.coalesce(F.col(part) <= F.col(whole), F.lit(False))


def macro_total(parts) -> Column:
    """Sum of the parts, added left to right in double arithmetic."""
    return reduce(lambda a, b: a + b, _cols(parts))


def sum_at_most(parts, bound: float) -> Column:
    """The left-to-right sum of ``parts`` is <= ``bound``; null or NaN fails."""
    total = macro_total(parts)
    return F.coalesce((total <= F.lit(float(bound))) & ~F.isnan(total), F.lit(False))
