"""Lenient text-to-double parsing for raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number after trimming spaces: a decimal with optional sign, fraction and exponent,
# or NaN / Infinity with an optional sign. Comma decimals, units and junk do not match.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def parse_number(c: Column | str, strict: bool = False) -> Column:
    """Parse a raw text value as a double.

    Values matching ``NUMBER_PATTERN`` after trimming spaces become that double, anything else
    becomes null. The pattern gate keeps Spark's wider cast grammar (``1d``, ``0x1p3``, ``inf``)
    out. With ``strict=True`` a non-null value that does not parse fails the job instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c)
    # Spark's cast already reads signed NaN and Infinity; the pattern only narrows what it accepts.
    value = text.try_cast("double")
    ok = text.rlike(NUMBER_PATTERN)
    if strict:
        return F.when(c.isNull(), F.lit(None).cast("double")).when(ok, value).otherwise(
            F.raise_error(F.concat(F.lit("value does not parse as a number: "), c)).cast("double")
        )
    return F.when(ok, value)
