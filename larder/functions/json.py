"""JSON checks on text columns, built on Spark's variant parser.

A JSON type is reported as one of ``object``, ``array``, ``string``, ``integer``, ``number``,
``boolean`` or ``null``; text that is not JSON gives a null type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def variant_type(v: Column) -> Column:
    """JSON type of a variant value (null when the variant itself is null)."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.startswith(s, F.lit("OBJECT")), F.lit("object"))
        .when(F.startswith(s, F.lit("ARRAY")), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def json_type(text: Column | str) -> Column:
    """JSON type of a text column; null when the text is not valid JSON."""
    return variant_type(F.try_parse_json(_col(text)))


def is_json_container(text: Column | str) -> Column:
    """True when the text is a JSON object or array (bare scalars and invalid text are not)."""
    t = _col(text)
    return F.coalesce(
        t.rlike(r"^\s*[\[{]") & F.try_parse_json(t).isNotNull(), F.lit(False)
    )


def field_variant(v: Column, name: str) -> Column:
    """Top-level field ``name`` of an object variant, as a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_string_field(text: Column | str, name: str) -> Column:
    """Top-level field ``name`` of a JSON object held as text, only when it is a JSON string."""
    v = field_variant(F.try_parse_json(_col(text)), name)
    return F.when(variant_type(v) == "string", F.try_variant_get(v, "$", "string"))


def json_int_field(text: Column | str, name: str, type_: str = "bigint") -> Column:
    """Top-level field ``name`` of a JSON object held as text, only when it is a JSON integer."""
    v = field_variant(F.try_parse_json(_col(text)), name)
    return F.when(variant_type(v) == "integer", F.try_variant_get(v, "$", type_))
