"""Bringing decisions about single rows back to their texts.

Rows are told apart by ``doc_id`` and a hash of the text, with nulls equal, since ids may repeat or be
missing. Usually few rows are concerned, so the texts should stay where they are: a bitmap of fixed size
tells which rows may be listed. Only these meet the exact list in a join; the others pass by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import staged

#: Bits of the bitmap (8 MB), and bits in one of its rows, which is what Spark's bitmap functions take.
BITMAP_BITS = 1 << 26
ROW_BITS = 1 << 15


def text_key() -> Column:
    """The hash that tells texts under one ``doc_id`` apart."""
    return F.xxhash64("text")


def _place(doc_id: str, key: str) -> Column:
    return F.pmod(F.xxhash64(doc_id, key), F.lit(BITMAP_BITS))


def change_rows(docs: DataFrame, decisions: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``change`` was applied to the rows that ``decisions`` lists.

    ``decisions`` has ``doc_id``, ``text_key`` and any columns that ``change`` needs, once per pair.
    ``change`` gets a table with ``row`` (a struct of the columns of ``docs``), ``listed`` (true, or null for a
    row that isn't listed after all and has to stay as it is) and those columns, and returns ``row``. The
    result has the columns of ``docs``, whatever their names.
    """
    decisions = staged(decisions.withColumn("listed", F.lit(True)), "decisions")
    place = _place("doc_id", "text_key")
    bitmap = decisions.groupBy(F.floor(place / ROW_BITS).alias("part")).agg(F.bitmap_construct_agg(place % ROW_BITS).alias("bitmap"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    rows = rows.withColumn("place", _place("id", "key")).withColumn("part", F.floor(F.col("place") / ROW_BITS))
    rows = rows.join(F.broadcast(bitmap.select("part", "bitmap")), "part", "left")  # at most BITMAP_BITS / 8 bytes
    byte = F.expr(f"CAST(conv(hex(substring(bitmap, CAST((place % {ROW_BITS}) DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    may_be = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, CAST(place % 8 AS INT))")) != 0, F.lit(False))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("key").eqNullSafe(F.col("text_key"))
    concerned = rows.where(may_be).select("row", "id", "key").join(decisions, same, "left")
    return rows.where(~may_be).select("row").union(change(concerned).select("row")).select("row.*")


def drop_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``gone`` lists by ``doc_id`` and ``text_key``."""
    return change_rows(docs, gone.select("doc_id", "text_key").distinct(), lambda rows: rows.where("listed IS NULL"))
