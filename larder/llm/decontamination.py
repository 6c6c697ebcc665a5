"""Benchmark decontamination: find test passages in training text and take them out.

A window is ``WINDOW`` consecutive words of a benchmark item (all words of a shorter item). The
distinct windows are broadcast in slices of bounded size. Documents are scanned in two steps:
any window covers a whole block of about half its length when the document is cut into such
blocks, so one hash lookup per block finds the places worth a look, and only there are full
windows compared. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import change_rows, drop_rows
from larder.llm.staging import staged

WINDOW = 13
#: Benchmark text held by one broadcast; a larger benchmark is scanned slice by slice.
SLICE_BYTES = 16 << 20

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaced(text: str) -> Column:
    """The words of a text, each followed by one space; empty when it has none."""
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _GAPS, " "))
    return F.when(words == "", "").otherwise(F.concat(words, F.lit(" ")))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, _LETTERS, _LETTERS.lower())


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``window`` (words with a space after each), ``length`` in
    words, and ``items``, the ids of the items it occurs in."""
    words = benchmark.select("item_id", F.split(F.rtrim(_ascii_lower(_spaced("text"))), " ").alias("words")).where("words[0] <> ''")
    starts = words.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).withColumn(
        "at", F.explode(F.expr("sequence(1, size(words) - length + 1)"))
    )
    text = F.concat(F.array_join(F.slice("words", F.col("at"), F.col("length")), " "), F.lit(" "))
    return starts.select("item_id", "length", text.alias("window")).groupBy("window", "length").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Places where windows of one length occur: word number ``at`` (from 0), ``length``, ``items``."""
    half = (length + 1) // 2
    blocks = windows.select(
        F.explode(F.expr(f"transform(sequence(1, {half}), i -> concat(array_join(slice(split(lower(window), ' '), i, {half}), ' '), ' '))")).alias("block")
    ).distinct()
    # lower() also folds letters beyond A-Z, so blocks may match too often, never too rarely
    cut = docs.select(
        "doc_id", "text_key", "spaced", F.posexplode(F.regexp_extract_all(F.lower("spaced"), F.lit(f"(?:[^ ]++ ){{{half}}}"), F.lit(0))).alias("number", "block")
    )
    near = cut.join(F.broadcast(blocks), "block", "left_semi")
    first = F.col("number") * half
    places = near.select(
        "doc_id", "text_key", F.split(_ascii_lower(F.col("spaced")), " ").alias("words"), F.explode(F.sequence(F.greatest(first - half + 1, F.lit(0)), first)).alias("at")
    ).select("doc_id", "text_key", "at", F.concat(F.array_join(F.slice("words", F.col("at") + 1, length), " "), F.lit(" ")).alias("window"))
    return places.join(F.broadcast(windows), "window").select("doc_id", "text_key", "at", "length", "items")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` (items with an occurring window), ``items_sha256`` (their ids sorted as
    strings and joined with commas), ``contaminated`` (hits make up a twentieth of the words or
    more), ``hit_words``, the numbers of the hit words from 0, and ``text_key``, a hash of the text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. A null text has no words, so no hits. Repeated documents are judged row
    by row, repeated items count by id; an item without an id marks words but is not counted. With
    an empty benchmark nothing is hit.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _spaced("text").alias("spaced"))
    windows = staged(benchmark_windows(benchmark), "windows")
    sizes = windows.groupBy("length").agg(F.sum(F.octet_length("window")).alias("bytes")).collect()  # at most WINDOW rows
    found = []
    for length, size in sizes:
        slices = size // SLICE_BYTES + 1
        for i in range(slices):
            part = windows.where((F.col("length") == length) & (F.pmod(F.xxhash64("window"), F.lit(slices)) == i))
            found.append(_hits(rows, part, length))
    n_words = F.length("spaced") - F.length(F.replace("spaced", F.lit(" ")))
    counted = rows.select("doc_id", "text_key", n_words.cast("long").alias("n_words"))
    if found:
        hits = (
            reduce(DataFrame.union, found)
            .groupBy("doc_id", "text_key")
            .agg(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(at, at + length - 1)"))))).alias("hit_words"),
                F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
            )
        )
        hits = staged(hits, "hits").withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
        counted = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    else:
        counted = counted.withColumns({"hit_words": F.lit(None).cast("array<int>"), "items": F.lit(None).cast("array<string>")})
    n_hit = F.coalesce(F.array_size("hit_words"), F.lit(0))
    items = F.sort_array(F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>")))
    return counted.withColumns({"n_hit": n_hit.cast("long"), "named": items}).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("named").cast("long").alias("n_items"),
        F.sha2(F.array_join("named", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "hit_words",
        "text_key",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark text, with its own columns.

    ``remove="documents"`` drops contaminated documents and leaves the others as they are.
    ``remove="spans"`` keeps every document and cuts the hit words, with the gaps after them.
    Each text is judged by itself, also if rows share a ``doc_id`` or have none.
    """
    report = contamination(docs, benchmark).where("n_hit > 0")
    if remove == "documents":
        return drop_rows(docs, report.where("contaminated"))
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")
    pieces = F.regexp_extract_all("row.text", F.lit(f"{_WORD}(?:{_GAPS})?"), F.lit(0))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "hit_words")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("pieces", i)), "")
    left = F.concat(F.regexp_extract("row.text", f"^{_GAPS}", 0), kept)

    def cut(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("pieces", F.when(F.col("listed"), pieces))
        return rows.select(F.col("row").withField("text", F.when(F.col("listed"), left).otherwise(F.col("row.text"))).alias("row"))

    return change_rows(docs, report.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", "hit_words"), cut)
