"""Cleaning jobs over the raw product export (``product_dump``).

Each function takes a SparkSession and the folder holding the input tables and returns the
job's result as a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import parse_number
from larder.functions.predicates import at_most, any_positive, complete, non_negative, sum_at_most, valid_key
from larder.jobs.sqlparts import (
    ANY_POSITIVE,
    CLEANED,
    COMPLETE,
    MACRO_OK,
    MACRO_TOTAL,
    NON_NEGATIVE,
    RULES,
    SUGAR_OK,
    TYPED_DUMP,
    VALID_KEY,
    num,
)
from larder.operators import cleaning
from larder.plans.preprocess import has_infinite
from larder.schema import FEATURES, MACRO_PARTS, MACRO_SUM_BOUND
from larder.session import fresh_dir
from larder.sources.tables import read_table


def _typed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return cleaning.cast_features(read_table(spark, root, "product_dump"), strict=strict)


def valid_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows whose code can serve as a key: present and at most 64 characters."""
    return read_table(spark, root, "product_dump").filter(valid_key()).select("row_no", "code")


VALID_CODE_ROWS_SQL = f"SELECT row_no, code FROM product_dump WHERE {VALID_KEY}"


def dedup_by_code(spark: SparkSession, root: str) -> DataFrame:
    """One export row per exact code, the earliest, after dropping unusable codes."""
    return cleaning.dedup(read_table(spark, root, "product_dump"))


DEDUP_BY_CODE_SQL = (
    "SELECT * FROM product_dump WHERE row_no IN "
    f"(SELECT min(row_no) FROM product_dump WHERE {VALID_KEY} GROUP BY code)"
)


def cast_dump_columns(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Key and the seven features of every export row, features parsed to double."""
    return _typed(spark, root, strict)


CAST_DUMP_COLUMNS_SQL = TYPED_DUMP


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows whose seven features are all present (NaN counts as missing)."""
    return _typed(spark, root).filter(complete(FEATURES))


DROP_INCOMPLETE_SQL = f"SELECT * FROM ({TYPED_DUMP}) t WHERE {COMPLETE}"


def non_negative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows whose seven features are all >= 0."""
    return _typed(spark, root).filter(non_negative(FEATURES))


NON_NEGATIVE_ROWS_SQL = f"SELECT * FROM ({TYPED_DUMP}) t WHERE {NON_NEGATIVE}"


def not_all_zero(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with at least one feature above zero."""
    return _typed(spark, root).filter(any_positive(FEATURES))


NOT_ALL_ZERO_SQL = f"SELECT * FROM ({TYPED_DUMP}) t WHERE {ANY_POSITIVE}"


def sugar_within_carbs(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows whose sugars do not exceed carbohydrates."""
    typed = cleaning.cast_features(
        read_table(spark, root, "product_dump"), features=["sugars_100g", "carbohydrates_100g"]
    )
    return typed.filter(at_most("sugars_100g", "carbohydrates_100g"))


SUGAR_WITHIN_CARBS_SQL = (
    f"SELECT row_no, code, {num('sugars_100g')} AS sugars_100g, "
    f"{num('carbohydrates_100g')} AS carbohydrates_100g FROM product_dump "
    f"WHERE coalesce({num('sugars_100g')} <= {num('carbohydrates_100g')}, false)"
)


def macro_sum_bound(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose fat + carbohydrates + proteins is at most 100 g per 100 g, with the total."""
    typed = cleaning.cast_features(read_table(spark, root, "product_dump"), features=MACRO_PARTS)
    return (
        typed.filter(sum_at_most(MACRO_PARTS, MACRO_SUM_BOUND))
        .transform(cleaning.with_total)
        .select("row_no", "code", "total")
    )


MACRO_SUM_BOUND_SQL = f"SELECT row_no, code, {MACRO_TOTAL} AS total FROM ({TYPED_DUMP}) t WHERE {MACRO_OK}"


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The six cleaning steps in their fixed order: one clean typed row per product."""
    return cleaning.clean(_typed(spark, root))


CLEAN_PRODUCTS_SQL = CLEANED


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows remaining after each cleaning step."""
    return cleaning.funnel_rows(cleaning.typed_funnel_counts(_typed(spark, root)))


_STEP_CONDS = [
    "true",
    "kept",
    f"kept AND ({COMPLETE})",
    f"kept AND ({COMPLETE}) AND ({NON_NEGATIVE})",
    f"kept AND ({COMPLETE}) AND ({NON_NEGATIVE}) AND ({ANY_POSITIVE})",
    f"kept AND ({COMPLETE}) AND ({NON_NEGATIVE}) AND ({ANY_POSITIVE}) AND {SUGAR_OK}",
    f"kept AND {RULES}",
]
_STEPS = ["raw", "duplicates", "nulls", "negative", "zeros", "sugar_gt_carbs", "macro_sum"]
_TAGGED = (
    f"SELECT t.*, t.row_no IN (SELECT min(row_no) FROM product_dump WHERE {VALID_KEY} GROUP BY code) "
    f"AS kept FROM ({TYPED_DUMP}) t"
)

CLEANING_FUNNEL_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS position, '{s}' AS step, count(*) FILTER (WHERE {c})::BIGINT AS rows FROM ({_TAGGED}) x"
    for i, (s, c) in enumerate(zip(_STEPS, _STEP_CONDS))
)

QUARANTINE_REJECTED_ROWS_SQL = (
    "SELECT row_no, code, CASE WHEN NOT kept THEN 'duplicates' "
    f"WHEN NOT ({COMPLETE}) THEN 'nulls' WHEN NOT ({NON_NEGATIVE}) THEN 'negative' "
    f"WHEN NOT ({ANY_POSITIVE}) THEN 'zeros' WHEN NOT {SUGAR_OK} THEN 'sugar_gt_carbs' "
    f"ELSE 'macro_sum' END AS step FROM ({_TAGGED}) x WHERE NOT (kept AND {RULES})"
)


def quarantine_rejected_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every export row the cleaning drops, tagged with the first step that drops it.

    The quarantined raw rows (all export columns plus ``step``) are written as parquet to
    ``target`` (a fresh folder by default); the result lists row_no, code and step.
    """
    raw = read_table(spark, root, "product_dump")
    # Parse into temporary names so the raw text of every column rides through the one tagging
    # join (a single shuffle of the export) and is written unchanged.
    parsed = raw.select("*", *[parse_number(f).alias(f"_num_{f}") for f in FEATURES])
    typed = parsed.select(
        *[F.col(c).alias(f"_raw_{c}") if c in FEATURES else F.col(c) for c in raw.columns],
        *[F.col(f"_num_{f}").alias(f) for f in FEATURES],
    )
    dropped = cleaning.tag_steps(typed).filter(F.col("fail_pos") < len(_STEPS))
    full = dropped.select(
        *[F.col(f"_raw_{c}").alias(c) if c in FEATURES else F.col(c) for c in raw.columns],
        cleaning.step_name(F.col("fail_pos")).alias("step"),
    )
    target = target or fresh_dir(spark, "quarantine")
    full.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("row_no", "code", "step")


def code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes on several export rows whose parsed nutrition values differ.

    Two aggregations, both pre-aggregated map side: distinct (code, value tuple) pairs, then
    per code. A hot in-store code collapses to its few distinct tuples before any shuffle.
    """
    typed = _typed(spark, root).filter(valid_key())
    # Spark's grouping treats null = null and NaN = NaN, as a tuple comparison here must.
    per_tuple = typed.groupBy("code", *FEATURES).agg(
        F.count("*").alias("n"), F.min("row_no").alias("first_row_no")
    )
    per_code = per_tuple.groupBy("code").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("variants"),
        F.min("first_row_no").alias("first_row_no"),
    )
    return per_code.filter((F.col("rows") >= 2) & (F.col("variants") >= 2))


CODE_CONFLICTS_SQL = (
    "SELECT code, count(*)::BIGINT AS rows, count(DISTINCT (" + ", ".join(
        f"coalesce(CASE WHEN isnan({f}) THEN 'nan' ELSE {f}::VARCHAR END, 'null')" for f in FEATURES
    ) + "))::BIGINT AS variants, min(row_no) AS first_row_no "
    f"FROM ({TYPED_DUMP}) t WHERE {VALID_KEY} GROUP BY code "
    "HAVING count(*) >= 2 AND variants >= 2"
)


def top_repeated_codes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` codes carrying the most export rows, with their share of all rows.

    Counting is a partially aggregated groupBy; the top ``n`` is a bounded TakeOrderedAndProject.
    """
    dump = read_table(spark, root, "product_dump").select("code")
    counts = dump.filter(F.col("code").isNotNull()).groupBy("code").agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("code").asc()).limit(n)
    all_rows = dump.count()
    # rank over the n kept rows only: a bounded single-partition window
    w = Window.orderBy(F.col("rows").desc(), F.col("code").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "code",
        F.col("rows").cast("bigint"),
        (F.col("rows") / F.lit(float(all_rows) if all_rows else None)).alias("share"),
    )


TOP_REPEATED_CODES_SQL = (
    "SELECT row_number() OVER (ORDER BY count(*) DESC, code)::INT AS rank, code, count(*)::BIGINT AS rows, "
    "count(*) / (SELECT count(*) FROM product_dump) AS share FROM product_dump WHERE code IS NOT NULL "
    "GROUP BY code ORDER BY rows DESC, code LIMIT 20"
)


def unparsable_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per raw feature column: values present, unparsable, NaN, infinite and negative."""
    dump = read_table(spark, root, "product_dump")
    aggs = []
    for f in FEATURES:
        v = parse_number(f)
        aggs += [
            F.count(F.col(f)).alias(f"{f}__present"),
            F.count_if(F.col(f).isNotNull() & v.isNull()).alias(f"{f}__unparsable"),
            F.count_if(F.isnan(v)).alias(f"{f}__nan"),
            F.count_if(v.isin(float("inf"), float("-inf"))).alias(f"{f}__infinite"),
            F.count_if((v < 0) & ~v.isin(float("-inf"))).alias(f"{f}__negative"),
        ]
    wide = dump.agg(*aggs)
    stack = ", ".join(
        f"'{f}', {f}__present, {f}__unparsable, {f}__nan, {f}__infinite, {f}__negative" for f in FEATURES
    )
    return wide.selectExpr(
        f"stack({len(FEATURES)}, {stack}) as (column_name, present, unparsable, nan, infinite, negative)"
    ).select(
        "column_name",
        *[F.col(c).cast("bigint") for c in ["present", "unparsable", "nan", "infinite", "negative"]],
    )


UNPARSABLE_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count({f})::BIGINT AS present, "
    f"count(*) FILTER (WHERE {f} IS NOT NULL AND {num(f)} IS NULL)::BIGINT AS unparsable, "
    f"count(*) FILTER (WHERE isnan({num(f)}))::BIGINT AS nan, "
    f"count(*) FILTER (WHERE isinf({num(f)}))::BIGINT AS infinite, "
    f"count(*) FILTER (WHERE {num(f)} < 0 AND NOT isinf({num(f)}))::BIGINT AS negative FROM product_dump"
    for f in FEATURES
)


def _first_country() -> Column:
    first = F.trim(F.element_at(F.split(F.col("countries"), ","), 1))
    return F.coalesce(F.when(first != "", first), F.lit("unknown"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Export rows the cleaning drops, counted per first failing step and per country (the first
    entry of the row's country list, 'unknown' when missing), to find the sources that send the
    dirtiest data."""
    raw = read_table(spark, root, "product_dump")
    typed = cleaning.cast_features(raw, keep=("row_no", "code", "countries"))
    tagged = cleaning.tag_steps(typed)
    return (
        tagged.filter(F.col("fail_pos") < len(_STEPS))
        .groupBy(cleaning.step_name(F.col("fail_pos")).alias("step"), _first_country().alias("country"))
        .agg(F.count("*").alias("rows"))
    )


QUARANTINE_SUMMARY_SQL = (
    "WITH q AS (" + QUARANTINE_REJECTED_ROWS_SQL + "), "
    "c AS (SELECT row_no, coalesce(nullif(trim(split_part(countries, ',', 1)), ''), 'unknown') AS country "
    "FROM product_dump) SELECT q.step, c.country, count(*)::BIGINT AS rows FROM q JOIN c ON q.row_no = c.row_no "
    "GROUP BY ALL"
)


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a new export would add, change and remove in the stored feature table, by exact code, before
    the table is replaced. Of several stored rows with one code the lowest product_id counts. Products
    with an infinite feature don't enter the table, so they count as missing from the export."""
    new = cleaning.clean(_typed(spark, root)).where(~has_infinite()).select("code", F.struct(*FEATURES).alias("new"))
    stored = read_table(spark, root, "feature_rows")
    old = stored.groupBy("code").agg(F.min("product_id").alias("product_id"), F.min_by(F.struct(*FEATURES), "product_id").alias("old"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in FEATURES]))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_features") > 0, "changed").otherwise("unchanged")
    return (
        new.join(old, "code", "full")
        .withColumn("changed_features", F.when(both, differs).otherwise(F.array().cast("array<string>")))
        .select("code", change.alias("change"), "changed_features", "product_id")
    )


EXPORT_CHANGES_SQL = (
    f"WITH n AS (SELECT * FROM ({CLEANED}) AS c WHERE NOT ({' OR '.join(f'isinf({f})' for f in FEATURES)})), o AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY code ORDER BY product_id) = 1), "
    "j AS (SELECT coalesce(n.code, o.code) AS code, n.code IS NULL AS gone, o.code IS NULL AS fresh, o.product_id, list_filter(["
    + ", ".join(f"CASE WHEN n.{f} IS DISTINCT FROM o.{f} THEN '{f}' END" for f in FEATURES)
    + "], lambda x: x IS NOT NULL) AS d FROM n FULL JOIN o ON n.code = o.code) "
    "SELECT code, CASE WHEN fresh THEN 'added' WHEN gone THEN 'removed' WHEN len(d) > 0 THEN 'changed' ELSE 'unchanged' END AS change, "
    "CASE WHEN fresh OR gone THEN []::VARCHAR[] ELSE d END AS changed_features, product_id FROM j"
)
