"""Typing and the ordered cleaning rules of a raw product export.

The steps, in order: ``duplicates`` (usable key, then one row per exact key, the lowest
``order_by``), ``nulls``, ``negative``, ``zeros``, ``sugar_gt_carbs``, ``macro_sum``.
Deduplication comes first and keeps the earliest row whatever its values, so a dirty first copy
beats a clean later one.

Scale notes. Typed rows are deduplicated in a single hash aggregate per key: ``min(order_by)``
picks the survivor and ``min_by(feature, order_by)`` carries its values, all fixed-width buffers,
so partial aggregation collapses a hot key (one in-store code can hold a tenth of all rows) on
the map side and the whole step is one shuffle. Where every dropped row must be listed
(quarantine), survivors are matched back on the unique ``order_by`` column instead, a join key
with no skew. Every later step is a row predicate, so the funnel is one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_number
from larder.functions.predicates import (
    any_positive,
    at_most,
    complete,
    macro_total,
    non_negative,
    sum_at_most,
    valid_key,
)
from larder.schema import (
    CLEANING_STEPS,
    FEATURES,
    KEY,
    MACRO_PARTS,
    MACRO_SUM_BOUND,
    MAX_KEY_LENGTH,
    RAW_RENAMES,
)

ROW_ORDER = "row_no"


def cast_features(
    df: DataFrame,
    features=FEATURES,
    keep=(ROW_ORDER, KEY),
    strict: bool = False,
) -> DataFrame:
    """Keep ``keep`` columns unchanged and parse each feature from text to double."""
    return df.select(*keep, *[parse_number(f, strict).alias(f) for f in features])


def project_features(
    df: DataFrame,
    key: str = KEY,
    renames: dict | None = None,
    strict: bool = False,
    keep=(),
) -> DataFrame:
    """Select the key and the raw feature columns by header name, rename and type them.

    ``renames`` maps raw header names to stored names (the nutrition preset by default). A
    feature is taken from its raw header name, else from its stored name; a feature under
    neither name becomes null.
    """
    renames = renames or RAW_RENAMES
    present = set(df.columns)
    out = [F.col(k) for k in keep] + [F.col(key)]
    for raw, name in renames.items():
        if raw in present:
            src = F.col(f"`{raw}`")
        elif name in present:
            src = F.col(f"`{name}`")
        else:
            src = F.lit(None).cast("string")
        out.append(parse_number(src, strict).alias(name))
    return df.select(*out)


def survivors(df: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, max_len: int = MAX_KEY_LENGTH) -> DataFrame:
    """One ``order_by`` value per usable key: the lowest. Pre-aggregated map side."""
    return (
        df.filter(valid_key(key, max_len))
        .groupBy(key)
        .agg(F.min(order_by).alias(order_by))
        .select(order_by)
    )


def dedup(df: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, max_len: int = MAX_KEY_LENGTH) -> DataFrame:
    """Rows with a usable key, one per exact key: the one with the lowest ``order_by``.

    ``order_by`` must be unique (a row position); every column of the kept row is unchanged.
    """
    keep = survivors(df, key, order_by, max_len)
    return df.join(keep, on=order_by, how="left_semi")


def dedup_typed(
    typed: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, features=FEATURES, max_len: int = MAX_KEY_LENGTH
) -> DataFrame:
    """Typed rows with a usable key, one per exact key (the lowest ``order_by``), in one hash
    aggregate: ``order_by``, ``key`` and the survivor's features, nulls and NaN kept."""
    return (
        typed.filter(valid_key(key, max_len))
        .groupBy(key)
        .agg(F.min(order_by).alias(order_by), *[F.min_by(f, order_by).alias(f) for f in features])
        .select(order_by, key, *features)
    )


def rule_position(features=FEATURES) -> Column:
    """For a deduplicated row: 2 .. 6 for the first row rule it breaks, 7 when it passes all."""
    pos = None
    for i, (_, ok) in enumerate(rule_columns(features), start=2):
        pos = F.when(~ok, F.lit(i)) if pos is None else pos.when(~ok, F.lit(i))
    return pos.otherwise(F.lit(len(CLEANING_STEPS)))


def rule_columns(features=FEATURES) -> list[tuple[str, Column]]:
    """The row rules after deduplication, as (step, passes) pairs in their fixed order."""
    return [
        ("nulls", complete(features)),
        ("negative", non_negative(features)),
        ("zeros", any_positive(features)),
        ("sugar_gt_carbs", at_most("sugars_100g", "carbohydrates_100g")),
        ("macro_sum", sum_at_most(MACRO_PARTS, MACRO_SUM_BOUND)),
    ]


def passes_rules(features=FEATURES) -> Column:
    """All row rules hold."""
    out = F.lit(True)
    for _, c in rule_columns(features):
        out = out & c
    return out


def clean(typed: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, features=FEATURES) -> DataFrame:
    """Apply the six cleaning steps to typed rows: dedup first, then the row rules."""
    return dedup_typed(typed, key, order_by, features).filter(passes_rules(features))


def tag_steps(typed: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, features=FEATURES) -> DataFrame:
    """Every typed row with ``fail_pos``: the position of the first step that drops it
    (1 = duplicates ... 6 = macro_sum), or 7 when the row is kept."""
    keep = survivors(typed, key, order_by).withColumn("_kept", F.lit(True))
    tagged = typed.join(keep, on=order_by, how="left")
    pos = F.when(tagged["_kept"].isNull(), F.lit(1))
    for i, (_, ok) in enumerate(rule_columns(features), start=2):
        pos = pos.when(~ok, F.lit(i))
    return tagged.withColumn("fail_pos", pos.otherwise(F.lit(len(CLEANING_STEPS)))).drop("_kept")


def step_name(pos: Column) -> Column:
    """Step name for a ``fail_pos`` value."""
    return F.element_at(F.array(*[F.lit(s) for s in CLEANING_STEPS]), pos + 1)


def funnel_counts(tagged: DataFrame) -> DataFrame:
    """One row with ``c0`` .. ``c6``: rows remaining after each step."""
    return tagged.agg(
        *[F.count_if(F.col("fail_pos") > i).cast("bigint").alias(f"c{i}") for i in range(len(CLEANING_STEPS))]
    )


def counts_after_dedup(deduped: DataFrame, raw: DataFrame) -> DataFrame:
    """One-row funnel counts from deduplicated rows carrying ``fail_pos`` (2 .. 7) and the raw
    rows (only counted)."""
    n = len(CLEANING_STEPS)
    after = deduped.agg(
        F.lit(0).cast("bigint").alias("c0"),
        *[F.count_if(F.col("fail_pos") > i).cast("bigint").alias(f"c{i}") for i in range(1, n)],
    )
    before = raw.agg(F.count("*").cast("bigint").alias("c0"), *[F.lit(0).cast("bigint").alias(f"c{i}") for i in range(1, n)])
    return after.unionByName(before).agg(*[F.sum(f"c{i}").cast("bigint").alias(f"c{i}") for i in range(n)])


def typed_funnel_counts(typed: DataFrame, key: str = KEY, order_by: str = ROW_ORDER, features=FEATURES) -> DataFrame:
    """The one-row funnel counts straight from typed rows: the raw count plus one aggregate over
    the deduplicated rows (one shuffle in all)."""
    deduped = dedup_typed(typed, key, order_by, features).withColumn("fail_pos", rule_position(features))
    return counts_after_dedup(deduped, typed)


def funnel_rows(counts: DataFrame) -> DataFrame:
    """The one-row counts as seven (position, step, rows) rows."""
    stack = ", ".join(f"{i}, '{s}', c{i}" for i, s in enumerate(CLEANING_STEPS))
    return counts.selectExpr(f"stack({len(CLEANING_STEPS)}, {stack}) as (position, step, rows)").select(
        F.col("position").cast("int"), "step", F.col("rows").cast("bigint")
    )


def funnel(tagged: DataFrame) -> DataFrame:
    """Rows remaining after each step: ``position``, ``step``, ``rows`` (seven rows).

    One aggregate over the tagged rows, then a fixed unpivot of the seven counts.
    """
    return funnel_rows(funnel_counts(tagged))


def quarantine(tagged: DataFrame, key: str = KEY, order_by: str = ROW_ORDER) -> DataFrame:
    """Every dropped row with the first step that drops it."""
    return tagged.filter(F.col("fail_pos") < len(CLEANING_STEPS)).select(
        order_by, key, step_name(F.col("fail_pos")).alias("step")
    )


def with_total(df: DataFrame) -> DataFrame:
    """Adds ``total`` = fat + carbohydrates + proteins, added in that order."""
    return df.withColumn("total", macro_total(MACRO_PARTS))
