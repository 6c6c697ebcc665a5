"""Jobs that bring the product export, the stored features and the stored labels together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.jobs.predictions import _VALID_START
from larder.jobs.sqlparts import CLEANED, FEATURE_COLS, RULES, num
from larder.operators import cleaning
from larder.operators import runs as R
from larder.operators.joins import broadcast_if_small
from larder.plans.merge import merge_delta
from larder.plans.preprocess import has_infinite
from larder.schema import FEATURES
from larder.session import fresh_dir
from larder.sources.store import Store
from larder.sources.tables import read_table

_FINITE = "NOT (" + " OR ".join(f"isinf({f})" for f in FEATURES) + ")"


def merge_delta_export(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Merge a delta export into the stored feature table: known products keep their ids, and products
    that the delta doesn't mention stay."""
    return merge_delta(read_table(spark, root, "product_dump"), store or Store(spark, fresh_dir(spark, "store"), base=root))


MERGE_DELTA_EXPORT_SQL = f"""
WITH n AS (SELECT * FROM ({CLEANED}) c WHERE {_FINITE}),
fresh AS (SELECT * FROM n WHERE code NOT IN (SELECT code FROM feature_rows))
SELECT f.product_id, f.code, {", ".join(f"CASE WHEN n.code IS NULL THEN f.{c} ELSE n.{c} END AS {c}" for c in FEATURES)}
FROM feature_rows f LEFT JOIN n ON n.code = f.code
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM feature_rows) + row_number() OVER (ORDER BY code), code, {FEATURE_COLS} FROM fresh
"""


def labels_as_of_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stored label with the export row of its code that was in force when its run started.

    Only run starts can tell versions of a product apart. So each version is first dealt to the gap
    between two run starts it falls in, and of each gap a code keeps its last version. What remains per
    code is at most one row for each run, however often the export repeats the code.
    """
    started = R.run_starts(read_table(spark, root, "run_events")).select("run_id", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', started_at)").alias("at"))
    starts = np.array(sorted(r["at"] for r in started.select("at").distinct().collect()), np.int64)  # one number per run

    @F.pandas_udf("int")
    def gap(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, at.to_numpy(np.int64)).astype(np.int32))

    def seconds() -> Column:
        return F.when(F.col("last_modified_t").rlike(r"^[0-9]{1,12}\z"), F.col("last_modified_t")).cast("bigint")

    typed = cleaning.cast_features(read_table(spark, root, "product_dump"), keep=("row_no", "code", "last_modified_t"))
    versions = typed.where(cleaning.passes_rules() & ~has_infinite()).withColumn("modified", seconds()).where("code IS NOT NULL AND modified IS NOT NULL")
    latest = F.max_by(F.struct("row_no", *FEATURES), F.struct("modified", -F.col("row_no")))
    held = versions.withColumn("gap", gap(F.col("modified") * 1_000_000)).where(F.col("gap") < len(starts)).groupBy("code", "gap").agg(latest.alias("version"))
    labels = read_table(spark, root, "predictions").select("run_id", "code", "cluster_id").join(broadcast_if_small(started), "run_id", "left")
    labels = labels.withColumn("gap", F.when(F.col("at").isNotNull(), gap(F.coalesce("at", F.lit(0))))).drop("at").withColumn("is_label", F.lit(True))
    before = Window.partitionBy("code").orderBy("gap", F.col("is_label").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    joined = labels.unionByName(held, allowMissingColumns=True).withColumn("known", F.last("version", ignorenulls=True).over(before))
    return joined.where("is_label").select("run_id", "code", "cluster_id", "known.row_no", *[F.col(f"known.{f}").alias(f) for f in FEATURES])


LABELS_AS_OF_RUN_SQL = f"""
WITH starts AS (SELECT run_id, arg_min(event_at, seq) AS at FROM run_events WHERE {_VALID_START} GROUP BY run_id),
v AS (SELECT d.*, make_timestamp(t.s * 1000000) AS modified FROM (SELECT row_no, code, {", ".join(f"{num(f)} AS {f}" for f in FEATURES)} FROM product_dump) d
      JOIN (SELECT row_no, TRY_CAST(last_modified_t AS BIGINT) AS s FROM product_dump WHERE regexp_full_match(last_modified_t, '[0-9]+')) t USING (row_no)
      WHERE {RULES} AND {_FINITE})
SELECT p.run_id, p.code, p.cluster_id, v.row_no, {", ".join(f"v.{f}" for f in FEATURES)}
FROM predictions p LEFT JOIN starts s ON s.run_id = p.run_id LEFT JOIN v ON v.code = p.code AND v.modified <= s.at
QUALIFY row_number() OVER (PARTITION BY p.run_id, p.code ORDER BY v.modified DESC NULLS LAST, v.row_no) = 1
"""


def barcode(code: str) -> Column:
    """The one spelling of a barcode: 13 digits or 14, without white space around them. Null for codes
    that are no barcodes: the digits, weighted 1 and 3 by turns from the right, must add up to tens."""
    bare = F.regexp_extract(code, r"^\p{IsWhite_Space}*([0-9]{1,14})\p{IsWhite_Space}*\z", 1)
    full = F.lpad(bare, 14, "0")
    total = sum((F.substring(full, i, 1).try_cast("int") * (3 if i % 2 else 1) for i in range(1, 15)), F.lit(0))
    valid = (bare != "") & (full != "0" * 14) & (total % 10 == 0)
    return F.when(valid, F.when(F.startswith(full, F.lit("0")), F.substring(full, 2, 13)).otherwise(full))


def unify_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every code in the export, the stored features or the labels, with the barcode it spells, how many
    rows each table has under it and how many spellings that barcode has."""
    tables = {"export_rows": "product_dump", "stored_rows": "feature_rows", "label_rows": "predictions"}
    counts = [read_table(spark, root, t).where("code IS NOT NULL").groupBy("code").agg(F.count("*").alias(c)) for c, t in tables.items()]
    merged = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    codes = merged.groupBy("code").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in tables]).withColumn("barcode", barcode("code"))
    spellings = codes.where("barcode IS NOT NULL").groupBy("barcode").agg(F.count("*").alias("spellings"))
    named = codes.where("barcode IS NOT NULL").join(spellings, "barcode")
    return named.unionByName(codes.where("barcode IS NULL"), allowMissingColumns=True).select("code", "barcode", *tables, "spellings")


_CHECKED = " + ".join(f"substr(full14, {i}, 1)::INT * {3 if i % 2 else 1}" for i in range(1, 15))
UNIFY_BARCODES_SQL = f"""
WITH u AS (SELECT code, 1 AS e, 0 AS s, 0 AS l FROM product_dump UNION ALL SELECT code, 0, 1, 0 FROM feature_rows UNION ALL SELECT code, 0, 0, 1 FROM predictions),
c AS (SELECT code, sum(e)::BIGINT AS export_rows, sum(s)::BIGINT AS stored_rows, sum(l)::BIGINT AS label_rows FROM u WHERE code IS NOT NULL GROUP BY code),
b AS (SELECT *, CASE WHEN regexp_full_match(code, ' *[0-9]{{1,14}} *') THEN lpad(trim(code), 14, '0') END AS full14 FROM c),
n AS (SELECT *, CASE WHEN full14 <> repeat('0', 14) AND ({_CHECKED}) % 10 = 0
        THEN CASE WHEN full14[1] = '0' THEN full14[2:] ELSE full14 END END AS barcode FROM b)
SELECT code, barcode, export_rows, stored_rows, label_rows, CASE WHEN barcode IS NOT NULL THEN count(*) OVER (PARTITION BY barcode) END AS spellings FROM n
"""


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per source of scoring requests and feature: how far its values lie from those that models are
    trained on, as the greatest distance between both cumulative distributions, and both means.

    Equal values are counted together first. Each sent value then needs only the share of stored values up
    to it and below it, so no source is compared with the stored rows one by one.
    """

    def long(df: DataFrame, *keys: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
        return df.select(*keys, pairs.alias("p")).select(*keys, "p.*").where(~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf")))

    requests = read_table(spark, root, "score_requests")
    features = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    sent = long(requests, "source").groupBy("source", "feature", "value").agg(F.count("*").alias("n"))
    stored = long(read_table(spark, root, "feature_rows").dropna(subset=list(FEATURES))).groupBy("feature", "value").agg(F.count("*").alias("m"))
    totals = stored.groupBy("feature").agg(F.sum("m").alias("all_stored"), (F.sum(F.col("m") * F.col("value")) / F.sum("m")).alias("mean_stored"))
    # stored rows up to each value that occurs on either side
    values = stored.unionByName(sent.select("feature", "value").distinct(), allowMissingColumns=True).groupBy("feature", "value").agg(F.coalesce(F.sum("m"), F.lit(0)).alias("m"))
    up_to = values.withColumn("stored_to", F.sum("m").over(Window.partitionBy("feature").orderBy("value")))
    own = Window.partitionBy("source", "feature")
    steps = sent.withColumn("sent_to", F.sum("n").over(own.orderBy("value"))).withColumn("all_sent", F.sum("n").over(own))
    steps = steps.join(up_to, ["feature", "value"]).join(F.broadcast(totals), "feature", "left")  # one row per feature
    at = F.abs(F.col("sent_to") / F.col("all_sent") - F.col("stored_to") / F.col("all_stored"))
    below = F.abs((F.col("sent_to") - F.col("n")) / F.col("all_sent") - (F.col("stored_to") - F.col("m")) / F.col("all_stored"))
    found = steps.groupBy("source", "feature").agg(
        F.sum("n").alias("requests"), F.max(F.greatest(at, below)).alias("distance"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean_sent")
    )
    every = requests.select("source").distinct().join(F.broadcast(features), F.lit(True)).join(F.broadcast(totals), "feature", "left")
    joined = every.withColumnRenamed("source", "name").join(found.withColumnRenamed("feature", "f"), F.col("name").eqNullSafe(F.col("source")) & (F.col("feature") == F.col("f")), "left")
    return joined.select(F.col("name").alias("source"), "feature", F.coalesce("requests", F.lit(0)).alias("requests"), "distance", "mean_sent", "mean_stored")


_LONG_SENT = " UNION ALL ".join(f"SELECT source, '{f}' AS feature, {f} AS v FROM score_requests WHERE isfinite({f})" for f in FEATURES)
_LONG_STORED = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS v FROM ok WHERE isfinite({f})" for f in FEATURES)
REQUEST_DRIFT_SQL = f"""
WITH ok AS (SELECT * FROM feature_rows WHERE {" AND ".join(f"{f} IS NOT NULL" for f in FEATURES)}),
s AS ({_LONG_SENT}), t AS ({_LONG_STORED}),
x AS (SELECT feature, v FROM s UNION SELECT feature, v FROM t),
tc AS (SELECT x.feature, x.v, count(t.v) AS n FROM x LEFT JOIN t ON t.feature = x.feature AND t.v <= x.v GROUP BY ALL),
sc AS (SELECT k.source, x.feature, x.v, count(s.v) AS n FROM x CROSS JOIN (SELECT DISTINCT source FROM score_requests) k
       LEFT JOIN s ON s.source = k.source AND s.feature = x.feature AND s.v <= x.v GROUP BY ALL),
ts AS (SELECT feature, count(*) AS n, avg(v) AS mean FROM t GROUP BY ALL), ss AS (SELECT source, feature, count(*) AS n, avg(v) AS mean FROM s GROUP BY ALL)
SELECT ss.source, ss.feature, ss.n AS requests, max(abs(sc.n / ss.n - tc.n / ts.n)) AS distance, any_value(ss.mean) AS mean_sent, any_value(ts.mean) AS mean_stored
FROM ss JOIN ts USING (feature) JOIN sc ON sc.source = ss.source AND sc.feature = ss.feature JOIN tc ON tc.feature = sc.feature AND tc.v = sc.v GROUP BY ss.source, ss.feature, ss.n
"""
