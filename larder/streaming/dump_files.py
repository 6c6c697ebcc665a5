"""Export files ingested as they land in a folder, typed by each file's own header.

Landed files hold lines of export files (file_name, line_no, line) in any order. A micro-batch types the
lines whose header is known by then, from this or an earlier micro-batch. Other lines wait in a folder of
the staged table; the micro-batch that brings their header types them with its own. The file source's
checkpoint makes each landed file be read once across restarts, and each micro-batch writes to folders of
its own (overwritten on replay), so the staged table never holds a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import broadcast_if_small
from larder.sources.dump_lines import MAX_BROADCAST_HEADERS, typed_lines
from larder.streaming.common import batch_path, committed_batches, run_available

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
LINE_COLUMNS = ["file_name", "line_no", "line"]
HELD_SCHEMA = "file_name string, line_no int, line string"


def _folders(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """What the micro-batches up to ``before`` wrote under ``root``."""
    done = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, b) for b in done])


def staged_rows(spark: SparkSession, staged_dir: str) -> DataFrame:
    """All typed rows staged so far."""
    return _folders(spark, staged_dir, typed_lines(spark.createDataFrame([], LINES_SCHEMA)).schema)


def waiting_lines(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Lines whose file has not sent its header yet: file_name, line_no, line."""
    held = _folders(spark, f"{staged_dir}/waiting", HELD_SCHEMA)
    known = _folders(spark, f"{staged_dir}/headers", HELD_SCHEMA).select("file_name")
    return held.join(broadcast_if_small(known, MAX_BROADCAST_HEADERS), "file_name", "left_anti")


def dump_files_stream(
    spark: SparkSession,
    source_dir: str,
    staged_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Type the lines of every landed file and append them to the staged table; returns the staged
    rows. Of a header that arrives more than once the first counts."""
    headers_dir, waiting_dir = f"{staged_dir}/headers", f"{staged_dir}/waiting"
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS)
        earlier = _folders(spark, headers_dir, HELD_SCHEMA, before=batch_id)
        arrived = lines.where("line_no = 0").groupBy("file_name").agg(F.lit(0).alias("line_no"), F.min("line").alias("line"))
        arrived.join(earlier.select("file_name"), "file_name", "left_anti").write.mode("overwrite").parquet(batch_path(headers_dir, batch_id))
        new = spark.read.schema(HELD_SCHEMA).parquet(batch_path(headers_dir, batch_id))
        known = new.unionByName(earlier)
        names = broadcast_if_small(known.select("file_name"), MAX_BROADCAST_HEADERS)
        data = lines.where("line_no > 0")
        data.join(names, "file_name", "left_anti").write.mode("overwrite").parquet(batch_path(waiting_dir, batch_id))
        ready = data.join(names, "file_name", "left_semi")
        if not new.isEmpty():
            held = _folders(spark, waiting_dir, HELD_SCHEMA, before=batch_id)
            ready = ready.unionByName(held.join(broadcast_if_small(new.select("file_name"), MAX_BROADCAST_HEADERS), "file_name", "left_semi"))
        needed = known.join(ready.select("file_name").distinct(), "file_name", "left_semi")
        typed_lines(ready.unionByName(needed)).write.mode("overwrite").parquet(batch_path(staged_dir, batch_id))

    run_available(stream.writeStream.foreachBatch(apply), checkpoint)
    return staged_rows(spark, staged_dir)
