"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import decontaminate
from larder.llm.ngram_join import similar_documents
from larder.llm.packing import pack_documents
from larder.llm.quality_model import judge_quality
from larder.llm.queries import tokenizer_file
from larder.llm.rows import change_rows, drop_rows, text_key
from larder.llm.secrets import redact_secrets
from larder.llm.staging import staged
from larder.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each judged by its own text."""
    return drop_rows(docs, judge_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id, then the smallest
    hash of its text.

    Texts that share an id are judged each, and of rows with the same id and text one stays.
    Documents without an id all stay.
    """
    row = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL")
    found = similar_documents(named.select(row.alias("doc_id"), "text"))
    classes = found.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("class_id"), F.count("*").alias("n"))
    names = named.select("doc_id", text_key().alias("text_key"), row.alias("key")).distinct()
    members = staged(classes.join(names, "key"), "class_members")
    firsts = staged(members.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.sum("n").alias("rows")).where("rows > 1").drop("rows"), "class_firsts")
    is_first = F.struct("doc_id", "key") == F.col("first")
    settled = members.join(firsts, "class_id").where(~is_first | (F.col("n") > 1)).select("doc_id", "text_key", is_first.alias("is_first"))

    def one_row(rows: DataFrame) -> DataFrame:
        repeated = rows.where("is_first").groupBy("doc_id", "text_key").agg(F.first("row").alias("row"))
        return rows.where("listed IS NULL").select("row").union(repeated.select("row"))

    return change_rows(docs, settled, one_row)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; each is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
