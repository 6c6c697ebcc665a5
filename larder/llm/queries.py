"""Corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import contamination
from larder.llm.fill_in_middle import move_middles, store_frames, with_digests
from larder.llm.ngram_join import similar_documents
from larder.llm.packing import pack_documents
from larder.llm.personal_data import find_personal_data
from larder.llm.quality_model import judge_quality
from larder.llm.secrets import find_secrets
from larder.llm.suffix_dedup import remove_repeats
from larder.llm.topk_search import integer_weights, top_k
from larder.llm.url_filter import declared_links, filter_urls
from larder.sources.tables import read_table

#: Host, path and action of the crawl's standing URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The packing vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be crawled, by its own rule or that of its aliases."""
    pages = read_table(spark, root, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return filter_urls(pages, rules, declared_links(pages))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("hit_words", "text_key")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by exact inner product."""
    vectors = integer_weights(read_table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, and whether they look live or are widely copied examples."""
    return find_secrets(read_table(spark, root, "documents")).drop("live", "text_key")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long passages that occur elsewhere."""
    return remove_repeats(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    return find_personal_data(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return similar_documents(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labels."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels").select("doc_id", F.col("quality")))


def moved_middles(spark: SparkSession, root: str) -> DataFrame:
    """Each document as a fill-in-the-middle training text, by its hash and that of its restored original."""
    return with_digests(move_middles(store_frames(read_table(spark, root, "documents"))))
