"""A corpus from raw documents to tokens: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from event_tally.llm.queries import DOMAIN_TARGETS, documents, vocabulary_path
from event_tally.session import written


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(model)("text") < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_first(docs, exact_dedup.older_half(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.keep_first(docs)


def to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the domains' tokens meet their weights."""
    labels = mixing.label_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    mix, measured = mixing.fit(docs, labels, DOMAIN_TARGETS)
    return mixing.mixed(measured, mix)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and token ids of every document, and the digest of the bytes that they decode to."""
    coded = bpe.encode(docs.select("doc_id", "text"), vocabulary_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", to_target_weights),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents table."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
