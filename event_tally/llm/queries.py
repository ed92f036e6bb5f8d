"""Each operator of the text pipeline, applied to its whole table.

Every function takes the session and the folder that holds the tables, and
returns a row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    html_text,
    mixing,
    near_dedup,
    ngram_model,
    preference,
    quality,
    repeated_passages,
    sharding,
    token_alignment,
    toxicity,
)

#: Shares of all tokens that the mixed corpus has of each domain.
DOMAIN_TARGETS = {"good": 0.9, "poor": 0.09, "toxic": 0.01}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenisers() -> tuple[token_alignment.Side, token_alignment.Side]:
    """The byte-level and the piece tokeniser in the folder that TOKENIZER_DIR names on each machine."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.byte_level(os.path.join(folder, "byte_bpe_50k.json")), token_alignment.pieces(os.path.join(folder, "piece_bpe_32k.model"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes they decode to."""
    coded = bpe.encode(documents(spark, tables_dir), vocabulary_path())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document of equal text that stays, and how many share the text."""
    docs = documents(spark, tables_dir)
    return exact_dedup.find_copies(docs, exact_dedup.older_half(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned without the held-out fifth of the documents."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near-duplicates, named by the smallest doc_id, and the class's number of rows."""
    return near_dedup.near_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "class_size")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, the fixed base rule, and whether its group's own bounds keep it."""
    return quality.judged(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", "url", html_text.extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shard of eight, nearly equal in bytes, and its slot there."""
    return sharding.sharded(documents(spark, tables_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its tokens, domain posteriors, rate, and copies in the mixed corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    mix, measured = mixing.fit(docs, mixing.label_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")), DOMAIN_TARGETS)
    posteriors = [F.get("_p", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(mix.domains)]
    return mixing.rated(measured, mix).select("row.doc_id", F.col("_n").alias("n_tokens"), *posteriors, F.col("_r").alias("rate"), F.col("_copies").alias("copies"))


def repeated_passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of its text repeats earlier strings, and the digest of the rest."""
    cut = repeated_passages.without_repeats(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability, learned without the held-out seventh of the documents."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    return ngram_model.scores(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score, learned from pairs without the held-out quarter of the documents."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = preference.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), preference.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= preference.BOUND).cast("int"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, order of the five filters and step: what the step removes, and what earlier ones had."""
    failed = filter_audit.failures(documents(spark, tables_dir))
    return filter_audit.interactions(failed, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenisers overlap, and how common the linked pairs are."""
    return token_alignment.aligned(documents(spark, tables_dir), tokenisers)
