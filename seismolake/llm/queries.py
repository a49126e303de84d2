"""Each operator applied to its whole table, with the settings it has in production.

Every function takes ``(spark, data_dir)`` and reads Parquet tables named
``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import (
    byte_bpe,
    conversations,
    decontamination,
    exact_duplicates,
    filter_audit,
    language,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation at its fullest, as training text."""
    return conversations.render_conversations(_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest, and all spans."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the edits between them."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    return byte_bpe.token_counts(_table(spark, data_dir, "documents"), limit=1024)


def near_duplicates_by_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by sets of two-word shingles at 0.8 or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=2, percent=80)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the line-first quality rules."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = _table(spark, data_dir, "documents")
    found = language.identify_language(documents, documents.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds."""
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    found = toxicity.score_toxicity(_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encode_digests(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the one with the largest id stays."""
    return exact_duplicates.exact_duplicate_groups(_table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters do at each step of each order, by language.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals.
    D: symbols of markup. E: the text of an earlier document. Lost are documents
    labelled as good, and as toxic.
    """
    labels = _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(F.coalesce("text", F.lit("")))
    part, marks = F.coalesce("lang", F.lit("")), ["good", "toxic"]
    counts = filter_audit.count_failures(_table(spark, data_dir, "documents"), failures, "doc_id", "text", part, labels, marks)
    return filter_audit.audit_orders(counts, "ABCDE", marks)
