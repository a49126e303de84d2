"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written
as Parquet and read again as the next stage's documents. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality
from seismolake.llm.components import free_name, number_rows
from seismolake.session import run_folder


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after the text has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much."""
    return _recounted(quality.clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles: the one with the smallest ``doc_id``, if any has one."""
    row = free_name(docs, "row")
    numbered = number_rows(docs, row)
    groups = near_duplicates.near_duplicate_groups(numbered, key=row, words=5, percent=80).select(row, "component_id")
    ids = numbered.select(row, F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", row)).alias("first")
    kept = ids.join(groups.hint("merge"), row).groupBy("component_id").agg(first).select(F.col("first")[row].alias(row))
    return numbered.join(kept.hint("merge"), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _recounted(personal_data.mask_personal_data(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    tokens = byte_bpe.encode_decode(docs)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
