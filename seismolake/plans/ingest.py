"""Ingest job: feed poll responses to raw event lines filed by arrival date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seismolake.sources.feed import feature_explode, ingest_summary, read_delivery, write_delivery


def job_ingest(spark: SparkSession, polls: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Append every feature of every successful poll as one JSON line below ``path``
    (folders per arrival date) and return ``(delivered rows read back, per-poll summary)``.

    Failures raise instead of being reported as a status.
    """
    write_delivery(feature_explode(polls), path, f"run-{uuid.uuid4().hex}")
    return read_delivery(spark, path), ingest_summary(polls)
