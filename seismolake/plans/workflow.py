"""Workflows that chain the jobs in one session.

``raw_to_gold`` runs transform, register, quality and publish in order; an
exception in a step stops the later ones, while quality findings are only
reported.  ``enrich_and_transform`` stores new weather records before
rebuilding the processed dataset from all stored records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seismolake.operators.quality import quality_report
from seismolake.plans.enrich import run_enrichment
from seismolake.plans.publish import publish_gold
from seismolake.plans.transform import read_processed, transform_processed
from seismolake.sources.catalog import catalog_register
from seismolake.sources.weather_store import read_store


@dataclass
class GoldTarget:
    """Where the workflow registers processed data and publishes gold."""

    processed_path: str
    database: str
    processed_name: str
    gold_table: str
    gold_location: str
    database_location: str | None = None


@dataclass
class WorkflowResult:
    processed_table: str
    quality: list
    gold: DataFrame


def raw_to_gold(spark: SparkSession, parsed: DataFrame, records: DataFrame, target: GoldTarget) -> WorkflowResult:
    """Transform -> register -> quality report -> publish, in this order.

    The quality report is collected (it has ten rows) so it is produced
    before publishing starts; its findings never stop the run.
    """
    transform_processed(spark, parsed, records, target.processed_path)
    table = catalog_register(
        spark, target.processed_path, target.database, target.processed_name, target.database_location
    )
    report = quality_report(read_processed(spark, target.processed_path), spark).collect()
    gold = publish_gold(spark, read_processed(spark, target.processed_path), target.gold_table, target.gold_location)
    return WorkflowResult(table, report, gold)


def enrich_and_transform(
    spark: SparkSession,
    parsed: DataFrame,
    records: DataFrame,
    responses: DataFrame,
    as_of,
    store_path: str,
    processed_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Store new weather records, then rebuild processed from all stored records,
    old and new. Returns ``(processed rows read back, enrichment summary)``."""
    _, summary = run_enrichment(spark, parsed, records, responses, as_of, store_path)
    all_records = records.select("object_key", "written_at", "body").unionByName(read_store(spark, store_path))
    processed = transform_processed(spark, parsed, all_records, processed_path)
    return processed, summary


def daily_cycle(
    spark: SparkSession,
    polls: DataFrame,
    lines: DataFrame,
    records: DataFrame,
    responses: DataFrame,
    as_of,
    raw_path: str,
    store_path: str,
    target: GoldTarget,
) -> DataFrame:
    """One day of operation: ingest the polls of the 24 hours ending at the clock, enrich the newest
    arrival day, then transform all lines with all stored records, register,
    check and publish. What was ingested below ``raw_path`` counts as landed too.

    Returns one row for each number that a step reports; a type check reports
    its ``finding`` as text instead."""
    import datetime as dt

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from seismolake.functions.time import utc_timestamp
    from seismolake.plans.enrich import latest_day_lines
    from seismolake.plans.ingest import job_ingest
    from seismolake.sources.raw_lines import parse_feed_lines, read_line_files

    clock = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    day_polls = polls.where(
        (F.col("requested_at") > utc_timestamp(clock - dt.timedelta(days=1)))
        & (F.col("requested_at") <= utc_timestamp(clock))
    )
    _, ingest = job_ingest(spark, day_polls, raw_path)
    # Each run reads back all that was ever delivered; this run's part is what its polls hold.
    ingested = ingest.agg(F.sum("ingested")).first()[0] or 0
    landed = read_line_files(spark, raw_path)
    lines = lines.select(*landed.columns).unionByName(landed)
    day_lines = parse_feed_lines(latest_day_lines(lines, clock))
    _, summary = run_enrichment(
        spark, day_lines, records, responses, clock, store_path, narrow_to_event_dates=True
    )
    enriched = summary.first()
    all_records = records.select("object_key", "written_at", "body").unionByName(read_store(spark, store_path))
    result = raw_to_gold(spark, parse_feed_lines(lines), all_records, target)
    numbers = [
        ("ingest", "features_delivered", ingested),
        ("ingest", "polls_with_features", ingest.where(F.col("status") == 200).count()),
        ("enrich", "status", enriched["status"]),
        ("enrich", "enriched", enriched["enriched"]),
        ("enrich", "skipped", enriched["skipped"]),
        ("transform", "processed_rows", read_processed(spark, target.processed_path).count()),
        *[("quality", f"{r['check']}:{r['subject']}", int(r["value"])) for r in result.quality if r["check"] != "type"],
        ("publish", "gold_rows", result.gold.count()),
    ]
    types = [("quality", f"type:{r['subject']}", None, r["value"]) for r in result.quality if r["check"] == "type"]
    schema = T.StructType(
        [
            T.StructField("step", T.StringType()),
            T.StructField("measure", T.StringType()),
            T.StructField("value", T.LongType()),
            T.StructField("finding", T.StringType()),
        ]
    )
    return spark.createDataFrame([*((*row, None) for row in numbers), *types], schema)
