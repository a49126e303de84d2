"""Diagnostics of the location and date join and of enrichment coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.events import (
    enrichable_events,
    transformable_events,
    with_event_date,
    with_weather_key,
)
from seismolake.sources.raw_lines import arrival_date
from seismolake.sources.weather_store import weather_normalize, weather_record_scan

CELL = ("latitude", "longitude", "quake_date")


def _weather_cells(records: DataFrame) -> DataFrame:
    return weather_normalize(weather_record_scan(records)).select(
        F.col("weather_latitude").alias("latitude"),
        F.col("weather_longitude").alias("longitude"),
        F.col("weather_date").alias("quake_date"),
    )


def _non_null(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("quake_date").isNotNull())


def join_fanout(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Per (rounded latitude, rounded longitude, date) on either side: events, weather rows
    and the rows their join yields (events x weather rows).

    Both sides are counted per cell before the full outer join, so the join
    sees one row per cell and side however hot the cell is.
    """
    events = _non_null(transformable_events(parsed).select(*CELL)).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("events")
    )
    weather = _non_null(_weather_cells(records)).groupBy(*CELL).agg(F.count(F.lit(1)).alias("weather_rows"))
    joined = events.join(weather, list(CELL), "full_outer")
    return joined.select(
        *CELL,
        F.coalesce(F.col("events"), F.lit(0)).alias("events"),
        F.coalesce(F.col("weather_rows"), F.lit(0)).alias("weather_rows"),
    ).withColumn("joined_rows", F.col("events") * F.col("weather_rows"))


def enrichment_coverage(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Per event date of enrichable lines: lines, distinct weather keys, keys already stored,
    and transformable lines that have at least one weather row in their cell and day."""
    keys = records.select("object_key").distinct().withColumn("stored", F.lit(True))
    enrichable = with_event_date(with_weather_key(enrichable_events(parsed)))
    enrichable = enrichable.join(keys, enrichable["weather_key"] == keys["object_key"], "left")
    per_date = enrichable.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("weather_key").alias("distinct_keys"),
        F.count_distinct(F.when(F.col("stored"), F.col("weather_key"))).alias("stored_keys"),
    )
    cells = _non_null(_weather_cells(records)).distinct()
    joinable = (
        transformable_events(parsed)
        .join(cells, list(CELL), "left_semi")
        .groupBy(F.col("quake_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("joinable_lines"))
    )
    return per_date.join(joinable, "event_date", "left").select(
        "event_date",
        "lines",
        "distinct_keys",
        "stored_keys",
        F.coalesce(F.col("joinable_lines"), F.lit(0)).alias("joinable_lines"),
    )


def orphan_records(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Stored weather records whose key no landed line produces: events that never
    landed, or keys written under another id or second. The transform still joins
    them by location and date."""
    from seismolake.operators.events import weather_keys

    keys = weather_keys(parsed).select("weather_key")
    return records.select("object_key", "written_at").join(
        keys, records["object_key"] == keys["weather_key"], "left_anti"
    )


def stale_gold_magnitudes(gold: DataFrame, parsed: DataFrame) -> DataFrame:
    """Gold magnitudes that differ from the latest delivered version of their event:
    one row per (id, gold magnitude) with the latest magnitude and the gold rows affected.

    Gold rows are counted per (id, magnitude) before the join, so the join sees
    one row per pair however often gold repeats it.
    """
    from seismolake.operators.events import latest_event_version

    latest = latest_event_version(parsed).select("id", F.col("magnitude").alias("latest_magnitude"))
    per_pair = gold.where(F.col("id").isNotNull()).groupBy("id", F.col("magnitude").alias("gold_magnitude")).agg(
        F.count(F.lit(1)).alias("gold_rows")
    )
    return (
        per_pair.join(latest, "id", "inner")
        .where(~F.col("gold_magnitude").eqNullSafe(F.col("latest_magnitude")))
        .select("id", "gold_magnitude", "latest_magnitude", "gold_rows")
    )


def unenriched_backlog(parsed: DataFrame, stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per arrival date: enrichable lines, those whose ``weather_key`` is not among the ``stored`` ones,
    and how many of these a run over all days would still enrich (``outcomes`` has ``line_id, outcome``)."""
    keyed = with_weather_key(enrichable_events(parsed)).select("line_id", arrival_date(F.col("file_path")).alias("ingest_date"), "weather_key")
    stored = stored.select("weather_key").distinct().withColumn("stored", F.lit(True))
    left = F.col("stored").isNull()
    return keyed.join(stored, "weather_key", "left").join(outcomes, "line_id").groupBy("ingest_date").agg(
        F.count("*").alias("lines"), F.count_if(left).alias("backlog_lines"), F.count_if(left & (F.col("outcome") == "enriched")).alias("answerable_lines")
    )
