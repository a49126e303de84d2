"""Landed tables, one Parquet dataset per name inside a data folder.

* ``quake_lines``       one row per delivered NDJSON feed line
* ``weather_responses`` hourly weather responses keyed by their request
* ``weather_records``   weather record objects stored by earlier enrichment runs
* ``quake_weather``     the published gold table
* ``quake_feed``        event feed query responses, one per poll
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake.session import configure

QUAKE_LINES = "quake_lines"
WEATHER_RESPONSES = "weather_responses"
WEATHER_RECORDS = "weather_records"
QUAKE_WEATHER = "quake_weather"
QUAKE_FEED = "quake_feed"

ALL_TABLES = (QUAKE_LINES, WEATHER_RESPONSES, WEATHER_RECORDS, QUAKE_WEATHER, QUAKE_FEED)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Timestamps are UTC instants (session zone pinned to UTC)."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))
