"""Batch transform: landed events joined with stored weather records.

Events (rounded location, whole-second time, event date) and weather rows
(rounded location, record time, record date) are inner-joined on rounded
latitude, longitude and date.  Event id is not compared, so k events and m
weather rows in one cell and day give k x m rows -- the published grain.

The join is a shuffle join on three keys; adaptive execution splits the
partitions of hot cells (an aftershock swarm fills a few cells and days)
into several tasks.  Neither side is broadcast: both grow with the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismolake.operators.events import transformable_events
from seismolake.session import staged
from seismolake.sources.weather_store import weather_normalize, weather_record_scan

PROCESSED_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "quake_time",
    "magnitude",
    "location",
    "weather_latitude",
    "weather_longitude",
    "weather_time",
    "weather_date",
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "quake_date",
)

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("quake_time", T.TimestampType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("weather_latitude", T.DoubleType()),
        T.StructField("weather_longitude", T.DoubleType()),
        T.StructField("weather_time", T.TimestampType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.DoubleType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("quake_date", T.DateType()),
    ]
)


def geo_date_join(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join on rounded latitude, longitude and date; null keys never match."""
    cond = (
        (events["latitude"] == weather["weather_latitude"])
        & (events["longitude"] == weather["weather_longitude"])
        & (events["quake_date"] == weather["weather_date"])
    )
    return events.join(weather, cond, "inner").select(*PROCESSED_COLUMNS)


def processed_rows(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """The processed dataset as rows, before writing (14 columns, in order)."""
    events = transformable_events(parsed).drop("line_id")
    weather = weather_normalize(weather_record_scan(records)).drop("object_key")
    return geo_date_join(events, weather)


def write_processed(df: DataFrame, path: str) -> None:
    """Replace the whole processed dataset at ``path``, partitioned by ``quake_date``.

    Static overwrite: dates absent from this write disappear.  Rows are
    rebalanced by date first so each date lands in few files, with adaptive
    execution splitting the largest dates.
    """
    (
        df.hint("rebalance", "quake_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("quake_date")
        .parquet(path)
    )


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed dataset in the types its files have, so that checks can see them.

    ``quake_date`` comes from the folders. A dataset without rows has no files
    to tell types, and gets the declared ones.
    """
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        rows = spark.read.schema(PROCESSED_SCHEMA).parquet(path)
    return rows.withColumn("quake_date", F.col("quake_date").cast("date")).select(*PROCESSED_COLUMNS)


def transform_processed(spark: SparkSession, parsed: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Join, write the processed dataset to ``path`` (replacing it) and read it back."""
    write_processed(processed_rows(parsed, records), path)
    return read_processed(spark, path)


def touched_dates(new_lines: DataFrame, new_records: DataFrame) -> DataFrame:
    """``quake_date`` of every date that new parsed lines or new weather records can add processed rows to."""
    events = transformable_events(new_lines).select("quake_date")
    weather = weather_normalize(weather_record_scan(new_records)).select("weather_date")
    return events.union(weather).where(F.col("quake_date").isNotNull()).distinct()


def refresh_processed(parsed: DataFrame, records: DataFrame, dates: DataFrame, path: str) -> None:
    """Replace the partitions of ``dates`` in the processed dataset at ``path`` by what all lines and records give now.

    The files of all other dates stay as they are. New lines meet earlier records
    and new records meet earlier lines, since each date is joined as a whole. With
    the same input a rerun writes the same rows.
    """
    # One row for each calendar day from year 1 to 9999 at most, so a copy fits every task.
    days = F.broadcast(staged(dates, "touched_dates"))
    events = transformable_events(parsed).drop("line_id").join(days, "quake_date", "left_semi")
    weather = weather_normalize(weather_record_scan(records)).drop("object_key")
    weather = weather.join(days.toDF("weather_date"), "weather_date", "left_semi")
    (
        geo_date_join(events, weather)
        .hint("rebalance", "quake_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quake_date")
        .parquet(path)
    )
