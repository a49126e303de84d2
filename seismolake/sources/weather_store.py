"""The weather record store.

Earlier enrichment runs stored one JSON object per event, named by its weather
key.  Here the key is a column: a store is a set of Parquet rows
``(object_key, written_at, body)`` -- the same shape as the landed
``weather_records`` table -- so a store folder and the landed table can be read
together as one record set.  Many records share a file instead of one object
per record.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismolake.functions.geo import round_coord
from seismolake.functions.json import looks_like_object, parse_json_text
from seismolake.functions.time import parse_iso_time
from seismolake.sources.files import file_path, read_if_written, read_whole_files

STORE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
RECORD_FIELDS = ("quake_time", "latitude", "longitude", *MEASURES)


def record_body(records: DataFrame) -> DataFrame:
    """Turn enrichment records ``weather_key, quake_time, latitude, longitude, <measures>``
    into store rows ``object_key, written_at, body`` (JSON text, nulls kept)."""
    body = F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(
        F.col("weather_key").alias("object_key"),
        F.current_timestamp().alias("written_at"),
        body.alias("body"),
    )


# Keys end in the event second: weather_data/<id>_<yyyy-MM-dd>T<HH-mm-ss>.json
_KEY_DATE_PATTERN = r"_(\d{4}-\d{2}-\d{2})T\d{2}-\d{2}-\d{2}\.json$"


def key_date(object_key: Column) -> Column:
    """The event date text (yyyy-MM-dd) inside a weather key; empty when the key has another shape."""
    return F.regexp_extract(object_key, _KEY_DATE_PATTERN, 1)


def store_records(records: DataFrame, store_path: str) -> None:
    """Append enrichment records to a store folder (one row per weather key),
    partitioned by the event date in the key so key lookups can skip dates."""
    rows = record_body(records).withColumn("key_date", key_date(F.col("object_key")))
    # Rebalance by date first, so each date folder gets few files rather than one per task.
    rows.hint("rebalance", "key_date").write.mode("append").partitionBy("key_date").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows of a store folder; a store that was never written reads as empty."""
    return read_store_with_dates(spark, store_path).select(*STORE_SCHEMA.names)


def read_store_with_dates(spark: SparkSession, store_path: str) -> DataFrame:
    """Store rows with their ``key_date`` partition column."""
    schema = T.StructType([*STORE_SCHEMA.fields, T.StructField("key_date", T.StringType())])
    return read_if_written(spark, store_path, schema)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Store rows of a folder of JSON files, one object each, named by their weather key.

    The key is the file's folder and name: ``weather_data/<id>_<second>.json``. In a
    local or mounted folder there may be any number of files. Those of other file
    systems are listed on the driver.
    """
    key = lambda file: F.regexp_extract(file, r"([^/]+/[^/]+)$", 1).alias("object_key")
    folder = re.sub("^file:/*", "/", path)
    if os.path.isdir(folder):
        files = read_whole_files(spark, folder, ".json")
        return files.select(key(F.col("path")), F.timestamp_millis("modified").alias("written_at"), F.col("content").alias("body"))
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(path, wholetext=True)
    return files.select(
        key(file_path()),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def stored_records(base: DataFrame, spark: SparkSession, store_path: str) -> DataFrame:
    """Landed records plus everything written to the store folder."""
    return base.select(*STORE_SCHEMA.names).unionByName(read_store(spark, store_path))


def _parsed_records(records: DataFrame) -> DataFrame:
    """Every record with its typed fields and ``readable``, which is null where the body isn't one JSON object.

    Each body is parsed once; the fields come out of a generator step, so
    later filters on them are not pushed below the parse.
    """
    v = F.when(looks_like_object(F.col("body")), parse_json_text(F.col("body")))
    parsed = F.col("_v")
    fields = F.struct(
        F.lit(True).alias("readable"),
        F.try_variant_get(parsed, "$.quake_time", "string").alias("quake_time"),
        *[F.try_variant_get(parsed, f"$.{c}", "double").alias(c) for c in ("latitude", "longitude", *MEASURES)],
    )
    return records.withColumn("_v", v).select("object_key", "body", F.inline_outer(F.when(parsed.isNotNull(), F.array(fields))))


def weather_record_scan(records: DataFrame) -> DataFrame:
    """Flat typed columns of every record whose body is one JSON object:
    ``object_key, quake_time, latitude, longitude, temperature_2m,
    relative_humidity_2m, wind_speed_10m``. Numbers become doubles."""
    return _parsed_records(records).where("readable").select("object_key", *RECORD_FIELDS)


COMPACT_SCHEMA = (
    "object_key string, quake_time string, latitude double, longitude double, temperature_2m double, "
    "relative_humidity_2m double, wind_speed_10m double, body string, readable boolean, weather_date date"
)


def compact_records(spark: SparkSession, files: str, store_path: str) -> None:
    """Merge a folder of JSON files, one for each record, into few Parquet files by event date.

    Only keys that the compacted store doesn't hold yet are added, so a daily run
    takes in the new files and a rerun adds nothing. A file that isn't one JSON
    object is kept with its key and content: its key still counts as stored.
    """
    new = read_record_files(spark, files).join(read_compacted(spark, store_path), "object_key", "left_anti")
    parsed = _parsed_records(new).withColumn("readable", F.coalesce("readable", F.lit(False)))
    rows = parsed.select(
        "object_key", *RECORD_FIELDS, F.when(~F.col("readable"), F.col("body")).alias("body"),
        "readable", F.to_date(parse_iso_time(F.col("quake_time"))).alias("weather_date"),
    )
    by = ["readable", "weather_date"]
    rows.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(store_path)


def read_compacted(spark: SparkSession, store_path: str) -> DataFrame:
    """All keys of a compacted store with ``weather_date``, typed fields and ``readable``; unreadable records have only a ``body``."""
    return read_if_written(spark, store_path, COMPACT_SCHEMA)


def weather_normalize(scanned: DataFrame) -> DataFrame:
    """Weather rows ready for the location and date join.

    Keeps records with a time text and both coordinates; rounds coordinates to
    2 decimals; ``weather_time`` is the event time text read as UTC (null when
    it does not parse) and ``weather_date`` its date.
    """
    weather_time = parse_iso_time(F.col("quake_time"))
    return scanned.where(
        F.col("quake_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "object_key",
        round_coord(F.col("latitude")).alias("weather_latitude"),
        round_coord(F.col("longitude")).alias("weather_longitude"),
        weather_time.alias("weather_time"),
        F.to_date(weather_time).alias("weather_date"),
        *[F.col(c).cast("double").alias(c) for c in MEASURES],
    )
