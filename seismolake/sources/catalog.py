"""Catalog tables: the registered processed dataset and the gold table.

Tables are Parquet data source tables with explicit locations, so the data
lives in the shared folder the caller chooses, not in a local warehouse.
Gold appends match columns by name (a Parquet table keeps its partition
column last, so positional inserts would misplace columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.operators.analytics import GOLD_COLUMNS

TABLE_PREFIX = "eq_"

GOLD_DDL = """
    id STRING,
    latitude DOUBLE,
    longitude DOUBLE,
    quake_time TIMESTAMP,
    quake_date DATE,
    magnitude DOUBLE,
    location STRING,
    weather_time TIMESTAMP,
    weather_date DATE,
    temperature_2m DOUBLE,
    relative_humidity_2m DOUBLE,
    wind_speed_10m DOUBLE
"""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if absent, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def catalog_register(spark: SparkSession, path: str, database: str, name: str, db_location: str | None = None) -> str:
    """Register the processed dataset at ``path`` as ``<database>.eq_<name>``.

    Creates the database if absent, creates the table over the existing files
    (schema and ``quake_date`` partitioning discovered from them) if absent,
    then lists exactly the partitions that the files have now.
    Returns the qualified table name.
    """
    create_database(spark, database, db_location)
    table = f"{database}.{TABLE_PREFIX}{name}"
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {_quote(table)} SYNC PARTITIONS")
    return table


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows per ``quake_date`` partition, read through the table."""
    return spark.table(table).groupBy("quake_date").agg(F.count(F.lit(1)).alias("rows"))


def gold_create(spark: SparkSession, table: str, location: str, provider: str = "parquet") -> str:
    """Create the 12-column gold table partitioned by ``quake_date`` if absent."""
    database = table.rsplit(".", 1)[0] if "." in table else None
    if database:
        create_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({GOLD_DDL}) USING {provider} "
        f"PARTITIONED BY (quake_date) LOCATION '{location}'"
    )
    return table


def gold_project(df: DataFrame) -> DataFrame:
    """The 12 gold columns in order; the weather coordinates are dropped."""
    return df.select(*GOLD_COLUMNS)


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the column order of ``table``, its rows gathered by date."""
    return df.select(*df.sparkSession.table(table).columns).hint("rebalance", "quake_date")


def gold_append(df: DataFrame, table: str) -> None:
    """Append rows to the gold table in the table's own format, matching columns by name; no key matching."""
    _in_table_order(gold_project(df), table).write.insertInto(table)


def overwrite_table(df: DataFrame, table: str, only_dates_present: bool = False) -> None:
    """Replace the rows of a table partitioned by ``quake_date``.

    With ``only_dates_present`` just the partitions of the dates in ``df`` are
    replaced; the files of all others stay. ``df`` must not read the table.
    """
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic" if only_dates_present else "static")
    try:
        _in_table_order(df, table).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table in gold column order."""
    return gold_project(spark.table(table))
