"""Dataset files: raw NDJSON landing and scanning, and headed CSV export."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_ROWS = T.StructType(
    [T.StructField("field", T.StringType()), T.StructField("data_type", T.StringType())]
)

NAMES_AT_ONCE = 10_000
BYTES_AT_ONCE = 8 << 20


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str, kind: str = "parquet") -> DataFrame:
    """Read a dataset that the first run has yet to write: a missing path reads as empty, all else that fails raises."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def file_path() -> F.Column:
    """The path of the file that a row was read from, as it is written (Spark gives it with escapes)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``path``, ``modified`` (epoch milliseconds) and ``content`` of every file below ``folder`` whose name ends in ``suffix``.

    For millions of small files in a local or mounted folder. Spark's own readers
    keep a list of all files on the driver; here one task passes their names on as
    it finds them, and many tasks read them.
    """

    def names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders, found = [os.fsencode(folder)], []
        while folders:
            with os.scandir(folders.pop()) as entries:
                for entry in entries:
                    if entry.is_dir():
                        folders.append(entry.path)
                    elif entry.name.endswith(suffix.encode()):
                        found.append(entry.path)
                    if len(found) == NAMES_AT_ONCE:
                        yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.binary())})
                        found = []
        yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.binary())})

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema({"path": pa.binary(), "modified": pa.int64(), "content": pa.binary()})
        for batch in batches:
            rows, size = [], 0
            for path in batch.column(0).to_pylist():
                with open(path, "rb") as file:
                    rows.append({"path": path, "modified": os.fstat(file.fileno()).st_mtime_ns // 1_000_000, "content": file.read()})
                size += len(rows[-1]["content"])
                if size >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    # A stated number of partitions: names are few bytes for the work they stand for.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.range(0, 1, 1, 1).mapInArrow(names, "path binary").repartition(tasks, "path")
    read = found.mapInArrow(contents, "path binary, modified bigint, content binary")
    return read.select(F.col("path").cast("string").alias("path"), "modified", F.col("content").cast("string").alias("content"))


def write_ndjson_lines(lines: DataFrame, path: str, text_col: str = "line") -> None:
    """Append raw lines as uncompressed newline-delimited text files, many lines per file."""
    lines.select(F.col(text_col).alias("value")).write.mode("append").option(
        "compression", "none"
    ).text(path)


def json_scan_recursive(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every JSON-lines file below ``path`` at any depth.

    Without a schema Spark infers one in a distributed pass (each task infers
    its files, partial schemas are merged); lines that do not parse land in
    ``_corrupt_record``.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_rows(df: DataFrame, spark: SparkSession) -> DataFrame:
    """The top-level fields of a schema as rows ``(field, data_type)``."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as comma-separated text with one header line per file.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss`` and nulls as empty fields.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema (empty fields read as null)."""
    return spark.read.option("header", True).option("nullValue", "").schema(schema).csv(path)
