"""Streaming reads of landed tables.

A landed table is a Parquet dataset in a data folder; new files of the same
name pattern that arrive in the folder are picked up by later micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake.session import configure
from seismolake.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream, with the schema of its current files.

    A table stored as a folder of files is streamed as that folder.  A table
    stored as one file is streamed from the data folder, restricted to files
    of that name, since a file stream needs a folder to watch.
    """
    configure(spark)
    path = table_path(data_dir, name)
    static = spark.read.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    single_file = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def trigger_options(available_now: bool, interval: str) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}
