"""The daily magnitude panel over a stream of gold rows.

A running aggregate per UTC day (rows and mean magnitude) is kept in the
checkpointed state store; with no watermark, late rows for earlier days still
count.  Each micro-batch appends the days it changed, tagged with the batch
id, and the panel reads the latest version of each day.  A replayed batch
writes the same values again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seismolake.streaming.sources import trigger_options

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("quake_day", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("avg_magnitude", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def daily_magnitude_state(gold: DataFrame) -> DataFrame:
    """Running per-day row count and mean magnitude over a stream of gold rows."""
    return gold.groupBy(F.date_trunc("day", F.col("quake_time")).alias("quake_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("magnitude").alias("avg_magnitude")
    )


def stream_daily_magnitude(
    gold: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Start keeping the panel current in ``sink_path``."""

    def append_changes(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_path)

    return (
        daily_magnitude_state(gold)
        .writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_panel(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current panel: the latest version of each day."""
    changes = spark.read.schema(PANEL_SCHEMA).parquet(sink_path)
    return changes.groupBy("quake_day").agg(
        F.max_by(F.struct("rows", "avg_magnitude"), "batch_id").alias("v")
    ).select("quake_day", "v.rows", "v.avg_magnitude")
