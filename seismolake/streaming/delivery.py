"""Continuous feed delivery: poll responses to buffered raw line files.

Each micro-batch unnests the features of new polls and writes them as JSON lines
under arrival-date folders. A batch is a delivery named by its stream and number,
so one replayed after a failure replaces its own files and never shows up twice,
and the checkpoint keeps which polls were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seismolake.sources.feed import feature_explode, write_delivery
from seismolake.streaming.sources import trigger_options

DELIVERY_INTERVAL = "60 seconds"


def stream_feed_delivery(
    polls: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DELIVERY_INTERVAL,
) -> StreamingQuery:
    """Start delivering the features of a stream of polls to ``sink_path``."""

    def deliver(batch: DataFrame, number: int) -> None:
        # The id is the checkpoint's own: a stream started afresh replaces nothing of an earlier one.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_delivery(feature_explode(batch), sink_path, f"{stream}-{number}")

    return (
        polls.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
