"""Incremental enrichment over a stream of landed lines.

The key state is the record store itself: each micro-batch anti-joins its
lines against the landed records plus everything the store holds, so keys
never expire and a replayed batch finds its own records and adds nothing.
A store that does not exist yet counts as no stored keys.  The store is
partitioned by the event date in each key, and a micro-batch only reads the
keys and responses of its own event dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.plans.enrich import enrich_weather, event_days, records_of_dates, responses_of_dates
from seismolake.session import run_folder
from seismolake.sources.raw_lines import parse_feed_lines
from seismolake.sources.weather_store import key_date, read_store_with_dates, store_records
from seismolake.streaming.sources import trigger_options


def stream_incremental_enrich(
    lines: DataFrame,
    responses: DataFrame,
    landed_records: DataFrame,
    store_path: str,
    checkpoint: str,
    as_of,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Start enriching a stream of landed lines into the store at ``store_path``.

    Each micro-batch looks up only the stored keys and the responses of the
    event dates it contains, so its work follows the batch, not the whole
    history.  Keys embed the event date and responses carry the request
    date, which is the event date, so the narrowing is exact. The landed
    records' keys are copied once, by date, so no batch scans all of them.
    """
    spark = lines.sparkSession
    keys_path = run_folder(spark, "landed_keys")
    keys = landed_records.select("object_key", key_date(F.col("object_key")).alias("key_date"))
    keys.hint("rebalance", "key_date").write.partitionBy("key_date").parquet(keys_path)
    landed_keys = spark.read.schema(keys.schema).parquet(keys_path)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its event days, then its lines); cache it so
        # the source files are read and parsed once.  A lost cache is recomputed.
        parsed = parse_feed_lines(batch).persist()
        try:
            days = event_days(parsed)
            landed = records_of_dates(landed_keys, days)
            written = records_of_dates(read_store_with_dates(spark, store_path), days)
            stored = landed.unionByName(written)
            records = enrich_weather(parsed, stored, responses_of_dates(responses, days), as_of)
            store_records(records, store_path)
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(enrich_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
