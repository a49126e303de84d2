"""Every named query over a folder of landed tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one ``<name>.parquet`` dataset per table) and returns a
DataFrame.  Queries that must write (stores, datasets, tables, streams) write
below a fresh run folder inside the session's checkpoint folder and return
what they read back.

``CLOCK`` is the time the landed tables were cut at; queries that depend on
"now" use it, and the range queries default to the 30 days ending there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seismolake.functions.time import utc_timestamp
from seismolake.operators import aftershocks, analytics, coverage, events, quality, sequences, weather
from seismolake.operators import feed_gaps as gaps
from seismolake.plans import enrich, transform, workflow
from seismolake.plans.ingest import job_ingest
from seismolake.session import run_folder
from seismolake.sources import catalog, feed, files, raw_lines, weather_store
from seismolake.sources.tables import (
    QUAKE_FEED,
    QUAKE_LINES,
    QUAKE_WEATHER,
    WEATHER_RECORDS,
    WEATHER_RESPONSES,
    read_table,
)

# The clock at which the landed tables were cut.
CLOCK = dt.datetime(2026, 3, 31, 12, 0, 0)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines.parse_feed_lines(read_table(spark, data_dir, QUAKE_LINES))


def _gold_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = analytics.default_range(CLOCK)
    return analytics.time_range_filter(read_table(spark, data_dir, QUAKE_WEATHER), start, end)


# ---- raw lines -------------------------------------------------------------


def tolerant_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, _ = raw_lines.parse_and_quarantine(
        spark, read_table(spark, data_dir, QUAKE_LINES), run_folder(spark, "parsed_lines")
    )
    return usable


def arrival_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.arrival_partition(_lines(spark, data_dir))


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.bad_line_report(_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.late_arrivals(_lines(spark, data_dir))


def event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_versions(_lines(spark, data_dir))


def latest_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.latest_event_version(_lines(spark, data_dir))


def enrichable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.enrichable_events(_lines(spark, data_dir)).select(
        "line_id", "id", "event_ms", "longitude", "latitude"
    )


def transformable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.transformable_events(_lines(spark, data_dir))


def weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.weather_keys(_lines(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.repeated_keys(_lines(spark, data_dir))


# ---- weather ---------------------------------------------------------------


def weather_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_store.weather_record_scan(read_table(spark, data_dir, WEATHER_RECORDS))


def weather_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_store.weather_normalize(
        weather_store.weather_record_scan(read_table(spark, data_dir, WEATHER_RECORDS))
    )


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.hourly_readings(read_table(spark, data_dir, WEATHER_RESPONSES))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.response_health(read_table(spark, data_dir, WEATHER_RESPONSES))


def response_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.response_per_request(read_table(spark, data_dir, WEATHER_RESPONSES))


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_requests(events.enrichable_events(_lines(spark, data_dir)), CLOCK)


def skip_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.skip_enriched(
        _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS)
    ).select("line_id", "weather_key")


def weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.weather_lookup(
        _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RESPONSES), CLOCK
    ).select("line_id", "weather_key", "response_id")


def nearest_hour_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.nearest_hour_match(
        _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RESPONSES), CLOCK
    ).select("line_id", "response_id", "match_index", "match_time", "distance_hours")


def enrich_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrichment_outcomes(
        _lines(spark, data_dir),
        read_table(spark, data_dir, WEATHER_RECORDS),
        read_table(spark, data_dir, WEATHER_RESPONSES),
        CLOCK,
    )


def enrich_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrichment_summary(enrich_outcomes(spark, data_dir))


def input_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.input_inventory(
        read_table(spark, data_dir, QUAKE_LINES), read_table(spark, data_dir, WEATHER_RECORDS), CLOCK
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.join_fanout(_lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.enrichment_coverage(
        _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS)
    )


# ---- gold analytics --------------------------------------------------------


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_in_range(spark, data_dir)


def avg_magnitude_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_magnitude_over_time(_gold_in_range(spark, data_dir))


def avg_magnitude_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_magnitude_by_bucket(_gold_in_range(spark, data_dir))


def earthquake_geomap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.earthquake_geomap(_gold_in_range(spark, data_dir))


def magnitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.magnitude_distribution(_gold_in_range(spark, data_dir))


def magnitude_distribution_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.magnitude_distribution_merged(_gold_in_range(spark, data_dir))


def temperature_vs_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_vs_magnitude(_gold_in_range(spark, data_dir))


def temperature_magnitude_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = analytics.temperature_vs_magnitude(_gold_in_range(spark, data_dir))
    return analytics.temperature_magnitude_correlation(pairs)


def most_recent_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.most_recent_quakes(_gold_in_range(spark, data_dir))


def daily_magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_magnitude_quantiles_approx(_gold_in_range(spark, data_dir))


def distinct_events_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_events_per_day_approx(_gold_in_range(spark, data_dir))


def gold_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.gold_partitions(read_table(spark, data_dir, QUAKE_WEATHER))


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(read_table(spark, data_dir, QUAKE_WEATHER), spark)


# ---- feed ingest -----------------------------------------------------------


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "ingest")
    delivered, summary = job_ingest(spark, read_table(spark, data_dir, QUAKE_FEED), f"{root}/raw")
    summary.write.parquet(f"{root}/summary")
    return delivered


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.ingest_summary(read_table(spark, data_dir, QUAKE_FEED))


def feed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_window(feed.feature_explode(read_table(spark, data_dir, QUAKE_FEED)), CLOCK)


# ---- enrichment runs -------------------------------------------------------


def _enrich_and_report(spark: SparkSession, data_dir: str, parsed: DataFrame, one_day: bool = False) -> DataFrame:
    root = run_folder(spark, "enrich")
    written, summary = enrich.run_enrichment(
        spark,
        parsed,
        read_table(spark, data_dir, WEATHER_RECORDS),
        read_table(spark, data_dir, WEATHER_RESPONSES),
        CLOCK,
        f"{root}/weather_store",
        narrow_to_event_dates=one_day,
    )
    summary.write.parquet(f"{root}/summary")
    return written


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich_and_report(spark, data_dir, _lines(spark, data_dir))


def enrich_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    day_lines = enrich.latest_day_lines(read_table(spark, data_dir, QUAKE_LINES), CLOCK)
    return _enrich_and_report(spark, data_dir, raw_lines.parse_feed_lines(day_lines), one_day=True)


# ---- transform, register, check --------------------------------------------


def transform_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.transform_processed(
        spark, _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS), run_folder(spark, "processed")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(transform_processed(spark, data_dir), spark)


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "catalog")
    path = f"{root}/processed"
    transform.write_processed(
        transform.processed_rows(_lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS)), path
    )
    database = "seismolake_" + root.rsplit("-", 1)[-1]
    table = catalog.catalog_register(spark, path, database, "earthquake_weather", f"{root}/db")
    catalog.catalog_register(spark, path, database, "earthquake_weather", f"{root}/db")
    return catalog.partition_rows(spark, table)


def processed_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, QUAKE_LINES)
    records = read_table(spark, data_dir, WEATHER_RECORDS)
    path = run_folder(spark, "processed")
    for cutoff in (dt.datetime(2026, 3, 1), dt.datetime(2026, 2, 1)):
        batch = raw_lines.parse_feed_lines(lines.where(lines["arrival_time"] < utc_timestamp(cutoff)))
        transform.write_processed(transform.processed_rows(batch, records), path)
    return transform.read_processed(spark, path)


def enrich_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "enrich_transform")
    processed, _ = workflow.enrich_and_transform(
        spark,
        _lines(spark, data_dir),
        read_table(spark, data_dir, WEATHER_RECORDS),
        read_table(spark, data_dir, WEATHER_RESPONSES),
        CLOCK,
        f"{root}/weather_store",
        f"{root}/processed",
    )
    return processed


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_folder(spark, "export")
    files.export_csv(avg_magnitude_over_time(spark, data_dir), path)
    schema = T.StructType(
        [T.StructField("quake_day", T.StringType()), T.StructField("avg_magnitude", T.DoubleType())]
    )
    return files.read_csv(spark, path, schema)


def raw_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_folder(spark, "raw_lines")
    files.write_ndjson_lines(read_table(spark, data_dir, QUAKE_LINES), path)
    return files.schema_rows(files.json_scan_recursive(spark, path), spark)


# ---- streams ---------------------------------------------------------------


def stream_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    from seismolake.streaming.delivery import stream_feed_delivery as deliver
    from seismolake.streaming.sources import stream_table

    root = run_folder(spark, "feed_stream")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        polls = stream_table(spark, data_dir, QUAKE_FEED)
        deliver(polls, f"{root}/raw", f"{root}/checkpoint", available_now=True).awaitTermination()
    return feed.read_delivery(spark, f"{root}/raw")


def stream_incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    from seismolake.streaming.enrichment import stream_incremental_enrich as enrich_stream
    from seismolake.streaming.sources import stream_table

    root = run_folder(spark, "enrich_stream")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        lines = stream_table(spark, data_dir, QUAKE_LINES)
        enrich_stream(
            lines,
            read_table(spark, data_dir, WEATHER_RESPONSES),
            read_table(spark, data_dir, WEATHER_RECORDS),
            f"{root}/weather_store",
            f"{root}/checkpoint",
            CLOCK,
            available_now=True,
        ).awaitTermination()
    stored = weather_store.read_store(spark, f"{root}/weather_store")
    return weather_store.weather_record_scan(stored).withColumnRenamed("object_key", "weather_key")


def stream_daily_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    from seismolake.streaming.dashboard import read_panel
    from seismolake.streaming.dashboard import stream_daily_magnitude as panel_stream
    from seismolake.streaming.sources import stream_table

    root = run_folder(spark, "panel_stream")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        gold = stream_table(spark, data_dir, QUAKE_WEATHER)
        panel_stream(gold, f"{root}/panel", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_panel(spark, f"{root}/panel").orderBy("quake_day")


# ---- revisions and stored-record hygiene -----------------------------------


def processed_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = events.latest_versions_only(_lines(spark, data_dir))
    return transform.processed_rows(latest, read_table(spark, data_dir, WEATHER_RECORDS))


def stale_gold_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.stale_gold_magnitudes(read_table(spark, data_dir, QUAKE_WEATHER), _lines(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.orphan_records(_lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RECORDS))


def place_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.place_daily_activity(_lines(spark, data_dir))


def request_routing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = weather.weather_requests(events.enrichable_events(_lines(spark, data_dir)), CLOCK)
    return weather.request_routing_health(requests, read_table(spark, data_dir, WEATHER_RESPONSES))


def match_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = enrich.nearest_hour_match(
        _lines(spark, data_dir), read_table(spark, data_dir, WEATHER_RESPONSES), CLOCK
    )
    return weather.match_distance_profile(matched)


# ---- one row per event, and findings over events -----------------------------


def main_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return aftershocks.main_shocks(events.latest_event_version(_lines(spark, data_dir)))


def event_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = events.latest_versions_only(_lines(spark, data_dir)).where("id is not null")
    return weather.event_hour_temperature(
        enrich.nearest_hour_match(latest, read_table(spark, data_dir, WEATHER_RESPONSES), CLOCK)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.feed_gaps(read_table(spark, data_dir, QUAKE_FEED))


def unenriched_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, WEATHER_RECORDS).selectExpr("object_key AS weather_key")
    stored = stored.union(enrich_latest_day(spark, data_dir).select("weather_key"))
    return coverage.unenriched_backlog(_lines(spark, data_dir), stored, enrich_outcomes(spark, data_dir))


def magnitude_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.magnitude_slope(events.latest_event_version(_lines(spark, data_dir)))


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.merged_events(_lines(spark, data_dir))


def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.quake_sequences(events.latest_event_version(_lines(spark, data_dir)))
