"""Streams: restarting from the checkpoint neither loses nor repeats output."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from seismolake.plans.enrich import enrich_weather
from seismolake.session import run_folder
from seismolake.sources.feed import feature_explode, read_delivery
from seismolake.sources.raw_lines import parse_feed_lines
from seismolake.streaming.dashboard import read_panel, stream_daily_magnitude
from seismolake.streaming.delivery import stream_feed_delivery
from seismolake.streaming.enrichment import stream_incremental_enrich
from seismolake.streaming.sources import stream_table
from tests.rows import LINE_SCHEMA, feature, lines_df, records_df, response, responses_df

POLL_SCHEMA = "poll_id long, requested_at timestamp, window_start string, window_end string, http_status int, body string"


def _poll(i, features, status=200):
    body = json.dumps({"type": "FeatureCollection", "metadata": {"count": len(features)},
                       "features": [json.loads(f) for f in features]})
    t = dt.datetime(2024, 1, 1 + i, 12)
    return (i, t, "a", "b", status, body)


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}-part")


def test_feed_delivery_restart_adds_nothing(spark):
    root = run_folder(spark, "test-feed-stream")
    data = f"{root}/data"
    polls = [_poll(0, [feature("a"), feature("b")]), _poll(1, []), _poll(2, [feature("c")], status=503)]
    batch = spark.createDataFrame(polls, POLL_SCHEMA)
    # Land the polls as two files so the stream sees two micro-batches.
    batch.where("poll_id = 0").write.parquet(f"{data}/quake_feed-0.parquet")
    batch.where("poll_id > 0").write.parquet(f"{data}/quake_feed-1.parquet")

    def run():
        stream = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", 1).parquet(f"{data}/*")
        stream_feed_delivery(stream, f"{root}/raw", f"{root}/cp", available_now=True).awaitTermination()
        return sorted((r.poll_id, r.position, r.feature_id) for r in read_delivery(spark, f"{root}/raw").collect())

    first = run()
    assert first == [(0, 0, "a"), (0, 1, "b")]
    assert run() == first
    expected = sorted((r.poll_id, r.position, r.feature_id) for r in feature_explode(batch).collect())
    assert first == expected


def test_incremental_enrich_never_stores_a_key_twice(spark):
    root = run_folder(spark, "test-enrich-stream")
    lat, lon, day = 38.824, -122.805, "2024-01-01"
    hours = [f"{day}T{h:02d}:00" for h in range(24)]
    responses = responses_df(spark, [response(1, lat, lon, day, hours)])
    landed = records_df(spark, [("weather_data/old_2024-01-01T10-59-00.json", {"quake_time": "x"})])
    texts = [feature("new", coords=(lon, lat)), feature("old", coords=(lon, lat)), feature("new", coords=(lon, lat))]
    lines = lines_df(spark, texts)
    for i in range(3):  # one landed file per line: three micro-batches, the last repeats the first key
        lines.where(F.col("line_id") == i).write.parquet(f"{root}/lines/part-{i}.parquet")
    as_of = dt.datetime(2024, 1, 30, 12)

    def run():
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/lines/*")
        stream_incremental_enrich(stream, responses, landed, f"{root}/store", f"{root}/cp", as_of,
                                  available_now=True).awaitTermination()
        return sorted(r.object_key for r in spark.read.parquet(f"{root}/store").collect())

    assert run() == ["weather_data/new_2024-01-01T10-59-00.json"]
    assert run() == ["weather_data/new_2024-01-01T10-59-00.json"]
    batch_keys = [r.weather_key for r in enrich_weather(parse_feed_lines(lines), landed, responses, as_of).collect()]
    assert batch_keys == ["weather_data/new_2024-01-01T10-59-00.json"]


def test_daily_panel_counts_late_rows_and_survives_restart(spark):
    root = run_folder(spark, "test-panel-stream")
    schema = "id string, quake_time timestamp, magnitude double"
    first = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 5), 1.0), ("b", dt.datetime(2024, 1, 2, 5), None)], schema)
    late = spark.createDataFrame([("c", dt.datetime(2024, 1, 1, 23), 3.0)], schema)
    first.write.parquet(f"{root}/gold/part-0.parquet")

    def run():
        stream = spark.readStream.schema(first.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/gold/*")
        stream_daily_magnitude(stream, f"{root}/panel", f"{root}/cp", available_now=True).awaitTermination()
        return sorted((str(r.quake_day), r.rows, r.avg_magnitude) for r in read_panel(spark, f"{root}/panel").collect())

    assert run() == [("2024-01-01 00:00:00", 1, 1.0), ("2024-01-02 00:00:00", 1, None)]
    late.write.parquet(f"{root}/gold/part-1.parquet")
    assert run() == [("2024-01-01 00:00:00", 2, 2.0), ("2024-01-02 00:00:00", 1, None)]
    assert run() == [("2024-01-01 00:00:00", 2, 2.0), ("2024-01-02 00:00:00", 1, None)]


def test_stream_table_reads_file_and_folder_tables(spark):
    root = run_folder(spark, "test-stream-table")
    batch = spark.createDataFrame([_poll(0, [feature("a")]), _poll(1, [feature("b")])], POLL_SCHEMA)
    batch.write.parquet(f"{root}/folder/quake_feed.parquet")
    batch.coalesce(1).write.parquet(f"{root}/tmp")
    single = [f for f in spark.read.parquet(f"{root}/tmp").inputFiles()]
    assert len(single) == 1

    def count(data_dir, name):
        view = "t_" + uuid.uuid4().hex
        stream = stream_table(spark, data_dir, name)
        q = (stream.writeStream.format("memory").queryName(view)
             .option("checkpointLocation", f"{root}/cp-{view}").trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.sql(f"SELECT count(*) FROM {view}").first()[0]

    assert count(f"{root}/folder", "quake_feed") == 2
    assert count(f"{root}/tmp", single[0].rsplit("/", 1)[1][: -len(".parquet")]) == 2


def test_ingest_statuses_and_rows(spark):
    from seismolake.sources.feed import ingest_summary

    rows = [
        _poll(0, [feature("a"), feature("b")]),
        _poll(1, []),
        (2, dt.datetime(2024, 1, 3), "a", "b", 200, '{"type":"FeatureCollection","metadata":{}}'),
        (3, dt.datetime(2024, 1, 4), "a", "b", 503, '{"error":"unavailable"}'),
        (4, dt.datetime(2024, 1, 5), "a", "b", 200, '{"type":"FeatureCollection","features":[{"id":"x"'),
        (5, dt.datetime(2024, 1, 6), "a", "b", 200, '{"type":"FeatureCollection","features":null}'),
    ]
    polls = spark.createDataFrame(rows, POLL_SCHEMA)
    summary = {r.poll_id: (r.status, r.ingested) for r in ingest_summary(polls).collect()}
    assert summary == {0: (200, 2), 1: (204, 0), 2: (204, 0), 3: (500, 0), 4: (500, 0), 5: (204, 0)}
    features = feature_explode(polls).collect()
    assert sorted((r.poll_id, r.position, r.feature_id) for r in features) == [(0, 0, "a"), (0, 1, "b")]
    assert sum(v[1] for v in summary.values()) == len(features)
