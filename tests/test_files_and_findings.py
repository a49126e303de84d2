"""Files as input, delivered features, findings and spread keys, on rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from seismolake.operators.events import event_versions, latest_versions_only
from seismolake.operators.quality import quality_report
from seismolake.operators.weather import match_distance_profile
from seismolake.plans.enrich import enrichment_outcomes, latest_day_lines
from seismolake.plans.ingest import job_ingest
from seismolake.plans.transform import read_processed
from seismolake.session import run_folder
from seismolake.sources.catalog import catalog_register, partition_rows
from seismolake.sources.raw_lines import parse_feed_lines, read_line_files
from seismolake.sources.weather_store import read_record_files, weather_record_scan
from tests.rows import feature, lines_df, records_df, response, responses_df


def test_delivered_features_come_back_whole_and_as_landed_lines(spark):
    elements = [feature("new"), "null", "{}", "[1]", feature("other", _value=1), '"plain \\"text\\""', "62.0", feature("new")]
    body = '{"features": [' + ", ".join(elements) + "]}"
    polls = spark.createDataFrame([(7, dt.datetime(2024, 1, 1, 12), 200, body)], "poll_id long, requested_at timestamp, http_status int, body string")
    path = run_folder(spark, "test-raw")
    delivered, _ = job_ingest(spark, polls, path)
    found = {row.position: row for row in delivered.collect()}
    assert [json.loads(found[at].feature) for at in range(8)] == [json.loads(text) for text in elements]
    assert {(row.poll_id, row.ingest_date) for row in found.values()} == {(7, dt.date(2024, 1, 1))}
    # Each line of the files is exactly one feature.
    written = [row.value for row in spark.read.option("recursiveFileLookup", True).text(path).collect()]
    assert sorted(map(json.loads, written), key=str) == sorted(map(json.loads, elements), key=str)

    lines = read_line_files(spark, path)
    parsed = {row.id: row for row in parse_feed_lines(latest_day_lines(lines, dt.datetime(2024, 1, 2, 3))).collect() if row.id}
    assert parsed.keys() == {"new", "other"} and parsed["new"].magnitude == 1.24
    assert lines.select("line_id").distinct().count() == 8 and lines.where("line_id >= 0").isEmpty()


def test_weather_objects_read_from_files_as_from_the_table(spark):
    body = {"quake_time": "2024-01-01T10:59:00", "latitude": 1, "longitude": 2.5, "temperature_2m": 3, "relative_humidity_2m": 4, "wind_speed_10m": None}
    records = records_df(spark, [("weather_data/a_2024-01-01T10-59-00.json", json.dumps(body, indent=1)), ("weather_data/b_2024-01-01T10-59-00.json", '{"quake')])
    root = run_folder(spark, "test-objects")
    for row in records.collect():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{row.object_key}")
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        stream.writeBytes(row.body)
        stream.close()
    assert weather_record_scan(read_record_files(spark, root)).collect() == weather_record_scan(records).collect()


def test_type_check_reports_what_the_files_hold(spark):
    path = run_folder(spark, "test-types")
    columns = ["latitude", "longitude", "weather_latitude", "weather_longitude", "temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
    rows = spark.range(2).select(
        F.lit("a").alias("id"), F.lit(4).cast("long").alias("magnitude"), F.lit("x").alias("location"), F.lit(dt.datetime(2024, 1, 1)).alias("quake_time"),
        F.lit(dt.datetime(2024, 1, 1)).alias("weather_time"), F.lit(dt.date(2024, 1, 1)).alias("weather_date"),
        F.lit(dt.date(2024, 1, 1)).alias("quake_date"), *(F.lit(1.0).alias(name) for name in columns),
    )
    rows.write.partitionBy("quake_date").parquet(path)
    report = {(row.check, row.subject): row.value for row in quality_report(read_processed(spark, path), spark).collect()}
    assert report["type", "magnitude"] == "bigint" and report["type", "latitude"] == "double"


def test_registering_again_forgets_vanished_dates(spark):
    root = run_folder(spark, "test-register")
    days = spark.range(2).select("id", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("quake_date"))
    database = "test_" + root.rsplit("-", 1)[-1].lower()
    for rows, count in ((days, 2), (days.where("id = 0"), 1)):
        rows.write.mode("overwrite").partitionBy("quake_date").parquet(f"{root}/rows")
        table = catalog_register(spark, f"{root}/rows", database, "quakes", f"{root}/db")
        spark.catalog.refreshTable(table)
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == partition_rows(spark, table).count() == count


def test_lines_that_need_no_lookup_are_spread_over_tasks(spark):
    texts = ["broken"] * 400 + [feature("a", coords=(1.0, 2.0)), feature("b", coords=(3.0, 4.0))]
    answers = responses_df(spark, [response(1, 2.0, 1.0, "2024-01-01", ["2024-01-01T10:00"])])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        outcomes = enrichment_outcomes(parse_feed_lines(lines_df(spark, texts)), records_df(spark, [("k", "{}")]), answers, "2024-03-01 12:00:00")
        rows = outcomes.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {row.line_id: row.outcome for row in rows if row.outcome != "bad"} == {400: "enriched", 401: "no_response"}
    tasks = [row.task for row in rows]
    assert max(map(tasks.count, set(tasks))) < len(rows) / 2


def test_versions_of_an_event(spark):
    texts = [feature("a", mag=1.0), feature("a", mag=1.0), feature("a", mag=2.0), feature(None, mag=3.0), feature(None, mag=3.0), "broken"]
    parsed = parse_feed_lines(lines_df(spark, texts))
    versions = event_versions(parsed).collect()
    assert [(row.id, row.lines, row.distinct_texts, row.last_magnitude) for row in versions] == [("a", 3, 2, 2.0)]
    assert sorted(row.line_id for row in latest_versions_only(parsed).collect()) == [2, 3, 4]


def test_match_distances_fall_into_one_bucket_each(spark):
    rows = [("archive", dt.date(2024, 1, 1), distance) for distance in (0.0, 0.5, 1.0, 1.5)]
    row = match_distance_profile(spark.createDataFrame(rows, "source string, request_date date, distance_hours double")).first()
    assert (row.matches, row.same_hour, row.one_hour_off, row.further, row.max_distance_hours) == (4, 1, 2, 1, 1.5)


def test_each_feed_line_is_parsed_once(spark):
    """The lines are made up for the test."""
    rows = [(1, ' {"id": "a"}\n', True), (2, '{"id": "a"} {}', False), (3, '{"id": "a"}, {}', False), (4, "{", False), (5, '{"id": 1}', False), (6, None, False), (7, "\t{}\r", True)]
    parsed = parse_feed_lines(spark.createDataFrame(rows, "line_id long, line string, expected boolean"))
    assert parsed.where("usable != expected").count() == 0
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json(") + plan.count("parseJson(") == 1
