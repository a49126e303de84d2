"""Jobs that keep existing data up to date, or start from files, on rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from seismolake.plans.enrich import skip_enriched
from seismolake.plans.transform import processed_rows, read_processed, refresh_processed, touched_dates, write_processed
from seismolake.session import run_folder
from seismolake.sources.catalog import gold_append, gold_create, table_scan
from seismolake.sources.raw_lines import event_table, parse_feed_lines
from seismolake.sources.weather_store import compact_records, read_compacted, read_record_files, read_store
from tests.rows import feature, lines_df, records_df


def files_below(spark, path):
    """Path and time of every data file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return {(row.path, row.modificationTime) for row in files.select("path", "modificationTime").collect()}


def record(event_id, time, temperature=5.0, place=(38.824, -122.805)):
    name = time[:19].replace(":", "-")
    body = {"quake_time": time, "latitude": place[0], "longitude": place[1], "temperature_2m": temperature, "relative_humidity_2m": 1, "wind_speed_10m": 2}
    return f"weather_data/{event_id}_{name}.json", body


def fresh_gold(spark, name, provider="parquet"):
    root = run_folder(spark, name)
    return gold_create(spark, f"test_{root.rsplit('-', 1)[-1]}.gold", f"{root}/gold", provider), f"{root}/gold"


def test_refresh_replaces_only_touched_dates(spark):
    path = run_folder(spark, "test-refresh")
    days = [f"2024-01-0{day}T10:00:00" for day in (1, 2, 3, 4)]
    lines = lines_df(spark, [feature(f"q{at}", time=day) for at, day in enumerate(days)] + [feature("new", time=days[1]), feature("lone", time="2024-02-01T00:00:00")])
    records = records_df(spark, [record("a", day) for day in days] + [record("b", days[2])])
    old_lines, old_records = parse_feed_lines(lines.where("line_id < 4")), records.where("object_key NOT LIKE '%/b_%'")
    write_processed(processed_rows(old_lines, old_records), path)
    before = files_below(spark, path)

    dates = touched_dates(parse_feed_lines(lines.where("line_id >= 4")), records.where("object_key LIKE '%/b_%'"))
    assert {row.quake_date.isoformat() for row in dates.collect()} == {"2024-01-02", "2024-01-03", "2024-02-01"}
    for _ in range(2):
        refresh_processed(parse_feed_lines(lines), records, dates, path)
        expected = processed_rows(parse_feed_lines(lines), records)
        assert sorted(read_processed(spark, path).collect()) == sorted(expected.collect())
    kept = {file for file in before if "-01-01" in file[0] or "-01-04" in file[0]}
    assert len(kept) >= 2 and kept <= files_below(spark, path) and not (before - kept) & files_below(spark, path)


def gold_row(spark, *rows):
    """Gold rows from id, time, magnitude and place."""
    df = spark.createDataFrame(list(rows), "id string, quake_time string, magnitude double, location string")
    time = F.col("quake_time").cast("timestamp")
    others = {name: F.lit(1.5) for name in ("latitude", "longitude", "temperature_2m", "relative_humidity_2m", "wind_speed_10m")}
    return df.withColumns({"quake_time": time, "quake_date": F.to_date(time), "weather_time": time, "weather_date": F.to_date(time), **others})


@pytest.mark.parametrize("provider", ["orc", "parquet"])
def test_rows_are_appended_in_the_format_of_the_table(spark, provider):
    table, location = fresh_gold(spark, "test-format", provider)
    for _ in range(2):
        gold_append(gold_row(spark, ("a", "2024-01-01 10:00:00", 1.0, "x")), table)
    assert spark.read.format(provider).load(location).count() == table_scan(spark, table).where("quake_date = '2024-01-01' AND id = 'a'").count() == 2


def write_file(spark, path, text):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    stream.write(text.encode())
    stream.close()


def test_compacting_keeps_every_key_and_adds_only_new_ones(spark):
    root = run_folder(spark, "test-compact")
    time = "2024-01-01T10:00:00"
    objects = [record(f"q{at}", time) for at in range(9)] + [record("a b+ü%20", "2024-01-02T10:00:00")]
    objects += [("weather_data/timeless.json", {"quake_time": "soon"}), (record("cut", time)[0], '{"quake')]
    for at, (key, body) in enumerate(objects):
        if at == 9:  # the rest arrives after the first run
            compact_records(spark, root + "/objects", root + "/compact")
        write_file(spark, f"{root}/objects/{key}", body if isinstance(body, str) else json.dumps(body))
    compact_records(spark, root + "/objects", root + "/compact")
    files = files_below(spark, root + "/compact")
    compact_records(spark, root + "/objects", root + "/compact")
    stored = {row.object_key: row for row in read_compacted(spark, root + "/compact").collect()}
    assert stored.keys() == {key for key, _ in objects} and len(files) <= 5
    assert len(stored) == read_compacted(spark, root + "/compact").count()
    broken = stored[record("cut", time)[0]]
    assert (broken.readable, broken.body, stored["weather_data/timeless.json"].weather_date) == (False, '{"quake', None)
    assert stored[objects[9][0]].weather_date == dt.date(2024, 1, 2) and stored[objects[0][0]].temperature_2m == 5.0
    # Enrichment skips the keys of unreadable records too.
    events = parse_feed_lines(lines_df(spark, [feature("cut", time), feature("q1", time), feature("new", time)]))
    assert [row.id for row in skip_enriched(events, read_compacted(spark, root + "/compact")).collect()] == ["new"]


def test_event_table_from_files(spark):
    root = run_folder(spark, "test-events")
    write_file(spark, f"{root}/raw/deep/earthquakes/2024/01/05/07/part one", f"{feature('a')}\n\n{feature('a')}\r\n")
    write_file(spark, f"{root}/raw/earthquakes/yyyy=2024/MM=01/dd=06/part", f"<html>\n{feature(None)}")
    for _ in range(2):
        events, bad = event_table(spark, f"{root}/raw", f"{root}/events")
        assert sorted(((row.ingest_date.day, row.id, row.magnitude) for row in events.collect()), key=str) == [(5, "a", 1.24), (5, "a", 1.24), (6, None, 1.24)]
        assert sorted((row.ingest_date.day, row.file_path.rsplit("/", 1)[1], row.line) for row in bad.collect()) == [(5, "part one", ""), (6, "part", "<html>")]


def test_only_a_missing_store_reads_as_empty(spark):
    root = run_folder(spark, "test-store")
    assert read_store(spark, f"{root}/none").count() == 0
    with pytest.raises(Exception, match="(?i)scheme"):
        read_store(spark, "nosuchscheme://store/records").count()


def test_the_driver_lists_no_record_files(spark, tmp_path):
    bodies = {"weather_data/a b+%41_2024-01-01T00-00-00.json": "{}", "weather_data/_2024-01-01T00-00-00.json": "not an object\n", "weather_data/é.json": ""}
    for name, body in {**bodies, "weather_data/other.txt": "{}"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body, encoding="utf-8")
    records = read_record_files(spark, f"file://{tmp_path}")
    assert {row.object_key: row.body for row in records.collect()} == bodies and records.count() == 3
    assert not records.inputFiles()
