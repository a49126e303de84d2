"""Reruns, foreign folders and damaged lines: what a daily schedule meets after its first day."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from seismolake.plans.enrich import latest_day_lines, run_enrichment
from seismolake.sources.raw_lines import parse_feed_lines
from seismolake.sources.tables import read_table
from tests.conftest import sf_dir

AS_OF = dt.datetime(2026, 3, 31, 12)
LINE = "line_id bigint, file_path string, line_no int, arrival_time timestamp, line string"


def lines(spark, *texts, folder="earthquakes"):
    rows = [(at, f"{folder}/2026/03/31/05/part", at, AS_OF, text) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINE)


def test_second_run_on_one_store_stores_nothing(spark):
    folder = sf_dir("0.001")
    parsed = parse_feed_lines(read_table(spark, folder, "quake_lines"))
    records, responses = (read_table(spark, folder, name) for name in ("weather_records", "weather_responses"))
    store = tempfile.mkdtemp(prefix="seismolake-tests-") + "/store"
    first, summary = run_enrichment(spark, parsed, records, responses, AS_OF, store)
    stored, enriched = first.count(), summary.first()["enriched"]
    assert stored > 0
    second, summary = run_enrichment(spark, parsed, records, responses, AS_OF, store)
    assert second.count() == 0
    again = summary.first()
    assert again["enriched"] == 0 and again["skipped"] >= enriched
    assert spark.read.parquet(store).count() == stored


def test_newest_day_is_found_below_any_folder(spark):
    assert latest_day_lines(lines(spark, "{}", folder="bucket/earthquakes"), AS_OF).count() == 1


# Made-up damage: lines that lost the line feed between them, or gained characters.
@pytest.mark.parametrize("text", ['{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"} junk {"id":"b"}', '{"id":"a"}}'])
def test_only_one_object_a_line_is_usable(spark, text):
    usable = parse_feed_lines(lines(spark, text, '{"id":"a"}')).orderBy("line_id").select("usable")
    assert [row.usable for row in usable.collect()] == [False, True]


def test_times_in_other_units_stop_no_run(spark):
    feature = '{{"id":"{}","properties":{{"time":{},"mag":1.5,"place":"x"}},"geometry":{{"coordinates":[1.0,2.0,3.0]}}}}'
    times = (1_774_900_000_000, 1_774_900_000_000_000, 1_774_900_000_000_000_000)
    parsed = parse_feed_lines(lines(spark, *(feature.format(i, t) for i, t in enumerate(times))))
    folder = sf_dir("0.001")
    responses = read_table(spark, folder, "weather_responses")
    records = read_table(spark, folder, "weather_records").where(F.lit(False))
    store = tempfile.mkdtemp(prefix="seismolake-tests-") + "/store"
    _, summary = run_enrichment(spark, parsed, records, responses, AS_OF, store, narrow_to_event_dates=True)
    assert summary.first()["status"] == 200
