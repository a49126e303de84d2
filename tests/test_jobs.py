"""Transform, quality, publish, catalog and the dashboard analytics on hand-built rows."""

import datetime as dt
import uuid

import pytest

from seismolake.operators import analytics
from seismolake.operators.quality import QualityError, quality_report
from seismolake.plans.transform import processed_rows, read_processed, transform_processed, write_processed
from seismolake.session import run_folder
from seismolake.sources.catalog import catalog_register, partition_rows
from seismolake.sources.raw_lines import parse_feed_lines
from tests.rows import feature, lines_df, records_df


def _record(lat, lon, when="2024-01-01T10:59:00.123000", temp=7.5):
    return {"quake_time": when, "latitude": lat, "longitude": lon, "temperature_2m": temp,
            "relative_humidity_2m": 81, "wind_speed_10m": 4.2}


def _inputs(spark):
    texts = [
        feature("a", coords=(-122.805, 38.824)),
        feature("b", coords=(-122.8051, 38.8241), time="2024-01-01T11:30:00.000"),
        feature("lonely", coords=(10.0, 10.0)),
        feature("nullid", coords=(20.0, 20.0)) .replace('"id": "nullid"', '"id": null'),
    ]
    records = [
        ("weather_data/a_2024-01-01T10-59-00.json", _record(38.824, -122.805)),
        ("weather_data/b_2024-01-01T11-30-00.json", _record(38.8241, -122.8051, "2024-01-01T11:30:00")),
        ("weather_data/x.json", _record(20.0, 20.0)),
        ("weather_data/broken.json", '{"quake_time": "2024-01-01T10:59'),
    ]
    return parse_feed_lines(lines_df(spark, texts)), records_df(spark, records)


def test_join_fanout_and_duplicate_groups(spark):
    parsed, records = _inputs(spark)
    rows = processed_rows(parsed, records).collect()
    # Two events and two weather rows share one cell and day: 4 rows; the null-id event joins once.
    assert len(rows) == 5
    assert sorted(r.id for r in rows if r.id) == ["a", "a", "b", "b"]
    assert rows[0].__fields__ == [
        "id", "latitude", "longitude", "quake_time", "magnitude", "location", "weather_latitude",
        "weather_longitude", "weather_time", "weather_date", "temperature_2m", "relative_humidity_2m",
        "wind_speed_10m", "quake_date",
    ]
    report = {(r.check, r.subject): r.value for r in quality_report(processed_rows(parsed, records), spark).collect()}
    assert report[("duplicate_groups", "id,quake_time")] == "2"
    assert report[("null_count", "id")] == "1"
    assert report[("row_count", "*")] == "5"
    assert report[("type", "magnitude")] == "double"


def test_quality_reports_long_magnitude_and_strict_mode(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2024, 1, 1), 1.0, 2.0, 3.0, 4)],
        "id string, quake_time timestamp, latitude double, longitude double, temperature_2m double, magnitude bigint",
    )
    report = {(r.check, r.subject): r.value for r in quality_report(df, spark).collect()}
    assert report[("type", "magnitude")] == "bigint" and report[("null_count", "id")] == "1"
    with pytest.raises(QualityError):
        quality_report(df, spark, strict=True)


def test_overwrite_replaces_the_whole_dataset(spark):
    parsed, records = _inputs(spark)
    path = run_folder(spark, "test-processed")
    first = transform_processed(spark, parsed, records, path).collect()
    assert len(first) == 5
    later = parse_feed_lines(lines_df(spark, [feature("c", coords=(20.0, 20.0), time="2024-01-01T10:00:00.000")]))
    late_records = records_df(spark, [("k", _record(20.0, 20.0, "2024-01-01T10:00:00"))])
    write_processed(processed_rows(later, late_records), path)
    again = read_processed(spark, path).collect()
    assert [r.id for r in again] == ["c"]
    # Transforming twice gives the same rows.
    assert sorted(map(tuple, transform_processed(spark, parsed, records, path).collect()), key=str) == sorted(
        map(tuple, first), key=str
    )


def test_catalog_register_is_idempotent(spark):
    parsed, records = _inputs(spark)
    root = run_folder(spark, "test-catalog")
    write_processed(processed_rows(parsed, records), f"{root}/processed")
    db = "test_" + uuid.uuid4().hex[:8]
    table = catalog_register(spark, f"{root}/processed", db, "quakes", f"{root}/db")
    assert table == f"{db}.eq_quakes"
    first = sorted(map(tuple, partition_rows(spark, table).collect()))
    catalog_register(spark, f"{root}/processed", db, "quakes", f"{root}/db")
    assert sorted(map(tuple, partition_rows(spark, table).collect())) == first == [(dt.date(2024, 1, 1), 5)]
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["quake_date"]


def _gold(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t), dt.date.fromisoformat(t[:10]), m, 1.0, 2.0, temp) for i, t, m, temp in rows],
        "id string, quake_time timestamp, quake_date date, magnitude double, latitude double, longitude double, temperature_2m double",
    )


def test_magnitude_labels_repeat_unless_merged(spark):
    gold = _gold(spark, [("a", "2024-01-01 01:00:00", 1.21, 1.0), ("b", "2024-01-01 02:00:00", 1.24, 2.0),
                         ("c", "2024-01-01 03:00:00", 1.24, 3.0), ("d", "2024-01-01 04:00:00", None, 4.0),
                         ("e", "2024-01-01 05:00:00", 1.25, 5.0)])
    dist = [(str(r.magnitude_label) if r.magnitude_label is not None else None, r.quake_count)
            for r in analytics.magnitude_distribution(gold).collect()]
    assert dist == [("1.2", 1), ("1.2", 2), ("1.3", 1), (None, 1)]
    merged = [(str(r.magnitude_label) if r.magnitude_label is not None else None, r.quake_count)
              for r in analytics.magnitude_distribution_merged(gold).collect()]
    assert merged == [("1.2", 3), ("1.3", 1), (None, 1)]


def test_null_only_day_keeps_a_null_mean_and_range_is_inclusive(spark):
    gold = _gold(spark, [("a", "2024-01-01 00:00:00", None, 1.0), ("b", "2024-01-02 12:00:00", 2.0, 1.0),
                         ("c", "2024-01-03 12:00:01", 3.0, 1.0)])
    rows = analytics.time_range_filter(gold, "2024-01-01 00:00:00", "2024-01-03 12:00:00")
    days = [(str(r.quake_day), r.avg_magnitude) for r in analytics.avg_magnitude_over_time(rows).collect()]
    assert days == [("2024-01-01 00:00:00", None), ("2024-01-02 00:00:00", 2.0)]


def test_correlation_nulls_and_line(spark):
    few = _gold(spark, [("a", "2024-01-01 00:00:00", 1.0, 5.0)])
    r = analytics.temperature_magnitude_correlation(analytics.temperature_vs_magnitude(few)).first()
    assert (r.pairs, r.pearson_r, r.slope, r.intercept) == (1, None, None, None)
    line = _gold(spark, [("a", "2024-01-01 00:00:00", 1.0, 0.0), ("b", "2024-01-01 01:00:00", 3.0, 1.0),
                         ("c", "2024-01-01 02:00:00", 5.0, 2.0)])
    r = analytics.temperature_magnitude_correlation(analytics.temperature_vs_magnitude(line)).first()
    assert r.pairs == 3 and abs(r.pearson_r - 1.0) < 1e-12 and abs(r.slope - 2.0) < 1e-12 and abs(r.intercept - 1.0) < 1e-12
    flat = _gold(spark, [("a", "2024-01-01 00:00:00", 1.0, 0.0), ("b", "2024-01-01 01:00:00", 1.0, 1.0)])
    r = analytics.temperature_magnitude_correlation(analytics.temperature_vs_magnitude(flat)).first()
    assert r.pearson_r is None and r.slope == 0.0 and r.intercept == 1.0


def test_approximate_aggregates_against_exact(spark):
    rows = []
    for day in range(1, 4):
        for i in range(400 * day):
            rows.append((f"id{i % (150 * day)}", f"2024-01-0{day} {i % 24:02d}:00:00", round((i * 37 % 90) / 10, 2), 1.0))
    gold = _gold(spark, rows)
    quant = {r.quake_date: r for r in analytics.daily_magnitude_quantiles_approx(gold).collect()}
    distinct = {r.quake_date: r for r in analytics.distinct_events_per_day_approx(gold).collect()}
    for day in range(1, 4):
        d = dt.date(2024, 1, day)
        mags = sorted(m for _, t, m, _ in rows if t.startswith(f"2024-01-0{day}"))
        n = len(mags)
        tol = -(-n // 100)
        for value, p in ((quant[d].median_magnitude, 0.5), (quant[d].p90_magnitude, 0.9)):
            exact_rank = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, m in enumerate(mags) if m == value]
            assert ranks and any(abs(rk - exact_rank) <= tol for rk in ranks)
        exact = len({(i, t) for i, t, _, _ in rows if t.startswith(f"2024-01-0{day}")})
        assert abs(distinct[d].approx_events - exact) <= 0.05 * exact and distinct[d].rows == n


@pytest.mark.parametrize(
    "query",
    [
        analytics.avg_magnitude_over_time,
        analytics.earthquake_geomap,
        analytics.magnitude_distribution,
        analytics.temperature_vs_magnitude,
    ],
)
def test_dashboard_queries_prune_gold_partitions(spark, query):
    root = run_folder(spark, "test-prune")
    gold = _gold(spark, [("a", "2024-01-01 00:00:00", 1.0, 1.0), ("b", "2024-02-01 00:00:00", 2.0, 1.0)])
    gold.write.partitionBy("quake_date").parquet(root)
    table = spark.read.parquet(root)
    df = query(analytics.time_range_filter(table, "2024-01-01 00:00:00", "2024-01-05 00:00:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line or "PartitionFilters" in line]
    assert any("PartitionFilters: [isnotnull(quake_date" in line and "quake_date" in line for line in scan), plan
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan
    assert df.count() == 1
