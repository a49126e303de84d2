"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scans."""

import pytest

from seismolake import queries as q
from tests.conftest import sf_dir

# Queries that only read; the writing ones run the same operators.
READ_ONLY = [
    "tolerant_line_parse", "arrival_partition", "bad_line_report", "late_arrivals", "event_versions",
    "latest_event_version", "enrichable_events", "transformable_events", "weather_keys", "repeated_keys",
    "weather_record_scan", "weather_normalize", "hourly_readings", "response_health", "response_per_request",
    "weather_requests", "skip_enriched", "weather_lookup", "nearest_hour_match", "enrich_outcomes",
    "enrich_summary", "input_inventory", "join_fanout", "enrichment_coverage", "time_range_filter",
    "avg_magnitude_over_time", "avg_magnitude_by_bucket", "earthquake_geomap", "magnitude_distribution",
    "magnitude_distribution_merged", "temperature_vs_magnitude", "temperature_magnitude_correlation",
    "most_recent_quakes", "daily_magnitude_quantiles_approx", "distinct_events_per_day_approx",
    "gold_partitions", "gold_quality_report", "ingest_summary", "feed_window", "processed_latest_versions",
    "stale_gold_magnitudes", "orphan_records", "place_daily_activity", "request_routing_health", "match_distance_profile",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_operators(spark, name):
    plan = _plan(getattr(q, name)(spark, sf_dir("0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_column_pruning_reaches_the_gold_scan(spark):
    plan = _plan(q.temperature_vs_magnitude(spark, sf_dir("0.001")))
    schema = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schema and all("location" not in line and "wind_speed_10m" not in line for line in schema)
    assert "PushedFilters: [IsNotNull(quake_date), IsNotNull(quake_time)" in plan


def test_each_hourly_series_is_searched_once(spark):
    for name in ("event_hour_temperature", "nearest_hour_match"):
        plan = getattr(q, name)(spark, sf_dir("0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("array_min(") == 1, plan
