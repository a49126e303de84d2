"""Queries without reference SQL, checked against exact answers, round trips or their batch twins."""

import json
import math

from seismolake import queries as q
from tests.conftest import sf_dir


def test_quantiles_are_within_one_percent_of_exact_ranks(spark, duck_factory):
    folder = sf_dir("0.01")
    got = {r.quake_date: r for r in q.daily_magnitude_quantiles_approx(spark, folder).collect()}
    exact = duck_factory(folder).sql(
        "SELECT quake_date, list_sort(list(magnitude)) FROM quake_weather "
        "WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' "
        "AND magnitude IS NOT NULL GROUP BY quake_date"
    ).fetchall()
    assert len(got) == len(exact)
    for day, mags in exact:
        n = len(mags)
        row = got[day]
        assert row.n == n
        tol = math.ceil(0.01 * n)
        for value, p in ((row.median_magnitude, 0.5), (row.p90_magnitude, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, m in enumerate(mags) if m == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_distinct_estimates_are_within_five_percent(spark, duck_factory):
    folder = sf_dir("0.1")
    got = {r.quake_date: r for r in q.distinct_events_per_day_approx(spark, folder).collect()}
    exact = duck_factory(folder).sql(
        "SELECT quake_date, count(*), count(DISTINCT (coalesce(id, '<null>'), id IS NULL, quake_time)) FROM quake_weather "
        "WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' "
        "GROUP BY quake_date"
    ).fetchall()
    assert len(got) == len(exact)
    for day, rows, distinct in exact:
        assert got[day].rows == rows
        assert abs(got[day].approx_events - distinct) <= 0.05 * distinct


def _feed_expected(duck, folder):
    rows = duck.sql(
        "SELECT poll_id, CAST(timezone('UTC', requested_at) AS DATE), body FROM quake_feed "
        "WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"
    ).fetchall()
    out = []
    for poll_id, day, body in rows:
        features = json.loads(body).get("features")
        if not isinstance(features, list):
            continue
        for pos, f in enumerate(features):
            fid = f.get("id") if isinstance(f, dict) else None
            t = (f.get("properties") or {}).get("time") if isinstance(f, dict) else None
            t = t if isinstance(t, int) and not isinstance(t, bool) else None
            out.append((poll_id, pos, day, None if fid is None else str(fid), t, f))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _feed_actual(rows):
    """Rows with the feature parsed: numbers compare by value (62 equals 62.0)."""
    return sorted(
        ((r.poll_id, r.position, r.ingest_date, r.feature_id, r.event_ms, json.loads(r.feature)) for r in rows),
        key=lambda r: (r[0], r[1]),
    )


def test_ingest_feed_round_trips_every_feature(spark, duck_factory):
    folder = sf_dir("0.1")
    expected = _feed_expected(duck_factory(folder), folder)
    assert expected
    actual = _feed_actual(q.ingest_feed(spark, folder).collect())
    assert actual == expected
    # Even the canonical text agrees: numbers keep their decimal form (62.0 stays 62.0).
    canonical = [json.dumps(r[5], sort_keys=True) for r in actual]
    assert canonical == [json.dumps(r[5], sort_keys=True) for r in expected]


def test_stream_delivery_equals_batch_ingest(spark):
    folder = sf_dir("0.01")
    assert _feed_actual(q.stream_feed_delivery(spark, folder).collect()) == _feed_actual(
        q.ingest_feed(spark, folder).collect()
    )


def test_stream_enrichment_keys_equal_batch_keys(spark):
    folder = sf_dir("0.01")
    streamed = [r.weather_key for r in q.stream_incremental_enrich(spark, folder).collect()]
    batch = [r.weather_key for r in q.enrich_weather(spark, folder).collect()]
    assert len(streamed) == len(set(streamed))
    assert sorted(streamed) == sorted(batch)


def test_raw_schema_infer_finds_the_feature_fields(spark):
    rows = {r.field: r.data_type for r in q.raw_schema_infer(spark, sf_dir("0.01")).collect()}
    assert {"id", "properties", "geometry", "type"} <= set(rows)
    assert rows["properties"].startswith("struct<") and "mag:" in rows["properties"]
