"""Enrichment: request routing, response choice, nearest-hour match, bounds, keys and counts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from seismolake.operators.weather import with_nearest_hour, with_request
from seismolake.plans.enrich import (
    enrich_weather,
    enrichment_outcomes,
    enrichment_summary,
    latest_day_lines,
    nearest_hour_match,
)
from seismolake.sources.raw_lines import parse_feed_lines
from tests.rows import epoch_ms, feature, lines_df, records_df, response, responses_df

AS_OF = dt.datetime(2024, 1, 30, 12, 0, 0)
LAT, LON = 38.824, -122.805


def _match_index(spark, series, event="2024-01-01T10:59:00"):
    lines = lines_df(spark, [feature("q1", time=event, coords=(LON, LAT))])
    resp = responses_df(spark, [response(1, LAT, LON, event[:10], series)])
    rows = nearest_hour_match(parse_feed_lines(lines), resp, AS_OF).collect()
    return rows[0].match_index if rows else None


def test_event_hour_is_floored(spark):
    assert _match_index(spark, ["2024-01-01T10:00", "2024-01-01T11:00"]) == 0


def test_tie_goes_to_first_position(spark):
    assert _match_index(spark, ["2024-01-01T11:00", "2024-01-01T09:00"]) == 0


def test_unparseable_and_offset_entries_are_skipped(spark):
    assert _match_index(spark, ["junk", "2024-01-01T12:00"]) == 1
    assert _match_index(spark, ["2024-01-01T10:00+00:00", "2024-01-01T13:00"]) == 1
    assert _match_index(spark, ["n/a"]) is None
    assert _match_index(spark, []) is None


def test_tolerance_is_exclusive(spark):
    hour = dt.datetime(2024, 1, 1, 10)
    near = (hour + dt.timedelta(hours=998)).strftime("%Y-%m-%dT%H:%M")
    far = (hour + dt.timedelta(hours=999)).strftime("%Y-%m-%dT%H:%M")
    assert _match_index(spark, [near]) == 0
    assert _match_index(spark, [far]) is None


def test_request_routing(spark):
    texts = [
        feature("f", time="2024-01-29T00:00:00.000", coords=(LON, LAT)),
        feature("a", time="2024-01-28T23:59:59.000", coords=(LON, LAT)),
    ]
    rows = with_request(parse_feed_lines(lines_df(spark, texts)), AS_OF).collect()
    assert {r.id: r.source for r in rows} == {"f": "forecast", "a": "archive"}


def _run(spark, texts, responses, records=()):
    parsed = parse_feed_lines(lines_df(spark, texts))
    resp = responses_df(spark, responses)
    recs = records_df(spark, list(records))
    outcomes = {r.line_id: r.outcome for r in enrichment_outcomes(parsed, recs, resp, AS_OF).collect()}
    summary = enrichment_summary(enrichment_outcomes(parsed, recs, resp, AS_OF)).first()
    records_out = enrich_weather(parsed, recs, resp, AS_OF).collect()
    return outcomes, summary, records_out


def test_outcomes_and_counts(spark):
    day = "2024-01-01"
    hours = [f"{day}T{h:02d}:00" for h in range(24)]
    texts = [
        feature("ok", coords=(LON, LAT)),                       # enriched
        feature("ok", coords=(LON, LAT)),                       # same key again: counts twice, one record
        feature("stored", coords=(LON, 1.0)),                   # key already stored
        feature("noresp", coords=(LON, 2.0)),                   # no response for its request
        feature("nomatch", coords=(LON, 3.0)),                  # series without readable times
        feature("short", coords=(LON, 4.0)),                    # match beyond the cut wind array
        feature("nullread", coords=(LON, 5.0)),                 # null reading at the match
        feature("zero", coords=(LON, 6.0)),                     # zero readings are valid
        feature("zerotime", time=0, coords=(LON, LAT)),         # not enrichable
        "not json",                                             # bad
        feature("nocoords", coords=None),                       # not enrichable: no coordinates
    ]
    temps_null = [7.5] * 24
    temps_null[10] = None
    responses = [
        response(1, LAT, LON, day, hours),
        response(2, 1.0, LON, day, hours),
        response(3, 3.0, LON, day, ["x", "y"]),
        response(4, 4.0, LON, day, hours, winds=[4.2] * 10),
        response(5, 5.0, LON, day, hours, temps=temps_null),
        response(6, 6.0, LON, day, hours, temps=[0.0] * 24, hums=[0.0] * 24, winds=[0.0] * 24),
    ]
    stored = [("weather_data/stored_2024-01-01T10-59-00.json", {"quake_time": "x"})]
    outcomes, summary, records = _run(spark, texts, responses, stored)
    assert [outcomes[i] for i in range(11)] == [
        "enriched", "enriched", "skipped", "no_response", "no_match", "out_of_bounds",
        "incomplete", "enriched", "invalid", "bad", "invalid",
    ]
    assert (summary.status, summary.enriched, summary.skipped) == (200, 3, 1)
    keys = sorted(r.weather_key for r in records)
    assert keys == ["weather_data/ok_2024-01-01T10-59-00.json", "weather_data/zero_2024-01-01T10-59-00.json"]
    zero = [r for r in records if r.weather_key.startswith("weather_data/zero")][0]
    assert (zero.temperature_2m, zero.relative_humidity_2m, zero.wind_speed_10m) == (0.0, 0.0, 0.0)
    ok = [r for r in records if r.weather_key.startswith("weather_data/ok")][0]
    assert (ok.quake_time, ok.latitude, ok.longitude, ok.temperature_2m) == ("2024-01-01T10:59:00.123000", LAT, LON, 7.5)


def test_latest_response_wins(spark):
    day = "2024-01-01"
    hours = [f"{day}T{h:02d}:00" for h in range(24)]
    responses = [
        response(1, LAT, LON, day, hours, temps=[1.0] * 24, fetched="2024-01-02 00:00:00"),
        response(2, LAT, LON, day, hours, temps=[2.0] * 24, fetched="2024-01-03 00:00:00"),
        response(3, LAT, LON, day, hours, temps=[3.0] * 24, fetched="2024-01-01 00:00:00"),
    ]
    _, _, records = _run(spark, [feature("ok", coords=(LON, LAT))], responses)
    assert [r.temperature_2m for r in records] == [2.0]


def test_rerun_with_stored_output_yields_nothing(spark):
    day = "2024-01-01"
    hours = [f"{day}T{h:02d}:00" for h in range(24)]
    texts = [feature("ok", coords=(LON, LAT))]
    _, _, first = _run(spark, texts, [response(1, LAT, LON, day, hours)])
    stored = [(r.weather_key, {"quake_time": r.quake_time}) for r in first]
    _, summary, second = _run(spark, texts, [response(1, LAT, LON, day, hours)], stored)
    assert len(first) == 1 and second == [] and summary.skipped == 1


def test_latest_day_selection(spark):
    texts = [feature("a"), feature("b")]
    today = lines_df(spark, texts, day="2024/01/30")
    yesterday = lines_df(spark, texts, day="2024/01/29")
    older = lines_df(spark, texts, day="2024/01/20")
    both = today.unionByName(yesterday.withColumn("line_id", yesterday.line_id + 100))
    assert {r.file_path[:23] for r in latest_day_lines(both, AS_OF).collect()} == {"earthquakes/2024/01/30/"}
    assert {r.file_path[:23] for r in latest_day_lines(yesterday, AS_OF).collect()} == {"earthquakes/2024/01/29/"}
    assert latest_day_lines(older, AS_OF).collect() == []


def _brute_force(times, event_ms):
    """Reference nearest-hour search over Python datetimes."""
    event = dt.datetime.fromtimestamp(event_ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)
    hour = event.replace(minute=0, second=0, microsecond=0)
    best, best_d = None, dt.timedelta(hours=999)
    for i, text in enumerate(times):
        try:
            if len(text) not in (16, 19) or "T" not in text:
                raise ValueError
            t = dt.datetime.fromisoformat(text)
        except ValueError:
            continue
        d = abs(t - hour)
        if d < best_d:
            best, best_d = i, d
    return best


entry = st.one_of(
    st.datetimes(min_value=dt.datetime(2023, 11, 1), max_value=dt.datetime(2024, 3, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:00")
    ),
    st.sampled_from(["n/a", "2024-01-01T10:00+00:00", "", "2024-13-01T00:00"]),
)


@settings(max_examples=25, deadline=None)
@given(series=st.lists(st.lists(entry, max_size=8), min_size=1, max_size=6),
       minute=st.integers(0, 59))
def test_nearest_hour_equals_brute_force(spark, series, minute):
    event_ms = epoch_ms(f"2024-01-01T10:{minute:02d}:30")
    rows = [(i, event_ms, (times, None, None, None)) for i, times in enumerate(series)]
    df = spark.createDataFrame(
        rows,
        "line_id long, event_ms long, hourly struct<time: array<string>, temperature_2m: array<double>, "
        "relative_humidity_2m: array<double>, wind_speed_10m: array<double>>",
    )
    got = {r.line_id: r.match_index for r in with_nearest_hour(df).collect()}
    assert got == {i: _brute_force(times, event_ms) for i, times in enumerate(series)}


def test_narrowing_to_event_days_changes_nothing(spark):
    from seismolake import queries
    from seismolake.plans.enrich import run_enrichment
    from seismolake.session import run_folder
    from seismolake.sources.tables import read_table
    from tests.conftest import sf_dir

    folder = sf_dir("0.01")
    day_lines = parse_feed_lines(latest_day_lines(read_table(spark, folder, "quake_lines"), queries.CLOCK))
    records = read_table(spark, folder, "weather_records")
    responses = read_table(spark, folder, "weather_responses")
    results = []
    for narrow in (False, True):
        written, summary = run_enrichment(
            spark, day_lines, records, responses, queries.CLOCK, run_folder(spark, "test-narrow"),
            narrow_to_event_dates=narrow,
        )
        results.append((sorted(map(tuple, written.collect())), tuple(summary.first())))
    assert results[0] == results[1]
    assert results[0][0]
