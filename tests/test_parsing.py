"""Tolerant parsing of feed lines and the two event filters."""

from seismolake.operators.events import enrichable_events, transformable_events, weather_keys
from seismolake.sources.raw_lines import parse_feed_lines, tolerant_line_parse
from tests.rows import feature, lines_df


def _reasons(spark, texts):
    parsed = parse_feed_lines(lines_df(spark, texts)).orderBy("line_id").collect()
    return [r.reason for r in parsed]


def test_quarantine_reasons(spark):
    # Made-up delivery faults: blanks, a truncated line, an error page and wrong field types.
    texts = [
        feature(),
        "",
        "   ",
        "﻿",
        '{"type":"Feature","properties":{"mag":1.3,"place":"trunc',
        "<html><body>502 Bad Gateway</body></html>",
        '{"properties":{"mag":"1,4","time":"yesterday"},"geometry":{"coordinates":"n/a"},"id":7}',
        '{"id": 7}',
        '{"id": "x"} trailing',
        "﻿" + feature(),
        '[1, 2]',
        '{"id":"a","properties":{"time":1.5}}',
        '{"id":"a","geometry":{"coordinates":[1.0,"2"]}}',
        '{"id":"a","geometry":{"coordinates":[1.0,null]}}',
    ]
    assert _reasons(spark, texts) == [
        None, "blank", "blank", "blank", "not_object", "not_object", "wrong_type", "wrong_type",
        "not_object", "not_object", "not_object", "wrong_type", "wrong_type", "wrong_type",
    ]


def test_malformed_line_between_good_ones(spark):
    texts = [feature("a"), "{broken", feature("b")]
    rows = tolerant_line_parse(lines_df(spark, texts)).orderBy("line_id").collect()
    assert [r.id for r in rows] == ["a", "b"]


def test_field_values(spark):
    texts = [
        feature("q1", mag=1, place="  Ñandor Ridge  ", coords=(-122.805, 38.824, 2.1), unknown={"x": 1}),
        '{"properties":{"time":1704106740123,"mag":null},"geometry":null}',
        '{"id":null,"properties":{"time":0},"geometry":{"coordinates":[5.5]}}',
    ]
    rows = tolerant_line_parse(lines_df(spark, texts)).orderBy("line_id").collect()
    assert rows[0].magnitude == 1.0 and rows[0].place == "  Ñandor Ridge  "
    assert (rows[0].longitude, rows[0].latitude, rows[0].n_coords) == (-122.805, 38.824, 3)
    assert rows[1].id is None and rows[1].n_coords is None and rows[1].magnitude is None
    assert rows[2].event_ms == 0 and rows[2].longitude == 5.5 and rows[2].latitude is None


def test_time_zero_and_one_coordinate_fail_enrichment_but_pass_transform(spark):
    texts = [
        feature("ok"),
        feature("zero", time=0),
        feature("one", coords=(1.0,)),
        feature("none", time=None),
        feature("nocoords", coords=None),
    ]
    parsed = parse_feed_lines(lines_df(spark, texts))
    assert sorted(r.id for r in enrichable_events(parsed).collect()) == ["ok"]
    assert sorted(r.id for r in transformable_events(parsed).collect()) == ["ok", "one", "zero"]


def test_rounding_and_whole_seconds(spark):
    texts = [
        feature("a", coords=(1.005, -0.125), time="2024-01-01T23:59:59.999"),
        feature("b", coords=(-122.805, 38.824), time="2024-01-01T10:59:00.000"),
    ]
    rows = {r.id: r for r in transformable_events(parse_feed_lines(lines_df(spark, texts))).collect()}
    assert (rows["a"].longitude, rows["a"].latitude) == (1.01, -0.13)
    assert str(rows["a"].quake_time) == "2024-01-01 23:59:59" and str(rows["a"].quake_date) == "2024-01-01"
    assert (rows["b"].longitude, rows["b"].latitude) == (-122.81, 38.82)


def test_weather_keys(spark):
    texts = [
        feature("q1", time="2024-01-01T10:59:00.123"),
        feature(..., time="2024-01-01T10:59:00.000"),
        feature(None, time="2024-01-01T10:59:00.000"),
        feature("MiXed Case", time="2024-01-01T10:59:00.005"),
    ]
    rows = weather_keys(parse_feed_lines(lines_df(spark, texts))).orderBy("line_id").collect()
    assert [(r.weather_key, r.quake_time) for r in rows] == [
        ("weather_data/q1_2024-01-01T10-59-00.json", "2024-01-01T10:59:00.123000"),
        ("weather_data/unknown_2024-01-01T10-59-00.json", "2024-01-01T10:59:00"),
        ("weather_data/unknown_2024-01-01T10-59-00.json", "2024-01-01T10:59:00"),
        ("weather_data/MiXed Case_2024-01-01T10-59-00.json", "2024-01-01T10:59:00.005000"),
    ]


def test_quarantine_keeps_id_text_and_reason(spark):
    from seismolake.session import run_folder
    from seismolake.sources.raw_lines import parse_and_quarantine

    texts = [feature("a"), "{broken", "", feature("b")]
    usable, quarantine = parse_and_quarantine(spark, lines_df(spark, texts), run_folder(spark, "test-quarantine"))
    assert sorted(r.id for r in usable.collect()) == ["a", "b"]
    assert sorted((r.line_id, r.line, r.reason) for r in quarantine.collect()) == [
        (1, "{broken", "not_object"), (2, "", "blank"),
    ]
