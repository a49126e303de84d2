"""Merged events and sequences against brute force, on rows made up for the tests."""

import math
import random

import pytest

from seismolake.operators.linking import connect
from seismolake.operators.sequences import _cubes, merged_events, quake_sequences
from seismolake.sources.raw_lines import parse_feed_lines

HOUR_MS = 3_600_000
EVENTS = "id string, event_ms long, magnitude double, longitude double, latitude double"


def close(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(x) for x in event[3:]] for event in (a, b))
    share = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return abs(a[1] - b[1]) <= 24 * HOUR_MS and 2 * 6371 * math.asin(min(1, math.sqrt(share))) <= 10


def all_sequences(events):
    left, found = set(range(len(events))), []
    while left:
        group, new = [], [left.pop()]
        while new:
            group.append(one := new.pop())
            near = {other for other in left if close(events[one], events[other])}
            left -= near
            new += near
        rows = [events[at] for at in group]
        first = min(rows, key=lambda row: (row[1], row[0]))
        largest = min((row for row in rows if row[2] is not None), key=lambda row: (-row[2], row[1], row[0]), default=(None,) * 3)
        found.append((first[0], len(rows), first[1], max(row[1] for row in rows), largest[2], largest[0]))
    return sorted(found)


@pytest.mark.parametrize("spread, days", [(0.3, 20), (0.08, 6), (1.5, 30)])
def test_sequences_match_all_pairs(spark, spread, days):
    pick, events = random.Random(days), []
    for at in range(900):  # around the 180-degree meridian, at a pole, and elsewhere
        lon, lat = pick.choice([(180, 10), (0, 90), (20, 45)])
        lon, lat = (lon + pick.gauss(0, spread), lat + pick.gauss(0, spread)) if lat < 90 else (pick.uniform(-180, 180), 90 - abs(pick.gauss(0, spread)))
        events.append((f"q{at}", pick.randrange(1, days * 24 * HOUR_MS), pick.choice([None, round(pick.expovariate(0.7), 1)]), (lon + 180) % 360 - 180, lat))
    unusable = [(None, 1, 1.0, 1.0, 1.0), ("timeless", None, 1.0, 1.0, 1.0), ("zero", 0, 1.0, 1.0, 1.0), ("placeless", 1, 1.0, None, 1.0)]
    found = quake_sequences(spark.createDataFrame([*events, *unusable], EVENTS))
    expected = all_sequences(events)
    assert sorted(map(tuple, found.collect())) == expected
    assert 5 < len(expected) < 900


@pytest.mark.parametrize("linked", [True, False])
def test_swarms_that_touch_inside_are_one_sequence(spark, linked):
    """Places are km east and north; the only link is between events that are outermost in no direction and at no time."""
    west = [(0, -2, 1), (0, -2, 9), (-1, 2, 5), (-0.04, 0, 5)]
    east = [(9.9, 2, 1), (9.9, 2, 9), (11, -2, 5), (9.94 if linked else 9.98, 0, 5)]
    km = math.degrees(1 / 6371)
    # Moved so that each swarm lies in one cube.
    events = [(f"q{at}", hour * HOUR_MS, 1.0, (x + 2) * km, (y + 31.5) * km) for at, (x, y, hour) in enumerate(west + east)]
    assert len(all_sequences(events)) == 2 - linked
    assert sorted(map(tuple, quake_sequences(spark.createDataFrame(events, EVENTS)).collect())) == all_sequences(events)


def test_a_lone_event_is_held_once_in_its_cube(spark):
    cube = "id string, x double, y double, z double, event_ms long, cube_x long, cube_y long, cube_z long, cube_event_ms long"
    rows = [("a", 1.0, 2.0, 3.0, 4, 0, 0, 0, 0), ("b", 1.0, 2.0, 3.0, 4, 1, 0, 0, 0), ("c", 0.0, 5.0, 3.0, 4, 1, 0, 0, 0)]
    lone, pair = _cubes(spark.createDataFrame(rows, cube)).orderBy("cube").collect()
    assert (lone.n, lone.low, lone.high, lone.edges) == (1, None, None, [(1.0, 2.0, 3.0, 4)])
    assert (pair.n, pair.low, pair.high, len(pair.edges)) == (2, (0.0, 2.0, 3.0, 4), (1.0, 5.0, 3.0, 4), 2)


def test_no_events_no_sequences(spark):
    assert quake_sequences(spark.createDataFrame([], EVENTS)).count() == 0


def test_ids_that_any_line_names_together_are_one_earthquake(spark):
    """Feed lines are made up; ids chain from ``a`` to ``d`` through a list that comes without a line of its own."""
    line = lambda own, ids, mag: f'{{"id": {own}, "properties": {{"mag": {mag}, "ids": {ids}}}}}'
    texts = [
        line('"a"', '",a,b,"', 1), line('"c"', '",b,c,"', 2), line('"d"', '"c"', 3), line('"a"', "null", 4), line('"e"', "[1]", 5),
        line('"f"', "7", 6), line("null", '",a,e,"', 7), line('"E"', '" e,,"', 8), line('"7"', '""', 9), "broken",
    ]
    rows = [(at, "2024-01-01 00:00:00", text) for at, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, arrival_time string, line string")
    found = {row.id: (row.magnitude, row.ids, row.lines) for row in merged_events(parse_feed_lines(lines)).collect()}
    assert found == {"a": (4.0, 4, 4), "e": (5.0, 1, 1), "f": (6.0, 1, 1), "E": (8.0, 2, 1), "7": (9.0, 1, 1)}
    assert merged_events(parse_feed_lines(lines.where("false"))).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 700).selectExpr("cast(id AS string) AS a", "cast(id + 1 AS string) AS b")
    roots = connect(links, "a", "b")
    assert roots.count() == 700 and roots.select("root").distinct().count() == 1
