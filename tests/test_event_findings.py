"""Main shocks, feed gaps and warmth at event hours against brute force, on rows made up for the tests."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from seismolake.operators.aftershocks import main_shocks
from seismolake.operators.feed_gaps import feed_gaps
from seismolake.operators.weather import event_hour_temperature

DAY_MS = 86_400_000


def follows(one, main):
    """Whether the event ``one`` lies in the window of ``main``."""
    days = 10 ** (0.032 * main[2] + 2.7389) if main[2] >= 6.5 else 10 ** (0.5409 * main[2] - 0.547)
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(x) for x in event[3:]] for event in (one, main))
    cos = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    km = 6371 * math.acos(max(-1, min(1, cos)))
    return main[2] > one[2] and 0 < one[1] - main[1] <= days * DAY_MS and km <= 10 ** (0.1238 * main[2] + 0.983)


def test_main_shocks_match_all_pairs(spark):
    pick, events = random.Random(4), []
    for at in range(500):  # three swarms: at the 180-degree meridian, at the pole, and a plain one
        lon, lat = pick.choice([(180, 10), (0, 90), (20, 45)])
        lon, lat = lon + pick.gauss(0, 0.3) if lat < 90 else pick.uniform(-180, 180), lat + pick.gauss(0, 0.3) if lat < 90 else 90 - abs(pick.gauss(0, 0.3))
        events.append((f"q{at}", pick.randrange(60 * DAY_MS), round(pick.expovariate(0.7) - 1, 1), (lon + 180) % 360 - 180, lat))
    events += [("far", 0, 40.0, 0.0, 0.0), ("low", 5 * DAY_MS, -3.0, 20.0, 45.0)]
    df = spark.createDataFrame([*events, (None, 1, 1.0, 1.0, 1.0), ("gone", None, 1.0, 1.0, 1.0)], "id string, event_ms long, magnitude double, longitude double, latitude double")
    expected = {}
    for one in events:
        mains = [main for main in events if follows(one, main)]
        expected[one[0]] = min(mains, key=lambda main: (-main[2], main[1], main[0]))[0] if mains else None
    found = main_shocks(df)
    assert {row.id: row.main_id for row in found.collect()} == expected
    assert 50 < sum(main not in (None, "far") for main in main_ids(spark, df.where("id <> 'far'"))) < 500
    assert main_shocks(df.where("false")).count() == 0


def main_ids(spark, events):
    return [row.main_id for row in main_shocks(events).collect()]


def test_gaps_between_successful_polls(spark):
    day = lambda text: f"2024-01-{text}:00:00"
    polls = [
        (day("01T00"), day("01T06"), 503), (day("01T04"), day("02T00"), 200), (day("01T05"), day("01T08"), 200), (day("02T00"), day("02T01"), 200),
        (day("05T00"), day("05T06"), 200), (day("02T01"), day("05T00"), 503), (day("03T00"), day("04T00"), 503), (day("05T06"), day("06T00"), 503),
        (day("09T00"), day("08T00"), 200), ("2023-01-01", day("08T00"), 200), (day("05T01"), day("05T02"), 503), (None, None, 200),
    ]
    rows = [(at, *bounds, status, '{"features": []}') for at, (*bounds, status) in enumerate(polls)]
    df = spark.createDataFrame(rows, "poll_id long, window_start string, window_end string, http_status int, body string")
    found = [(row.gap_start, row.gap_end, row.seconds // 3600, row.failed_polls) for row in feed_gaps(df).orderBy("gap_start").collect()]
    time = lambda date, hour: dt.datetime(2024, 1, date, hour)
    assert found == [(time(1, 0), time(1, 4), 4, 1), (time(2, 1), time(5, 0), 71, 2), (time(5, 6), time(6, 0), 18, 1)]
    failed = feed_gaps(df.where("http_status = 503")).collect()
    assert [(row.gap_start, row.gap_end, row.failed_polls) for row in failed] == [(time(1, 0), time(6, 0), 5)]
    assert feed_gaps(df.where("http_status = 200 AND poll_id < 4")).count() == feed_gaps(df.where("false")).count() == 0


def test_warmth_at_event_hours_does_not_depend_on_the_scale(spark):
    nan, start = float("nan"), int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hours = [f"2024-01-02T{hour:02d}:00" for hour in range(4)] + ["n/a", "2024-01-03T00:00"]
    series = [([1.0, 2.0, 6.0, None, 50.0, 70.0], 2), ([nan, 4.0, 2.0], 1), ([1.0, 1.5], 1), ([1.0, None], 1), ([nan], 0), ([1.0], 3), (None, 0)]
    df = spark.createDataFrame([(start, (hours, values), at) for values, at in series], "event_ms long, hourly struct<time: array<string>, temperature_2m: array<double>>, match_index int")
    expected = [6.0 - 3.0, 4.0 - 3.0, 1.5 - 1.25]
    for shift in (0.0, 1e9):
        moved = df.withColumn("hourly", F.struct("hourly.time", F.transform("hourly.temperature_2m", lambda t: t + shift).alias("temperature_2m")))
        row = event_hour_temperature(moved).first()
        assert row.events == 3 and math.isclose(row.mean_difference, statistics.mean(expected))
        assert math.isclose(row.standard_error, statistics.stdev(expected) / math.sqrt(3))
    assert tuple(event_hour_temperature(df.where("false")).first()) == (0, None, None)
    assert event_hour_temperature(df.limit(1)).first().standard_error is None


def test_main_shocks_need_no_cross_join(spark):
    events = spark.createDataFrame([("a", 0, 5.0, 1.0, 1.0), ("b", 9, 4.0, 1.0, 1.0)], "id string, event_ms long, magnitude double, longitude double, latitude double")
    setting = "spark.sql.crossJoin.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # any join without an equal key now fails
    try:
        assert set(main_ids(spark, events)) == {None, "a"}
    finally:
        spark.conf.set(setting, before)
