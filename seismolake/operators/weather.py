"""Weather-side steps: hourly series, requests, lookup and nearest-hour match.

A landed response answers one request ``(source, latitude, longitude,
request_date)`` with four parallel hourly arrays.  The enrichment reads the
request each event needs, finds the one chosen response of that request
key, fetches its series by response id, and picks the series position closest to the event's hour -- all with
built-in higher-order array functions, so a series is never exploded to rows
unless a query asks for rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.arrays import safe_size, shortest_size
from seismolake.functions.time import (
    day_offset,
    epoch_ms_to_timestamp,
    floor_hour,
    micros_between,
    parse_hour_entry,
    utc_timestamp,
)

REQUEST_KEY = ("source", "latitude", "longitude", "request_date")
HOURLY_FIELDS = "temperature_2m,relative_humidity_2m,wind_speed_10m"
MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
FORECAST = "forecast"
ARCHIVE = "archive"
# A matched hour must be closer than this.
MATCH_TOLERANCE_HOURS = 999


def _as_of_date(as_of: str | dt.datetime) -> Column:
    return F.to_date(utc_timestamp(as_of))


def _hourly(name: str) -> Column:
    return F.col("hourly").getField(name)


def hourly_readings(responses: DataFrame) -> DataFrame:
    """One row per series position of every response with a non-null series.

    Positions run to the longest of the four arrays; a missing array or a
    position past an array's end reads as null.  The zipped array is built
    first so the generator copies only ``response_id`` per output row.
    """
    arrays = [_hourly("time"), *[_hourly(m) for m in MEASURES]]
    longest = F.greatest(*[safe_size(a) for a in arrays])
    rows = F.transform(
        F.sequence(F.lit(0), longest - 1),
        lambda i: F.struct(
            i.alias("idx"),
            F.get(_hourly("time"), i).alias("time"),
            *[F.get(_hourly(m), i).alias(m) for m in MEASURES],
        ),
    )
    return responses.where(F.col("hourly").isNotNull()).select(
        "response_id", F.inline(F.when(longest > 0, rows))
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Per response: series length, readable times, shortest measure array, null readings,
    and whether readable times strictly increase (null with fewer than two)."""
    times = _hourly("time")
    parsed = F.filter(F.transform(times, parse_hour_entry), lambda t: t.isNotNull())
    n = F.size(parsed)
    pairs = F.greatest(n - 1, F.lit(0))
    increasing = F.forall(
        F.zip_with(F.slice(parsed, 2, pairs), F.slice(parsed, 1, pairs), lambda later, earlier: later > earlier),
        lambda ok: ok,
    )
    null_readings = sum(
        (safe_size(F.filter(_hourly(m), lambda x: x.isNull())) for m in MEASURES), F.lit(0)
    )
    return responses.select(
        "response_id",
        safe_size(times).alias("entries"),
        F.coalesce(n, F.lit(0)).alias("readable_times"),
        shortest_size(*[_hourly(m) for m in MEASURES]).alias("shortest_measure"),
        null_readings.alias("null_readings"),
        F.when(n >= 2, increasing).alias("ascending"),
    )


def response_per_request(responses: DataFrame) -> DataFrame:
    """The response each request key resolves to: latest ``fetched_at``, then highest id,
    with the number of responses sharing the key."""
    order = F.struct("fetched_at", "response_id")
    return responses.groupBy(*REQUEST_KEY).agg(
        F.max_by("response_id", order).alias("response_id"),
        F.count(F.lit(1)).alias("responses"),
    )


def chosen_response_ids(responses: DataFrame) -> DataFrame:
    """The response id each request key resolves to (latest ``fetched_at``, then highest id).

    Only keys, fetch times and ids go through this aggregate (a sort-based one,
    since the ordering is a struct), so its shuffle and sort carry no hourly
    series.
    """
    order = F.struct("fetched_at", "response_id")
    return responses.groupBy(*REQUEST_KEY).agg(F.max_by("response_id", order).alias("response_id"))


def with_request(events: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Add the request each event needs: ``source`` (forecast for events dated on or
    after the day before the clock, else archive) and ``request_date``.
    Coordinates stay unrounded."""
    event_date = F.to_date(epoch_ms_to_timestamp(F.col("event_ms")))
    source = F.when(event_date >= day_offset(_as_of_date(as_of), 1), F.lit(FORECAST)).otherwise(
        F.lit(ARCHIVE)
    )
    return events.withColumns({"source": source, "request_date": event_date})


def weather_requests(enrichable: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Distinct requests with their parameters and the number of lines needing each."""
    is_forecast = F.col("source") == F.lit(FORECAST)
    return (
        with_request(enrichable, as_of)
        .groupBy(*REQUEST_KEY)
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            *REQUEST_KEY,
            F.when(is_forecast, F.lit(1)).cast("int").alias("past_days"),
            F.when(~is_forecast, F.col("request_date")).alias("start_date"),
            F.when(~is_forecast, F.col("request_date")).alias("end_date"),
            F.lit(HOURLY_FIELDS).alias("hourly_fields"),
            "events",
        )
    )


def lookup_responses(requests: DataFrame, responses: DataFrame, how: str = "inner") -> DataFrame:
    """Attach to events carrying a request the chosen response of that request key
    (doubles compared exactly), with its hourly series. ``how='left'`` keeps
    unanswered events.

    Events first meet the small id table, then fetch the series by
    ``response_id``: the hourly arrays are shuffled once, by response id.
    """
    with_id = requests.join(chosen_response_ids(responses), list(REQUEST_KEY), how)
    # Unanswered events have no id to fetch. Their request spreads them over all tasks.
    fetch = F.coalesce("response_id", F.xxhash64(*REQUEST_KEY))
    series = responses.select(F.col("response_id").alias("_fetch"), F.col("hourly"))
    joined = with_id.withColumn("_fetch", fetch).join(series, "_fetch", how).drop("_fetch")
    return joined.withColumn("hourly", F.when(F.col("response_id").isNotNull(), F.col("hourly")))


def with_nearest_hour(df: DataFrame, tolerance_hours: int = MATCH_TOLERANCE_HOURS) -> DataFrame:
    """Add ``match_index``, ``match_time`` and ``distance_hours`` (null when nothing matches).

    The event hour is the event time floored to the hour.  Entries that are
    not ``yyyy-MM-ddTHH:mm[:ss]`` without a zone are skipped.  The closest
    entry under the tolerance wins; ties go to the lower position.

    The match comes out of a generator step, so a series is searched once
    however many later columns and filters use the match.
    """
    event_hour = floor_hour(epoch_ms_to_timestamp(F.col("event_ms")))
    limit_us = int(tolerance_hours) * 3600 * 1_000_000

    def candidate(t: Column, i: Column) -> Column:
        return F.struct(
            micros_between(t, event_hour).alias("d"),
            i.alias("i"),
            t.alias("t"),
        )

    candidates = F.filter(
        F.transform(F.transform(_hourly("time"), parse_hour_entry), candidate),
        lambda c: c.getField("d").isNotNull() & (c.getField("d") < F.lit(limit_us)),
    )
    return df.select("*", F.inline(F.array(F.array_min(candidates)))).select(
        *df.columns,
        F.col("i").alias("match_index"),
        F.col("t").alias("match_time"),
        (F.col("d") / F.lit(3_600_000_000.0)).alias("distance_hours"),
    )


def with_readings(df: DataFrame) -> DataFrame:
    """Add ``in_bounds`` (match index below the shortest measure array, null arrays empty)
    and the three readings at the match index."""
    shortest = shortest_size(*[_hourly(m) for m in MEASURES])
    in_bounds = F.col("match_index") < shortest
    return df.withColumns(
        {
            "in_bounds": in_bounds,
            **{m: F.when(in_bounds, F.get(_hourly(m), F.col("match_index"))) for m in MEASURES},
        }
    )


def request_routing_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request date: distinct requests routed to forecast and to archive, and how
    many of each a landed response answers (same source, coordinates and date).

    Responses are reduced to their distinct keys before the semi join, so the
    hourly series are never read.
    """
    keys = responses.select(*REQUEST_KEY).distinct().withColumn("_answered", F.lit(True))
    joined = requests.select(*REQUEST_KEY).join(keys, list(REQUEST_KEY), "left")
    is_forecast = F.col("source") == F.lit(FORECAST)
    answered = F.col("_answered").isNotNull()
    return joined.groupBy("request_date").agg(
        F.count_if(is_forecast).alias("forecast_requests"),
        F.count_if(is_forecast & answered).alias("forecast_answered"),
        F.count_if(~is_forecast).alias("archive_requests"),
        F.count_if(~is_forecast & answered).alias("archive_answered"),
    )


def match_distance_profile(matched: DataFrame) -> DataFrame:
    """Per source and request date: matches, and how many landed on the event's own
    hour, up to one hour off, or further, with the largest distance seen.

    Shows how often a neighbouring hour stands in for a missing one.
    """
    d = F.col("distance_hours")
    return matched.groupBy("source", "request_date").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(d == 0).alias("same_hour"),
        F.count_if((d > 0) & (d <= 1)).alias("one_hour_off"),
        F.count_if(d > 1).alias("further"),
        F.max(d).alias("max_distance_hours"),
    )


def event_hour_temperature(matched: DataFrame) -> DataFrame:
    """Whether events come at warm hours: the mean of hour minus day temperature, in one row.

    ``matched`` has ``event_ms``, ``hourly`` and ``match_index``. The hour
    temperature is the reading at the match; the day's is the mean of all readings
    on the event's UTC date in the same series. Events that lack either are left
    out. Returns ``events``, ``mean_difference`` and its ``standard_error`` (null
    below two events). Each reading is taken relative to the event's hour, so a
    constant added to all of them changes nothing, not even by rounding.
    """
    day = F.to_date(epoch_ms_to_timestamp(F.col("event_ms")))
    reading = lambda at: F.nanvl(F.get(_hourly("temperature_2m"), at), F.lit(None).cast("double"))
    same_day = F.transform(_hourly("time"), lambda text, at: F.when(F.to_date(parse_hour_entry(text)) == day, reading(at) - F.col("hour")))
    mean = F.aggregate(
        F.filter("same_day", lambda above: above.isNotNull()), F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")),
        lambda sums, above: F.struct((sums["total"] + above).alias("total"), (sums["n"] + 1).alias("n")),
        lambda sums: sums["total"] / F.nullif(sums["n"], F.lit(0)),
    )
    above_day = matched.withColumn("hour", reading(F.col("match_index"))).withColumn("same_day", same_day).select((-mean).alias("above"))
    return above_day.agg(
        F.count("above").alias("events"), F.avg("above").alias("mean_difference"),
        (F.stddev_samp("above") / F.sqrt(F.count("above"))).alias("standard_error"),
    )
