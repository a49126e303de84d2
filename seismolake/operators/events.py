"""Event-side steps over parsed feed lines (see ``sources.raw_lines.parse_feed_lines``).

Two filters exist on purpose: enrichment needs two coordinates and a non-zero
time, while the batch transform only needs a coordinates array and a time,
so time 0 and one-element arrays pass the transform but not enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import round_coord
from seismolake.functions.time import epoch_ms_to_second, epoch_ms_to_timestamp, iso_event_time, weather_key
from seismolake.sources.raw_lines import PARSED_FIELDS, arrival_date, usable_lines


def enrichable_events(parsed: DataFrame) -> DataFrame:
    """Usable lines with at least two coordinates and a time neither null nor zero.

    Keeps every column of ``parsed`` (repeats and repeated ids stay).
    """
    return usable_lines(parsed).where(
        (F.col("n_coords") >= 2) & F.col("event_ms").isNotNull() & (F.col("event_ms") != 0)
    )


def timed_events(parsed: DataFrame) -> DataFrame:
    """Usable lines with a time neither null nor zero: the lines that get a weather key."""
    return usable_lines(parsed).where(F.col("event_ms").isNotNull() & (F.col("event_ms") != 0))


def with_weather_key(events: DataFrame) -> DataFrame:
    """Add ``weather_key`` and the ISO event time text ``quake_time_text``."""
    return events.withColumns(
        {
            "weather_key": weather_key(F.col("id"), F.col("event_ms")),
            "quake_time_text": iso_event_time(F.col("event_ms")),
        }
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``: the UTC date of ``event_ms``."""
    return events.withColumn("event_date", F.to_date(epoch_ms_to_timestamp(F.col("event_ms"))))


def transformable_events(parsed: DataFrame) -> DataFrame:
    """Flatten usable lines with a coordinates array and a time into the transform's rows:
    ``line_id, id, latitude, longitude, quake_time, quake_date, magnitude, location``.

    Coordinates are rounded to 2 decimals and the time is cut to whole seconds.
    """
    quake_time = epoch_ms_to_second(F.col("event_ms"))
    return (
        usable_lines(parsed)
        .where(F.col("n_coords").isNotNull() & F.col("event_ms").isNotNull())
        .select(
            "line_id",
            "id",
            round_coord(F.col("latitude")).alias("latitude"),
            round_coord(F.col("longitude")).alias("longitude"),
            quake_time.alias("quake_time"),
            F.to_date(quake_time).alias("quake_date"),
            "magnitude",
            F.col("place").alias("location"),
        )
    )


def arrival_partition(parsed: DataFrame) -> DataFrame:
    """Every line with its arrival date (from the file layout) next to its event date.

    ``late`` is true when the line arrived on a later date than its event.
    """
    event_date = F.when(
        F.col("usable") & F.col("event_ms").isNotNull(),
        F.to_date(epoch_ms_to_timestamp(F.col("event_ms"))),
    )
    return parsed.select(
        "line_id",
        arrival_date(F.col("file_path")).alias("ingest_date"),
        event_date.alias("event_date"),
    ).withColumn("late", F.col("ingest_date") > F.col("event_date"))


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Lines per lag in days between arrival date and event date (negative lags kept)."""
    return (
        arrival_partition(parsed)
        .where(F.col("event_date").isNotNull())
        .groupBy(F.datediff(F.col("ingest_date"), F.col("event_date")).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def bad_line_report(parsed: DataFrame) -> DataFrame:
    """Quarantined lines per arrival date and reason."""
    return (
        parsed.where(~F.col("usable"))
        .groupBy(arrival_date(F.col("file_path")).alias("ingest_date"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _arrival_order():
    return F.struct(F.col("arrival_time"), F.col("line_id"))


def event_versions(parsed: DataFrame) -> DataFrame:
    """Per event id: deliveries, distinct texts, first and last arrival, and the
    magnitude of the last delivery (by arrival time, then line id)."""
    return (
        usable_lines(parsed)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.sha2("line", 256)).alias("distinct_texts"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.max_by("magnitude", _arrival_order()).alias("last_magnitude"),
        )
    )


def latest_event_version(parsed: DataFrame) -> DataFrame:
    """The current version of each event id: its last-arrived usable line.

    A per-id ``max_by`` is a partial (map-side) aggregate, so a hot id does not
    pull its lines into one task.
    """
    latest = F.max_by(
        F.struct("line_id", "event_ms", "magnitude", "place", "longitude", "latitude"),
        _arrival_order(),
    )
    return (
        usable_lines(parsed)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest.alias("v"))
        .select("id", "v.line_id", "v.event_ms", "v.magnitude", "v.place", "v.longitude", "v.latitude")
    )


def weather_keys(parsed: DataFrame) -> DataFrame:
    """Stored-record key and ISO time text for every usable line with a non-zero time."""
    return with_weather_key(timed_events(parsed)).select(
        "line_id", "weather_key", F.col("quake_time_text").alias("quake_time")
    )


def repeated_keys(parsed: DataFrame) -> DataFrame:
    """Weather keys that two or more enrichable lines share, with how many distinct
    texts and coordinates they carry: one run counts each line but stores one record.

    Keys with several lines are found first with a plain count; only their
    lines go through the distinct counts, so the line texts of the many
    single-line keys are never expanded or shuffled for them.
    """
    keyed = with_weather_key(enrichable_events(parsed))
    shared = (
        keyed.groupBy("weather_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("weather_key")
    )
    return (
        keyed.join(shared, "weather_key", "left_semi")
        .groupBy("weather_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.sha2("line", 256)).alias("distinct_texts"),
            F.count_distinct(F.struct("longitude", "latitude")).alias("distinct_coordinates"),
        )
    )


def latest_versions_only(parsed: DataFrame) -> DataFrame:
    """Usable lines reduced to the latest delivery of each event id (by arrival time,
    then line id); lines without an id are all kept. Line texts are left out.

    One partial ``max_by`` reads the lines once, so a heavily revised id never
    lands in one task. Lines without an id are groups of their own.
    """
    fields = F.struct("line_id", "arrival_time", "usable", *PARSED_FIELDS)
    lone_line = F.when(F.col("id").isNull(), F.col("line_id"))
    return (
        usable_lines(parsed)
        .groupBy(F.col("id").alias("_id"), lone_line.alias("_line"))
        .agg(F.max_by(fields, _arrival_order()).alias("latest"))
        .select("latest.*")
    )


def place_daily_activity(parsed: DataFrame) -> DataFrame:
    """Per place (as written) and UTC event date: events, mean and peak magnitude,
    counting each event id once at its latest version (lines without id each count).

    Follows an aftershock sequence day by day.  The per-(place, date)
    aggregate is partial first, so a swarm place collapses map-side.
    """
    latest = latest_versions_only(parsed).where(F.col("event_ms").isNotNull())
    return (
        with_event_date(latest)
        .groupBy(F.col("place").alias("location"), "event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )


def magnitude_slope(latest: DataFrame) -> DataFrame:
    """Per UTC month: the magnitude from which on events are recorded completely, and how fast counts fall above it.

    ``latest`` has one row for each event. The most frequent magnitude, to one
    decimal, marks completeness (the lowest on ties). The slope is the maximum
    likelihood estimate over the ``events`` from there on, with its standard error.
    Rows are counted by month and magnitude first, so no month is gathered whole.
    """
    month = F.trunc(epoch_ms_to_timestamp(F.col("event_ms")), "month").alias("month")
    timed = latest.where("event_ms <> 0 AND magnitude IS NOT NULL").select(month, F.round("magnitude", 1).alias("m")).dropna()
    counts = timed.groupBy("month", "m").agg(F.count("*").alias("n"))
    common = counts.groupBy("month").agg(F.min(F.struct(-F.col("n"), "m"))["m"].alias("complete_from"))
    above = counts.join(common, "month").where("m >= complete_from").groupBy("month", "complete_from")
    found = above.agg(F.sum("n").alias("events"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean"))
    slope = F.log10(F.exp(F.lit(1.0))) / (F.col("mean") - F.col("complete_from") + 0.05)
    return found.select("month", "complete_from", "events", slope.alias("slope"), (slope / F.sqrt("events")).alias("standard_error"))
