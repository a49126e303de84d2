"""Weather enrichment: new weather records for landed events.

For each enrichable line whose weather key is not stored yet, the job finds
the landed response answering the line's request, picks the hourly entry
nearest the event's hour and builds a six-field record.  A line without a
response, without a match, with a match beyond the shortest measure array or
with a null reading there yields no record and is not retried within the run.

Shuffles: one for the stored-key anti join; a small one that picks one
response id per request key (keys and ids only); one that brings events to
their hourly series by response id, so the series move once; and one to
keep a single record per key.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.events import enrichable_events, with_event_date, with_weather_key
from seismolake.operators.weather import (
    MEASURES,
    lookup_responses,
    with_nearest_hour,
    with_readings,
    with_request,
)
from seismolake.sources.raw_lines import arrival_date

RECORD_COLUMNS = ("weather_key", "quake_time", "latitude", "longitude", *MEASURES)

# Outcomes of one line in one enrichment run, in the order they are decided.
BAD = "bad"
INVALID = "invalid"
SKIPPED = "skipped"
NO_RESPONSE = "no_response"
NO_MATCH = "no_match"
OUT_OF_BOUNDS = "out_of_bounds"
INCOMPLETE = "incomplete"
ENRICHED = "enriched"


def stored_keys(records: DataFrame) -> DataFrame:
    """Keys already in the record store."""
    return records.select("object_key")


def skip_enriched(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Enrichable lines whose weather key is not stored yet (exact text comparison)."""
    events = with_weather_key(enrichable_events(parsed))
    return events.join(
        stored_keys(records), events["weather_key"] == F.col("object_key"), "left_anti"
    )


def weather_lookup(parsed: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Enrichable lines with the response answering their request (unanswered lines drop)."""
    events = with_request(with_weather_key(enrichable_events(parsed)), as_of)
    return lookup_responses(events, responses, "inner")


def nearest_hour_match(parsed: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Looked-up lines whose series has an entry within the tolerance of the event hour."""
    return with_nearest_hour(weather_lookup(parsed, responses, as_of)).where(
        F.col("match_index").isNotNull()
    )


def _record_columns() -> list:
    return [
        "weather_key",
        F.col("quake_time_text").alias("quake_time"),
        "latitude",
        "longitude",
        *MEASURES,
    ]


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("in_bounds") & F.col("match_index").isNotNull()).dropna(
        how="any", subset=["quake_time_text", "latitude", "longitude", *MEASURES]
    )


def enrichment_lines(parsed: DataFrame, records: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Every line that yields a record in this run, before records collapse per key.

    Keeps ``line_id`` and ``arrival_time`` so the caller can count lines and
    choose the last line per key.
    """
    new_events = with_request(skip_enriched(parsed, records), as_of)
    matched = with_nearest_hour(lookup_responses(new_events, responses, "inner"))
    return _complete(with_readings(matched)).select(
        "line_id", "arrival_time", *_record_columns()
    )


def collapse_per_key(lines: DataFrame) -> DataFrame:
    """One record per weather key: the record of the last line by arrival time, then line id."""
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS[1:]])
    return (
        lines.groupBy("weather_key")
        .agg(F.max_by(record, F.struct("arrival_time", "line_id")).alias("r"))
        .select("weather_key", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS[1:]])
    )


def enrich_weather(parsed: DataFrame, records: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """New weather records, one per weather key not stored yet."""
    return collapse_per_key(enrichment_lines(parsed, records, responses, as_of))


def enrichment_detail(parsed: DataFrame, records: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Every line with its outcome and, for enriched lines, its record fields.

    Outcomes, in the order they are decided: bad, invalid, skipped,
    no_response, no_match, out_of_bounds, incomplete, enriched.  Columns:
    ``line_id, arrival_time, outcome`` and the record columns.
    """
    # A missing coordinates array leaves n_coords null; such a line is not enrichable.
    enrichable = F.coalesce(
        F.col("usable") & (F.col("n_coords") >= 2) & F.col("event_ms").isNotNull() & (F.col("event_ms") != 0),
        F.lit(False),
    )
    # Lines that need no lookup get a filler of their own as key. It matches
    # nothing, and spreads them over all tasks where nulls would share one.
    filler = F.concat(F.lit("no lookup "), F.col("line_id").cast("string"))
    lines = with_weather_key(parsed.withColumn("enrichable", enrichable)).withColumn(
        "weather_key", F.when(F.col("enrichable"), F.col("weather_key")).otherwise(filler)
    )
    keys = stored_keys(records).distinct().withColumn("stored", F.lit(True))
    lines = lines.join(keys, lines["weather_key"] == keys["object_key"], "left").drop("object_key")
    candidate = F.col("enrichable") & F.col("stored").isNull()
    lines = with_request(lines, as_of).withColumns(
        {
            "source": F.when(candidate, F.col("source")).otherwise(filler),
            "request_date": F.when(candidate, F.col("request_date")),
        }
    )
    looked_up = with_readings(
        with_nearest_hour(lookup_responses(lines, responses, "left"))
    )
    readings_present = F.col("quake_time_text").isNotNull() & F.col("latitude").isNotNull() & F.col(
        "longitude"
    ).isNotNull()
    for m in MEASURES:
        readings_present = readings_present & F.col(m).isNotNull()
    outcome = (
        F.when(~F.col("usable"), F.lit(BAD))
        .when(~F.col("enrichable"), F.lit(INVALID))
        .when(F.col("stored"), F.lit(SKIPPED))
        .when(F.col("response_id").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("match_index").isNull(), F.lit(NO_MATCH))
        .when(~F.col("in_bounds"), F.lit(OUT_OF_BOUNDS))
        .when(~readings_present, F.lit(INCOMPLETE))
        .otherwise(F.lit(ENRICHED))
    )
    return looked_up.select("line_id", "arrival_time", outcome.alias("outcome"), *_record_columns())


def enrichment_outcomes(parsed: DataFrame, records: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """What the run does with every line: ``line_id, outcome``."""
    return enrichment_detail(parsed, records, responses, as_of).select("line_id", "outcome")


def enrichment_summary(outcomes: DataFrame) -> DataFrame:
    """One row: status 204 when no line was read, else 200; enriched and skipped line counts
    (counted before records collapse per key)."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("outcome") == ENRICHED).alias("enriched"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
    ).select(
        F.when(F.col("_lines") == 0, F.lit(204)).otherwise(F.lit(200)).cast("int").alias("status"),
        "enriched",
        "skipped",
    )


def _clock_days(as_of) -> tuple[str, str]:
    clock = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    today = clock.date()
    return today.isoformat(), (today - dt.timedelta(days=1)).isoformat()


def _arrived_on(lines: DataFrame, *days: str) -> DataFrame:
    """Lines of the given arrival days, with ``ingest_date``, whatever folders lead to the date.

    The days as text let the Parquet scan skip row groups; the date itself decides.
    """
    path, none = F.col("file_path"), F.lit(False)
    in_path = reduce(lambda found, day: found | path.contains(day.replace("-", "/")), days, none)
    dated = lines.where(in_path).withColumn("ingest_date", arrival_date(path))
    return dated.where(F.col("ingest_date").isin([dt.date.fromisoformat(day) for day in days]))


def latest_day_lines(lines: DataFrame, as_of) -> DataFrame:
    """Lines of the newest arrival day: the clock's date if any line arrived then,
    else the day before, else none -- never both days.

    The chosen day is a one-row aggregate joined back.
    """
    today, yesterday = _clock_days(as_of)
    candidates = _arrived_on(lines, today, yesterday)
    chosen = candidates.agg(F.max("ingest_date").alias("chosen_date"))
    return candidates.join(
        F.broadcast(chosen), candidates["ingest_date"] == F.col("chosen_date"), "left_semi"
    ).drop("ingest_date")


def input_inventory(lines: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """One row: distinct stored keys, event files of the chosen arrival day, and that day.

    Both sides go through one aggregate over a union, so there is no join.
    """
    today, yesterday = _clock_days(as_of)
    files = _arrived_on(lines, today, yesterday).select("file_path", "ingest_date")
    keys = records.select("object_key")
    both = files.unionByName(keys, allowMissingColumns=True)
    is_today = F.col("ingest_date") == F.lit(today).cast("date")
    is_yesterday = F.col("ingest_date") == F.lit(yesterday).cast("date")
    agg = both.agg(
        F.count_distinct("object_key").alias("existing_keys"),
        F.max("ingest_date").alias("chosen_date"),
        F.count_distinct(F.when(is_today, F.col("file_path"))).alias("_today_files"),
        F.count_distinct(F.when(is_yesterday, F.col("file_path"))).alias("_yesterday_files"),
    )
    event_files = (
        F.when(F.col("chosen_date") == F.lit(today).cast("date"), F.col("_today_files"))
        .when(F.col("chosen_date") == F.lit(yesterday).cast("date"), F.col("_yesterday_files"))
        .otherwise(F.lit(0))
    )
    return agg.select("existing_keys", event_files.cast("long").alias("event_files"), "chosen_date")


def event_days(parsed: DataFrame) -> list[str]:
    """Distinct event dates (yyyy-MM-dd) of the enrichable lines.

    The list has at most one entry per calendar day in the data, however many
    lines there are, so it is planning input, not data: it becomes literal
    filters that prune store partitions and reach the Parquet scans.
    """
    days = (
        with_event_date(enrichable_events(parsed))
        .select(F.date_format("event_date", "yyyy-MM-dd").alias("key_date"))
        .distinct()
    )
    return sorted(r.key_date for r in days.collect() if r.key_date)


def records_of_dates(records: DataFrame, days: list[str]) -> DataFrame:
    """Stored keys whose embedded event date is one of ``days``.

    Exact for the anti join: an event's key always embeds its own event date.
    A ``key_date`` column already on ``records`` (the store's partition
    column) is filtered directly, which prunes store partitions.
    """
    from seismolake.sources.weather_store import key_date

    if "key_date" in records.columns:
        return records.where(F.col("key_date").isin(days)).select("object_key")
    return records.where(key_date(F.col("object_key")).isin(days)).select("object_key")


def responses_of_dates(responses: DataFrame, days: list[str]) -> DataFrame:
    """Responses requested for one of ``days`` (a request date is its event's date)."""
    return responses.where(F.col("request_date").isin([dt.date.fromisoformat(d) for d in days]))


def run_enrichment(
    spark,
    parsed: DataFrame,
    records: DataFrame,
    responses: DataFrame,
    as_of,
    store_path: str,
    narrow_to_event_dates: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """One enrichment run: store the new records (one per key) in ``store_path``
    and return ``(new records read back from the store, run summary)``.

    ``records`` are records stored elsewhere. Keys among them, and keys that an
    earlier run wrote to ``store_path``, are skipped, so a rerun stores nothing twice.
    Every line is classified once and the classification is written as a
    Parquet table in a run folder of the shared checkpoint folder; both the
    stored records and the summary are read from it, so the lines are parsed
    and matched once and a lost executor never forces a re-match.

    ``narrow_to_event_dates`` restricts the stored keys and responses to the
    event dates of the lines first: worth it when the lines are one day's
    arrivals and the history is long.
    """
    from seismolake.session import run_folder
    from seismolake.sources.weather_store import read_store, read_store_with_dates, store_records, weather_record_scan

    stored = read_store_with_dates(spark, store_path)
    if narrow_to_event_dates:
        days = event_days(parsed)
        records = records_of_dates(records, days)
        stored = records_of_dates(stored, days)
        responses = responses_of_dates(responses, days)
    records = stored_keys(records).unionByName(stored_keys(stored))
    staging = run_folder(spark, "enrich_lines")
    enrichment_detail(parsed, records, responses, as_of).write.parquet(staging)
    detail = spark.read.parquet(staging)
    enriched = detail.where(F.col("outcome") == ENRICHED)
    store_records(collapse_per_key(enriched), store_path)
    summary = enrichment_summary(detail.select("line_id", "outcome"))
    written = weather_record_scan(read_store(spark, store_path)).withColumnRenamed(
        "object_key", "weather_key"
    )
    # Keys stored before were skipped, so the run's own keys pick out its own records.
    own = enriched.select("weather_key").distinct()
    return written.join(own, "weather_key", "left_semi").select(*RECORD_COLUMNS), summary
