"""Stretches of time that no successful feed poll covered.

The union of all covered windows and what it leaves open need running maxima and
sums over time. These are taken day by day and carried on from one day to the
next, so no task sees all polls: a day has at most 86,400 different seconds, and
the carried values are one row for each day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.time import parse_iso_time
from seismolake.sources.feed import FAILED, ingest_summary

WHOLE_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def with_running(df: DataFrame, at: str, order: list[str], value: str, total: Callable[[Column], Column], combine: Callable[..., Column], name: str) -> DataFrame:
    """Add ``name``: ``total`` of ``value`` over all rows that stand before a row by ``at``, then ``order``.

    ``combine`` joins the total of earlier days with that of the same day; null is no total.
    """
    df = df.withColumn("day", F.to_date(at))
    days = df.groupBy("day").agg(total(F.col(value)).alias("of_day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    carried = days.select("day", total(F.col("of_day")).over(earlier).alias("carried"))
    same_day = Window.partitionBy("day").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    here = total(F.col(value)).over(same_day)
    return df.withColumn("here", here).join(carried, "day").withColumn(name, combine(F.col("carried"), F.col("here"))).drop("day", "here", "carried")


def poll_windows(polls: DataFrame) -> DataFrame:
    """``start``, ``end`` and ``status`` of every poll whose bounds can be read and span some time."""
    start, end = (F.when(F.col(name).rlike(WHOLE_SECONDS), parse_iso_time(F.col(name))) for name in ("window_start", "window_end"))
    windows = polls.select("poll_id", start.alias("start"), end.alias("end")).where("start < end")
    return windows.join(ingest_summary(polls).select("poll_id", "status"), "poll_id").select("start", "end", "status")


def _failed_before(gaps: DataFrame, failed: DataFrame, bound: str, asked: str, name: str, inclusive: bool) -> DataFrame:
    """Add ``name``: how many failed polls have their ``bound`` before the gap's ``asked`` (or at it)."""
    points = failed.groupBy(F.col(bound).alias("at")).agg(F.sum("polls").alias("n")).select("at", F.lit(1).alias("turn"), "n", F.lit(None).cast("timestamp").alias("gap_start"))
    asks = gaps.select(F.col(asked).alias("at"), F.lit(2 if inclusive else 0).alias("turn"), F.lit(0).cast("bigint").alias("n"), "gap_start")
    add = lambda carried, here: F.coalesce(carried, F.lit(0)) + F.coalesce(here, F.lit(0))
    counted = with_running(points.union(asks), "at", ["turn"], "n", F.sum, add, name)
    return gaps.join(counted.where("gap_start is not null").select("gap_start", name), "gap_start")


def feed_gaps(polls: DataFrame) -> DataFrame:
    """Every longest stretch that no successful poll covers: ``gap_start, gap_end, seconds, failed_polls``.

    A poll succeeds with features or without any; ``failed_polls`` counts the
    others whose window overlaps the gap. The time looked at runs from the first
    to the last bound of all polls. Polls with unreadable or reversed bounds are
    left out. Windows that touch leave no gap.
    """
    windows = poll_windows(polls).groupBy("start", "end", "status").agg(F.count("*").alias("polls"))
    span = windows.agg(F.min("start").alias("first"), F.max("end").alias("last")).where("first is not null")
    edges = span.select(F.explode(F.array("first", "last")).alias("start"), F.col("start").alias("end"))
    covered = windows.where(F.col("status") != FAILED).select("start", "end").union(edges)
    covered = covered.groupBy("start").agg(F.max("end").alias("end"))
    reached = with_running(covered, "start", [], "end", F.max, F.greatest, "reached")
    gaps = reached.where("reached < start").select(F.col("reached").alias("gap_start"), F.col("start").alias("gap_end"))

    failed = windows.where(F.col("status") == FAILED)
    gaps = _failed_before(gaps, failed, "start", "gap_end", "begun", inclusive=False)
    gaps = _failed_before(gaps, failed, "end", "gap_start", "over", inclusive=True)
    seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return gaps.select("gap_start", "gap_end", seconds.alias("seconds"), (F.col("begun") - F.col("over")).alias("failed_polls"))
