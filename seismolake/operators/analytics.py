"""Dashboard questions over the gold table.

Every query starts from ``time_range_filter``: an inclusive event-time range
plus the matching ``quake_date`` range, which prunes date partitions of a
partitioned gold table (a timestamp predicate alone does not) and skips row
groups of a single file.  Aggregations are partial (map-side) first, so a
swarm day collapses before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.time import time_bucket, utc_timestamp

DEFAULT_RANGE_DAYS = 30
GOLD_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "quake_time",
    "quake_date",
    "magnitude",
    "location",
    "weather_time",
    "weather_date",
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
)


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def default_range(end) -> tuple[dt.datetime, dt.datetime]:
    """The dashboard's default range: the 30 days ending at ``end``."""
    end_ts = _ts(end)
    return end_ts - dt.timedelta(days=DEFAULT_RANGE_DAYS), end_ts


def time_range_filter(gold: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= quake_time <= end`` (inclusive, UTC); null times never qualify.

    The redundant ``quake_date`` bounds let Spark prune partitions.
    """
    start_ts, end_ts = _ts(start), _ts(end)
    t = F.col("quake_time")
    return gold.where(
        (F.col("quake_date") >= F.lit(start_ts.date()))
        & (F.col("quake_date") <= F.lit(end_ts.date()))
        & (t >= utc_timestamp(start_ts))
        & (t <= utc_timestamp(end_ts))
    )


def avg_magnitude_over_time(rows: DataFrame) -> DataFrame:
    """Daily mean magnitude (null when a day has only null magnitudes), by day ascending."""
    return (
        rows.groupBy(F.date_trunc("day", F.col("quake_time")).alias("quake_day"))
        .agg(F.avg("magnitude").alias("avg_magnitude"))
        .orderBy("quake_day")
    )


def avg_magnitude_by_bucket(rows: DataFrame, width_seconds: int = 7 * 86400) -> DataFrame:
    """Rows and mean magnitude per epoch-aligned bucket of ``width_seconds``, ascending."""
    return (
        rows.groupBy(time_bucket(F.col("quake_time"), width_seconds).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("magnitude").alias("avg_magnitude"))
        .orderBy("bucket_start")
    )


def earthquake_geomap(rows: DataFrame) -> DataFrame:
    """Located rows for the map: latitude, longitude, magnitude, quake_time (no order, no limit)."""
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", "magnitude", "quake_time"
    )


def magnitude_label(m: Column) -> Column:
    """One-decimal label, rounded half away from zero; null when out of decimal(3,1) range."""
    return m.try_cast("decimal(3,1)")


def magnitude_distribution(rows: DataFrame) -> DataFrame:
    """Rows per raw magnitude, labelled to one decimal; labels can repeat.
    Ordered by raw magnitude ascending, the null group last."""
    return (
        rows.groupBy("magnitude")
        .agg(F.count(F.lit(1)).alias("quake_count"))
        .orderBy(F.asc_nulls_last("magnitude"))
        .select(magnitude_label(F.col("magnitude")).alias("magnitude_label"), "quake_count")
    )


def magnitude_distribution_merged(rows: DataFrame) -> DataFrame:
    """Rows per one-decimal label (groups sharing a label merged), label ascending, null last."""
    return (
        rows.groupBy(magnitude_label(F.col("magnitude")).alias("magnitude_label"))
        .agg(F.count(F.lit(1)).alias("quake_count"))
        .orderBy(F.asc_nulls_last("magnitude_label"))
    )


def temperature_vs_magnitude(rows: DataFrame) -> DataFrame:
    """Non-null (temperature, magnitude) pairs, hottest first."""
    return (
        rows.where(F.col("temperature_2m").isNotNull() & F.col("magnitude").isNotNull())
        .select("temperature_2m", "magnitude")
        .orderBy(F.desc("temperature_2m"))
    )


def temperature_magnitude_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson coefficient and least-squares line ``magnitude = intercept + slope * temperature``.

    Null when there are fewer than two pairs or temperature has zero variance;
    the coefficient is also null when magnitude has zero variance.
    """
    x, y = F.col("temperature_2m"), F.col("magnitude")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return stats.select(
        "pairs",
        F.when(defined & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias(
            "pearson_r"
        ),
        slope.alias("slope"),
        F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def most_recent_quakes(rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recent distinct located events (id, time, place, magnitude), ranked.

    Distinct tuples first (a partial aggregate), then a top-k: Spark keeps only
    ``k`` rows per partition before the final merge, so no global sort runs.
    """
    order = [
        F.desc("quake_time"),
        F.asc_nulls_last("id"),
        F.asc_nulls_last("magnitude"),
        F.asc("latitude"),
        F.asc("longitude"),
    ]
    top = (
        rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("id", "quake_time", "latitude", "longitude", "magnitude")
        .distinct()
        .orderBy(*order)
        .limit(k)
    )
    # At most k rows reach this window, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "id", "quake_time", "latitude", "longitude", "magnitude")


def daily_magnitude_quantiles_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: exact count and approximate median and 90th percentile of magnitude.

    ``percentile_approx`` keeps a bounded sketch per date (rank error about
    n / accuracy), so a swarm day needs no more memory than a quiet one.
    """
    q = F.percentile_approx("magnitude", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("magnitude").isNotNull())
        .groupBy("quake_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "quake_date",
            "n",
            F.col("q")[0].alias("median_magnitude"),
            F.col("q")[1].alias("p90_magnitude"),
        )
    )


def distinct_events_per_day_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and a HyperLogLog estimate of distinct ``(id, quake_time)``
    pairs (null id counts as one value; relative standard deviation ``rsd``)."""
    return rows.groupBy("quake_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("id", "quake_time"), rsd).alias("approx_events"),
    )


def gold_partitions(gold: DataFrame) -> DataFrame:
    """Per date partition: rows, distinct ``(id, quake_time)`` keys and keys held by several rows."""
    per_key = gold.groupBy("quake_date", "id", "quake_time").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("quake_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
    )
