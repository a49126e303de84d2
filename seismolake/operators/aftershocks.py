"""Tell main shocks from aftershocks by windows in space and time.

The stronger an earthquake, the farther and the longer its aftershocks reach. So
this is a range join whose radius depends on the row. It is worked off by
magnitude class, strongest first. The events of a class are entered into cubes
of the size that their class reaches, in space and time, and all events that
have no main shock yet look into the cube they lie in. What finds its main shock
in one class leaves the search: no later class holds a stronger one. The many
aftershocks of a swarm thus meet the few strong events, not each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import great_circle_km, on_sphere
from seismolake.session import staged

DAY_MS = 86_400_000
#: No two places are further apart, and no reach is longer than this many days.
MOST_KM = 20_040.0
MOST_DAYS = 4_000_000.0
#: Magnitudes below and above share the lowest and the highest class.
LOWEST_CLASS, HIGHEST_CLASS = 1, 12
CUBE = ["cube_x", "cube_y", "cube_z", "cube_time"]


def reach_km(magnitude: Column) -> Column:
    """How far aftershocks lie from an event of this magnitude."""
    return F.least(F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983), F.lit(MOST_KM))


def reach_days(magnitude: Column) -> Column:
    """How long aftershocks follow an event of this magnitude."""
    days = F.when(magnitude >= 6.5, F.pow(F.lit(10.0), 0.032 * magnitude + 2.7389)).otherwise(F.pow(F.lit(10.0), 0.5409 * magnitude - 0.547))
    return F.least(days, F.lit(MOST_DAYS))


def _in_cubes(events: DataFrame, km: float, days: float, spread: bool) -> DataFrame:
    """``events`` with the cube each lies in, or with ``spread`` in every cube that its reach touches.

    Cubes are twice as wide as any reach of their class, so a reach touches at
    most two along each axis. Aftershocks come later, so time is spread forward only.
    """
    for name, axis in zip(CUBE, on_sphere(F.col("longitude"), F.col("latitude"))):
        back, ahead = (F.floor((axis + by) / (2 * km)) for by in (-km, km))
        events = events.withColumn(name, F.explode(F.array_distinct(F.array(back, ahead))) if spread else F.floor(axis / (2 * km)))
    at = F.floor(F.col("event_ms") / (days * DAY_MS))
    return events.withColumn(CUBE[-1], F.explode(F.array(at, at + 1)) if spread else at)


def main_shocks(events: DataFrame) -> DataFrame:
    """The main shock that each event is an aftershock of: ``id, event_ms, magnitude, main_id``.

    ``events`` has ``id, event_ms, magnitude, longitude, latitude``, one row for
    each id. Events that lack one of these are left out. An event follows every
    stronger one that came earlier within its reach. Of several the strongest
    counts, then the earliest, then the least id; without any, ``main_id`` is
    null. A main shock may itself be an aftershock.
    """
    columns = ["id", "event_ms", "magnitude", "longitude", "latitude"]
    level = F.greatest(F.lit(LOWEST_CLASS), F.least(F.lit(HIGHEST_CLASS), F.floor("magnitude"))).cast("int")
    events = staged(events.select(*columns).dropna().withColumn("level", level), "shocks")
    reached = F.struct(F.max(reach_km(F.col("magnitude"))).alias("km"), F.max(reach_days(F.col("magnitude"))).alias("days"))
    levels = events.groupBy("level").agg(reached.alias("reach")).orderBy(F.desc("level")).collect()  # a dozen at most

    left, found = events, []
    for own in levels:
        km, days = own["reach"]["km"] * 1.000001, own["reach"]["days"] * 1.000001
        mains = _in_cubes(events.where(F.col("level") == own["level"]), km, days, spread=True)
        mains = mains.select(*CUBE, *(F.col(name).alias(f"main_{name}") for name in columns))
        # Weaker or as strong: stronger classes are done, and none of theirs can follow this one.
        seekers = _in_cubes(left.where(F.col("level") <= own["level"]), km, days, spread=False)
        after = F.col("event_ms") - F.col("main_event_ms")
        near = great_circle_km(F.col("main_longitude"), F.col("main_latitude"), F.col("longitude"), F.col("latitude"))
        pairs = seekers.join(mains.hint("merge"), CUBE).where(
            (F.col("main_magnitude") > F.col("magnitude")) & (after > 0)
            & (after <= reach_days(F.col("main_magnitude")) * DAY_MS) & (near <= reach_km(F.col("main_magnitude")))
        )
        strongest = F.min(F.struct(-F.col("main_magnitude"), "main_event_ms", "main_id")).alias("main")
        found.append(staged(pairs.groupBy("id").agg(strongest).select("id", "main.main_id"), "aftershocks"))
        left = events.join(reduce(DataFrame.union, found).hint("merge"), "id", "left_anti")
    if not found:
        return events.select("id", "event_ms", "magnitude", F.lit(None).cast("string").alias("main_id"))
    return events.select("id", "event_ms", "magnitude").join(reduce(DataFrame.union, found).hint("merge"), "id", "left")
