"""Group what belongs together: deliveries of one earthquake under several ids, and events that follow each other closely.

Both are connected components. ``merged_events`` links the ids that one line
names. ``quake_sequences`` links events close in space and time without
comparing all members of a swarm: cubes are so small that all events in one
belong together, so only neighbouring cubes have to be linked. Most of these
are by the outermost events of each. Only cubes that still belong to different
sequences are searched for a link event by event, and of each only the events
that lie near the other.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import EARTH_RADIUS_KM, on_sphere
from seismolake.functions.json import json_kind, parse_json_text
from seismolake.operators.linking import connect
from seismolake.session import staged
from seismolake.sources.raw_lines import usable_lines

AXES = ["x", "y", "z", "event_ms"]
HOUR_MS = 3_600_000


def merged_events(parsed: DataFrame) -> DataFrame:
    """One row per earthquake, however many ids its deliveries name.

    A line names its own id and those in the comma-separated text
    ``properties.ids``. Lines that name a common id report the same earthquake,
    also through other lines. Returns the fields of its last line (by arrival
    time, then line id), ``ids`` (distinct ids named) and ``lines``. Lines are
    reduced to one row per id before anything is joined.
    """
    fields = ["id", "event_ms", "magnitude", "place", "longitude", "latitude"]
    data = parse_json_text(F.col("line"))
    listed = F.when(json_kind(data, "$.properties.ids") == "STRING", F.try_variant_get(data, "$.properties.ids", "string"))
    lines = usable_lines(parsed).where("id is not null")
    others = F.filter(F.split(F.coalesce(listed, F.lit("")), ","), lambda other: other != "")
    named = staged(lines.select("id", F.explode(F.concat(F.array("id"), others)).alias("named")).distinct(), "named")
    roots = connect(named, "id", "named")

    latest = F.max(F.struct("arrival_time", "line_id", *fields)).alias("latest")
    by_id = staged(lines.groupBy("id").agg(latest, F.count("*").alias("lines")), "by_id")
    root = lambda name: F.coalesce("root", name).alias("root")
    ids = named.select(F.col("named").alias("id")).distinct().join(roots.toDF("id", "root").hint("merge"), "id", "left")
    ids = ids.groupBy(root("id")).agg(F.count("*").alias("ids"))
    merged = by_id.join(roots.toDF("id", "root").hint("merge"), "id", "left").groupBy(root("id"))
    merged = merged.agg(F.max("latest").alias("latest"), F.sum("lines").alias("lines"))
    return merged.join(ids.hint("merge"), "root").select(*(f"latest.{name}" for name in fields), "ids", "lines")


def _near(a: Column, b: Column, straight_km: float, most_ms: int) -> Column:
    """Whether two events are close; distances are straight lines through the earth."""
    squares = ((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES[:3])
    return (reduce(add, squares) <= straight_km**2) & (F.abs(a["event_ms"] - b["event_ms"]) <= most_ms)


def _near_box(low: Column, high: Column, other_low: Column, other_high: Column, straight_km: float, most_ms: int) -> Column:
    """Whether two boxes come so close that they may hold events that are."""
    gaps = [F.greatest(other_low[axis] - high[axis], low[axis] - other_high[axis], F.lit(0)) for axis in AXES]
    return (reduce(add, (gap * gap for gap in gaps[:3])) <= straight_km**2) & (gaps[3] <= most_ms)


def _cubes(events: DataFrame) -> DataFrame:
    """Each cube's name, number of events and outermost events, and its bounds if it has more than one."""
    outermost = {f"{end}_{axis}": pick(F.struct(axis, *(other for other in AXES if other != axis))) for axis in AXES for end, pick in (("low", F.min), ("high", F.max))}
    cube = [f"cube_{axis}" for axis in AXES]
    found = events.groupBy(*cube).agg(F.min("id").alias("cube"), F.count("*").alias("n"), *(event.alias(name) for name, event in outermost.items()))
    bounds = [F.when(F.col("n") > 1, F.struct(*(F.col(f"{end}_{axis}")[axis].alias(axis) for axis in AXES))).alias(end) for end in ("low", "high")]
    edges = F.array_distinct(F.array(*(F.struct(*(F.col(name)[axis].alias(axis) for axis in AXES)) for name in outermost)))
    return found.select(*cube, "cube", "n", *bounds, edges.alias("edges"))


def _neighbours(cubes: DataFrame, close: tuple[float, int]) -> DataFrame:
    """Pairs of cubes that may hold a link, each once, and whether their outermost events are one.

    In space a link spans up to two cubes along each axis, in time one. Cubes are
    gathered in blocks, of which each holds a bounded number of cubes. A cube is
    copied to the blocks around it that it reaches, in time only to later ones.
    Pairs that are still to be searched have the bounds of the other cube.
    """
    spread, block = cubes, []
    for axis, reach, width in zip(AXES, ((-2, 2), (-2, 2), (-2, 2), (0, 1)), (12, 12, 12, 4)):
        own = F.col(f"cube_{axis}")
        block.append(F.floor(own / width).alias(f"block_{axis}"))
        spread = spread.withColumn(f"block_{axis}", F.explode(F.array_distinct(F.array(*(F.floor((own + by) / width) for by in reach)))))
    keys, held = [f"block_{axis}" for axis in AXES], [*(f"cube_{axis}" for axis in AXES), "cube", "n", "low", "high", "edges"]
    others = cubes.select(*block, *(F.col(name).alias(f"other_{name}") for name in held))
    low, high, other_low, other_high = (F.coalesce(f"{side}{end}", F.col(f"{side}edges")[0]) for side in ("", "other_") for end in ("low", "high"))
    # Whole numbers rule out most pairs of a block before any bounds are looked at.
    reached = reduce(and_, (F.abs(F.col(f"cube_{axis}") - F.col(f"other_cube_{axis}")) <= reach for axis, reach in zip(AXES, (2, 2, 2, 1))))
    pairs = spread.select(*keys, *held).join(others.hint("merge"), keys).where(
        reached & F.expr("cube_event_ms < other_cube_event_ms or cube_event_ms = other_cube_event_ms and cube < other_cube") & _near_box(low, high, other_low, other_high, *close)
    )
    linked = F.exists("edges", lambda a: F.exists("other_edges", lambda b: _near(a, b, *close)))
    more = F.expr("n > 2 or other_n > 2")
    return pairs.select("cube", "other_cube", linked.alias("linked"), more.alias("more"), *(F.when(more, end).alias(name) for name, end in (("other_low", other_low), ("other_high", other_high))))


def quake_sequences(events: DataFrame, km: float = 10.0, hours: int = 24) -> DataFrame:
    """Sequences of events of which each lies within ``km`` and ``hours`` of another.

    ``events`` has ``id, event_ms, magnitude, longitude, latitude``, one row for
    each id. Events without an id, place or time (null or 0) are left out. Every other
    event is in one sequence, if need be its own. Returns ``first_id`` (of the
    earliest event), ``events``, ``start_ms``, ``end_ms``, ``largest_magnitude`` and
    ``largest_id``; ties go to the earlier event, then to the lesser id.
    """
    straight = 2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    close = (straight, hours * HOUR_MS)
    # Opposite corners of a cube are just within reach, and so are its first and last moment.
    side = straight / math.sqrt(3) * (1 - 1e-9)
    places = dict(zip(AXES, on_sphere(F.col("longitude"), F.col("latitude"))))
    events = events.dropna(subset=["id", "event_ms", "longitude", "latitude"]).where("event_ms <> 0").select("id", "magnitude", "event_ms", *(place.alias(axis) for axis, place in places.items()))
    events = events.select("*", *(F.floor(F.col(axis) / (close[1] if axis == "event_ms" else side)).alias(f"cube_{axis}") for axis in AXES))
    events = staged(events, "events")
    cubes = staged(_cubes(events), "cubes")
    pairs = staged(_neighbours(cubes, close), "pairs")

    links = pairs.where("linked").select("cube", "other_cube")
    roots = connect(links, "cube", "other_cube")
    root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")).hint("merge")
    apart = pairs.where("more and not linked").join(root("cube"), "cube", "left").join(root("other_cube"), "other_cube", "left")
    apart = staged(apart.where("coalesce(cube_root, cube) <> coalesce(other_cube_root, other_cube)").drop("cube_root", "other_cube_root"), "apart")
    keys = [f"cube_{axis}" for axis in AXES]
    searched = apart.select("cube").union(apart.select("other_cube")).distinct()
    named = cubes.select(*keys, "cube").join(searched.hint("merge"), "cube")
    members = staged(events.join(named.hint("merge"), keys).select("cube", F.struct(*AXES).alias("event")), "members")
    one, other = F.col("event"), F.col("other_event")
    found = (apart.join(members.hint("merge"), "cube").where(_near_box(one, one, F.col("other_low"), F.col("other_high"), *close))
             .join(members.toDF("other_cube", "other_event").where("other_cube is not null").hint("merge"), "other_cube")
             .where(_near(one, other, *close)).select("cube", "other_cube").distinct())
    roots = connect(links.union(found), "cube", "other_cube")

    first, largest = F.struct("event_ms", "id"), F.when(F.col("magnitude").isNotNull(), F.struct(-F.col("magnitude"), "event_ms", "id"))
    parts = events.groupBy(*keys).agg(
        F.min("id").alias("cube"), F.count("*").alias("n"), F.min(first).alias("first"), F.max("event_ms").alias("end_ms"),
        F.max("magnitude").alias("largest_magnitude"), F.min(largest).alias("largest"),
    )
    return parts.join(roots.toDF("cube", "root").hint("merge"), "cube", "left").groupBy(F.coalesce("root", "cube").alias("root")).agg(
        F.min("first").alias("first"), F.sum("n").alias("events"), F.max("end_ms").alias("end_ms"),
        F.max("largest_magnitude").alias("largest_magnitude"), F.min("largest").alias("largest"),
    ).select(F.col("first.id").alias("first_id"), "events", F.col("first.event_ms").alias("start_ms"), "end_ms", "largest_magnitude", F.col("largest.id").alias("largest_id"))
