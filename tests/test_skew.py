"""A hot cell and day: the join splits its partition and still returns every pair."""

from collections import Counter

from pyspark.sql import functions as F

from seismolake.operators.coverage import join_fanout
from seismolake.plans.transform import processed_rows
from seismolake.sources.raw_lines import parse_feed_lines
from tests.rows import feature, lines_df, records_df


def _record(lat, lon):
    return {"quake_time": "2024-01-01T10:00:00", "latitude": lat, "longitude": lon,
            "temperature_2m": 1.0, "relative_humidity_2m": 2.0, "wind_speed_10m": 3.0}


def test_hot_cell_is_split_and_complete(spark):
    # Made-up swarm: 3000 events in one cell and day, 200 quiet events elsewhere.
    hot = [feature(f"s{i}", coords=(-171.335, 47.615), time="2024-01-01T10:00:00.000") for i in range(3000)]
    quiet = [feature(f"q{i}", coords=(float(i), 10.0), time="2024-01-01T10:00:00.000") for i in range(200)]
    parsed = parse_feed_lines(lines_df(spark, hot + quiet))
    recs = [(f"h{j}", _record(47.6151, -171.3351)) for j in range(4)]
    recs += [(f"w{i}", _record(10.0, float(i))) for i in range(200)]
    records = records_df(spark, recs)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = processed_rows(parsed, records)
        rows = joined.collect()
        final_plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

    assert len(rows) == 3000 * 4 + 200
    fanout = join_fanout(parsed, records).agg(F.sum("joined_rows")).first()[0]
    assert fanout == len(rows)
    assert Counter(r.latitude for r in rows)[47.62] == 12000
    assert "SortMergeJoin" in final_plan and "skew=true" in final_plan
