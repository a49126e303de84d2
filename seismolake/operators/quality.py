"""Report-only quality checks of processed (or gold) rows.

Checks: null counts of the key columns (NaN is not null), the number of
``(id, quake_time)`` pairs held by more than one row (null id is a value of
its own), the type name of four numeric columns, and the row count.  The
report never raises unless asked to, so findings never block publishing.

All counts come from one scan and one shuffle: rows are first counted per
``(id, quake_time)`` with map-side partial aggregation (a hot key collapses
before the shuffle), then the per-key counts are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_CHECKED = ("id", "quake_time", "latitude", "longitude")
DUPLICATE_KEY = ("id", "quake_time")
TYPE_CHECKED = ("latitude", "longitude", "temperature_2m", "magnitude")
EXPECTED_TYPE = "double"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class QualityError(Exception):
    """Raised by ``quality_report(strict=True)`` when a check finds a problem."""


def quality_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``duplicate_groups`` and ``nulls_<column>`` for each checked column."""
    per_key = df.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in ("latitude", "longitude")],
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("nulls_id"),
        F.coalesce(F.sum(F.when(F.col("quake_time").isNull(), F.col("n"))), F.lit(0)).alias(
            "nulls_quake_time"
        ),
        *[F.coalesce(F.sum(f"nulls_{c}"), F.lit(0)).alias(f"nulls_{c}") for c in ("latitude", "longitude")],
    )


def type_report(df: DataFrame) -> list[tuple[str, str, str]]:
    """Type rows from the schema alone (no data is read)."""
    rows = []
    for c in TYPE_CHECKED:
        actual = df.schema[c].dataType.simpleString() if c in df.columns else "missing"
        rows.append(("type", c, actual))
    return rows


def quality_report(df: DataFrame, spark: SparkSession, strict: bool = False) -> DataFrame:
    """Rows ``(check, subject, value)``: null_count per key column, duplicate_groups,
    type per numeric column and row_count; value is decimal text or a type name."""
    counts = quality_counts(df)
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("null_count").alias("check"),
                        F.lit(c).alias("subject"),
                        F.col(f"nulls_{c}").cast("string").alias("value"),
                    )
                    for c in NULL_CHECKED
                ],
                F.struct(
                    F.lit("duplicate_groups").alias("check"),
                    F.lit(",".join(DUPLICATE_KEY)).alias("subject"),
                    F.col("duplicate_groups").cast("string").alias("value"),
                ),
                F.struct(
                    F.lit("row_count").alias("check"),
                    F.lit("*").alias("subject"),
                    F.col("rows").cast("string").alias("value"),
                ),
            )
        )
    )
    types = spark.createDataFrame(type_report(df), REPORT_SCHEMA)
    report = stacked.unionByName(types)
    if strict:
        problems = [r for r in type_report(df) if r[2] != EXPECTED_TYPE]
        found = counts.first()
        if problems or found["duplicate_groups"] or any(found[f"nulls_{c}"] for c in NULL_CHECKED):
            raise QualityError(f"quality checks failed: types={problems}, counts={found.asDict()}")
    return report
