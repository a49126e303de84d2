"""Event feed documents and the raw line sink.

A poll of the feed returns one GeoJSON FeatureCollection.  Ingest unnests
its ``features`` array to one row per feature, keeping each feature whole as
JSON text, and files the lines by arrival (poll) date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.json import is_integer_kind, json_kind, looks_like_object, parse_json_text
from seismolake.functions.time import utc_timestamp
from seismolake.session import staged
from seismolake.sources.files import read_if_written

OK_STATUS = 200
NO_CONTENT = 204
FAILED = 500


def _parsed_polls(polls: DataFrame) -> DataFrame:
    body = F.col("body")
    doc = F.when((F.col("http_status") == OK_STATUS) & looks_like_object(body), parse_json_text(body))
    return polls.withColumn("_doc", doc).withColumn(
        "_features", F.try_variant_get(F.col("_doc"), "$.features", "array<variant>")
    )


def ingest_summary(polls: DataFrame) -> DataFrame:
    """Per poll: status 500 when the poll failed or its body is not one JSON object,
    204 when it holds no features, else 200; and the number of features ingested."""
    staged = _parsed_polls(polls)
    n = F.coalesce(F.size(F.col("_features")), F.lit(0))
    status = (
        F.when(F.col("_doc").isNull(), F.lit(FAILED))
        .when(n == 0, F.lit(NO_CONTENT))
        .otherwise(F.lit(OK_STATUS))
    )
    return staged.select(
        "poll_id",
        status.cast("int").alias("status"),
        F.when(status == OK_STATUS, n).otherwise(F.lit(0)).cast("long").alias("ingested"),
    )


def _feature_fields(text: F.Column) -> list:
    """``feature_id`` and integer-only ``event_ms`` read from a feature's JSON text."""
    v = parse_json_text(text)
    time_kind = json_kind(v, "$.properties.time")
    return [
        F.try_variant_get(v, "$.id", "string").alias("feature_id"),
        F.when(is_integer_kind(time_kind), F.try_variant_get(v, "$.properties.time", "bigint")).alias(
            "event_ms"
        ),
    ]


def feature_explode(polls: DataFrame) -> DataFrame:
    """One row per feature of every successful poll: ``poll_id, position, ingest_date,
    feature_id, event_ms, feature`` (the feature as JSON text, nulls kept).

    Features are not validated or deduplicated: the same event in two polls
    gives two rows.  ``event_ms`` is null unless ``properties.time`` is an
    integer.  The feature text comes from the JSON reader's string view of
    each array element, so unknown fields and nulls pass through and numbers
    keep their decimal form (``62.0`` stays ``62.0``).  That view takes the quotes
    off an element that is itself a text, so such elements are written anew.
    """

    def whole(text: F.Column, at: F.Column) -> F.Column:
        element = F.get(F.col("_features"), at)
        return F.when(F.schema_of_variant(element) == "STRING", F.to_json(element)).otherwise(F.coalesce(text, F.lit("null")))

    texts = F.transform(F.from_json(F.col("body"), "features array<string>").getField("features"), whole)
    staged = _parsed_polls(polls).select(
        "poll_id",
        F.to_date(F.col("requested_at")).alias("ingest_date"),
        F.posexplode(F.when(F.col("_features").isNotNull(), texts)),
    )
    return staged.select(
        "poll_id",
        F.col("pos").cast("int").alias("position"),
        "ingest_date",
        *_feature_fields(F.col("col")),
        F.col("col").alias("feature"),
    )


def feed_window(features: DataFrame, as_of, lookback_hours: int = 24) -> DataFrame:
    """Features whose event time lies in ``[as_of - lookback, as_of]``, bounds in whole seconds."""
    end = F.unix_seconds(utc_timestamp(as_of))
    lo = (end - F.lit(lookback_hours * 3600)) * 1000
    hi = end * 1000
    return features.where(F.col("event_ms").between(lo, hi)).select(
        "poll_id", "position", "feature_id", "event_ms"
    )


def _index_path(path: str) -> str:
    """Where the deliveries below ``path`` are listed. Readers of the lines pass over names like this."""
    return f"{path.rstrip('/')}/_index"


def write_delivery(features: DataFrame, path: str, delivery: str) -> None:
    """Write features as uncompressed text below ``path``, each line exactly one feature.

    Files lie in ``yyyy=/MM=/dd=/delivery=`` folders of arrival date. The poll and
    position of each line are kept beside them, in an index. ``delivery`` names this
    delivery: writing it again replaces its own files, and no others.
    """
    rows = staged(features.withColumn("delivery", F.lit(delivery)), "delivery")
    folders = [F.date_format("ingest_date", part).alias(part) for part in ("yyyy", "MM", "dd")]
    lines = rows.select(F.col("feature").alias("value"), *folders, "delivery")
    index = rows.select("poll_id", "position", "ingest_date", F.sha2("feature", 256).alias("line"), "delivery")
    for df, by, kind, place in ((lines, ["yyyy", "MM", "dd", "delivery"], "text", path), (index, ["delivery"], "parquet", _index_path(path))):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(kind)
        (writer.option("compression", "none") if kind == "text" else writer).save(place)


def read_delivery(spark, path: str) -> DataFrame:
    """Read delivered lines back into rows as ``feature_explode`` gives them.

    Equal lines of a day are one text to look up, so each index row finds it once.
    """
    lines = read_if_written(spark, path, "value string, yyyy string, MM string, dd string, delivery string", "text")
    index = read_if_written(spark, _index_path(path), "poll_id bigint, position int, ingest_date date, line string, delivery string")
    day = F.to_date(F.concat_ws("-", "yyyy", "MM", "dd")).alias("ingest_date")
    texts = lines.select(F.col("value").alias("feature"), day, "delivery").distinct()
    rows = index.join(texts.withColumn("line", F.sha2("feature", 256)), ["delivery", "ingest_date", "line"])
    return rows.select("poll_id", "position", "ingest_date", *_feature_fields(F.col("feature")), "feature")
