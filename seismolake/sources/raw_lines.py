"""Tolerant parsing of landed feed lines.

A feed line is usable when it is one JSON object whose fields have the types
the jobs read: ``id`` a string, ``properties.time`` an integer, ``properties.mag``
a number, ``geometry.coordinates`` an array of numbers; each may also be null
or absent.  Every other line is quarantined with a reason, and the run goes on.

Parsing is done once per line with ``try_parse_json`` into a variant, and each
field is read from the variant by path, so unknown fields cost nothing beyond
the parse and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.json import (
    absent_or_null,
    is_integer_kind,
    is_number_kind,
    json_kind,
    looks_like_object,
    parse_json_text,
)
from seismolake.sources.files import file_path

# Quarantine reasons.
BLANK = "blank"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"

# Blank: empty, or only white space and byte-order marks.
_BLANK_PATTERN = r"^[\s\x{FEFF}]*$"

PARSED_FIELDS = ("id", "event_ms", "magnitude", "place", "longitude", "latitude", "n_coords")


def _coords_are_numbers(v: Column) -> Column:
    elements = F.try_variant_get(v, "$.geometry.coordinates", "array<variant>")
    return F.forall(elements, lambda e: is_number_kind(F.schema_of_variant(e)))


def parse_feed_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add the parsed event fields and a quarantine reason to every line.

    Keeps all input columns and adds ``usable`` (boolean), ``reason`` (null for
    usable lines, else blank / not_object / wrong_type) and the fields
    ``id, event_ms, magnitude, place, longitude, latitude, n_coords``, which
    are null on quarantined lines.

    Each line is parsed once.  The JSON types of the four checked fields are
    taken in a generator step (``inline``): filters on ``usable`` cannot be
    pushed below a generator, so they never re-run the parse per condition.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    staged = lines.withColumn("_v", F.when(looks_like_object(text), parse_json_text(text)))
    v = F.col("_v")
    kinds = F.struct(
        json_kind(v, "$.id").alias("_id_kind"),
        json_kind(v, "$.properties.time").alias("_time_kind"),
        json_kind(v, "$.properties.mag").alias("_mag_kind"),
        json_kind(v, "$.geometry.coordinates").alias("_coords_kind"),
        _coords_are_numbers(v).alias("_coords_numbers"),
    )
    staged = staged.select("*", F.inline(F.array(kinds)))
    id_kind, time_kind = F.col("_id_kind"), F.col("_time_kind")
    mag_kind, coords_kind = F.col("_mag_kind"), F.col("_coords_kind")
    types_ok = (
        (absent_or_null(id_kind) | (id_kind == F.lit("STRING")))
        & (absent_or_null(time_kind) | is_integer_kind(time_kind))
        & (absent_or_null(mag_kind) | is_number_kind(mag_kind))
        & (absent_or_null(coords_kind) | (coords_kind.startswith("ARRAY") & F.col("_coords_numbers")))
    )
    reason = (
        F.when(text.rlike(_BLANK_PATTERN), F.lit(BLANK))
        .when(v.isNull(), F.lit(NOT_OBJECT))
        .when(~types_ok, F.lit(WRONG_TYPE))
    )
    staged = staged.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    coords = F.try_variant_get(v, "$.geometry.coordinates", "array<double>")
    ok = F.col("usable")
    parsed = staged.withColumns(
        {
            "id": F.when(ok, F.try_variant_get(v, "$.id", "string")),
            "event_ms": F.when(ok, F.try_variant_get(v, "$.properties.time", "bigint")),
            "magnitude": F.when(ok, F.try_variant_get(v, "$.properties.mag", "double")),
            "place": F.when(ok, F.try_variant_get(v, "$.properties.place", "string")),
            "_coords": F.when(ok, coords),
        }
    )
    return parsed.withColumns(
        {
            "longitude": F.get(F.col("_coords"), 0),
            "latitude": F.get(F.col("_coords"), 1),
            "n_coords": F.size(F.col("_coords")),
        }
    ).drop("_v", "_coords", "_id_kind", "_time_kind", "_mag_kind", "_coords_kind", "_coords_numbers")


def usable_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parsed into event fields."""
    return parsed.where(F.col("usable"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, with their id, text and reason."""
    return parsed.where(~F.col("usable")).select("line_id", "line", "reason")


def tolerant_line_parse(lines: DataFrame) -> DataFrame:
    """One row per usable line: ``line_id, id, event_ms, magnitude, place,
    longitude, latitude, n_coords``."""
    return usable_lines(parse_feed_lines(lines)).select("line_id", *PARSED_FIELDS)


def arrival_date(file_path: Column) -> Column:
    """Arrival date from a landed file path ``.../yyyy/MM/dd/.../<file>``."""
    day = F.regexp_extract(file_path, r"(?:^|/)(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy/MM/dd"))


def read_line_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Landed lines from newline-delimited JSON files at any depth below ``paths``:
    ``line_id, file_path, arrival_time, line``.

    The ``yyyy=/MM=/dd=`` folders of delivered features read as ``yyyy/MM/dd``. Line ids are
    negative, so they differ from those of a table of landed lines; read all
    folders in one call to keep them unique.
    """
    files = spark.read.option("recursiveFileLookup", True).text(list(paths))
    return files.select(
        (-1 - F.monotonically_increasing_id()).alias("line_id"),
        F.regexp_replace(file_path(), "/(?:yyyy|MM|dd)=", "/").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
        F.col("value").alias("line"),
    )


def parse_and_quarantine(spark, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and write the result below ``path``, partitioned by
    ``usable``: usable lines keep their parsed fields, quarantined lines keep
    ``line_id``, their text and the reason.

    Returns ``(usable rows as in tolerant_line_parse, quarantined lines)``,
    both read back from the written table.
    """
    staged = parse_feed_lines(lines).select(
        "line_id",
        *PARSED_FIELDS,
        F.when(~F.col("usable"), F.col("line")).alias("line"),
        "reason",
        "usable",
    )
    staged.write.partitionBy("usable").parquet(path)
    # Partition discovery would read the flag back as text; declare the schema.
    written = spark.read.schema(staged.schema).parquet(path)
    usable = written.where(F.col("usable")).select("line_id", *PARSED_FIELDS)
    quarantine = written.where(~F.col("usable")).select("line_id", "line", "reason")
    return usable, quarantine


def event_table(spark: SparkSession, files: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Turn all raw feed files below ``files`` into a typed event table at ``path``.

    Every line is parsed once, and one write holds both results: ``(events,
    quarantine)``. Events have ``ingest_date`` and the parsed fields, partitioned by
    ``ingest_date``, the arrival date in the file's path. Quarantined lines keep
    their ``file_path``, text and reason. Nothing is deduplicated. A rerun replaces
    the table.
    """
    parsed = parse_feed_lines(read_line_files(spark, files))
    bad = [F.when(~F.col("usable"), F.col(name)).alias(name) for name in ("file_path", "line")]
    rows = parsed.select(*PARSED_FIELDS, *bad, "reason", "usable", arrival_date(F.col("file_path")).alias("ingest_date"))
    by = ["usable", "ingest_date"]
    rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    return written.where("usable").select("ingest_date", *PARSED_FIELDS), written.where("not usable").select("ingest_date", "file_path", "line", "reason")
