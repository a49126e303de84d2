"""JSON text helpers built on Spark's variant type.

``try_parse_json`` gives null for text that is not JSON, and
``schema_of_variant`` names the JSON type of any field, which lets the parsers
tell an integer from a decimal number or a string from a number without a
Python UDF.  Type names used here: TINYINT/SMALLINT/INT/BIGINT for integer
literals, DECIMAL(p,s)/DOUBLE/FLOAT for other numbers, STRING, BOOLEAN,
OBJECT<...>, ARRAY<...> and VOID for a JSON null.  A missing path gives SQL
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer literals parse to one of these variant types.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Any JSON number: an integer type, a decimal, or a double.
NUMBER_KIND_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse_json_text(text: Column) -> Column:
    """Parse text that holds exactly one JSON value to a variant; null for any other text.

    The variant parser stops after the first complete value. Inside brackets,
    two values run together are no JSON, and two with a comma are two elements.
    The parse stands only once in the expression: Spark would run a second one too.
    """
    values = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    single = F.filter(values, lambda v: F.variant_get(v, "$[1]", "variant").isNull())
    return F.variant_get(F.get(single, F.lit(0)), "$[0]", "variant")


def looks_like_object(text: Column) -> Column:
    """True when the text, without surrounding white space, is wrapped in braces.
    """
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return bare.startswith("{") & bare.endswith("}")


def json_kind(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path``; null when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_integer_kind(kind: Column) -> Column:
    return kind.isin(*INTEGER_KINDS)


def is_number_kind(kind: Column) -> Column:
    return kind.rlike(NUMBER_KIND_PATTERN)


def absent_or_null(kind: Column) -> Column:
    """True when the field is missing or holds JSON null."""
    return kind.isNull() | (kind == F.lit("VOID"))
