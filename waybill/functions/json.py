"""Strict JSON parsing and JSON-value helpers built on Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Element appended after the document when checking that nothing follows it;
# written as JSON escapes so the document text cannot collide with it by accident.
_SENTINEL_JSON = '"\\u0001\\u0002end"'


def strict_parse(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value; NULL otherwise.

    ``try_parse_json`` already rejects malformed text and repeated keys but
    ignores anything after the first value.  Parsing ``[text, sentinel]``
    and requiring exactly two elements, the second being the sentinel,
    also rejects trailing text, so one parse does both checks.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    pair = F.try_variant_get(wrapped, "$", "array<variant>")
    ok = (F.size(pair) == 2) & (F.try_variant_get(pair[1], "$", "string") == F.lit("\u0001\u0002end"))
    return F.when(ok, pair[0])


def path(*keys: str) -> str:
    """A variant path selecting nested object keys."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get(v: Column, *keys: str) -> Column:
    """The nested value at ``keys`` as a variant; NULL when any key is absent."""
    return F.try_variant_get(v, path(*keys), "variant")


def parsed(df: DataFrame, text: str, out: str = "_doc") -> DataFrame:
    """Add ``out``: the parsed JSON of column ``text``, as a column of its own so that all fields are read from one parse."""
    return df.withColumn(out, F.try_parse_json(text))


def get_string(v: Column, *keys: str) -> Column:
    """The nested value as text only when it is a JSON string."""
    return string_value(get(v, *keys))


def string_value(v: Column) -> Column:
    """A variant value as text only when it is a JSON string (numbers are not converted)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def kind(v: Column, type_text: Column | None = None) -> Column:
    """JSON kind of a variant value.

    One of object, array, string, boolean, null, integer (a number with no
    fractional part, however it is written: 5, 5.0 or 1e2) and number.
    NULL when the value itself is NULL (an absent key).  ``type_text`` is
    ``schema_of_variant(v)`` when the caller has already computed it, which
    avoids walking large objects more than once.
    """
    schema = F.schema_of_variant(v) if type_text is None else type_text
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull(), None)
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(schema.rlike(r"^DECIMAL\([0-9]+,0\)$"), "integer")
        .when(schema.startswith("DECIMAL"), "number")
        .when(schema.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)), "integer")
        .when(schema.isin("DOUBLE", "FLOAT"), "number")
        .otherwise("other")
    )


def canonical(v: Column) -> Column:
    """Canonical text of a JSON value, equal for equal JSON values.

    ``to_json`` of a variant sorts object keys, drops white space and writes
    decimals without trailing zeros; doubles (``1e2``) come out as ``100.0``,
    so a trailing ``.0`` outside string literals is removed to match ``100``.
    The pattern for literals never backtracks, so strings can have any length.
    """
    text = F.to_json(v)
    return F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|(-?[0-9]+)\.0(?=[,\]}]|$)', "$1$2")


def canonical_text(text: Column) -> Column:
    """Canonical JSON text of a document, NULL when it is not exactly one JSON value."""
    return canonical(strict_parse(text))
