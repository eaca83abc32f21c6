"""Typed access to parsed JSON (VARIANT) values.

Postings are schemaless, so every field is checked for its JSON type before it
is read. All helpers build JVM-side expressions; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_listed(text: Column) -> Column:
    """JSON text parsed as the first item of a list, for :func:`is_whole`.

    Spark's parser stops after the first value and ignores what follows it. The second item
    of the list is therefore the text's length: trailing characters either break the list or change it.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))


def is_whole(listed: Column, length: Column) -> Column:
    """Whether a text of this length, parsed by :func:`parse_listed`, is exactly one valid JSON value."""
    return (F.try_variant_get(listed, "$[1]", "int") == length) & field(listed, "$[2]").isNull()


def parse(text: Column) -> Column:
    """Parse JSON text; NULL for anything that is not exactly one valid JSON value."""
    return once(parse_listed(text), lambda listed: F.when(is_whole(listed, F.length(text)), field(listed, "$[0]")))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), 0)


def vtype(value: Column) -> Column:
    """JSON type of a value as Spark names it (OBJECT<...>, ARRAY<...>, STRING, ...).

    The type of a list or object is worked out over everything in it.
    """
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(vtype(value).startswith("OBJECT<"), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(vtype(value) == "STRING", F.lit(False))


def is_boolean(value: Column) -> Column:
    return F.coalesce(vtype(value) == "BOOLEAN", F.lit(False))


def is_integer(value: Column) -> Column:
    """A JSON integer that fits in 64 bits.

    Larger integers and numbers written with a fraction come back as DECIMAL or
    DOUBLE, so they fail this test.
    """
    return F.coalesce(vtype(value).isin(_INTEGER_TYPES), F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(once(vtype(value), _names_number), F.lit(False))


def _names_number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def is_json_null(value: Column) -> Column:
    """True for an explicit JSON null, false for an absent key."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def field(value: Column, path: str) -> Column:
    """A sub-value by JSON path, still as VARIANT; NULL when absent."""
    return F.try_variant_get(value, path, "variant")


def as_array(value: Column) -> Column:
    """The value as an array of VARIANT items, NULL when it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """String content of a JSON string, NULL for every other type."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """A value as text: strings as written, other values in JSON notation, NULL for null or absent."""
    return (
        F.when(value.isNull() | is_json_null(value), F.lit(None).cast("string"))
        .when(is_string(value), F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def is_truthy(value: Column) -> Column:
    """Truthiness of a JSON value: null, false, zero, empty text, list or object are false."""

    def of_type(t: Column) -> Column:
        return (
            F.when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
            .when(t == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
            .when(_names_number(t), F.try_variant_get(value, "$", "double") != 0)
            .when(t.startswith("ARRAY<"), F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
            .when(t.startswith("OBJECT<"), t != "OBJECT<>")
            .otherwise(F.lit(True))
        )

    return F.when(value.isNull() | is_json_null(value), F.lit(False)).otherwise(once(vtype(value), of_type))
