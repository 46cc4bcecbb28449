"""Type-guarded readers for parsed JSON (Spark VARIANT) values.

Match documents come from a crawler and are not trusted: a counter may be the
string ``"7"``, a fraction, ``null`` or a number too large for its column.
Spark's variant casts would happily turn ``"7"`` into ``7``, so every reader
first checks the JSON type of the value and only then converts it.  A value of
the wrong type, or one that does not fit the target column, counts as missing.

All helpers build native Column expressions; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first six letters of the number types; decimals also name their size.
_NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "DECIMA")


def node(v: Column, path: str = "$") -> Column:
    """The sub-value at ``path`` as a variant; SQL NULL when the path is absent.

    ``path='$'`` is ``v`` itself, so readers can be applied to a value that
    was already looked up once.
    """
    if path == "$":
        return v
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path`` (BIGINT, DOUBLE, STRING, ...)."""
    return F.schema_of_variant(node(v, path))


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    return node(v, path).isNotNull()


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to a one-field struct costs a single key lookup, unlike asking for
    the schema of a whole nested object.
    """
    return F.try_variant_get(v, path, "struct<__probe__:int>").isNotNull()


def array_of(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``, NULL when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_int(v: Column, path: str, sql_type: str = "int", default: int | None = 0) -> Column:
    """A JSON integer literal that fits ``sql_type``; otherwise ``default``.

    Strings, fractions, exponent forms, booleans and out-of-range integers all
    give the default.
    """
    x = node(v, path)
    value = F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", sql_type))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(sql_type))


def json_double(v: Column, path: str) -> Column:
    """Any JSON number as a double, else NULL."""
    x = node(v, path)
    return F.when(F.substring(F.schema_of_variant(x), 1, 6).isin(*_NUMBER_KINDS), F.try_variant_get(x, "$", "double"))


def json_string(v: Column, path: str, default: str | None = "") -> Column:
    """A JSON string, else ``default``."""
    x = node(v, path)
    value = F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default))


def json_bool(v: Column, path: str, default: bool | None = False) -> Column:
    """A JSON boolean, else ``default``."""
    x = node(v, path)
    value = F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default))
