"""Type-checked JSON field access.

Text is parsed once into a VARIANT; a field is read only when its JSON type
is the expected one, so a number where text is expected (or text where a
number is expected, such as ``"latency": "slow"``) comes out null while the
record's other fields keep their values.  Text that is not JSON parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def parse(text: Column) -> Column:
    """VARIANT of ``text``, null when it is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column, path: str) -> Column:
    """The JSON type at ``path``: STRING, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def text(v: Column, path: str) -> Column:
    """A JSON string at ``path``; null when absent, JSON null or of another type."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as DOUBLE; null otherwise."""
    k = kind(v, path)
    numeric = k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def integer(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as INT; null otherwise or when out of range."""
    return F.when(kind(v, path).isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "int"))


def any_text(v: Column, path: str) -> Column:
    """The value at ``path`` rendered as text whatever its type; null when absent or JSON null."""
    k = kind(v, path)
    return F.when(k.isNotNull() & (k != "VOID"), F.try_variant_get(v, path, "string"))


def materialized(df, *cols):
    """``df.select(*cols)`` behind a one-row generator.

    Catalyst pushes a filter on a projected column below the projection by
    inlining the column's expression; for decoded JSON fields that would parse
    the record again for every predicate.  Filters on generator output stay
    above the generator, so each record is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
