"""Column expressions for reading JSON payloads through Spark's Variant type.

Each helper evaluates one path per element, so an odd element (a stray number in an array of
objects, an object where a scalar belongs) harms only itself. Paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text into a Variant; unparseable text gives NULL."""
    return F.try_parse_json(_col(text))


def node(v: Column | str, path: str = "$") -> Column:
    """The Variant at ``path``; SQL NULL when the path is missing."""
    return F.try_variant_get(_col(v), path, "variant")


def kind(v: Column | str) -> Column:
    """Container kind of a Variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (JSON null), ..."""
    return F.schema_of_variant(_col(v))


def is_object(v: Column | str) -> Column:
    return kind(v).startswith("OBJECT")


def is_array(v: Column | str) -> Column:
    return kind(v).startswith("ARRAY")


def text(v: Column | str, path: str = "$") -> Column:
    """Scalar at ``path`` as text; NULL when missing, JSON null, an object or an array."""
    x = node(v, path)
    return F.when(~(is_object(x) | is_array(x)), F.try_variant_get(x, "$", "string"))


def array(v: Column | str, path: str = "$") -> Column:
    """Elements of the array at ``path`` as ``array<variant>``; NULL when it is not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def members(v: Column | str) -> Column:
    """What an object or array holds, as ``array<struct<step, value>>``; NULL for a scalar.

    ``step`` is '.' and the key, or '[]' for an array element whatever its position.
    """
    named = F.transform(F.map_entries(F.try_variant_get(_col(v), "$", "map<string,variant>")), lambda e: F.struct(F.concat(F.lit("."), e.key).alias("step"), e.value.alias("value")))
    listed = F.transform(array(v), lambda x: F.struct(F.lit("[]").alias("step"), x.alias("value")))
    return F.coalesce(named, listed)


def lenient_bigint(v: Column | str, path: str = "$") -> Column:
    """Integer or integer text at ``path``; NULL for anything else ('late', '', 1.5, '-30.0')."""
    return text(v, path).try_cast("bigint")


def strict_bigint(v: Column | str, path: str = "$") -> Column:
    """Integer or integer text at ``path``; other text fails the job (ANSI cast)."""
    return text(v, path).cast("bigint")


def lenient_double(v: Column | str, path: str = "$") -> Column:
    """Finite number or plain numeric text at ``path``; NULL for anything else ('n/a', '', 'NaN', '37.7d')."""
    number = F.when(text(v, path).rlike(_NUMBER), text(v, path).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def strict_double(v: Column | str, path: str = "$") -> Column:
    """Number or numeric text at ``path``; non-numeric text fails the job."""
    return F.variant_get(node(v, path), "$", "double")


def epoch_seconds(v: Column | str, path: str) -> Column:
    """Epoch seconds (number or integer text) at ``path`` as a timestamp; bad text fails the job."""
    x = node(v, path)
    written_out = kind(x).rlike("^(DOUBLE|DECIMAL|FLOAT)")  # such as 1.7724096e9
    return F.when(written_out, F.timestamp_seconds(F.try_variant_get(x, "$", "double"))).otherwise(F.timestamp_seconds(strict_bigint(x)))
