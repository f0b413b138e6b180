"""Flattening JSON arrays into rows (lateral joins).

All flattening is inner: an empty, missing or non-array value removes its parent row. Only the
columns a caller keeps travel with each generated row, so a large parsed payload is not copied
once per element.

The generators are the ``_outer`` forms followed by an explicit filter: for a plain ``explode``
Spark infers a ``size(array) > 0`` filter and pushes it below the projection that parses the
payload, which would parse every payload once more per array read from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import json as J


def explode_json(
    df: DataFrame,
    v: str,
    path: str,
    alias: str,
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per element of the JSON array at ``path`` of Variant column ``v``.

    ``keep`` lists the parent columns repeated on each row; ``position`` optionally names a
    zero-based element index.
    """
    arr = J.array(v, path)
    if position:
        rows = df.select(*keep, F.posexplode_outer(arr).alias(position, alias))
        return rows.where(F.col(position).isNotNull())
    rows = df.select(*keep, F.posexplode_outer(arr).alias("_pos", alias))
    return rows.where(F.col("_pos").isNotNull()).drop("_pos")


def zip_json_arrays(
    df: DataFrame,
    v: str,
    index_path: str,
    paths: Mapping[str, str],
    keep: Sequence[str] = (),
    index_alias: str = "index_value",
    position: str | None = None,
    keep_missing: bool = False,
) -> DataFrame:
    """Parallel JSON arrays to rows, one row per position of the array at ``index_path``.

    The index array alone sets the row count: a shorter array reads as NULL at missing positions
    and a longer one is cut. Positions whose index element is missing or JSON null give no row,
    unless ``keep_missing``.
    Each output column is a Variant element; the caller types it.
    """
    empty = F.array().cast("array<variant>")
    names = [index_alias, *paths.keys()]
    arrays = df.select(
        *keep,
        F.coalesce(J.array(v, index_path), empty).alias(index_alias),
        *[F.coalesce(J.array(v, p), empty).alias(name) for name, p in paths.items()],
    )
    zipped = arrays.select(*keep, F.arrays_zip(*[F.col(n) for n in names]).alias("_zipped"))
    if position:
        rows = zipped.select(*keep, F.posexplode_outer("_zipped").alias(position, "_element"))
        out = [*keep, position]
    else:
        rows = zipped.select(*keep, F.explode_outer("_zipped").alias("_element"))
        out = list(keep)
    rows = rows.select(*out, *[F.col("_element")[n].alias(n) for n in names])
    idx = F.col(index_alias)
    return rows.where(idx.isNotNull() if keep_missing else idx.isNotNull() & ~F.is_variant_null(idx))
