"""Bloom filters over a column of 64-bit hashes, filled by all tasks and broadcast at a bounded size.

A filter has two bit planes: positions hit at least once and positions hit at least twice. The
first tells which hashes may be in a table, the second which may occur there more than once.
Answers are never wrongly negative. The size follows the row count up to ``MAX_BITS``; beyond
that more rows are answered "maybe", which costs callers work, not correctness.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.session import stage_once

BITS_PER_ROW = 16
MIN_BITS = 1 << 19
MAX_BITS = 1 << 28  # 32 MiB for the broadcast plane
HASHES = 3
SEGMENT = 1 << 16  # bytes of a plane that travel and merge together

_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """One row of bit positions per hash function; ``bits`` is a power of two."""
    h = hashes.astype(np.int64).view(np.uint64)
    out = np.empty((HASHES, len(h)), np.uint64)
    for i, step in enumerate(_STEPS):
        x = (h ^ (h >> np.uint64(31))) * np.uint64(step)
        out[i] = (x ^ (x >> np.uint64(32))) & np.uint64(bits - 1)
    return out


def _mark(plane: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(plane, (positions >> np.uint64(3)).astype(np.int64), np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8))


def _marked(plane: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (plane[(positions >> np.uint64(3)).astype(np.int64)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    (once_a, twice_a), (once_b, twice_b) = ([np.frombuffer(zlib.decompress(x), np.uint8) for x in pair] for pair in (a, b))
    pack = lambda x: zlib.compress(x.tobytes(), 1)
    return pack(once_a | once_b), pack(twice_a | twice_b | (once_a & once_b))


def fill(hashes: DataFrame, repeated: bool = False, rows: int | None = None) -> np.ndarray:
    """Bit plane over the single long column of ``hashes``; with ``repeated``, of hashes hit twice."""
    name = hashes.columns[0]
    rows = hashes.count() if rows is None else rows
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (BITS_PER_ROW * max(1, rows) - 1).bit_length()))

    def planes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            # one row's own positions may coincide; that only adds a "maybe"
            at, times = np.unique(_positions(batch[name].to_numpy(), bits), return_counts=True)
            _mark(twice, at[(times > 1) | _marked(once, at)])
            _mark(once, at)
        for k in range(0, len(once), SEGMENT):
            if once[k : k + SEGMENT].any():
                yield pd.DataFrame({"k": [k], "once": [zlib.compress(once[k : k + SEGMENT].tobytes(), 1)], "twice": [zlib.compress(twice[k : k + SEGMENT].tobytes(), 1)]})

    # written, so that making and merging the planes never need two Python workers in one task
    parts = stage_once(hashes.where(F.col(name).isNotNull()).mapInPandas(planes, "k long, once binary, twice binary"), "planes")
    # merging two planes is imperative work on bytes; reduceByKey streams it with map-side combining
    merged = parts.rdd.map(lambda r: (r.k, (bytes(r.once), bytes(r.twice)))).reduceByKey(_merge)
    plane = np.zeros(bits // 8, np.uint8)
    for k, part in merged.mapValues(lambda x: x[int(repeated)]).toLocalIterator():
        data = np.frombuffer(zlib.decompress(part), np.uint8)
        plane[k : k + len(data)] = data
    return plane


def lookup(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash may be in the filter, false where it surely is not."""
    return _marked(plane, _positions(hashes, len(plane) * 8)).all(axis=0)


def maybe_in(plane: np.ndarray, hashes: Column) -> Column:
    """Boolean column of ``lookup``; the plane is broadcast once."""
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(plane)

    @F.pandas_udf("boolean")
    def check(h: pd.Series) -> pd.Series:
        return pd.Series(lookup(shared.value, h.to_numpy()))

    return check(hashes)


def drop_keys(rows: DataFrame, key: Column, keys: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose key is in ``dropped``, and one row of each other key.

    ``keys`` holds the key of every row; both tables have a single long column. Only rows whose key
    may be dropped or repeat shuffle; the rest, with their texts, pass straight through.
    """
    n = keys.count()
    plane = fill(dropped, rows=n) | fill(keys, repeated=True, rows=n)
    marked = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), key.alias("key")).withColumn("maybe", maybe_in(plane, F.col("key")))
    checked = marked.where("maybe").join(dropped.toDF("key").distinct(), "key", "left_anti").dropDuplicates(["key"])
    return marked.where("not maybe").select("row.*").unionByName(checked.select("row.*"))
