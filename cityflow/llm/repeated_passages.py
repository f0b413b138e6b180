"""Passages that repeat across documents, found with a sparse suffix array.

Keeping every suffix of a corpus would cost many times its size. Only suffixes that start at a
minimiser are kept: the word whose following words hash lowest among ``SPACING`` neighbours. The
choice depends on content alone, so copies of a passage keep the same suffixes. Suffixes are sorted
across the cluster by the words that follow, neighbours in that order are compared, and each match
is extended to the left and right. Where more than two different contexts surround the same words,
the best partner need not be a neighbour; there, whole windows of ``LEAST`` words are counted as well.

Sizes are chosen so that every passage of ``LEAST`` words holds a kept suffix together with the
``KEY`` words after it. Suffixes whose next ``KEY`` words occur once are dropped before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm import bloom, shingles
from cityflow.llm.text import small_batches
from cityflow.session import stage_once

LEAST = 50  # words of the shortest passage
KEY = 25  # words that a match has at least, before it is extended
SPACING = LEAST - KEY + 1  # positions among which one suffix is kept
ORDER = 8  # words whose hash decides which
AROUND = SPACING  # words carried on either side to extend a match


def kept_suffixes(words: np.ndarray) -> np.ndarray:
    """Start words of the suffixes kept of a text, from its word hashes."""
    if len(words) < KEY:
        return np.zeros(0, np.int64)
    order = shingles.windows(words, ORDER)[: len(words) - KEY + 1]
    if len(order) <= SPACING:
        return np.array([int(order.argmin())])
    near = np.lib.stride_tricks.sliding_window_view(order, SPACING)
    return np.unique(near.argmin(1) + np.arange(len(near)))


def _keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the ``KEY`` words from each start."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(KEY):
        total = shingles.mix(total + words[starts + k])
    return total.view(np.int64)


def _context(words: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> list[bytes]:
    """Four bytes for each word at the given distances from each start, 0 outside the text."""
    codes = (words % np.uint64(0xFFFFFFFF) + np.uint64(1)).astype(">u4")
    at = starts[:, None] + steps
    inside = (at >= 0) & (at < len(words))
    return [row.tobytes() for row in np.where(inside, codes[np.where(inside, at, 0)], 0).astype(">u4")]


def _same(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Length of the common beginning of two contexts, row by row."""
    x, y = (np.frombuffer(b"".join(s), ">u4").reshape(-1, AROUND) for s in (a, b))
    equal = np.concatenate([(x == y) & (x > 0), np.zeros((len(x), 1), bool)], 1)
    return equal.argmin(1)


def _matches(rows: pd.DataFrame, fresh: int) -> pd.DataFrame:
    """Passages that sorted rows share with the nearest row of another document on either side.

    Pairs that lie wholly within the first ``fresh`` rows were compared before.
    """
    n = len(rows)
    runs = np.flatnonzero((rows.doc_id != rows.doc_id.shift()).to_numpy())
    run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, n)))
    i = np.arange(n)
    before, after = runs[run] - 1, np.append(runs, n)[run + 1]
    pairs = np.concatenate([np.stack([i, before]), np.stack([i, after])], 1)
    pairs = pairs[:, (pairs[1] >= 0) & (pairs[1] < n) & (pairs.max(0) >= fresh)]
    key = rows.key.to_numpy()
    a, b = pairs[:, key[pairs[0]] == key[pairs[1]]]
    if not len(a):
        return pd.DataFrame({"doc_id": rows.doc_id[:0], "start": [], "end": []})
    left, right = _same(rows.left.iloc[a], rows.left.iloc[b]), _same(rows.right.iloc[a], rows.right.iloc[b])
    long = left + KEY + right >= LEAST
    at = rows.place.to_numpy()
    found = {"start": at[a] - left, "end": at[a] + KEY + right}, {"start": at[b] - left, "end": at[b] + KEY + right}
    parts = [pd.DataFrame({"doc_id": rows.doc_id.iloc[x].to_numpy()} | f)[long] for x, f in zip((a, b), found, strict=True)]
    return pd.concat(parts).drop_duplicates()


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches among the sorted rows of a partition; its first and last row come out as well."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        if held is None:
            yield batch.iloc[:1].assign(start=-1, end=-1)
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        yield _matches(rows, 0 if held is None else len(held)).reindex(columns=["key", "right", "left", "doc_id", "place", "start", "end"])
        other = np.flatnonzero((rows.doc_id != rows.doc_id.iloc[-1]).to_numpy())[-1:]
        held = rows.iloc[[*other, len(rows) - 1]]
    if held is not None:
        yield held.iloc[-1:].assign(start=-1, end=-1)


def _windows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``LEAST`` words around the key of each row: row number, words before the key, hash."""
    total, inside = [], []
    for side in (rows.left, rows.right):
        words = np.frombuffer(b"".join(side), ">u4").reshape(-1, AROUND).astype(np.uint64)
        sums = np.zeros_like(words)  # column k has the hash of the k words next to the key
        for k in range(1, AROUND):
            sums[:, k] = shingles.mix(sums[:, k - 1] + words[:, k - 1])
        total.append(sums)
        inside.append(np.concatenate([np.ones((len(words), 1), bool), words[:, :-1] > 0], 1))
    key = shingles.mix(rows.key.to_numpy(np.int64).view(np.uint64)[:, None] + np.arange(AROUND, dtype=np.uint64))
    hashes = shingles.mix(shingles.mix(key ^ total[0]) + total[1][:, ::-1])
    row, before = np.nonzero(inside[0] & inside[1][:, ::-1])
    return row, before, hashes[row, before].view(np.int64)


def _shared_windows(suffix: DataFrame) -> DataFrame:
    """Runs of ``LEAST`` words that other documents have too, where sorting may miss the partner.

    Suffixes with the same whole context in two documents are neighbours in any order, so they
    only serve as partners here, one for all.
    """
    id_type = suffix.schema["doc_id"].dataType.simpleString()
    contexts = suffix.select("key", F.xxhash64("left", "right").alias("context")).distinct()
    crowded = stage_once(contexts.groupBy("key").agg(F.count("*").alias("n")).where("n > 2").select("key"), "crowded")
    rows = suffix.where(bloom.maybe_in(bloom.fill(crowded), F.col("key")))
    context = stage_once(rows.groupBy("key", "left", "right").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")), "contexts")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, _, window = _windows(batch)
            yield pd.DataFrame({"window": window, "a": batch.a.to_numpy()[row], "b": batch.b.to_numpy()[row]})

    counted = context.mapInPandas(windows, f"window long, a {id_type}, b {id_type}").groupBy("window").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    shared = stage_once(counted.where("a <> b").select("window"), "shared_windows")
    plane = suffix.sparkSession.sparkContext.broadcast(bloom.fill(shared))
    whole = F.xxhash64("key", "left", "right")
    alone = bloom.fill(context.where("a = b").select(whole.alias("h")))

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, before, window = _windows(batch)
            kept = bloom.lookup(plane.value, window)
            start = batch.place.to_numpy()[row[kept]] - before[kept]
            yield pd.DataFrame({"window": window[kept], "doc_id": batch.doc_id.to_numpy()[row[kept]], "start": start, "end": start + LEAST})

    found = rows.where(bloom.maybe_in(alone, whole)).mapInPandas(spans, f"window long, doc_id {id_type}, start long, end long")
    return found.join(shared, "window").select("doc_id", "start", "end")


def find_passages(docs: DataFrame) -> DataFrame:
    """Documents that hold a passage of 50 or more words found in another document too.

    One row per such document: doc_id, n_passages, n_words in them, and ``passages``, an array of
    (start, end) counted in words, end exclusive, overlapping ones merged. Others have no row, nor do
    null, empty or short texts. Rows that repeat a doc_id count as one document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    small_batches(docs.sparkSession)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_keys(w, kept_suffixes(w))) for w in shingles.word_hashes(batch.text.tolist())]
            yield pd.DataFrame({"key": np.concatenate([*found, np.zeros(0, np.int64)])})

    several = stage_once(docs.select("text").mapInPandas(keys, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    plane = docs.sparkSession.sparkContext.broadcast(bloom.fill(several))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list] = {"key": [], "right": [], "left": [], "place": []}
            counts = np.zeros(len(batch), np.int64)
            for i, words in enumerate(shingles.word_hashes(batch.text.tolist())):
                starts = kept_suffixes(words)
                key = _keys(words, starts)
                kept = bloom.lookup(plane.value, key)
                if kept.any():
                    starts = starts[kept]
                    counts[i] = len(starts)
                    parts = key[kept], _context(words, starts, KEY + np.arange(AROUND)), _context(words, starts, -1 - np.arange(AROUND)), starts
                    for column, part in zip(found.values(), parts, strict=True):
                        column.extend(part)
            if counts.any():
                yield pd.DataFrame(found | {"doc_id": np.repeat(batch.doc_id.to_numpy(), counts)})

    columns = f"key long, right binary, left binary, doc_id {id_type}, place long"
    suffix = stage_once(docs.where("doc_id is not null").mapInPandas(suffixes, columns), "suffixes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _shared_windows(suffix)
    for order in (["key", "right", "left", "doc_id", "place"], ["key", "left", "right", "doc_id", "place"]):
        # ranges also part suffixes that very many documents share
        compared = stage_once(suffix.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(_compare_sorted, columns + ", start long, end long"), "compared")
        edges = compared.where("start = -1").select(suffix.columns)  # two rows per partition
        across = edges.coalesce(1).sortWithinPartitions(*order).mapInPandas(_compare_sorted, columns + ", start long, end long")
        spans = compared.unionByName(across).where("start >= 0").select("doc_id", "start", "end")
        found = found.unionByName(spans)
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    merged = found.distinct().withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("k", F.sum("new").over(in_text))
    passages = merged.groupBy("doc_id", "k").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.groupBy("doc_id").agg(
        F.count("*").alias("n_passages"), F.sum(F.col("end") - F.col("start")).alias("n_words"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages")
    )
