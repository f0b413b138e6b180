"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Of all document rates between 0 and ``MOST`` copies
that meet it, the ones closest to one copy each (in relative entropy) have the form
``MOST * e / (1 + e)`` with ``e = exp(tilt * relative size)``, one tilt per source. Newton steps
solve the convex dual for the tilts; each step is one aggregation over all documents. Rates become
whole copies by a fixed draw per document. What a source gains or loses by this rounding is settled
by a shift of its draws, which leaves the rates as they are.

Only the table of sources (name, words, tilt) is held by the driver and broadcast; it has one row
per source, whatever the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm import text as T
from cityflow.session import stage_once

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
STEPS = 32


def word_count(text: Column) -> Column:
    return F.size(T.words(text)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple = WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) have the repeating weights and divide ``share`` times
    all words; none gets more than ``MOST`` times its own, and the excess is divided again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = share * sum(sizes.values()), list(names), {}
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] > MOST * sizes[s] * total]
        for s in over or free:
            out[s] = float(MOST * sizes[s]) if over else left * weight[s] / total
        left -= sum(out[s] for s in over)
        free = [s for s in free if s not in out]
    return out


def _rate(tilt: Column, x: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * x))


def _copies(shift: Column, x: Column, doc_id: Column) -> Column:
    """The rate rounded up or down by a draw fixed by the id; a null tilt means the full ``MOST``."""
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / float(1 << 30)
    rounded = F.floor(_rate(F.col("_tilt"), x) + draw + shift)
    return F.when(F.col("_tilt").isNull(), MOST).otherwise(F.least(F.greatest(rounded, F.lit(0)), F.lit(MOST))).cast("int")


def _joined(docs: DataFrame, rows: list[tuple]) -> DataFrame:
    """``docs`` with the columns of their source; one row per source is broadcast."""
    table = docs.sparkSession.createDataFrame(rows, "_name string, _size long, _target double, _mean double, _tilt double, _low double, _high double, _moved long, _by int")
    return docs.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_name")), "left")


def _solve(sized: DataFrame, weights: tuple, share: float) -> list[tuple]:
    """Per source: name, words, target, mean size, tilt (null where all is taken twice) and shift (twice)."""
    stats = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()}
    goal = targets({s: r["size"] for s, r in stats.items()}, weights, share)
    fixed = [s for s in stats if goal[s] >= MOST * stats[s]["size"]]
    row = lambda s, tilt, low=0.0, high=0.0: (s, stats[s]["size"], goal[s], stats[s]["mean"] or 1.0, tilt, low, high, None, 0)
    x, size = F.col("size") / F.col("_mean"), F.col("size")
    whole = lambda words: F.sum(F.round(words * 1024).cast("long"))  # exact sums: reruns agree
    state = {s: (0.0, -64.0, 64.0) for s in stats if s not in fixed}
    active = set(state)
    for _ in range(30):
        if not active:
            break
        r = _rate(F.col("_tilt"), x)
        sums = _joined(sized, [row(s, state[s][0]) for s in active]).where("_mean is not null").groupBy("source").agg(
            whole(r * size).alias("words"), whole(r * (1 - r / MOST) * x * size).alias("slope")
        )
        for s, words, slope in sums.collect():
            tilt, low, high = state[s]
            gap = goal[s] - words / 1024
            if abs(gap) <= 1e-4 * goal[s] + 1:
                active.discard(s)
                continue
            low, high = (tilt, high) if gap > 0 else (low, tilt)
            step = tilt + gap * 1024 / slope if slope else math.inf
            state[s] = (step if low < step < high else (low + high) / 2, low, high)
    around = dict.fromkeys(state, (-1.0, 1.0))
    shift = {}
    for _ in range(3 if around else 0):
        at = lambda k: F.col("_low") + (F.col("_high") - F.col("_low")) * k / STEPS
        sums = _joined(sized, [row(s, state[s][0], *ends) for s, ends in around.items()]).where("_mean is not null").groupBy("source").agg(
            F.array(*[F.sum(_copies(at(k), x, F.col("doc_id")) * size) for k in range(STEPS + 1)]).alias("words")
        )
        for s, words in sums.collect():
            low, high = around[s]
            k = min(max(sum(w <= goal[s] for w in words) - 1, 0), STEPS - 1)  # words grow with k
            width = (high - low) / STEPS
            around[s] = (low + k * width, low + (k + 1) * width)
            near = min((k, k + 1), key=lambda j: abs(words[j] - goal[s]))
            shift[s] = low + near * width
    rows = [row(s, None) if s in fixed else row(s, state[s][0], *(shift[s],) * 2) for s in stats]
    # One document of each source, the one whose size is nearest to what is missing or over, gets
    # a copy more or less.
    taken = _with_copies(sized.withColumn("_words", size), rows).where("_tilt is not null")
    over = {s: words - goal[s] for s, words in taken.groupBy("source").agg(F.sum(size * F.col("_copies"))).collect()}
    gap = F.col("_tilt")  # carries the words over the target here
    asked = _joined(taken.select("doc_id", "source", "size", "_copies"), [row(s, float(gap)) for s, gap in over.items()])
    fits = asked.where((size > 0) & (size < 2 * F.abs(gap)) & F.when(gap > 0, F.col("_copies") > 0).otherwise(F.col("_copies") < MOST))
    best = fits.groupBy("source").agg(F.min(F.struct(F.abs(size - F.abs(gap)), F.xxhash64("doc_id"))).alias("best"))
    moved = {r.source: (r.best[1], -1 if over[r.source] > 0 else 1) for r in best.collect()}
    return [r[:7] + moved.get(r[0], (None, 0)) for r in rows]


def _with_copies(docs: DataFrame, solved: list[tuple]) -> DataFrame:
    joined = _joined(docs, solved)
    moved = F.when(F.xxhash64("doc_id") == F.col("_moved"), F.col("_by")).otherwise(0)
    return joined.withColumn("_copies", _copies(F.col("_low"), F.col("_words") / F.col("_mean"), F.col("doc_id")) + moved)


def _sizes(docs: DataFrame) -> DataFrame:
    return stage_once(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: its size in words, its source's size and target, copies, words taken.

    A null text has size 0, a null source is a source of its own, and a source without words has
    target 0. Rows that repeat an id get the same number of copies if they are as long.
    """
    sized = _sizes(docs)
    mixed = _with_copies(sized.withColumn("_words", F.col("size")), _solve(sized, weights, share))
    return mixed.select(
        "doc_id", "size", F.col("_size").alias("source_size"), F.col("_target").alias("target"), (F.col("size") * F.col("_copies")).cast("long").alias("taken"), F.col("_copies").alias("copies")
    )


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents in the mix, each as many times as the plan has copies, columns unchanged."""
    sized = _sizes(docs)
    mixed = _with_copies(docs.withColumn("_words", word_count(F.col("text"))), _solve(sized, weights, share))
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
