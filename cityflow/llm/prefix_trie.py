"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are dealt to range partitions by their path of turns. The paths at which the ranges
split, the splitters, are broadcast: only a node on one of them can have members in two
partitions. Each partition scans its sorted paths once and finishes all other nodes. For the nodes
on splitter paths it gives partial counts, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm import text as T
from cityflow.session import stage_once

PATHS_PER_RANGE = 2000
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 16
KEY = 16  # bytes that name a node: a digest of all turns from the root

NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_FOUND = f"{NODE}, parent_conv_id long, words long, kind int"
FINISHED, OPEN_PARENT, PARTIAL = 0, 1, 2


@dataclass
class Trie:
    """``nodes``: one row per node; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn keys to node keys: each is a digest of the one before and the turn's own."""
    for batch in batches:
        paths = []
        for turns in batch["turns"]:
            at, path = b"", []
            for t in turns:
                at = hashlib.md5(at + bytes(t["key"])).digest()
                path.append(at)
            paths.append(b"".join(path))
        words = [[t["words"] for t in turns] for turns in batch["turns"]]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "words": words})


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): per conversation the nodes it passes and the words of each turn."""
    role, text = T.or_empty(F.col("role")), T.or_empty(F.col("text"))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    keyed = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", key.alias("key"), F.size(T.words(text)).cast("long").alias("words")).alias("t"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id", F.lit(None).cast(keyed.schema["t"].dataType).alias("t")))
    gathered = keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    named = gathered.select("conv_id", F.transform("t", lambda t: F.struct(t.key.alias("key"), t.words.alias("words"))).alias("turns"))
    return named.mapInPandas(_chain, "conv_id long, path binary, words array<long>")


def _shared(a: bytes, b: bytes) -> int:
    """Length in bytes of the longest common run of whole keys at the start."""
    i = 0
    while i < len(a) and a[i : i + KEY] == b[i : i + KEY]:
        i += KEY
    return i


def splitters(paths: DataFrame, ranges: int) -> list[bytes]:
    """Paths that split the distinct ``paths`` into about equal ranges.

    Taken from the SAMPLES_PER_RANGE * ranges paths with the smallest hashes, so reruns agree. Each
    is cut to what tells it from the sample before, which keeps the broadcast trie small.
    """
    sample = sorted(bytes(r["path"]) for r in paths.select("path").orderBy(F.xxhash64("path"), "path").limit(SAMPLES_PER_RANGE * ranges).collect())
    cuts = [sample[i][: _shared(sample[i - 1], sample[i]) + KEY] for i in range(SAMPLES_PER_RANGE, len(sample), SAMPLES_PER_RANGE)]
    return sorted(set(cuts))


class _Node:
    """A node on the way from the root to the path being read."""

    __slots__ = ("key", "parent", "depth", "words", "conv", "convs", "children", "leaves", "saved", "held")

    def __init__(self, key: bytes, parent: bytes | None, depth: int, words: int) -> None:
        self.key, self.parent, self.depth, self.words = key, parent, depth, words
        self.conv, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.held: list[tuple] = []  # finished children that still lack this node's conv_id

    def add(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def row(self, kind: int, parent_conv: int | None = None) -> tuple:
        return (self.key, self.parent, self.depth, self.conv, self.convs, self.children, self.leaves, self.saved, parent_conv, self.words, kind)


class _Scan:
    """One pass over sorted paths. Nodes in ``skeleton`` come out as partial counts."""

    def __init__(self, skeleton: set[bytes]) -> None:
        self.skeleton, self.open, self.path, self.out = skeleton, [], b"", []

    def close(self, depth: int) -> None:
        """Finish all open nodes below ``depth`` turns."""
        while len(self.open) > depth + 1 or (depth < 0 and self.open):
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if above:
                above.add(node.conv, node.convs)
            if node.key in self.skeleton:
                self.out.append(node.row(PARTIAL))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            self.out.extend((*r[:8], node.conv, *r[9:]) for r in node.held)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            if above.key in self.skeleton:
                self.out.append(node.row(OPEN_PARENT))
            else:
                above.held.append(node.row(FINISHED))

    def read(self, path: bytes, words: list[int], conv: int, convs: int) -> None:
        if not self.open:
            self.open.append(_Node(b"", None, 0, 0))
        self.close(_shared(self.path, path) // KEY)
        for depth in range(len(self.open), len(path) // KEY + 1):
            self.open.append(_Node(path[(depth - 1) * KEY : depth * KEY], self.open[-1].key, depth, int(words[depth - 1])))
        self.open[-1].add(conv, convs)
        self.path = path

    def take(self) -> pd.DataFrame:
        rows, self.out = self.out, []
        names = [c.split()[0] for c in _FOUND.split(", ")]
        frame = pd.DataFrame(rows, columns=names)
        return frame.astype({"parent_conv_id": "Int64"})


def _skeleton_rows(partial: list) -> list[tuple]:
    """Complete rows of the nodes on splitter paths, deepest first, from their added-up counts."""
    nodes = {bytes(r["node"]): r.asDict() for r in partial}
    for key, n in sorted(nodes.items(), key=lambda x: -x[1]["depth"]):
        n["n_leaves"] = n["n_leaves"] if n["n_children"] else 1
        n["saved_tokens"] += (n["n_convs"] - 1) * n["words"]
        if n["depth"]:
            above = nodes[bytes(n["parent"])]
            above["n_children"] += 1
            above["n_leaves"] += n["n_leaves"]
            above["saved_tokens"] += n["saved_tokens"]
    rows = []
    for n in nodes.values():
        above = nodes[bytes(n["parent"])]["conv_id"] if n["depth"] else None
        rows.append((*[n[c.split()[0]] for c in NODE.split(", ")], above))
    return rows


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for a distinct sequence of first turns; the root, depth 0, for none. ``nodes``
    has node, parent, depth, conv_id (smallest member), n_convs (members), n_children, n_leaves
    (childless nodes in its subtree), saved_tokens (words that need not be stored or read again
    when members share each turn in its subtree) and parent_conv_id.

    Turns are ordered by ``turn``, null first, repeated numbers by their content. Null role or text
    counts as empty. ``conversations`` (conv_id) adds those that may have no turns; they end at the
    root. Other columns are ignored; an empty table gives no nodes. One conversation's turns are
    held together as 16-byte digests, whatever their texts' length.
    """
    spark = turns.sparkSession
    paths = stage_once(turn_paths(turns, conversations), "paths")
    distinct = stage_once(paths.groupBy("path").agg(F.min("conv_id").alias("conv"), F.count("*").alias("convs"), F.first("words").alias("words")), "distinct-paths")
    ranges = min(MAX_RANGES, distinct.count() // PATHS_PER_RANGE + 1)
    cuts = splitters(distinct, ranges)
    skeleton = {b""} | {c[i : i + KEY] for c in cuts for i in range(0, len(c), KEY)}
    shared = spark.sparkContext.broadcast((cuts, skeleton))

    @F.pandas_udf("int")
    def range_of(path: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((bisect_right(shared.value[0], bytes(p)) for p in path), np.int32, len(path)))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, at = _Scan(shared.value[1]), None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.range != at:
                    state.close(-1)
                    state.path, at = b"", r.range
                state.read(bytes(r.path), r.words, r.conv, r.convs)
            yield state.take()
        state.close(-1)
        yield state.take()

    ranged = distinct.withColumn("range", range_of("path")).repartition(len(cuts) + 1, "range").sortWithinPartitions("range", "path")
    found = stage_once(ranged.mapInPandas(scan, _FOUND), "nodes")
    counts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = found.where(F.col("kind") == PARTIAL).groupBy("node").agg(F.first("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *counts)
    top = spark.createDataFrame(_skeleton_rows(partial.collect()), f"{NODE}, parent_conv_id long")
    names = top.columns
    below = found.where(F.col("kind") == OPEN_PARENT).drop("parent_conv_id")
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))  # on splitter paths only
    nodes = found.where(F.col("kind") == FINISHED).select(names).unionByName(below.join(above, "parent").select(names)).unionByName(top)
    end = F.expr(f"substring(path, greatest(1, length(path) - {KEY - 1}), {KEY})")
    return Trie(nodes, paths.select("conv_id", end.alias("node")))


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined ids of the conversations ending at a node.

    Ids are in numerical order. They stream through the hash, so a conversation that very many
    repeat takes no more memory than any other.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby("node", sort=False)["conv_id"]:
                joined = ",".join(map(str, ids)).encode()
                if key == node:
                    state.update(b"," + joined)
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(digest, "node binary, ends_sha256 string")
