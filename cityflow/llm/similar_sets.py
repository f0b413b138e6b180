"""Exact n-gram Jaccard join with a token-group matrix.

A document is the set of its five-word shingles ("tokens"). Two documents link when their sets'
intersection is at least three quarters of their union. The join finds which documents are
connected by links without listing the pairs inside a family of copies:

1. Documents with equal sets form one class and are handled as one.
2. Classes are partitioned into groups of similar ones: each is compared with one leader that
   shares most of its min-hashes, and joins the leader's group if they truly link.
3. The matrix holds, for each group, the union of its members' rarest tokens. Two linked sets share
   some of these, so a group whose union overlaps a query class too little holds no link to it.
4. Only groups that qualify are opened: their members are compared exactly with the query class,
   block against block. Each class first opens the largest group it meets, which takes the rest of
   a family together; then all groups that still qualify are opened.

Tokens are 64-bit hashes. Which tokens count as rare is read from a table of counts of fixed size;
any fixed order gives the same links, a good one opens fewer groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm import bloom, shingles
from cityflow.llm import text as T
from cityflow.llm.links import components
from cityflow.session import stage_once, stage_slim

WORDS = 5
COUNTERS = 1 << 20
SEGMENT = 1 << 15  # counters that travel and merge together
MIN_HASHES = 8
SHARED = 3  # rare tokens that two linked sets of at least LEAST tokens have in common
LEAST = 5
MEMBERS = 128  # members or queries of an opened group that one task compares at a time

_SEEDS = shingles.mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64))


def token_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct tokens of each text."""
    for words in shingles.word_hashes(texts, lower=True):
        yield np.unique(shingles.windows(words, WORDS))


def _count_tokens(docs: DataFrame) -> np.ndarray:
    """For each hash bucket, in how many documents its tokens lie, scaled to 16 bits."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for tokens in token_sets(batch.text.tolist()):
                np.add.at(counts, (tokens & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        for k in range(0, COUNTERS, SEGMENT):
            if counts[k : k + SEGMENT].any():
                yield pd.DataFrame({"k": [k], "counts": [zlib.compress(counts[k : k + SEGMENT].tobytes(), 1)]})

    add = lambda a, b: zlib.compress((np.frombuffer(zlib.decompress(a), np.int64) + np.frombuffer(zlib.decompress(b), np.int64)).tobytes(), 1)
    parts = stage_once(docs.select("text").mapInPandas(count, "k int, counts binary"), "counts")
    counts = np.zeros(COUNTERS, np.int64)
    for k, part in parts.rdd.map(lambda r: (r.k, bytes(r.counts))).reduceByKey(add).collect():
        counts[k : k + SEGMENT] = np.frombuffer(zlib.decompress(part), np.int64)
    return np.minimum(counts * (256 / max(1.0, counts.mean())), 65535).astype(np.uint16)


def _prefix(n: int) -> int:
    """How many of its rarest tokens a set must show to meet every set it may link with."""
    return min(n, n - (3 * n + 3) // 4 + 1 + (SHARED - 1) * (n >= LEAST))


def _signatures(docs: DataFrame) -> DataFrame:
    """Per row: its key, set size, a key of its set, min-hashes and rarest tokens."""
    common = docs.sparkSession.sparkContext.broadcast(_count_tokens(docs))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys, mins, rare = [], [], [], []
            for tokens in token_sets(batch.text.tolist()):
                n = len(tokens)
                order = np.argsort(common.value[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                sizes.append(n)
                keys.append(int(shingles.mix(tokens ^ np.uint64(n)).sum(dtype=np.uint64).astype(np.int64)) if n else None)
                mins.append([int(shingles.mix(tokens ^ s).min().astype(np.int64)) for s in _SEEDS] if n else [])
                rare.append(tokens[order[: _prefix(n)]].view(np.int64))
            yield pd.DataFrame({"doc_id": batch.doc_id, "row_key": batch.row_key, "size": sizes, "node": pd.Series(keys, dtype="Int64"), "mins": mins, "rare": rare})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stage_once(
        docs.select("doc_id", T.row_key().alias("row_key"), "text").mapInPandas(sign, f"doc_id {id_type}, row_key long, size long, node long, mins array<long>, rare array<long>"), "signatures"
    )


def _full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, size, tokens) of the given nodes, made again from the text of one row of each class."""
    rows = stage_slim(classes.join(nodes.distinct(), "node", "left_semi").select("row_key", "node"), "set_rows")
    plane = docs.sparkSession.sparkContext.broadcast(bloom.fill(rows.select("row_key")))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bloom.lookup(plane.value, batch["row_key"].to_numpy())))
            sets = [x.tobytes() for x in token_sets(batch["text"].to_pylist())]
            columns = {"row_key": batch["row_key"], "size": pa.array([len(x) // 8 for x in sets], pa.int64()), "tokens": pa.array(sets, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    found = docs.select(T.row_key().alias("row_key"), "text").mapInArrow(tokens, "row_key long, size long, tokens binary")
    return stage_once(found.join(rows, "row_key").dropDuplicates(["row_key", "node"]).select("node", "size", "tokens"), "sets")


def _linked(a: Column, b: Column) -> Column:
    """Whether two sets of tokens link."""

    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * both >= 75 * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return check(a, b)


def _leader_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Verified links (u, v) of each class with the leader that shares most of its min-hashes."""
    hashes = classes.select("node", F.posexplode("mins").alias("seed", "least"))
    leaders = stage_slim(hashes.groupBy("seed", "least").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1"), "leaders")
    votes = hashes.join(leaders, ["seed", "least"]).where("node <> leader").groupBy("node", "leader").agg(F.count("*").alias("n"))
    chosen = votes.where(F.col("n") >= MIN_HASHES // 2).groupBy("node").agg(F.min(F.struct(-F.col("n"), "leader")).getField("leader").alias("leader"))
    chosen = stage_slim(chosen, "chosen")
    sets = _full_sets(docs, classes, chosen.select("node").unionByName(chosen.select(F.col("leader").alias("node"))))
    pairs = chosen.join(sets.select("node", "tokens"), "node").join(sets.select(F.col("node").alias("leader"), F.col("tokens").alias("led")), "leader")
    return pairs.where(_linked(F.col("tokens"), F.col("led"))).select(F.col("node").alias("u"), F.col("leader").alias("v"))


def _merge_groups(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """The classes with linked groups made one; ``links`` (u, v) are between groups.

    Only the groups are connected, never again their members. A group is named by its least class.
    """
    labels = components(links).select(F.col("node").alias("group"), "label")
    merged = grouped.join(labels, "group", "left").withColumn("group", F.coalesce("label", "group"))
    return stage_once(merged.select(*grouped.columns), "grouped")


def _shared_tokens(grouped: DataFrame) -> DataFrame:
    """(token, node, size) of the rare tokens that more than one group has."""
    token = grouped.select("group", F.explode("rare").alias("token"))
    shared = stage_slim(token.groupBy("token").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b").select("token"), "shared_tokens")
    plane = grouped.sparkSession.sparkContext.broadcast(bloom.fill(shared))

    def keep_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch.rare.map(len).to_numpy()
            tokens = np.concatenate([*batch.rare, np.zeros(0, np.int64)]).astype(np.int64)
            kept = bloom.lookup(plane.value, tokens)
            yield pd.DataFrame({k: np.repeat(batch[k].to_numpy(), counts)[kept] for k in ("node", "size")} | {"token": tokens[kept]})

    return stage_once(grouped.select("node", "size", "rare").mapInPandas(keep_shared, "node long, size long, token long").join(shared, "token"), "matrix")


def _least_overlap(size: Column, least: Column, most: Column) -> Column:
    """Rare tokens that a set must share with a group to link with a member of one of these sizes.

    Linked sets x and y share at least 3/7 of x + y tokens. The rare tokens of one of the two end
    first in the common order; of those, all but the ones it may miss are rare tokens of the other.
    If they are the member's, the bound falls by 9/28 a token of its size, but rounding moves it by up
    to 45/28, so the least value lies among the five largest sizes.
    """
    shared = lambda y: F.ceil(3 * (size + y) / 7 - 1e-9)
    rare = lambda n: F.least(n, n - F.ceil(3 * n / 4) + 1 + F.when(n >= LEAST, SHARED - 1).otherwise(0))
    low, high = F.greatest(least, F.ceil(3 * size / 4)), F.least(most, F.floor(4 * size / 3))
    members = [F.greatest(low, high - k) for k in range(5)]
    return F.greatest(F.lit(1), F.least(rare(size) - size + shared(low), *[rare(n) - n + shared(n) for n in members]))


def _qualifying(tokens: DataFrame, grouped: DataFrame, largest_only: bool) -> DataFrame:
    """(node, group, opened, members): classes and the other groups, of so many members, whose token
    union may hold a link.

    Of two groups the one with fewer members asks. With ``largest_only`` a class asks one group
    alone, the largest that it meets; this takes most of a family together before all are asked.
    """
    members = stage_slim(grouped.groupBy("group").agg(F.count("*").alias("members")), "members")
    known = stage_once(tokens.join(grouped.select("node", "group"), "node").join(members, "group"), "known")
    union = known.groupBy("token", "group", "members").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    union = union.select("token", F.struct("members", "group").alias("opened"), "least", "most")
    if largest_only:
        union = union.groupBy("token").agg(F.max("opened").alias("opened"), F.min("least").alias("least"), F.max("most").alias("most"))
    met = known.join(stage_once(union, "unions"), "token")
    met = met.where((F.struct("members", "group") < F.col("opened")) & (4 * F.col("size") >= 3 * F.col("least")) & (4 * F.col("most") >= 3 * F.col("size")))
    overlap = met.groupBy("node", "size", "group", "opened").agg(F.count("*").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
    found = overlap.where(F.col("n") >= _least_overlap(F.col("size"), F.col("least"), F.col("most")))
    if largest_only:
        found = found.groupBy("node", "group").agg(F.max("opened").alias("opened"))
    return stage_slim(found.select("node", "group", F.col("opened.group").alias("opened"), "opened.members"), "qualifying")


def _opened_links(docs: DataFrame, classes: DataFrame, tokens: DataFrame, grouped: DataFrame, largest_only: bool) -> DataFrame:
    """Links (u, v) between groups, from comparing classes with all members of the groups they open.

    A group is connected already, so one link between two groups is enough.
    """
    asked = _qualifying(tokens, grouped, largest_only)
    tasks = lambda n: F.ceil(n / MEMBERS).cast("int")
    opened = asked.groupBy("opened", "members").agg(tasks(F.count("*")).alias("parts")).select("opened", tasks(F.col("members")).alias("blocks"), "parts")
    opened = stage_slim(opened, "opened")
    member = stage_once(opened.join(grouped.select("node", F.col("group").alias("opened")), "opened"), "opened_members")
    sets = _full_sets(docs, classes, asked.select("node").unionByName(member.select("node")))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = F.floor(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / F.lit(1 << 20) * F.col("parts")).cast("int")
    left = asked.join(opened, "opened").select("opened", each("blocks").alias("block"), part.alias("part"), "node", "group").join(sets, "node")
    right = member.select("opened", F.pmod("node", "blocks").cast("int").alias("block"), each("parts").alias("part"), "node").join(sets.toDF(*sets.columns), "node")

    def compare(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        linked: set[int] = set()
        if len(ask) and len(have):
            sizes = have["size"].to_numpy()
            tokens = np.frombuffer(b"".join(have.tokens), np.uint64)
            order = np.argsort(tokens, kind="stable")
            owner, tokens = np.repeat(np.arange(len(have)), sizes)[order], tokens[order]
            for group, size, mine in zip(ask.group, ask["size"], ask.tokens, strict=True):
                if group in linked:
                    continue
                mine = np.frombuffer(mine, np.uint64)
                low, high = np.searchsorted(tokens, mine), np.searchsorted(tokens, mine, side="right")
                n = high - low
                at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                both = np.bincount(owner[at], minlength=len(have))
                if (100 * both >= 75 * (size + sizes - both)).any():
                    linked.add(group)
        return pd.DataFrame({"u": list(linked), "v": have.opened.iloc[0] if linked else None}).astype("int64")

    keys = ["opened", "block", "part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "u long, v long")


def find_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, row_key.

    ``component_id`` is the smallest doc_id reachable by links, the document's own included. A text
    without words, or a null one, has no shingles and links with nothing. Rows that repeat a text
    have the same set and so link. Columns other than doc_id and text are ignored.
    """
    T.small_batches(docs.sparkSession)
    signed = _signatures(docs)
    first = F.min_by(F.struct("row_key", "size", "mins", "rare"), "row_key").alias("one")
    classes = signed.where("node is not null").groupBy("node").agg(first, F.min("doc_id").alias("least_id"))
    classes = stage_once(classes.select("node", "least_id", "one.*"), "classes")
    alone = classes.select("node", "least_id", "size", "rare", F.col("node").alias("group"))
    grouped = _merge_groups(alone, _leader_links(docs, classes))
    tokens = _shared_tokens(grouped)
    grouped = grouped.drop("size", "rare")
    for largest_only in (True, False):
        grouped = _merge_groups(grouped, _opened_links(docs, classes, tokens, grouped, largest_only))
    least = stage_slim(grouped.groupBy("group").agg(F.min("least_id").alias("component_id")), "least_ids")
    named = grouped.join(least, "group").select("node", "component_id")
    return signed.join(named, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "row_key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those linked to one that stays; columns unchanged.

    Of each component the row with the smallest doc_id stays (of rows that repeat that id, the one
    with the smallest key; of rows that repeat id and text, one).
    """
    found = stage_once(find_similar(docs), "similar")
    stay = stage_once(found.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("stay")), "stay")
    gone = found.join(stay, "component_id").where(F.col("row_key") != F.col("stay.row_key"))
    return bloom.drop_keys(docs, T.row_key(), found.select("row_key"), gone.select("row_key"))
