"""Fingerprints of texts that survive edits: I-Match with randomised lexicons, in built-in expressions.

Only terms of middling document frequency describe a text; very common and very rare ones are left
out. That lexicon is dealt at random into many subsets. The sorted distinct terms that a text has of
each subset are hashed together, as are those of the whole lexicon. An edit changes only the hashes
of subsets that hold a changed term, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm import text as T

LEAST_SHARE, MOST_SHARE = 0.005, 0.1  # share of the texts that hold a term of the lexicon
SUBSET_BITS = 7  # 128 subsets
SLOTS = 1 << 18
WORD_BITS = 64

NOT_TERM = r"[^\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: lower-cased runs of letters and digits."""
    runs = F.array_remove(F.split(F.lower(T.or_empty(text)), NOT_TERM), "")
    return F.array_distinct(F.transform(runs, lambda t: F.xxhash64(t)))


def lexicon(docs: DataFrame, text: str = "text") -> Column:
    """The terms that between LEAST_SHARE and MOST_SHARE of the texts hold, as a constant column.

    A term is a bit at its hash's slot, so the column has a fixed size of 32 KiB. Few terms share
    a slot, since only so many can each be in one of 200 texts; those that do are both in or both
    out, alike for every text. An empty table gives an empty lexicon.
    """
    n = docs.count()
    held = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    band = held.where((F.col("count") >= LEAST_SHARE * n) & (F.col("count") <= MOST_SHARE * n))
    slots = band.select(F.pmod("term", F.lit(SLOTS)).cast("int").alias("slot"))
    bits = F.bit_or(F.expr(f"shiftleft(1L, slot % {WORD_BITS})"))
    found = {r["at"]: r["bits"] for r in slots.groupBy(F.expr(f"slot div {WORD_BITS}").alias("at")).agg(bits.alias("bits")).collect()}
    return F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(SLOTS // WORD_BITS))), ",").cast("array<bigint>")


def _in_lexicon(term: Column, lexicon: Column) -> Column:
    slot = F.pmod(term, F.lit(SLOTS)).cast("int")
    return F.getbit(F.get(lexicon, F.floor(slot / WORD_BITS).cast("int")), slot % WORD_BITS) == 1


def _digest(members: Column) -> Column:
    return F.right(F.hex(F.xxhash64(members)), F.lit(6))


def _subset_digests(members: Column) -> Column:
    """One digest per subset that has a member. A term's leading hash bits deal it to a subset, so
    in sorted order each subset's terms are one run."""
    subset = lambda i: F.shiftright(F.get(members, i), 64 - SUBSET_BITS)
    starts = F.filter(F.sequence(F.lit(0), F.size(members) - 1), lambda i: ~subset(i).eqNullSafe(subset(i - 1)))
    run = lambda s: lambda i, k: F.slice(members, i + 1, F.coalesce(F.get(s, k + 1), F.size(members)) - i)
    return T.let(starts, lambda s: F.transform(s, lambda i, k: _digest(run(s)(i, k))))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The fingerprint of a whole text: the digest of its lexicon terms, then one per subset.

    Equal texts have equal fingerprints. A text without any term of the lexicon is described by
    all its terms; one without terms, null included, has an empty fingerprint. It holds 129 digests
    at most, however long the text.
    """
    banded = lambda t: T.let(F.filter(t, lambda x: _in_lexicon(x, lexicon)), lambda b: F.array_sort(F.when(F.size(b) > 0, b).otherwise(t)))
    digests = lambda b: F.when(F.size(b) > 0, F.concat(F.array(_digest(b)), _subset_digests(b)))
    return F.coalesce(F.array_join(T.let(T.let(terms(text), banded), digests), "."), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: shared digests over all digests; 1 if both are empty."""
    x, y = F.split(a, r"\."), F.split(b, r"\.")
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The documents with the column ``fingerprint``, over a lexicon of their own texts."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), lexicon(docs)))
