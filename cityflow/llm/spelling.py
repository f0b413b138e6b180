"""Spelling variants: words one edit apart, found by an edit-distance scan over sorted words.

Two words one edit apart agree on the first or on the last half of their letters. Words that share
such a half form a block. In each block the words to look up wait in memory while the vocabulary
passes in sorted order. The rows of the edit matrix are kept per letter, so a word reuses
those of the letters it shares with the word before. Where a shared start is already more than one
edit away from all words looked up, everything with that start is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm import text as T
from cityflow.session import stage_once

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT, RATIO = 5, 3, 2
LOOKUPS = 5000  # words looked up at a time in one block

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS = "word string, near string, near_n long"


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): words of all texts with at least LEAST_LETTERS letters and LEAST_COUNT occurrences.

    Only A to Z are lower-cased. Null texts have no words.
    """
    lower = F.translate(T.or_empty(F.col(text)), _A_TO_Z, _A_TO_Z.lower())
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), 0)).alias("word")).where(F.char_length("word") >= LEAST_LETTERS)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in every block where it may meet one an edit away.

    A block is for words of ``size`` letters and those one longer that share their first (or, with
    ``back``, last) half; there ``word`` is spelled backwards. Words of ``size`` letters are looked up.
    """
    length = F.char_length("word")
    spelled = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("word")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("word")))
    sizes = F.array(length, length - 1)
    rows = words.select("n", F.explode(spelled).alias("s"), sizes.alias("sizes")).select("n", "s.*", F.explode("sizes").alias("size"))
    half = F.substring("word", F.lit(1), F.floor(F.col("size") / 2).cast("int"))
    return rows.select("word", "n", "size", "back", half.alias("half"))


def _step(query: str, at: int, state: tuple[int, int, int], letter: str) -> tuple[int, int, int]:
    """Next row of the edit matrix, limited to the three cells around the diagonal.

    ``state`` holds the distances of the ``at`` letters read so far to the query's first at - 1,
    at and at + 1 letters; 2 stands for more than one.
    """
    left, same, right = state
    n = len(query)
    a = min(left + (query[at - 1] != letter) if 0 < at <= n else 2, same + 1)
    b = min(same + (query[at] != letter), right + 1, a + 1) if at < n else 2
    c = min(right + (query[at + 1] != letter), b + 1) if at + 1 < n else 2
    return a, b, c


class _Lookup:
    """Words looked up in one block, and the matrix rows of the vocabulary word being read."""

    def __init__(self, half: int) -> None:
        self.half, self.queries, self.rows, self.word = half, [], None, ""

    def near(self, word: str) -> Iterator[tuple[str, int]]:
        """Looked-up words one edit away from the next vocabulary word in sorted order."""
        if self.rows is None:  # all words of a block start with the same half: no edit up to there
            self.rows, self.word = [[(q, n, (1, 0, 1)) for q, n in self.queries]], word[: self.half]
        shared, least = self.half, min(len(word), len(self.word))
        while shared < least and word[shared] == self.word[shared]:
            shared += 1
        self.word = word
        del self.rows[shared - self.half + 1 :]
        for at in range(self.half + len(self.rows) - 1, len(word)):
            if not self.rows[-1]:  # nothing looked up starts like this; so for all words sharing it
                return
            stepped = ((q, n, _step(q, at, s, word[at])) for q, n, s in self.rows[-1])
            self.rows.append([x for x in stepped if min(x[2]) <= 1])
        for q, n, s in self.rows[-1]:
            if -1 <= len(q) - len(word) <= 1 and s[len(q) - len(word) + 1] == 1:
                yield q, n


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs one edit apart, in both directions, from rows sorted by block, lookups first."""
    block, found = None, None
    for batch in batches:
        out = []
        for size, back, half, part, looked_up, word, n in zip(*(batch[c] for c in ("size", "back", "half", "part", "looked_up", "word", "n"))):
            if (size, back, half, part) != block:
                block, found = (size, back, half, part), _Lookup(len(half))
            if looked_up:
                found.queries.append((word, n))
                continue
            for other, m in found.near(word):
                if back and word[: -len(half) - 1 : -1] == other[: -len(half) - 1 : -1]:
                    continue  # they share the first half too and meet in that block
                a, b = (word[::-1], other[::-1]) if back else (word, other)
                out.append((b, a, n))
                if len(word) > size:
                    out.append((a, b, m))
        yield pd.DataFrame(out, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every pair of distinct ``words`` (word, n) exactly one edit apart.

    An edit inserts, deletes or replaces one code point. Blocks with more than LOOKUPS words are
    split by the words looked up, so none has to fit in one task's memory.
    """
    rows = stage_once(_blocks(words), "blocks")
    key = ["size", "back", "half"]
    sizes = rows.groupBy(*key).agg(F.count_if(F.char_length("word") == F.col("size")).alias("lookups"), F.count("*").alias("members"))
    parts = F.ceil(F.col("lookups") / LOOKUPS).cast("int")
    useful = stage_once(sizes.where("lookups > 0 and members > 1").select(*key, parts.alias("parts")), "block-sizes")
    joined = rows.join(useful, key)
    passing = joined.select(*key, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("looked_up"), "word", "n")
    looked_up = joined.where(F.char_length("word") == F.col("size")).select(*key, F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(True).alias("looked_up"), "word", "n")
    both = passing.unionByName(looked_up).repartition(*key, "part")
    return both.sortWithinPartitions(*key, "part", F.desc("looked_up"), "word").mapInPandas(_scan, _PAIRS)


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends. Each round doubles the steps;
    counts at least double per form, so there are few."""
    hops = stage_once(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = hops.join(onward, "root", "left")
        hops = stage_once(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if hops.where("moved").isEmpty():
            return hops.select("word", "root")


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of the texts with the commoner spelling it is likely a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most frequent word one edit away
    (ties: the smallest by code points) if it occurs at least RATIO times as often, else null;
    ``root`` is where following forms ends, the word itself if it has none. Variants of a spelling
    share its root. An empty table gives an empty result.
    """
    words = stage_once(vocabulary(docs, text), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= RATIO * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.n")).alias("form_n")
    )
    judged = stage_once(judged, "variants")
    roots = _last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
