"""Quality rules applied as a short-circuit cascade, all in built-in column expressions.

Every rule says whether a text is rejected. A sample of rows tells what each rule costs and how
much it rejects; rules then run in order of rejections per second, and a row that one rule rejects
is not shown to the next. The order changes the work and which rule is named first, never which
rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm import text as T

Rule = Callable[[Column], Column]

WINDOW = 5
SYMBOLS = "#*$%&|<>"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # scripts without blanks between words


def _covered_words(hashes: Column) -> Column:
    """Words lying in a window whose hash occurs twice or more, from the hashes in text order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_starts(p: Column) -> Column:
        same = F.filter(p, lambda x, j: (x.h == F.get(p, j - 1).h) | (x.h == F.get(p, j + 1).h))
        return F.sort_array(F.transform(same, lambda x: x.i))

    def covered(starts: Column) -> Column:
        gained = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), s - F.coalesce(F.get(starts, j - 1), s - WINDOW)))
        return F.aggregate(gained, F.lit(0), lambda total, g: total + g)

    return T.let(T.let(placed, repeated_starts), covered)


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur twice or more in the same text."""
    last = F.size(words) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return T.let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(0))


def symbol_count(text: Column) -> Column:
    """Characters of the text that are markup-like symbols."""
    whole = T.or_empty(text)
    return F.octet_length(whole) - F.octet_length(T.without(whole, SYMBOLS))


def worded_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(T.or_empty(text), "\n"), lambda line: line.rlike(T.WORD_CHAR))


def measures(text: Column) -> Column:
    """One struct of the counts that describe a text: words, characters, symbols, repetitions."""
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbol_count(text).cast("long").alias("n_symbols"),
        T.let(worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    return T.let(T.words(text), counts)


def too_short(text: Column) -> Column:
    """Fewer than ten words."""
    return F.size(T.words(text)) < 10


def repetitive(text: Column) -> Column:
    """Over a fifth of the words lie in repeated five-word windows."""
    return T.let(T.words(text), lambda w: 100 * repeated_words(w) > 20 * F.size(w))


def symbol_heavy(text: Column) -> Column:
    """More than one symbol per twenty characters of words."""
    return 20 * symbol_count(text) > F.char_length(T.without(T.or_empty(text), T.SPACES))


def repeated_lines(text: Column) -> Column:
    """Over half of the lines repeat an earlier one."""
    return T.let(worded_lines(text), lambda x: 2 * F.size(F.array_distinct(x)) < F.size(x))


def odd_word_length(text: Column) -> Column:
    """Words shorter than 2 or longer than 15 characters on average: split letters or encoded data.

    Texts mostly in scripts that put no blanks between words may have longer ones.
    """
    spaced = lambda w: F.char_length(F.regexp_replace(F.array_join(w, ""), UNSPACED, ""))
    size = lambda w: T.let(F.char_length(F.array_join(w, "")), lambda n: (n < 2 * F.size(w)) | ((n > 15 * F.size(w)) & (2 * spaced(w) >= n)))
    return T.let(T.words(text), size)


RULES: dict[str, Rule] = {
    "too_short": too_short,
    "repetitive": repetitive,
    "symbol_heavy": symbol_heavy,
    "repeated_lines": repeated_lines,
    "odd_word_length": odd_word_length,
}


def cheapest_first(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on up to ``sample_rows`` rows."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        rank = {}
        rows = sample.count()
        for name, rule in rules.items():
            check = sample.agg(F.count_if(rule(F.col("text"))))
            check.collect()  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = check.first()[0]
            rank[name] = ((rejected + 1) / (rows + 2)) / (time.perf_counter() - began)
        return sorted(rules, key=lambda name: -rank[name])
    finally:
        sample.unpersist()


def first_rejection(text: Column, order: list[str], rules: dict[str, Rule] = RULES) -> Column:
    """Name of the first rule in ``order`` that rejects the text, null if none does.

    Later rules are not evaluated for a text that an earlier one rejects.
    """
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name](text), F.lit(name))
    return verdict.otherwise(F.lit(None).cast("string"))


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows whose text no rule rejects, with their columns unchanged. Null or empty texts go."""
    return docs.where(first_rejection(F.col("text"), cheapest_first(docs, rules), rules).isNull())


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """One row per document: its measures, the rule that rejects it first (null if none), ``kept``.

    A null or empty text has no words and is rejected; further columns of the input are ignored.
    """
    order = cheapest_first(docs, rules)
    text = F.col("text")
    return docs.select("doc_id", measures(text).alias("m"), first_rejection(text, order, rules).alias("rejected_by")).select(
        "doc_id", "m.*", "rejected_by", F.col("rejected_by").isNull().alias("kept")
    )
