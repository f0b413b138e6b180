"""Preference pairs as training examples with a shared prompt.

A pair is two conversations, one chosen and one rejected. The turns both begin with are the prompt
and are rendered once; what follows is rendered for either side, with a mask that says which
characters a model should learn from: the assistant's words, not the turn markers or the user's.

No text can pass for a turn marker: ``<|`` inside a text is written ``<\\|`` (and ``<\\`` is written
``<\\\\``), and ``<``, ``|``, ``>`` and the backslash in a role have a backslash before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(rows: DataFrame, side: str) -> DataFrame:
    """One row per pair and turn; of rows that repeat a turn the smallest role and text count."""
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[<|>\\]", r"\\$0")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(?=[|\\])", r"<\\")
    filled = rows.where("pair_id is not null and turn is not null").select("pair_id", "turn", F.struct(role.alias("role"), text.alias("text")).alias("said"))
    return filled.groupBy("pair_id", "turn").agg(F.min("said").alias(side))


def _render(turns: Column) -> Column:
    """Text of turns, each with its role before it and an end mark behind."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text, F.lit("<|end|>\n"))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end) of the rendered text to learn from: assistant texts with their end mark."""
    size = lambda t: F.char_length(t.role) + F.char_length(t.text) + 13
    step = lambda done, t: F.struct(
        (done.at + size(t)).alias("at"),
        F.when(
            t.role == "assistant",
            F.concat(done.spans, F.array(F.struct((done.at + F.char_length(t.role) + 5).alias("start"), (done.at + size(t) - 1).alias("end")))),
        ).otherwise(done.spans).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda done: done.spans)


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: prompt, chosen and rejected completion, and the mask of each completion.

    Both inputs have pair_id, turn, role and text, one row per turn; further columns are ignored,
    null roles and texts count as empty. Returns pair_id, prompt, n_prompt_turns, chosen,
    chosen_mask, rejected, rejected_mask. A pair with only one side, or whose sides are equal, has
    empty completions where nothing is left. Only the turns of one pair ever meet in a row.
    """
    both = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["pair_id", "turn"], "full")
    turns = both.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))
    parts = turns.withColumn("differ", F.transform("turns", lambda t: ~t.chosen.eqNullSafe(t.rejected))).withColumn(
        "shared", F.coalesce(F.nullif(F.array_position("differ", True), F.lit(0)) - 1, F.size("turns")).cast("int")
    )
    rest = lambda side: F.filter(F.transform(F.slice("turns", F.col("shared") + 1, F.size("turns") + 1), lambda t: t[side]), lambda t: t.isNotNull())
    split = parts.select(
        "pair_id", F.col("shared").alias("n_prompt_turns"), F.transform(F.slice("turns", F.lit(1), F.col("shared")), lambda t: t.chosen).alias("p"), rest("chosen").alias("c"), rest("rejected").alias("r")
    )
    return split.select(
        "pair_id", _render(F.col("p")).alias("prompt"), "n_prompt_turns", _render(F.col("c")).alias("chosen"), _mask(F.col("c")).alias("chosen_mask"), _render(F.col("r")).alias("rejected"), _mask(F.col("r")).alias("rejected_mask")
    )
