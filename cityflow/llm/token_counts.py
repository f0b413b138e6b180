"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections apart would change the tokens at their borders. Here the whole text is encoded
once, each token gets its span of the text, and the spans are matched with those of the sections. A
token that crosses a border is counted by an explicit rule.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space is one unit but for its last character before a word. The pattern's look-ahead
# fails on very long runs, so these are encoded apart, as the unit they are.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RULES = ("first", "last", "largest")
FIELDS = "struct<start:int,end:int,n_tokens:int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens in each section.

    Both tokens and sections cover the text without gaps and are given by their exclusive ends. A
    token over a border goes to the section of its ``first`` or ``last`` byte, or to the one with
    the ``largest`` part of it (of equal parts, the first).
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, ends - 1, side="right")
    if rule == "last":
        first = last
    elif rule == "largest":
        first = first.copy()
        for k in np.flatnonzero(first < last):
            cuts = np.concatenate([[starts[k]], borders[first[k] : last[k]], [ends[k]]])
            first[k] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(borders))


def _encode(text: str, by_pattern: tiktoken.Encoding, as_unit: tiktoken.Encoding) -> list[int]:
    """Tokens of a text whose very long runs of white space skip the pattern."""
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += by_pattern.encode_ordinary(text[at : run.start()]) + as_unit.encode_ordinary(text[run.start() : end])
        at = end
    return ids + by_pattern.encode_ordinary(text[at:])


def count_by_line(text: Column, ranks: dict[bytes, int], rule: str = "first") -> Column:
    """Array of a text's lines: start and end in code points (line end included) and tokens.

    The counts add up to the tokens of the whole text, however long it is. A null or empty text has
    no lines.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared: dict = {}

    @F.pandas_udf(f"array<{FIELDS}>")
    def count(texts: pd.Series) -> pd.Series:
        if not shared:
            shared["encodings"] = [tiktoken.Encoding(p, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, r"[\s\S]+")]
            shared["lengths"] = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
            shared["lengths"][list(ranks.values())] = [len(t) for t in ranks]
        out = []
        for text in texts:
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            if not len(data):
                out.append([])
                continue
            ends = np.cumsum(shared["lengths"][_encode(text, *shared["encodings"])])
            borders = np.flatnonzero(data == 10) + 1
            borders = borders if len(borders) and borders[-1] == len(data) else np.append(borders, len(data))
            points = np.cumsum((data & 0xC0) != 0x80)[borders - 1]
            starts = np.concatenate([[0], points[:-1]])
            counts = attribute(ends, borders, rule)
            out.append([{"start": a, "end": b, "n_tokens": n} for a, b, n in zip(starts.tolist(), points.tolist(), counts.tolist(), strict=True)])
        return pd.Series(out, dtype=object)

    return count(text)
