"""Encoding text into SentencePiece ids, and back, by matching all pieces in a suffix array.

The distinct words of a batch are joined into one text and its suffixes sorted. A binary search
per vocabulary piece gives every place where the piece occurs; each is an edge from the start to
the end of the occurrence. The edges are relaxed in order of their end: a byte-pair encoding has
exactly one last piece for every prefix of a word, the one whose predecessor would not have merged
with it. Pieces never run across the start of a word, so words are encoded independently.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cityflow.llm.text import small_batches

SPACE = "▁"  # stands for a space inside pieces
CHUNK = 1 << 18  # characters of distinct words indexed at a time
TOGETHER = 1 << 23  # characters of text whose words are encoded together


def read_model(path: str) -> bytes:
    """A byte-pair SentencePiece model file; its bytes travel with the tasks."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary:
    """The pieces of a model, and which two of them may stand next to each other."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.vocab_size()
        special = {i for i in range(self.size) if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        self.text = [sp.id_to_piece(i) for i in range(self.size)]
        self.ids = {p: i for i, p in enumerate(self.text) if i not in special}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.byte = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.longest = max(map(len, self.ids))
        # Pieces only begin with spaces; a line end is a word of its own unless pieces hold it.
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n+")
        self.output = [p.replace(SPACE, " ").encode() if p in self.ids else b"" for p in self.text]
        for b, i in enumerate(self.byte):
            self.output[i] = bytes([b])
        self.normal = np.array(sorted(self.ids.values()))
        self.lengths = np.array([len(p) for p in self.text])
        self.inside = np.arange(self.longest) < self.lengths[self.normal][:, None]
        self.letters = np.zeros(self.inside.shape, np.uint32)  # code points of each normal piece
        self.letters[self.inside] = np.frombuffer("".join(self.text[i] for i in self.normal).encode("utf-32-le"), np.uint32)
        self._pairs = np.zeros(0, np.int64)
        self._fit = np.zeros(0, bool)

    def _merge(self, text: str) -> list[str]:
        """Byte-pair merges of a short text: always the best-scored pair, leftmost first."""
        parts, score = list(text), lambda k: self.score.get(parts[k] + parts[k + 1], -np.inf)
        scores = [score(k) for k in range(len(parts) - 1)]
        while scores and (best := max(scores)) > -np.inf:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            for changed in range(max(k - 1, 0), min(k + 1, len(scores))):
                scores[changed] = score(changed)
        return parts

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece stays apart from the one before it (-1: none, above the ids: a character without a piece)."""
        out = np.ones(len(piece), bool)
        known = np.flatnonzero((before < self.size) & (piece < self.size))
        code = (before[known].astype(np.int64) + 1) * self.size + piece[known]
        wanted = np.unique(code)
        at = np.searchsorted(self._pairs, wanted)
        new = wanted[(at == len(self._pairs)) | (self._pairs[np.minimum(at, len(self._pairs) - 1)] != wanted)] if len(self._pairs) else wanted
        if len(new):
            fit = []
            for a, b in zip((new // self.size - 1).tolist(), (new % self.size).tolist(), strict=True):
                parts = [self.text[b]] if a < 0 else [self.text[a], self.text[b]]
                fit.append(self._merge("".join(parts)) == parts)
            where = np.searchsorted(self._pairs, new)
            self._pairs, self._fit = np.insert(self._pairs, where, new), np.insert(self._fit, where, fit)
        out[known] = self._fit[np.searchsorted(self._pairs, code)]
        return out


def _bound(keys: np.ndarray, probe: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all probes at once among sorted rows of several keys."""
    low, high = np.zeros(probe.shape[1], np.int64), np.full(probe.shape[1], keys.shape[1])
    while (open_ := low < high).any():
        mid = np.minimum((low + high) // 2, keys.shape[1] - 1)
        less, same = np.zeros(len(mid), bool), np.ones(len(mid), bool)
        for k, p in zip(keys, probe, strict=True):
            less |= same & (k[mid] < p)
            same &= k[mid] == p
        right = less | (same & after)
        low, high = np.where(open_ & right, mid + 1, low), np.where(open_ & ~right, mid, high)
    return low


def _occurrences(text: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of every piece in the text (code points)."""
    alphabet, rank = np.unique(text, return_inverse=True)
    bits = int(len(alphabet) + 1).bit_length()
    per_key = 64 // bits
    n_keys = -(-vocabulary.longest // per_key)
    width = n_keys * per_key
    padded = np.concatenate([rank.astype(np.uint64) + np.uint64(1), np.zeros(width, np.uint64)])

    def pack(code) -> np.ndarray:
        keys = []
        for k in range(n_keys):
            key = code(k * per_key).copy()
            for j in range(1, per_key):
                key = (key << np.uint64(bits)) | code(k * per_key + j)
            keys.append(key)
        return np.array(keys)

    keys = pack(lambda j: padded[j : j + len(text)])
    suffixes = np.lexsort(keys[::-1])
    keys = keys[:, suffixes]
    letter = np.minimum(np.searchsorted(alphabet, vocabulary.letters), len(alphabet) - 1)
    possible = ((alphabet[letter] == vocabulary.letters) | ~vocabulary.inside).all(1)
    pieces = vocabulary.normal[possible]
    if not len(pieces):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, full = np.zeros((len(pieces), width), np.uint64), (1 << bits) - 1
    codes[:, : vocabulary.longest] = np.where(vocabulary.inside, letter + 1, 0)[possible]
    low = _bound(keys, pack(lambda j: codes[:, j]), False)
    codes[np.arange(width) >= vocabulary.lengths[pieces][:, None]] = full
    n = _bound(keys, pack(lambda j: codes[:, j]), True) - low
    places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return suffixes[places], np.repeat(pieces, n)


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has.

    Characters without a piece become their UTF-8 bytes.
    """
    # A word is followed by one character that is part of none, so that the positions after its last
    # character and before the next word's first differ.
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(w) for w in words])
    first = np.cumsum(lengths + 1) - lengths - 1
    start, piece = _occurrences(text, vocabulary)
    plain = np.zeros(len(text), bool)
    single = vocabulary.lengths[piece] == 1
    plain[start[single]] = True
    inside = np.ones(len(text), bool)
    inside[first + lengths] = False
    odd = np.flatnonzero(inside & ~plain)
    start = np.concatenate([start, odd])
    piece = np.concatenate([piece, vocabulary.size + text[odd].astype(np.int64)])
    length = np.where(piece < vocabulary.size, vocabulary.lengths[np.minimum(piece, vocabulary.size - 1)], 1)
    word_of = np.repeat(np.arange(len(words)), lengths + 1)
    end = start + length
    ends_at = end - first[word_of[start]]  # position inside the word
    order = np.argsort(ends_at, kind="stable")
    start, piece, end, ends_at = start[order], piece[order], end[order], ends_at[order]
    last, pieces = np.full(len(text) + 1, -1, np.int64), np.zeros(len(text) + 1, np.int64)
    cuts = np.searchsorted(ends_at, np.arange(1, int(lengths.max(initial=0)) + 2))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        s, p = start[a:b], piece[a:b]
        keep = vocabulary.fits(np.where(s == first[word_of[s]], -1, last[s]), p)
        at = end[a:b][keep]
        last[at], pieces[at] = p[keep], pieces[s[keep]] + 1
    total = pieces[first + lengths]
    offset = np.cumsum(total) - total
    out, at, live = np.zeros(total.sum(), np.int64), first + lengths, np.arange(len(words))
    while len(live := live[at[live] > first[live]]):
        here = at[live]
        out[offset[live] + pieces[here] - 1] = last[here]
        at[live] -= np.where(last[here] < vocabulary.size, vocabulary.lengths[np.minimum(last[here], vocabulary.size - 1)], 1)
    return _with_bytes(out, total, vocabulary)


def _with_bytes(ids: np.ndarray, total: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Put the bytes of characters without a piece in their place; ids and ids per word."""
    odd = np.flatnonzero(ids >= vocabulary.size)
    characters, which = np.unique(ids[odd], return_inverse=True)
    encoded = [chr(c - vocabulary.size).encode("utf-8", "replace") for c in characters.tolist()]
    wide = np.ones(len(ids), np.int64)
    wide[odd] = np.array([len(x) for x in encoded], np.int64)[which]
    out, begin = np.repeat(ids, wide), np.cumsum(wide) - wide
    for k in range(4):
        nth = np.array([x[k] if k < len(x) else 0 for x in encoded], np.int64)[which]
        has = wide[odd] > k
        out[begin[odd[has]] + k] = vocabulary.byte[nth[has]]
    word = np.repeat(np.arange(len(total)), total)
    return out.astype(np.int32), np.bincount(word, weights=wide, minlength=len(total)).astype(np.int64)


def encode_texts(texts: list[str | None], vocabulary: Vocabulary, chunk: int = CHUNK) -> Iterator[np.ndarray]:
    """The ids of each text; none for a null or empty one. ``chunk`` characters of words are indexed at a time."""
    number: dict[str, int] = defaultdict(count().__next__)
    rows = []
    for text in texts:
        words = vocabulary.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
        rows.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    parts = []
    held, size = [], 0
    for w in number:
        held.append(w)
        size += len(w) + 1
        if size >= chunk:
            parts.append(encode_words(held, vocabulary))
            held, size = [], 0
    parts.append(encode_words(held, vocabulary) if held else (np.zeros(0, np.int32), np.zeros(0, np.int64)))
    flat, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    begin = np.cumsum(sizes) - sizes
    for row in rows:
        n = sizes[row]
        yield flat[np.repeat(begin[row] - np.cumsum(n) + n, n) + np.arange(n.sum())]


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model, kept by the Python worker between batches."""
    if hash(model) not in _vocabularies:
        _vocabularies[hash(model)] = Vocabulary(model)
    return _vocabularies[hash(model)]


def _gathered(batches: Iterator[pd.DataFrame], text: str, together: int) -> Iterator[list[pd.DataFrame]]:
    """Batches put together until they have about that many characters; more text shares more words."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch[text].str.len().sum())
        if size >= together:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_rows(rows: DataFrame, model: bytes, text: str = "text", ids: str = "ids", together: int = TOGETHER) -> DataFrame:
    """``rows`` with a further column: the array of the ids of the text, empty for null or no text.

    An input column that has the new one's name is replaced. ``together`` characters of text are
    encoded at a time; fewer take less memory and more time.
    """
    rows = rows.drop(ids)
    small_batches(rows.sparkSession)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _gathered(batches, text, together):
            found = encode_texts([t for batch in held for t in batch[text]], _vocabulary(model), min(CHUNK, together // 8))
            while held:  # a batch that is passed on is let go
                batch = held.pop(0)
                batch[ids] = [next(found) for _ in range(len(batch))]
                yield batch

    return rows.mapInPandas(encoded, StructType([*rows.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; bytes that form no character become U+FFFD."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        output = _vocabulary(model).output
        return pd.Series([b"".join([output[i] for i in row]).decode("utf-8", "replace").removeprefix(" ") for row in rows])

    return text(ids)
