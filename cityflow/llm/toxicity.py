"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as two embeddings, one of the whole word and the mean of those of its
character n-grams, so inflected or misspelt forms resemble known ones. Every text is cut into
overlapping windows that cover all of it; each window gets a score, and the document's score is a
logistic function of its highest and mean window scores. Everything is trained in numpy on a bounded
sample of labelled documents and then applied to all texts inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm import shingles

WINDOW, STRIDE = 32, 24
HIDDEN, EMBED = 8, 4
WORDS, GRAMS = 1 << 16, 1 << 16  # hash buckets of the two embedding tables
GRAM_SIZES = (4, 6)  # bytes, one space on either side of the word included
BLOCK = 1 << 22  # bytes of text handled at a time
SAMPLE = 3000  # labelled documents of each class to learn from
LONGEST = 100_000  # characters of the longest document learned from; scoring has no such bound

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass
class Words:
    """The distinct words of some texts, and every text as a row of them."""

    word: np.ndarray  # bucket of each distinct word
    grams: np.ndarray  # buckets of all their n-grams, word after word
    owner: np.ndarray  # the distinct word of each n-gram
    texts: list[np.ndarray]


def read_words(texts: list[str | None]) -> Words:
    """Split texts into lower-cased runs of letters and digits."""
    data = [(t or "").encode("utf-8", "replace").translate(_LETTERS) for t in texts]
    whole = b" " + b" ".join(data) + b" " * 8
    starts, hashes = [], []
    at = 0
    for block in shingles.blocks(whole):
        s, h = shingles.hash_block(block)
        starts.append(s + at)
        hashes.append(h)
        at += len(block)
    starts = np.concatenate(starts)
    unique, first, index = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    b = np.frombuffer(whole, np.uint8)
    ends = np.flatnonzero((b[:-1] != 32) & (b[1:] == 32)) + 1
    begin, length = starts[first] - 1, (ends - starts)[first] + 2
    grams, owner = [], []
    for n in GRAM_SIZES:
        count = np.maximum(length - n + 1, 0)
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        code = np.full(len(places), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + b[places + k]
        grams.append((shingles.mix(code) & np.uint64(GRAMS - 1)).astype(np.int64))
        owner.append(np.repeat(np.arange(len(unique)), count))
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in data])[:-1] + 1) if data else []
    return Words((unique & np.uint64(WORDS - 1)).astype(np.int64), grams[order], owner[order], np.split(index, cuts))


def windows(texts: list[np.ndarray], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all windows, filled up with ``pad``, and the text each belongs to."""
    n = np.array([max(1, -(-(len(t) - WINDOW) // STRIDE) + 1) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), n)
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = np.concatenate([*texts, [pad]]).astype(np.int64)
    local = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    place = local[:, None] + np.arange(WINDOW)
    inside = place < sizes[owner][:, None]
    return np.where(inside, flat[np.where(inside, place + (np.cumsum(sizes) - sizes)[owner][:, None], len(flat) - 1)], pad), owner


def _sum_by(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that have the same index."""
    return np.stack([np.bincount(index, v, n) for v in values.T], 1).astype(np.float32)


def _grams_of(words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the n-grams of the given distinct words, and how many each has."""
    first = np.searchsorted(words.owner, rows)
    n = np.searchsorted(words.owner, rows, side="right") - first
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()), n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters and passes of the network. Windows hold rows of a table of distinct words."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        small = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"word": 0.02 * small(WORDS, EMBED), "gram": 0.02 * small(GRAMS, EMBED), "attend": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"in_{d}": small(2 * EMBED, 3 * HIDDEN), f"rec_{d}": small(HIDDEN, 3 * HIDDEN), f"off_{d}": np.zeros(3 * HIDDEN, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0
        self.final = np.zeros(3)  # document score from the highest and the mean window score
        self.toxic_share = 0.0  # of the texts learned from; the score of a text without words

    def embed(self, words: Words) -> np.ndarray:
        """Inputs of the distinct words."""
        n = np.maximum(np.bincount(words.owner, minlength=len(words.word)), 1)
        mean = _sum_by(words.owner, self.p["gram"][words.grams], len(words.word)) / n[:, None]
        return np.concatenate([self.p["word"][words.word], mean], 1).astype(np.float32)

    def _direction(self, inputs: np.ndarray, rows: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States after each step; the row after the last word is padding, which keeps the state."""
        table = inputs @ self.p[f"in_{d}"] + self.p[f"off_{d}"]
        stay = np.zeros((1, 3 * HIDDEN), np.float32)
        stay[0, :HIDDEN] = 60
        table = np.concatenate([table, stay])
        h, out = np.zeros((len(rows), HIDDEN), np.float32), np.empty((WINDOW, len(rows), HIDDEN), np.float32)
        steps = np.ascontiguousarray(rows.T)
        for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
            x, g = table[steps[t]], h @ self.p[f"rec_{d}"]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, g[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            out[t] = h
        return out

    def forward(self, inputs: np.ndarray, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score (log odds) of each window."""
        tapes = {d: [] if keep is not None else None for d in "fb"}
        states = np.concatenate([self._direction(inputs, rows, d, tapes[d]) for d in "fb"], 2)
        weight = states @ self.p["attend"]
        weight[(rows == len(inputs)).T] = -1e4
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(tapes=tapes, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"][0]

    def train_step(self, words: Words, inputs: np.ndarray, rows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One Adam step on the cross-entropy of some windows."""
        keep: dict = {}
        error = ((_sigmoid(self.forward(inputs, rows, keep)) - labels) / len(labels)).astype(np.float32)
        grad = {"out": error @ keep["pooled"], "bias": np.array([error.sum()])}
        d_pool = error[:, None] * self.p["out"]
        weight, states = keep["weight"], keep["states"]
        along = np.einsum("tbh,bh->tb", states, d_pool)
        d_weight = weight * (along - (weight * along).sum(0))
        grad["attend"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pool + d_weight[:, :, None] * self.p["attend"]
        d_input = np.zeros((len(inputs) + 1, 2 * EMBED), np.float32)
        for k, d in enumerate("fb"):
            rec, part = self.p[f"rec_{d}"], d_states[:, :, k * HIDDEN : (k + 1) * HIDDEN]
            d_rec, d_steps = np.zeros_like(rec), np.empty((WINDOW, len(rows), 3 * HIDDEN), np.float32)
            back = np.zeros((len(rows), HIDDEN), np.float32)
            for t, h, z, r, n, g in reversed(keep["tapes"][d]):
                back = back + part[t]
                d_n = back * (1 - z) * (1 - n * n)
                d_x = np.concatenate([back * (h - n) * z * (1 - z), d_n * g * r * (1 - r), d_n], 1)
                d_g = np.concatenate([d_x[:, : 2 * HIDDEN], d_n * r], 1)
                d_rec += h.T @ d_g
                d_steps[t] = d_x
                back = back * z + d_g @ rec.T
            d_table = _sum_by(rows.T.ravel(), d_steps.reshape(-1, 3 * HIDDEN), len(inputs) + 1)
            d_table[-1] = 0  # padding learns nothing
            grad |= {f"rec_{d}": d_rec, f"off_{d}": d_table.sum(0), f"in_{d}": inputs.T @ d_table[:-1]}
            d_input += d_table @ self.p[f"in_{d}"].T
        n = np.maximum(np.bincount(words.owner, minlength=len(words.word)), 1)
        grad["word"] = _sum_by(words.word, d_input[:-1, :EMBED], WORDS)
        grad["gram"] = _sum_by(words.grams, (d_input[:-1, EMBED:] / n[:, None])[words.owner], GRAMS)
        self.steps += 1
        for k, g in grad.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.p[k] -= (rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)).astype(np.float32)

    def window_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows, the text of each, and their scores."""
        inputs = self.embed(words)
        rows, owner = windows(words.texts, len(inputs))
        parts = [self.forward(inputs, rows[k : k + 1024]) for k in range(0, len(rows), 1024)]
        return rows, owner, np.concatenate(parts)

    def document_scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability for each text."""
        out = []
        for part in _portions(texts):
            words = read_words(part)
            _, owner, score = self.window_scores(words)
            known = np.array([len(t) > 0 for t in words.texts])
            out.append(np.where(known, _sigmoid(_document_inputs(owner, score) @ self.final), self.toxic_share))
        return np.concatenate([*out, np.zeros(0)])


def _portions(texts: list[str | None]) -> list[list[str | None]]:
    """Runs of texts of up to about BLOCK characters together."""
    out, size = [], BLOCK
    for text in texts:
        if size >= BLOCK:
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text or "")
    return out


def _document_inputs(owner: np.ndarray, score: np.ndarray) -> np.ndarray:
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return np.stack([np.maximum.reduceat(score, first), np.add.reduceat(score, first) / np.bincount(owner), np.ones(len(first))], 1)


def _start_from_odds(net: Network, words: Words, labels: np.ndarray) -> None:
    """Let the first embedding dimension begin as how much more often toxic texts have the entry."""
    for name, of in (("word", lambda rows: words.word[rows]), ("gram", lambda rows: words.grams[_grams_of(words, rows)[0]])):
        seen = np.zeros((2, WORDS))
        for text, label in zip(words.texts, labels, strict=True):
            seen[int(label), np.unique(of(np.unique(text)))] += 1
        share = (seen + 1) / (np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 1)
        net.p[name][:, 0] += np.where(seen.sum(0) >= 5, np.log(share[1] / share[0]) / 2, 0)


def train(texts: list[str | None], labels: list[int], rounds: int = 2, epochs: int = 5, seed: int = 7) -> Network:
    """Fit a network on labelled texts.

    A label speaks of a whole text, of which a few words may be the reason. Each round therefore
    learns from the windows that score highest now, and from some others of the clean texts.
    """
    net, y = Network(seed), np.array(labels, np.float32)
    random = np.random.default_rng(seed)
    words = read_words(texts)
    _start_from_odds(net, words, y)
    odds = np.append(net.p["word"][words.word, 0], 0)
    rows, owner = windows(words.texts, len(words.word))
    score = np.maximum(odds[rows], 0).sum(1)
    for _ in range(rounds):
        order = np.lexsort((-score, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        toxic = y[owner[order]] == 1
        chosen = order[np.where(toxic, rank < 1, (rank < 2) | (random.random(len(order)) < 0.02))]
        for _ in range(epochs):
            chosen = random.permutation(chosen)
            for k in range(0, len(chosen), 512):
                part = chosen[k : k + 512]
                used, local = np.unique(rows[part], return_inverse=True)
                pads = used[-1] == len(words.word)
                used = used[:-1] if pads else used
                mine = _only(words, used)
                net.train_step(mine, net.embed(mine), local.reshape(len(part), WINDOW), y[owner[part]], 0.01)
        rows, owner, score = net.window_scores(words)
    x = _document_inputs(owner, score)
    for _ in range(50):  # Newton steps of a logistic regression with a little shrinkage
        p = _sigmoid(x @ net.final)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        net.final -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * net.final)
    net.moments, net.toxic_share = {}, float(min(y.mean(), 0.49))
    return net


def _only(words: Words, used: np.ndarray) -> Words:
    """The given distinct words (sorted) alone."""
    places, n = _grams_of(words, used)
    return Words(words.word[used], words.grams[places], np.repeat(np.arange(len(used)), n), [])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | float:
    """Train on up to ``sample`` labelled documents of each class (columns doc_id, toxic).

    Returns the share of toxic labels instead where fewer than two classes are labelled.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    some = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * sample rows of two numbers
    short = docs.where(F.char_length("text") <= LONGEST).select("doc_id", "text")
    rows = sorted(short.join(some, "doc_id").collect(), key=lambda r: (r.doc_id, r.text, r.toxic))
    found = [r.toxic for r in rows]
    if len(set(found)) < 2:
        return float(sum(found)) / max(1, len(found))
    return train([r.text for r in rows], found)


def score(text: Column, model: Network | float) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    if not isinstance(model, Network):
        return F.lit(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.document_scores(texts.tolist()))

    return of(text)
