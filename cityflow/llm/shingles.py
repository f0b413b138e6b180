"""Hashed word shingles of many texts at once, in numpy.

A word's hash is a polynomial over its bytes, taken as a difference of running sums, so a whole
block of text is hashed without a loop over words. Equal words always have equal hashes; different
ones collide with the probability of random 64-bit values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 17  # bytes hashed at a time; hashing takes about 40 times as much memory
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a block."""
    b = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(b) + 2, np.int8)
    inside[1:-1] = (b != 32) & ((b < 9) | (b > 13))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE[b] * _power(_BASE, len(b)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(b) + 1)[starts] + (ends - starts).astype(np.uint64))


def blocks(data: bytes) -> Iterator[bytes]:
    """Pieces of about BLOCK bytes, cut at white space."""
    at = 0
    while len(data) - at > BLOCK:
        cut = max(data.rfind(c, at, at + BLOCK) for c in (b" ", b"\n", b"\t"))
        if cut <= at:  # one word longer than a block
            cut = min((k for k in (data.find(c, at + BLOCK) for c in (b" ", b"\n", b"\t")) if k > 0), default=len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; ``lower`` lower-cases A to Z first."""
    held: list[bytes] = []

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = hash_block(b"\n".join(held))
        ends = np.cumsum([len(x) + 1 for x in held])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
        held.clear()

    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        data = data.lower() if lower else data
        if size + len(data) >= BLOCK and held:
            yield from flush()
            size = 0
        if len(data) >= BLOCK:
            yield np.concatenate([hash_block(x)[1] for x in blocks(data)])
            continue
        held.append(data)
        size += len(data) + 1
    if held:
        yield from flush()


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; with fewer words, of the whole sequence; else none."""
    n = len(words)
    if not n:
        return words
    k = min(size, n)
    total = np.full(n - k + 1, k, np.uint64)
    for j in range(k):
        total = (total + words[j : n - k + 1 + j]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)
