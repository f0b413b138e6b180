"""Scan texts for secrets, also inside nested encodings.

A worklist starts with the text itself. Each layer taken from it is scanned, and whatever it holds
in URL, Unicode-escape, base64 or compressed form is decoded into a new layer, until nothing new
appears. Every character of a layer knows the part of the original text it came from, so a secret
found in any layer is reported as a span of the original.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
PACKED_64 = re.compile(r"(?:^|(?<=[/_-]))(?:H4sI|eJ|eN|eA|eF)")  # how compressed data begins in base64
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
# Compressed data written as a URL part: escapes, and the bytes that need none as they are.
PACKED = re.compile(r"(?:%1[Ff]%8[Bb]|x(?:%01|%5[Ee]|%9[Cc]|%[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/!*'()+-])*")
WIDE = re.compile(rb"(?:[\x09-\x7e]\x00){6}")  # text of two bytes a character
OPEN_END = re.compile(rb"(?:[A-Za-z0-9+/_=%\\;&#{}-]{16}[ \t\r]*|[ \t\r]{40})\Z")  # of a line that encoded data may go on from
INFLATED = 1 << 20  # bytes of compressed data unfolded at a time; bounds the memory, all of it is scanned

SPAN = "array<struct<kind:string,start:int,end:int,layer:int>>"


class Layer(NamedTuple):
    """Text with, for each character, where its source starts and ends in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    depth: int


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets in the text as it stands: (kind, start, end), leftmost first for each kind."""
    yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _from_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray, depth: int) -> Iterator[Layer]:
    """Layers from bytes and the source of each byte.

    Secrets and encodings consist of ASCII, so every byte can stand for one character, whatever the
    bytes around it mean. Text of two bytes a character comes again without its zero bytes.
    """
    if data:
        yield Layer(data.decode("latin-1"), starts, ends, depth)
    if WIDE.search(data):
        kept = np.flatnonzero(np.frombuffer(data, np.uint8))
        yield Layer(data.replace(b"\0", b"").decode("latin-1"), starts[kept], ends[kept], depth)


def _unfolded(data: bytes, start: int, end: int, depth: int) -> Iterator[Layer]:
    """Layers from what compressed data holds; all of it comes from the same span."""
    for plain in _whole_lines(_inflate(data)):
        yield from _from_bytes(plain, np.full(len(plain), start), np.full(len(plain), end), depth)


def _url(m: re.Match) -> tuple[str, list[int]]:
    """Characters of a run of URL escapes and the length of each in the source; a byte that is no UTF-8 stands alone."""
    text = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape")
    return text, [3 * len(c.encode("utf-8", "surrogateescape")) for c in text]


def _unicode(m: re.Match) -> tuple[str, list[int]]:
    """Character of a Unicode escape and the escape's length."""
    code = int(m[5]) if m[5] else int(next(g for g in m.groups() if g), 16)
    return chr(code if code < 0x110000 else 0xFFFD), [len(m[0])]


def _escaped(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], tuple[str, list[int]]]) -> Iterator[Layer]:
    """The whole text with its escapes decoded in place, if it has any; what surrounds them may name the secret."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new, lengths = decode(m)
        edges = m.start() + np.cumsum([0, *lengths])
        parts += layer.text[at : m.start()], new
        starts += layer.starts[at : m.start()], layer.starts[edges[:-1]]
        ends += layer.ends[at : m.start()], layer.ends[edges[1:] - 1]
        at = m.end()
    if parts:
        yield Layer("".join([*parts, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]), layer.depth + 1)


def _compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0)


def _inflate(data: bytes) -> Iterator[bytes]:
    """What compressed data unfolds to, member after member, as far as it is intact."""
    while _compressed(data):
        member = zlib.decompressobj(47)
        while not member.eof:
            try:
                plain = member.decompress(data, INFLATED)
            except zlib.error:
                return
            if not plain and not member.unconsumed_tail and not member.eof:
                return
            yield plain
            data = member.unconsumed_tail
        data = member.unused_data


def _whole_lines(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The same bytes, parted only at line ends that no secret and no encoded data reaches over."""
    held: list[bytes] = []
    for part in parts:
        cut = part.rfind(b"\n")
        while cut >= 0 and (cut < 64 or OPEN_END.search(part, cut - 64, cut)):
            cut = part.rfind(b"\n", 0, cut)
        if cut >= 0:
            yield b"".join([*held, part[: cut + 1]])
            held, part = [], part[cut + 1 :]
        held.append(part)
    yield b"".join(held)


def _base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the base64 runs, each alone and, where lines of equal width follow each other, joined.

    The first line may be narrower, as after a name. A shorter line at the end may belong to the run
    or be other text, so the lines come with and without it.
    """
    joined = 0
    for m in BASE64.finditer(text):
        yield [m.span()]
        if m.start() < joined:
            continue
        lines, width = [m.span()], 0
        while text[lines[-1][1] - 1] != "=" and (line := NEXT_LINE.match(text, lines[-1][1])):
            size = len(line[1])
            width = width or max(size, len(m[0]))
            if size < width:
                yield [*lines, line.span(1)]
            if size != width:
                break
            lines.append(line.span(1))
        if len(lines) > 1:
            yield lines
            joined = lines[-1][1] if len(m[0]) == width else lines[1][0]


def _base64(layer: Layer) -> Iterator[Layer]:
    """Base64 runs, decoded and, where compressed, unfolded.

    A path or name before the encoded data may belong to the run, so it is decoded from each of its
    first four characters, and compressed data is also looked for behind every ``/``, ``_`` and ``-``.
    """
    for lines in _base64_runs(layer.text):
        whole = "".join(layer.text[start:end] for start, end in lines).rstrip("=")
        at = np.concatenate([np.arange(start, end) for start, end in lines])
        for skip in range(4):
            data = _decoded(whole[skip:])
            k = np.arange(len(data))
            first = skip + k // 3 * 4 + k % 3
            yield from _from_bytes(data, layer.starts[at[first]], layer.ends[at[first + 1]], layer.depth + 1)
        for m in PACKED_64.finditer(whole):
            if any(_inflate(_decoded(whole[m.start() : m.start() + 256]))):  # cheap to see where a run has many such places
                data = _decoded(whole[m.start() :])
                yield from _unfolded(data, int(layer.starts[at[m.start()]]), int(layer.ends[at[-1]]), layer.depth + 1)


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run in either alphabet, without padding."""
    run = run[: len(run) - (len(run) % 4 == 1)].replace("-", "+").replace("_", "/")
    return base64.b64decode(run + "=" * (-len(run) % 4))


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers that lie directly inside a layer."""
    if "%" in layer.text:
        yield from _escaped(layer, URL, _url)
        for m in PACKED.finditer(layer.text):
            data = unquote_to_bytes(m[0].replace("+", " "))
            yield from _unfolded(data, int(layer.starts[m.start()]), int(layer.ends[m.end() - 1]), layer.depth + 1)
    if "\\" in layer.text or "&#" in layer.text:
        yield from _escaped(layer, ESCAPE, _unicode)
    yield from _base64(layer)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """All secrets of a text as (kind, start, end, layer), by start, then kind.

    Layer 0 is the text itself. Spans count code points, the end is exclusive. A null text has none.
    Long texts are scanned whole.
    """
    text = text or ""
    found = {(start, KINDS.index(kind), end): 0 for kind, start, end in find_plain(text)}
    at = np.arange(len(text))
    work = [unwrap(Layer(text, at, at + 1, 0))]
    seen: dict[tuple[bytes, int, int], int] = {}
    while work:  # depth first, so that few layers are in memory at a time
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        state = (hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.starts[0]), int(layer.ends[-1]))
        if seen.get(state, layer.depth + 1) <= layer.depth:  # also an encoding that leads back to itself
            continue
        seen[state] = layer.depth
        for kind, start, end in find_plain(layer.text):
            span = (int(layer.starts[start]), KINDS.index(kind), int(layer.ends[end - 1]))
            found[span] = min(layer.depth, found.get(span, layer.depth))
        work.append(unwrap(layer))
    return [(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


def secrets(text: Column) -> Column:
    """Array of the secrets of a text: kind, start, end and layer."""

    @F.pandas_udf(SPAN)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "layer")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in find_secrets(t)] for t in texts], dtype=object)

    return find(text)
