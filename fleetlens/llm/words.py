"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``)
of the UTF-8 text.  Texts are handled in pieces of a few megabytes, so memory
does not grow with a partition; only a single longer text makes a piece longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WEIGHTS = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of several texts: those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """The words of each text and a 64-bit hash of each word."""
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    if lower:
        raw = _LOWER[raw]
    inside = ~_SPACE[raw]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, first)
    marks = np.concatenate([[0], starts, [len(raw)]]).astype(np.int32)
    at = np.arange(len(raw), dtype=np.int32) - np.repeat(marks[:-1], np.diff(marks))
    parts = _WEIGHTS[at & 0xFFFF]
    if at.max() > 0xFFFF:
        parts = parts * ((at >> 16).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    parts *= raw
    parts[~inside] = 0
    sums = np.add.reduceat(parts, starts)
    return Words(data, mix(sums + (ends - starts).astype(np.uint64) * _A), starts, ends, first)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries, also of those that span two
    texts; built by doubling, so it takes about ``2 log2(n)`` passes."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size, used, out, run = 1, 0, None, words
    while True:
        if n & size:
            tail = run[used:]
            out = tail if out is None else mix(out[: len(tail)] * _A + tail)
            used += size
        if size * 2 > n:
            return out[: len(words) - n + 1]
        run = mix(run[:-size] * _B + run[size:])
        size *= 2


def counts_of(first: np.ndarray, n: int) -> np.ndarray:
    """How many ``n``-word windows each text has."""
    return np.maximum(np.diff(first) - n + 1, 0)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """First word of every ``n``-word window that lies within one text."""
    counts = counts_of(first, n)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text.
    Null texts are empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        begin, held = 0, 0
        for i, t in enumerate(texts):
            if held and held + len(t) > size:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, held = i, 0
            held += len(t) + 1
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
