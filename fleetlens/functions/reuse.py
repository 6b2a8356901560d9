"""Bytes of one set of files that another set holds too."""

from __future__ import annotations

import io
import zipfile

import numpy as np

# Odd factors that spread sums of bytes over 64 bits.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes, from those of windows half as long."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return (np.frombuffer(data, np.uint8) + np.uint64(1)) * np.uint64(_FACTORS[0])
    half = size // 2
    left = window_hashes(data, half)
    right = left[half:] if size == 2 * half else window_hashes(data[half:], half + 1)
    mixed = left[:len(data) - size + 1] * np.uint64(_FACTORS[1]) + right[:len(data) - size + 1]
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(_FACTORS[0])


def reused_bytes(later: list[bytes], earlier: list[bytes], run: int) -> int:
    """How many bytes of ``later`` lie in a stretch of at least ``run`` bytes that also occurs in a file of ``earlier``."""
    known = np.unique(np.concatenate([window_hashes(e, run) for e in earlier] or [np.zeros(0, np.uint64)]))
    total = 0
    for data in later:
        found = np.flatnonzero(np.isin(window_hashes(data, run), known))
        if len(found):  # each window adds what lies behind the one before
            total += run + int(np.minimum(np.diff(found), run).sum())
    return total


def members(content: bytes) -> list[bytes]:
    """The file members of an archive that is known to be readable."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [archive.read(i) for i in archive.infolist() if not i.orig_filename.endswith("/")]
