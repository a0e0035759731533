"""Hashes of all words and word runs of an Arrow column of texts, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space; everything else belongs to a word.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Texts are taken in groups of about so many bytes, which bounds the memory of the arrays.
GROUP_BYTES = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, GROUP_BYTES + 1)
        up, down = np.full(size, base, "u8"), np.full(size, pow(base, -1, 1 << 64), "u8")
        up[0] = down[0] = 1
        _powers[base] = np.cumprod(up, dtype="u8"), np.cumprod(down, dtype="u8")
    return _powers[base][0][:n], _powers[base][1][:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for every span, from one running polynomial sum."""
    up, down = _power(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, "u8")
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, bounds)`` for consecutive groups of texts.

    The words of the group's i-th text have the hashes from ``bounds[i]`` to
    ``bounds[i + 1]``.  Null texts have no words.
    """
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = "<i8" if pa.types.is_large_string(texts.type) else "<i4"
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        part, edges = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        fresh = np.zeros(len(part) + 1, bool)
        fresh[edges] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        yield row, end, _span_hashes(part.astype("u8") + np.uint64(1), starts, ends, _BASE[0]), np.searchsorted(starts, edges)
        row = end


def run_hashes(words: np.ndarray, length: int, base: int = _BASE[1]) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; empty if there are fewer."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _span_hashes(words, starts, starts + length, base) if len(starts) else np.empty(0, "u8")
