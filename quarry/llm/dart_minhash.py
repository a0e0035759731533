"""Signatures of weighted sets by DartMinHash.

Every element owns a region as wide as its weight and open-ended in time.
Darts fall on all regions at an even rate; where and when is decided by
hashing the element, so equal regions of different sets receive equal darts.
Each dart also has a coordinate of the signature, which keeps the earliest
one.  Two sets agree on a coordinate with probability equal to their weighted
Jaccard similarity.  Work grows with the weight plus the darts needed to fill
the signature, not with their product.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.word_hashes import mix

_COLUMN, _DART = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def unit_columns(elements: np.ndarray) -> np.ndarray:
    """Keys of the unit-wide columns that make up the regions of a multiset.

    An element that occurs n times has weight n: columns 0 to n - 1.
    """
    elements = np.sort(elements)
    first = np.concatenate([[True], elements[1:] != elements[:-1]])
    start = np.maximum.accumulate(np.where(first, np.arange(len(elements)), 0))
    return mix(elements + _COLUMN * (np.arange(len(elements)) - start).astype("u8"))


def _gap(keys: np.ndarray) -> np.ndarray:
    """Exponential waiting times drawn from hashed keys."""
    return -np.log(((keys >> np.uint64(11)).astype("f8") + 0.5) / 2.0**53)


def signature(elements: np.ndarray, size: int) -> np.ndarray:
    """The signature of a non-empty multiset of 64-bit elements."""
    columns = unit_columns(elements)
    until = size * (np.log(size) + 2) / len(columns)  # enough darts to reach every coordinate, nearly always
    while True:
        first = mix(columns + _DART)
        times = _gap(first)
        hit = times < until
        darts, when = [first[hit]], [times[hit]]
        keys, times, thrown = first[hit], times[hit], 0
        while len(keys):  # further darts of the columns hit, several at a time
            more = int(until + 4 * np.sqrt(until)) + 3
            later = mix(keys[:, None] + _DART * np.arange(thrown + 1, thrown + more + 1).astype("u8"))
            at = times[:, None] + np.cumsum(_gap(later), axis=1)
            early = at < until
            darts.append(later[early])
            when.append(at[early])
            keys, times, thrown = keys[early[:, -1]], at[early[:, -1], -1], thrown + more
        darts, when = np.concatenate(darts), np.concatenate(when)
        darts = darts[np.argsort(-when)]
        kept, filled = np.zeros(size, "u8"), np.zeros(size, bool)
        place = (mix(darts ^ _COLUMN) % np.uint64(size)).astype("i8")
        kept[place], filled[place] = darts, True  # the last write to a coordinate is its earliest dart
        if filled.all():
            return kept
        until *= 2
