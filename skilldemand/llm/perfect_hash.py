"""A minimal perfect hash: numbers n distinct keys from 0 to n - 1 in a few bits a key.

Keys are spread over a bit array; those alone in their place are done, the
others go on to the next, smaller array. A key's number is the count of set
bits before its own.
"""

from __future__ import annotations

import numpy as np

from skilldemand.llm.texts import mix

_PLACES_PER_KEY = 2


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(high + mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The bit arrays for distinct 128-bit keys (two unsigned halves), and each key's number."""
    levels, numbers, left, done = [], np.zeros(len(high), np.int64), np.arange(len(high)), 0
    while len(left):
        size = 8 * (len(left) * _PLACES_PER_KEY // 8 + 1)
        place = _places(high[left], low[left], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        settled = alone[place]
        numbers[left[settled]] = done + np.cumsum(alone)[place[settled]] - 1
        done += int(alone.sum())
        left = left[~settled]
    return levels, numbers


class Lookup:
    """Numbers keys with the bit arrays of ``build``. An unknown key gets -1 or any number."""

    def __init__(self, levels: list[bytes]):
        self.levels, done = [], 0
        for level in levels:
            bits = np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool)
            ranks = done + np.cumsum(bits) - 1
            self.levels.append(np.where(bits, ranks, -1))
            done += int(bits.sum())

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        numbers = np.full(len(high), -1, np.int64)
        for level, ranks in enumerate(self.levels):
            open_ = np.flatnonzero(numbers < 0)
            numbers[open_] = ranks[_places(high[open_], low[open_], level, len(ranks))]
        return numbers
