"""Whole texts as numpy arrays: words, their hashes and hashes of word runs.

A word is a run of characters other than ASCII white space. The functions here
work on the UTF-8 bytes of an Arrow string column, many documents at once, and
treat a null text as an empty one. They run inside ``mapInArrow`` tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93
_RUN_BASE = 0xA0761D6478BD642F
_IS_INK = np.ones(256, bool)
_IS_INK[list(WHITE_SPACE)] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = np.where(_IS_INK, mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER), np.uint64(0))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 14
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``rows`` rows and ``limit`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together, and where each text starts (and the last one ends)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class Words:
    """The words of several texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``r`` have the indexes ``first[r]`` to ``first[r + 1] - 1``.
    """

    def __init__(self, texts: pa.Array):
        self.data, bounds = utf8(texts)
        ink = _IS_INK[self.data]
        begins, ends = ink.copy(), ink.copy()
        begins[1:] &= ~ink[:-1]
        ends[:-1] &= ~ink[1:]
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[filled] = ink[filled]
        closing = bounds[1:][bounds[:-1] < bounds[1:]] - 1
        ends[closing] = ink[closing]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, block: int = 1 << 17) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        for low in range(0, len(out), block):
            start, end = self.start[low : low + block], self.end[low : low + block]
            inside = self.data[start[0] : end[-1]]
            spans = np.diff(np.append(start, end[-1]))
            place = np.arange(len(inside)) - np.repeat(start - start[0], spans)
            values = _BYTE_VALUE[inside] * powers(_WORD_BASE, int(spans.max()))[place]
            out[low : low + block] = np.add.reduceat(values, start - start[0])
        return mix(out)

    def joined(self, row: int, keep: np.ndarray | None = None) -> bytes:
        """The words of one text, or those marked in ``keep``, joined by one space."""
        low, high = self.first[row], self.first[row + 1]
        spans = zip(self.start[low:high].tolist(), self.end[low:high].tolist(), strict=True)
        raw = self.data
        if keep is None:
            return b" ".join(raw[a:b].tobytes() for a, b in spans)
        return b" ".join(raw[a:b].tobytes() for (a, b), kept in zip(spans, keep.tolist(), strict=True) if kept)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        size = max(64, 1 << (count - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by the index of its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, part, size = np.zeros(count, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            total += part[done : done + count] * np.uint64(pow(_RUN_BASE, done, 1 << 64))
            done += size
        if done == length:
            return mix(total)
        part = part[: len(part) - size] + part[size:] * np.uint64(pow(_RUN_BASE, size, 1 << 64))
        size *= 2


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark longs."""
    return pa.array(values.view(np.int64))
