"""Count words, capitals, code points and symbols of texts in one pass over their bytes.

A finite-state transducer reads the bytes. Two tables drive it: the first puts a
byte into a class, the second gives what to do when a class follows another (a
word begins, a word ends). A state is the class of the byte before, so whole
texts are looked up at once. The words that the pass marks go into a hash table
whose slots hold positions in the text; equal words are told by their bytes,
never by their hash alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from skilldemand.llm.texts import WHITE_SPACE, Words, mix, utf8

SYMBOLS = b"#$%&*|"

# Classes of bytes; further bytes of a character belong to the word but begin none.
_SPACE, _LETTER, _CAPITAL, _SYMBOL, _FURTHER = range(5)
_CLASS = np.full(256, _LETTER, np.uint8)
_CLASS[0x80:0xC0] = _FURTHER
_CLASS[ord("A") : ord("Z") + 1] = _CAPITAL
_CLASS[list(SYMBOLS)] = _SYMBOL
_CLASS[list(WHITE_SPACE)] = _SPACE

_BEGINS, _ENDS = 1, 2
_ACTION = np.zeros((5, 5), np.uint8)
_ACTION[_SPACE, 1:] = _BEGINS
_ACTION[1:, _SPACE] = _ENDS


class Scan(Words):
    """What the pass finds in each of several texts; a null text is empty.

    ``words``, ``capitals`` (A to Z), ``characters`` (code points) and ``symbols``
    count per text; ``different`` counts the different words, in their case.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = utf8(texts)
        # A space between texts ends their last words; the pass starts behind one as well.
        self.data = np.insert(data, bounds, ord(" "))
        bounds = bounds + np.arange(len(bounds))
        kind = _CLASS[self.data]
        action = _ACTION[kind[:-1], kind[1:]]
        self.start = np.flatnonzero(action == _BEGINS) + 1
        self.end = np.flatnonzero(action == _ENDS) + 1
        self.first = np.searchsorted(self.start, bounds)

        def counted(what: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(what))[bounds])

        self.words = self.counts()
        self.capitals = counted(kind == _CAPITAL)
        self.symbols = counted(kind == _SYMBOL)
        self.characters = np.diff(bounds) - 1 - counted(kind == _FURTHER)
        self.different = self._different()

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words ``a`` and ``b`` have the same bytes."""
        size = self.end[a] - self.start[a]
        same = size == self.end[b] - self.start[b]
        size = size[same]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        unequal = self.data[np.repeat(self.start[a[same]], size) + inside] != self.data[np.repeat(self.start[b[same]], size) + inside]
        same[np.flatnonzero(same)[np.repeat(np.arange(len(size)), size)[unequal]]] = False
        return same

    def _different(self) -> np.ndarray:
        """Insert every word into the hash table, by text; count those that find no equal there."""
        row = np.repeat(np.arange(len(self.words)), self.words)
        slots = 1 << max(4, int(2 * len(row)).bit_length())
        table = np.full(slots, -1)
        step = mix(self.hashes() ^ mix(row.astype(np.uint64))) if len(row) else np.zeros(0, np.uint64)
        left, new = np.arange(len(row)), np.zeros(len(row), bool)
        while len(left):
            slot = (step[left] % np.uint64(slots)).astype(np.int64)
            free = table[slot] < 0
            table[slot[free][::-1]] = left[free][::-1]
            holder = table[slot]
            new[left[holder == left]] = True
            other = holder != left
            left, holder = left[other], holder[other]
            met = row[left] == row[holder]
            met[met] = self._same(left[met], holder[met])
            left = left[~met]
            step[left] += np.uint64(1)
        return np.bincount(row[new], minlength=len(self.words))
