"""Probabilistic suffix tree over sequences of small numbers.

Each state is a context, the last few symbols. A context is kept if the symbols
after it are spread otherwise than after its longest kept suffix; a likelihood
ratio test decides. The longest kept suffix of what came before gives the
probability of the next symbol. Pairs of context and symbol that are rare in
the whole corpus are left to shorter contexts, which bounds the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DISCOUNT = 0.75
# Standard deviations by which a context's statistic must exceed what chance gives.
STRICTNESS = 4.0


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``sorted_keys``, and whether it occurs there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


class SuffixTree:
    """States by length of context, over the symbols 0 to ``symbols - 1``.

    A context is one number: its latest symbol is the lowest digit, so that the
    suffix of a given length is what remains of a division.
    """

    def __init__(self, counts: np.ndarray):
        self.symbols = len(counts)
        self.base = self.symbols + 2
        self.root = (counts + 0.5) / (counts.sum() + 0.5 * self.symbols)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def contexts(self, symbols: np.ndarray, place: np.ndarray) -> Iterator[np.ndarray]:
        """For lengths 1, 2, and so on: the context of each symbol; ``place`` counts from the start of its sequence."""
        code, length, digit = np.zeros(len(symbols), np.int64), 1, 1
        while True:
            before = np.full(len(symbols), self.symbols, np.int64)  # stands for the start
            before[length:] = np.where(place[length:] >= length, symbols[:-length], self.symbols)
            code = code + (before + 1) * digit
            yield code
            length, digit = length + 1, digit * self.base

    def longer(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The context that ``symbol`` after ``context`` makes."""
        return context * self.base + symbol + 1

    def probability(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The probability of each symbol after its context, by the longest suffix that is a state."""
        found, digit = self.root[symbol], 1
        for states, rest, pairs, share in self.levels:
            digit *= self.base
            state, known = _find(states, context % digit)
            pair, seen = _find(pairs, state * self.symbols + symbol)
            own = np.where(seen, share[pair], 0.0) if len(pairs) else 0.0
            found = np.where(known, own + rest[state] * found, found) if len(states) else found
        return found

    def grow(self, states: np.ndarray, total: np.ndarray, context: np.ndarray, symbol: np.ndarray, count: np.ndarray) -> None:
        """Add the states of the next length.

        ``states`` (sorted) are the contexts to test and ``total`` says how often each
        occurs; ``context``, ``symbol`` and ``count`` say what follows them.
        """
        state, _ = _find(states, context)
        own = count / total[state]
        before = self.probability(context, symbol)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(state, values, len(states))

        rare, rare_before = (np.maximum(1 - summed(values), 1e-12) for values in (own, before))
        divergence = summed(own * np.log(own / before)) + rare * np.log(rare / rare_before)
        kinds = np.bincount(state, minlength=len(states))
        kept = 2 * total * divergence > kinds + STRICTNESS * np.sqrt(2 * kinds)
        share = (count - DISCOUNT) / total[state]
        number = np.cumsum(kept) - 1
        inside = kept[state]
        pairs = number[state[inside]] * self.symbols + symbol[inside]
        order = np.argsort(pairs)
        self.levels.append((states[kept], (1 - summed(share))[kept], pairs[order], share[inside][order]))
