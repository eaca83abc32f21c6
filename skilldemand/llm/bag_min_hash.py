"""Signatures of weighted sets whose equal components estimate the weighted Jaccard similarity.

Each element carries Poisson processes of points over its weight, one for each
doubling of the weight (0 to 1, 1 to 2, 2 to 4, ...). A point has a time, a
level within the weights it covers, and a component. An element of weight w
owns the points of level below w. A component's value is the identity of its
earliest point, so two sets agree in it with the probability of their weighted
Jaccard similarity. Points later than the time by which all components are
filled are never made.
"""

from __future__ import annotations

import numpy as np

from skilldemand.llm.texts import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """One signature of ``size`` components per row; a row without elements gets zeros.

    ``row``, ``element`` (a 64-bit hash) and ``weight`` (a positive integer)
    describe the sets; an element occurs once in a row.
    """
    total = np.bincount(row, weight, rows)
    times, points = np.full(rows * size, np.inf), np.zeros(rows * size, np.uint64)
    top = np.ceil(np.log2(weight)).astype(np.int64)
    item = np.repeat(np.arange(len(row)), top + 1)
    block = np.arange(len(item)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(block == 0, 0.0, 2.0 ** (block - 1))
    width = np.maximum(low, 1.0)
    seed = mix(element[item] + mix(block.astype(np.uint64)))
    left, slack = total > 0, 3.0
    while left.any():
        until = np.where(left, (np.log(size) + slack) / np.maximum(total, 1), 0.0)
        live = np.flatnonzero(left[row[item]])
        time, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = state + _STEP
            time = time - np.log(_uniform(mix(state))) / (size * width[live])
            early = time <= until[row[item[live]]]
            live, time, state = live[early], time[early], state[early]
            point = mix(state ^ _STEP)
            owned = low[live] + width[live] * _uniform(mix(point)) < weight[item[live]]
            slot = row[item[live]] * size + (point % np.uint64(size)).astype(np.int64)
            slot, at, name = slot[owned], time[owned], point[owned]
            np.minimum.at(times, slot, at)
            first = times[slot] == at
            points[slot[first]] = name[first]
        left = left & np.isinf(times.reshape(rows, size)).any(axis=1)
        slack *= 2
    return points.reshape(rows, size)
