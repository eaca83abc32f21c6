"""Score text quality with naive Bayes features in a linear support vector machine.

A text is the set of its n-grams: of word shapes (case, last character, whether
the word repeats the one before) and of characters. Each indicator is scaled by
its log-count ratio between good and bad texts, counted over all labelled
documents. A hinge-loss model is fitted to the scaled indicators by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.stages import split_likely, stored, widened
from skilldemand.llm.texts import Words, mix, runs, slices

BUCKETS = 1 << 13
ROWS = 1024
SHAPE_SIZES = (1, 2, 3)
# The machine is fitted to at most about this many labelled documents, drawn by
# a hash of their id. Log-count ratios use every labelled document.
MAX_FITTED = 6000
COST = 1.0
EPOCHS = 20
KEEP_FROM = 0.7

_KIND = np.full(256, 6, np.uint64)
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[128:] = 4
_ENDING = np.where(_KIND == 6, np.arange(256, dtype=np.uint64), _KIND)


def indicators(texts: pa.Array) -> np.ndarray:
    """Which hash buckets each text has an n-gram of, as rows of booleans. Texts without words have none."""
    words = Words(texts)
    found = np.zeros((len(texts), BUCKETS), bool)
    if not len(words.start):
        return found
    row = np.repeat(np.arange(len(texts)), words.counts())
    hashes, data = words.hashes(), words.data
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    second = np.minimum(words.start + 1, words.end - 1)
    shape = _KIND[data[words.start]] + (_KIND[data[second]] << np.uint64(4)) + (_ENDING[data[words.end - 1]] << np.uint64(8))
    shape = mix(shape + (again.astype(np.uint64) << np.uint64(20)))
    for size in SHAPE_SIZES:
        grams = runs(shape, size)
        inside = row[: len(grams)] == row[size - 1 :]
        found[row[: len(grams)][inside], (grams[inside] % np.uint64(BUCKETS)).astype(np.int64)] = True
    wide = data.astype(np.uint64)
    grams = wide[:-1] * np.uint64(256) + wide[1:]
    place = np.arange(len(grams))
    within = np.searchsorted(words.start, place, side="right") - 1
    inside = (within >= 0) & (place + 1 < words.end[within])
    bucket = (mix(grams[inside] + np.uint64(1 << 30)) % np.uint64(BUCKETS)).astype(np.int64)
    found[row[within[inside]], bucket] = True
    return found


def descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss machine over scaled indicators, by dual coordinate descent.

    ``rows`` has the buckets of each example, ``labels`` is -1 or 1. The last
    weight is the constant. Examples of the rarer class cost more, so that both
    classes weigh the same.
    """
    weights, alpha = np.zeros(len(ratio) + 1), np.zeros(len(rows))
    values = [np.append(ratio[r], 1.0) / np.sqrt(len(r) + 1) for r in rows]
    places = [np.append(r, len(ratio)) for r in rows]
    squares = np.array([v @ v for v in values])
    limits = np.where(labels > 0, 1 / max(1, (labels > 0).sum()), 1 / max(1, (labels < 0).sum())) * len(rows) / 2 * COST
    draw = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            slope = labels[i] * (weights[places[i]] @ values[i]) - 1
            moved = min(max(alpha[i] - slope / squares[i], 0.0), limits[i])
            if moved != alpha[i]:
                weights[places[i]] += (moved - alpha[i]) * labels[i] * values[i]
                alpha[i] = moved
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of label 1, by a few Newton steps."""
    ones = (labels > 0).sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * fit
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(fit[0]), float(fit[1])


@dataclass
class QualityModel:
    weights: np.ndarray  # of the plain indicators, already scaled by their log-count ratios
    constant: float
    slope: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found = indicators(texts)
        margins = (found @ self.weights + self.constant) / np.sqrt(found.sum(axis=1) + 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) whose ``quality`` (0 or 1) is in ``labels``.

    Rows with a null are left out. Where one class has no example, every text
    gets the share of label 1, or 0.5 without any label.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=ROWS):
            found = [pa.array(np.flatnonzero(r).astype(np.int32)) for r in indicators(batch.column("text"))]
            lists = pa.array([f.to_numpy() for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "good"]).columns, lists], names=["doc_id", "good", "buckets"])

    labels = labels.where("quality IN (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    needed, _ = split_likely(docs.where("text IS NOT NULL").select("doc_id", "text"), labels)
    rows = needed.join(labels.hint("shuffle_hash"), "doc_id").select(F.col("doc_id").cast("long"), "good", "text")
    rows = stored(rows.mapInArrow(features, "doc_id long, good boolean, buckets array<int>"), "quality-features")
    totals = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    everything = sum(totals.values())
    if len(totals) < 2:
        share = totals.get(True, 0) / everything if everything else 0.5
        odds = np.log((share + 1e-9) / (1 - share + 1e-9))
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(odds))
    counts = rows.select("good", F.explode("buckets").alias("bucket")).groupBy("good", "bucket").count().toPandas()
    table = np.ones((2, BUCKETS))
    np.add.at(table, (counts["good"].astype(int), counts["bucket"]), counts["count"])
    share = table / table.sum(axis=1, keepdims=True)
    ratio = np.log(share[1] / share[0])

    parts = max(1, -(-everything // MAX_FITTED))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select("doc_id", "good", "buckets").toPandas()
    drawn = drawn.sort_values("doc_id")
    examples = [np.asarray(b, np.int64) for b in drawn["buckets"]]
    signs = np.where(drawn["good"], 1.0, -1.0)
    fold = np.arange(len(signs)) % 4 == 0
    weights = descend([e for e, f in zip(examples, fold, strict=True) if not f], signs[~fold], ratio)
    held = [(weights[e] @ ratio[e] + weights[-1]) / np.sqrt(len(e) + 1) for e, f in zip(examples, fold, strict=True) if f]
    slope, shift = calibrate(np.array(held), signs[fold])
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), slope, shift)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) to ``docs`` (any columns, with ``text``).

    A null text is scored like an empty one. Input columns named like the added
    ones are replaced.
    """
    docs = docs.select([c for c in docs.columns if c not in ("score", "predicted")])
    names = [*docs.columns, "score", "predicted"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=ROWS):
            value = model.score(batch.column("text"))
            keep = pa.array((value >= KEEP_FROM).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value), keep], names=names)

    return docs.mapInArrow(scored, widened(docs, {"score": "double", "predicted": "integer"}))
