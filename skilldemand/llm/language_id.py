"""Identify languages with error-correcting output codes.

Each language has a codeword of bits. For each bit, a classifier over hashed
character n-grams tells the languages whose bit is set from the others. The
language whose codeword costs least, given how sure each bit is, wins; a close
runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.stages import widened
from skilldemand.llm.texts import mix, slices, utf8

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKETS = 1 << 13
ROWS = 256
AMBIGUOUS_BELOW = 0.6
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has n-grams of each hash bucket; other characters than letters count as blanks."""
    data, starts = utf8(pc.utf8_lower(texts))
    letters = _LETTER[data].astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    gram = letters
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint64(256) + letters[size - 1 :]
        if size in SIZES and len(gram):
            inside = row[: len(gram)] == row[size - 1 :]
            bucket = (mix(gram + np.uint64(size << 40)) % np.uint64(BUCKETS)).astype(np.int64)
            counts += np.bincount((row[: len(gram)] * BUCKETS + bucket)[inside], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language. Up to seven languages: every way to split them."""
    if languages <= 7:
        splits = np.arange(max(1, 2 ** (languages - 1) - 1))
        rest = (splits[None, :] >> np.arange(max(0, languages - 1))[:, None]) & 1
        return np.vstack([np.ones(len(splits), int), 2 * rest - 1])
    draw = np.random.default_rng(languages)
    width = 12 * int(np.ceil(np.log2(languages)))
    tries = [draw.permuted(np.resize([-1, 1], (width, languages)), axis=1).T for _ in range(50)]
    return max(tries, key=lambda code: -(code @ code.T - 2 * width * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # by bucket and bit

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of it in the decoding, 0 to 1."""
        counts = ngram_counts(texts)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        margin = counts @ self.weights / np.sqrt(total)
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, share.max(axis=1), 0.0)


def learn(labelled: DataFrame) -> LanguageModel | None:
    """Learn from all rows of ``labelled`` (``text``, ``lang``) that have both. None if there are none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in slices(batches, rows=ROWS):
            counts = ngram_counts(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                totals[lang] += counts[langs == lang].sum(axis=0)
        for lang, total in totals.items():
            columns = [pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "n"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = rows.mapInArrow(counted, "lang string, bucket int, n long")
    found = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return None
    table = found.pivot(index="lang", columns="bucket", values="n").sort_index().to_numpy(float)
    share = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(table))
    weights = np.zeros((BUCKETS, code.shape[1]))
    for bit in range(code.shape[1]):
        ones, others = code[:, bit] > 0, code[:, bit] < 0
        if others.any():
            weights[:, bit] = np.log(share[ones].mean(axis=0) / share[others].mean(axis=0))
    return LanguageModel(sorted(found["lang"].unique()), code, weights)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs`` (any columns, with ``text``).

    A null text, one without a letter, or any text if there is no model, gets
    ``und`` and 0. Input columns named like the added ones are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    docs = docs.select([c for c in docs.columns if c not in added])
    names = [*docs.columns, *added]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=ROWS):
            langs, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model is not None:
                langs, score = model.predict(batch.column("text"))
            unsure = pa.array(score < AMBIGUOUS_BELOW)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(score), unsure], names=names)

    schema = widened(docs, {"lang_pred": "string", "score": "double", "ambiguous": "boolean"})
    return docs.mapInArrow(predicted, schema)
