"""Compress vectors to one byte for each of their parts, by codebooks that are learnt from all of them.

Vectors become integers and are cut into equal parts. Each part position has a
codebook, and a part is replaced by the index of the nearest entry. Learning
moves each entry to the mean of its parts. All sums are of integers, so the
codes don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.neighbour_tree import NeighbourTree

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Squared distances of larger components may not fit 64 bits.
LARGEST = 1e6


def usable(vector: Column) -> Column:
    """Whether a vector is there, is not empty, and has only finite numbers of at most ``LARGEST`` in size."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))) & (F.size(vector) > 0), F.lit(False))


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as integers, by part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), PARTS, size // PARTS)


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """The parts of the vectors with the ``ENTRIES`` smallest ids: part, entry, position. Of a repeated id, the smallest vector."""
    ids = vectors.select("vec_id").distinct().orderBy("vec_id").limit(ENTRIES)
    last = ids.agg(F.max("vec_id")).first()[0]
    first = vectors.where(F.col("vec_id") <= F.lit(last)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id")
    first = first.toArrow().column("vector").combine_chunks()
    size = len(first[0])
    return _numbers(first, size).transpose(1, 0, 2)


def moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NeighbourTree(book) for book in books]
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            numbers = _numbers(batch.column("vector"), parts * width)
            for part, tree in enumerate(trees):
                entry, _ = tree.nearest(numbers[:, part])
                np.add.at(sums, part * entries + entry, np.insert(numbers[:, part], width, 1, axis=1))
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["entry", "sums"])

    made = vectors.select("vector").mapInArrow(summed, "entry long, sums array<long>")
    made = made.groupBy("entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
    books = books.copy().reshape(parts * entries, width)
    for row in made.collect():
        books[row["entry"]] = np.array(row["sums"][:width]) // row["sums"][width]
    return books.reshape(parts, entries, width)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The ``vectors`` with ``code`` and ``error``, and the codebooks (part, entry, position).

    ``vectors`` has ``vec_id`` and ``embedding``; its other columns stay, but for
    those named like an added one or ``vector``. ``code`` has two hexadecimal digits for each
    part; ``error`` is the squared distance between the vector and what its code stands
    for, in integer steps of 1/256. Rows without an id or with an unusable vector
    are left out, and so are vectors of another length than the one with the
    smallest id, which must be a multiple of 16. Without any vector the codebooks are empty.
    """
    vectors = vectors.select([c for c in vectors.columns if c not in ("code", "error", "vector")])
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumnRenamed("embedding", "vector")
    kept = [c for c in vectors.columns if c != "vector"]
    size = vectors.agg(F.min(F.struct("vec_id", F.size("vector").alias("size"))).alias("first")).first()["first"]
    if size is None:
        none = vectors.where(F.lit(False)).select(*kept, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((PARTS, 0, 0), np.int64)
    if size["size"] % PARTS:
        raise ValueError(f"vectors of {size['size']} components can't be cut into {PARTS} equal parts")
    vectors = vectors.where(F.size("vector") == size["size"])
    books = first_codebooks(vectors)
    for _ in range(ROUNDS):
        books = moved(vectors, books)

    schema = vectors.select(*kept).schema.add("code", "string").add("error", "long")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NeighbourTree(book) for book in books]
        for batch in batches:
            numbers = _numbers(batch.column("vector"), size["size"])
            found = [tree.nearest(numbers[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(gap for _, gap in found)
            columns = [batch.column(n) for n in kept] + [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.mapInArrow(coded, schema), books
