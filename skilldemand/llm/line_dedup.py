"""Drop lines that many documents share, keeping them in one document.

The distinct lines found in enough documents are numbered by a minimal perfect
hash, in shards of bounded size. A shard is a few arrays: fingerprints, document
counts and the document that keeps the line. Documents send their line hashes
past the arrays of each shard; no line is joined with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.perfect_hash import Lookup, build
from skilldemand.llm.stages import rewrite, stored
from skilldemand.llm.texts import WHITE_SPACE, signed, slices

MIN_CHARS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 1 << 16
# Each shard's arrays are read in this many places, so that the documents
# holding one very common line don't all meet in one task.
COPIES = 16


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """16 bytes for a line's key: stripped and in lower case (ASCII only). None if it is too short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``high`` and ``low`` (the hash's halves) for each different line of a document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                lines = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                found += lines
                counts.append(len(lines))
            halves = np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            columns = [ids, signed(halves[:, 0].copy()), signed(halves[:, 1].copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "high", "low"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(hashed, "doc_id long, high long, low long")


def index_shards(lines: DataFrame, shard: Column) -> DataFrame:
    """One row per shard: the bit arrays of its perfect hash and the arrays that it numbers."""

    def shard_arrays(key: tuple, table: pa.Table) -> pa.Table:
        high, low, count, keeper = (table.column(c).to_numpy() for c in ("high", "low", "documents", "keeper"))
        high, low = high.view(np.uint64), low.view(np.uint64)
        levels, numbers = build(high, low)
        order = np.argsort(numbers)
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()),
                "levels": pa.array([levels], pa.list_(pa.binary())),
                "fingerprints": [low[order].tobytes()],
                "documents": [np.minimum(count[order], 2**31 - 1).astype(np.int32).tobytes()],
                "keepers": [keeper[order].tobytes()],
            }
        )

    schema = "shard int, levels array<binary>, fingerprints binary, documents binary, keepers binary"
    return lines.withColumn("shard", shard).groupBy("shard").applyInArrow(shard_arrays, schema)


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines each document loses: ``doc_id`` and ``line``, the first half of the line's hash."""
    lines = stored(line_hashes(docs, min_chars), "lines")
    common = lines.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    common = stored(common.where(F.col("documents") >= min_documents), "common-lines")
    shards = common.count() // LINES_PER_SHARD + 1
    shard = F.pmod("high", F.lit(shards)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))
    index = index_shards(common, shard).withColumn("copy", copies)
    probes = lines.withColumn("shard", shard).withColumn("copy", F.pmod(F.hash("doc_id"), F.lit(COPIES)))
    met = index.unionByName(probes, allowMissingColumns=True)
    met = met.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("doc_id").asc_nulls_first())

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None
        for batch in batches:
            heads = np.flatnonzero(batch.column("levels").is_valid().to_numpy(zero_copy_only=False))
            for start, stop in zip([0, *heads], [*heads, batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if part.num_rows and part.column("levels")[0].is_valid:
                    lookup = Lookup(part.column("levels")[0].as_py())
                    prints, counts, keepers = (
                        np.frombuffer(part.column(c)[0].as_py(), kind)
                        for c, kind in (("fingerprints", np.uint64), ("documents", np.int32), ("keepers", np.int64))
                    )
                    shard_now = part.column("shard")[0].as_py()
                    part = part.slice(1)
                if lookup is None or not part.num_rows:
                    continue
                ids, high, low, own = (part.column(c).to_numpy() for c in ("doc_id", "high", "low", "shard"))
                number = lookup(high.view(np.uint64), low.view(np.uint64))
                drop = (number >= 0) & (own == shard_now) & (prints[number] == low.view(np.uint64))
                drop &= (counts[number] >= min_documents) & (keepers[number] != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(high[drop])], names=["doc_id", "line"])

    return met.mapInArrow(probed, "doc_id long, line long")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    r"""Drop the lines found in at least ``min_documents`` documents, but in the largest ``doc_id`` holding them.

    Texts are split at ``\n``. Lines are compared without ASCII white space at
    both ends and with A-Z in lower case; lines of fewer than ``min_chars`` code
    points always stay. ``docs`` has ``doc_id`` (unique) and ``text``; the
    result has all its columns and ``n_lines`` and ``n_dropped``. A null text
    stays null and counts as one empty line. A row without ``doc_id`` loses
    nothing.
    """
    dropped = shared_lines(docs, min_chars, min_documents).groupBy("doc_id")
    dropped = dropped.agg(F.collect_set("line").alias("_dropped"))

    def without(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, totals, gone = batch.column("text").to_pylist(), [], []
        for row, hashes in enumerate(batch.column("_dropped").to_pylist()):
            lines = (texts[row] or "").split("\n")
            totals.append(len(lines))
            if hashes:
                known = {(h & (1 << 64) - 1).to_bytes(8, "little") for h in hashes}
                lines = [x for x in lines if (line_hash(x.encode(), min_chars) or b"")[:8] not in known]
                texts[row] = "\n".join(lines)
            gone.append(totals[-1] - len(lines))
        return {"text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}

    return rewrite(docs, dropped, without, {"n_lines": "long", "n_dropped": "long"})
