"""Remove long passages that an earlier document already holds.

Every window of 50 consecutive words is an edge of a de Bruijn graph over the
corpus. Windows that follow each other and share their smallest 25-word run
(the anchor) form a path, and only paths travel through Spark:

1. Each document becomes a list of paths: anchor, hash of the whole path, and
   the document's coordinates.
2. An anchor that always lies on the same path doesn't branch, so all windows
   of that path occur in the same documents, and one row decides them all.
3. Where an anchor lies on different paths, each different path is compacted to
   its first document. Later copies are decided by it.
4. What is left, the first copies of branching paths, is verified window by
   window at its source coordinates.

Hashes have 64 bits. A window shares its anchor with every equal window,
because the anchor depends on the window's own words alone, so no repeat of
``window`` words is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.stages import rewrite, split_likely, stored
from skilldemand.llm.texts import Words, mix, runs, signed, slices

WINDOW = 50
_INDEX_BITS = np.uint64(28)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_paths(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """The paths of some texts: row, first window, number of windows, anchor, path hash."""
    words = Words(texts)
    hashes = words.hashes()
    whole = runs(hashes, window)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    short = (window + 1) // 2
    anchors = runs(hashes, short)
    places = np.arange(len(anchors), dtype=np.uint64)
    lowest = sliding_min((anchors >> _INDEX_BITS) << _INDEX_BITS | places, window - short + 1)
    at = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), words.counts())[: len(whole)]
    inside = np.arange(len(whole)) + window <= words.first[1:][row]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(starts)
    reach = np.append(first[1:], len(whole))
    count = np.add.reduceat(inside.astype(np.int64), first) if len(first) else reach[:0]
    last = first + count - 1
    path = mix(whole[first] * np.uint64(3) + whole[last] * np.uint64(5) + count.astype(np.uint64))
    return row[first], first - words.first[row[first]], count, anchors[at[first]], path


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of each document that also start in one with a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` (index of the first window's first word) and
    ``count`` (how many consecutive windows).
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, start, count, anchor, path = word_paths(batch.column("text"), window)
            ids = batch.column("doc_id").take(pa.array(row))
            columns = [ids, pa.array(start, pa.int32()), pa.array(count, pa.int32()), signed(anchor), signed(path)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "count", "anchor", "path"])

    rows = stored(texts.mapInArrow(paths, "doc_id long, start int, count int, anchor long, path long"), "paths")
    anchors = rows.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        (F.min("path") != F.max("path")).alias("branches"),
    )
    # Written first, so that Spark can split the other side of the join where an anchor is very common.
    anchors = stored(anchors.where("first_doc < last_doc").drop("last_doc"), "anchors")
    shared = stored(rows.join(anchors, "anchor"), "shared-paths")

    branching = shared.where("branches").drop("first_doc", "branches")
    origins = stored(branching.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc")), "path-origins")
    branching = branching.join(origins, ["anchor", "path"])
    decided = shared.where("NOT branches").select("doc_id", "start", "count", "first_doc")
    decided = decided.unionByName(branching.select("doc_id", "start", "count", "first_doc"))

    unsure = branching.where("doc_id = first_doc").groupBy("doc_id")
    unsure = unsure.agg(F.collect_set(F.struct("start", "count")).alias("spans"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            whole = runs(words.hashes(), window)
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            start, count = (a.to_numpy().astype(np.int64) for a in spans.flatten().flatten())
            at = np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            row = np.repeat(row, count)
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(at, pa.int32())]
            columns.append(signed(whole[words.first[row] + at]))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "words"])

    needed, _ = split_likely(texts, unsure)
    needed = needed.join(unsure.hint("shuffle_hash"), "doc_id")
    windows = stored(needed.mapInArrow(verified, "doc_id long, start int, words long"), "windows")
    common = windows.groupBy("words").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    common = stored(common.where("first_doc < last_doc").drop("last_doc"), "shared-windows")
    found = windows.join(common, "words").select("doc_id", "start", F.lit(1).alias("count"), "first_doc")
    return decided.unionByName(found).where("first_doc < doc_id").drop("first_doc")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (unique; exact copies of a row are harmless) and
    ``text``. The result has all its columns, with ``text`` holding the words
    that stay joined by one space, and ``n_words`` and ``n_removed``. A null
    text counts as empty and becomes an empty one; a text of fewer than
    ``window`` words, or one without ``doc_id``, loses nothing.
    """
    spans = repeated_windows(docs, window).groupBy("doc_id")
    spans = spans.agg(F.collect_list(F.struct("start", "count")).alias("_repeats"))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = Words(batch.column("text"))
        counts, removed, kept = words.counts(), [], []
        for row, repeats in enumerate(batch.column("_repeats")):
            stays = None
            if repeats.is_valid:
                start, count = (a.to_numpy() for a in repeats.values.flatten())
                steps = np.zeros(counts[row] + 1, np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, start + count + window - 1, -1)
                stays = np.cumsum(steps[:-1]) == 0
            removed.append(0 if stays is None else int((~stays).sum()))
            kept.append(words.joined(row, stays).decode())
        return {"text": pa.array(kept, pa.string()), "n_words": pa.array(counts), "n_removed": pa.array(removed, pa.int64())}

    return rewrite(docs, spans, cut, {"n_words": "long", "n_removed": "long"})
