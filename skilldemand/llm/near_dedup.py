"""Find documents that are near copies of each other, counting how often each word run occurs.

Documents are multisets of five-word runs. Weighted minimum hashes band them:
two documents of similarity 0.8 meet in some band but for one pair in 40,000.
Within a band, a document is first compared with the one that meets most others,
the likely original, which joins most of a group of n copies in about n
comparisons. Members of a band may then still be in different classes. Those that
have one of their rarest word runs in common are compared with each other, so
that copies which resemble only other copies are found too. Each comparison counts
the real overlap of the two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.bag_min_hash import signatures
from skilldemand.llm.components import components
from skilldemand.llm.stages import split_likely, stored
from skilldemand.llm.texts import Words, mix, runs, signed, slices

RUN = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4


def run_counts(texts: pa.Array, length: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the different word runs of each text, and a hash of each whole text's words.

    A text with fewer words than ``length`` has one run, all its words.
    """
    words = Words(texts)
    counts = words.counts()
    hashes = words.hashes()
    row = np.repeat(np.arange(len(texts)), counts)
    place = (np.arange(len(hashes)) - words.first[row]).astype(np.uint64)
    placed = np.append(mix(hashes ^ mix(place + np.uint64(1))), np.uint64(0))
    whole = np.where(counts > 0, np.add.reduceat(placed, words.first[:-1]), np.uint64(0)) if len(texts) else placed[:0]
    parts = runs(hashes, length)
    inside = np.arange(len(parts)) + length <= words.first[1:][row[: len(parts)]]
    short = np.flatnonzero((counts > 0) & (counts < length))
    row = np.append(row[: len(parts)][inside], short)
    parts = np.append(parts[inside], whole[short])
    order = np.lexsort((parts, row))
    row, parts = row[order], parts[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (parts[1:] != parts[:-1]))[: len(row)])
    return row[new], parts[new], np.diff(np.append(new, len(row))), whole


def banded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` (a hash of all words in order), ``runs`` (how many) and ``bands``, for documents with a word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, run, count, whole = run_counts(batch.column("text"))
            made = signatures(row, run, count, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), made.shape[:2])
            for part in range(ROWS):
                keys = mix(keys * np.uint64(3) + made[:, :, part])
            filled = np.isin(np.arange(batch.num_rows), row)
            lists = pa.FixedSizeListArray.from_arrays(signed(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
            total = pa.array(np.bincount(row, count, batch.num_rows).astype(np.int64))
            columns = [batch.column("doc_id"), signed(whole), total, lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "runs", "bands"]).filter(pa.array(filled))

    return docs.mapInArrow(hashed, "doc_id long, words long, runs long, bands array<long>")


def band_members(distinct: DataFrame) -> DataFrame:
    """``band``, ``doc`` and ``runs`` for each band that several documents share, from ``doc``, ``runs`` and ``bands``."""
    spread = distinct.select("doc", "runs", F.explode("bands").alias("band"))
    sizes = spread.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return stored(spread.join(stored(sizes, "bands"), "band"), "band-members")


def candidates(met: DataFrame) -> DataFrame:
    """Pairs (``doc``, ``hub``) to compare first: at most one per document and band."""
    reach = met.groupBy("doc").agg(F.sum("size").alias("reach"))
    met = met.join(reach, "doc")
    hubs = met.groupBy("band").agg(F.max(F.struct("reach", (-F.col("doc")).alias("doc"))).alias("hub"))
    hubs = stored(hubs.select("band", (-F.col("hub.doc")).alias("hub")), "hubs")
    return met.join(hubs, "band").where("doc != hub").select("doc", "hub").distinct()


def unsettled(met: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc`` and ``class`` of the documents that share a band with a document of another class."""
    # In a band of two, the pair has been compared.
    met = met.where("size > 2").join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    met = stored(met.select("band", "doc", F.coalesce("root", "doc").alias("class")), "band-classes")
    mixed = met.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return met.join(mixed.select("band"), "band", "left_semi").select("doc", "class").distinct()


def rarest_runs(texts: DataFrame, least: float) -> DataFrame:
    """``doc``, ``size``, ``run`` and ``place`` of the rarest word runs of each text, as many as it takes.

    Runs are in one order for all texts, by how many texts hold them; ``place`` counts
    from 1, and ``size`` counts all runs of the text. Each further use of a run in a text is a run
    of its own, so texts are sets here. Two texts of similarity ``least`` or more
    have one of the listed runs in common; runs that no other text holds are counted but not listed.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, run, count, _ = run_counts(batch.column("text"))
            use = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, run = np.repeat(row, count), np.repeat(run, count)
            size = np.bincount(row, minlength=batch.num_rows)
            columns = [batch.column("doc").take(pa.array(row)), pa.array(size[row]), signed(mix(run + mix(use.astype(np.uint64))))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "size", "run"])

    runs = stored(texts.mapInArrow(listed, "doc long, size long, run long"), "runs")
    held = runs.groupBy("run").agg(F.count("*").alias("held")).where("held > 1")
    lists = runs.join(held, "run").groupBy("doc", "size").agg(F.sort_array(F.collect_list(F.struct("held", "run"))).alias("runs"))
    alone = F.col("size") - F.size("runs")
    needed = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    lists = lists.withColumn("alone", alone).withColumn("runs", F.slice("runs", F.lit(1), F.greatest(needed - alone, F.lit(0)).cast("int")))
    return lists.select("doc", "size", "alone", F.posexplode("runs").alias("at", "entry")).select(
        "doc", "size", "entry.run", (F.col("alone") + F.col("at") + 1).alias("place")
    )


def across_classes(texts: DataFrame, classes: DataFrame, tested: DataFrame, least: float) -> DataFrame:
    """Pairs (``doc``, ``hub``) of different classes that may have a similarity of ``least``, but for ``tested`` ones.

    ``classes`` has the ``doc`` and ``class`` to look at. Of two texts that similar,
    the shorter one has a run in common with the other among its very rarest. Where
    that run stands in both says how much the texts can share at most; this rules out
    nearly all pairs that only a common passage brings together.
    """
    needed, _ = split_likely(texts.withColumnRenamed("doc_id", "doc"), classes, "doc")
    runs = stored(rarest_runs(needed.join(classes, "doc", "left_semi"), least).join(classes, "doc"), "rarest-runs")
    both = 2 * least / (1 + least)
    first = runs.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * both - 1e-9) + 1)
    other = runs.select("run", *[F.col(name).alias(f"other_{name}") for name in ("doc", "size", "place", "class")])
    sizes = F.col("size") + F.col("other_size")
    pairs = first.join(other, "run").where(
        (F.col("class") != F.col("other_class"))
        & ((F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("doc") < F.col("other_doc"))))
        & (F.col("size") >= least * F.col("other_size") - 1e-9)
        & (F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) + 1 >= both / 2 * sizes - 1e-9)
    )
    pairs = pairs.select(F.least("doc", "other_doc").alias("doc"), F.greatest("doc", "other_doc").alias("hub")).distinct()
    tested = tested.select(F.least("doc", "hub").alias("doc"), F.greatest("doc", "hub").alias("hub"))
    return pairs.join(tested, ["doc", "hub"], "left_anti")


def similar(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose texts have a weighted Jaccard similarity of at least ``least``."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, run, count, _ = run_counts(pa.concat_arrays([batch.column("text"), batch.column("hub_text")]))
            total = np.bincount(row, count, 2 * batch.num_rows)
            pair = row % batch.num_rows
            order = np.lexsort((run, pair))
            pair, run, count = pair[order], run[order], count[order]
            both = np.flatnonzero((pair[1:] == pair[:-1]) & (run[1:] == run[:-1]))
            shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), batch.num_rows)
            alike = shared >= least * (total[: batch.num_rows] + total[batch.num_rows :] - shared)
            yield batch.select(["doc", "hub"]).filter(pa.array(alike))

    ids = pairs.select(F.explode(F.array("doc", "hub")).alias("doc_id"))
    needed, _ = split_likely(texts, ids)
    first = pairs.join(needed.withColumnRenamed("doc_id", "doc"), "doc")
    second = needed.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    return first.join(second, "hub").select("doc", "hub", "text", "hub_text").mapInArrow(compared, "doc long, hub long")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` for each document: near copies share the smallest ``doc_id`` among them.

    ``docs`` has ``doc_id`` (unique; exact copies of a row count once) and
    ``text``. Classes are linked by pairs whose multisets of five-word runs have
    a weighted Jaccard similarity of at least ``similarity``. Documents of the
    same words in the same order are always together; a null text or one
    without words is alone. Rows without ``doc_id`` are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    marked = stored(banded(texts), "signatures")
    distinct = marked.groupBy("words").agg(F.min("doc_id").alias("doc"), F.first("runs").alias("runs"), F.first("bands").alias("bands"))
    distinct = stored(distinct, "distinct-texts")
    met = band_members(distinct)
    pairs = stored(candidates(met), "pairs")
    roots = components(similar(texts, pairs, similarity))
    classes = stored(unsettled(met, roots), "unsettled")
    rest = stored(across_classes(texts, classes, pairs, similarity), "pairs-across-classes")
    roots = components(roots.toDF("doc", "hub").unionByName(similar(texts, rest, similarity)))
    members = marked.select("doc_id", "words").join(distinct.select("words", "doc"), "words")
    members = members.join(roots, members.doc == roots.node, "left").select("doc_id", F.coalesce("root", "doc").alias("class_id"))
    moved = members.where("doc_id != class_id").distinct()
    return texts.select("doc_id").distinct().join(moved, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
