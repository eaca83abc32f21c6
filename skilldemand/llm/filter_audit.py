"""What filters of a corpus do to each other: which documents each removes in every order of applying them.

A document is described by the letters of the filters that it fails. Which filter
removes it, in any order, follows from these letters alone, so documents are
counted by letters first and the orders are worked out on the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.byte_scan import Scan
from skilldemand.llm.stages import stored
from skilldemand.llm.texts import slices

# A: under 200 words. B: fewer than half of the words are different. C: over 2 % capitals.
# D: has a symbol of markup. E: a document with a smaller id has the same text.
FILTERS = "ABCDE"


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the letters of the filters that each document fails (``fails``).

    ``docs`` has ``doc_id``, ``text`` (null: empty) and ``source``, which becomes
    ``part`` (null: empty). Rows that repeat an id are judged on their own, and none
    of them is a copy of another. A row without an id is never a copy.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scan = Scan(batch.column("text"))
            failed = [
                scan.words < 200,
                100 * scan.different < 50 * scan.words,
                100 * scan.capitals > 2 * scan.characters,
                scan.symbols > 0,
            ]
            letters = np.full(batch.num_rows, "", "U4")
            for letter, rows in zip(FILTERS, failed, strict=False):
                letters = np.where(rows, np.char.add(letters, letter), letters)
            columns = [*(batch.column(n) for n in ("doc_id", "part", "digest")), pa.array(letters, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "digest", "fails"])

    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text", F.unhex(F.sha2(text, 256)).alias("digest"))
    found = read.mapInArrow(scanned, "doc_id long, part string, digest binary, fails string")
    return found


def mark_copies(found: DataFrame) -> DataFrame:
    """Add the letter E to documents whose ``digest`` occurs with a smaller ``doc_id``.

    The first document of each text is joined by id, so that a text with very many
    copies is spread over all tasks.
    """
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit("").alias("copy"))
    marked = found.join(first, ["doc_id", "digest"], "left")
    copy = F.when(F.col("doc_id").isNull(), "").otherwise(F.coalesce("copy", F.lit("E")))
    return marked.select("doc_id", "part", F.concat("fails", copy).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with what the step's filter does there.

    ``kept`` and ``removed`` count documents after and in this step; ``redundant``
    those that fail the filter but were removed before, ``unique_fails`` those that
    fail no other filter. ``good_lost`` and ``toxic_lost`` count removed documents
    that ``labels`` (``doc_id``, ``quality``, ``toxic``) marks with 1; of several labels
    of a document, one such is enough. ``shapley`` sums what the filter removes over
    all orders. Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = mark_copies(stored(failures(docs), "filter-failures")).join(marks, "doc_id", "left")
    counts = judged.groupBy("part", "fails").agg(
        F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    groups = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("groups"))
    orders = ["".join(letters) for letters in permutations(FILTERS)]
    steps = groups.select("part", "groups", F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))

    def total(where, value=lambda group: group["docs"]):
        return F.aggregate(F.filter("groups", where), F.lit(0).cast("long"), lambda sum_, group: sum_ + value(group))

    def passes(group, letters):
        return F.call_function("translate", group["fails"], letters, F.lit("")) == group["fails"]

    def fails(group):
        return F.contains(group["fails"], F.col("letter"))

    def removed(group):
        return fails(group) & passes(group, F.col("before"))

    # A document is removed by each of the filters that it fails in an equal share of all orders.
    share = F.lit(factorial(len(FILTERS)))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda g: passes(g, F.concat("before", "letter"))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: fails(g) & ~passes(g, F.col("before"))).alias("redundant"),
        total(lambda g: g["fails"] == F.col("letter")).alias("unique_fails"),
        total(removed, lambda g: g["good"]).alias("good_lost"),
        total(removed, lambda g: g["toxic"]).alias("toxic_lost"),
        total(fails, lambda g: g["docs"] * (share / F.length(g["fails"])).cast("long")).alias("shapley"),
    )
