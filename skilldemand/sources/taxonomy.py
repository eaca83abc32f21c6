"""The weighted skill taxonomy: parent to children lists.

Input rows are ``pos, source, parent, children ARRAY<STRUCT<child, weight>>``.
The taxonomy is a dimension table of fixed size; it does not grow with the
postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def taxonomy_edges(taxonomy: DataFrame, weighted: bool = True) -> DataFrame:
    """Flatten the lists into ``edge_pos, source, parent, child, weight``.

    ``edge_pos`` numbers every list element from 1 in order of the list's
    ``pos`` and the element's index. A missing weight, or unweighted mode,
    gives 1.0. Repeats, self-edges and case variants are all kept.

    The running offset is a window over the lists only (about a thousand rows,
    bounded by the taxonomy, not by the data), so its single ordered partition
    stays small.
    """
    lists = taxonomy.select("pos", "source", "parent", F.coalesce("children", F.array()).alias("children"))
    offsets = lists.withColumn(
        "offset",
        F.coalesce(
            F.sum(F.size("children")).over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    edges = offsets.select(
        "pos", "offset", "source", "parent", F.posexplode("children").alias("idx", "c")
    )
    weight = F.coalesce(F.col("c.weight").cast("double"), F.lit(1.0)) if weighted else F.lit(1.0)
    return edges.select(
        (F.col("offset") + F.col("idx") + 1).cast("bigint").alias("edge_pos"),
        "source",
        "parent",
        F.col("c.child").alias("child"),
        weight.alias("weight"),
    )


def edge_keys(edges: DataFrame) -> DataFrame:
    """Distinct ``parent_key, child_key`` pairs: lower-cased, untrimmed names."""
    return edges.select(
        F.lower("parent").alias("parent_key"), F.lower("child").alias("child_key")
    ).distinct()


def end_keys(keys: DataFrame) -> DataFrame:
    """Every ``parent_key`` and ``child_key`` once, as ``skill_key``."""
    return keys.select(F.explode(F.array("parent_key", "child_key")).alias("skill_key")).distinct()


def node_keys(edges: DataFrame) -> DataFrame:
    """Every taxonomy node key, parent or child."""
    return end_keys(edge_keys(edges))


def first_edges(edges: DataFrame) -> DataFrame:
    """One edge per key pair, the first in edge order keeping its weight and source.

    Output ``parent_key, child_key, weight, source, edge_pos``. A partial
    min-aggregate per pair, so a pair restated many times costs nothing extra.
    """
    keyed = edges.select(
        F.lower("parent").alias("parent_key"),
        F.lower("child").alias("child_key"),
        F.struct("edge_pos", "weight", "source").alias("e"),
    )
    return keyed.groupBy("parent_key", "child_key").agg(F.min("e").alias("e")).select(
        "parent_key", "child_key", "e.weight", "e.source", "e.edge_pos"
    )
