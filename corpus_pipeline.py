"""Prepare a corpus for language-model training, from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before has kept, and
the folder of input tables. Its result is written as Parquet and read again as
the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.llm import decontaminate, line_dedup, near_dedup, packing, quality_rules
from skilldemand.llm.stages import split_likely, stored
from skilldemand.sources.tables import InputTables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.judge(docs).where("quality.kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that three or more documents share, in all but one of them."""
    kept = line_dedup.drop_shared_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    copies = stored(near_dedup.near_copies(docs).where("doc_id != class_id").select("doc_id"), "near-copies")
    few, rest = split_likely(docs, copies)
    return few.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(rest)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, InputTables(spark, root).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = InputTables(spark, root).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
