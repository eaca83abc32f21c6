"""The text operators applied to the tables of a folder.

Each query takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.llm import (
    decontaminate,
    filter_audit,
    html_text,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    substring_dedup,
    vector_codes,
)
from skilldemand.llm.stages import stored
from skilldemand.operators.joins import join_dimension
from skilldemand.sources.tables import InputTables


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once passages of an earlier one are cut: word counts and a digest."""
    kept = substring_dedup.remove_repeats(InputTables(spark, root).table("documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once lines that many documents share are dropped: line counts and a digest."""
    kept = line_dedup.drop_shared_lines(InputTables(spark, root).table("documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest document that it is a near copy of, directly or through others."""
    return near_dedup.near_copies(InputTables(spark, root).table("documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of at most 1024, one row per piece."""
    return packing.pack(InputTables(spark, root).table("documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from four fifths of them; the others are held out."""
    docs = InputTables(spark, root).table("documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _remainder(5) == 0)
    model = language_id.learn(docs.where("NOT held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three quarters of the labels; the others are held out."""
    tables = InputTables(spark, root)
    docs = tables.table("documents").select("doc_id", "text")
    model = quality_model.learn(docs, tables.table("labels").where(_remainder(4) != 2))
    scored = quality_model.score(docs.withColumn("held_out", _remainder(4) == 2), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind the quality rules for each document, and whether the rules keep it."""
    judged = quality_rules.judge(InputTables(spark, root).table("documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page."""
    found = html_text.extract(InputTables(spark, root).table("pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    tables = InputTables(spark, root)
    return decontaminate.leaks(tables.table("documents"), tables.table("benchmark"))


def vector_codes_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as 16 bytes, with its error, that of all embeddings of its label, and a digest of the codebooks."""
    vectors = InputTables(spark, root).table("embeddings").select("vec_id", "embedding", "label")
    codes, books = vector_codes.compress(vectors)
    codes = stored(codes.withColumn("label", F.to_json(F.array("label"))), "vector-codes")
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_dimension(codes, errors, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of applying them."""
    tables = InputTables(spark, root)
    return filter_audit.audit(tables.table("documents"), tables.table("labels"))
