"""Whole uploaded posting files in their envelopes.

A file body is one JSON value. The accepted envelopes are a list of postings,
a list of pages (each a list of postings), a list of ``{"data": [...]}`` pages,
a lone posting, or a bare ``{"data": [...]}`` object. By default only the first
page is read and a bare data object counts as one posting, as the original
loader did; ``all_pages=True`` unwraps every page.

Each file is one row, so files scale by count; very large inputs belong in
JSON-lines form, which splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.functions import variant as V
from skilldemand.operators.extract import shred_values

def _empty() -> F.Column:
    return F.array().cast("array<variant>")


def _first_page_jobs(body: F.Column) -> F.Column:
    items = V.as_array(body)
    first = F.get(items, 0)
    return (
        F.when(body.isNull(), _empty())
        .when(items.isNotNull() & (F.size(items) > 0) & V.as_array(first).isNotNull(), V.as_array(first))
        .when(
            items.isNotNull() & (F.size(items) > 0) & V.is_object(first) & V.field(first, "$.data").isNotNull(),
            F.coalesce(V.as_array(V.field(first, "$.data")), _empty()),
        )
        .when(items.isNotNull(), items)
        .otherwise(F.array(body))
    )


def _has_data(x: F.Column) -> F.Column:
    return V.is_object(x) & V.field(x, "$.data").isNotNull()


def _all_pages_jobs(body: F.Column) -> F.Column:
    items = V.as_array(body)
    first = F.get(items, 0)
    return (
        F.when(body.isNull(), _empty())
        .when(
            items.isNotNull() & (F.size(items) > 0) & V.as_array(first).isNotNull(),
            F.flatten(F.transform(items, lambda p: F.coalesce(V.as_array(p), _empty()))),
        )
        .when(
            items.isNotNull() & (F.size(items) > 0) & _has_data(first),
            F.flatten(
                F.transform(
                    items,
                    lambda p: F.when(_has_data(p), F.coalesce(V.as_array(V.field(p, "$.data")), _empty())).otherwise(
                        _empty()
                    ),
                )
            ),
        )
        .when(items.isNotNull(), items)
        .when(V.is_object(body) & V.as_array(V.field(body, "$.data")).isNotNull(), V.as_array(V.field(body, "$.data")))
        .otherwise(F.array(body))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """``file, received_at, body_v, parsed``: each body parsed once."""
    return files.select(
        "file", "received_at", V.parse(F.col("body")).alias("body_v")
    ).withColumn("parsed", F.col("body_v").isNotNull())


def failed_files(files: DataFrame) -> DataFrame:
    """Files whose body is empty or not valid JSON: ``file, received_at, reason``."""
    return (
        files.select("file", "received_at", "body")
        .where(V.parse(F.col("body")).isNull())
        .select(
            "file",
            "received_at",
            F.when(F.length(F.trim("body")) == 0, "empty").otherwise("unparsable").alias("reason"),
        )
    )


def read_posting_files(files: DataFrame, all_pages: bool = False) -> DataFrame:
    """One shredded row per posting found in the files, ``pos`` numbering them per file.

    Output has the columns of :func:`skilldemand.operators.extract.shred_postings`
    (``file, pos, received_at, job_id, status, skill_keys, competencies,
    posted_at, doc_hash``).
    """
    unwrap = _all_pages_jobs if all_pages else _first_page_jobs
    parsed = parse_files(files).where("parsed")
    items = parsed.select(
        "file", "received_at", F.posexplode(unwrap(F.col("body_v"))).alias("pos", "v")
    ).withColumn("pos", F.col("pos").cast("bigint"))
    items = items.withColumn("is_obj", V.is_object(F.col("v"))).withColumn(
        "doc_hash", F.sha2(F.to_json("v"), 256)
    )
    return shred_values(items).drop("v", "is_obj")


def read_postings(files: DataFrame, all_pages: bool = False) -> DataFrame:
    """``file, pos, job_id, status`` for every posting in the files."""
    return read_posting_files(files, all_pages).select("file", "pos", "job_id", "status")
