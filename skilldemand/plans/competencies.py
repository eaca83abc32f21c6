"""Jobs over competencies: the groups each competency name appears in, and merges.

Links are kept in long form, one ``(competency, group_id)`` row each; a
competency named by a third of all jobs is then many rows rather than one
huge array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import frequency as Q
from skilldemand.operators import tables as T
from skilldemand.plans.context import Analysis
from skilldemand.session import scratch_dir
from skilldemand.sources.warehouse import Warehouse

# Postings received before this instant form the first batch of the two-batch merge jobs.
BATCH_SPLIT = "2026-04-01 00:00:00"


def split_batches(a: Analysis, split_at: str = BATCH_SPLIT) -> tuple[DataFrame, DataFrame]:
    """Shredded postings received before ``split_at`` and from then on; the filter reaches the scan."""
    cut = F.lit(split_at).cast("timestamp")
    s = a.shredded
    return s.where(F.col("received_at") < cut), s.where(F.col("received_at") >= cut)


def merge_into_store(
    spark: SparkSession, table: str, existing: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store ``existing`` as ``table``, merge a batch onto the stored rows and publish the result.

    The existing rows are committed as one snapshot; ``merge`` receives the
    rows read back from it and its result is committed as the next snapshot,
    so the merge never overwrites the folder it reads. Returns the stored
    merged rows.
    """
    wh = Warehouse(spark, scratch_dir(spark, f"merge-{table}"))
    wh.commit({table: existing}, batch="existing")
    wh.commit({table: merge(wh.read(table))}, batch="merged")
    return wh.read(table)


def competency_groups(spark: SparkSession, root: str) -> DataFrame:
    """The sorted skill groups each competency name appears in."""
    return T.competency_groups(Analysis(spark, root).links)


def competency_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each competency's link to a group weighted by one over its number of groups."""
    return T.competency_weights(Analysis(spark, root).links)


def upsert_competencies(spark: SparkSession, root: str, mode: str = "union") -> DataFrame:
    """Competency links of the first batch merged with the second; weights over the result."""
    a = Analysis(spark, root)
    first, second = split_batches(a)
    batch = T.competency_links(second)
    merged = merge_into_store(
        spark, "competency_links", T.competency_links(first), lambda cur: T.upsert_competencies(cur, batch, mode)
    )
    return T.competency_weights(merged)


def upsert_competencies_replace(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`upsert_competencies`, a competency named in the second batch keeping only its links."""
    return upsert_competencies(spark, root, mode="replace")


def competency_spread(spark: SparkSession, root: str) -> DataFrame:
    """Competencies in exactly one skill group and in several."""
    counts = Analysis(spark, root).links.groupBy("competency").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("n") == 1).alias("single_skillgroup"),
        F.count_if(F.col("n") >= 2).alias("multiple_skillgroups"),
    )


def competency_ranking(spark: SparkSession, root: str, min_groups: int = 2, limit: int = 10) -> DataFrame:
    """Competencies shared by the most skill groups, with their per-group weight."""
    counts = Analysis(spark, root).links.groupBy("competency").agg(F.count(F.lit(1)).alias("skillgroup_count"))
    top = Q.ranked(
        counts.where(F.col("skillgroup_count") >= min_groups), [F.col("skillgroup_count").desc(), "competency"], limit
    )
    return top.select("rank", "competency", "skillgroup_count", T.link_weight(F.col("skillgroup_count")).alias("weight"))


def upsert_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs of the first batch merged with the second; the first valid posting of an id wins."""
    a = Analysis(spark, root)
    first, second = split_batches(a)
    batch = T.job_rows(T.winning_postings(second))
    merged = merge_into_store(
        spark, "jobs", T.job_rows(T.winning_postings(first)), lambda cur: T.upsert_jobs(cur, batch)
    )
    return merged.select("job_id", "group_id", "file", "pos", "n_competencies")


def upsert_skills(spark: SparkSession, root: str) -> DataFrame:
    """Job skills of the first batch merged with the second, each credited to its first posting."""
    a = Analysis(spark, root)
    first, second = split_batches(a)
    empty = spark.createDataFrame([], T.SKILLS_SCHEMA)
    batch = T.job_skills(second)
    merged = merge_into_store(
        spark, "skills", T.upsert_skills(empty, T.job_skills(first)), lambda cur: T.upsert_skills(cur, batch)
    )
    return merged.select("skill_key", "name", "first_job_id", "description")
