"""Demand counts and rankings over posting lines and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import frequency as Q
from skilldemand.operators import graph as G
from skilldemand.plans.context import Analysis


def direct_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and distinct jobs per skill, without the taxonomy."""
    return Q.direct_frequency(Analysis(spark, root).mentions)


def ancestor_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every taxonomy ancestor of each mentioned skill with its number of simple upward paths."""
    return Analysis(spark, root).mentioned_paths()


def rollup_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Descendants' mentions per ancestor, once per path, and distinct jobs naming any descendant."""
    a = Analysis(spark, root)
    return Q.rollup_frequency(a.mentions, a.paths)


def rollup_frequency_by_descendant(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`rollup_frequency`, counting each descendant once however many paths reach it."""
    a = Analysis(spark, root)
    return Q.rollup_frequency(a.mentions, a.paths, count="descendants")


def skill_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per skill: direct mentions, mentions with taxonomy descendants, and demanding jobs."""
    return Analysis(spark, root).frequencies


def skill_frequencies_with_self(spark: SparkSession, root: str) -> DataFrame:
    """Skill frequencies keeping a mentioned skill's own mentions in its total and job count."""
    a = Analysis(spark, root)
    return Q.skill_frequencies(a.mentions, a.paths, include_self=True)


def frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the frequency table."""
    return Q.frequency_summary(Analysis(spark, root).frequencies)


def top_skills(spark: SparkSession, root: str, limit: int = 20, by: str = "total") -> DataFrame:
    """The skills most in demand counting their sub-skills."""
    a = Analysis(spark, root)
    return Q.top_skills(a.frequencies, a.skills, limit, by)


def skill_breakdown(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Top skills by total with their source label: job-extracted or taxonomy."""
    a = Analysis(spark, root)
    top = Q.top_skills(a.frequencies, a.skills, limit)
    return top.join(a.skills.select("skill_key", "origin"), "skill_key", "left").select(
        "rank",
        "skill_key",
        "name",
        F.col("direct_frequency").alias("direct_freq"),
        F.col("total_frequency").alias("total_freq"),
        "job_count",
        F.when(F.col("origin") == "job", "Job-extracted").otherwise("Hierarchy").alias("source"),
    )


def top_mentioned(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """Most-mentioned skills straight from mentions, with no taxonomy roll-up."""
    direct = Q.direct_frequency(Analysis(spark, root).mentions)
    out = Q.ranked(direct, [F.col("direct_frequency").desc(), F.col("skill_key")], limit)
    return out.select(
        "rank",
        "skill_key",
        F.col("skill_key").alias("name"),
        F.col("direct_frequency").alias("total_mentions"),
        F.col("job_count").alias("appears_in_jobs"),
    )


def mention_ratio(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Top skills by direct count with mentions per job, showing where roll-up replaced job counts."""
    a = Analysis(spark, root)
    top = Q.top_skills(a.frequencies, a.skills, limit, by="direct")
    per_job = F.coalesce(F.try_divide(F.col("direct_frequency").cast("double"), F.col("job_count")), F.lit(0.0))
    return top.select("rank", "skill_key", "name", "direct_frequency", "job_count", per_job.alias("per_job"))


def frequent_skills(spark: SparkSession, root: str, cap: int = 100, shown: int = 20) -> DataFrame:
    """For each frequency request, skills at or above its threshold among the top ``cap`` by total."""
    a = Analysis(spark, root)
    top = Q.top_skills(a.frequencies, a.skills, cap)
    requests = a.inputs.searches().where((F.col("kind") == "frequent") & F.col("threshold").isNotNull())
    # The candidate list is bounded by ``cap`` rows, so it is broadcast.
    hits = requests.join(F.broadcast(top), F.col("total_frequency") >= F.col("threshold"))
    return first_hits_per_request(hits, shown)


def first_hits_per_request(hits: DataFrame, shown: int) -> DataFrame:
    """The ``shown`` best-ranked hits of each request; planned as a per-group top-k."""
    w = Window.partitionBy("search_id").orderBy("rank")
    return (
        hits.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= shown)
        .select("search_id", "rank", "skill_key", "name", "direct_frequency", "total_frequency", "job_count")
    )


def taxonomy_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Skills that are their own ancestors, with the length of the shortest cycle."""
    return G.taxonomy_cycles(Analysis(spark, root).keys)
