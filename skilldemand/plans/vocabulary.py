"""Jobs over the skill vocabulary: provenance, coverage, gaps and named edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import frequency as Q
from skilldemand.operators import tables as T
from skilldemand.plans.context import Analysis
from skilldemand.plans.taxonomy import band
from skilldemand.sources import taxonomy as TX

COVERAGE_CLASSES = ["both", "job_only", "hierarchy_only"]


def coverage_class(skills: DataFrame) -> Column:
    in_jobs = F.coalesce(F.col("in_job_data"), F.lit(False))
    in_tax = F.coalesce(F.col("found_in_hierarchy"), F.lit(False))
    return F.when(in_jobs & in_tax, "both").when(in_jobs, "job_only").otherwise("hierarchy_only")


def coverage(skills: DataFrame) -> DataFrame:
    """``skill_key, name, coverage`` for every skill."""
    return skills.select("skill_key", "name", coverage_class(skills).alias("coverage"))


def skill_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every skill classed as in both postings and taxonomy, postings only, or taxonomy only."""
    return coverage(Analysis(spark, root).skills)


def coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of each coverage class, empty classes included, and the total."""
    c = coverage(Analysis(spark, root).skills)
    counts = c.agg(
        *[F.count_if(F.col("coverage") == k).alias(k) for k in COVERAGE_CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    return counts.unpivot([], COVERAGE_CLASSES + ["total"], "coverage", "count")


def coverage_samples(spark: SparkSession, root: str, per_class: int = 10) -> DataFrame:
    """The first names of each coverage class in binary order."""
    c = coverage(Analysis(spark, root).skills)
    w = Window.partitionBy("coverage").orderBy("name", "skill_key")
    return (
        c.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_class)
        .select("coverage", "rank", "skill_key", "name")
    )


def skill_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Skills counted by where they came from."""
    s = Analysis(spark, root).skills
    source = (
        F.when(F.col("origin") == "job", "Job-extracted").when(F.col("origin") == "hierarchy", "Hierarchy").otherwise("Other")
    )
    return s.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("count"))


def tag_skill_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Each job skill marked as from postings and, if so, whether the taxonomy knows it."""
    a = Analysis(spark, root)
    keys = T.job_skills(a.core).select("skill_key")
    tagged = T.tag_skill_provenance(keys.withColumn("in_job_data", F.lit(False)), keys, TX.node_keys(a.edges))
    return tagged.select("skill_key", "in_job_data", "found_in_hierarchy")


def upsert_taxonomy_skills(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy nodes that no job skill matches, as new skill rows."""
    a = Analysis(spark, root)
    existing = T.job_skills(a.core).select("skill_key")
    return T.upsert_taxonomy_skills(existing, a.edges).select("skill_key", "name", "is_parent_skill", "description")


def taxonomy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Demanded skills the taxonomy lacks, with their demand."""
    a = Analysis(spark, root)
    gaps = coverage(a.skills).where(F.col("coverage") == "job_only").select("skill_key")
    return Q.direct_frequency(a.mentions).join(gaps, "skill_key", "left_semi").select(
        "skill_key", "direct_frequency", "job_count"
    )


def named_edges_of(edges: DataFrame, skills: DataFrame) -> DataFrame:
    """Stored edges with both endpoints resolved to display names."""
    names = skills.select("skill_key", "name")
    p = names.select(F.col("skill_key").alias("parent_key"), F.col("name").alias("parent_skill"))
    c = names.select(F.col("skill_key").alias("child_key"), F.col("name").alias("child_skill"))
    return edges.join(p, "parent_key", "left").join(c, "child_key", "left").select(
        "parent_key", "child_key", "parent_skill", "child_skill", "weight", "source"
    )


def named_edges(spark: SparkSession, root: str) -> DataFrame:
    """Stored edges with display names."""
    a = Analysis(spark, root)
    return named_edges_of(a.first_edges, a.skills)


def top_edges_of(named: DataFrame, limit: int | None = 50) -> DataFrame:
    order = [F.col("weight").desc(), "parent_skill", "child_skill", "parent_key", "child_key"]
    return Q.ranked(named, order, limit)


def top_edges(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The heaviest stored edges with display names."""
    return top_edges_of(named_edges(spark, root), limit).select(
        "rank", "parent_skill", "child_skill", "weight", "source"
    )


def top_edges_per_band(spark: SparkSession, root: str, limit: int = 50, per_band: int = 10) -> DataFrame:
    """The top edges grouped by weight band, a few shown per band and the rest counted."""
    top = top_edges_of(named_edges(spark, root), limit).withColumn("band", band(F.col("weight")))
    w = Window.partitionBy("band").orderBy("rank")
    return (
        top.withColumn("band_rank", F.row_number().over(w).cast("int"))
        .withColumn("band_size", F.count(F.lit(1)).over(Window.partitionBy("band")))
        .where(F.col("band_rank") <= per_band)
        .select(
            "band",
            F.col("band_rank").alias("rank"),
            "parent_skill",
            "child_skill",
            "weight",
            (F.col("band_size") - F.least(F.col("band_size"), F.lit(per_band))).cast("bigint").alias("n_more"),
        )
    )
