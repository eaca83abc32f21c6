"""Jobs over posting lines and uploaded posting files: validation and extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import tables as T
from skilldemand.plans.context import Analysis
from skilldemand.session import scratch_dir
from skilldemand.sources import posting_files as PF


def validate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every posting line with its validation status and job id."""
    return X.validate_postings(Analysis(spark, root).shredded)


def posting_skills(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's distinct normalised string skills."""
    return X.posting_skills(Analysis(spark, root).shredded)


def skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Which skills each accepted job names, counting each job once."""
    return X.skill_mentions(Analysis(spark, root).shredded)


def posting_competencies(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's competency items with their position and name."""
    return X.posting_competencies(Analysis(spark, root).shredded)


def competency_details(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted posting, each named competency's skills, level, summary and relevance."""
    return X.competency_details(Analysis(spark, root).shredded).select(
        "file", "pos", "job_id", "competency", "skills", "sfia_level", "summary", "relevance"
    )


def sfia_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each job's competencies mapped to their proficiency levels."""
    return X.sfia_levels(Analysis(spark, root).shredded)


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of uploaded files (first page of each), validated.

    Files that do not parse are reported, with the reason, as JSON in a folder
    named ``unreadable-files-…`` under the checkpoint root.
    """
    files = Analysis(spark, root).inputs.posting_files()
    PF.failed_files(files).write.json(scratch_dir(spark, "unreadable-files"))
    return PF.read_postings(files)


def read_postings_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """Postings of uploaded files, every page unwrapped, validated."""
    return PF.read_postings(Analysis(spark, root).inputs.posting_files(), all_pages=True)


def failed_posting_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded files that are empty or not valid JSON."""
    return PF.failed_files(Analysis(spark, root).inputs.posting_files())


def repeated_job_ids(spark: SparkSession, root: str) -> DataFrame:
    """Job ids posted more than once, how many versions, and which posting counts."""
    core = Analysis(spark, root).core
    ok = core.where(F.col("status") == "ok").select("job_id", "file", "pos", "received_at", "doc_hash").distinct()
    return (
        ok.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.count_distinct("doc_hash").alias("n_versions"),
            F.min(X.posting_order()).alias("w"),
        )
        .where(F.col("n_postings") >= 2)
        .select("job_id", "n_postings", "n_versions", F.col("w.file").alias("file"), F.col("w.pos").alias("pos"))
    )


def build_skill_groups(spark: SparkSession, root: str) -> DataFrame:
    """One portfolio skill group per accepted job."""
    return T.build_skill_groups(T.winning_postings(Analysis(spark, root).shredded))


def job_skill_preview(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """A few jobs with their skill count and first five skills."""
    groups = build_skill_groups(spark, root)
    return (
        groups.orderBy("group_id")
        .limit(limit)
        .select(
            F.col("group_id").alias("job_id"),
            F.size("skill_keys").cast("int").alias("skills_count"),
            F.slice("skill_keys", 1, 5).alias("first_skills"),
        )
    )


def top_skills_per_competency(spark: SparkSession, root: str, per_competency: int = 5) -> DataFrame:
    """For each competency name, the skills most often required under it.

    Counts are aggregated to (competency, skill) before ranking, so a
    competency named by a third of all jobs still ranks only its distinct
    skills; the row-number filter is planned as a per-group top-k.
    """
    winners = first_winners_with_competencies(Analysis(spark, root).shredded)
    pairs = winners.select("job_id", F.explode(X.named_competencies(F.col("competencies"))).alias("c")).select(
        "job_id", F.col("c.name").alias("competency"), F.explode("c.skill_keys").alias("skill_key")
    )
    counts = pairs.groupBy("competency", "skill_key").agg(F.count(F.lit(1)).alias("jobs"))
    w = Window.partitionBy("competency").orderBy(F.col("jobs").desc(), F.col("skill_key"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_competency)
        .select("competency", "rank", "skill_key", "jobs")
    )


def first_winners_with_competencies(shredded: DataFrame) -> DataFrame:
    return X.first_ok_postings(shredded, "competencies")
