"""How postings came in over time: every version of a job, and what each job board contributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.plans.context import Analysis
from skilldemand.session import staged


def posted_sets(lines: DataFrame) -> DataFrame:
    """``job_id, received_at, file, pos, skills`` of every ok posting line, once each, the skills in binary order."""
    posting = F.struct("job_id", *X.ORDER_COLUMNS, F.array_sort("skill_keys").alias("skills"))
    return lines.select(F.inline(X.only_when(X.is_ok(), F.array(posting)))).dropDuplicates(["job_id", "file", "pos"])


def changes(postings: DataFrame) -> DataFrame:
    """The postings whose skills differ from those of the job's posting before, with their ``version`` number."""
    by_job = Window.partitionBy("job_id").orderBy(*X.ORDER_COLUMNS)
    changed = postings.withColumn("before", F.lag("skills").over(by_job)).where(F.col("before").isNull() | (F.col("before") != F.col("skills")))
    return changed.drop("before").withColumn("version", F.row_number().over(by_job).cast("int"))


def merge_changes(stored: DataFrame, postings: DataFrame) -> DataFrame:
    """``stored`` changes with a later batch of postings merged in.

    A stored change stands for the postings up to the next one, so only jobs that the
    batch names are looked at again. A batch that was merged before changes nothing.
    """
    named = staged(postings.select("job_id").distinct(), "jobs-of-batch")
    again = stored.join(named, "job_id", "left_semi").drop("version")
    again = again.unionByName(postings).dropDuplicates(["job_id", "file", "pos"])
    return stored.join(named, "job_id", "left_anti").unionByName(changes(again))


def versions(changed: DataFrame) -> DataFrame:
    """Each version of a job with the time in which it was current, and how many skills it gained and lost."""
    by_job = Window.partitionBy("job_id").orderBy("version")
    before = F.coalesce(F.lag("skills").over(by_job), F.col("skills"))
    return changed.select(
        "job_id",
        "version",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_job).alias("valid_to"),
        "skills",
        F.size(F.array_except("skills", before)).alias("added"),
        F.size(F.array_except(before, F.col("skills"))).alias("dropped"),
    )


def job_versions(spark: SparkSession, root: str, split_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Every version of each job, so that demand can be read as of any past moment.

    Postings received before ``split_at`` are stored first; the later ones are merged into them.
    """
    postings = staged(posted_sets(Analysis(spark, root).shredded), "posted-sets")
    early = F.col("received_at") < F.lit(split_at).cast("timestamp")
    stored = staged(changes(postings.where(early)), "job-changes")
    return versions(staged(merge_changes(stored, postings.where(~early)), "job-changes"))


def board_value(spark: SparkSession, root: str) -> DataFrame:
    """What each job board contributes: its lines, rejected ones, jobs, and those that it delivered first or alone.

    Helps to decide which boards to keep. A line's board is the second part of its file's path.
    """
    board = F.coalesce(F.try_element_at(F.split("file", "/"), F.lit(2)), F.lit("")).alias("board")
    lines = Analysis(spark, root).shredded.select(board, "job_id", "status", *X.ORDER_COLUMNS)
    # Copies of a line are equal, so its position stands for it.
    lines = staged(lines.distinct(), "board-lines")
    per_board = lines.groupBy("board").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~X.is_ok()).alias("rejected"))
    delivered = lines.where(X.is_ok()).groupBy("job_id", "board").agg(F.min(X.posting_order()).alias("first"))
    jobs = delivered.groupBy("board").agg(F.count(F.lit(1)).alias("jobs"))
    first = delivered.groupBy("job_id").agg(F.min(F.struct("first", "board")).alias("w"), F.count(F.lit(1)).alias("boards"))
    first = first.groupBy("w.board").agg(F.count(F.lit(1)).alias("first_jobs"), F.count_if(F.col("boards") == 1).alias("only_jobs"))
    counts = ["lines", "rejected", "jobs", "first_jobs", "only_jobs"]
    joined = per_board.join(jobs, "board", "left").join(first, "board", "left")
    return joined.select("board", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
