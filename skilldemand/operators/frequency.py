"""Skill demand counts: direct mentions and their roll-up through the taxonomy.

The mention fact table is the large side; everything derived from the
taxonomy is small and bounded, so it is broadcast (behind a size check) and
the mentions never shuffle on a skill key that may be hot. Distinct job counts
group on (ancestor, job) first, which a map-side partial aggregate already
shrinks, and only then on the ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilldemand.operators.graph import descendant_pairs
from skilldemand.operators.joins import join_dimension

FREQ_COLUMNS = ["skill_key", "direct_frequency", "total_frequency", "job_count"]


def direct_frequency(mentions: DataFrame) -> DataFrame:
    """Mentions and distinct jobs per skill.

    The mention table holds each (job, skill) once, so the mention count and
    the distinct job count coincide and a plain count serves both.
    """
    return mentions.groupBy("skill_key").agg(F.count(F.lit(1)).alias("direct_frequency")).select(
        "skill_key",
        "direct_frequency",
        F.col("direct_frequency").alias("total_frequency"),
        F.col("direct_frequency").alias("job_count"),
    )


def _rollup_jobs(mentions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct jobs per ancestor naming any of its descendants in ``pairs``."""
    reached = join_dimension(mentions.select("job_id", "skill_key"), pairs, ["skill_key"])
    return (
        reached.select("ancestor_key", "job_id")
        .distinct()
        .groupBy("ancestor_key")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def rollup_frequency(mentions: DataFrame, paths: DataFrame, count: str = "paths") -> DataFrame:
    """Per ancestor: descendants' mentions and the distinct jobs naming any descendant.

    ``count="paths"`` weights each descendant's direct count by its number of
    simple upward paths, so a diamond counts twice; ``count="descendants"``
    counts each descendant once. The ancestor's own mentions are not included.
    """
    direct = direct_frequency(mentions).select("skill_key", "direct_frequency")
    weight = F.col("n_paths") if count == "paths" else F.lit(1)
    totals = (
        direct.join(paths, "skill_key")
        .groupBy("ancestor_key")
        .agg(F.sum(F.col("direct_frequency") * weight).cast("bigint").alias("total_frequency"))
    )
    jobs = _rollup_jobs(mentions, descendant_pairs(paths))
    return totals.join(jobs, "ancestor_key").select(
        F.col("ancestor_key").alias("skill_key"), "total_frequency", "job_count"
    )


def skill_frequencies(
    mentions: DataFrame, paths: DataFrame, include_self: bool = False, count: str = "paths"
) -> DataFrame:
    """The frequency table: ``skill_key, direct_frequency, total_frequency, job_count``.

    Pure ancestors get direct 0. A key with a roll-up row takes the roll-up's
    total and job count in place of its own (so total can fall below direct);
    with ``include_self`` its own mentions and jobs are added back instead.
    """
    direct = direct_frequency(mentions).select(
        "skill_key", "direct_frequency", F.col("job_count").alias("d_jobs")
    )
    roll = rollup_frequency(mentions, paths, count).select(
        "skill_key", F.col("total_frequency").alias("r_total"), F.col("job_count").alias("r_jobs")
    )
    if include_self:
        self_jobs = _rollup_jobs(mentions, descendant_pairs(paths, include_self=True)).select(
            F.col("ancestor_key").alias("skill_key"), F.col("job_count").alias("s_jobs")
        )
        roll = roll.join(self_jobs, "skill_key", "left")
    merged = direct.join(roll, "skill_key", "full_outer")
    d = F.coalesce(F.col("direct_frequency"), F.lit(0)).cast("bigint")
    if include_self:
        total = F.when(F.col("r_total").isNotNull(), F.col("r_total") + d).otherwise(d)
        jobs = F.coalesce(F.col("s_jobs"), F.col("d_jobs"))
    else:
        total = F.coalesce(F.col("r_total"), d)
        jobs = F.coalesce(F.col("r_jobs"), F.col("d_jobs"))
    return merged.select(
        "skill_key",
        d.alias("direct_frequency"),
        total.cast("bigint").alias("total_frequency"),
        jobs.cast("bigint").alias("job_count"),
    )


def frequency_summary(freq: DataFrame) -> DataFrame:
    """One row: skill count, summed counts, mean direct count and the largest total."""
    return freq.agg(
        F.count(F.lit(1)).alias("total_skills"),
        F.sum("direct_frequency").cast("bigint").alias("total_direct"),
        F.sum("total_frequency").cast("bigint").alias("total_with_hierarchy"),
        F.avg("direct_frequency").cast("double").alias("avg_direct"),
        F.max("total_frequency").cast("bigint").alias("max_frequency"),
    )


def ranked(df: DataFrame, order: list, limit: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based rank.

    With a limit Spark plans a top-k (TakeOrderedAndProject), so only ``limit``
    rows reach the single ranking task.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_skills(freq: DataFrame, names: DataFrame, limit: int | None = 20, by: str = "total") -> DataFrame:
    """Skills ranked by total (or, for any other ``by``, direct) count, ties by name then key."""
    key = "total_frequency" if by == "total" else "direct_frequency"
    named = freq.join(names.select("skill_key", "name"), "skill_key", "left").withColumn(
        "name", F.coalesce("name", "skill_key")
    )
    out = ranked(named, [F.col(key).desc(), F.col("name"), F.col("skill_key")], limit)
    return out.select("rank", "skill_key", "name", "direct_frequency", "total_frequency", "job_count")


PARTS_SCHEMA = (
    "skill_key string, direct_frequency bigint, r_total bigint, r_jobs bigint, s_jobs bigint, rolled boolean"
)


def frequency_parts(mentions: DataFrame, paths: DataFrame) -> DataFrame:
    """Additive parts of the frequency table over a set of jobs.

    For disjoint sets of jobs the parts add up column by column (``rolled``
    by OR), so a stream that counts each job once can keep frequencies
    current by adding each batch's parts to the stored ones.
    """
    direct = direct_frequency(mentions).select("skill_key", "direct_frequency")
    weight = F.col("n_paths")
    totals = direct.join(paths, "skill_key").groupBy("ancestor_key").agg(
        F.sum(F.col("direct_frequency") * weight).cast("bigint").alias("r_total")
    )
    r_jobs = _rollup_jobs(mentions, descendant_pairs(paths)).withColumnRenamed("job_count", "r_jobs")
    s_jobs = _rollup_jobs(mentions, descendant_pairs(paths, include_self=True)).withColumnRenamed("job_count", "s_jobs")
    roll = totals.join(r_jobs, "ancestor_key").withColumnRenamed("ancestor_key", "skill_key")
    return (
        direct.join(roll, "skill_key", "full_outer")
        .join(s_jobs.withColumnRenamed("ancestor_key", "skill_key"), "skill_key", "left")
        .select(
            "skill_key",
            F.coalesce("direct_frequency", F.lit(0)).cast("bigint").alias("direct_frequency"),
            F.coalesce("r_total", F.lit(0)).cast("bigint").alias("r_total"),
            F.coalesce("r_jobs", F.lit(0)).cast("bigint").alias("r_jobs"),
            F.coalesce("s_jobs", F.col("direct_frequency"), F.lit(0)).cast("bigint").alias("s_jobs"),
            F.col("r_total").isNotNull().alias("rolled"),
        )
    )


def add_parts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two sets of frequency parts over disjoint jobs."""
    cols = ["direct_frequency", "r_total", "r_jobs", "s_jobs"]
    left = a.select("skill_key", *[F.col(c).alias(f"a_{c}") for c in cols], F.col("rolled").alias("a_rolled"))
    right = b.select("skill_key", *[F.col(c).alias(f"b_{c}") for c in cols], F.col("rolled").alias("b_rolled"))
    both = left.join(right, "skill_key", "full_outer")
    return both.select(
        "skill_key",
        *[(F.coalesce(f"a_{c}", F.lit(0)) + F.coalesce(f"b_{c}", F.lit(0))).cast("bigint").alias(c) for c in cols],
        (F.coalesce("a_rolled", F.lit(False)) | F.coalesce("b_rolled", F.lit(False))).alias("rolled"),
    )


def frequencies_from_parts(parts: DataFrame, include_self: bool = False) -> DataFrame:
    """The frequency table from its additive parts."""
    d = F.col("direct_frequency")
    if include_self:
        total = F.when(F.col("rolled"), F.col("r_total") + d).otherwise(d)
        jobs = F.when(F.col("rolled"), F.col("s_jobs")).otherwise(d)
    else:
        total = F.when(F.col("rolled"), F.col("r_total")).otherwise(d)
        jobs = F.when(F.col("rolled"), F.col("r_jobs")).otherwise(d)
    return parts.select("skill_key", d, total.cast("bigint").alias("total_frequency"), jobs.cast("bigint").alias("job_count"))
