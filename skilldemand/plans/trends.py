"""Demand over time: rolling windows, any span of months, taxonomy versions and a cube with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import graph as G
from skilldemand.operators.joins import join_dimension
from skilldemand.plans.context import Analysis
from skilldemand.plans.insights import asked_levels, field_members, posting_month
from skilldemand.session import staged
from skilldemand.sources import taxonomy as TX


# ------------------------------------------------------------------ taxonomy versions


# Jobs that one task extends by all that lies above their skills, some 100 bytes for each.
JOBS_PER_TASK = 25_000


def demand_by_version(jobs: DataFrame, reached: DataFrame) -> DataFrame:
    """Jobs per skill under the taxonomy at each job's arrival (``jobs_then``) and under today's (``jobs_now``).

    ``jobs`` has ``job_id, received_at, skill_keys``; ``reached`` comes from
    :func:`skilldemand.operators.graph.reached_since`. Edges are only ever added, so
    one start time for each pair of skill and ancestor says for every job whether the
    pair counted at its arrival; no version of the taxonomy is walked on its own.
    The number of tasks grows with the jobs, so that the memory of one doesn't.
    """
    jobs = staged(jobs.select("job_id", "received_at", "skill_keys"), "job-skills")
    jobs = jobs.repartition(jobs.count() // JOBS_PER_TASK + 1, "job_id")
    named = jobs.select("job_id", "received_at", F.explode("skill_keys").alias("skill_key"))
    above = reached.where("skill_key != ancestor_key")
    covered = join_dimension(named, above, ["skill_key"]).select(
        "job_id", "ancestor_key", (F.col("since").isNull() | (F.col("since") <= F.col("received_at"))).alias("then")
    )
    covered = covered.unionByName(named.select("job_id", F.col("skill_key").alias("ancestor_key"), F.lit(True).alias("then")))
    per_job = covered.groupBy("ancestor_key", "job_id").agg(F.bool_or("then").alias("then"))
    return per_job.groupBy(F.col("ancestor_key").alias("skill_key")).agg(
        F.count_if("then").alias("jobs_then"), F.count(F.lit(1)).alias("jobs_now")
    )


def demand_by_taxonomy_version(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per skill, counted under the taxonomy as it stood when each posting arrived, beside today's taxonomy.

    Shows which growth in demand comes from postings and which from new taxonomy edges.
    """
    a = Analysis(spark, root)
    always = TX.edge_keys(a.edges).withColumn("since", F.lit(None).cast("timestamp"))
    later = a.inputs.taxonomy_updates().select("arrived_at", "parent", F.explode("children").alias("c")).select(
        F.lower("parent").alias("parent_key"), F.lower("c.child").alias("child_key"), F.col("arrived_at").alias("since")
    )
    edges = later.join(always.drop("since"), ["parent_key", "child_key"], "left_anti").unionByName(always)
    return demand_by_version(X.first_ok_postings(a.shredded, "skill_keys"), G.reached_since(edges))


# ------------------------------------------------------------------ cube


def cube_of(cells: DataFrame) -> DataFrame:
    """Jobs by ``month, field, level`` with every subtotal; null in a column stands for all of its values.

    ``cells`` has one row per job with its ``month`` and its distinct ``cells`` (structs of
    ``field`` and ``level``). A job lists each total that it belongs to once, so totals
    are plain counts and no job id is shuffled; only the month, of which a job
    has one, is left to grouping sets.
    """
    cell = "struct<field:string,level:int>"
    none, no_level = F.lit(None).cast("string"), F.lit(None).cast("int")

    def totals(c: F.Column) -> F.Column:
        wider = [(c["field"], c["level"]), (c["field"], no_level), (none, c["level"]), (none, no_level)]
        return F.array(*[F.struct(f.alias("field"), n.alias("level")).cast(cell) for f, n in wider])

    each = cells.select("month", F.explode(F.array_distinct(F.flatten(F.transform("cells", totals)))).alias("c"))
    each = each.select("month", F.col("c.field").alias("field"), F.col("c.level").alias("level"))
    field, level, month = F.col("field"), F.col("level"), F.col("month")
    counted = each.groupingSets([[month, field, level], [field, level]], month, field, level)
    return counted.agg(F.count(F.lit(1)).alias("jobs")).select("month", "field", "level", "jobs")


def demand_cube(spark: SparkSession, root: str) -> DataFrame:
    """Jobs by posting month, top-level taxonomy field and proficiency level, with all subtotals.

    A job is in a cell if it asks, at that level, for a skill of that field.
    """
    a = Analysis(spark, root)
    winners = X.first_ok_postings(a.shredded, "competencies", "posted_at")
    asked = winners.select("job_id", posting_month().alias("month"), F.explode(asked_levels(F.col("competencies"))).alias("s"))
    asked = asked.where(F.col("month").isNotNull()).select("job_id", "month", "s.skill_key", "s.level")
    cells = join_dimension(asked, field_members(a.keys), ["skill_key"]).groupBy("job_id", "month").agg(
        F.collect_set(F.struct("field", "level")).alias("cells")
    )
    return cube_of(cells)


# ------------------------------------------------------------------ sketches of months

# Registers of a sketch as a power of two; one standard deviation is about 0.8 %.
SKETCH_BITS = 14


def monthly_reach(shredded: DataFrame) -> DataFrame:
    """``month, skill_key, jobs``: a sketch of the job ids that asked for a skill in postings of a month."""
    asked = shredded.select(
        F.trunc("received_at", "month").alias("month"), "job_id", F.explode(X.only_when(X.is_ok(), F.col("skill_keys"))).alias("skill_key")
    )
    return asked.groupBy("month", "skill_key").agg(F.hll_sketch_agg("job_id", SKETCH_BITS).alias("jobs"))


def reach_of_spans(monthly: DataFrame) -> DataFrame:
    """Approximate distinct jobs per skill over every span of the stored months.

    ``monthly`` comes from :func:`monthly_reach`. The months themselves, a few
    dozen dates at most, are read to the driver.
    """
    months = [row[0] for row in monthly.select("month").distinct().orderBy("month").collect()]
    if not months:
        return monthly.select(F.col("month").alias("first_month"), F.col("month").alias("last_month"), "skill_key", F.lit(0).cast("long").alias("approx_jobs"))
    known = F.array(*[F.lit(month) for month in months])
    spans = monthly.withColumn("first_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter(known, lambda m: m >= F.col("month"))))
    return spans.groupBy("first_month", "last_month", "skill_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("approx_jobs")
    )


def reach_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of jobs that asked for each skill in any span of months.

    A job that asks again in a later month counts once, so months can't be added
    up; their stored sketches can. Postings are read only to write the sketches.
    """
    return reach_of_spans(staged(monthly_reach(Analysis(spark, root).shredded), "monthly-reach"))


# ------------------------------------------------------------------ rolling window


def rolling_counts(daily: DataFrame, days: int = 28) -> DataFrame:
    """``day, skill_key, job_count`` over the ``days`` before each day, from counts per day.

    Days run from the first to the last of ``daily``. A day on which a skill has no
    count gets a row of zero as long as an earlier count reaches it, so that the
    window meets every day of the result exactly once.
    """
    last = daily.agg(F.max("day")).first()[0]
    by_skill = Window.partitionBy("skill_key").orderBy("day")
    until = F.least(F.date_add("day", days), F.date_sub(F.lead("day").over(by_skill), 1), F.lit(last).cast("date"))
    each = daily.select("skill_key", "day", "job_count", until.alias("until"))
    each = each.select("skill_key", F.col("day").alias("posted"), "job_count", F.explode(F.sequence("day", "until")).alias("day"))
    before = Window.partitionBy("skill_key").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    new = F.when(F.col("day") == F.col("posted"), F.col("job_count")).otherwise(0)
    return each.select("day", "skill_key", F.sum(new).over(before).alias("job_count")).where("job_count > 0")


def rolling_demand(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per skill posted in the 28 days before each day, so that trends show without weekday or month-end jumps."""
    winners = X.first_ok_postings(Analysis(spark, root).core, "skill_keys", "posted_at")
    day = F.to_date(F.try_to_timestamp(F.col("posted_at")))
    daily = winners.select(day.alias("day"), F.explode("skill_keys").alias("skill_key")).where(F.col("day").isNotNull())
    return rolling_counts(staged(daily.groupBy("day", "skill_key").agg(F.count(F.lit(1)).alias("job_count")), "daily-demand"))
