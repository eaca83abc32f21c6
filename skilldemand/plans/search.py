"""Lookup requests from the search log, answered for all requests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.functions import text
from skilldemand.operators import graph as G
from skilldemand.operators.joins import join_dimension
from skilldemand.operators.search import match_terms
from skilldemand.plans.context import Analysis
from skilldemand.plans.vocabulary import named_edges_of
from skilldemand.session import staged


def _requests(a: Analysis, kind: str) -> DataFrame:
    return a.inputs.searches().where(F.col("kind") == kind).select("search_id", "term")


def _first_per_search(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each search; planned as a per-group top-k."""
    w = Window.partitionBy("search_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def search_skills(spark: SparkSession, root: str, shown: int = 10) -> DataFrame:
    """Skills whose name contains each search term, with their demand; all counted, a few shown."""
    a = Analysis(spark, root)
    names = a.skills.select(F.col("skill_key").alias("key"), "name")
    hits = match_terms(_requests(a, "skill"), names).withColumnRenamed("key", "skill_key")
    freq = a.frequencies.select("skill_key", F.col("total_frequency").alias("frequency"), "job_count")
    scored = (
        hits.join(a.skills.select("skill_key", "name"), "skill_key")
        .join(freq, "skill_key", "left")
        .withColumn("frequency", F.coalesce("frequency", F.lit(0)).cast("bigint"))
        .withColumn("job_count", F.coalesce("job_count", F.lit(0)).cast("bigint"))
    )
    counts = hits.groupBy("search_id").agg(F.count(F.lit(1)).alias("match_count"))
    top = _first_per_search(scored, [F.col("frequency").desc(), "name", "skill_key"], shown).join(counts, "search_id")
    return top.select("search_id", "rank", "skill_key", "name", "frequency", "job_count", "match_count")


def jobs_with_skill(spark: SparkSession, root: str, shown: int = 10) -> DataFrame:
    """For each job search, the smallest ids of jobs mentioning a matching skill, and their number.

    Searches that match the same skills share one count: jobs are counted per
    set of skills, known by two hashes over its keys, and joined back.
    """
    a = Analysis(spark, root)
    mentions = staged(a.mentions, "mentions")
    keys = mentions.select(F.col("skill_key").alias("key")).distinct().withColumn("name", F.col("key"))
    hits = staged(match_terms(_requests(a, "jobs"), keys).distinct().withColumnRenamed("key", "skill_key"), "matches")
    key = F.col("skill_key")
    sets = hits.groupBy("search_id").agg(
        F.struct(
            F.count(key).alias("size"), F.bit_xor(F.xxhash64(key)).alias("a"), F.bit_xor(F.xxhash64(key, F.lit(1))).alias("b")
        ).alias("skills")
    )
    sets = staged(sets, "skill-sets")
    firsts = sets.groupBy("skills").agg(F.min("search_id").alias("first_search"))
    sets = join_dimension(sets, firsts, ["skills"]).select("search_id", "first_search")
    counted = hits.join(sets.where("search_id = first_search"), "search_id", "left_semi")
    jobs = join_dimension(mentions, counted, ["skill_key"]).select("search_id", "job_id").distinct()
    counts = jobs.groupBy("search_id").agg(F.count(F.lit(1)).alias("n_jobs"))
    first = _first_per_search(jobs, ["job_id"], shown).join(counts, "search_id").withColumnRenamed("search_id", "first_search")
    return first.join(sets, "first_search").select("search_id", "job_id", "n_jobs")


def _edges_matching(spark: SparkSession, root: str, kind: str, side: str) -> DataFrame:
    a = Analysis(spark, root)
    named = named_edges_of(a.first_edges, a.skills)
    names = named.select(F.col(side).alias("key"), F.col(side).alias("name")).distinct()
    hits = match_terms(_requests(a, kind), names).withColumnRenamed("key", side)
    return hits.join(named, side).select(
        "search_id", "parent_key", "child_key", "parent_skill", "child_skill", "weight"
    )


def children_of(spark: SparkSession, root: str) -> DataFrame:
    """For each children request, the direct children of every skill whose name matches."""
    return _edges_matching(spark, root, "children", "parent_skill")


def parents_of(spark: SparkSession, root: str) -> DataFrame:
    """For each parents request, the direct parents of every skill whose name matches."""
    return _edges_matching(spark, root, "parents", "child_skill")


def subtree_rows(keys: DataFrame, skills: DataFrame, roots: DataFrame, freq: DataFrame, max_depth: int = 3) -> DataFrame:
    """``root_id, level, skill_key, name`` and zero-filled counts, one row per downward walk."""
    walks = G.downward_walks(keys, roots, max_depth)
    counts = freq.select("skill_key", "direct_frequency", "total_frequency", "job_count")
    return (
        walks.join(skills.select("skill_key", "name"), "skill_key", "left")
        .join(counts, "skill_key", "left")
        .select(
            "root_id",
            F.col("level").cast("int").alias("level"),
            "skill_key",
            F.coalesce("name", "skill_key").alias("name"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["direct_frequency", "total_frequency", "job_count"]],
        )
    )


def subtree(spark: SparkSession, root: str, max_depth: int = 3) -> DataFrame:
    """For each subtree request, the named skill and its descendants to three levels with their demand."""
    a = Analysis(spark, root)
    req = _requests(a, "subtree").where(~text.is_blank(F.col("term")))
    roots = req.select(F.col("search_id").alias("root_id"), F.lower(text.strip(F.col("term"))).alias("skill_key")).join(
        a.skills.select("skill_key"), "skill_key", "left_semi"
    )
    return subtree_rows(a.keys, a.skills, roots, a.frequencies, max_depth).select(
        F.col("root_id").alias("search_id"), "level", "skill_key", "name", "direct_frequency", "total_frequency", "job_count"
    )


def bursts(searches: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of searches that follow each other by at most ``gap``: first and last time, searches and unanswered ones.

    ``searches`` has ``asked_at`` and ``answered``. Each day is cut into runs on its own. Only the
    runs that begin or end within ``gap`` of midnight, at most two a day, are then
    put in one order and joined across it.
    """
    session = F.session_window("asked_at", gap)  # takes in a search exactly that far from the one before
    gap = F.expr(f"INTERVAL {gap}")
    runs = searches.groupBy(F.to_date("asked_at").alias("day"), session).agg(
        F.min("asked_at").alias("started_at"),
        F.max("asked_at").alias("ended_at"),
        F.count(F.lit(1)).alias("searches"),
        F.count_if(~F.col("answered")).alias("unanswered"),
    )
    columns = ["started_at", "ended_at", "searches", "unanswered"]
    runs = staged(runs.select("day", *columns), "search-runs")
    midnight = F.col("day").cast("timestamp")
    at_edge = (F.col("started_at") <= midnight + gap) | (F.col("ended_at") + gap >= midnight + F.expr("INTERVAL 1 day"))
    in_order = Window.orderBy("started_at")
    begins = F.coalesce(F.col("started_at") > F.lag("ended_at").over(in_order) + gap, F.lit(True))
    edges = runs.where(at_edge).withColumn("begins", begins.cast("int"))
    edges = edges.withColumn("burst", F.sum("begins").over(in_order)).groupBy("burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("searches").alias("searches"),
        F.sum("unanswered").alias("unanswered"),
    )
    return runs.where(~at_edge).select(columns).unionByName(edges.select(columns))


def search_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of skill searches in quick succession, with how many found nothing, to see when users look in vain."""
    a = Analysis(spark, root)
    found = match_terms(_requests(a, "skill"), a.skills.select(F.col("skill_key").alias("key"), "name")).select("search_id").distinct()
    asked = a.inputs.searches().where(F.col("kind") == "skill").select("search_id", "asked_at")
    asked = asked.join(found.withColumn("found", F.lit(True)), "search_id", "left")
    return bursts(asked.select("asked_at", F.col("found").isNotNull().alias("answered")))
