"""Skills that jobs ask for together: sets of three and more, and how central each skill is."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators.joins import BROADCAST_MAX_ROWS
from skilldemand.plans.context import Analysis
from skilldemand.plans.insights import skill_cooccurrence
from skilldemand.session import staged


def skill_bundles(spark: SparkSession, root: str, share: int = 100, least: int = 2) -> DataFrame:
    """Sets of three or more skills that at least one in ``share`` jobs name together, with their jobs.

    A basis for course and role profiles. Every frequent set has its own row, also
    inside a larger one.
    """
    jobs = staged(X.first_ok_postings(Analysis(spark, root).shredded, "skill_keys").select("skill_keys"), "job-skills")
    total = jobs.count()
    needed = max(least, -(-total // share))
    # Half a job below the limit, so that rounding the share can't move it.
    growth = FPGrowth(itemsCol="skill_keys", minSupport=(needed - 0.5) / max(total, needed))
    sets = growth.fit(jobs).freqItemsets.where(F.size("items") >= 3)
    return sets.select(F.array_sort("items").alias("skills"), F.col("freq").alias("jobs"))


def centrality(links: DataFrame, follow: float = 0.85, precision: float = 1e-4, steps: int = 5, rounds: int = 40) -> DataFrame:
    """``skill_key, score``: the share of time that a walk along the links spends at each skill.

    ``links`` has ``skill_a, skill_b, jobs``, each pair once. With chance ``follow`` the walk
    takes a link of its skill, the heavier the likelier; otherwise it starts anew at any
    skill. Scores begin at the answer for a walk that never starts anew. A round takes
    several steps; rounds end when one has moved no score by more than ``precision`` of
    itself, which leaves an error of about as much.
    """
    links = links.select(F.col("skill_a").alias("from"), F.col("skill_b").alias("skill_key"), F.col("jobs").cast("double").alias("weight"))
    both = staged(links.union(links.select("skill_key", "from", "weight")), "links")
    weights = staged(both.groupBy(F.col("from").alias("skill_key")).agg(F.sum("weight").alias("total")), "link-weights")
    skills, total = weights.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not skills:
        return weights.select("skill_key", F.col("total").alias("score"))

    def looked_up(by_skill: DataFrame) -> DataFrame:
        by_skill = by_skill.withColumnRenamed("skill_key", "from")
        return F.broadcast(by_skill) if skills <= BROADCAST_MAX_ROWS else by_skill

    share = (F.col("weight") / F.col("total")).alias("share")
    shares = staged(both.join(looked_up(weights), "from").select("from", "skill_key", share), "link-shares")
    scores = weights.select("skill_key", (F.col("total") / total).alias("score"))
    for _ in range(rounds):
        before = scores.withColumnRenamed("score", "before")
        for _ in range(steps):
            moved = shares.join(looked_up(scores), "from").groupBy("skill_key")
            scores = moved.agg((F.lit((1 - follow) / skills) + follow * F.sum(F.col("share") * F.col("score"))).alias("score"))
        scores = staged(scores.join(before, "skill_key"), "scores")
        moved = scores.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        scores = scores.select("skill_key", "score")
        if moved <= precision:
            return scores
    raise RuntimeError(f"a score still moves by {moved:.2g} of itself after {rounds} rounds")


def central_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills by how central they are among those that jobs ask for together, to find the ones that connect fields."""
    return centrality(staged(skill_cooccurrence(spark, root), "pairs"))
