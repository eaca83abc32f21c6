"""Job adverts as boards publish them: which skills their tags mean, and which of them are the same vacancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.functions import text
from skilldemand.operators.joins import join_dimension
from skilldemand.operators.resemblance import near_copies
from skilldemand.operators.spelling import meant_keys
from skilldemand.plans.context import Analysis
from skilldemand.session import staged


def advert_tags(adverts: DataFrame) -> DataFrame:
    """``advert_id, tag``: the distinct normalised tags of each advert, without null and blank ones."""
    tags = F.array_distinct(F.transform("tags", text.skill_key))
    return adverts.select("advert_id", F.explode(F.filter(tags, lambda t: F.length(t) > 0)).alias("tag"))


def skill_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt skill tags of adverts, each with the known skill that was most likely meant.

    Of several skills that fit, the nearest one is taken, then the one that most jobs
    name, then the first in binary order.
    """
    a = Analysis(spark, root)
    jobs = a.mentions.groupBy("skill_key").agg(F.count(F.lit(1)).alias("jobs"))
    known = staged(a.skills.select("skill_key").join(jobs, "skill_key", "left"), "known-skills")
    tags = advert_tags(a.inputs.table("adverts")).groupBy("tag").agg(F.count(F.lit(1)).alias("adverts"))
    unknown = staged(tags.join(known, F.col("tag") == F.col("skill_key"), "left_anti"), "unknown-tags")
    fitting = meant_keys(unknown.select("tag"), known.select("skill_key")).join(known, "skill_key")
    best = F.min(F.struct("distance", (-F.coalesce("jobs", F.lit(0))).alias("order"), "skill_key")).alias("best")
    return fitting.groupBy("tag").agg(best).join(unknown, "tag").select("tag", "best.skill_key", "best.distance", "adverts")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Adverts that are near copies of each other, directly or through other copies, under the smallest id among them."""
    adverts = Analysis(spark, root).inputs.table("adverts")
    return near_copies(adverts.select(F.col("advert_id").alias("id"), "text")).withColumnRenamed("id", "advert_id")


def vacancy_demand(spark: SparkSession, root: str) -> DataFrame:
    """Adverts and vacancies per skill: a vacancy counts once however often it is published, and a misspelt tag as the skill meant."""
    meant = staged(skill_spellings(spark, root).select("tag", "skill_key"), "spellings")
    tags = join_dimension(advert_tags(Analysis(spark, root).inputs.table("adverts")), meant, ["tag"], "left")
    tags = tags.where("advert_id IS NOT NULL").select("advert_id", F.coalesce("skill_key", "tag").alias("skill_key")).distinct()
    demand = tags.join(near_copy_groups(spark, root), "advert_id").groupBy("skill_key")
    return demand.agg(F.count(F.lit(1)).alias("adverts"), F.count_distinct("group_id").alias("vacancies"))
