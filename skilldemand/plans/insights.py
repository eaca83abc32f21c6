"""Trends, co-occurrence, approximate reach, a level model and parent suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import graph as G
from skilldemand.operators import tables as T
from skilldemand.operators.approx import approx_distinct
from skilldemand.operators.joins import join_dimension
from skilldemand.plans.context import Analysis
from skilldemand.plans.vocabulary import coverage
from skilldemand.session import staged


def posting_month(col: str = "posted_at") -> F.Column:
    """First day of the month of a posting's own date; null if it can't be read."""
    return F.trunc(F.to_date(F.try_to_timestamp(F.col(col))), "month")


def monthly_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per posting month and skill: jobs naming it directly, and naming it or a descendant."""
    a = Analysis(spark, root)
    winners = X.first_ok_postings(a.core, "skill_keys", "posted_at").select(
        "job_id", posting_month().alias("month"), "skill_keys"
    ).where(F.col("month").isNotNull())
    mentions = winners.select("job_id", "month", F.explode("skill_keys").alias("skill_key"))
    direct = mentions.groupBy("month", "skill_key").agg(F.count(F.lit(1)).alias("direct_jobs"))
    pairs = G.descendant_pairs(a.paths, include_self=True).union(
        mentions.select("skill_key", F.col("skill_key").alias("ancestor_key")).distinct()
    ).distinct()
    rolled = (
        join_dimension(mentions, pairs, ["skill_key"])
        .select("month", "ancestor_key", "job_id")
        .distinct()
        .groupBy("month", F.col("ancestor_key").alias("skill_key"))
        .agg(F.count(F.lit(1)).alias("rollup_jobs"))
    )
    return rolled.join(direct, ["month", "skill_key"], "left").select(
        "month", "skill_key", F.coalesce("direct_jobs", F.lit(0)).cast("bigint").alias("direct_jobs"), "rollup_jobs"
    )


def taxonomy_gaps_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Jobs naming each skill the taxonomy lacks, per posting month, and the change from the month before.

    The change is null in the earliest month of all, which has none before it.
    """
    a = Analysis(spark, root)
    gaps = coverage(a.skills).where(F.col("coverage") == "job_only").select("skill_key")
    mentions = X.first_ok_postings(a.core, "skill_keys", "posted_at").select(
        posting_month().alias("month"), F.explode("skill_keys").alias("skill_key")
    )
    counts = mentions.where(F.col("month").isNotNull()).groupBy("month", "skill_key").agg(F.count(F.lit(1)).alias("job_count"))
    counts = staged(counts.join(gaps, "skill_key", "left_semi"), "gap-months")
    earliest = counts.agg(F.min("month")).first()[0]
    by_skill = Window.partitionBy("skill_key").orderBy("month")
    follows = F.lag("month").over(by_skill) == F.add_months("month", -1)
    before = F.when(follows, F.lag("job_count").over(by_skill)).otherwise(0)
    return counts.select(
        "month",
        "skill_key",
        "job_count",
        F.when(F.col("month") > F.lit(earliest).cast("date"), F.col("job_count") - before).alias("change"),
    )


def field_members(keys: DataFrame) -> DataFrame:
    """``field, skill_key`` for each top-level field, a parent that is no child, and every skill below it."""
    tops = keys.select(F.col("parent_key").alias("skill_key")).join(
        keys.select(F.col("child_key").alias("skill_key")), "skill_key", "left_anti"
    )
    return G.reached_from(keys, tops).withColumnRenamed("start", "field")


def job_fields(spark: SparkSession, root: str) -> DataFrame:
    """The top-level taxonomy fields each job's skills belong to, with the number of its skills in each."""
    a = Analysis(spark, root)
    return join_dimension(a.mentions, field_members(a.keys), ["skill_key"]).groupBy("job_id", "field").agg(F.count(F.lit(1)).alias("skills"))


def asked_levels(competencies: F.Column) -> F.Column:
    """Distinct ``skill_key, level`` pairs of a posting's named competencies that have a level from 1 to 7."""
    levelled = F.filter(X.named_competencies(competencies), lambda c: c["sfia_level"].rlike(r"^[1-7]\z"))
    pairs = F.transform(
        levelled,
        lambda c: F.transform(c["skill_keys"], lambda k: F.struct(k.alias("skill_key"), c["sfia_level"].cast("int").alias("level"))),
    )
    return F.array_distinct(F.flatten(pairs))


def skill_level_demand(spark: SparkSession, root: str) -> DataFrame:
    """Jobs asking for each skill at each proficiency level from 1 to 7.

    A job's levels are those of the named competencies that list the skill in
    its counting posting; repeats within the job are removed before any shuffle.
    """
    winners = X.first_ok_postings(Analysis(spark, root).shredded, "competencies")
    return (
        winners.select(F.explode(asked_levels(F.col("competencies"))).alias("s"))
        .groupBy("s.skill_key", "s.level")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


def skill_pairs(skill_keys: F.Column) -> F.Column:
    """Every unordered pair of a job's distinct skills, smaller key first."""
    s = F.array_sort(F.array_distinct(skill_keys))
    n = F.size(s)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(s, i + 1, F.greatest(n - i, F.lit(1))),
                lambda b: F.struct(F.element_at(s, i).alias("skill_a"), b.alias("skill_b")),
            ),
        )
    )


def skill_cooccurrence(spark: SparkSession, root: str, min_jobs: int = 2) -> DataFrame:
    """Pairs of skills required together by the same jobs, with how many jobs pair them.

    Pairs are formed inside each job's own skill list (bounded by the posting),
    then counted with a partial aggregate, so a hot skill's pairs are combined
    map-side before the shuffle.
    """
    a = Analysis(spark, root)
    winners = X.first_ok_postings(a.core, "skill_keys").where(F.size("skill_keys") >= 2)
    pairs = winners.select(F.explode(skill_pairs(F.col("skill_keys"))).alias("p")).select("p.skill_a", "p.skill_b")
    return (
        pairs.where(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .where(F.col("jobs") >= min_jobs)
    )


def approx_rollup_job_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct jobs demanding each skill or any of its descendants."""
    a = Analysis(spark, root)
    mentions = staged(a.mentions, "mentions")
    keys = mentions.select("skill_key").distinct()
    pairs = (
        G.descendant_pairs(a.paths, include_self=True)
        .union(keys.select("skill_key", F.col("skill_key").alias("ancestor_key")))
        .distinct()
    )
    reached = join_dimension(mentions, pairs, ["skill_key"]).select("ancestor_key", "job_id")
    return approx_distinct(reached, "ancestor_key", "job_id").select(
        F.col("ancestor_key").alias("skill_key"), F.col("approx").alias("approx_job_count")
    )


def approx_competency_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct jobs per competency name."""
    links = staged(T.stated_links(Analysis(spark, root).shredded), "links")
    return approx_distinct(links, "competency", "group_id").select("competency", F.col("approx").alias("approx_jobs"))


# ------------------------------------------------------------------ level model

LEVELS = list(range(1, 8))


def level_examples(shredded: DataFrame) -> DataFrame:
    """Named competencies of each job's counting posting with an integer level 1 to 7.

    ``job_id, competency, level, tokens``; tokens are the competency name and
    its normalised skill keys.
    """
    winners = X.first_ok_postings(shredded, "competencies")
    comps = winners.select("job_id", F.explode(X.named_competencies(F.col("competencies"))).alias("c"))
    level_text = F.col("c.sfia_level")
    level = F.when(level_text.rlike("^[1-7]$"), level_text.cast("int"))
    return comps.select(
        "job_id",
        F.col("c.name").alias("competency"),
        level.alias("level"),
        F.array_union(
            F.array(F.concat(F.lit("c:"), F.col("c.name"))),
            F.transform(F.col("c.skill_keys"), lambda k: F.concat(F.lit("s:"), k)),
        ).alias("tokens"),
    ).where(F.col("level").isNotNull())


def train_level_model(train: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes as two small tables of log-probabilities.

    ``priors``: level, log_prior, log_unseen (the smoothed weight of a token
    never seen with that level). ``weights``: level, token, log_p. All counts
    are Spark aggregates over the examples.
    """
    tokens = train.select("level", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("level", "token").agg(F.count(F.lit(1)).alias("n"))
    vocab = tokens.select("token").distinct().count()
    per_level = tokens.groupBy("level").agg(F.count(F.lit(1)).alias("total"))
    n_examples = train.count()
    priors = (
        train.groupBy("level")
        .agg(F.count(F.lit(1)).alias("docs"))
        .join(per_level, "level")
        .select(
            "level",
            F.log(F.col("docs") / F.lit(n_examples)).alias("log_prior"),
            F.log(F.lit(alpha) / (F.col("total") + F.lit(alpha * vocab))).alias("log_unseen"),
            "total",
        )
    )
    weights = counts.join(priors.select("level", "total"), "level").select(
        "level", "token", F.log((F.col("n") + F.lit(alpha)) / (F.col("total") + F.lit(alpha * vocab))).alias("log_p")
    )
    return priors.drop("total"), weights


def predict_levels(examples: DataFrame, priors: DataFrame, weights: DataFrame) -> DataFrame:
    """Most probable level per example under the model (ties to the lower level).

    A level's score is its log prior, plus the example's token count times the
    level's unseen-token weight, plus for each token seen with that level the
    difference between its weight and the unseen one. The fitted priors are at
    most seven rows of model parameters; they become literal candidates on
    every example, and only tokens join the weights, through a size-checked
    dimension join so a very common token does not overload one task.
    """
    fitted = priors.orderBy("level").collect()
    candidates = F.array(
        *[
            F.struct(
                F.lit(r["level"]).cast("int").alias("level"),
                F.lit(r["log_prior"]).alias("log_prior"),
                F.lit(r["log_unseen"]).alias("log_unseen"),
            )
            for r in fitted
        ]
    )
    base = examples.select(
        "job_id", "competency", F.size("tokens").alias("n_tokens"), F.explode(candidates).alias("p")
    ).select(
        "job_id",
        "competency",
        F.col("p.level").alias("level"),
        (F.col("p.log_prior") + F.col("n_tokens") * F.col("p.log_unseen")).alias("base"),
    )
    unseen = {r["level"]: r["log_unseen"] for r in fitted}
    offset = F.lit(None).cast("double")
    for level, value in unseen.items():
        offset = F.when(F.col("level") == level, F.lit(value)).otherwise(offset)
    corrections = weights.select("token", F.col("level").cast("int").alias("level"), (F.col("log_p") - offset).alias("delta"))
    tokens = examples.select("job_id", "competency", F.explode("tokens").alias("token"))
    seen = (
        join_dimension(tokens, corrections, ["token"])
        .groupBy("job_id", "competency", "level")
        .agg(F.sum("delta").alias("delta"))
    )
    scores = base.join(seen, ["job_id", "competency", "level"], "left").select(
        "job_id", "competency", "level", (F.col("base") + F.coalesce("delta", F.lit(0.0))).alias("score")
    )
    best = scores.groupBy("job_id", "competency").agg(
        F.max(F.struct(F.col("score"), (-F.col("level")).alias("neg_level"))).alias("b")
    )
    return best.select("job_id", "competency", (-F.col("b.neg_level")).cast("int").alias("predicted_level"))


def sfia_level_model(spark: SparkSession, root: str, holdout_mod: int = 5) -> DataFrame:
    """Learn a competency's level from its name and skills; predict levels of held-out jobs.

    Jobs whose id is divisible by ``holdout_mod`` are held out: the model is
    trained on every other example and predicts every held-out one.
    """
    a = Analysis(spark, root)
    examples = level_examples(a.shredded).checkpoint(eager=True)
    held = F.pmod(F.col("job_id"), F.lit(holdout_mod)) == 0
    train, test = examples.where(~held), examples.where(held)
    priors, weights = train_level_model(train)
    predicted = predict_levels(test, priors, weights)
    return test.select("job_id", "competency", F.col("level").alias("actual_level")).join(
        predicted, ["job_id", "competency"]
    )


# ------------------------------------------------------------------ parent suggestions


def skill_parent_suggestion(spark: SparkSession, root: str, per_skill: int = 3, min_support: int = 2) -> DataFrame:
    """Suggest taxonomy parents for demanded skills the taxonomy lacks.

    A gap skill g gains support for parent p from every job that names g
    together with a skill s whose taxonomy parent is p: skills that appear
    alongside p's children probably belong under p. Support counts distinct
    jobs; confidence divides it by g's jobs. Popular parents meet every skill
    often, so parents are ranked by how far support exceeds what chance would
    give, in standard deviations (``strength``). The best few are kept, of
    those with at least ``min_support`` jobs.
    """
    a = Analysis(spark, root)
    gaps = coverage(a.skills).where(F.col("coverage") == "job_only").select(F.col("skill_key").alias("gap"))
    known_parent = a.keys.select(F.col("child_key").alias("skill_key"), F.col("parent_key").alias("parent"))
    mentions = staged(a.mentions, "mentions")
    all_jobs = mentions.select("job_id").distinct().count()
    gap_mentions = join_dimension(mentions, gaps.withColumnRenamed("gap", "skill_key"), ["skill_key"], "left_semi").select(
        "job_id", F.col("skill_key").alias("gap")
    )
    parent_mentions = staged(
        join_dimension(mentions, known_parent, ["skill_key"]).select("job_id", "parent").distinct(), "parent-mentions"
    )
    support = (
        gap_mentions.join(parent_mentions, "job_id")
        .groupBy("gap", "parent")
        .agg(F.count(F.lit(1)).alias("support_jobs"))
        .where(F.col("support_jobs") >= min_support)
    )
    parent_jobs = parent_mentions.groupBy("parent").agg(F.count(F.lit(1)).alias("parent_jobs"))
    by_chance = F.col("gap_jobs") * F.col("parent_jobs") / F.lit(all_jobs)
    gap_jobs = gap_mentions.groupBy("gap").agg(F.count(F.lit(1)).alias("gap_jobs"))
    w = Window.partitionBy("gap").orderBy(F.col("strength").desc(), "parent")
    return (
        support.join(gap_jobs, "gap")
        .join(parent_jobs, "parent")
        .withColumn("strength", (F.col("support_jobs") - by_chance) / F.sqrt(by_chance))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_skill)
        .select(
            F.col("gap").alias("skill_key"),
            "rank",
            F.col("parent").alias("suggested_parent"),
            "support_jobs",
            (F.col("support_jobs") / F.col("gap_jobs")).alias("confidence"),
            "strength",
        )
    )
