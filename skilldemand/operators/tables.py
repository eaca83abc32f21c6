"""Build and merge the stored tables.

Stored tables use natural keys: ``skill_key`` (lower-cased name), ``job_id``
and ``group_id = job_id``. A merge never updates rows in place; it computes
the new table as joins over the old one and the batch, and the caller writes
it as a new snapshot. "First wins" rules use explicit order columns
(``received_at, file, pos`` for postings, ``edge_pos`` for edges) through
partial min-aggregates, so they are deterministic and safe under skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.operators.extract import (
    distinct_names,
    first_ok_postings,
    is_ok,
    level_map,
    named_competencies,
    only_when,
    posting_order,
)
from skilldemand.operators.joins import join_dimension
from skilldemand.sources.taxonomy import first_edges

ORDER_TYPE = "struct<received_at:timestamp,file:string,pos:bigint>"
SKILLS_SCHEMA = (
    "skill_key string, name string, description string, origin string, first_job_id bigint, "
    f"is_parent_skill boolean, in_job_data boolean, found_in_hierarchy boolean, first_seen {ORDER_TYPE}"
)
JOBS_SCHEMA = (
    "job_id bigint, group_id bigint, file string, pos bigint, received_at timestamp, posted_at string, "
    "n_competencies int, competencies array<struct<competency:string, skills:array<string>, "
    "sfia_level:string, summary:string, relevance:string>>"
)
GROUPS_SCHEMA = (
    "group_id bigint, group_type string, name string, description string, skill_keys array<string>, "
    "sfia_levels map<string,string>, level_thresholds map<string,int>, threshold_type string"
)
LINKS_SCHEMA = "competency string, group_id bigint"
EDGES_SCHEMA = "parent_key string, child_key string, weight double, source string, edge_pos bigint"
MENTIONS_SCHEMA = "job_id bigint, skill_key string"
FREQUENCIES_SCHEMA = (
    "skill_key string, name string, direct_frequency bigint, total_frequency bigint, job_count bigint, "
    "last_updated timestamp"
)

# Score thresholds stored on every portfolio skill group: percentage needed for
# levels 1 to 5.
LEVEL_THRESHOLDS = {"level_1": 20, "level_2": 40, "level_3": 60, "level_4": 80, "level_5": 100}


# ---------------------------------------------------------------- skills


def job_skills(shredded: DataFrame) -> DataFrame:
    """Skill keys of ok postings (repeated ids included), each credited to the
    first ok posting naming it: ``skill_key, first_job_id, first_seen`` (that posting's order)."""
    return (
        shredded.select(
            F.explode(only_when(is_ok(), F.col("skill_keys"))).alias("skill_key"),
            F.struct(posting_order().alias("seen"), F.col("job_id")).alias("o"),
        )
        .groupBy("skill_key")
        .agg(F.min("o").alias("o"))
        .select("skill_key", F.col("o.job_id").alias("first_job_id"), F.col("o.seen").alias("first_seen"))
    )


def upsert_skills(existing: DataFrame, batch_skills: DataFrame) -> DataFrame:
    """Merge the batch's job skills; the earliest posting naming a skill is credited, whichever batch holds it.

    A key stored only from the taxonomy becomes a job skill when postings
    name it, as it would have been had those postings been loaded first; so
    loading in several batches, in any order, gives the same table as one load.
    """
    stored = existing.where(F.col("origin") == "job").select(
        "skill_key", "first_seen", "first_job_id", "found_in_hierarchy"
    )
    batch = batch_skills.select("skill_key", "first_seen", "first_job_id", F.lit(False).alias("found_in_hierarchy"))
    named = stored.unionByName(batch).groupBy("skill_key").agg(
        F.min(F.struct("first_seen", "first_job_id")).alias("o"), F.bool_or("found_in_hierarchy").alias("known")
    )
    job_id = F.col("o.first_job_id")
    jobs = named.select(
        "skill_key",
        F.col("skill_key").alias("name"),
        F.concat(F.lit("Skill extracted from job "), job_id.cast("string")).alias("description"),
        F.lit("job").alias("origin"),
        job_id.alias("first_job_id"),
        F.lit(False).alias("is_parent_skill"),
        F.lit(True).alias("in_job_data"),
        F.col("known").alias("found_in_hierarchy"),
        F.col("o.first_seen").alias("first_seen"),
    )
    others = existing.where(F.coalesce(F.col("origin"), F.lit("")) != "job").join(
        batch.select("skill_key"), "skill_key", "left_anti"
    )
    return jobs.unionByName(others)


def taxonomy_nodes(edges: DataFrame) -> DataFrame:
    """Every node key with the spelling first met in edge order (parent before
    child) and whether it was first met as a parent."""
    ends = edges.select(
        F.lower("parent").alias("skill_key"),
        F.struct(F.col("edge_pos"), F.lit(0).alias("side"), F.col("parent").alias("name")).alias("o"),
    ).union(
        edges.select(
            F.lower("child").alias("skill_key"),
            F.struct(F.col("edge_pos"), F.lit(1).alias("side"), F.col("child").alias("name")).alias("o"),
        )
    )
    return ends.groupBy("skill_key").agg(F.min("o").alias("o")).select(
        "skill_key", F.col("o.name").alias("name"), (F.col("o.side") == 0).alias("is_parent_skill")
    )


def upsert_taxonomy_skills(existing: DataFrame, edges: DataFrame) -> DataFrame:
    """Taxonomy nodes missing from the skill table, as new skill rows."""
    missing = taxonomy_nodes(edges).join(existing.select("skill_key"), "skill_key", "left_anti")
    return missing.select(
        "skill_key",
        "name",
        F.concat(F.lit("Skill from hierarchy: "), F.col("name")).alias("description"),
        F.lit("hierarchy").alias("origin"),
        F.lit(None).cast("bigint").alias("first_job_id"),
        "is_parent_skill",
        F.lit(False).alias("in_job_data"),
        F.lit(True).alias("found_in_hierarchy"),
        F.lit(None).cast(ORDER_TYPE).alias("first_seen"),
    )


def tag_skill_provenance(skills: DataFrame, batch_keys: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Set ``in_job_data`` for the batch's job skills and ``found_in_hierarchy``
    for every key the taxonomy knows; other fields stay."""
    seen = batch_keys.select("skill_key").distinct().withColumn("_in_batch", F.lit(True))
    known = node_keys.select("skill_key").distinct().withColumn("_in_tax", F.lit(True))
    return (
        skills.join(seen, "skill_key", "left")
        .join(known, "skill_key", "left")
        .withColumn("in_job_data", F.coalesce("in_job_data", F.lit(False)) | F.coalesce("_in_batch", F.lit(False)))
        .withColumn("found_in_hierarchy", F.coalesce("_in_tax", F.lit(False)))
        .drop("_in_batch", "_in_tax")
    )


# ---------------------------------------------------------------- jobs and groups


def winning_postings(shredded: DataFrame) -> DataFrame:
    """Each job's counting posting with what the jobs, groups and mentions need."""
    return first_ok_postings(shredded, "skill_keys", "competencies", "posted_at")


def job_rows(winners: DataFrame) -> DataFrame:
    """One jobs-table row per job id from its counting posting (see :func:`winning_postings`)."""
    named = named_competencies(F.col("competencies"))
    details = F.transform(
        named,
        lambda c: F.struct(
            c["name"].alias("competency"),
            c["skills"].alias("skills"),
            c["sfia_level"].alias("sfia_level"),
            c["summary"].alias("summary"),
            c["relevance"].alias("relevance"),
        ),
    )
    return winners.select(
        "job_id",
        F.col("job_id").alias("group_id"),
        "file",
        "pos",
        "received_at",
        "posted_at",
        F.size(details).cast("int").alias("n_competencies"),
        details.alias("competencies"),
    )


def earlier_postings(winners: DataFrame, jobs: DataFrame) -> DataFrame:
    """The batch's counting postings that come before the stored ones of their jobs, or are their jobs' first.

    ``is_stored`` tells whether the job has a stored row, which the posting then replaces.
    """
    stored = jobs.select("job_id", posting_order().alias("stored"))
    return (
        winners.join(stored, "job_id", "left")
        .where(F.col("stored").isNull() | (posting_order() < F.col("stored")))
        .withColumn("is_stored", F.col("stored").isNotNull())
        .drop("stored")
    )


def upsert_jobs(existing: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """New job ids are inserted; a known id keeps its row (first valid posting wins)."""
    return existing.unionByName(batch_jobs.join(existing.select("job_id"), "job_id", "left_anti"))


def build_skill_groups(winners: DataFrame) -> DataFrame:
    """One portfolio skill group per job from its counting posting."""
    levels = level_map(F.col("competencies"))
    thresholds = F.create_map(*[x for k, v in LEVEL_THRESHOLDS.items() for x in (F.lit(k), F.lit(v))])
    keys = F.sort_array(F.col("skill_keys"))
    job_id = F.col("job_id").cast("string")
    return winners.select(
        F.col("job_id").alias("group_id"),
        F.lit("portfolio").alias("group_type"),
        F.concat(F.lit("job_"), job_id, F.lit("_skillgroup")).alias("name"),
        F.concat(F.lit("Skill group for job "), job_id, F.lit(" containing "), F.size(keys).cast("string"), F.lit(" skills")).alias(
            "description"
        ),
        keys.alias("skill_keys"),
        levels.alias("sfia_levels"),
        thresholds.cast("map<string,int>").alias("level_thresholds"),
        F.lit("percentage").alias("threshold_type"),
    )


def mentions_of(winners: DataFrame) -> DataFrame:
    return winners.select("job_id", F.explode("skill_keys").alias("skill_key"))


# ---------------------------------------------------------------- competencies


def stated_links(shredded: DataFrame) -> DataFrame:
    """``competency, group_id`` as often as ok postings state it."""
    names = only_when(is_ok(), distinct_names(F.col("competency_names")))
    return shredded.select(F.explode(names).alias("competency"), F.col("job_id").alias("group_id"))


def competency_links(shredded: DataFrame) -> DataFrame:
    """Distinct ``competency, group_id`` links over every ok posting (repeated ids included)."""
    return stated_links(shredded).distinct()


def competency_groups(links: DataFrame) -> DataFrame:
    """``competency, group_ids``: sorted distinct groups per competency, for output.

    Arrays are built only here, on request; the stored form stays long so a
    competency named by most jobs does not become one huge row.
    """
    return links.groupBy("competency").agg(F.sort_array(F.collect_set("group_id")).alias("group_ids"))


def link_weight(n: F.Column) -> F.Column:
    """``round(1/n, 3)`` on the exact binary value of 1/n, halves to even; NULL for one group.

    Of n = 2 to 5000, only n = 16 makes Spark's decimal HALF_UP rounding differ
    from that (0.0625 is exact, so it rounds to even: 0.062).
    """
    return (
        F.when(n == 1, F.lit(None).cast("double"))
        .when(n == 16, F.lit(0.062))
        .otherwise(F.round(F.lit(1.0) / n, 3))
    )


def competency_weights(links: DataFrame) -> DataFrame:
    """``competency, group_id, weight`` with weight ``round(1/n, 3)`` over n groups."""
    counts = links.groupBy("competency").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    return join_dimension(links, counts, ["competency"]).select("competency", "group_id", link_weight(F.col("n")).alias("weight"))


def upsert_competencies(existing: DataFrame, batch: DataFrame, mode: str = "union") -> DataFrame:
    """Merge competency links. ``union`` keeps earlier groups; ``replace`` lets a
    competency named in the batch keep only the batch's groups."""
    if mode == "replace":
        existing = join_dimension(existing, batch.select("competency").distinct(), ["competency"], "left_anti")
    elif mode != "union":
        raise ValueError(f"unknown mode {mode!r}")
    return existing.unionByName(batch).distinct()


# ---------------------------------------------------------------- edges


def new_edges(existing: DataFrame, batch_edges: DataFrame) -> DataFrame:
    """First edges of the batch whose key pair is absent from the stored edges."""
    return first_edges(batch_edges).join(
        existing.select("parent_key", "child_key"), ["parent_key", "child_key"], "left_anti"
    )


def upsert_edges(existing: DataFrame, batch_edges: DataFrame) -> DataFrame:
    """Add key pairs absent from the stored edges; a stored pair keeps its first weight."""
    return existing.unionByName(new_edges(existing, batch_edges))


def new_links(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch links not stored yet; appended to the stored links they give a union merge."""
    return batch.distinct().join(existing, ["competency", "group_id"], "left_anti")
