"""Shared derivations over one folder of input tables.

An :class:`Analysis` builds each derived DataFrame once (shredded postings,
mentions, taxonomy edges, ancestor paths, frequencies, the skill vocabulary)
so that jobs combining several of them describe one plan. Derivations that
later steps read several times are checkpointed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import frequency as Q
from skilldemand.operators import graph as G
from skilldemand.operators import tables as T
from skilldemand.sources import taxonomy as TX
from skilldemand.sources.tables import InputTables


def fresh_skills(shredded: DataFrame, edges: DataFrame) -> DataFrame:
    """The skill table a load into empty tables produces, one row per key that a
    posting or the taxonomy names; a key named by both is a job skill.

    The postings are aggregated once and joined once with the taxonomy's nodes.
    The result is no larger than the vocabulary and is kept, since most jobs
    join it more than once.
    """
    nodes = T.taxonomy_nodes(edges).select("skill_key", F.col("name").alias("node_name"), F.col("is_parent_skill").alias("parent"))
    both = T.job_skills(shredded).join(nodes, "skill_key", "full")
    from_job = F.col("first_job_id").isNotNull()
    skills = both.select(
        "skill_key",
        F.when(from_job, F.col("skill_key")).otherwise(F.col("node_name")).alias("name"),
        F.when(from_job, F.concat(F.lit("Skill extracted from job "), F.col("first_job_id").cast("string")))
        .otherwise(F.concat(F.lit("Skill from hierarchy: "), F.col("node_name")))
        .alias("description"),
        F.when(from_job, "job").otherwise("hierarchy").alias("origin"),
        "first_job_id",
        (~from_job & F.col("parent")).alias("is_parent_skill"),
        from_job.alias("in_job_data"),
        F.col("node_name").isNotNull().alias("found_in_hierarchy"),
        "first_seen",
    )
    return skills.checkpoint(eager=True)


CORE_COLUMNS = ["file", "pos", "received_at", "job_id", "status", "skill_keys", "posted_at", "doc_hash"]


class Analysis:
    """Derived DataFrames over the input tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_paths: int = G.MAX_PATHS):
        self.inputs = InputTables(spark, root)
        self.spark = self.inputs.spark
        self.max_paths = max_paths

    @cached_property
    def shredded(self) -> DataFrame:
        """Every posting line shredded into typed columns (lazy)."""
        return X.shred_postings(self.inputs.postings())

    @cached_property
    def core(self) -> DataFrame:
        """The narrow part of the shredded lines that most jobs read, kept once.

        Jobs that combine mentions, the vocabulary and validation read this
        persisted copy instead of parsing the JSON again for each branch. Its
        lineage is just the scan and the parse, so a block lost with an
        executor is recomputed from the input file.
        """
        return self.shredded.select(*CORE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def edges(self) -> DataFrame:
        return TX.taxonomy_edges(self.inputs.taxonomy())

    @cached_property
    def keys(self) -> DataFrame:
        return TX.edge_keys(self.edges)

    @cached_property
    def mentions(self) -> DataFrame:
        return X.skill_mentions(self.core)

    @cached_property
    def paths(self) -> DataFrame:
        """Upward paths from every taxonomy node; the walk reads the graph only,
        and the roll-up joins it to whichever skills are mentioned."""
        return G.ancestor_paths(self.keys, None, self.max_paths)

    def mentioned_paths(self) -> DataFrame:
        """Upward paths of mentioned skills only."""
        seeds = self.mentions.select("skill_key").distinct()
        return self.paths.join(seeds, "skill_key", "left_semi")

    @cached_property
    def frequencies(self) -> DataFrame:
        return Q.skill_frequencies(self.mentions, self.paths)

    @cached_property
    def skills(self) -> DataFrame:
        return fresh_skills(self.core, self.edges)

    @cached_property
    def links(self) -> DataFrame:
        return T.competency_links(self.shredded)

    @cached_property
    def first_edges(self) -> DataFrame:
        return TX.first_edges(self.edges)

    def named_frequencies(self) -> DataFrame:
        return self.frequencies.join(self.skills.select("skill_key", "name", "origin"), "skill_key", "left").withColumn(
            "name", F.coalesce("name", "skill_key")
        )
