"""Reports written as JSON: frequency, hierarchy, coverage and relationships.

Each report job loads the postings and taxonomy into fresh tables, refreshes
frequencies, writes the report under the warehouse folder with its generation
time, and returns the report rows. Sections are bounded top-k lists or, for
whole-table sections, the rows themselves in long form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import frequency as Q
from skilldemand.plans.context import Analysis
from skilldemand.plans.load import _full_load, new_warehouse
from skilldemand.plans.search import subtree_rows
from skilldemand.plans.vocabulary import coverage, named_edges_of
from skilldemand.sources.warehouse import Warehouse


_DEMAND = "skill_key string, name string, direct_frequency bigint, total_frequency bigint, job_count bigint"
FREQUENCY_SCHEMA = f"section string, rank int, {_DEMAND}, source string"
HIERARCHY_SCHEMA = f"root string, level int, {_DEMAND}"
RELATIONSHIPS_SCHEMA = "section string, rank int, parent_skill string, child_skill string, weight double, source string"


def _write(df: DataFrame, path: str, generated_at: dt.datetime) -> None:
    df.withColumn("generated_at", F.lit(generated_at).cast("timestamp")).write.option(
        "ignoreNullFields", "false"
    ).json(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a written report; the schema also holds for a report without rows."""
    return spark.read.schema(schema).json(path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def frequency_report_of(wh: Warehouse) -> DataFrame:
    """Sections top_by_total (50), top_by_direct (30) and breakdown (20, with source labels)."""
    freq = wh.read("frequencies").join(wh.read("skills").select("skill_key", "origin"), "skill_key", "left")
    cols = ["rank", "skill_key", "name", "direct_frequency", "total_frequency", "job_count"]

    def section(label: str, key: str, n: int, with_source: bool) -> DataFrame:
        top = Q.ranked(freq, [F.col(key).desc(), "name", "skill_key"], n)
        source = (
            F.when(F.col("origin") == "job", "Job-extracted").otherwise("Hierarchy")
            if with_source
            else F.lit(None).cast("string")
        )
        return top.select(F.lit(label).alias("section"), *cols, source.alias("source"))

    return (
        section("top_by_total", "total_frequency", 50, False)
        .unionByName(section("top_by_direct", "direct_frequency", 30, False))
        .unionByName(section("breakdown", "total_frequency", 20, True))
    )


def frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the frequency report (summary and three ranked sections); returns the section rows."""
    wh = _full_load(spark, root, new_warehouse(spark, "freq-report"))
    at = _now()
    rows = frequency_report_of(wh)
    _write(rows, f"{wh.root}/reports/frequency/sections", at)
    _write(Q.frequency_summary(wh.read("frequencies")), f"{wh.root}/reports/frequency/summary", at)
    return _read(spark, f"{wh.root}/reports/frequency/sections", FREQUENCY_SCHEMA)


def hierarchy_report(
    spark: SparkSession, root: str, max_depth: int = 3, roots_wanted: list[str] | None = None
) -> DataFrame:
    """Write demand for taxonomy roots down to three levels, one row per walk.

    All skills without a parent are reported, or the skills in ``roots_wanted``,
    by name in any case; names that the taxonomy lacks are left out.
    """
    wh = _full_load(spark, root, new_warehouse(spark, "tree-report"))
    keys = wh.read("edges").select("parent_key", "child_key")
    roots = keys.select(F.col("parent_key").alias("skill_key")).distinct().join(
        keys.select(F.col("child_key").alias("skill_key")), "skill_key", "left_anti"
    )
    if roots_wanted is not None:
        wanted = spark.createDataFrame([(name,) for name in roots_wanted], "name string").select(F.lower(F.trim("name")).alias("skill_key"))
        nodes = keys.select(F.explode(F.array("parent_key", "child_key")).alias("skill_key"))
        roots = wanted.distinct().join(nodes, "skill_key", "left_semi")
    rows = subtree_rows(
        keys, wh.read("skills"), roots.select(F.col("skill_key").alias("root_id"), "skill_key"), wh.read("frequencies"), max_depth
    )
    out = rows.select(F.col("root_id").alias("root"), "level", "skill_key", "name", "direct_frequency", "total_frequency", "job_count")
    _write(out, f"{wh.root}/reports/hierarchy", _now())
    return _read(spark, f"{wh.root}/reports/hierarchy", HIERARCHY_SCHEMA)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every skill's coverage class with class sizes and the total skill count."""
    wh = _full_load(spark, root, new_warehouse(spark, "coverage-report"))
    c = coverage(wh.read("skills"))
    sizes = c.groupBy("coverage").agg(F.count(F.lit(1)).alias("class_size"))
    rows = c.join(sizes, "coverage").select("skill_key", "name", "coverage", "class_size")
    at = _now()
    _write(rows.orderBy("coverage", "name", "skill_key"), f"{wh.root}/reports/coverage/skills", at)
    _write(c.agg(F.count(F.lit(1)).alias("total_skills")), f"{wh.root}/reports/coverage/total", at)
    written = _read(spark, f"{wh.root}/reports/coverage/skills", "skill_key string, name string, coverage string, class_size bigint")
    return written.orderBy("coverage", "name", "skill_key")


def relationships_report(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """Write the heaviest edges and then every edge by weight, with display names."""
    a = Analysis(spark, root)
    wh = new_warehouse(spark, "edge-report")
    named = named_edges_of(a.first_edges, a.skills)
    order = [F.col("weight").desc(), "parent_skill", "child_skill", "parent_key", "child_key"]
    cols = ["rank", "parent_skill", "child_skill", "weight", "source"]
    rows = Q.ranked(named, order, top).select(F.lit("top").alias("section"), *cols).unionByName(
        Q.ranked(named, order, None).select(F.lit("all").alias("section"), *cols)
    )
    _write(rows, f"{wh.root}/reports/relationships", _now())
    return _read(spark, f"{wh.root}/reports/relationships", RELATIONSHIPS_SCHEMA)
