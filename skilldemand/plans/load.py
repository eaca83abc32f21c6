"""Load postings and the taxonomy into stored tables, and keep frequencies current.

A load reads a batch of postings, validates it, merges every stored table
with joins (never in place) and publishes the result as one new snapshot of
the :class:`~skilldemand.sources.warehouse.Warehouse`. Rejected postings go to
quarantine and the load's metrics to the audit log of the same snapshot.
Batches give the same tables as one load of all rows, whatever order they
arrive in, and a batch already recorded in the commit log is skipped, so a
load that stopped part way is resumed by running it again.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import frequency as Q
from skilldemand.operators import graph as G
from skilldemand.operators import tables as T
from skilldemand.plans.context import fresh_skills
from skilldemand.session import scratch_dir, staged
from skilldemand.sources import posting_files as PF
from skilldemand.sources import taxonomy as TX
from skilldemand.sources.tables import InputTables
from skilldemand.sources.warehouse import Warehouse

FAILED = ["no_id", "no_skills", "malformed"]
TABLE_ORDER = ["jobs", "skill_groups", "skills", "edges", "competencies", "frequencies"]


def stored_lines(shredded: DataFrame) -> DataFrame:
    """Shredded postings, parsed and stored once for all steps that read them.

    Competencies are stored without the keys of their skills, and their names are not stored
    a second time; steps that need just the names read no other field.
    """
    kept = shredded.drop("doc_hash", "competency_names", "competencies")
    lines = staged(kept.withColumnRenamed("competency_texts", "competencies"), "lines")
    return lines.withColumn("competency_names", F.arrays_zip(F.col("competencies")["name"].alias("name")))


def load_batch(
    wh: Warehouse,
    shredded: DataFrame,
    taxonomy_edges: DataFrame | None,
    batch: str | None = None,
    competency_mode: str = "union",
    failed_files: DataFrame | None = None,
    is_stored: bool = False,
) -> dict[str, int] | None:
    """Merge one batch of shredded postings (and a taxonomy) into the stored tables.

    Returns the batch's audit metrics, or None when ``batch`` was already
    applied. ``taxonomy_edges`` are rows of
    :func:`skilldemand.sources.taxonomy.taxonomy_edges`, or None.
    ``failed_files`` (``file, received_at, reason``) lists uploaded files that
    did not parse; they are quarantined with a NULL ``pos`` and counted in
    the audit. ``is_stored`` says that ``shredded`` are rows of :func:`stored_lines`.
    """
    if batch is not None and wh.is_finished(batch):
        return None
    spark = wh.spark
    lines = shredded if is_stored else stored_lines(shredded)
    cur = wh.tables()

    # Edges and union-merged links only gain rows, and so do jobs, groups and
    # mentions while batches arrive in posting order: those are appended, so a
    # batch writes just its new rows. A late batch that holds an earlier posting
    # of a stored job rewrites the three tables without that job's old rows.
    winners = staged(T.earlier_postings(T.winning_postings(lines), cur["jobs"]), "winners")
    appended = job_tables(winners)
    changed = {}
    replaced = winners.where("is_stored").select("job_id")
    if not replaced.isEmpty():
        changed = {name: without_jobs(cur[name], replaced).unionByName(appended.pop(name)) for name in list(appended)}

    batch_skills = staged(T.job_skills(lines), "batch-skills")
    skills = T.upsert_skills(cur["skills"], batch_skills)
    tax = taxonomy_edges if taxonomy_edges is not None else spark.createDataFrame([], "edge_pos bigint, source string, parent string, child string, weight double")
    fresh_edges = T.new_edges(cur["edges"], tax)
    appended["edges"] = fresh_edges
    edges = cur["edges"].unionByName(fresh_edges)
    nodes = T.upsert_taxonomy_skills(skills, tax)
    skills = skills.unionByName(nodes)
    skills = T.tag_skill_provenance(skills, batch_skills, TX.end_keys(edges))
    changed["skills"] = skills
    batch_links = T.competency_links(lines)
    if competency_mode == "union":
        appended["competency_links"] = T.new_links(cur["competency_links"], batch_links)
    else:
        changed["competency_links"] = T.upsert_competencies(cur["competency_links"], batch_links, competency_mode)

    line_status = lines.select("file", "pos", "job_id", "status").distinct()
    quarantine = line_status.where(F.col("status") != "ok")
    if failed_files is not None:
        failed = failed_files.select(
            "file",
            F.lit(None).cast("bigint").alias("pos"),
            F.lit(None).cast("bigint").alias("job_id"),
            F.concat(F.col("reason"), F.lit("_file")).alias("status"),
        )
        quarantine = quarantine.unionByName(failed)
    metrics = {}

    def audit() -> DataFrame:
        counts = line_status.agg(
            F.count(F.lit(1)).alias("postings_total"),
            F.count_if(F.col("status") == "ok").alias("postings_succeeded"),
            F.count_if(F.col("status").isin(FAILED)).alias("postings_failed"),
        )
        metrics.update(counts.first().asDict())
        metrics.update(
            row_counts(
                competencies_written=T.stated_links(lines).select("competency").distinct(),
                taxonomy_skills_created=nodes,
                edges_added=fresh_edges,
                edges_skipped=tax,
                job_skills_tagged=batch_skills,
                **({} if failed_files is None else {"files_failed": failed_files}),
            )
        )
        metrics["edges_skipped"] -= metrics["edges_added"]
        return audit_rows(spark, metrics, batch)

    wh.commit(changed, batch=batch, quarantine=quarantine, audit=audit, appended=appended)
    return metrics


def audit_rows(spark: SparkSession, metrics: dict[str, int], batch: str | None) -> DataFrame:
    """``metric, value, batch`` as the audit log keeps them."""
    return spark.createDataFrame(sorted(metrics.items()), "metric string, value bigint").withColumn("batch", F.lit(batch))


def row_counts(**tables: DataFrame) -> dict[str, int]:
    """How many rows each table has, in one job."""
    named = [df.select(F.lit(name).alias("name")) for name, df in tables.items()]
    counts = reduce(DataFrame.union, named).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return dict.fromkeys(tables, 0) | {row["name"]: row["rows"] for row in counts.collect()}


def job_tables(winners: DataFrame) -> dict[str, DataFrame]:
    """The rows that jobs' counting postings give to each table kept per job."""
    return {
        "jobs": T.job_rows(winners),
        "skill_groups": T.build_skill_groups(winners),
        "mentions": T.mentions_of(winners),
    }


def without_jobs(table: DataFrame, job_ids: DataFrame) -> DataFrame:
    """``table`` without the rows of ``job_ids``; a job's group has the job's id."""
    key = "job_id" if "job_id" in table.columns else "group_id"
    return table.join(job_ids.select(F.col("job_id").alias(key)), key, "left_anti")


def load_taxonomy_into(wh: Warehouse, taxonomy_edges: DataFrame, batch: str | None = None) -> dict[str, int] | None:
    """Merge a taxonomy import alone into the stored edges and skills.

    Absent key pairs are added with their first weight, stored pairs keep
    theirs, nodes no skill matches become taxonomy skills, and job skills that
    the import names are marked as known to the taxonomy. The merge is
    published as a new snapshot with its counts in the audit log; returns the
    counts, or None when ``batch`` was already applied.
    """
    if batch is not None and wh.is_finished(batch):
        return None
    cur = wh.tables()
    fresh = T.new_edges(cur["edges"], taxonomy_edges)
    nodes = T.upsert_taxonomy_skills(cur["skills"], taxonomy_edges)
    added = fresh.count()
    metrics = {
        "edges_added": added,
        "edges_skipped": taxonomy_edges.count() - added,
        "taxonomy_skills_created": nodes.count(),
    }
    known = TX.end_keys(cur["edges"].unionByName(fresh))
    skills = cur["skills"].unionByName(nodes)
    skills = T.tag_skill_provenance(skills, skills.where("in_job_data"), known)
    audit = partial(audit_rows, wh.spark, metrics, batch)
    wh.commit({"skills": skills}, batch=batch, audit=audit, appended={"edges": fresh})
    return metrics


def refresh_frequencies_in(wh: Warehouse, as_of: dt.datetime, max_paths: int = G.MAX_PATHS) -> DataFrame:
    """Recompute the frequencies table from stored mentions and edges; replace it whole."""
    rows = frequency_rows(wh.read("mentions"), wh.read("edges"), wh.read("skills"), as_of, max_paths)
    wh.commit({"frequencies": rows})
    return wh.read("frequencies")


def frequency_rows(
    mentions: DataFrame, edges: DataFrame, skills: DataFrame, as_of: dt.datetime, max_paths: int = G.MAX_PATHS
) -> DataFrame:
    """The frequencies table over mentions and edges, named from the skills and stamped with ``as_of``."""
    paths = G.ancestor_paths(edges.select("parent_key", "child_key"), None, max_paths)
    return Q.skill_frequencies(mentions, paths).join(skills.select("skill_key", "name"), "skill_key", "left").select(
        "skill_key",
        F.coalesce("name", "skill_key").alias("name"),
        "direct_frequency",
        "total_frequency",
        "job_count",
        F.lit(as_of).cast("timestamp").alias("last_updated"),
    )


def withdraw_lines(
    wh: Warehouse, withdrawn: DataFrame, remaining: DataFrame, taxonomy_edges: DataFrame, as_of: dt.datetime
) -> None:
    """Take shredded postings back out of the stored tables, as if only ``remaining`` had been loaded.

    Only jobs that a withdrawn posting names are rebuilt, from their remaining
    postings; other jobs keep their rows. All tables, frequencies included,
    are published as one snapshot. Both are read several times, so they should be
    rows of :func:`stored_lines`.
    """
    touched = staged(withdrawn.where(X.is_ok()).select("job_id").distinct(), "touched-jobs")
    cur = wh.tables()
    rebuilt = staged(remaining.join(touched, "job_id", "left_semi"), "rebuilt-lines")
    winners = staged(T.winning_postings(rebuilt), "winners")
    fresh = {**job_tables(winners), "competency_links": T.competency_links(rebuilt)}
    changed = {name: without_jobs(cur[name], touched).unionByName(rows.select(*cur[name].columns)) for name, rows in fresh.items()}
    changed["mentions"] = staged(changed["mentions"], "mentions")
    changed["skills"] = fresh_skills(remaining, taxonomy_edges)
    changed["frequencies"] = frequency_rows(changed["mentions"], cur["edges"], changed["skills"], as_of)
    wh.commit(changed)


def reset_frequencies_in(wh: Warehouse) -> DataFrame:
    """Replace the frequencies table with an empty one; other tables stay."""
    wh.commit({"frequencies": wh.spark.createDataFrame([], T.FREQUENCIES_SCHEMA)})
    return wh.read("frequencies")


def table_counts_of(wh: Warehouse) -> DataFrame:
    """Rows in each stored table; competencies counts distinct competency names."""
    counts = {
        "jobs": wh.read("jobs").count(),
        "skill_groups": wh.read("skill_groups").count(),
        "skills": wh.read("skills").count(),
        "edges": wh.read("edges").count(),
        "competencies": wh.read("competency_links").select("competency").distinct().count(),
        "frequencies": wh.read("frequencies").count(),
    }
    return wh.spark.createDataFrame([(k, counts[k]) for k in TABLE_ORDER], "table_name string, row_count bigint")


def vocabulary(wh: Warehouse) -> DataFrame:
    return wh.read("skills").select(
        "skill_key", "name", "origin", "first_job_id", "is_parent_skill", "in_job_data", "found_in_hierarchy"
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


# ------------------------------------------------------------------ jobs


def load_postings(spark: SparkSession, root: str) -> DataFrame:
    """Whole load of posting lines and the taxonomy into empty tables; returns the skill vocabulary."""
    inputs = InputTables(spark, root)
    wh = new_warehouse(spark, "load")
    load_batch(wh, X.shred_postings(inputs.postings()), TX.taxonomy_edges(inputs.taxonomy()))
    return vocabulary(wh)


def load_posting_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole load from uploaded posting files (first page of each); returns the skill vocabulary.

    Files that do not parse are quarantined and counted in the load's audit.
    """
    inputs = InputTables(spark, root)
    wh = new_warehouse(spark, "load-files")
    files = inputs.posting_files()
    load_batch(
        wh, PF.read_posting_files(files), TX.taxonomy_edges(inputs.taxonomy()), failed_files=PF.failed_files(files)
    )
    return vocabulary(wh)


def _full_load(spark: SparkSession, root: str, wh: Warehouse, lines: DataFrame | None = None) -> Warehouse:
    """Clear the tables, load everything and refresh; ``lines`` are the :func:`stored_lines`, if there are any yet."""
    inputs = InputTables(spark, root)
    wh.clear()
    if lines is None:
        lines = stored_lines(X.shred_postings(inputs.postings()))
    load_batch(wh, lines, TX.taxonomy_edges(inputs.taxonomy()), is_stored=True)
    refresh_frequencies_in(wh, _now())
    return wh


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Fresh tables, a whole load and a frequency refresh; returns the frequency summary.

    The ten skills with the largest totals are written to ``reports/top_skills``
    beside the tables.
    """
    wh = _full_load(spark, root, new_warehouse(spark, "refresh"))
    frequencies = wh.read("frequencies")
    top_skills_of(frequencies).write.json(f"{wh.root}/reports/top_skills")
    return Q.frequency_summary(frequencies)


def top_skills_of(frequencies: DataFrame, count: int = 10) -> DataFrame:
    """The skills with the largest totals, ranked."""
    return Q.ranked(frequencies, [F.col("total_frequency").desc(), "name", "skill_key"], count)


def refresh_frequencies(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Load, then recompute and replace the stored frequencies stamped with ``as_of``."""
    inputs = InputTables(spark, root)
    wh = new_warehouse(spark, "freq")
    load_batch(wh, X.shred_postings(inputs.postings()), TX.taxonomy_edges(inputs.taxonomy()))
    return refresh_frequencies_in(wh, as_of or _now())


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each stored table after a full load and frequency refresh."""
    return table_counts_of(_full_load(spark, root, new_warehouse(spark, "counts")))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of one fresh load: postings read, accepted and rejected, and the taxonomy merge."""
    inputs = InputTables(spark, root)
    wh = new_warehouse(spark, "audit")
    metrics = load_batch(wh, X.shred_postings(inputs.postings()), TX.taxonomy_edges(inputs.taxonomy()))
    return spark.createDataFrame(sorted(metrics.items()), "metric string, value bigint")


def reset_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """After a full load and refresh, empty the frequencies table; returns its (empty) summary."""
    wh = _full_load(spark, root, new_warehouse(spark, "reset"))
    return Q.frequency_summary(reset_frequencies_in(wh))


def reload_from_scratch(spark: SparkSession, root: str) -> DataFrame:
    """Clear every table of a warehouse that already holds data, then load again."""
    wh = new_warehouse(spark, "reload")
    inputs = InputTables(spark, root)
    # Some earlier state: one month of postings and no taxonomy.
    lines = stored_lines(X.shred_postings(inputs.postings()))
    load_batch(wh, lines.where(F.col("received_at") < F.lit("2026-02-01").cast("timestamp")), None, is_stored=True)
    _full_load(spark, root, wh, lines)
    return table_counts_of(wh)


def month_batches(lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split shredded lines into monthly batches of arrival time, in posting order."""
    months = [r[0] for r in lines.select(F.date_format("received_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    return [(m, lines.where(F.date_format("received_at", "yyyy-MM") == m)) for m in months]


def load_postings_incremental(spark: SparkSession, root: str, split_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Load postings in two batches onto existing tables; returns table counts after a refresh."""
    inputs = InputTables(spark, root)
    lines = stored_lines(X.shred_postings(inputs.postings()))
    tax = TX.taxonomy_edges(inputs.taxonomy())
    cut = F.lit(split_at).cast("timestamp")
    wh = new_warehouse(spark, "incremental")
    load_batch(wh, lines.where(F.col("received_at") < cut), tax, batch="before", is_stored=True)
    load_batch(wh, lines.where(F.col("received_at") >= cut), tax, batch="after", is_stored=True)
    refresh_frequencies_in(wh, _now())
    return table_counts_of(wh)


def resume_after_stop(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Stop a monthly-batched load after ``stop_after`` batches, restart it, and return table counts.

    The restart uses a fresh handle on the same folder, as a new driver would;
    it skips the recorded batches, loads the rest, and a repeated finished
    batch is a no-op.
    """
    inputs = InputTables(spark, root)
    lines = stored_lines(X.shred_postings(inputs.postings()))
    tax = TX.taxonomy_edges(inputs.taxonomy())
    wh = new_warehouse(spark, "resume")
    batches = month_batches(lines)
    for name, batch in batches[:stop_after]:
        load_batch(wh, batch, tax, batch=name, is_stored=True)
    restarted = Warehouse(spark, wh.root)
    for name, batch in batches:
        load_batch(restarted, batch, tax, batch=name, is_stored=True)
    if batches:
        load_batch(restarted, batches[0][1], tax, batch=batches[0][0], is_stored=True)
    refresh_frequencies_in(restarted, _now())
    return table_counts_of(restarted)


def withdraw_board(spark: SparkSession, root: str, board: str = "board07") -> DataFrame:
    """Load everything, then take back what one job board delivered; returns the skills left with their demand.

    A board's postings are those whose file lies under ``landing/<board>/``.
    """
    inputs = InputTables(spark, root)
    lines = stored_lines(X.shred_postings(inputs.postings()))
    wh = _full_load(spark, root, new_warehouse(spark, "withdraw"), lines)
    of_board = F.coalesce(F.col("file").startswith(f"landing/{board}/"), F.lit(False))
    withdraw_lines(wh, lines.where(of_board), lines.where(~of_board), TX.taxonomy_edges(inputs.taxonomy()), _now())
    counts = ["direct_frequency", "total_frequency", "job_count"]
    return wh.read("skills").join(wh.read("frequencies").select("skill_key", *counts), "skill_key", "left").select(
        "skill_key", "name", "origin", "first_job_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def changed_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    """Skills whose total or job count differs between two frequency tables; a missing row counts 0."""
    def counts(freq: DataFrame, when: str) -> DataFrame:
        return freq.select("skill_key", F.col("total_frequency").alias(f"total_{when}"), F.col("job_count").alias(f"jobs_{when}"))

    columns = ["total_before", "total_after", "jobs_before", "jobs_after"]
    both = counts(before, "before").join(counts(after, "after"), "skill_key", "full").select(
        "skill_key", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
    return both.where("total_before != total_after OR jobs_before != jobs_after")


def apply_taxonomy_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merge later taxonomy imports into loaded tables and refresh; returns the skills whose demand changed."""
    inputs = InputTables(spark, root)
    wh = _full_load(spark, root, new_warehouse(spark, "taxonomy-updates"))
    before = wh.read("frequencies")
    loaded = TX.taxonomy_edges(inputs.taxonomy()).count()
    updates = TX.taxonomy_edges(inputs.taxonomy_updates()).withColumn("edge_pos", F.col("edge_pos") + F.lit(loaded))
    load_taxonomy_into(wh, updates)
    return changed_demand(before, refresh_frequencies_in(wh, _now()))


def competency_table(links: DataFrame) -> DataFrame:
    """One row per competency: how many groups it is linked to and the weight each link carries."""
    counts = links.groupBy("competency").agg(F.count(F.lit(1)).alias("groups"))
    return counts.withColumn("group_weight", T.link_weight(F.col("groups")))


def export_tables(wh: Warehouse, path: str, as_of: dt.datetime) -> DataFrame:
    """Write every table as JSON (null fields kept) under ``path``; returns what was written.

    ``competencies`` has one row per competency; its links to groups are
    exported as stored, one per row, under ``competency_links``.
    """
    links = wh.read("competency_links").withColumn("exported_at", F.lit(as_of).cast("timestamp"))
    links.write.option("ignoreNullFields", "false").json(f"{path}/competency_links")
    rows = []
    for name, stored in [
        ("jobs", "jobs"),
        ("skill_groups", "skill_groups"),
        ("skills", "skills"),
        ("edges", "edges"),
        ("competencies", "competency_links"),
        ("frequencies", "frequencies"),
    ]:
        df = wh.read(stored)
        if stored == "competency_links":
            df = competency_table(df)
        df = df.withColumn("exported_at", F.lit(as_of).cast("timestamp"))
        df.write.option("ignoreNullFields", "false").json(f"{path}/{name}")
        rows.append((name, wh.spark.read.json(f"{path}/{name}").count(), as_of))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, exported_at timestamp")


def export_all_tables(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """After a full load and refresh, export every table as JSON with the export time."""
    wh = _full_load(spark, root, new_warehouse(spark, "export"))
    return export_tables(wh, f"{wh.root}/export", as_of or _now())
