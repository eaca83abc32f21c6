"""Two-batch merge jobs: stored snapshots, and results equal to one merge of all rows."""

import collections
import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as B
from skilldemand.operators import extract as X
from skilldemand.plans import competencies, load, postings
from skilldemand.sources import taxonomy as TX
from skilldemand.sources import warehouse
from skilldemand.sources.tables import InputTables
from skilldemand.sources.warehouse import Warehouse

TABLES = ["jobs", "skill_groups", "mentions", "competency_links", "edges", "skills", "frequencies"]

SPLIT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = pq.read_table(f"{root}/postings.parquet").to_pylist()
    tax = pq.read_table(f"{root}/taxonomy.parquet").to_pylist()
    return root, rows, tax


def _stored_in_snapshot(df, table, snapshot=2):
    files = df.inputFiles()
    assert files and all(f"/snap-{snapshot:06d}/{table}/" in f for f in files)


def test_upsert_jobs(spark, tables):
    root, rows, _ = tables
    df = competencies.upsert_jobs(spark, root)
    _stored_in_snapshot(df, "jobs")
    exp = {
        jid: (jid, r["file"], r["pos"], len(B.named_competencies(json.loads(r["doc"]))))
        for jid, r in B.winners(rows).items()
    }
    got = {r.job_id: (r.group_id, r.file, r.pos, r.n_competencies) for r in df.collect()}
    assert got == exp


def test_upsert_skills(spark, tables):
    root, rows, _ = tables
    df = competencies.upsert_skills(spark, root)
    _stored_in_snapshot(df, "skills")
    first: dict[str, int] = {}
    for jid, r in sorted(
        ((jid, r) for r in B.distinct_lines(rows) for status, jid in [B.validate(r["doc"])] if status == "ok"),
        key=lambda x: (x[1]["received_at"], x[1]["file"], x[1]["pos"]),
    ):
        for k in B.skill_keys(json.loads(r["doc"])):
            first.setdefault(k, jid)
    exp = {(k, k, j, f"Skill extracted from job {j}") for k, j in first.items()}
    assert {tuple(r) for r in df.collect()} == exp


def _weights(links):
    n = {}
    for c, _ in links:
        n[c] = n.get(c, 0) + 1
    return {(c, g, None if n[c] == 1 else round(1 / n[c], 3)) for c, g in links}


def test_upsert_competencies(spark, tables):
    root, rows, _ = tables
    early = [r for r in rows if r["received_at"] < SPLIT]
    late = [r for r in rows if r["received_at"] >= SPLIT]
    union = competencies.upsert_competencies(spark, root)
    assert {tuple(r) for r in union.collect()} == _weights(B.competency_links(early) | B.competency_links(late))
    b1, b2 = B.competency_links(early), B.competency_links(late)
    renamed = {c for c, _ in b2}
    replaced = {link for link in b1 if link[0] not in renamed} | b2
    got = {tuple(r) for r in competencies.upsert_competencies_replace(spark, root).collect()}
    assert got == _weights(replaced)


def test_file_load_quarantines_unparsable_files(spark, tables, tmp_root):
    from skilldemand.sources import posting_files as PF

    root, _, _ = tables
    bodies = pq.read_table(f"{root}/posting_files.parquet").to_pylist()
    bad = {r["file"] for r in bodies if B.envelope_jobs(r["body"]) is None}
    inputs = InputTables(spark, root)
    files = inputs.posting_files()
    wh = Warehouse(spark, f"{tmp_root}/store")
    metrics = load.load_batch(
        wh, PF.read_posting_files(files), TX.taxonomy_edges(inputs.taxonomy()), failed_files=PF.failed_files(files)
    )
    assert metrics["files_failed"] == len(bad)
    quarantined = {r.file for r in wh.quarantine().where("pos IS NULL").collect()}
    assert quarantined == bad
    assert {r.file for r in postings_failed(spark, root)} == bad


def postings_failed(spark, root):
    from skilldemand.plans import postings

    return postings.failed_posting_files(spark, root).collect()


def test_warehouse_append_compact_and_rerun(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    ids = lambda xs: spark.createDataFrame([(x, "java") for x in xs], "job_id bigint, skill_key string")
    wh.commit({}, batch="a", appended={"mentions": ids([1, 2])})
    wh.commit({}, batch="b", appended={"mentions": ids([3])})
    assert sorted(r.job_id for r in wh.read("mentions").collect()) == [1, 2, 3]
    assert len(wh.head()["tables"]["mentions"]) == 2
    # A commit whose data was written but whose record never landed leaves an
    # unreferenced folder; running the commit again overwrites it.
    ids([99]).write.parquet(f"{tmp_root}/wh/snap-000003/mentions")
    reopened = Warehouse(spark, wh.root)
    assert sorted(r.job_id for r in reopened.read("mentions").collect()) == [1, 2, 3]
    reopened.commit({}, batch="c", appended={"mentions": ids([4])})
    assert sorted(r.job_id for r in reopened.read("mentions").collect()) == [1, 2, 3, 4]
    reopened.compact("mentions")
    assert len(reopened.head()["tables"]["mentions"]) == 1
    assert sorted(r.job_id for r in Warehouse(spark, wh.root).read("mentions").collect()) == [1, 2, 3, 4]
    assert Warehouse(spark, wh.root).finished_batches() == {"a", "b", "c"}
    assert Warehouse(spark, wh.root).is_finished("b")
    # Clearing the tables forgets the applied batches, so a reload applies them again.
    cleared = Warehouse(spark, wh.root)
    cleared.clear()
    assert not Warehouse(spark, wh.root).is_finished("b")
    assert Warehouse(spark, wh.root).finished_batches() == set()
    cleared.commit({}, batch="a", appended={"mentions": ids([5])})
    assert Warehouse(spark, wh.root).finished_batches() == {"a"}
    assert [r.job_id for r in Warehouse(spark, wh.root).read("mentions").collect()] == [5]


def _same_tables(one, two, but=()):
    for table in set(TABLES) - set(but):
        rows = [
            collections.Counter(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in wh.read(table).drop("last_updated").collect())
            for wh in (one, two)
        ]
        assert rows[0] == rows[1], table


def test_appended_folders_are_folded(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PARTS", 2)
    wh = Warehouse(spark, f"{tmp_root}/wh")
    for n in range(4):
        wh.commit({}, appended={"mentions": spark.createDataFrame([(n, "java")], "job_id bigint, skill_key string")})
        assert len(wh.head()["tables"]["mentions"]) <= 2
    assert sorted(r.job_id for r in wh.read("mentions").collect()) == [0, 1, 2, 3]


def test_unreadable_files_are_reported(spark, tables):
    root, _, _ = tables
    reports = os.path.join(spark.conf.get("spark.checkpoint.dir"), "skilldemand", "unreadable-files-*")
    earlier = set(glob.glob(reports))
    postings.read_postings(spark, root)
    (report,) = set(glob.glob(reports)) - earlier
    bad = {r["file"] for r in pq.read_table(f"{root}/posting_files.parquet").to_pylist() if B.envelope_jobs(r["body"]) is None}
    assert {r.file for r in spark.read.schema("file string").json(report).collect()} == bad


def test_batches_in_any_order_equal_one_load(spark, tables, tmp_root):
    root, _, _ = tables
    inputs = InputTables(spark, root)
    lines, tax = X.shred_postings(inputs.postings()), TX.taxonomy_edges(inputs.taxonomy())
    one = Warehouse(spark, f"{tmp_root}/one")
    load.load_batch(one, lines, tax)
    batches = load.month_batches(lines)[::-1]
    stopped = Warehouse(spark, f"{tmp_root}/many")
    for name, batch in batches[:2]:
        load.load_batch(stopped, batch, tax, batch=name)
    resumed = Warehouse(spark, stopped.root)
    for name, batch in batches:
        load.load_batch(resumed, batch, tax, batch=name)
    _same_tables(one, resumed)


def test_withdrawn_board_leaves_a_load_of_the_rest(spark, tables, tmp_root):
    root, rows, _ = tables
    board = collections.Counter(r["file"].split("/")[1] for r in rows).most_common(1)[0][0]
    inputs = InputTables(spark, root)
    postings, tax = inputs.postings(), TX.taxonomy_edges(inputs.taxonomy())
    of_board = F.col("file").startswith(f"landing/{board}/")
    rest = X.shred_postings(postings.where(~of_board))
    one, whole = Warehouse(spark, f"{tmp_root}/rest"), Warehouse(spark, f"{tmp_root}/whole")
    load.load_batch(one, rest, tax)
    load.load_batch(whole, X.shred_postings(postings), tax)
    for wh in (one, whole):
        load.refresh_frequencies_in(wh, SPLIT)
    before = whole.head()["snapshot"]
    load.withdraw_lines(whole, X.shred_postings(postings.where(of_board)), rest, tax, SPLIT)
    assert whole.head()["snapshot"] == before + 1
    _same_tables(one, whole)


def test_later_taxonomy_imports(spark, tables, tmp_root):
    root, rows, tax = tables
    later = pq.read_table(f"{root}/taxonomy_updates.parquet").to_pylist()
    ment, edges = B.mentions(rows), B.edge_keys(tax)
    before, after = B.skill_frequencies(ment, edges), B.skill_frequencies(ment, edges | B.edge_keys(later))
    exp = set()
    for k in before.keys() | after.keys():
        (_, t0, j0), (_, t1, j1) = before.get(k, (0, 0, 0)), after.get(k, (0, 0, 0))
        if (t0, j0) != (t1, j1):
            exp.add((k, t0, t1, j0, j1))
    assert {tuple(r) for r in load.apply_taxonomy_updates(spark, root).collect()} == exp

    inputs = InputTables(spark, root)
    lines, base = X.shred_postings(inputs.postings()), TX.taxonomy_edges(inputs.taxonomy())
    updates = TX.taxonomy_edges(inputs.taxonomy_updates()).withColumn("edge_pos", F.col("edge_pos") + F.lit(base.count()))
    cut = F.lit(SPLIT).cast("timestamp")
    last, between = Warehouse(spark, f"{tmp_root}/last"), Warehouse(spark, f"{tmp_root}/between")
    load.load_batch(last, lines, base)
    load.load_taxonomy_into(last, updates)
    load.load_taxonomy_into(last, updates)
    load.load_batch(between, lines.where(F.col("received_at") < cut), base)
    load.load_taxonomy_into(between, updates)
    load.load_batch(between, lines.where(F.col("received_at") >= cut), base)
    _same_tables(last, between)


def test_two_batch_load_equals_one_load(spark, tables, tmp_root):
    root, _, _ = tables
    inputs = InputTables(spark, root)
    lines = X.shred_postings(inputs.postings())
    tax = TX.taxonomy_edges(inputs.taxonomy())
    one = Warehouse(spark, f"{tmp_root}/one")
    load.load_batch(one, lines, tax)
    two = Warehouse(spark, f"{tmp_root}/two")
    cut = F.lit(SPLIT).cast("timestamp")
    load.load_batch(two, lines.where(F.col("received_at") < cut), tax, batch="early")
    load.load_batch(two, lines.where(F.col("received_at") >= cut), tax, batch="late")
    assert len(two.head()["tables"]["jobs"]) == 2
    for table, cols in [
        ("jobs", ["job_id", "file", "pos", "n_competencies"]),
        ("skill_groups", ["group_id", "skill_keys"]),
        ("mentions", ["job_id", "skill_key"]),
        ("competency_links", ["competency", "group_id"]),
        ("edges", ["parent_key", "child_key", "weight", "edge_pos"]),
        ("skills", ["skill_key", "name", "origin", "first_job_id", "in_job_data", "found_in_hierarchy"]),
    ]:
        a = collections.Counter(tuple(_hashable(v) for v in r) for r in one.read(table).select(*cols).collect())
        b = collections.Counter(tuple(_hashable(v) for v in r) for r in two.read(table).select(*cols).collect())
        assert a == b, table


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v
