"""Streams over several landing files, stopped and restarted. Postings are made up."""

import os
import time

import pandas as pd
import pytest

from fixtures import GOLDEN_DOCS, GOLDEN_TAXONOMY, posting_rows, taxonomy_rows, write_tables
from skilldemand.plans import demand, load
from skilldemand.sources.warehouse import Warehouse
from skilldemand.streaming import jobs as S

EXTRA = [
    {"id": 3, "attributes": {"competencies": [{"name": "X", "skills": ["Late Skill"]}]}},
    {"id": 6, "attributes": {"posted_at": "2026-01-02T10:00:00Z", "competencies": [{"name": "X", "skills": ["Java"]}]}},
]


def _land(spark, folder, rows):
    """Land the lines as three files, one after another, in arrival order."""
    for i, chunk in enumerate([rows[:3], rows[3:6], rows[6:]]):
        spark.createDataFrame(pd.DataFrame(chunk), "file string, pos bigint, received_at timestamp, doc string").coalesce(
            1
        ).write.parquet(f"{folder}/part-{i}.parquet")
        time.sleep(1.1)


@pytest.fixture()
def landed(spark, tmp_root):
    rows = posting_rows(GOLDEN_DOCS + EXTRA)
    _land(spark, f"{tmp_root}/landing", rows)
    spark.createDataFrame(pd.DataFrame(rows), "file string, pos bigint, received_at timestamp, doc string").write.parquet(
        f"{tmp_root}/all/postings.parquet"
    )
    write_tables(spark, f"{tmp_root}/batch", rows, taxonomy_rows(GOLDEN_TAXONOMY))
    return tmp_root


def test_stream_frequencies_equal_batch(spark, landed):
    tax = spark.read.parquet(f"{landed}/batch/taxonomy.parquet")
    wh = Warehouse(spark, f"{landed}/wh")
    got = {tuple(r) for r in S.stream_skill_frequencies(spark, f"{landed}/landing/*", tax, wh, f"{landed}/ckpt").collect()}
    assert len(wh.finished_batches()) >= 3
    exp = {tuple(r) for r in demand.skill_frequencies(spark, f"{landed}/batch").collect()}
    assert got == exp
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = {tuple(r) for r in S.stream_skill_frequencies(spark, f"{landed}/landing/*", tax, Warehouse(spark, wh.root), f"{landed}/ckpt").collect()}
    assert again == exp


def test_stream_load_equals_batch_load(spark, landed):
    tax = spark.read.parquet(f"{landed}/batch/taxonomy.parquet")
    wh = Warehouse(spark, f"{landed}/wh2")
    got = {tuple(r) for r in S.stream_postings_load(spark, f"{landed}/landing/*", tax, wh, f"{landed}/ckpt2").collect()}
    exp = {tuple(r) for r in load.load_postings(spark, f"{landed}/batch").collect()}
    assert got == exp


def test_stream_daily_and_validation(spark, landed):
    wh = Warehouse(spark, f"{landed}/wh3")
    daily = {tuple(r) for r in S.stream_daily_skill_demand(spark, f"{landed}/landing/*", wh, f"{landed}/ckpt3").collect()}
    assert {(str(d), k, n) for d, k, n in daily} == {("2026-01-02", "java", 1)}
    counts = {(r.status, r.lines) for r in S.stream_validation_counts(spark, f"{landed}/landing/*", f"{landed}/out", f"{landed}/ckpt4").collect()}
    assert counts == {("ok", 6), ("no_id", 1), ("no_skills", 1), ("malformed", 1), ("not_object", 1)}


def test_a_job_counts_once_across_batches(spark, tmp_root):
    def doc(job, *skills):
        return {"id": job, "attributes": {"posted_at": "2026-01-02T10:00:00Z", "competencies": [{"name": "X", "skills": list(skills)}]}}

    # The second file names job 1 without skills, the third repeats it with others; job 4 gets its skills only then.
    docs = [doc(1, "Java"), doc(2, "Java"), doc(4), doc(1), doc(2, "Go"), doc(3, "Java"), doc(1, "Go"), doc(4, "Go"), doc(5, "Java")]
    _land(spark, f"{tmp_root}/landing", posting_rows(docs))
    wh = Warehouse(spark, f"{tmp_root}/wh")
    daily = S.stream_daily_skill_demand(spark, f"{tmp_root}/landing/*", wh, f"{tmp_root}/ckpt").collect()
    assert {(r.skill_key, r.job_count) for r in daily} == {("java", 4), ("go", 1)} and len(daily) == 2
    assert len(wh.finished_batches()) == 3
    # A batch that was applied but not yet marked as done by the stream is replayed without counting again.
    commits = f"{tmp_root}/ckpt/commits"
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    again = S.stream_daily_skill_demand(spark, f"{tmp_root}/landing/*", Warehouse(spark, wh.root), f"{tmp_root}/ckpt").collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in daily}


def test_small_files_share_a_batch(spark, landed):
    """The result is that of one file for each batch, but the cost of a batch is paid once."""
    single, shared = Warehouse(spark, f"{landed}/single"), Warehouse(spark, f"{landed}/shared")
    source = f"{landed}/landing/*"
    exp = S.stream_daily_skill_demand(spark, source, single, f"{landed}/ckpt-single").collect()
    got = S.stream_daily_skill_demand(spark, source, shared, f"{landed}/ckpt-shared", batch_bytes=S.BATCH_BYTES).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in exp}
    assert (len(single.finished_batches()), len(shared.finished_batches())) == (3, 1)
