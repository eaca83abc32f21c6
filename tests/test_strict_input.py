"""Strict JSON, tables stored as folders, repeatable salting, and reports without rows. Postings are made up."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_DOCS, GOLDEN_TAXONOMY, posting_rows, taxonomy_rows, write_tables
from skilldemand.functions import variant as V
from skilldemand.operators import extract as X
from skilldemand.operators.joins import join_dimension
from skilldemand.plans import postings, reports
from skilldemand.sources.posting_files import failed_files
from skilldemand.streaming import jobs

LINES = "file string, pos bigint, received_at timestamp, doc string"
POSTING = {"id": 5, "attributes": {"competencies": [{"name": "X", "skills": ["Java"]}]}}


def lines(docs):
    row = dict(posting_rows(GOLDEN_DOCS)[0])
    return [{**row, "pos": i, "doc": doc} for i, doc in enumerate(docs)]


def test_text_after_a_value_is_not_json(spark):
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1},2', "1],[2", "[1, 2]", "", " ", "nul", '"é"', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", V.parse(F.col("text")).isNotNull())
    assert {i for i, valid in rows.collect() if valid} == {0, 1, 6, 10}


def test_junk_and_ids_with_a_line_end_are_rejected(spark, tmp_root):
    good = json.dumps(POSTING)
    docs = [good, good + " trailing junk", good + good, json.dumps({**POSTING, "id": "123\n"}), json.dumps({**POSTING, "id": "123"})]
    write_tables(spark, tmp_root, lines(docs), taxonomy_rows(GOLDEN_TAXONOMY))
    found = {r.pos: (r.status, r.job_id) for r in postings.validate_postings(spark, tmp_root).collect()}
    assert found == {0: ("ok", 5), 1: ("not_object", None), 2: ("not_object", None), 3: ("malformed", None), 4: ("ok", 123)}
    files = spark.createDataFrame([("a", good), ("b", good + "]")], "file string, body string")
    assert [r.file for r in failed_files(files.withColumn("received_at", F.current_timestamp())).collect()] == ["b"]


def test_values_of_competencies_by_type(spark):
    """Strings count as skills and numbers don't, levels keep their JSON notation; the posting is made up."""
    skills = ["Java", "5", 5, True, None, {"name": "Ada"}, {"name": 7}, ["C"], " java "]
    levels = ["0", 0, 0.0, "", False, [], {}, "false", 2.5, None, float("inf")]
    items = [7, {"name": "A", "skills": skills}, *[{"name": 3, "skills": "Go", "sfia_level": level} for level in levels]]
    doc = json.dumps({"id": 5, "attributes": {"posted_at": 1, "competencies": items}}).replace("Infinity", "1e999")
    row = X.shred_postings(spark.createDataFrame([("f", 0, None, doc)], LINES)).first()
    first, *others = row.competencies
    assert (row.status, row.skill_keys, row.posted_at) == ("ok", ["java", "5"], None)
    assert (first.comp_pos, first.name, first.skill_keys, first.skills) == (1, "A", ["java", "5"], ["Java", "5", "Ada", " java "])
    assert [c.sfia_level for c in others] == ["0", "0", "0", "", "false", "[]", "{}", "false", "2.5", None, '"Infinity"']
    assert [c.level_truthy for c in others] == [True, False, False, False, False, False, False, True, True, False, True]
    assert all(c.name is None and c.skills == [] for c in others)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_file_and_a_folder(spark, tmp_root, parts):
    rows = pd.DataFrame(posting_rows(GOLDEN_DOCS))
    write_tables(spark, tmp_root, posting_rows(GOLDEN_DOCS), taxonomy_rows(GOLDEN_TAXONOMY))
    root = f"{tmp_root}/again"
    spark.createDataFrame(rows, LINES).repartition(parts).write.parquet(f"{root}/folder/postings.parquet")
    if parts == 1:  # the same rows as one plain file
        rows["received_at"] = rows["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
        rows.to_parquet(f"{root}/postings.parquet")
    else:
        root = f"{root}/folder"
    found = {tuple(r) for r in jobs.stream_validation_counts_job(spark, root).collect()}
    expected = postings.validate_postings(spark, tmp_root).groupBy("file", "status").count()
    assert found == {tuple(r) for r in expected.collect()} and found


def test_salted_join_equals_a_plain_join(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)], "job_id long, skill_key string")
    sizes = spark.createDataFrame([("hot", 1), ("k3", 2), ("absent", 3)], "skill_key string, size int")
    for how in ("inner", "left", "left_anti"):
        salted = join_dimension(facts, sizes, ["skill_key"], how, max_rows=0)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, facts.join(sizes, "skill_key", how).select(salted.columns).collect()), key=str)


def test_reports_without_rows(spark, tmp_root):
    spark.createDataFrame([], LINES).write.parquet(f"{tmp_root}/postings.parquet")
    lists = "pos bigint, source string, parent string, children array<struct<child:string, weight:double>>"
    spark.createDataFrame([], lists).write.parquet(f"{tmp_root}/taxonomy.parquet")
    for report in (reports.frequency_report, reports.hierarchy_report, reports.coverage_report, reports.relationships_report):
        assert report(spark, tmp_root).count() == 0


def test_only_requested_roots_are_reported(spark, tmp_root):
    write_tables(spark, tmp_root, posting_rows(GOLDEN_DOCS), taxonomy_rows(GOLDEN_TAXONOMY))
    every = {r.root for r in reports.hierarchy_report(spark, tmp_root).select("root").distinct().collect()}
    wanted = sorted(every)[0]
    found = reports.hierarchy_report(spark, tmp_root, roots_wanted=[wanted.upper(), "no such skill"])
    assert {r.root for r in found.collect()} == {wanted}
