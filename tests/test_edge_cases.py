"""Edge cases of extraction, envelopes, graph walks and rounding. All inputs are made up."""

import json

import pytest
from pyspark.sql import functions as F

from fixtures import posting_rows, taxonomy_rows, write_tables
from skilldemand.operators import extract as X
from skilldemand.operators import tables as T
from skilldemand.plans import postings
from skilldemand.sources import posting_files as PF


def _shred(spark, docs):
    df = spark.createDataFrame(posting_rows(docs), "file string, pos bigint, received_at timestamp, doc string")
    return X.shred_postings(df)


def test_ids_and_statuses(spark):
    docs = [
        {"id": "0012", "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": "J-1", "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": 7.5, "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": 99999999999999999999, "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": "", "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": False, "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": True, "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}},
        {"id": 8, "attributes": "text"},
        {"id": 9, "attributes": {"competencies": [{"name": "", "skills": None}, {"skills": ["y"]}]}},
        {"id": 10, "attributes": {"competencies": [{"name": "A", "skills": 3}, {"skills": ["y"]}]}},
        {"id": 11, "attributes": {"competencies": [{"name": "A", "skills": "a string"}, {"skills": ["y"]}]}},
        "[1, 2]",
        "",
        '{"id": 12, "attributes": {"competencies": [{"name": "A", "skills": ["cut',
    ]
    got = {r.pos: (r.status, r.job_id) for r in X.validate_postings(_shred(spark, docs)).collect()}
    assert got == {
        0: ("ok", 12),
        1: ("malformed", None),
        2: ("malformed", None),
        3: ("malformed", None),
        4: ("no_id", None),
        5: ("no_id", None),
        6: ("malformed", None),
        7: ("no_skills", 8),
        8: ("ok", 9),
        9: ("malformed", 10),
        10: ("ok", 11),
        11: ("not_object", None),
        12: ("not_object", None),
        13: ("not_object", None),
    }


def test_skill_normalisation(spark):
    doc = {"id": 1, "attributes": {"competencies": [{"name": "A", "skills": [
        "\tPython\n", " python　", "Data  Science", "data science", "\u001cx\u001f", 5, None, True, {"name": "obj"}, " ",
    ]}]}}
    keys = {r.skill_key for r in X.posting_skills(_shred(spark, [doc])).collect()}
    assert keys == {"python", "data  science", "data science", "x"}


def test_repeated_name_keeps_last(spark):
    doc = {"id": 1, "attributes": {"competencies": [
        {"name": "A", "sfia_level": 2, "skills": ["x", {"name": "Shown"}, 4]},
        {"name": "A", "sfia_level": "5", "skills": [" Y "], "summary": "s", "relevance": 0.5},
    ]}}
    rows = X.competency_details(_shred(spark, [doc])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.competency, r.skills, r.sfia_level, r.summary, r.relevance) == ("A", [" Y "], "5", "s", "0.5")


def test_first_posting_wins(spark):
    docs = [
        {"id": 1, "attributes": {"competencies": [{"name": "A", "skills": ["first"]}]}},
        {"id": 1, "attributes": {"competencies": [{"name": "A", "skills": ["second"]}]}},
    ]
    rows = posting_rows(docs)
    rows[0]["received_at"], rows[1]["received_at"] = rows[1]["received_at"], rows[0]["received_at"]
    df = spark.createDataFrame(rows + [rows[0]], "file string, pos bigint, received_at timestamp, doc string")
    got = {(r.job_id, r.skill_key) for r in X.skill_mentions(X.shred_postings(df)).collect()}
    assert got == {(1, "second")}


def test_envelopes(spark):
    def job(i):
        return {"id": i, "attributes": {"competencies": [{"name": "A", "skills": ["s"]}]}}

    bodies = {
        "pages": json.dumps([[job(1), job(2)], [job(3)]]),
        "data_pages": json.dumps([{"data": [job(4)], "page": 1}, {"data": [job(5)], "page": 2}]),
        "list": json.dumps([job(6), job(7)]),
        "lone": json.dumps(job(8)),
        "empty_list": "[]",
        "bare_data": json.dumps({"data": [job(9)]}),
        "broken": '[{"id": 1',
        "blank": "",
    }
    files = spark.createDataFrame(
        [(k, None, v) for k, v in bodies.items()], "file string, received_at timestamp, body string"
    )
    first = {(r.file, r.pos): (r.job_id, r.status) for r in PF.read_postings(files).collect()}
    assert first == {
        ("pages", 0): (1, "ok"), ("pages", 1): (2, "ok"),
        ("data_pages", 0): (4, "ok"),
        ("list", 0): (6, "ok"), ("list", 1): (7, "ok"),
        ("lone", 0): (8, "ok"),
        ("bare_data", 0): (None, "no_id"),
    }
    every = {(r.file, r.pos): r.job_id for r in PF.read_postings(files, all_pages=True).collect()}
    assert every[("pages", 2)] == 3 and every[("data_pages", 1)] == 5 and every[("bare_data", 0)] == 9
    failed = {r.file: r.reason for r in PF.failed_files(files).collect()}
    assert failed == {"broken": "unparsable", "blank": "empty"}


@pytest.fixture()
def cycle_root(spark, tmp_root):
    docs = [
        {"id": 1, "attributes": {"competencies": [{"name": "A", "skills": ["a"]}]}},
        {"id": 2, "attributes": {"competencies": [{"name": "A", "skills": ["a", "b"]}]}},
    ]
    tax = taxonomy_rows([("a", [("b", 0.5)]), ("b", [("c", 0.5)]), ("c", [("a", 0.5)]), ("d", [("d", 0.7)])])
    return write_tables(spark, tmp_root, posting_rows(docs), tax)


def test_path_limit(spark, cycle_root):
    from skilldemand.operators.graph import PathLimitExceeded, ancestor_paths
    from skilldemand.plans.context import Analysis

    with pytest.raises(PathLimitExceeded):
        ancestor_paths(Analysis(spark, cycle_root).keys, None, max_paths=2)


def test_link_weight_rounding(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 16, 80, 400, 2000, 2001]], "n bigint")
    got = {r.n: r.w for r in df.select("n", T.link_weight(F.col("n")).alias("w")).collect()}
    assert got == {n: (None if n == 1 else round(1 / n, 3)) for n in got}
    assert got[16] == 0.062 and got[2001] == 0.0


def test_posting_level_counts(spark, tmp_root):
    docs = [{"id": 1, "attributes": {"competencies": [{"name": "A", "skills": ["x"]}]}}] * 3
    root = write_tables(spark, tmp_root, posting_rows(docs), taxonomy_rows([]))
    rep = postings.repeated_job_ids(spark, root).collect()
    assert [(r.job_id, r.n_postings, r.n_versions, r.pos) for r in rep] == [(1, 3, 1, 0)]
