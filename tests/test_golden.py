"""A hand-checked case: a diamond, a mentioned parent, dirty postings."""

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_DOCS, GOLDEN_TAXONOMY, posting_rows, taxonomy_rows, write_tables
from skilldemand.operators import frequency as Q
from skilldemand.plans import competencies, demand, load, postings, search, vocabulary
from skilldemand.plans.context import Analysis


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    searches = [
        {"search_id": 1, "asked_at": None, "kind": "subtree", "term": " TECH ", "threshold": None},
        {"search_id": 2, "asked_at": None, "kind": "skill", "term": "p_thon", "threshold": None},
        {"search_id": 3, "asked_at": None, "kind": "skill", "term": "   ", "threshold": None},
        {"search_id": 4, "asked_at": None, "kind": "jobs", "term": "back%", "threshold": None},
        {"search_id": 5, "asked_at": None, "kind": "skill", "term": "%", "threshold": None},
    ]
    return write_tables(spark, root, posting_rows(GOLDEN_DOCS), taxonomy_rows(GOLDEN_TAXONOMY), searches)


def test_statuses(spark, golden):
    got = {r.pos: r.status for r in postings.validate_postings(spark, golden).collect()}
    assert [got[i] for i in range(8)] == [
        "ok", "ok", "ok", "ok", "no_id", "no_skills", "malformed", "not_object",
    ]


def test_mentions(spark, golden):
    got = {(r.job_id, r.skill_key) for r in postings.skill_mentions(spark, golden).collect()}
    assert got == {(1, "pandas"), (1, "python"), (2, "backend"), (2, "python"), (3, "backend"), (3, "excel"), (3, "python")}


def test_skill_frequencies(spark, golden):
    got = {r.skill_key: tuple(r)[1:] for r in demand.skill_frequencies(spark, golden).collect()}
    assert got == {
        "languages": (0, 8, 3),
        "tech": (0, 8, 3),
        "backend": (2, 2, 2),
        "go": (0, 2, 2),
        "java": (0, 2, 2),
        "excel": (1, 1, 1),
        "pandas": (1, 1, 1),
        "python": (3, 1, 1),
    }


def test_frequency_options(spark, golden):
    by_desc = {r.skill_key: r.total_frequency for r in demand.rollup_frequency_by_descendant(spark, golden).collect()}
    assert by_desc["languages"] == 6
    with_self = {r.skill_key: tuple(r)[1:] for r in demand.skill_frequencies_with_self(spark, golden).collect()}
    assert with_self["python"] == (3, 4, 3)


def test_summary(spark, golden):
    row = demand.frequency_summary(spark, golden).first()
    assert tuple(row) == (8, 7, 25, 0.875, 8)


def test_vocabulary_and_coverage(spark, golden):
    skills = {r.skill_key: r for r in load.load_postings(spark, golden).collect()}
    assert len(skills) == 11
    assert skills["rust"].origin == "job" and skills["rust"].first_job_id == 1
    assert skills["tech"].name == "Tech" and skills["tech"].is_parent_skill
    assert skills["arrow"].is_parent_skill is False
    cov = {r.coverage: r["count"] for r in vocabulary.coverage_counts(spark, golden).collect()}
    assert cov == {"both": 3, "job_only": 2, "hierarchy_only": 6, "total": 11}


def test_sfia_levels(spark, golden):
    got = {r.job_id: dict(r.sfia_levels) for r in postings.sfia_levels(spark, golden).collect()}
    assert got == {1: {"Coding_sfia_level": "3"}, 2: {"Coding_sfia_level": "4"}, 3: {"Ops_sfia_level": "2"}}


def test_competency_weights(spark, golden):
    got = {(r.competency, r.group_id): r.weight for r in competencies.competency_weights(spark, golden).collect()}
    assert got == {("Coding", 1): 0.5, ("Coding", 2): 0.5, ("Data", 1): None, ("Late", 1): None, ("Ops", 3): None}


def test_table_counts_and_audit(spark, golden):
    counts = {r.table_name: r.row_count for r in load.table_counts(spark, golden).collect()}
    assert counts == {"jobs": 3, "skill_groups": 3, "skills": 11, "edges": 9, "competencies": 4, "frequencies": 8}
    audit = {r.metric: r.value for r in load.load_audit(spark, golden).collect()}
    assert audit["postings_total"] == 8
    assert audit["postings_succeeded"] == 4
    assert audit["postings_failed"] == 3
    assert audit["taxonomy_skills_created"] == 6
    assert audit["edges_added"] == 9 and audit["edges_skipped"] == 0


def test_subtree(spark, golden):
    rows = search.subtree(spark, golden).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r.skill_key)
    assert {k: len(v) for k, v in by_level.items()} == {0: 1, 1: 1, 2: 3, 3: 4}
    assert by_level[3].count("backend") == 2


def test_search_skills(spark, golden):
    rows = search.search_skills(spark, golden).collect()
    by_search = {}
    for r in rows:
        by_search.setdefault(r.search_id, []).append(r)
    assert [r.skill_key for r in by_search[2]] == ["python"]
    assert 3 not in by_search
    assert by_search[5][0].match_count == 11 and len(by_search[5]) == 10
    jobs = {(r.job_id, r.n_jobs) for r in search.jobs_with_skill(spark, golden).where("search_id = 4").collect()}
    assert jobs == {(2, 2), (3, 2)}


def test_top_skills_ties(spark, golden):
    top = demand.top_skills(spark, golden).collect()
    assert [r.skill_key for r in top[:2]] == ["languages", "tech"]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_incremental_equals_single_load(spark, golden):
    a = Analysis(spark, golden)
    single = {r.table_name: r.row_count for r in load.table_counts(spark, golden).collect()}
    two = {r.table_name: r.row_count for r in load.load_postings_incremental(spark, golden, "2026-01-05 08:02:00").collect()}
    assert single == two
    assert a.mentions.count() == 7


def test_empty_frequency_summary(spark, golden):
    row = load.reset_frequencies(spark, golden).first()
    assert tuple(row) == (0, None, None, None, None)


def test_direct_counts_sum_to_mentions(spark, golden):
    a = Analysis(spark, golden)
    total = Q.frequency_summary(a.frequencies).first().total_direct
    assert total == a.mentions.count()
    assert a.frequencies.agg(F.max("job_count")).first()[0] <= a.mentions.select("job_id").distinct().count()
