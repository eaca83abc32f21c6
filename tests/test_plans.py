"""Physical-plan checks: JVM-side expressions only, no nested-loop joins on mentions."""

import datetime as dt
import os
import re

import pytest

from skilldemand.operators import extract as X
from skilldemand.operators import resemblance, tables
from skilldemand.plans import competencies, demand, history, load, postings, trends
from skilldemand.plans.context import Analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_nested_loops(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in [
        demand.skill_frequencies(spark, root),
        postings.validate_postings(spark, root),
        competencies.competency_groups(spark, root),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan


def test_parse_happens_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(X.skill_mentions(Analysis(spark, root).shredded))
    assert plan.count("parseJson") == 1


def test_competencies_are_listed_after_one_parse(spark, data_dir):
    """A filter on a parsed value would parse each document again."""
    plan = _plan(X.posting_competencies(Analysis(spark, os.path.join(data_dir, "sf0.001")).shredded))
    assert plan.count("parseJson") == 1 and not re.search(r"\bFilter\b", plan)


def test_job_versions_parse_once_and_meet_jobs_once(spark, data_dir):
    """No filter on parsed values, and no copies of a batch's job ids, of which there may be millions."""
    postings = history.posted_sets(Analysis(spark, os.path.join(data_dir, "sf0.001")).shredded)
    plan = _plan(postings)
    assert plan.count("parseJson") == 1 and not re.search(r"\bFilter\b", plan)
    merged = history.merge_changes(history.changes(postings), postings)
    assert "ResolvedHint" not in merged._jdf.queryExecution().analyzed().toString()


def test_batch_split_reaches_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first, second = competencies.split_batches(Analysis(spark, root))
    assert "LessThan(received_at" in _plan(first)
    assert "GreaterThanOrEqual(received_at" in _plan(second)


def test_lists_are_read_without_working_out_their_type(spark, data_dir):
    """The type of a list or object covers everything in it, which took most of the time of a parse."""
    plan = _plan(Analysis(spark, os.path.join(data_dir, "sf0.001")).shredded.select("skill_keys"))
    assert "ARRAY<" not in plan and "OBJECT<" not in plan


def test_skills_are_read_as_typed_lists(spark, data_dir):
    """A look at the type of each single value took most of the time of a load."""
    plan = _plan(Analysis(spark, os.path.join(data_dir, "sf0.001")).shredded.select("skill_keys"))
    assert "parseJson" in plan and "schemaOfVariant" not in plan


@pytest.mark.parametrize("job", [load.withdraw_board, load.resume_after_stop, load.reload_from_scratch, load.load_postings_incremental])
def test_loads_in_parts_parse_once(spark, data_dir, monkeypatch, job):
    """The parts of a load are taken from stored lines, not parsed for each part."""

    class Reached(Exception):
        pass

    def part(wh, lines, *args, **kwargs):
        raise Reached(_plan(lines))

    monkeypatch.setattr(load, "load_batch", part)
    with pytest.raises(Reached) as reached:
        job(spark, os.path.join(data_dir, "sf0.001"))
    assert "parseJson" not in str(reached.value)


def test_steps_of_a_load_read_only_what_they_need(spark, data_dir):
    """The texts of competencies are most of what a load stores, and only the jobs table needs them."""
    lines = load.stored_lines(Analysis(spark, os.path.join(data_dir, "sf0.001")).shredded)
    assert "skill_keys" not in lines.schema["competencies"].dataType.elementType.names
    for rows in (tables.competency_links(lines), tables.build_skill_groups(lines)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "name:string" in plan and "summary:string" not in plan


def test_of_a_repeated_competency_the_last_counts(spark):
    def kept(*names):
        items = [(at, name) for at, name in enumerate(names)]
        rows = spark.createDataFrame([(items,)], "comps array<struct<comp_pos:int,name:string>>")
        return [tuple(c) for c in rows.select(X.named_competencies(rows["comps"])).first()[0]]

    assert kept("A", "B") == [(0, "A"), (1, "B")]
    assert kept("A", None, "B", "", "A") == [(2, "B"), (4, "A")]
    assert kept() == []


def test_tasks_of_versioned_demand_grow_with_the_jobs(spark, monkeypatch):
    monkeypatch.setattr(trends, "JOBS_PER_TASK", 2, raising=False)
    jobs = spark.createDataFrame([(n, dt.datetime(2026, 1, 1), ["a"]) for n in range(9)], "job_id long, received_at timestamp, skill_keys array<string>")
    reached = spark.createDataFrame([("a", "b", None)], "skill_key string, ancestor_key string, since timestamp")
    demand = trends.demand_by_version(jobs, reached)
    assert sorted(map(tuple, demand.collect())) == [("a", 9, 9), ("b", 9, 9)]
    assert re.search(r"hashpartitioning\(job_id#\w+, 5\)", _plan(demand))


def test_near_copies_drop_keys_that_are_done(spark, monkeypatch):
    """Of texts that were grouped, only keys shared with another group are looked at again."""
    links, sizes = resemblance._links, []

    def counted(members, *args):
        sizes.append(members.count())
        return links(members, *args)

    monkeypatch.setattr(resemblance, "_links", counted)
    texts = [(n, " ".join(f"w{n // 2}x{i}" for i in range(30 + n % 2))) for n in range(8)]
    groups = resemblance.near_copies(spark.createDataFrame(texts, "id long, text string"))
    assert sorted(map(tuple, groups.collect())) == [(n, n - n % 2) for n in range(8)]
    assert len(sizes) > 1 and sizes[1] < sizes[0]
