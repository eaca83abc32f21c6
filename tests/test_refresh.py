"""Whole-load jobs: summaries and table counts after a fresh load, a reload and an export."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from skilldemand.plans import load


@pytest.fixture(scope="module")
def expected(data_dir):
    root = os.path.join(data_dir, "odd")
    rows = pq.read_table(f"{root}/postings.parquet").to_pylist()
    tax = pq.read_table(f"{root}/taxonomy.parquet").to_pylist()
    freq = B.skill_frequencies(B.mentions(rows), B.edge_keys(tax))
    counts = {
        "jobs": len(B.winners(rows)),
        "skill_groups": len(B.winners(rows)),
        "skills": len(B.vocabulary(rows, tax)),
        "edges": len(B.first_edges(tax)),
        "competencies": len({c for c, _ in B.competency_links(rows)}),
        "frequencies": len(freq),
    }
    direct = [v[0] for v in freq.values()]
    summary = (len(freq), sum(direct), sum(v[1] for v in freq.values()), sum(direct) / len(direct), max(v[1] for v in freq.values()))
    return root, counts, summary


def test_full_refresh_summary(spark, expected):
    root, _, summary = expected
    got = load.full_refresh(spark, root).collect()
    assert len(got) == 1
    assert tuple(got[0])[:3] == summary[:3] and got[0][4] == summary[4]
    assert abs(got[0][3] - summary[3]) < 1e-9


def test_counts_after_fresh_load_reload_and_export(spark, expected):
    root, counts, _ = expected
    assert {r.table_name: r.row_count for r in load.table_counts(spark, root).collect()} == counts
    assert {r.table_name: r.row_count for r in load.reload_from_scratch(spark, root).collect()} == counts
    as_of = dt.datetime(2026, 6, 1, 12, 0, 0)
    exported = load.export_all_tables(spark, root, as_of).collect()
    assert {r.table_name: r.row_count for r in exported} == counts
    assert {r.exported_at for r in exported} == {as_of}


def test_reset_frequencies_leaves_an_empty_table(spark, expected):
    root, _, _ = expected
    assert [tuple(r) for r in load.reset_frequencies(spark, root).collect()] == [(0, None, None, None, None)]


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    root = os.path.join(data_dir, "odd")
    rows = pq.read_table(f"{root}/postings.parquet").to_pylist()
    tax = pq.read_table(f"{root}/taxonomy.parquet").to_pylist()
    return root, rows, tax


def test_frequency_report_sections(spark, odd_tables):
    from skilldemand.plans import reports

    root, rows, tax = odd_tables
    voc = B.vocabulary(rows, tax)
    freq = B.skill_frequencies(B.mentions(rows), B.edge_keys(tax))
    named = [(k, voc[k][0] if k in voc else k, *v) for k, v in freq.items()]

    def top(col, n):
        ordered = sorted(named, key=lambda r: (-r[col], r[1], r[0]))[:n]
        return [(i, *r) for i, r in enumerate(ordered, start=1)]

    exp = {("top_by_total", *r, None) for r in top(3, 50)}
    exp |= {("top_by_direct", *r, None) for r in top(2, 30)}
    exp |= {("breakdown", *r, "Job-extracted" if voc[r[1]][1] == "job" else "Hierarchy") for r in top(3, 20)}
    assert {tuple(r) for r in reports.frequency_report(spark, root).collect()} == exp


def test_coverage_and_relationships_reports(spark, odd_tables):
    from skilldemand.plans import reports

    root, rows, tax = odd_tables
    voc = B.vocabulary(rows, tax)
    cls = {k: "both" if v[4] and v[5] else "job_only" if v[4] else "hierarchy_only" for k, v in voc.items()}
    sizes = {c: list(cls.values()).count(c) for c in set(cls.values())}
    exp = {(k, voc[k][0], c, sizes[c]) for k, c in cls.items()}
    assert {tuple(r) for r in reports.coverage_report(spark, root).collect()} == exp

    named = [(voc[p][0], voc[c][0], e["weight"], e["source"], p, c) for (p, c), e in B.first_edges(tax).items()]
    ordered = sorted(named, key=lambda e: (-e[2], e[0], e[1], e[4], e[5]))
    exp = {("top", i, *e[:4]) for i, e in enumerate(ordered[:100], start=1)}
    exp |= {("all", i, *e[:4]) for i, e in enumerate(ordered, start=1)}
    assert {tuple(r) for r in reports.relationships_report(spark, root).collect()} == exp


def test_hierarchy_report(spark, odd_tables):
    import collections

    from skilldemand.plans import reports

    root, rows, tax = odd_tables
    voc = B.vocabulary(rows, tax)
    edges = B.edge_keys(tax)
    freq = B.skill_frequencies(B.mentions(rows), edges)
    roots = {p for p, _ in edges} - {c for _, c in edges}
    exp = collections.Counter(
        (r, level, k, voc[k][0] if k in voc else k, *freq.get(k, (0, 0, 0)))
        for r in roots
        for level, k in B.walks(edges, r)
    )
    assert collections.Counter(tuple(x) for x in reports.hierarchy_report(spark, root).collect()) == exp
