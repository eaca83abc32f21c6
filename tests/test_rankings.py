"""Unnesting, per-competency rankings, competency counts and gaps against the plain-Python model."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from skilldemand.plans import competencies, demand, postings, vocabulary


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = pq.read_table(f"{root}/postings.parquet").to_pylist()
    tax = pq.read_table(f"{root}/taxonomy.parquet").to_pylist()
    return root, rows, tax


def test_posting_competencies(spark, tables):
    root, rows, _ = tables
    exp = set()
    for r in B.distinct_lines(rows):
        doc = B.parse(r["doc"])
        if not isinstance(doc, dict):
            continue
        _, jid = B.validate(r["doc"])
        for i, comp in enumerate(B._competencies(doc)):
            if isinstance(comp, dict):
                name = comp.get("name") if isinstance(comp.get("name"), str) else None
                exp.add((r["file"], r["pos"], jid, i, name))
    assert {tuple(r) for r in postings.posting_competencies(spark, root).collect()} == exp


def _competency_keys(comp):
    skills = comp.get("skills")
    keys = set()
    for s in skills if isinstance(skills, list) else []:
        if isinstance(s, str) and B.strip(s).lower():
            keys.add(B.strip(s).lower())
    return keys


def test_top_skills_per_competency(spark, tables):
    root, rows, _ = tables
    jobs = collections.defaultdict(set)
    for jid, r in B.winners(rows).items():
        for name, comp in B.named_competencies(json.loads(r["doc"])).items():
            for k in _competency_keys(comp):
                jobs[(name, k)].add(jid)
    per = collections.defaultdict(list)
    for (name, k), js in jobs.items():
        per[name].append((-len(js), k))
    exp = {
        (name, rank, k, -neg)
        for name, keys in per.items()
        for rank, (neg, k) in enumerate(sorted(keys)[:5], start=1)
    }
    assert {tuple(r) for r in postings.top_skills_per_competency(spark, root).collect()} == exp


def _direct(rows):
    counts = collections.Counter(k for _, k in B.mentions(rows))
    return {k: (n, n, n) for k, n in counts.items()}


def test_direct_frequency_and_top_mentioned(spark, tables):
    root, rows, _ = tables
    direct = _direct(rows)
    assert {r.skill_key: tuple(r)[1:] for r in demand.direct_frequency(spark, root).collect()} == direct
    top = sorted(direct.items(), key=lambda kv: (-kv[1][0], kv[0]))[:3]
    exp = [(i, k, k, n, n) for i, (k, (n, _, _)) in enumerate(top, start=1)]
    assert sorted(tuple(r) for r in demand.top_mentioned(spark, root).collect()) == exp


def test_taxonomy_gaps(spark, tables):
    root, rows, tax = tables
    edges = B.edge_keys(tax)
    nodes = {p for p, _ in edges} | {c for _, c in edges}
    exp = {(k, n, j) for k, (n, _, j) in _direct(rows).items() if k not in nodes}
    assert {tuple(r) for r in vocabulary.taxonomy_gaps(spark, root).collect()} == exp


def test_competency_spread_and_ranking(spark, tables):
    root, rows, _ = tables
    groups = collections.Counter(c for c, _ in B.competency_links(rows))
    spread = competencies.competency_spread(spark, root).collect()
    assert [tuple(r) for r in spread] == [
        (len(groups), sum(n == 1 for n in groups.values()), sum(n >= 2 for n in groups.values()))
    ]
    ranked = sorted(((c, n) for c, n in groups.items() if n >= 2), key=lambda cn: (-cn[1], cn[0]))[:10]
    exp = [(i, c, n, round(1 / n, 3)) for i, (c, n) in enumerate(ranked, start=1)]
    assert sorted(tuple(r) for r in competencies.competency_ranking(spark, root).collect()) == exp


def test_job_skill_preview(spark, tables):
    root, rows, _ = tables
    keys = collections.defaultdict(set)
    for j, k in B.mentions(rows):
        keys[j].add(k)
    first = sorted(B.winners(rows))[:3]
    exp = [(j, len(keys[j]), sorted(keys[j])[:5]) for j in first]
    got = sorted((r.job_id, r.skills_count, list(r.first_skills)) for r in postings.job_skill_preview(spark, root).collect())
    assert got == exp


def _named_edges(rows, tax):
    voc = B.vocabulary(rows, tax)
    return [
        (p, c, voc[p][0], voc[c][0], e["weight"], e["source"]) for (p, c), e in B.first_edges(tax).items()
    ]


def test_named_and_top_edges(spark, tables):
    root, rows, tax = tables
    named = _named_edges(rows, tax)
    assert {tuple(r) for r in vocabulary.named_edges(spark, root).collect()} == set(named)
    top = sorted(named, key=lambda e: (-e[4], e[2], e[3], e[0], e[1]))[:50]
    exp = [(i, e[2], e[3], e[4], e[5]) for i, e in enumerate(top, start=1)]
    assert sorted(tuple(r) for r in vocabulary.top_edges(spark, root).collect()) == exp


def test_source_counts_and_coverage_samples(spark, tables):
    root, rows, tax = tables
    voc = B.vocabulary(rows, tax)
    labels = {"job": "Job-extracted", "hierarchy": "Hierarchy"}
    exp = collections.Counter(labels.get(v[1], "Other") for v in voc.values())
    assert {r.source: r["count"] for r in vocabulary.skill_source_counts(spark, root).collect()} == dict(exp)
    classes = collections.defaultdict(list)
    for k, v in voc.items():
        cls = "both" if v[4] and v[5] else "job_only" if v[4] else "hierarchy_only"
        classes[cls].append((v[0], k))
    exp = {
        (cls, rank, k, name)
        for cls, members in classes.items()
        for rank, (name, k) in enumerate(sorted(members)[:10], start=1)
    }
    assert {tuple(r) for r in vocabulary.coverage_samples(spark, root).collect()} == exp


def test_children_and_parents_of(spark, tables):
    from skilldemand.plans import search

    root, rows, tax = tables
    searches = pq.read_table(f"{root}/skill_searches.parquet").to_pylist()
    named = _named_edges(rows, tax)
    for kind, fn, side in [("children", search.children_of, 2), ("parents", search.parents_of, 3)]:
        exp = collections.Counter(
            (s["search_id"], e[0], e[1], e[2], e[3], e[4])
            for s in searches
            if s["kind"] == kind
            for e in named
            if B.like_match(s["term"], e[side])
        )
        got = collections.Counter(tuple(r) for r in fn(spark, root).collect())
        assert got == exp, kind


def _ranked_frequencies(rows, tax, by):
    voc = B.vocabulary(rows, tax)
    ment = B.mentions(rows)
    freq = B.skill_frequencies(ment, B.edge_keys(tax))
    named = [(k, voc[k][0] if k in voc else k, *counts) for k, counts in freq.items()]
    col = 3 if by == "total" else 2
    return [(i, *r) for i, r in enumerate(sorted(named, key=lambda r: (-r[col], r[1], r[0])), start=1)]


def test_breakdown_ratio_and_frequent_skills(spark, tables):
    root, rows, tax = tables
    voc = B.vocabulary(rows, tax)
    by_total = _ranked_frequencies(rows, tax, "total")
    exp = [(*r, "Job-extracted" if voc[r[1]][1] == "job" else "Hierarchy") for r in by_total[:20]]
    assert sorted(tuple(r) for r in demand.skill_breakdown(spark, root).collect()) == exp
    by_direct = _ranked_frequencies(rows, tax, "direct")[:10]
    exp = [(i, k, n, d, j, d / j if j else 0.0) for i, k, n, d, _, j in by_direct]
    assert sorted(tuple(r) for r in demand.mention_ratio(spark, root).collect()) == exp
    searches = pq.read_table(f"{root}/skill_searches.parquet").to_pylist()
    exp = set()
    for s in searches:
        if s["kind"] == "frequent" and s["threshold"] is not None:
            hits = [r for r in by_total[:100] if r[4] >= s["threshold"]][:20]
            exp |= {(s["search_id"], *r) for r in hits}
    assert {tuple(r) for r in demand.frequent_skills(spark, root).collect()} == exp


def test_subtree_and_jobs_with_skill(spark, tables):
    from skilldemand.plans import search

    root, rows, tax = tables
    searches = pq.read_table(f"{root}/skill_searches.parquet").to_pylist()
    voc = B.vocabulary(rows, tax)
    ment = B.mentions(rows)
    freq = B.skill_frequencies(ment, B.edge_keys(tax))
    exp = collections.Counter()
    for s in searches:
        key = B.strip(s["term"]).lower()
        if s["kind"] != "subtree" or not key or key not in voc:
            continue
        for level, k in B.walks(B.edge_keys(tax), key):
            exp[(s["search_id"], level, k, voc[k][0] if k in voc else k, *freq.get(k, (0, 0, 0)))] += 1
    assert collections.Counter(tuple(r) for r in search.subtree(spark, root).collect()) == exp

    exp = set()
    for s in searches:
        if s["kind"] != "jobs":
            continue
        jobs = sorted({j for j, k in ment if B.like_match(s["term"], k)})
        exp |= {(s["search_id"], j, len(jobs)) for j in jobs[:10]}
    assert {tuple(r) for r in search.jobs_with_skill(spark, root).collect()} == exp


def _ok_keys(rows):
    keys = set()
    for r in B.distinct_lines(rows):
        status, _ = B.validate(r["doc"])
        if status == "ok":
            keys |= set(B.skill_keys(json.loads(r["doc"])))
    return keys


def test_skill_groups(spark, tables):
    root, rows, _ = tables
    keys = collections.defaultdict(set)
    for j, k in B.mentions(rows):
        keys[j].add(k)
    levels = B.sfia_levels(rows)
    thresholds = {"level_1": 20, "level_2": 40, "level_3": 60, "level_4": 80, "level_5": 100}
    exp = {
        j: (
            "portfolio",
            f"job_{j}_skillgroup",
            f"Skill group for job {j} containing {len(ks)} skills",
            sorted(ks),
            levels[j],
            thresholds,
            "percentage",
        )
        for j, ks in keys.items()
    }
    got = {r.group_id: tuple(r)[1:] for r in postings.build_skill_groups(spark, root).collect()}
    assert {j: (*v[:3], list(v[3]), dict(v[4]), dict(v[5]), v[6]) for j, v in got.items()} == exp


def test_taxonomy_nodes_provenance_and_audit(spark, tables):
    from skilldemand.plans import load

    root, rows, tax = tables
    keys = _ok_keys(rows)
    edges = B.taxonomy_edges(tax)
    nodes = {}
    for e in edges:
        for side, name in ((0, e["parent"]), (1, e["child"])):
            nodes.setdefault(name.lower(), (name, side == 0))
    exp = {(k, n, p, f"Skill from hierarchy: {n}") for k, (n, p) in nodes.items() if k not in keys}
    assert {tuple(r) for r in vocabulary.upsert_taxonomy_skills(spark, root).collect()} == exp
    exp = {(k, True, k in nodes) for k in keys}
    assert {tuple(r) for r in vocabulary.tag_skill_provenance(spark, root).collect()} == exp

    statuses = [B.validate(r["doc"])[0] for r in B.distinct_lines(rows)]
    first = len(B.first_edges(tax))
    exp = {
        "postings_total": len(statuses),
        "postings_succeeded": statuses.count("ok"),
        "postings_failed": sum(s in ("no_id", "no_skills", "malformed") for s in statuses),
        "competencies_written": len({c for c, _ in B.competency_links(rows)}),
        "taxonomy_skills_created": sum(k not in keys for k in nodes),
        "edges_added": first,
        "edges_skipped": len(edges) - first,
        "job_skills_tagged": len(keys),
    }
    assert {r.metric: r.value for r in load.load_audit(spark, root).collect()} == exp


def test_top_edges_per_band(spark, tables):
    root, rows, tax = tables
    named = _named_edges(rows, tax)
    top = sorted(named, key=lambda e: (-e[4], e[2], e[3], e[0], e[1]))[:50]

    def band(w):
        return "critical" if w >= 0.8 else "important" if w >= 0.7 else "moderate" if w >= 0.6 else "low"

    per = collections.defaultdict(list)
    for e in top:
        per[band(e[4])].append(e)
    exp = {
        (b, i, e[2], e[3], e[4], len(es) - min(len(es), 10))
        for b, es in per.items()
        for i, e in enumerate(es[:10], start=1)
    }
    assert {tuple(r) for r in vocabulary.top_edges_per_band(spark, root).collect()} == exp
