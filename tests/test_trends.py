"""Demand over time, bundles of skills, tags and searches against plain Python."""

import collections
import datetime as dt
import itertools
import json
import os
import random
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

import bruteforce as B
from skilldemand.operators import extract as X
from skilldemand.operators.resemblance import near_copies
from skilldemand.operators.spelling import meant_keys
from skilldemand.plans import adverts, bundles, history, search, trends
from skilldemand.streaming import weekly

LINES = "file string, pos bigint, received_at timestamp, doc string"


def posted_at(row):
    """The moment when a posting says it was posted, as UTC; None if it can't be read."""
    attrs = B._attrs(json.loads(row["doc"]))
    try:
        moment = dt.datetime.fromisoformat(attrs["posted_at"].replace("Z", "+00:00"))
    except (KeyError, ValueError, AttributeError, TypeError):
        return None
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None) if moment.tzinfo else moment


def rows_of(path):
    """The rows of a table, with its times as UTC without a zone."""
    bare = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return [{name: bare(value) for name, value in row.items()} for row in pq.read_table(path).to_pylist()]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    names = ["postings", "taxonomy", "taxonomy_updates", "adverts", "skill_searches"]
    read = {name: rows_of(f"{root}/{name}.parquet") for name in names}
    skills = collections.defaultdict(set)
    for job, skill in B.mentions(read["postings"]):
        skills[job].add(skill)
    return root, read, dict(skills), B.winners(read["postings"])


def above(edges, seeds):
    """Every node at or above each seed."""
    parents = collections.defaultdict(set)
    for parent, child in edges:
        parents[child].add(parent)
    found = {}
    for seed in seeds:
        met, left = {seed}, [seed]
        while left:
            new = parents[left.pop()] - met
            met |= new
            left += new
        found[seed] = met
    return found


def test_demand_by_taxonomy_version(spark, tables):
    root, read, skills, winners = tables
    keys = set().union(*skills.values())
    later = [u for u in read["taxonomy_updates"] if u["arrived_at"] is not None]
    moments = sorted({u["arrived_at"] for u in later})
    base = B.edge_keys(read["taxonomy"])
    versions = [above(base | B.edge_keys([u for u in later if u["arrived_at"] <= m]), keys) for m in [dt.datetime.min, *moments]]
    then, now = collections.Counter(), collections.Counter()
    for job, names in skills.items():
        version = sum(m <= winners[job]["received_at"] for m in moments)
        then.update(set().union(*(versions[version][k] for k in names)))
        now.update(set().union(*(versions[-1][k] for k in names)))
    assert {tuple(r) for r in trends.demand_by_taxonomy_version(spark, root).collect()} == {(k, then[k], n) for k, n in now.items()}
    assert then != now


def test_demand_cube(spark, tables):
    root, read, skills, winners = tables
    edges = B.edge_keys(read["taxonomy"])
    tops = {p for p, _ in edges} - {c for _, c in edges}
    fields = {k: met & tops for k, met in above(edges, set().union(*skills.values())).items()}
    jobs = collections.defaultdict(set)
    for job, row in winners.items():
        moment = posted_at(row)
        if moment is None:
            continue
        for comp in B.named_competencies(json.loads(row["doc"])).values():
            level = B.as_text(comp.get("sfia_level"))
            if level not in list("1234567"):
                continue
            listed = {B.strip(s).lower() for s in comp["skills"] if isinstance(s, str)} if isinstance(comp.get("skills"), list) else set()
            for field in set().union(*(fields.get(k, set()) for k in listed)):
                cell = (dt.date(moment.year, moment.month, 1), field, int(level))
                for shown in itertools.product((True, False), repeat=3):
                    jobs[tuple(v if s else None for v, s in zip(cell, shown, strict=True))].add(job)
    assert {tuple(r) for r in trends.demand_cube(spark, root).collect()} == {(*cell, len(ids)) for cell, ids in jobs.items()}


def test_reach_over_any_period(spark, tables):
    root, read, *_ = tables
    asked, months = collections.defaultdict(set), set()
    for row in read["postings"]:
        status, job = B.validate(row["doc"])
        if status == "ok":
            month = row["received_at"].date().replace(day=1)
            months.add(month)
            for key in B.skill_keys(json.loads(row["doc"])):
                asked[month, key].add(job)
    exact = collections.defaultdict(set)
    for (month, key), ids in asked.items():
        for first, last in itertools.product([m for m in months if m <= month], [m for m in months if m >= month]):
            exact[first, last, key] |= ids
    found = {tuple(r[:3]): r[3] for r in trends.reach_over_any_period(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - len(ids)) <= max(2, 0.05 * len(ids)) for span, ids in exact.items())


def test_rolling_demand(spark, tables):
    root, _, skills, winners = tables
    days = {job: moment.date() for job, row in winners.items() if (moment := posted_at(row)) is not None}
    last = max(days.values())
    exp = collections.Counter()
    for job, day in days.items():
        for later in range(1, min(28, (last - day).days) + 1):
            exp.update((day + dt.timedelta(later), key) for key in skills[job])
    assert {tuple(r) for r in trends.rolling_demand(spark, root).collect()} == {(*k, n) for k, n in exp.items()}


def test_skill_bundles(spark, tables):
    root, _, skills, _ = tables
    needed = max(2, -(-len(skills) // 100))
    holders = collections.defaultdict(set)
    for job, names in skills.items():
        for name in names:
            holders[(name,)].add(job)
    found, level = {}, {k: v for k, v in holders.items() if len(v) >= needed}
    single = {k[0]: v for k, v in level.items()}
    while level:
        found.update(level)
        level = {(*k, s): both for k, v in level.items() for s, w in single.items() if s > k[-1] and len(both := v & w) >= needed}
    exp = {(k, len(v)) for k, v in found.items() if len(k) >= 3}
    assert {(tuple(r.skills), r.jobs) for r in bundles.skill_bundles(spark, root).collect()} == exp


def test_central_skills(spark):
    draw = random.Random(6)
    pairs = {tuple(sorted(draw.sample(range(40), 2))): draw.randint(2, 900) for _ in range(120)}
    pairs.update({(90, 91): 2, (91, 92): 50})  # a part on its own
    weight = collections.Counter()
    for (a, b), n in pairs.items():
        weight[a] += n
        weight[b] += n
    score = dict.fromkeys(weight, 1 / len(weight))
    for _ in range(300):
        new = dict.fromkeys(weight, 0.15 / len(weight))
        for (a, b), n in pairs.items():
            new[a] += 0.85 * score[b] * n / weight[b]
            new[b] += 0.85 * score[a] * n / weight[a]
        score = new
    links = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in pairs.items()], "skill_a string, skill_b string, jobs long")
    found = {int(r.skill_key): r.score for r in bundles.centrality(links).collect()}
    assert found == {k: pytest.approx(v, rel=1e-3) for k, v in score.items()}
    assert bundles.centrality(links.where("jobs < 0")).count() == 0


def slips(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_keys_with_slips(spark):
    draw = random.Random(7)
    known = {"".join(draw.choices("abcé", k=draw.randint(2, 14))) for _ in range(150)} | {"x" * 300}
    tags = {"x" * 298, "x" * 150 + "y" + "x" * 150, "abc"}
    for word in list(known):
        letters = list(word)
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "z"])
        tags.add("".join(letters))
    exp = set()
    for tag, word in itertools.product(tags, known):
        limit = 0 if len(tag) < 4 else 1 if len(tag) < 8 else 2
        if limit and abs(len(tag) - len(word)) <= limit and (distance := slips(tag, word)) <= limit:
            exp.add((tag, word, distance))
    made = [spark.createDataFrame([(v,) for v in values], name + " string") for values, name in ((tags, "tag"), (known, "skill_key"))]
    assert {tuple(r) for r in meant_keys(*made).collect()} == exp
    assert len(exp) > 100


def test_skill_spellings(spark, tables):
    root, read, skills, _ = tables
    jobs = collections.Counter(k for names in skills.values() for k in names)
    known = set(B.vocabulary(read["postings"], read["taxonomy"]))
    by_size = collections.defaultdict(list)
    for word in known:
        by_size[len(word)].append(word)
    tags = collections.Counter()
    for advert in read["adverts"]:
        tags.update({B.strip(t).lower() for t in advert["tags"] or [] if t is not None} - {""})
    exp = set()
    for tag, count in tags.items():
        limit = 0 if len(tag) < 4 else 1 if len(tag) < 8 else 2
        if tag in known or not limit:
            continue
        near = [w for size in range(len(tag) - limit, len(tag) + limit + 1) for w in by_size[size]]
        # Each slip changes at most two of the letters' counts.
        near = [w for w in near if sum((collections.Counter(w) - collections.Counter(tag)).values()) <= limit]
        fits = [(d, -jobs[w], w) for w in near if (d := slips(tag, w)) <= limit]
        if fits:
            distance, _, word = min(fits)
            exp.add((tag, word, distance, count))
    assert {tuple(r) for r in adverts.skill_spellings(spark, root).collect()} == exp


def test_bursts_across_midnight(spark):
    draw = random.Random(8)
    moment, asked = dt.datetime(2026, 3, 1, 12), []
    for _ in range(400):
        moment += dt.timedelta(minutes=draw.choice([0, 1, 29, 30, 30, 31, 400]), microseconds=draw.choice([0, 0, 1]))
        asked.append((moment, draw.random() < 0.5))
    exp = []
    for when, answered in asked:
        if not exp or when - exp[-1][1] > dt.timedelta(minutes=30):
            exp.append([when, when, 0, 0])
        exp[-1][1:] = [when, exp[-1][2] + 1, exp[-1][3] + (not answered)]
    found = search.bursts(spark.createDataFrame(asked, "asked_at timestamp, answered boolean")).collect()
    assert sorted(map(list, found)) == exp


def test_search_bursts_count_every_search(spark, tables):
    root, read, *_ = tables
    found = search.search_bursts(spark, root).collect()
    answered = {r.search_id for r in search.search_skills(spark, root).collect()}
    asked = [s["search_id"] for s in read["skill_searches"] if s["kind"] == "skill"]
    assert (sum(r.searches for r in found), sum(r.unanswered for r in found)) == (len(asked), sum(i not in answered for i in asked))


def test_weekly_demand_is_final_and_late_jobs_stay_apart(spark, data_dir, tmp_root):
    root = os.path.join(data_dir, "sf0.01")
    rows = rows_of(f"{root}/postings.parquet")
    skills = collections.defaultdict(set)
    for job, key in B.mentions(rows):
        skills[job].add(key)
    exp, late = collections.Counter(), set()
    for job, row in B.winners(rows).items():
        moment = posted_at(row)
        if moment is None:
            continue
        week = moment.date() - dt.timedelta(moment.weekday())
        if row["received_at"] >= dt.datetime.combine(week, dt.time()) + dt.timedelta(14):
            late.add((job, week, row["received_at"]))
        else:
            exp.update((week, key) for key in skills[job])
    exp = {(*k, n) for k, n in exp.items()}

    rows.sort(key=lambda r: r["received_at"])
    half, landing, checkpoint = len(rows) // 2, f"{tmp_root}/landing", f"{tmp_root}/checkpoint"
    tables = weekly.WeeklyDemand(spark, f"{tmp_root}/tables")

    def land(name, part):
        spark.createDataFrame(pd.DataFrame(part), LINES).coalesce(1).write.parquet(f"{landing}/{name}.parquet")
        time.sleep(1.1)

    land("a", rows[: half // 2])
    land("b", rows[half // 2 : half])
    first = {tuple(r) for r in weekly.stream_weekly_demand(spark, f"{landing}/*", tables, checkpoint, ended=False).collect()}
    assert first and first < exp
    land("c", rows[half:])
    found = {tuple(r) for r in weekly.stream_weekly_demand(spark, f"{landing}/*", tables, checkpoint).collect()}
    assert found == exp
    assert {tuple(r) for r in tables.late_jobs().collect()} == late and late
    # The same lines in one batch give the same weeks.
    assert {tuple(r) for r in weekly.stream_weekly_demand_job(spark, root).collect()} == exp


def versions_by_hand(rows):
    current, found = {}, []
    for row in sorted(B.distinct_lines(rows), key=lambda r: (r["received_at"], r["file"], r["pos"])):
        status, job = B.validate(row["doc"])
        if status != "ok":
            continue
        skills = sorted(set(B.skill_keys(json.loads(row["doc"]))), key=str.encode)
        last = current.get(job)
        if last is None or last[4] != skills:
            before = set(skills if last is None else last[4])
            new = [job, 1 if last is None else last[1] + 1, row["received_at"], None, skills, len(set(skills) - before), len(before - set(skills))]
            if last is not None:
                last[3] = row["received_at"]
            current[job] = new
            found.append(new)
    return sorted(found, key=lambda v: v[:2])


def test_job_versions(spark, tables):
    root, read, *_ = tables
    exp = versions_by_hand(read["postings"])
    assert sorted(map(list, history.job_versions(spark, root).collect()), key=lambda v: v[:2]) == exp
    postings = history.posted_sets(X.shred_postings(spark.read.parquet(f"{root}/postings.parquet"))).persist()
    stored = history.changes(postings.where("received_at < '2026-02-01'")).persist()
    for batch in ("< '2026-02-01'", "BETWEEN '2026-02-01' AND '2026-05-01'", "> '2026-05-01'", "> '2026-05-01'"):
        stored = history.merge_changes(stored, postings.where(f"received_at {batch}")).persist()
    assert sorted(map(list, history.versions(stored).collect()), key=lambda v: v[:2]) == exp


def test_board_value(spark, tables):
    root, read, _, winners = tables
    counts, boards = collections.defaultdict(lambda: [0, 0, 0, 0, 0]), collections.defaultdict(set)
    board_of = lambda row: (row["file"].split("/") + [""])[1]
    for row in B.distinct_lines(read["postings"]):
        status, job = B.validate(row["doc"])
        counts[board_of(row)][0] += 1
        counts[board_of(row)][1] += status != "ok"
        if status == "ok":
            boards[job].add(board_of(row))
    for job, names in boards.items():
        for name in names:
            counts[name][2] += 1
        counts[board_of(winners[job])][3] += 1
        counts[board_of(winners[job])][4] += len(names) == 1
    assert {tuple(r) for r in history.board_value(spark, root).collect()} == {(k, *v) for k, v in counts.items()}


@pytest.fixture(scope="module")
def resemblances(tables):
    """Pairs of adverts (smaller id first) with the share of word runs they have in common, from 0.6."""
    runs, holders = {}, collections.defaultdict(set)
    for advert in sorted(tables[1]["adverts"], key=lambda a: a["text"] or ""):
        words = (advert["text"] or "").lower().split()
        runs[advert["advert_id"]] = {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    for advert, own in runs.items():
        for run in own:
            holders[run].add(advert)
    pairs = {}
    for advert, own in runs.items():
        shared = collections.Counter(other for run in own for other in holders[run] if other > advert)
        for other, both in shared.items():
            if (share := both / (len(own) + len(runs[other]) - both)) >= 0.6:
                pairs[advert, other] = share
    return runs, pairs


def joined(nodes, pairs):
    """The smallest node that each one is connected to."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_near_copies_and_vacancies(spark, tables, resemblances):
    root, read, _, _ = tables
    runs, pairs = resemblances
    found = [tuple(r) for r in adverts.near_copy_groups(spark, root).collect()]
    groups = dict(found)
    assert len(found) == len(groups) and set(groups) == set(runs) - {None}
    widest = joined(runs, pairs)
    assert all(widest[advert] == widest[group] and group <= advert for advert, group in groups.items())
    close = {pair for pair, share in pairs.items() if share >= 0.8}
    assert len(close) > 10
    lost = {advert for pair in close if groups[pair[0]] != groups[pair[1]] for advert in pair}
    assert len(lost) <= 0.01 * len({advert for pair in close for advert in pair})

    meant = {r.tag: r.skill_key for r in adverts.skill_spellings(spark, root).collect()}
    tagged = collections.defaultdict(set)
    for advert in read["adverts"]:
        for tag in {B.strip(t).lower() for t in advert["tags"] or [] if t is not None} - {""}:
            tagged[meant.get(tag, tag)].add(advert["advert_id"])
    exp = {(skill, len(ids), len({groups[i] for i in ids})) for skill, ids in tagged.items()}
    assert {tuple(r) for r in adverts.vacancy_demand(spark, root).collect()} == exp


def test_copies_of_copies_share_a_group(spark):
    """Each text changes some words of the one before; unrelated ones share only their ending. All made up."""
    words = [f"w{i}" for i in range(200)]
    texts = []
    for step in range(30):
        words[step * 6] = f"new{step}"
        texts.append(" ".join(words))
    texts += [" ".join([*(f"t{i}x{j}" for j in range(60)), *(f"end{j}" for j in range(40))]) for i in range(40)]
    texts += [None, " ", None, "two words", "Two\n WORDS", "one"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string")
    groups = {r.id: r.group_id for r in near_copies(rows).collect()}
    assert groups == {i: 0 if i < 30 else 73 if i == 74 else i for i in range(76)}
    assert near_copies(rows.limit(0)).count() == 0
