"""Removal of repeated passages and lines, and near copies, against plain Python. All texts are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skilldemand.llm import near_dedup
from skilldemand.llm.bag_min_hash import signatures
from skilldemand.llm.components import components
from skilldemand.llm.line_dedup import drop_shared_lines
from skilldemand.llm.near_dedup import near_copies
from skilldemand.llm.perfect_hash import Lookup, build
from skilldemand.llm.substring_dedup import remove_repeats

# The extra columns are named like columns that the operators add or use inside.
SCHEMA = "doc_id long, text string, n_words string, start long, count string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", None, "y") for i, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    fresh = lambda n: " ".join(draw.choices(words, k=n))
    passage, line = fresh(60), "This Line stands in MANY documents"
    rows = [fresh(draw.randint(1, 300)) for _ in range(30)]
    rows += [f"{fresh(40)} {passage}  {fresh(30)}\n{line}" for _ in range(6)]
    rows += [rows[31], rows[31], rows[31] + " end", rows[3]]
    rows += [None, "", " \n\t ", "same " * 200, "same " * 230, "x" * 70000, f"{fresh(9000)} {passage}", f"\t{line.lower()} \n\n{line}\nshort\nshort"]
    return list(enumerate(rows, start=10))


def test_passages_of_earlier_documents_go(spark, texts):
    first, expected = {}, {}
    for i, text in texts:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected[i] = (" ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    found = remove_repeats(table(spark, texts))
    assert found.columns == ["doc_id", "text", "start", "count", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert sum(n for *_, n in expected.values()) > 500


def test_shared_lines_stay_in_one_document(spark, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept))
    found = drop_shared_lines(table(spark, texts))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == expected
    assert sum(n for *_, n in expected.values()) >= 6


def test_near_copies_share_a_class(spark, texts):
    draw = random.Random(1)
    base = [f"v{draw.randint(0, 9999)}" for _ in range(200)]
    copies = []
    for at in range(3):
        words = list(base)
        words[20 + 50 * at] = "changed"
        copies.append((100 + at, " ".join(words)))
    rows = [*texts, *copies, (90, " ".join(base)), (91, "one two"), (92, "one  two"), (93, "two one")]
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        if words:
            sets[i] = Counter(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4)))
    root = {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b:
                shared = (sets[a] & sets[b]).total()
                if shared >= 0.8 * (sets[a] | sets[b]).total():
                    a_root, b_root = sorted((find(a), find(b)))
                    root[b_root] = a_root
    found = {r.doc_id: r.class_id for r in near_copies(table(spark, rows)).collect()}
    assert found == {i: find(i) for i in root}
    assert found[101] == found[102] == 90 and found[92] == 91 and found[93] == 93


def test_copies_that_resemble_only_each_other(spark, monkeypatch):
    words = [f"u{i}" for i in range(200)]
    changed = [*words[:150], *(f"other{i}" for i in range(50))]
    rows = [(1, words), (2, [*words, "end"]), (3, changed), (4, [*changed, "end"]), (5, [f"z{i}" for i in range(200)])]
    # All texts meet in one band, whose hub is the first.
    made = near_dedup.banded
    monkeypatch.setattr(near_dedup, "banded", lambda docs: made(docs).withColumn("bands", F.array(F.lit(1).cast("long"))))
    found = near_copies(table(spark, [(i, " ".join(text)) for i, text in rows])).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


@pytest.mark.parametrize("operator", [remove_repeats, drop_shared_lines, near_copies])
def test_empty_table_and_missing_ids(spark, operator):
    assert operator(table(spark, [])).count() == 0
    rows = operator(table(spark, [(None, "a text without an id"), (1, "other")])).collect()
    assert {r.doc_id for r in rows} <= {None, 1} and len(rows) >= 1


def test_signatures_estimate_the_weighted_similarity():
    draw = np.random.default_rng(3)
    elements = draw.integers(1, 2**63, 300, dtype=np.uint64)
    a, b = draw.integers(0, 9, 300), draw.integers(0, 9, 300)
    row = np.repeat([0, 1], 300)
    weight = np.concatenate([a, b])
    made = signatures(row[weight > 0], np.concatenate([elements, elements])[weight > 0], weight[weight > 0], 3, 4096)
    assert abs((made[0] == made[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    assert not made[2].any()


@pytest.mark.parametrize("size", [0, 1, 7, 20000])
def test_perfect_hash_numbers_every_key_once(size):
    high, low = np.random.default_rng(size).integers(0, 2**63, (2, size), dtype=np.uint64)
    levels, numbers = build(high, low)
    assert sorted(numbers) == list(range(size))
    assert (Lookup(levels)(high, low) == numbers).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}
