"""Language model, vector codes and filter audit against plain Python. All texts, ids and vectors are made up."""

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from skilldemand.llm import queries
from skilldemand.llm.byte_scan import Scan
from skilldemand.llm.filter_audit import audit
from skilldemand.llm.neighbour_tree import NeighbourTree
from skilldemand.llm.suffix_tree import SuffixTree
from skilldemand.llm.vector_codes import compress

SPACE = " \t\n\x0b\x0c\r"
# The extra columns are named like columns that the operators add or use inside.
DOCS = "doc_id long, text string, source string, fails string, n_tokens string"


def words_of(text):
    for mark in SPACE:
        text = (text or "").replace(mark, " ")
    return [w for w in text.split(" ") if w]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    syllables = ["ka", "lo", "Mi", "én", "东", "tu", "re"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows = [" ".join(word() for _ in range(draw.randint(1, 500))) for _ in range(60)]
    rows += [rows[3], rows[3], rows[4], None, "", " \n\t", "end", "A B # c", "x" * 100000, "same " * 30000, "a\x0bb\x0cc d", "LOUD " * 250]
    return [(i, t, draw.choice(["a", "b", None])) for i, t in enumerate(rows)]


def documents(spark, texts):
    return spark.createDataFrame([(*row, "x", "y") for row in texts], DOCS)


def test_one_pass_counts(texts):
    column = pa.array(["skipped", *[t for _, t, _ in texts]])[1:]
    scan = Scan(column)
    for at, (_, text, _) in enumerate(texts):
        words, text = words_of(text), text or ""
        expected = (len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text))
        assert (scan.words[at], scan.different[at], scan.capitals[at], scan.characters[at], scan.symbols[at]) == expected


def audit_by_hand(texts, labels):
    fails = {}
    for i, text, _ in texts:
        words, text = words_of(text), text or ""
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((other or "") == text for j, other, _ in texts if j < i),
        }
        fails[i] = {letter for letter, yes in failed.items() if yes}
    rows, shapley = {}, Counter()
    for part in {source or "" for *_, source in texts}:
        ids = [i for i, _, source in texts if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in fails[i]}
                gone, left = failing & left, left - failing
                shapley[part, letter] += len(gone)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                alone = sum(fails[i] == {letter} for i in ids)
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), alone, good, toxic, letter]
    return {key: (*row[:-1], shapley[key[0], row[-1]]) for key, row in rows.items()}


def test_filters_in_every_order(spark, texts):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 70, 2)}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = audit(documents(spark, texts), table)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == audit_by_hand(texts, labels)
    assert audit(documents(spark, []), table).count() == 0


def base_scores(texts, held):
    tokens = {i: [bytes(w.encode()).lower().decode() for w in words_of(t)] + [None] for i, t, _ in texts}
    taught = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total, kinds = sum(taught.values()), len(taught)
    rows = {}
    for i, words in tokens.items():
        base = sum(math.log10((taught[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        rows[i] = (len(words), sum(taught[w] > 0 for w in words), total, pytest.approx(base))
    return rows


def test_suffix_tree_probabilities_sum_to_one():
    draw = np.random.default_rng(1)
    symbols = np.tile([1, 2, 1, 3], 500)
    symbols[draw.random(2000) < 0.1] = 4
    tree = SuffixTree(np.bincount(symbols, minlength=6).astype(float))
    place = np.arange(len(symbols))
    contexts = tree.contexts(symbols, place)
    for _ in range(2):
        context = next(contexts)
        states, times = np.unique(context, return_counts=True)
        pairs, uses = np.unique(context * tree.symbols + symbols, return_counts=True)
        tree.grow(states, times, pairs // tree.symbols, pairs % tree.symbols, uses)
    for state in np.unique(context):
        assert tree.probability(np.full(6, state), np.arange(6)).sum() == pytest.approx(1)
    after_2_1, after_3_1 = (tree.longer(np.array([before + 1]), np.array([1]))[0] for before in (2, 3))
    following = lambda state, symbol: tree.probability(np.array([state]), np.array([symbol]))[0]
    assert following(after_2_1, 3) > 0.8 > 0.2 > following(after_2_1, 2)
    assert following(after_3_1, 2) > 0.8


def test_nearest_entries_and_ties():
    draw = np.random.default_rng(2)
    for spread in (3, 1000, 250_000_000):
        entries = draw.integers(-spread, spread, (64, 4))
        entries[40:45] = entries[10:15]
        vectors = np.concatenate([draw.integers(-spread, spread, (3000, 4)), entries])
        apart = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        index, gap = NeighbourTree(entries).nearest(vectors)
        assert (index == apart.argmin(axis=1)).all() and (gap == apart.min(axis=1)).all()


def codes_by_hand(rows):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(rows[0][1]) // 16
    parts = lambda v: [v[at * size : (at + 1) * size] for at in range(16)]
    books = list(zip(*[parts(v) for _, v, _ in sorted(rows)[:64]], strict=True))
    near = lambda book, part: min((sum((a - b) ** 2 for a, b in zip(e, part, strict=True)), k) for k, e in enumerate(book))
    for _ in range(2):
        moved = []
        for at, book in enumerate(books):
            members = {}
            for _, v, _ in rows:
                members.setdefault(near(book, parts(v)[at])[1], []).append(parts(v)[at])
            moved.append([[sum(x) // len(x) for x in zip(*members[k], strict=True)] if k in members else list(e) for k, e in enumerate(book)])
        books = moved
    found = {i: [near(book, part) for book, part in zip(books, parts(v), strict=True)] for i, v, _ in rows}
    errors = {i: sum(gap for gap, _ in row) for i, row in found.items()}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in rows}


def test_vector_codes(spark, tmp_root):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(32)], draw.choice([None, 1, 2])) for i in range(300, 0, -1)]
    rows += [(0, None, 1), (-1, [float("nan")] * 32, 1), (-2, [None] * 32, 1), (-3, [float("inf")] * 32, None), (-4, [], 1), (400, rows[5][1], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    table.write.parquet(f"{tmp_root}/embeddings.parquet")
    found = queries.vector_codes_with_errors(spark, tmp_root).collect()
    assert {r.vec_id: tuple(r[1:]) for r in found} == codes_by_hand(rows)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 16, "x"), (2, [0.25] * 16, "y"), (2, [0.25] * 16, "y")], "vec_id long, embedding array<float>, code string")
    found, books = compress(rows)
    assert sorted(map(tuple, found.collect())) == [(1, "00" * 16, 0), (2, "01" * 16, 0), (2, "01" * 16, 0)]
    assert books.shape == (16, 2, 1)
    found, _ = compress(rows.where("vec_id = 3"))
    assert found.columns == ["vec_id", "code", "error"] and found.count() == 0
