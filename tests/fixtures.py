"""Small hand-built inputs. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)

# A diamond (backend under java and go), a mentioned parent (python), an
# object skill, blanks, padding, a repeated id, id 0, a null skills list and
# a line that is not an object.
GOLDEN_DOCS = [
    {"id": 1, "attributes": {"competencies": [
        {"name": "Coding", "sfia_level": 3, "skills": ["Python", " python ", "Pandas"]},
        {"name": "Data", "sfia_level": 0, "skills": ["pandas", ""]}]}},
    {"id": 2, "attributes": {"attributes": {"competencies": [
        {"name": "Coding", "sfia_level": 4, "skills": ["PYTHON", "Backend", {"name": "Go"}]}]}}},
    {"id": 3, "attributes": {"competencies": [
        {"skills": ["Excel"]},
        {"name": "Ops", "sfia_level": 1, "skills": ["Python"]},
        {"name": "Ops", "sfia_level": 2, "skills": ["Backend"]}]}},
    {"id": 1, "attributes": {"competencies": [{"name": "Late", "skills": ["Rust"]}]}},
    {"id": 0, "attributes": {"competencies": [{"name": "Coding", "skills": ["Java"]}]}},
    {"id": 4, "attributes": {"competencies": [{"name": "Coding", "skills": [{"name": "Java"}]}]}},
    {"id": 5, "attributes": {"competencies": [
        {"name": "A", "skills": ["Scala"]}, {"name": "B", "skills": None}]}},
    "noise",
]

GOLDEN_TAXONOMY = [
    ("Tech", [("Languages", 0.9)]),
    ("Languages", [("Python", 0.8), ("Java", 0.7), ("Go", 0.6)]),
    ("Python", [("Pandas", 0.7), ("NumPy", 0.5)]),
    ("Java", [("Backend", 0.8)]),
    ("Go", [("Backend", 0.7)]),
    ("Pandas", [("Arrow", 0.4)]),
]


def posting_rows(docs: list, file: str = "landing/test/2026-01-05/a.jsonl") -> list[dict]:
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        rows.append({"file": file, "pos": i, "received_at": T0 + dt.timedelta(minutes=i), "doc": text})
    return rows


def taxonomy_rows(lists: list, source: str = "core_framework") -> list[dict]:
    return [
        {"pos": i + 1, "source": source, "parent": p, "children": [{"child": c, "weight": w} for c, w in kids]}
        for i, (p, kids) in enumerate(lists)
    ]


def write_tables(spark, root: str, postings: list[dict], taxonomy: list[dict], searches=None, files=None) -> str:
    schema = "file string, pos bigint, received_at timestamp, doc string"
    spark.createDataFrame(pd.DataFrame(postings) if postings else [], schema).write.parquet(
        f"{root}/postings.parquet"
    )
    spark.createDataFrame(
        taxonomy, "pos bigint, source string, parent string, children array<struct<child:string, weight:double>>"
    ).write.parquet(f"{root}/taxonomy.parquet")
    spark.createDataFrame(
        searches or [], "search_id bigint, asked_at timestamp, kind string, term string, threshold bigint"
    ).write.parquet(f"{root}/skill_searches.parquet")
    spark.createDataFrame(files or [], "file string, received_at timestamp, body string").write.parquet(
        f"{root}/posting_files.parquet"
    )
    return root
