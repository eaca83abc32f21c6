"""Plain-Python versions of the core rules, used as oracles on small inputs.

Each function follows the written rules directly, row by row, with no Spark.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

_EDGE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def strip(s: str) -> str:
    return _EDGE.sub("", s)


def _attrs(doc: dict):
    a = doc.get("attributes")
    if isinstance(a, dict) and "attributes" in a:
        a = a["attributes"]
    return a


def _competencies(doc: dict) -> list:
    a = _attrs(doc)
    if not isinstance(a, dict):
        return []
    c = a.get("competencies")
    return c if isinstance(c, list) else []


def parse(text: str):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def skill_keys(doc: dict) -> list[str]:
    out: list[str] = []
    for comp in _competencies(doc):
        if not isinstance(comp, dict):
            continue
        skills = comp.get("skills")
        if not isinstance(skills, list):
            continue
        for s in skills:
            if isinstance(s, str):
                k = strip(s).lower()
                if k and k not in out:
                    out.append(k)
    return out


def job_id_of(doc: dict):
    """(no_id, job_id or None)."""
    if "id" not in doc:
        return True, None
    i = doc["id"]
    if i is None or i is False or i == "":
        return True, None
    if isinstance(i, bool):
        return False, None
    if isinstance(i, int):
        if i == 0:
            return True, None
        return False, i if -(2**63) <= i < 2**63 else None
    if isinstance(i, float):
        return (i == 0), None
    if isinstance(i, str) and re.fullmatch(r"[0-9]+", i):
        v = int(i)
        if v == 0:
            return True, None
        return False, v if v < 2**63 else None
    return False, None


def validate(text: str) -> tuple[str, int | None]:
    stripped = text.lstrip(" \t\n\r")
    doc = parse(text)
    if not isinstance(doc, dict) or not stripped.startswith("{"):
        return "not_object", None
    no_id, jid = job_id_of(doc)
    if no_id:
        return "no_id", None
    if not skill_keys(doc):
        return "no_skills", jid
    if jid is None:
        return "malformed", None
    for comp in _competencies(doc):
        if isinstance(comp, dict) and isinstance(comp.get("name"), str) and comp["name"]:
            if "skills" in comp and (comp["skills"] is None or isinstance(comp["skills"], (int, float, bool))):
                return "malformed", jid
    return "ok", jid


def distinct_lines(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["file"], r["pos"]), r)
    return list(seen.values())


def mentions(rows: list[dict]) -> set[tuple[int, str]]:
    best: dict[int, tuple] = {}
    for r in distinct_lines(rows):
        status, jid = validate(r["doc"])
        if status != "ok":
            continue
        order = (r["received_at"], r["file"], r["pos"])
        if jid not in best or order < best[jid][0]:
            best[jid] = (order, r["doc"])
    out = set()
    for jid, (_, doc) in best.items():
        for k in skill_keys(json.loads(doc)):
            out.add((jid, k))
    return out


def edge_keys(taxonomy: list[dict]) -> set[tuple[str, str]]:
    out = set()
    for t in sorted(taxonomy, key=lambda r: r["pos"]):
        for c in t["children"] or []:
            out.add((t["parent"].lower(), c["child"].lower()))
    return out


def ancestor_paths(edges: set[tuple[str, str]], seeds: set[str]) -> dict[tuple[str, str], int]:
    parents = defaultdict(set)
    for p, c in edges:
        parents[c].add(p)
    counts: dict[tuple[str, str], int] = defaultdict(int)

    def walk(seed, node, path):
        for p in parents.get(node, ()):
            if p in path:
                continue
            counts[(seed, p)] += 1
            walk(seed, p, path | {p})

    for s in seeds:
        walk(s, s, {s})
    return dict(counts)


def skill_frequencies(ment: set[tuple[int, str]], edges, include_self=False) -> dict[str, tuple[int, int, int]]:
    direct = defaultdict(int)
    jobs_of = defaultdict(set)
    for j, k in ment:
        direct[k] += 1
        jobs_of[k].add(j)
    paths = ancestor_paths(edges, set(direct))
    r_total = defaultdict(int)
    r_jobs = defaultdict(set)
    for (s, a), n in paths.items():
        r_total[a] += direct[s] * n
        r_jobs[a] |= jobs_of[s]
    out = {}
    for k in set(direct) | set(r_total):
        d = direct.get(k, 0)
        if k in r_total:
            if include_self:
                out[k] = (d, r_total[k] + d, len(r_jobs[k] | jobs_of.get(k, set())))
            else:
                out[k] = (d, r_total[k], len(r_jobs[k]))
        else:
            out[k] = (d, d, len(jobs_of[k]))
    return out


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def truthy(v) -> bool:
    return bool(v)


def named_competencies(doc: dict) -> dict[str, dict]:
    """name -> last competency object with that non-empty string name."""
    out: dict[str, dict] = {}
    for comp in _competencies(doc):
        if isinstance(comp, dict) and isinstance(comp.get("name"), str) and comp["name"]:
            out.pop(comp["name"], None)
            out[comp["name"]] = comp
    return out


def listed_skills(comp: dict) -> list[str]:
    skills = comp.get("skills")
    if not isinstance(skills, list):
        return []
    out = []
    for s in skills:
        if isinstance(s, str):
            out.append(s)
        elif isinstance(s, dict) and isinstance(s.get("name"), str):
            out.append(s["name"])
    return out


def winners(rows: list[dict]) -> dict[int, dict]:
    """job_id -> the row of its first ok posting."""
    best: dict[int, dict] = {}
    for r in distinct_lines(rows):
        status, jid = validate(r["doc"])
        if status != "ok":
            continue
        if jid not in best or (r["received_at"], r["file"], r["pos"]) < (
            best[jid]["received_at"],
            best[jid]["file"],
            best[jid]["pos"],
        ):
            best[jid] = r
    return best


def sfia_levels(rows: list[dict]) -> dict[int, dict[str, str]]:
    out = {}
    for jid, r in winners(rows).items():
        doc = json.loads(r["doc"])
        out[jid] = {
            f"{n}_sfia_level": as_text(c.get("sfia_level"))
            for n, c in named_competencies(doc).items()
            if truthy(c.get("sfia_level"))
        }
    return out


def envelope_jobs(body: str, all_pages: bool = False) -> list | None:
    v = parse(body)
    if v is None and body.strip() != "null":
        return None
    if isinstance(v, list):
        if v and isinstance(v[0], list):
            if all_pages:
                return [j for p in v if isinstance(p, list) for j in p]
            return v[0]
        if v and isinstance(v[0], dict) and "data" in v[0]:
            if all_pages:
                out = []
                for p in v:
                    if isinstance(p, dict) and "data" in p and isinstance(p["data"], list):
                        out.extend(p["data"])
                return out
            return v[0]["data"] if isinstance(v[0]["data"], list) else []
        return v
    if all_pages and isinstance(v, dict) and isinstance(v.get("data"), list):
        return v["data"]
    return [v]


def validate_value(v) -> tuple[str, int | None]:
    if not isinstance(v, dict):
        return "not_object", None
    return validate(json.dumps(v))


def vocabulary(rows: list[dict], taxonomy: list[dict]) -> dict[str, tuple]:
    """skill_key -> (name, origin, first_job_id, is_parent_skill, in_job_data, found_in_hierarchy)."""
    first: dict[str, tuple] = {}
    for r in distinct_lines(rows):
        status, jid = validate(r["doc"])
        if status != "ok":
            continue
        order = (r["received_at"], r["file"], r["pos"])
        for k in skill_keys(json.loads(r["doc"])):
            if k not in first or order < first[k][0]:
                first[k] = (order, jid)
    nodes: dict[str, tuple] = {}
    for e in taxonomy_edges(taxonomy):
        for side, name in ((0, e["parent"]), (1, e["child"])):
            k = name.lower()
            o = (e["edge_pos"], side)
            if k not in nodes or o < nodes[k][0]:
                nodes[k] = (o, name, side == 0)
    out = {}
    for k, (_, jid) in first.items():
        out[k] = (k, "job", jid, False, True, k in nodes)
    for k, (_, name, is_parent) in nodes.items():
        if k not in out:
            out[k] = (name, "hierarchy", None, is_parent, False, True)
    return out


def taxonomy_edges(taxonomy: list[dict], weighted: bool = True) -> list[dict]:
    out = []
    n = 0
    for t in sorted(taxonomy, key=lambda r: r["pos"]):
        for c in t["children"] or []:
            n += 1
            w = c["weight"] if weighted and c["weight"] is not None else 1.0
            out.append({"edge_pos": n, "source": t["source"], "parent": t["parent"], "child": c["child"], "weight": w})
    return out


def first_edges(taxonomy: list[dict]) -> dict[tuple[str, str], dict]:
    out: dict[tuple[str, str], dict] = {}
    for e in taxonomy_edges(taxonomy):
        k = (e["parent"].lower(), e["child"].lower())
        out.setdefault(k, e)
    return out


def like_match(term: str, name: str) -> bool:
    t = strip(term).lower()
    if not t:
        return False
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in t)
    return re.search(rx, name.lower(), re.S) is not None


def cycles(edges: set[tuple[str, str]]) -> dict[str, int]:
    children = defaultdict(set)
    for p, c in edges:
        children[p].add(c)
    out = {}
    for start in list(children):
        frontier, seen, d = {start}, set(), 0
        while frontier:
            d += 1
            nxt = set()
            for n in frontier:
                for c in children.get(n, ()):
                    if c == start:
                        out[start] = d
                        break
                    if c not in seen:
                        seen.add(c)
                        nxt.add(c)
                if start in out:
                    break
            if start in out:
                break
            frontier = nxt
    return out


def walks(edges: set[tuple[str, str]], root: str, depth: int = 3) -> list[tuple[int, str]]:
    children = defaultdict(list)
    for p, c in sorted(edges):
        children[p].append(c)
    out = [(0, root)]
    level = [root]
    for d in range(1, depth + 1):
        level = [c for n in level for c in children.get(n, [])]
        out.extend((d, c) for c in level)
    return out


def competency_links(rows: list[dict]) -> set[tuple[str, int]]:
    out = set()
    for r in distinct_lines(rows):
        status, jid = validate(r["doc"])
        if status == "ok":
            for n in named_competencies(json.loads(r["doc"])):
                out.add((n, jid))
    return out
