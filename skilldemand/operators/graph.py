"""Walks over the taxonomy graph.

The graph is small and fixed, so walks iterate on the driver only to test
whether the frontier is empty; each round is a broadcast join that runs on the
executors and is checkpointed, which cuts its lineage and lets a restarted
executor pick the round up from shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.operators.joins import bounded_broadcast

# Upper bound on enumerated simple paths; a dense graph can have exponentially
# many, and the roll-up would then be meaningless and slow.
MAX_PATHS = 50_000_000


class PathLimitExceeded(RuntimeError):
    """Raised when a walk enumerates more paths than the configured limit."""


def _materialise(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _hold(df: DataFrame) -> DataFrame:
    """Keep a round of a walk in memory for the next round.

    Rounds are small (bounded by the taxonomy) and their lineage is a few
    broadcast joins, so a lost block is recomputed cheaply; the finished
    result is checkpointed.
    """
    return df.persist()


def ancestor_paths(
    keys: DataFrame, seeds: DataFrame | None = None, max_paths: int = MAX_PATHS, levels_per_round: int = 4
) -> DataFrame:
    """Every simple upward path from each seed: ``skill_key, ancestor_key, n_paths``.

    ``keys`` holds distinct ``parent_key, child_key`` edges. A path never
    repeats a node and a skill is never its own ancestor, so cycles and
    self-edges add nothing beyond their simple paths. Seeds absent from the
    graph give no rows. Raises :class:`PathLimitExceeded` past ``max_paths``.

    Each round extends the frontier by ``levels_per_round`` edges in one plan,
    so a deep taxonomy costs few jobs; the finished paths are checkpointed.
    """
    edges, _ = bounded_broadcast(_hold(keys.select("parent_key", "child_key").distinct()))
    starts = keys.select(F.col("child_key").alias("skill_key")).distinct()
    if seeds is not None:
        starts = starts.join(seeds.select("skill_key").distinct(), "skill_key", "left_semi")
    frontier = starts.select("skill_key", F.col("skill_key").alias("node"), F.array("skill_key").alias("path"))
    found: list[DataFrame] = []
    total = 0
    while True:
        level = frontier
        steps = []
        for depth in range(1, levels_per_round + 1):
            level = (
                level.join(edges, level["node"] == edges["child_key"])
                .where(~F.array_contains("path", F.col("parent_key")))
                .select(
                    "skill_key",
                    F.col("parent_key").alias("node"),
                    F.array_append("path", F.col("parent_key")).alias("path"),
                    F.lit(depth).alias("depth"),
                )
            )
            steps.append(level)
            level = level.drop("depth")
        round_rows = steps[0]
        for more in steps[1:]:
            round_rows = round_rows.unionByName(more)
        round_rows = _hold(round_rows)
        counts = {r["depth"]: r["n"] for r in round_rows.groupBy("depth").agg(F.count(F.lit(1)).alias("n")).collect()}
        n = sum(counts.values())
        total += n
        if total > max_paths:
            raise PathLimitExceeded(f"more than {max_paths} upward paths in the taxonomy")
        if n:
            found.append(round_rows.select("skill_key", F.col("node").alias("ancestor_key")))
        if counts.get(levels_per_round, 0) == 0:
            break
        frontier = round_rows.where(F.col("depth") == levels_per_round).drop("depth")
    if not found:
        return keys.sparkSession.createDataFrame([], "skill_key string, ancestor_key string, n_paths bigint")
    paths = found[0]
    for more in found[1:]:
        paths = paths.union(more)
    return _materialise(paths.groupBy("skill_key", "ancestor_key").agg(F.count(F.lit(1)).alias("n_paths")))


def reached_from(keys: DataFrame, starts: DataFrame) -> DataFrame:
    """``start, skill_key`` for each start and every node below it, itself included.

    ``keys`` holds ``parent_key, child_key`` edges and ``starts`` a ``skill_key``.
    Each round steps down one edge from the nodes met last; a node already met
    from a start is not followed again, so cycles end and path counts don't matter.
    """
    edges, _ = bounded_broadcast(_materialise(keys.select("parent_key", "child_key").distinct()))
    last = _materialise(starts.select(F.col("skill_key").alias("start"), "skill_key").distinct())
    met = last
    while not last.isEmpty():
        below = last.join(edges, F.col("skill_key") == F.col("parent_key")).select("start", F.col("child_key").alias("skill_key"))
        last = _materialise(below.distinct().join(met, ["start", "skill_key"], "left_anti"))
        met = met.union(last)
    return _materialise(met)


def reached_since(edges: DataFrame) -> DataFrame:
    """``skill_key, ancestor_key, since`` for each node and everything above it, itself included.

    ``edges`` holds ``parent_key, child_key`` and the time ``since`` when each edge
    exists. A node lies below another from the moment when one of the upward
    paths between them is complete, which is the earliest, over all paths, of
    the time of the path's latest edge. Each round climbs one edge from the pairs
    that the last round found or found to be earlier, so cycles end.
    """
    edges = _materialise(edges.groupBy("parent_key", "child_key").agg(F.min("since").alias("since")))
    steps, _ = bounded_broadcast(edges.withColumnRenamed("since", "added"))
    nodes = edges.select(F.explode(F.array("parent_key", "child_key")).alias("skill_key"), F.lit(None).cast("timestamp").alias("since"))
    # A null time stands for always, and greatest() skips nulls.
    last = _materialise(nodes.distinct().select("skill_key", F.col("skill_key").alias("ancestor_key"), "since"))
    met = last
    while not last.isEmpty():
        above = last.join(steps, F.col("ancestor_key") == F.col("child_key")).select(
            "skill_key", F.col("parent_key").alias("ancestor_key"), F.greatest("since", "added").alias("since")
        )
        above = above.groupBy("skill_key", "ancestor_key").agg(_earliest("since").alias("since"))
        before = met.select("skill_key", "ancestor_key", F.struct("since").alias("known"))
        last = above.join(before, ["skill_key", "ancestor_key"], "left").where(
            F.col("known").isNull() | (F.col("known.since").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col("known.since"))))
        )
        last = _materialise(last.drop("known"))
        met = _materialise(met.union(last).groupBy("skill_key", "ancestor_key").agg(_earliest("since").alias("since")))
    return met


def _earliest(col: str) -> F.Column:
    """The earliest time, where null is before all others."""
    return F.when(F.bool_or(F.col(col).isNull()), None).otherwise(F.min(col))


def descendant_pairs(paths: DataFrame, include_self: bool = False) -> DataFrame:
    """``skill_key, ancestor_key`` pairs from ancestor paths, optionally with each seed itself."""
    pairs = paths.select("skill_key", "ancestor_key")
    if include_self:
        nodes = paths.select("skill_key").union(paths.select(F.col("ancestor_key").alias("skill_key")))
        pairs = pairs.union(nodes.select("skill_key", F.col("skill_key").alias("ancestor_key"))).distinct()
    return pairs


def taxonomy_cycles(keys: DataFrame) -> DataFrame:
    """Nodes that reach themselves: ``skill_key, cycle_length`` (fewest edges).

    Breadth-first from every node at once; a (start, node) pair is visited once
    at its shortest distance and a start stops expanding once its cycle is found.
    """
    spark = keys.sparkSession
    edges, _ = bounded_broadcast(_materialise(keys.select("parent_key", "child_key").distinct()))
    frontier = _materialise(
        edges.select(F.col("parent_key").alias("start"), F.col("child_key").alias("node"), F.lit(1).alias("d"))
    )
    visited = frontier.select("start", "node")
    cycles = frontier.where(F.col("start") == F.col("node")).select(
        F.col("start").alias("skill_key"), F.col("d").alias("cycle_length")
    )
    cycles = _materialise(cycles)
    while True:
        open_frontier = frontier.join(cycles.select(F.col("skill_key").alias("start")), "start", "left_anti")
        step = (
            open_frontier.join(edges, open_frontier["node"] == edges["parent_key"])
            .select("start", F.col("child_key").alias("node"), (F.col("d") + 1).alias("d"))
            .distinct()
            .join(visited, ["start", "node"], "left_anti")
        )
        step = _materialise(step)
        if step.count() == 0:
            break
        cycles = _materialise(
            cycles.union(
                step.where(F.col("start") == F.col("node")).select(
                    F.col("start").alias("skill_key"), F.col("d").alias("cycle_length")
                )
            )
        )
        visited = _materialise(visited.union(step.select("start", "node")))
        frontier = step
    return cycles.select("skill_key", F.col("cycle_length").cast("int")) if cycles is not None else spark.createDataFrame(
        [], "skill_key string, cycle_length int"
    )


def downward_walks(keys: DataFrame, roots: DataFrame, max_depth: int = 3) -> DataFrame:
    """Every downward walk from each root to ``max_depth`` levels, one row per walk.

    ``roots`` has a ``root_id`` column (any type) and ``skill_key``. Output
    ``root_id, level, skill_key``, the root itself at level 0. Walks follow
    distinct edges and may revisit nodes on a cycle, as a plain walk does.
    """
    edges, _ = bounded_broadcast(keys.select("parent_key", "child_key").distinct())
    level = roots.select("root_id", F.lit(0).alias("level"), "skill_key")
    walks = [level]
    for depth in range(1, max_depth + 1):
        level = level.join(edges, level["skill_key"] == edges["parent_key"]).select(
            "root_id", F.lit(depth).alias("level"), F.col("child_key").alias("skill_key")
        )
        walks.append(level)
    out = walks[0]
    for more in walks[1:]:
        out = out.unionByName(more)
    return out


def parent_lists(keys: DataFrame) -> DataFrame:
    """``child_key, parent_keys``: each node's distinct parents in binary order."""
    return keys.groupBy("child_key").agg(F.sort_array(F.collect_set("parent_key")).alias("parent_keys"))


def child_lists(edges: DataFrame) -> DataFrame:
    """``parent, children``: child names in edge order, names as written, repeats kept."""
    return edges.groupBy("parent").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("edge_pos", "child"))), lambda e: e["child"]).alias(
            "children"
        )
    )
