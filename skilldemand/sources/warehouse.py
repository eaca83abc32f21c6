"""Snapshot storage for the engine's tables.

Each commit writes the changed tables into a new folder and then appends one
record to a commit log naming the folders of every table. Readers take the
latest record, so a table is never overwritten while it is read and a load
that stops half way leaves the previous snapshot intact. Each record also
names the input batch it applied, so a restarted load can skip batches
already applied.

A table that only gains rows (jobs, mentions, daily demand) can be
appended: the commit writes just the new rows into its own folder and adds
that folder to the table's list, so a long stream of small batches writes
each row once instead of rewriting the whole table per batch.

Layout under ``root``::

    _commits/           JSON commit records, one file per commit
    snap-<n>/<table>/   Parquet data the commit wrote for a table (all rows, or appended rows)
    quarantine/         rejected postings, one folder per commit
    audit/              load metrics, one folder per commit

A single writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import tables as T

TABLE_SCHEMAS = {
    "jobs": T.JOBS_SCHEMA,
    "skill_groups": T.GROUPS_SCHEMA,
    "competency_links": T.LINKS_SCHEMA,
    "skills": T.SKILLS_SCHEMA,
    "edges": T.EDGES_SCHEMA,
    "mentions": T.MENTIONS_SCHEMA,
    "frequencies": T.FREQUENCIES_SCHEMA,
    "frequency_parts": (
        "skill_key string, direct_frequency bigint, r_total bigint, r_jobs bigint, s_jobs bigint, rolled boolean"
    ),
    "daily_demand": "day date, skill_key string, job_count bigint",
}

# Folders an appended table may have before a commit folds them into one; each
# commit record lists them, so this also keeps the records small.
MAX_PARTS = 64

# One record per commit: the batch it applied (if any), the snapshot of the
# last clear (batches recorded before it no longer count) and table folders.
_COMMIT_SCHEMA = "snapshot bigint, committed_at string, batch string, since bigint, tables string"


def _overwrite(rows: DataFrame | Callable[[], DataFrame], path: str) -> None:
    (rows() if callable(rows) else rows).write.mode("overwrite").parquet(path)


class Warehouse:
    """The stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._head: dict | None = None

    # ------------------------------------------------------------ reading

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def head(self) -> dict:
        """The latest commit record (an empty one before the first commit)."""
        if self._head is None:
            log = self._log()
            row = log.orderBy(F.col("snapshot").desc()).limit(1).collect() if log is not None else []
            if row:
                r = row[0]
                tables = json.loads(r["tables"])
                self._head = {
                    "snapshot": r["snapshot"],
                    "since": r["since"] or 0,
                    "tables": {k: [v] if isinstance(v, str) else list(v) for k, v in tables.items()},
                }
            else:
                self._head = {"snapshot": 0, "since": 0, "tables": {}}
        return self._head

    def _applied(self) -> DataFrame | None:
        log = self._log()
        if log is None:
            return None
        return log.where((F.col("snapshot") > F.lit(self.head()["since"])) & F.col("batch").isNotNull())

    def is_finished(self, batch: str) -> bool:
        """Whether ``batch`` was applied since the tables were last cleared.

        A lookup in the commit log; records hold only their own batch, so the
        log grows by one small record per commit however many batches a
        stream applies.
        """
        applied = self._applied()
        return applied is not None and applied.where(F.col("batch") == batch).limit(1).count() > 0

    def finished_batches(self) -> set[str]:
        """Every batch applied since the last clear (for inspection; one name per batch)."""
        applied = self._applied()
        return set() if applied is None else {r["batch"] for r in applied.select("batch").distinct().collect()}

    def read(self, name: str) -> DataFrame:
        """The current rows of a table; an empty table before it is first written."""
        paths = self.head()["tables"].get(name)
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in TABLE_SCHEMAS}

    # ------------------------------------------------------------ writing

    def commit(
        self,
        changed: dict[str, DataFrame],
        batch: str | None = None,
        quarantine: DataFrame | None = None,
        audit: Callable[[], DataFrame] | None = None,
        appended: dict[str, DataFrame] | None = None,
        reset: bool = False,
    ) -> int:
        """Write ``changed`` tables whole and ``appended`` rows as a new snapshot, and publish it.

        Tables in neither keep their current folders. The commit record is
        appended last; until then readers keep seeing the old snapshot. Folders
        of a commit that never published are unreferenced, so a rerun of the
        same commit overwrites them. ``reset`` marks a clear: batches applied
        before it no longer count as finished. ``audit`` is called while the tables
        are written, so that counting its metrics takes no time of its own.
        """
        head = self.head()
        snap = head["snapshot"] + 1
        paths = {k: list(v) for k, v in head["tables"].items()}
        appended = dict(appended or {})
        for name in [n for n in appended if len(paths.get(n, [])) >= MAX_PARTS]:
            stored = self.read(name)
            changed = {**changed, name: stored.unionByName(appended.pop(name).select(*stored.columns))}
        writes = []
        for name, df in {**changed, **appended}.items():
            path = f"{self.root}/snap-{snap:06d}/{name}"
            columns = self.spark.createDataFrame([], TABLE_SCHEMAS[name]).columns
            writes.append((df.select(*columns), path))
            paths[name] = paths.get(name, []) + [path] if name in appended else [path]
        if quarantine is not None:
            writes.append((quarantine.withColumn("snapshot", F.lit(snap)), f"{self.root}/quarantine/snap-{snap:06d}"))
        if audit is not None:
            writes.insert(0, (lambda: audit().withColumn("snapshot", F.lit(snap)), f"{self.root}/audit/snap-{snap:06d}"))
        # The tables don't depend on each other, so small ones are written while a large one is.
        with ThreadPoolExecutor(max_workers=4) as pool:
            for done in [pool.submit(inheritable_thread_target(self.spark)(_overwrite), *write) for write in writes]:
                done.result()
        record = {
            "snapshot": snap,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "batch": batch,
            "since": snap if reset else head["since"],
            "tables": json.dumps(paths, sort_keys=True),
        }
        self.spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.root}/_commits"
        )
        self._head = {"snapshot": snap, "since": record["since"], "tables": paths}
        return snap

    def compact(self, name: str) -> int:
        """Rewrite an appended table into one folder as a new snapshot."""
        return self.commit({name: self.read(name)})

    def clear(self) -> int:
        """Replace every table with an empty snapshot."""
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
        return self.commit(empty, reset=True)

    def quarantine(self) -> DataFrame:
        """Rejected postings of every commit; each row carries its snapshot number."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/quarantine")

    def audit(self) -> DataFrame:
        """Load metrics of every commit; each row carries its snapshot number."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/audit")

