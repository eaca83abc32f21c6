"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilldemand.session import ensure_conf


class InputTables:
    """Lazily opened input tables ``<root>/<name>.parquet``.

    Opening is cheap (a schema read); filters and projections applied later
    are pushed into the Parquet scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_conf(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def postings(self) -> DataFrame:
        return spread(self.table("postings"))

    def posting_files(self) -> DataFrame:
        return spread(self.table("posting_files"))

    def taxonomy(self) -> DataFrame:
        return self.table("taxonomy")

    def taxonomy_updates(self) -> DataFrame:
        return self.table("taxonomy_updates")

    def searches(self) -> DataFrame:
        return self.table("skill_searches")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one partition per core.

    Large inputs already arrive in many file splits and pass through
    unchanged; a small input stored as one or two row groups would otherwise
    be parsed by one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
