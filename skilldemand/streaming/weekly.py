"""Final weekly skill demand while postings stream in.

A week stays open for 14 days after its Monday. Then its counts are published once
and never change; a job that arrives later is set aside. Time is that of the
postings themselves: a week is published when a posting received after its close has
been read, so a slow or restarted stream gives the same weeks.

All tables are Parquet folders with one partition for each batch or week. A batch
that is replayed after a failure replaces its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.session import ensure_conf, scratch_dir
from skilldemand.sources.tables import InputTables
from skilldemand.streaming.jobs import BATCH_BYTES, POSTINGS_PATTERN, new_jobs, read_posting_stream, run_stream

OPEN_DAYS = 14

_COUNTS = "batch bigint, week date, skill_key string, job_count bigint"
_LATE = "batch bigint, job_id bigint, week date, received_at timestamp"
_WEEKS = "week date, skill_key string, job_count bigint"


class WeeklyDemand:
    """The stored tables of one stream, below ``path``: open counts, late jobs and published weeks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def weeks(self) -> DataFrame:
        """Published weeks: ``week, skill_key, job_count``."""
        return self._read("weeks", _WEEKS).select("week", "skill_key", "job_count")

    def late_jobs(self) -> DataFrame:
        """Jobs that came after their week had closed: ``job_id, week, received_at``."""
        return self._read("late", _LATE).drop("batch")

    def add(self, jobs: DataFrame, batch: int) -> None:
        """Count the jobs of a batch or set them aside, then publish the weeks that it closes."""
        day = F.to_date(F.try_to_timestamp(F.col("posted_at")))
        jobs = jobs.withColumn("week", F.trunc(day, "week")).where(F.col("week").isNotNull()).persist()
        late = F.col("received_at") >= F.date_add("week", OPEN_DAYS).cast("timestamp")
        counts = jobs.where(~late).select("week", F.explode("skill_keys").alias("skill_key")).groupBy("week", "skill_key")
        counts.agg(F.count(F.lit(1)).alias("job_count")).write.mode("overwrite").parquet(f"{self.path}/counts/batch={batch}")
        jobs.where(late).select("job_id", "week", "received_at").write.mode("overwrite").parquet(f"{self.path}/late/batch={batch}")
        latest = jobs.agg(F.max("received_at")).first()[0]
        jobs.unpersist()
        if latest is not None:
            self.publish(latest)

    def publish(self, now: dt.datetime | None = None) -> None:
        """Write each week that has closed by ``now``, or every week left if it is None, unless it has been published."""
        closed = F.lit(True) if now is None else F.date_add("week", OPEN_DAYS).cast("timestamp") <= F.lit(now)
        done = [row["week"] for row in self.weeks().select("week").distinct().collect()]
        ready = self._read("counts", _COUNTS).where(closed & ~F.col("week").isin(done))
        totals = ready.groupBy("week", "skill_key").agg(F.sum("job_count").alias("job_count"))
        # Only the partitions of weeks in this write are replaced.
        writer = totals.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("week").parquet(f"{self.path}/weeks")


def stream_weekly_demand(
    spark: SparkSession,
    source: str,
    tables: WeeklyDemand,
    checkpoint: str,
    files: str = "*.parquet",
    ended: bool = True,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the posting lines that have landed and return the published weeks.

    Each job counts through its first ok posting, in the week in which that was posted.
    With ``ended``, no more lines are expected, and weeks still open are published too.
    """
    ensure_conf(spark)
    jobs = new_jobs(read_posting_stream(spark, source, files, batch_bytes))
    run_stream(jobs.writeStream.outputMode("update").foreachBatch(tables.add), checkpoint)
    if ended:
        tables.publish()
    return tables.weeks()


def stream_weekly_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Final weekly skill demand from the posting lines of a folder, read as a stream."""
    inputs, base = InputTables(spark, root), scratch_dir(spark, "stream-weekly")
    source, tables = f"{inputs.root}/{POSTINGS_PATTERN}", WeeklyDemand(spark, f"{base}/tables")
    return stream_weekly_demand(spark, source, tables, f"{base}/stream", batch_bytes=BATCH_BYTES)
