"""Streams over posting lines as they land.

Each stream reads the landing folder with ``readStream`` (files in arrival
order, one file for each micro-batch by default) and keeps its progress in a
checkpoint folder. Micro-batches are merged into a snapshot warehouse through
``foreachBatch``; the batch id is recorded in the same commit as the data, so
a batch replayed after a failure is skipped and a restart neither loses nor
doubles a row.

Each job counts once, through its first ok posting. The streams that count jobs
keep those postings in the stream's own state, so a batch looks up only the job
ids it holds. What they add up lives in stored tables: the parts of the
frequency table, whose size is bounded by the skill vocabulary, and each
batch's jobs per day and skill.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilldemand.operators import extract as X
from skilldemand.operators import frequency as Q
from skilldemand.operators import graph as G
from skilldemand.operators import tables as T
from skilldemand.plans.load import load_batch, vocabulary
from skilldemand.session import ensure_conf, scratch_dir, staged
from skilldemand.sources import taxonomy as TX
from skilldemand.sources.tables import InputTables
from skilldemand.sources.warehouse import Warehouse

POSTINGS_SCHEMA = "file string, pos bigint, received_at timestamp, doc string"

# What a micro-batch of a folder that has landed already reads. Each batch costs some
# seconds of its own, so one for every file would take longer than the postings do.
BATCH_BYTES = 512 << 20


def read_posting_stream(
    spark: SparkSession, folder: str, files: str = "*.parquet", batch_bytes: int | None = None
) -> DataFrame:
    """Posting lines as a stream of the Parquet files in ``folder`` matching ``files``.

    A micro-batch reads one file, or with ``batch_bytes`` as many as fit that size.
    """
    limit = ("maxFilesPerTrigger", 1) if batch_bytes is None else ("maxBytesPerTrigger", batch_bytes)
    return (
        spark.readStream.schema(POSTINGS_SCHEMA)
        .option(*limit)
        .option("pathGlobFilter", files)
        .parquet(folder)
    )


def run_stream(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_jobs(lines: DataFrame) -> DataFrame:
    """The counting postings of jobs that no earlier batch of the stream has counted.

    ``lines`` is a stream of posting lines; write the result in update mode. That
    returns every job the batch holds, so a job is new if its first ok posting
    was seen at the time of the latest batch that names it.
    """
    shredded = X.shred_postings(lines).withColumn("seen", F.current_timestamp())
    posting = F.when(X.is_ok(), F.struct(*X.ORDER_COLUMNS, "posted_at", "skill_keys"))
    jobs = shredded.groupBy("job_id").agg(
        F.min(posting).alias("posting"),
        F.min(F.when(X.is_ok(), F.col("seen"))).alias("counted"),
        F.max("seen").alias("latest"),
    )
    return jobs.where("counted = latest").select("job_id", "posting.received_at", "posting.posted_at", "posting.skill_keys")


# ------------------------------------------------------------------ loads


def stream_postings_load(
    spark: SparkSession,
    source: str,
    taxonomy: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    files: str = "*.parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Merge every micro-batch of posting lines into the stored tables; returns the vocabulary."""
    ensure_conf(spark)
    load_batch(wh, X.shred_postings(spark.createDataFrame([], POSTINGS_SCHEMA)), TX.taxonomy_edges(taxonomy), batch="taxonomy")

    def merge(batch: DataFrame, batch_id: int) -> None:
        load_batch(wh, X.shred_postings(batch), None, batch=f"stream-{batch_id}")

    run_stream(read_posting_stream(spark, source, files, batch_bytes).writeStream.foreachBatch(merge), checkpoint)
    return vocabulary(Warehouse(spark, wh.root))


def stream_skill_frequencies(
    spark: SparkSession,
    source: str,
    taxonomy: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    files: str = "*.parquet",
    max_paths: int = G.MAX_PATHS,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Keep frequency parts current per micro-batch; returns the frequency table."""
    ensure_conf(spark)
    paths = G.ancestor_paths(TX.edge_keys(TX.taxonomy_edges(taxonomy)), None, max_paths)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        # Written before the look into the commit log: a replayed batch must update the stream's state too.
        jobs = staged(batch, "new-jobs")
        if wh.is_finished(name):
            return
        parts = Q.add_parts(wh.read("frequency_parts"), Q.frequency_parts(T.mentions_of(jobs), paths))
        wh.commit({"frequency_parts": parts}, batch=name)

    jobs = new_jobs(read_posting_stream(spark, source, files, batch_bytes))
    run_stream(jobs.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return Q.frequencies_from_parts(Warehouse(spark, wh.root).read("frequency_parts"))


def stream_daily_skill_demand(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, files: str = "*.parquet", batch_bytes: int | None = None
) -> DataFrame:
    """Jobs per posting day and skill, late lines included; returns the table."""
    ensure_conf(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        # Written before the look into the commit log: a replayed batch must update the stream's state too.
        jobs = staged(batch, "new-jobs")
        if wh.is_finished(name):
            return
        day = F.to_date(F.try_to_timestamp(F.col("posted_at")))
        counts = (
            jobs.select(day.alias("day"), F.explode("skill_keys").alias("skill_key"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "skill_key")
            .agg(F.count(F.lit(1)).alias("job_count"))
        )
        wh.commit({}, batch=name, appended={"daily_demand": counts})

    jobs = new_jobs(read_posting_stream(spark, source, files, batch_bytes))
    run_stream(jobs.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    added = Warehouse(spark, wh.root).read("daily_demand")
    return added.groupBy("day", "skill_key").agg(F.sum("job_count").cast("bigint").alias("job_count"))


def stream_validation_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, files: str = "*.parquet", batch_bytes: int | None = None
) -> DataFrame:
    """Lines per landing file and validation status, repeated reads counted once.

    Repeated (file, pos) rows are dropped by the stream's own deduplication
    state; the per-file counts are a streaming aggregate in complete mode,
    written per batch to its own folder.
    """
    ensure_conf(spark)
    lines = read_posting_stream(spark, source, files, batch_bytes).dropDuplicates(["file", "pos"])
    counts = (
        X.shred_postings(lines)
        .groupBy("file", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch-{batch_id:08d}")

    run_stream(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    latest = sorted(r["name"] for r in _list_batches(spark, out))
    return spark.read.parquet(f"{out}/{latest[-1]}") if latest else spark.createDataFrame([], "file string, status string, lines bigint")


def _list_batches(spark: SparkSession, out: str) -> list:
    """The batches published under ``out``; none if nothing has been published there yet."""
    try:
        df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    names = df.select(F.regexp_extract("path", r"/(batch-\d+)/", 1).alias("name")).distinct().collect()
    return [r for r in names if r["name"]]


# ------------------------------------------------------------------ jobs over the input folder


# A file source takes a single file only through a pattern; this one matches
# the postings table alone, stored as one file or as a folder of part files.
POSTINGS_PATTERN = "postings.parque[t]"


def _setup(spark: SparkSession, root: str, purpose: str) -> tuple[InputTables, str, Warehouse, str]:
    inputs = InputTables(spark, root)
    base = scratch_dir(spark, purpose)
    return inputs, f"{inputs.root}/{POSTINGS_PATTERN}", Warehouse(spark, f"{base}/tables"), f"{base}/stream"


def stream_postings_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the posting lines as a stream into stored tables; returns the skill vocabulary."""
    inputs, source, wh, ckpt = _setup(spark, root, "stream-load")
    return stream_postings_load(spark, source, inputs.taxonomy(), wh, ckpt, batch_bytes=BATCH_BYTES)


def stream_skill_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep skill frequencies current while the posting lines stream in."""
    inputs, source, wh, ckpt = _setup(spark, root, "stream-freq")
    return stream_skill_frequencies(spark, source, inputs.taxonomy(), wh, ckpt, batch_bytes=BATCH_BYTES)


def stream_daily_skill_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per posting day and skill as the posting lines stream in."""
    _, source, wh, ckpt = _setup(spark, root, "stream-daily")
    return stream_daily_skill_demand(spark, source, wh, ckpt, batch_bytes=BATCH_BYTES)


def stream_validation_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Posting lines per landing file and validation status as they stream in."""
    _, source, wh, ckpt = _setup(spark, root, "stream-status")
    return stream_validation_counts(spark, source, f"{wh.root}/validation_counts", ckpt, batch_bytes=BATCH_BYTES)
