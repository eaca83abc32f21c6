"""Session settings the engine relies on, and where it may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this package expects. Postings may repeat a JSON key;
# the last value wins, as in most JSON readers.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    # Batches of long texts are copied several times in a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Settings that help at scale; applied by build_session, never forced on a
# caller's session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (lines already seen, per-file counts) grows with the input;
    # RocksDB keeps it on local disk instead of the executor heap, and
    # changelog checkpoints upload only what changed in each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session.

    Jobs checkpoint to the folder named by ``spark.checkpoint.dir``. A session
    running on a local master without one gets a fresh temporary folder; on a
    cluster the setting is required, since executors must share the folder.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="skilldemand-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return spark


def build_session(master: str = "local[*]", app: str = "skilldemand", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return ensure_conf(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and keep restart state under this folder, so that a lost
    executor or a restarted driver finds them again. It must be set by whoever
    builds the session.
    """
    ensure_conf(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back.

    As a checkpoint does, this cuts the lineage and survives lost executors;
    later steps also read only the columns they use.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/skilldemand/{purpose}-{uuid.uuid4().hex[:12]}"
