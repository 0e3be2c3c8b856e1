"""Session settings and shared scratch locations.

Jobs never pick a machine-local folder for intermediate data: anything that
must outlive a task (checkpoints, built landing folders, published test
layouts) goes under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs of this library are planned for; callers may override them.
# Adaptive execution sizes shuffle partitions from measured map output
# (coalescing small ones towards the advisory size, splitting skewed join
# partitions), so the static shuffle-partition count only has to be an upper
# bound: set it to roughly input bytes / 256 MB for the largest table.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Filters on Spark's default type cannot skip row groups; on this one a search for NULLs can.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window, de-duplication and aggregation state of the streaming jobs lives
    # in RocksDB on local disk (checkpointed to the shared folder), not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "batchwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; the UI stays off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a cluster job must be told where shared
    scratch space is, and must not fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    return f"{checkpoint_root(spark)}/batchwright-{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back from there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
