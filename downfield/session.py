"""Spark session and shared-storage helpers.

Jobs never pick a machine-local scratch folder on a cluster: lineage cuts and
staging tables go under the shared folder named by ``spark.checkpoint.dir``.
A local session (tests, command line) sets one only when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe parsing, UTC clocks, AQE for runtime
# re-planning (partition coalescing, skew-join splitting) and dynamic partition
# overwrite so that a job replaces only the partitions it writes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Whole pages travel to the page reader in Arrow batches; a thousand pages
    # of about 25 KB keep a batch near 25 MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(app_name: str = "downfield", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and the command line, with a private checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder.

    Only a local session gets a private one when none is configured; a cluster's
    machines can't see each other's folders, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not (fallback or spark.sparkContext.master.split("[")[0] == "local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not configured:
        configured = fallback or tempfile.mkdtemp(prefix="downfield-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except Exception:  # some deployments refuse runtime changes of core settings
            pass
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers about 8 MB at a time, unless the session has a limit of its own.

    Spark's default is 64 MB. The executor and the worker each hold a batch, or two while
    one follows another, so with whole pages and texts that is most of what a task needs.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, "8m")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    The work before runs once, however often the result is used, and a lost
    executor costs a read of the files rather than a second run.
    """
    limit_batches(table.sparkSession)
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
