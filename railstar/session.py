"""Spark session settings and the shared work area.

All jobs assume a UTC session: feed times are UTC text, and the hashed event
key and the event hour are defined on UTC wall-clock time.  Expressions in
``railstar.functions`` stay correct in other session zones, but the session
built here pins UTC so that displayed timestamps match the feed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; cluster-specific sizing is left to the caller.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Target bytes per input split and per shuffle partition before AQE coalescing.
SPLIT_BYTES = 256 * 1024 * 1024
SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024


def sizing_settings(input_bytes: int) -> dict[str, str]:
    """Split and shuffle sizing for a job reading about ``input_bytes``.

    Input splits of 256 MB; enough shuffle partitions that each holds about
    128 MB of the input (at least 200), which AQE then coalesces where the
    data shrinks.  For 100 TB that is ~800,000 initial shuffle partitions,
    so no task has to hold more than a small slice of any stage.
    """
    partitions = max(200, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "railstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``input_bytes`` sizes splits and shuffle partitions for the data volume
    (see :func:`sizing_settings`); ``shuffle_partitions`` overrides the count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if input_bytes:
        for key, value in sizing_settings(input_bytes).items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job outputs that must survive executor loss (checkpoints, staged tables,
    the stores of self-contained runs) go below it.  On a cluster the setting
    must be configured; only a local-mode session without it gets a fresh
    temporary folder, since there the driver's disk is the only disk.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="railstar-")
    spark.sparkContext.setCheckpointDir(configured)
    # Spark adds a per-application subfolder; keep our own files beside it.
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/railstar-work/{label}-{uuid.uuid4().hex[:12]}"
