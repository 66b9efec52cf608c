"""Session settings and the shared working folder used for written tables and checkpoints."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and shuffle sizes from runtime
# statistics and splits skewed join partitions (a single export or ticker can hold a large
# share of all rows). Broadcasts happen only below Spark's size threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# Target bytes per shuffle partition and per scan split; AQE coalesces smaller partitions.
PARTITION_BYTES = 128 * 1024 * 1024


def sized_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Shuffle and scan settings for a cluster with ``total_cores`` reading ``input_bytes``.

    Shuffle partitions start at about one per 128 MB of input (at least two per core), so
    no reducer has to spill a partition many times its memory share; AQE then coalesces
    partitions that turn out small and splits skewed ones.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    }


def builder(master: str | None = None, app_name: str = "tradebook") -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_CONF`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without either gets a fresh private folder, which is then also set as its
    checkpoint folder; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tradebook-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, never reused folder for one run of ``name`` under :func:`shared_dir`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/tradebook/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
