"""Session settings the jobs are written for, and the shared work folder lookup."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes (broadcasting a side that turns
# out small), coalesces small shuffle partitions and splits skewed join partitions, such
# as the day partitions of one very large shop.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # The report stream keeps one running group per day, shop, category and label; RocksDB
    # keeps that state on local disk instead of the executor heap, and changelog
    # checkpointing uploads only what changed in each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The streams keep their shop-day table sorted, one file a bucket. With this setting a
    # micro-batch merges its lines with the table as stored instead of sorting it anew.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings on a session (runtime-modifiable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: ``spark.checkpoint.dir``.

    When the session names none, the folder ``_shopkpi_work`` under the session's
    warehouse directory (shared storage on a cluster) is used and set as the checkpoint
    directory, so ``DataFrame.checkpoint()`` writes there too. The jobs never fall back
    to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        folder = f"{warehouse.rstrip('/')}/_shopkpi_work"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """A folder for one job's outputs and state under the shared work folder, distinct
    for each input folder so that jobs over different inputs never share state."""
    digest = hashlib.sha1(inputs.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/shopkpi/{job}-{digest}"
