"""Session settings the model relies on, and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the plans are designed for.  AQE re-plans joins from runtime sizes
# (broadcast only when the measured side is small), splits skewed shuffle
# partitions, and coalesces small ones; timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def small_read_parts(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Meanwhile each task reads at most ``size`` of files, so that its rows, even wide ones, are sorted in memory when it writes them by partition."""
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables, stream checkpoints and lineage cuts live below it.  On a
    cluster it must be set to a shared folder.  Only a local-mode session, where
    the machine is the whole cluster, gets a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="edumart-checkpoints-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/edumart/{job}/run-{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder below the shared one where every run of a load publishes ``name``."""
    return f"{shared_dir(spark)}/edumart/tables/{name}"
