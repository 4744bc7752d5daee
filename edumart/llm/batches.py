"""Size of the batches in which texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import shared_dir

#: Rows in a batch; texts can be long, and a batch is held in memory several times over.
BATCH_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make sure that a checkpoint folder is set and that the session's batches are small."""
    shared_dir(spark)
    if not 0 < int(spark.conf.get(_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_SETTING, str(BATCH_ROWS))
