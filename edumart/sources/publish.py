"""Versioned table publishing: replace a whole table without ever exposing a half-written one.

A table at ``target`` is a folder of versions, ``target/v=<stamp>``.  A load
writes a fresh version and Spark's committer marks it with ``_SUCCESS`` only
after every task has committed; readers take the newest marked version.  So a
load replaces the whole table in one step, a failed load leaves the previous
version readable, and nothing is deleted.  Pruning old versions is a retention
task for operations, outside the load.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import small_read_parts

#: The file that describes a written table; Spark's readers skip names that begin with an underscore.
MANIFEST = "_manifest.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    """Version folder names sort by creation time; the suffix keeps them unique."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"v={time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, target: str, partition_by: Sequence[str] | None = None, together: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``target`` and return the version path (``together``: see ``write_table``)."""
    path = f"{target.rstrip('/')}/{new_version_name()}"
    write_table(df, path, partition_by, together)
    return path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, together: bool = False) -> None:
    """Write ``df`` as Parquet files of even size, a few per partition value; large values are split over several tasks.

    ``together`` says that the rows come from files that each hold one partition value, or few.  Each task then writes
    the rows that it reads, and nothing is shuffled.

    A manifest beside the files notes the schema, the number of rows and the range of the partition columns, all
    counted while writing.  Readers take the schema from it and needn't open any data file to plan a query.
    """
    spark, keys = df.sparkSession, list(partition_by or ())
    written = Observation()
    ranges = [f(c).cast("string").alias(f"{name}_{c}") for c in keys for name, f in (("first", F.min), ("last", F.max))]
    writer = df.observe(written, F.count(F.lit(1)).alias("n_rows"), *ranges)
    if keys and not together:
        writer = writer.hint("rebalance", *keys)
    writer = writer.write.partitionBy(*keys) if keys else writer.write
    with small_read_parts(spark) if together else nullcontext():
        writer.mode("errorifexists").parquet(path)
    fs, place = _fs(spark, f"{path}/{MANIFEST}")
    stream = fs.create(place)
    stream.write(bytearray(json.dumps({"schema": df.schema.jsonValue(), **written.get}).encode()))
    stream.close()


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest of a written table, or None if it has none."""
    fs, place = _fs(spark, f"{path}/{MANIFEST}")
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return json.loads(text)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A written table with its stored schema, or the columns of ``schema``; partition columns keep their types."""
    if schema is None:
        manifest = read_manifest(spark, path)
        if manifest is None:
            return spark.read.parquet(path)
        schema = T.StructType.fromJson(manifest["schema"])
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def start_release(target: str) -> str:
    """Folder for several tables that become current together; readers ignore it until it is complete."""
    return f"{target.rstrip('/')}/{new_version_name()}"


def complete_release(spark: SparkSession, path: str) -> None:
    """Make the release at ``path`` the current one, by writing its single marker."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version of ``target``, or None if there is none."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return None
    versions = sorted(
        (st.getPath().toString() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith("v=")),
        reverse=True,
    )
    for v in versions:
        vfs, vp = _fs(spark, v + "/_SUCCESS")
        if vfs.exists(vp):
            return v
    return None


def read_published(
    spark: SparkSession, target: str, schema: T.StructType | None = None, table: str | None = None
) -> DataFrame:
    """Read the current version of a published table, columns in ``schema`` order when given.

    ``table`` names one table of a release that holds several.
    Partition columns come back with the declared type.
    """
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no published version under {target}")
    if table is not None:
        path = f"{path}/{table}"
    return read_table(spark, path, schema)


def truncate_and_load(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    loaded_at=None,
) -> str:
    """Replace the whole table at ``target`` with ``df`` as a new committed version.

    With ``loaded_at`` every row's ``inserted_at`` is set to that time (the load
    stamp); otherwise rows keep their own.  Readers switch to the new version
    only once it is fully written, so a failed load leaves the old one in place.
    """
    if loaded_at is not None:
        df = df.withColumn("inserted_at", F.lit(loaded_at).cast("timestamp"))
    return publish(df, target, partition_by)
