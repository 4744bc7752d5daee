"""Typed scans of the landing tables.

A landing root holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a directory of part files, optionally partitioned by year).  Every scan
binds the declared schema, so filters and projections reach the Parquet reader
(``PushedFilters`` / pruned ``ReadSchema``) and no type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LANDING_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    allow_extra: bool = False,
) -> DataFrame:
    """Read a Parquet dataset with a declared schema.

    Without ``allow_extra`` the declared schema is bound directly (no footer
    inference).  With ``allow_extra`` the stored columns the schema does not
    declare pass through after the declared ones, a declared column stored under
    another type is cast with ``try_cast``.  Files may differ in width: a column that
    a file lacks is NULL there.  A declared column that every file lacks is a contract
    break and raises.
    """
    if not allow_extra:
        return spark.read.schema(schema).parquet(path)
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored_types]
    if missing:
        raise ValueError(f"{path}: required columns missing: {missing}")
    declared = {f.name for f in schema.fields}
    extra = [c for c in stored.columns if c not in declared]
    if not extra and all(stored_types[f.name] == f.dataType for f in schema.fields):
        return spark.read.schema(schema).parquet(path)
    cols = [
        F.col(f.name) if stored_types[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return stored.select(*cols, *extra)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scan_landing(
    spark: SparkSession,
    root: str,
    name: str,
    allow_extra: bool | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Typed scan of one landing table by name; the course table keeps extra columns.

    With ``missing_ok`` an absent table reads as an empty table of the declared
    schema (a landing that has not run yet), instead of failing.
    """
    schema = LANDING_SCHEMAS[name]
    if allow_extra is None:
        allow_extra = name == "census_courses"
    path = table_path(root, name)
    if missing_ok and not path_exists(spark, path):
        return empty_landing(spark, name)
    return scan_table(spark, path, schema, allow_extra)


def empty_landing(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of a landing table."""
    return spark.createDataFrame([], LANDING_SCHEMAS[name])


class Inputs:
    """The raw tables of one landing root, each scanned once per instance.

    Scans are lazy; holding the DataFrame objects only lets several derived
    frames share one logical scan node, so Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_landing(self.spark, self.root, name)
        return self._frames[name]

    @property
    def institutions(self) -> DataFrame:
        return self.table("census_institutions")

    @property
    def courses(self) -> DataFrame:
        return self.table("census_courses")

    @property
    def registry(self) -> DataFrame:
        return self.table("registry_snapshots")

    @property
    def quality(self) -> DataFrame:
        return self.table("quality_index")

    @property
    def contracts(self) -> DataFrame:
        return self.table("customer_contracts")

    @property
    def membership(self) -> DataFrame:
        return self.table("group_membership")

    @property
    def group_clusters(self) -> DataFrame:
        return self.table("group_clusters")

    @property
    def holding_clusters(self) -> DataFrame:
        return self.table("holding_clusters")

    @property
    def executives(self) -> DataFrame:
        return self.table("account_executives")


def scan_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Typed census institution landing table (30 columns); empty when absent."""
    return scan_landing(spark, root, "census_institutions", missing_ok=True)


def scan_courses(spark: SparkSession, root: str) -> DataFrame:
    """Typed census course landing table (185 declared columns, extra stored columns kept); empty when absent."""
    return scan_landing(spark, root, "census_courses", missing_ok=True)


def scan_registry(spark: SparkSession, root: str) -> DataFrame:
    """Typed registry snapshot landing table (20 columns); empty when absent."""
    return scan_landing(spark, root, "registry_snapshots", missing_ok=True)


def scan_quality(spark: SparkSession, root: str) -> DataFrame:
    """Typed quality-index landing table (5 columns); empty when absent."""
    return scan_landing(spark, root, "quality_index", missing_ok=True)


def scan_overlay(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One commercial feed (contracts, group sheet, cluster lookups or owners) with its declared schema."""
    if name not in ("customer_contracts", "group_membership", "group_clusters", "holding_clusters", "account_executives"):
        raise ValueError(f"{name} is not a commercial feed")
    return scan_landing(spark, root, name)
