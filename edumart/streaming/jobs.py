"""Streaming jobs: keep the customer-status and current-registry tables up to date, and land
course edition files as they arrive.

All three read a folder of arriving Parquet files with a declared schema and keep
their progress in a checkpoint folder, so a stopped job resumes where it left off.

The two status tables are *merge-on-read*: each micro-batch is folded to one row
per key and appended as a new folder under ``<target>/updates``.  Readers fold the
updates with the same rule; ``compact_*`` folds them into a snapshot so readers
stop re-reading old updates.  The streams keep no state of their own, so a batch
costs what its own rows cost, however large the table has become.  Appending is
idempotent here: a batch re-run after a crash writes rows equal to the first
attempt's, and both fold rules (max, newest snapshot) ignore duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import active_contract_flag, classify_status, normalize_tax_id
from ..operators.relational import latest_snapshot
from ..plans.staging import REGISTRY_TIE_BREAKERS
from ..schemas import CONTRACTS_SCHEMA, COURSE_SCHEMA, REGISTRY_SCHEMA
from ..sources.files import read_edition, validate_landing
from ..sources.publish import complete_release, write_table
from ..sources.tables import path_exists


def _append_updates(target: str, fold: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        fold(batch).write.mode("errorifexists").parquet(f"{target.rstrip('/')}/updates/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def _list_committed(spark: SparkSession, folder: str, prefix: str, only: int | None = None) -> list[tuple[int, str]]:
    """(batch id, path) of committed sub-folders named ``<prefix><id>-<suffix>`` under ``folder``, or those of one id."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix if only is None else f"{prefix}{only:012d}-"):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append((int(name[len(prefix):].split("-")[0]), st.getPath().toString()))
    return sorted(found)


def _read_updates(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The newest compacted snapshot plus every committed update after the batches it covers."""
    base = target.rstrip("/")
    snapshots = _list_committed(spark, f"{base}/snapshots", "upto=")
    upto, paths = -1, []
    if snapshots:
        upto, snap = snapshots[-1]
        paths.append(snap)
    paths += [p for b, p in _list_committed(spark, f"{base}/updates", "b") if b > upto]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, target: str, fold, schema: T.StructType) -> str | None:
    """Fold the snapshot and committed updates into a new snapshot; return its path.

    Batches run one after another, so every batch up to the newest committed one
    is committed (a batch being retried rewrites rows already present).  The
    snapshot records that id; readers then skip the updates it covers.  Old
    snapshots and updates stay in place for a retention job to remove.
    """
    base = target.rstrip("/")
    updates = _list_committed(spark, f"{base}/updates", "b")
    if not updates:
        return None
    upto = updates[-1][0]
    snapshots = _list_committed(spark, f"{base}/snapshots", "upto=")
    if snapshots and snapshots[-1][0] >= upto:
        return snapshots[-1][1]
    path = f"{base}/snapshots/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
    fold(_read_updates(spark, target, schema)).write.mode("errorifexists").parquet(path)
    return path


def _start(df: DataFrame, checkpoint: str, available_now: bool, foreach_batch) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.foreachBatch(foreach_batch).start()


# ----------------------------------------------------------- contract status
CONTRACT_STATE_SCHEMA = T.StructType(
    [T.StructField("company_tax_id", T.StringType()), T.StructField("has_active", T.LongType())]
)


def start_contract_status(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``has_active`` per normalized tax id current as contract files arrive.

    Arrival order, batching and restarts do not change the folded result.
    """
    reader = spark.readStream.schema(CONTRACTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source)
    flagged = rows.select(
        normalize_tax_id("company_tax_id").alias("company_tax_id"), active_contract_flag("contract_status").alias("has_active")
    )
    return _start(flagged, checkpoint, available_now, _append_updates(target, _fold_contract_state))


def _fold_contract_state(updates: DataFrame) -> DataFrame:
    return updates.groupBy("company_tax_id").agg(F.max("has_active").cast("bigint").alias("has_active"))


def compact_contract_status(spark: SparkSession, target: str) -> str | None:
    """Fold the contract-status updates into one row per id."""
    return compact(spark, target, _fold_contract_state, CONTRACT_STATE_SCHEMA)


def current_contract_status(spark: SparkSession, target: str) -> DataFrame:
    """The status table: one row per normalized id, ACTIVE or INACTIVE (NULL and '' ids included)."""
    folded = _fold_contract_state(_read_updates(spark, target, CONTRACT_STATE_SCHEMA))
    return folded.select("company_tax_id", classify_status("has_active").alias("vendor_customer_status"))


# ----------------------------------------------------------- current registry
def start_registry_current(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest snapshot per institution as registry export files arrive.

    Batches and readers pick the greatest snapshot under the batch model's order
    (newest time, NULL oldest, then the other columns), so a late row with an
    older time never replaces a newer one.
    """
    reader = spark.readStream.schema(REGISTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _start(reader.parquet(source), checkpoint, available_now, _append_updates(target, _fold_registry))


def _fold_registry(updates: DataFrame) -> DataFrame:
    return latest_snapshot(updates, ["cod_ies"], "inserted_at", REGISTRY_TIE_BREAKERS)


def compact_registry_current(spark: SparkSession, target: str) -> str | None:
    """Fold the current-registry updates into one row per institution."""
    return compact(spark, target, _fold_registry, REGISTRY_SCHEMA)


def current_registry_table(spark: SparkSession, target: str) -> DataFrame:
    """The current-registry table: newest snapshot per institution over the snapshot and later updates."""
    return _fold_registry(_read_updates(spark, target, REGISTRY_SCHEMA))


# ------------------------------------------------------- course edition landing
_FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _validated_files(spark: SparkSession, paths: list[str], fmt: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Clean and rejected rows of course files, each file read with the types that it stores."""
    alike: dict[str, tuple[DataFrame, list[str]]] = {}
    rejected = []
    for path in paths:
        try:
            df = read_edition(spark, path, fmt)
        except (AnalysisException, Py4JJavaError, SparkRuntimeException) as fault:
            note = spark.createDataFrame([(path, str(fault)[:1000])], "source_file string, file_error string")
            rejected.append(note)
            continue
        alike.setdefault(df.schema.json(), (df, []))[1].append(path)
    clean = []
    for df, same in alike.values():
        rows = read_edition(spark, same, fmt, schema=df.schema)
        missing = [c for c in ("nu_ano_censo", "cod_ies", "co_curso") if c not in rows.columns]
        if missing:
            text = [F.col(c).cast("string").alias(c) for c in rows.columns]
            rejected.append(rows.select(*text, F.array(*map(F.lit, missing)).alias("rejected_columns"), F.lit(missing[0]).alias("rejected_column")))
            continue
        good, bad = validate_landing(rows, COURSE_SCHEMA, required=())
        clean.append(good)
        rejected.append(bad)
    return clean, rejected


def _land_files(landing: str, fmt: str):
    def land(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        base = landing.rstrip("/")
        if _list_committed(spark, f"{base}/committed", "b", batch_id):
            return  # landed before a stop that came ahead of the stream's own progress note
        batch = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        paths = [r.path for r in files.select("path").collect()]  # at most the files of one trigger
        for name, frames in zip(("clean", "rejected"), _validated_files(spark, paths, fmt), strict=True):
            if frames:
                rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
                write_table(rows, f"{base}/{name}/batch={batch}", ("nu_ano_censo",) if name == "clean" else None)
        complete_release(spark, f"{base}/committed/{batch}")

    return land


def start_course_landing(
    spark: SparkSession,
    source: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Land course edition files once each, partitioned by census year, with a quarantine.

    The stream follows the files' names; every micro-batch reads its files with the types that they store and
    validates each row.  Clean and rejected rows become visible together under the batch's id, so a batch
    that is tried again after a stop adds nothing.  A file without a key column is rejected as a whole, and one
    that can't be read leaves its name and the error.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Only the names are read; the content column is never loaded.
    return _start(reader.load(source).select("path"), checkpoint, available_now, _land_files(landing, fmt))


def _landed(spark: SparkSession, landing: str, part: str) -> tuple[DataFrameReader, list[str]]:
    """A reader and the folders of one part's committed batches, each batch once."""
    base = landing.rstrip("/")
    first: dict[int, str] = {}
    for batch_id, path in _list_committed(spark, f"{base}/committed", "b"):
        first.setdefault(batch_id, f"{base}/{part}/batch={path.rsplit('/', 1)[1]}")
    return spark.read.option("basePath", f"{base}/{part}"), [path for path in first.values() if path_exists(spark, path)]


def read_course_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed course table (committed batches only), columns in declared order."""
    reader, paths = _landed(spark, landing, "clean")
    if not paths:
        return spark.createDataFrame([], COURSE_SCHEMA)
    return reader.schema(COURSE_SCHEMA).parquet(*paths).select(*[f.name for f in COURSE_SCHEMA.fields])


def read_rejected_courses(spark: SparkSession, landing: str) -> DataFrame | None:
    """Rows and files that the course landing rejected, all values as text; None if there are none."""
    reader, paths = _landed(spark, landing, "rejected")
    return reader.option("mergeSchema", "true").parquet(*paths).drop("batch") if paths else None
