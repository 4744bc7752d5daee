"""Load flows: land source editions as typed tables, and rebuild the curated layer.

Each flow is independent and replaces its tables as a whole on every run; a
failure in one leaves every other table, and its own previous version, readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (
    COMMERCIAL_FEEDS,
    COURSE_SCHEMA,
    CURRENT_YEAR,
    INSTITUTION_SCHEMA,
    LANDING_SCHEMAS,
    QUALITY_SCHEMA,
    REGISTRY_SCHEMA,
    mart_years,
)
from ..session import shared_dir
from ..sources.files import read_yearly_editions, validate_landing
from ..sources.publish import complete_release, publish, read_published, start_release, write_table
from ..sources.tables import Inputs
from ..sources.workbooks import read_workbooks, split_records, workbook_files
from . import marts, overlay, staging


@dataclass(frozen=True)
class Domain:
    """A source domain: its landing table, declared schema and partitioning."""

    table: str
    schema: T.StructType
    partition_by: tuple[str, ...]
    required: tuple[str, ...]
    allow_extra: bool = False


DOMAINS: dict[str, Domain] = {
    "institutions": Domain("census_institutions", INSTITUTION_SCHEMA, ("nu_ano_censo",), ("nu_ano_censo", "cod_ies")),
    "courses": Domain(
        "census_courses", COURSE_SCHEMA, ("nu_ano_censo",), ("nu_ano_censo", "cod_ies", "co_curso"), allow_extra=True
    ),
    "quality": Domain("quality_index", QUALITY_SCHEMA, ("ano_igc",), ("cod_ies", "ano_igc")),
    "registry": Domain("registry_snapshots", REGISTRY_SCHEMA, (), ("cod_ies",)),
}


@dataclass(frozen=True)
class LoadResult:
    table: str
    clean_path: str
    rejected_path: str


def refresh_domain(
    spark: SparkSession,
    domain: str,
    editions: Sequence[str] | Mapping[str, str],
    landing_root: str,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
    loaded_at: dt.datetime | None = None,
) -> LoadResult:
    """Load every edition of one domain into its typed landing table, replacing it.

    Editions are CSV, Parquet or ``.xlsx`` workbooks (``fmt``; see ``refresh_from_workbooks``), stacked by
    column name; given as a mapping of year to path, an edition without its year
    column gets it from the key; the domain's key columns are required before
    anything is written (other declared columns missing from every edition are NULL), rows whose values fail their type go to ``<table>_rejected``,
    and the clean rows become the new version of the landing table (partitioned
    by year where the domain has one).  Loading the same editions twice gives
    the same table.  Editions that carry no ``inserted_at`` are stamped with
    ``loaded_at`` (default: the time of this load); a published load time is kept.
    """
    d = DOMAINS[domain]
    if fmt == "xlsx":
        paths = list(editions.values()) if isinstance(editions, Mapping) else list(editions)
        return refresh_from_workbooks(spark, domain, workbook_files(spark, paths), landing_root, own_times=True)
    year_col = d.partition_by[0] if d.partition_by and isinstance(editions, Mapping) else None
    stacked = read_yearly_editions(spark, editions, fmt, year_col=year_col, options=options)
    if "inserted_at" not in stacked.columns:
        stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
        stacked = stacked.withColumn("inserted_at", F.lit(stamp).cast("timestamp"))
    clean, rejected = validate_landing(stacked, d.schema, allow_extra=d.allow_extra, required=d.required)
    root = landing_root.rstrip("/")
    rejected_path = publish(rejected, f"{root}/{d.table}_rejected")
    # One task reads a whole CSV edition, however large; its rows are spread before they are written.
    clean_path = publish(clean, f"{root}/{d.table}", d.partition_by, together=year_col is not None and fmt == "parquet")
    return LoadResult(d.table, clean_path, rejected_path)


def refresh_from_workbooks(
    spark: SparkSession, domain: str, files: DataFrame, landing_root: str, own_times: bool = False
) -> LoadResult:
    """Load one domain from delivered workbooks (file_name, exported_at, content), replacing its landing table.

    Every landed row carries its ``file_name``, ``exported_at`` and ``sheet_row``.  It was inserted at the file's
    export time or, with ``own_times``, at the time in its own inserted_at column.  Rows that don't fit go to
    ``<table>_rejected`` with their row number and column, unreadable files to ``<table>_rejected_files`` with the reason.
    """
    d, root = DOMAINS[domain], landing_root.rstrip("/")
    schema = d.schema if own_times else T.StructType([f for f in d.schema.fields if f.name != "inserted_at"])
    shared_dir(spark)
    clean, rejected, unreadable = split_records(read_workbooks(files, schema).checkpoint())
    if not own_times:
        clean = clean.withColumn("inserted_at", F.col("exported_at"))
    publish(unreadable, f"{root}/{d.table}_rejected_files")
    rejected_path = publish(rejected, f"{root}/{d.table}_rejected")
    places = ["file_name", "exported_at", "sheet_row"]
    clean_path = publish(clean.select(*[f.name for f in d.schema.fields], *places), f"{root}/{d.table}", d.partition_by)
    return LoadResult(d.table, clean_path, rejected_path)


#: The domains that arrive as workbooks.
WORKBOOK_FEEDS = ("registry", "quality")


def land_workbook_feeds(spark: SparkSession, files: DataFrame, landing_root: str) -> None:
    """Load every workbook feed of ``files`` (feed, file_name, exported_at, content) into its own landing table.

    Files of any other feed go to ``unknown_feed_files``.  A feed that fails leaves its own table and the other
    feed's as they are or as they become; its error is raised once all feeds have run.
    """
    unknown = files.where(~F.coalesce(F.col("feed").isin(*WORKBOOK_FEEDS), F.lit(False)))
    publish(unknown.select("feed", "file_name", "exported_at"), f"{landing_root.rstrip('/')}/unknown_feed_files")
    failures = []
    for feed in WORKBOOK_FEEDS:
        try:
            refresh_from_workbooks(spark, feed, files.where(F.col("feed") == feed), landing_root)
        except Exception as failure:
            failures.append(failure)
    if failures:
        raise ExceptionGroup("workbook feeds failed", failures)


def read_sheet_rows(spark: SparkSession, landing_root: str, domain: str) -> DataFrame:
    """A landing table that was loaded from workbooks, with the file and sheet row of each row."""
    d = DOMAINS[domain]
    places = T.StructType.fromDDL("file_name string, exported_at timestamp, sheet_row long")
    return read_published(spark, f"{landing_root.rstrip('/')}/{d.table}", T.StructType([*d.schema.fields, *places.fields]))


def read_landing(spark: SparkSession, landing_root: str, domain: str) -> DataFrame:
    """Current version of a domain's landing table, with its declared schema."""
    d = DOMAINS[domain]
    target = f"{landing_root.rstrip('/')}/{d.table}"
    if not d.allow_extra:
        return read_published(spark, target, d.schema)
    # Extra stored columns follow the declared ones; the year partition keeps its string type.
    declared = {f.name for f in d.schema.fields}
    extras = [f for f in read_published(spark, target).schema.fields if f.name not in declared]
    return read_published(spark, target, T.StructType([*d.schema.fields, *extras]))


def refresh_commercial_overlay(spark: SparkSession, raw_root: str, landing_root: str, feeds: Sequence[str] = COMMERCIAL_FEEDS) -> DataFrame:
    """Land each commercial feed unchanged as its own raw table; report rows read and written.

    Feeds are written one at a time, each as a new version of its own table, so
    a failure in one feed leaves the others untouched.  Nothing is deduplicated,
    normalized or joined.
    """
    raw = Inputs(spark, raw_root)
    reports = []
    for feed in feeds:
        df = raw.table(feed)
        clean, _ = validate_landing(df, LANDING_SCHEMAS[feed])
        path = publish(clean, f"{landing_root.rstrip('/')}/{feed}")
        written = spark.read.schema(LANDING_SCHEMAS[feed]).parquet(path)
        n_rows = df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).withColumn("feed", F.lit(feed))
        n_written = written.groupBy().agg(F.count(F.lit(1)).alias("n_written")).withColumn("feed", F.lit(feed))
        reports.append(n_rows.join(n_written, "feed").select("feed", "n_rows", "n_written"))
    return reduce(lambda a, b: a.unionByName(b), reports)


CURATED_TABLES = (
    "stage_institutions",
    "stage_courses",
    "institution_quality_index",
    "group_cluster_lookup",
    "holding_cluster_lookup",
    "customer_status",
    "market_institutions",
    "market_courses",
)


def rebuild_curated_layer(
    spark: SparkSession, raw: Inputs, curated_root: str, current_year: str = CURRENT_YEAR, parallelism: int = 4
) -> DataFrame:
    """Run the whole model from the raw tables and publish the curated tables as one release.

    Staging reads public sources only.  The six staging, support and
    integration tables are independent and are written as concurrent Spark jobs;
    the two marts are built from the *written* upstream tables, only after every
    one of their inputs succeeded.  Readers move to all eight tables at once when
    the last is complete, so a failed run leaves the previous release current.
    The marts show ``current_year`` and the four years before it.  Returns one row
    per table with its row count, read from what was written.
    """
    from concurrent.futures import ThreadPoolExecutor

    release = start_release(curated_root)
    years = mart_years(current_year)

    def put(name: str, df: DataFrame, partition_by: Sequence[str] = (), together: bool = False) -> tuple[str, DataFrame]:
        write_table(df, f"{release}/{name}", partition_by, together)
        return name, spark.read.schema(df.schema).parquet(f"{release}/{name}").select(*df.columns)

    def run_all(tasks: list[tuple]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return dict(f.result() for f in [pool.submit(put, *t) for t in tasks])

    written = run_all(
        [
            ("stage_institutions", staging.stage_institutions(raw.institutions, raw.registry, current_year), ("nu_ano_censo",)),
            ("stage_courses", staging.stage_courses(raw.courses), ("nu_ano_censo",), isinstance(raw, LandedTables)),
            ("institution_quality_index", staging.institution_quality_index(raw.quality)),
            ("group_cluster_lookup", overlay.group_cluster_lookup(raw.group_clusters)),
            ("holding_cluster_lookup", overlay.holding_cluster_lookup(raw.holding_clusters)),
            ("customer_status", overlay.customer_status(raw.contracts)),
        ]
    )
    institutions = marts.market_institutions(
        written["stage_institutions"],
        written["customer_status"],
        written["institution_quality_index"],
        written["group_cluster_lookup"],
        written["holding_cluster_lookup"],
        raw.membership,
        years=years,
    )
    courses = marts.market_courses(written["stage_courses"], years)
    written |= run_all(
        [("market_institutions", institutions, ("nu_ano_censo",)), ("market_courses", courses, ("nu_ano_censo",), True)]
    )
    complete_release(spark, release)
    counts = [
        written[name].groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in CURATED_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def read_mart(spark: SparkSession, curated_root: str, name: str) -> DataFrame:
    """One table of the current curated release, as it was written."""
    return read_published(spark, curated_root, table=name)


class LandedTables(Inputs):
    """The raw tables as the load flows landed them: the current version of each."""

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            domain = next((key for key, d in DOMAINS.items() if d.table == name), None)
            self._frames[name] = (
                read_landing(self.spark, self.root, domain)
                if domain
                else read_published(self.spark, f"{self.root.rstrip('/')}/{name}", LANDING_SCHEMAS[name])
            )
        return self._frames[name]


# ------------------------------------------------------------------ reference SQL
REFRESH_COMMERCIAL_OVERLAY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_written FROM {feed}"
    for feed in COMMERCIAL_FEEDS
)


def _rebuild_sql() -> str:
    from .marts import MODEL_CTES

    counted = {
        "stage_institutions": "stage_institutions",
        "stage_courses": "census_courses",
        "institution_quality_index": "quality_index",
        "group_cluster_lookup": "group_clusters",
        "holding_cluster_lookup": "holding_clusters",
        "customer_status": "customer_status",
        "market_institutions": "market_institutions",
        "market_courses": "market_courses",
    }
    return "WITH " + MODEL_CTES + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {src}" for name, src in counted.items()
    )


REBUILD_CURATED_LAYER_SQL = _rebuild_sql()
