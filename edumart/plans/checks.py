"""Data-contract checks: grains, the blend contract, lineage, ties and tax-id hygiene.

The model declares these properties (grains, the blend keys, lineage) but does
not enforce them while building; these jobs find the rows that break them
instead of silently repairing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import active_contract_flag, key_text, normalize_tax_id, tax_id_join_key
from ..schemas import ACTIVE_CONTRACT_STATUSES, CURRENT_YEAR, KEYS, mart_years
from .marts import with_model
from .staging import CURRENT_REGISTRY_CTE

# Declared grain of each source and lookup: key columns, and whether the key is a tax id.
DECLARED_GRAINS: dict[str, tuple[list[str], str | None]] = {
    "census_institutions": (["cod_ies", "nu_ano_censo"], None),
    "census_courses": (["cod_ies", "co_curso", "nu_ano_censo"], None),
    "quality_index": (["cod_ies", "ano_igc"], None),
    "customer_contracts": (["company_tax_id"], "normalized"),
    "group_membership": (["cod_ies"], None),
    "group_clusters": (["group_code"], None),
    "holding_clusters": (["company_tax_id"], "stored"),
    "account_executives": (["group_code"], None),
}


def grain_violations(tables: Mapping[str, DataFrame], grains: Mapping[str, tuple[list[str], str | None]] = DECLARED_GRAINS) -> DataFrame:
    """One row per table and key value that is repeated, has a NULL part, or is a blank tax id.

    Each table is grouped by its key (a partial aggregate, so a hot key costs one
    row per task) and only the offending groups are kept.
    """
    parts = []
    for name, (keys, tax) in grains.items():
        df = tables[name]
        if tax == "normalized":
            df = df.select(normalize_tax_id("company_tax_id").alias("company_tax_id"))
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
        null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        problem = F.when(null_part, F.lit("null"))
        if tax is not None:
            problem = problem.when(normalize_tax_id("company_tax_id") == "", F.lit("blank"))
        problem = problem.when(F.col("n_rows") > 1, F.lit("repeated"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[key_text(k) for k in keys]).alias("key_value"),
                problem.alias("problem"),
                "n_rows",
            ).where(F.col("problem").isNotNull())
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_blend_contract(primary: DataFrame, secondary: DataFrame, keys: Sequence[str] = KEYS) -> None:
    """Raise unless both sides expose every blend key with equal types."""
    expected = {"cod_ies": T.LongType(), "nu_ano_censo": T.StringType()}
    for side, df in (("primary", primary), ("secondary", secondary)):
        types = {f.name: f.dataType for f in df.schema.fields}
        for k in keys:
            if k not in types:
                raise ValueError(f"{side} lacks blend key {k}")
            if k in expected and types[k] != expected[k]:
                raise TypeError(f"{side} blend key {k} is {types[k].simpleString()}, expected {expected[k].simpleString()}")
    for k in keys:
        if primary.schema[k].dataType != secondary.schema[k].dataType:
            raise TypeError(f"blend key {k} differs in type between the marts")


def blend_violations(primary: DataFrame, secondary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Secondary keys with no primary row, with their row counts, after checking the contract."""
    check_blend_contract(primary, secondary, keys)
    counted = secondary.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_course_rows"))
    return counted.join(primary.select(*keys).distinct(), list(keys), "left_anti").select(*keys, "n_course_rows")


def trace_mart_rows(
    institutions: DataFrame,
    raw: Mapping[str, DataFrame],
    year: str | None = CURRENT_YEAR,
    status: str = "ACTIVE",
) -> DataFrame:
    """Trace chosen mart rows to the raw rows behind them, one row per contributing source.

    Each source is counted per its own key first and then joined to the chosen
    keys, so the join never multiplies raw rows.
    """
    picked = F.col("vendor_customer_status") == status
    if year is not None:
        picked = picked & (F.col("nu_ano_censo") == year)
    chosen = (
        institutions.where(picked)
        .select(*KEYS, tax_id_join_key("company_tax_id").alias("_tax_key"))
        .distinct()
    )
    ids = chosen.select(*KEYS).distinct()

    def counted(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))

    sources = [
        (
            "census_institutions",
            ids.join(counted(raw["census_institutions"], KEYS), KEYS),
            F.concat_ws("|", F.col("cod_ies").cast("string"), F.col("nu_ano_censo")),
        ),
        (
            "registry_snapshots",
            ids.join(counted(raw["registry_snapshots"], ["cod_ies"]), "cod_ies"),
            F.col("cod_ies").cast("string"),
        ),
        (
            "quality_index",
            ids.join(
                counted(raw["quality_index"], ["cod_ies", "ano_igc"]).withColumnRenamed("ano_igc", "nu_ano_censo"), KEYS
            ),
            F.concat_ws("|", F.col("cod_ies").cast("string"), F.col("nu_ano_censo")),
        ),
        (
            "customer_contracts",
            chosen.join(
                counted(raw["customer_contracts"].select(normalize_tax_id("company_tax_id").alias("_tax_key")), ["_tax_key"]),
                "_tax_key",
            ),
            F.col("_tax_key"),
        ),
        (
            "group_membership",
            ids.join(counted(raw["group_membership"], ["cod_ies"]), "cod_ies"),
            F.col("cod_ies").cast("string"),
        ),
        (
            "holding_clusters",
            chosen.join(
                counted(raw["holding_clusters"].select(F.col("company_tax_id").alias("_tax_key")), ["_tax_key"]), "_tax_key"
            ),
            F.col("_tax_key"),
        ),
    ]
    parts = [
        df.select(*KEYS, F.lit(name).alias("source_table"), key.alias("source_key"), "n_rows")
        for name, df, key in sources
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def trace_rows(selected: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Trace any chosen institution-mart rows to the raw rows behind them in every source.

    ``selected`` holds mart rows (at least ``cod_ies``, ``nu_ano_censo`` and
    ``company_tax_id``); :func:`trace_mart_rows` is this for the current year's
    active customers.
    """
    keyed = selected.withColumn("vendor_customer_status", F.lit("_selected"))
    return trace_mart_rows(keyed, raw_tables, year=None, status="_selected")


def trace_sheet_rows(
    institutions: DataFrame, registry_rows: DataFrame, quality_rows: DataFrame, current_year: str = CURRENT_YEAR
) -> DataFrame:
    """The delivered files and sheet rows behind every institution and year of the mart.

    ``registry_rows`` and ``quality_rows`` are landed from workbooks, with file_name, exported_at and sheet_row.
    The current year takes its registry values from the institution's newest export (from all that tie),
    and every year its quality index from that year's edition.  A file delivered twice counts once.
    """
    places = ["file_name", "exported_at", "sheet_row"]
    keys = institutions.where(F.col("nu_ano_censo").isin(*mart_years(current_year))).select(*KEYS).distinct()
    newest = F.max("exported_at").over(Window.partitionBy("cod_ies"))
    current = (
        registry_rows.select("cod_ies", *places).distinct().withColumn("newest", newest)
        .where("exported_at = newest").select("cod_ies", F.lit(current_year).alias("nu_ano_censo"), *places)
    )
    editions = quality_rows.select("cod_ies", F.col("ano_igc").alias("nu_ano_censo"), *places).distinct()
    supplied = current.withColumn("feed", F.lit("registry")).union(editions.withColumn("feed", F.lit("quality")))
    return keys.join(supplied, KEYS).select(*KEYS, "feed", *places)


def snapshot_ties(registry: DataFrame) -> DataFrame:
    """Institutions whose newest registry snapshots tie (NULL times tie with each other)."""
    newest = registry.groupBy("cod_ies").agg(F.max("inserted_at").alias("newest_at"))
    tied = registry.join(
        newest.withColumnRenamed("cod_ies", "_c"),
        (F.col("cod_ies") == F.col("_c")) & F.col("inserted_at").eqNullSafe(F.col("newest_at")),
    ).drop("_c", "newest_at")
    n_tied = tied.groupBy("cod_ies").agg(F.count(F.lit(1)).alias("n_tied"))
    n_distinct = tied.distinct().groupBy("cod_ies").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (
        n_tied.where(F.col("n_tied") >= 2)
        .join(n_distinct, "cod_ies")
        .join(newest, "cod_ies")
        .select("cod_ies", "newest_at", "n_tied", "n_distinct")
    )


def orphan_contracts(contracts: DataFrame, current_registry: DataFrame) -> DataFrame:
    """Contract ids that are NULL, blank, or match no institution of the current registry."""
    per = contracts.groupBy(normalize_tax_id("company_tax_id").alias("company_tax_id")).agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.sum(active_contract_flag("contract_status")).cast("bigint").alias("n_active"),
    )
    known = (
        current_registry.select(normalize_tax_id("company_tax_id").alias("company_tax_id"))
        .where(F.col("company_tax_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    out = per.join(known, "company_tax_id", "left")
    reason = (
        F.when(F.col("company_tax_id").isNull(), F.lit("null"))
        .when(F.col("company_tax_id") == "", F.lit("blank"))
        .when(F.col("_known").isNull(), F.lit("unmatched"))
    )
    return out.select("company_tax_id", reason.alias("reason"), "n_contracts", "n_active").where(F.col("reason").isNotNull())


def unmatched_tax_ids(institutions: DataFrame, status: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Current institutions whose tax id cannot reach the commercial overlay, by cause."""
    cur = institutions.where(F.col("nu_ano_censo") == year).select("cod_ies", "company_tax_id").distinct()
    ids = status.select(F.col("company_tax_id").alias("_n")).where(F.col("_n").isNotNull()).withColumn("_matched", F.lit(True))
    keyed = cur.withColumn("_n", normalize_tax_id("company_tax_id")).join(ids, "_n", "left")
    reason = (
        F.when(F.col("company_tax_id").isNull() | (F.col("_n") == ""), F.lit("no_tax_id"))
        .when(F.col("_matched").isNull(), F.lit("no_contract"))
        .when(F.col("company_tax_id") != F.col("_n"), F.lit("formatted"))
    )
    return keyed.select("cod_ies", "company_tax_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Patterns of tax-id spellings: 14 digits, and the punctuated form NN.NNN.NNN/NNNN-NN.
TAX_ID_DIGITS = r"\A[0-9]{14}\z"
TAX_ID_FORMATTED = r"\A[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"


def tax_id_format(c) -> F.Column:
    v = F.col(c)
    t = F.trim(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v.rlike(TAX_ID_DIGITS), F.lit("digits14"))
        .when(v.rlike(TAX_ID_FORMATTED), F.lit("formatted"))
        .when(t.rlike(TAX_ID_DIGITS) | t.rlike(TAX_ID_FORMATTED), F.lit("padded"))
        .when(v.rlike("[0-9]"), F.lit("other_digits"))
        .otherwise(F.lit("no_digits"))
    )


def tax_id_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How company tax ids are written in the registry, contracts and holding feed."""
    parts = [
        tables[name].select(F.lit(name).alias("table_name"), "company_tax_id")
        for name in ("registry_snapshots", "customer_contracts", "holding_clusters")
    ]
    ids = reduce(lambda a, b: a.unionByName(b), parts)
    return ids.groupBy("table_name", tax_id_format("company_tax_id").alias("format")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(normalize_tax_id("company_tax_id")).alias("n_distinct")
    )


def schema_drift_report(courses: DataFrame, skip: Sequence[str] = ("cod_ies", "nu_ano_censo", "co_curso")) -> DataFrame:
    """Per census year, the course columns that are entirely NULL (absent from that edition).

    One aggregate counts the non-NULL values of every column per year; the
    result is unpivoted to one row per (column, year).
    """
    cols = [c for c in courses.columns if c not in skip]
    per = courses.where(F.col("nu_ano_censo").isNotNull()).groupBy("nu_ano_censo").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)]
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("_nonnull")) for i, c in enumerate(cols)]
    )
    long = per.select("nu_ano_censo", "_n", F.inline(cells))
    return long.where(F.col("_nonnull") == 0).select(
        "column_name", "nu_ano_censo", F.col("_n").alias("n_rows"), F.col("_n").alias("n_null")
    )


def census_reload_diff(courses: DataFrame) -> DataFrame:
    """Course-years loaded more than once, with enrollment at the first and the last load."""
    keys = ["cod_ies", "co_curso", "nu_ano_censo"]
    per_load = (
        courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy(*keys, "inserted_at")
        .agg(F.max("qt_mat").alias("_qt"))
    )
    per_key = per_load.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("inserted_at").alias("first_at"),
        F.max("inserted_at").alias("last_at"),
        F.min_by("_qt", "inserted_at").alias("first_qt_mat"),
        F.max_by("_qt", "inserted_at").alias("last_qt_mat"),
    )
    return per_key.where(F.col("n_loads") >= 2)


# ------------------------------------------------------------------ reference SQL
def _grain_sql() -> str:
    parts = []
    for name, (keys, tax) in DECLARED_GRAINS.items():
        if tax == "normalized":
            src = f"(SELECT regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS company_tax_id FROM {name})"
        else:
            src = name
        null_part = " OR ".join(f"{k} IS NULL" for k in keys)
        blank = "WHEN regexp_replace(company_tax_id, '[^0-9]', '', 'g') = '' THEN 'blank' " if tax else ""
        kv = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in keys)
        parts.append(
            f"""SELECT '{name}' AS table_name, {kv} AS key_value,
       CASE WHEN {null_part} THEN 'null' {blank}WHEN count(*) > 1 THEN 'repeated' END AS problem,
       CAST(count(*) AS BIGINT) AS n_rows
FROM {src} GROUP BY {', '.join(keys)}"""
        )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) g WHERE problem IS NOT NULL"


GRAIN_VIOLATIONS_SQL = _grain_sql()

BLEND_VIOLATIONS_SQL = with_model(
    """SELECT c.cod_ies, c.nu_ano_censo, CAST(count(*) AS BIGINT) AS n_course_rows
FROM market_courses c
WHERE NOT EXISTS (SELECT 1 FROM market_institutions m WHERE m.cod_ies = c.cod_ies AND m.nu_ano_censo = c.nu_ano_censo)
GROUP BY 1, 2"""
)

TRACE_MART_ROWS_SQL = with_model(
    f"""SELECT ch.cod_ies, ch.nu_ano_censo, 'census_institutions' AS source_table,
       CAST(ch.cod_ies AS VARCHAR) || '|' || ch.nu_ano_censo AS source_key, CAST(count(*) AS BIGINT) AS n_rows
FROM ids ch JOIN census_institutions s ON s.cod_ies = ch.cod_ies AND s.nu_ano_censo = ch.nu_ano_censo GROUP BY 1, 2
UNION ALL
SELECT ch.cod_ies, ch.nu_ano_censo, 'registry_snapshots', CAST(ch.cod_ies AS VARCHAR), CAST(count(*) AS BIGINT)
FROM ids ch JOIN registry_snapshots s ON s.cod_ies = ch.cod_ies GROUP BY 1, 2
UNION ALL
SELECT ch.cod_ies, ch.nu_ano_censo, 'quality_index', CAST(ch.cod_ies AS VARCHAR) || '|' || ch.nu_ano_censo, CAST(count(*) AS BIGINT)
FROM ids ch JOIN quality_index s ON s.cod_ies = ch.cod_ies AND s.ano_igc = ch.nu_ano_censo GROUP BY 1, 2
UNION ALL
SELECT ch.cod_ies, ch.nu_ano_censo, 'customer_contracts', ch.tax_key, CAST(count(*) AS BIGINT)
FROM chosen ch JOIN customer_contracts s ON regexp_replace(s.company_tax_id, '[^0-9]', '', 'g') = ch.tax_key GROUP BY 1, 2, 4
UNION ALL
SELECT ch.cod_ies, ch.nu_ano_censo, 'group_membership', CAST(ch.cod_ies AS VARCHAR), CAST(count(*) AS BIGINT)
FROM ids ch JOIN group_membership s ON s.cod_ies = ch.cod_ies GROUP BY 1, 2
UNION ALL
SELECT ch.cod_ies, ch.nu_ano_censo, 'holding_clusters', ch.tax_key, CAST(count(*) AS BIGINT)
FROM chosen ch JOIN holding_clusters s ON s.company_tax_id = ch.tax_key GROUP BY 1, 2, 4""",
    f"""
chosen AS (SELECT DISTINCT cod_ies, nu_ano_censo, regexp_replace(coalesce(company_tax_id, ''), '[^0-9]', '', 'g') AS tax_key
           FROM market_institutions WHERE nu_ano_censo = '{CURRENT_YEAR}' AND vendor_customer_status = 'ACTIVE'),
ids AS (SELECT DISTINCT cod_ies, nu_ano_censo FROM chosen)""",
)

SNAPSHOT_TIES_SQL = """
WITH newest AS (SELECT cod_ies, max(inserted_at) AS newest_at FROM registry_snapshots GROUP BY 1),
tied AS (SELECT r.* FROM registry_snapshots r JOIN newest n
         ON n.cod_ies = r.cod_ies AND r.inserted_at IS NOT DISTINCT FROM n.newest_at)
SELECT t.cod_ies, n.newest_at, t.n_tied, d.n_distinct
FROM (SELECT cod_ies, CAST(count(*) AS BIGINT) AS n_tied FROM tied GROUP BY 1) t
JOIN (SELECT cod_ies, CAST(count(*) AS BIGINT) AS n_distinct FROM (SELECT DISTINCT * FROM tied) GROUP BY 1) d USING (cod_ies)
JOIN newest n USING (cod_ies)
WHERE t.n_tied >= 2
"""

_ACTIVE_IN = ", ".join(f"'{s}'" for s in ACTIVE_CONTRACT_STATUSES)

ORPHAN_CONTRACTS_SQL = (
    "WITH "
    + CURRENT_REGISTRY_CTE
    + f""",
per AS (SELECT regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS company_tax_id, CAST(count(*) AS BIGINT) AS n_contracts,
               CAST(sum(CASE WHEN contract_status IN ({_ACTIVE_IN}) THEN 1 ELSE 0 END) AS BIGINT) AS n_active
        FROM customer_contracts GROUP BY 1)
SELECT company_tax_id,
       CASE WHEN company_tax_id IS NULL THEN 'null' WHEN company_tax_id = '' THEN 'blank' ELSE 'unmatched' END AS reason,
       n_contracts, n_active
FROM per
WHERE company_tax_id IS NULL OR company_tax_id = ''
   OR company_tax_id NOT IN (SELECT regexp_replace(company_tax_id, '[^0-9]', '', 'g') FROM current_registry
                             WHERE company_tax_id IS NOT NULL)"""
)

UNMATCHED_TAX_IDS_SQL = with_model(
    f"""SELECT cod_ies, company_tax_id, reason FROM (
  SELECT cod_ies, company_tax_id,
         CASE WHEN company_tax_id IS NULL OR n = '' THEN 'no_tax_id'
              WHEN n NOT IN (SELECT company_tax_id FROM customer_status WHERE company_tax_id IS NOT NULL) THEN 'no_contract'
              WHEN company_tax_id <> n THEN 'formatted' END AS reason
  FROM (SELECT DISTINCT cod_ies, company_tax_id, regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS n
        FROM market_institutions WHERE nu_ano_censo = '{CURRENT_YEAR}') c
) r WHERE reason IS NOT NULL"""
)

TAX_ID_FORMATS_SQL = """
WITH ids AS (
  SELECT 'registry_snapshots' AS table_name, company_tax_id FROM registry_snapshots
  UNION ALL SELECT 'customer_contracts', company_tax_id FROM customer_contracts
  UNION ALL SELECT 'holding_clusters', company_tax_id FROM holding_clusters
)
SELECT table_name, format, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT regexp_replace(company_tax_id, '[^0-9]', '', 'g')) AS BIGINT) AS n_distinct
FROM (SELECT table_name, company_tax_id,
             CASE WHEN company_tax_id IS NULL THEN 'null'
                  WHEN regexp_full_match(company_tax_id, '[0-9]{14}') THEN 'digits14'
                  WHEN regexp_full_match(company_tax_id, '[0-9]{2}\\.[0-9]{3}\\.[0-9]{3}/[0-9]{4}-[0-9]{2}') THEN 'formatted'
                  WHEN regexp_full_match(trim(company_tax_id), '[0-9]{14}')
                    OR regexp_full_match(trim(company_tax_id), '[0-9]{2}\\.[0-9]{3}\\.[0-9]{3}/[0-9]{4}-[0-9]{2}') THEN 'padded'
                  WHEN regexp_matches(company_tax_id, '[0-9]') THEN 'other_digits'
                  ELSE 'no_digits' END AS format
      FROM ids) c
GROUP BY 1, 2
"""

CENSUS_RELOAD_DIFF_SQL = """
WITH per_load AS (
  SELECT cod_ies, co_curso, nu_ano_censo, inserted_at, max(qt_mat) AS qt
  FROM census_courses WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT cod_ies, co_curso, nu_ano_censo, CAST(count(*) AS BIGINT) AS n_loads, min(inserted_at) AS first_at,
       max(inserted_at) AS last_at, arg_min_null(qt, inserted_at) AS first_qt_mat, arg_max_null(qt, inserted_at) AS last_qt_mat
FROM per_load GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""



def _schema_drift_sql() -> str:
    from ..schemas import COURSE_COLUMNS

    cols = [c for c in COURSE_COLUMNS if c not in ("cod_ies", "nu_ano_censo", "co_curso")]
    counts = ", ".join(f"count({c}) AS {c}" for c in cols)
    return f"""
WITH per AS (SELECT nu_ano_censo, CAST(count(*) AS BIGINT) AS n__rows, {counts}
             FROM census_courses WHERE nu_ano_censo IS NOT NULL GROUP BY 1)
SELECT column_name, nu_ano_censo, n__rows AS n_rows, n__rows AS n_null
FROM (UNPIVOT per ON {', '.join(cols)} INTO NAME column_name VALUE nonnull) u
WHERE nonnull = 0
"""


SCHEMA_DRIFT_REPORT_SQL = _schema_drift_sql()
