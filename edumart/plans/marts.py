"""The two published marts and the blend between them.

``market_institutions`` is institution x census year with registry, quality,
customer status and clusters; ``market_courses`` is course x institution x year
with every measure and no commercial column.  They blend on ``KEYS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import blend, drill_courses, year_window
from ..schemas import (
    COURSE_HEADLINE,
    COURSE_MART_COLUMNS,
    CURRENT_YEAR,
    DEFAULT_EXECUTIVE,
    KEYS,
    MARKET_INSTITUTION_COLUMNS,
    MART_YEARS,
)
from .overlay import (
    CONTRACT_ROLLUP_CTE,
    attach_customer_status,
    attach_executive,
    attach_group_cluster,
    attach_group_membership,
    attach_holding_cluster,
    attach_quality,
    default_executive,
    sibling_status,
)
from .staging import STAGE_INSTITUTIONS_CTE


def market_institutions(
    staged: DataFrame,
    status: DataFrame,
    quality: DataFrame,
    group_clusters: DataFrame,
    holding_clusters: DataFrame,
    membership: DataFrame | None = None,
    years: Sequence[str] = MART_YEARS,
    safe_keys: bool = False,
) -> DataFrame:
    """Primary mart, 49 columns: one row per staged row in the window (NULL years kept).

    Lookups are left joins and every matching lookup row yields its own row.  The
    tax id is output as published; ``sg_ies`` is dropped.  With ``safe_keys`` blank
    tax ids match no contract and holding ids are normalized on both sides.
    """
    ies = year_window(staged, years, keep_null=True)
    ies = attach_group_membership(ies, membership)
    ies = attach_customer_status(ies, status, safe_keys)
    ies = attach_quality(ies, quality)
    ies = attach_group_cluster(ies, group_clusters)
    ies = attach_holding_cluster(ies, holding_clusters, safe_keys)
    ies = default_executive(ies)
    return ies.select(*MARKET_INSTITUTION_COLUMNS)


def market_courses(staged_courses: DataFrame, years: Sequence[str] = MART_YEARS) -> DataFrame:
    """Secondary mart: the 184 course columns of rows whose year is in the window.

    NULL and out-of-window years are dropped; repeats and late re-loads are kept.
    """
    return year_window(staged_courses, years, keep_null=False).select(*COURSE_MART_COLUMNS)


def market_courses_headline(mart: DataFrame) -> DataFrame:
    """The headline columns of the course mart (identification to headline counts)."""
    return mart.select(*[c for c in COURSE_HEADLINE if c != "inserted_at"])


ENROLLMENT_MEASURES = ("qt_ing", "qt_mat", "qt_conc")


def blend_course_measures(institutions: DataFrame, courses: DataFrame) -> DataFrame:
    """Course rows and intake/enrollment/graduate sums on each institution-mart row.

    One row per primary row; unmatched rows and NULL years get NULL measures.
    """
    measures = {"course_rows": F.count(F.lit(1))}
    measures.update({m: F.sum(m) for m in ENROLLMENT_MEASURES})
    blended = blend(institutions, courses, measures, KEYS)
    return blended.select(
        "cod_ies",
        "nu_ano_censo",
        "group_code",
        "vendor_customer_status",
        "qt_doc_exe",
        "course_rows",
        *ENROLLMENT_MEASURES,
    )


def institution_enrollment(courses: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """``enrollment`` = sum of ``qt_mat`` per (cod_ies, nu_ano_censo) of course-mart rows.

    NULL when every row is NULL; institutions without rows are simply absent.
    """
    c = courses if years is None else courses.where(F.col("nu_ano_censo").isin(*years))
    return c.groupBy(*KEYS).agg(F.sum("qt_mat").alias("enrollment"))


def course_drill_in(
    institutions: DataFrame,
    courses: DataFrame,
    current_year: str = CURRENT_YEAR,
    status: str = "ACTIVE",
) -> DataFrame:
    """Courses of current customers with group, cluster, owner and status inherited."""
    chosen = institutions.where((F.col("nu_ano_censo") == current_year) & (F.col("vendor_customer_status") == status))
    out = drill_courses(
        chosen,
        courses.where(F.col("nu_ano_censo") == current_year),
        ["group_code", "cluster_grupo", "executivo", "vendor_customer_status"],
        KEYS,
    )
    return out.select(
        "cod_ies",
        "nu_ano_censo",
        "co_curso",
        "no_curso",
        "tp_modalidade_ensino",
        "qt_mat",
        "group_code",
        "cluster_grupo",
        "executivo",
        "vendor_customer_status",
    )


def market_institutions_with_executives(mart: DataFrame, executives: DataFrame) -> DataFrame:
    """Each mart row with the executive(s) owning its group, default owner otherwise."""
    return attach_executive(mart, executives, DEFAULT_EXECUTIVE).select("cod_ies", "nu_ano_censo", "group_code", "executivo")


def sibling_customer_status(mart: DataFrame) -> DataFrame:
    """Each mart row with the best customer status found among the rows of its group and year."""
    return sibling_status(mart).select(
        "cod_ies", "nu_ano_censo", "group_code", "vendor_customer_status", "group_customer_status"
    )


# ------------------------------------------------------------------ reference SQL
_YEARS_IN = ", ".join(f"'{y}'" for y in MART_YEARS)


def _mart_select(safe: bool) -> str:
    cols = []
    for c in MARKET_INSTITUTION_COLUMNS:
        if c == "group_code":
            cols.append("gm.group_code")
        elif c == "executivo":
            cols.append(f"'{DEFAULT_EXECUTIVE}' AS executivo")
        elif c == "cluster_grupo":
            cols.append("gc.cluster_grupo")
        elif c == "cluster_mant":
            cols.append("hc.cluster_mant")
        elif c == "vendor_customer_status":
            cols.append("coalesce(cs.vendor_customer_status, 'NEVER') AS vendor_customer_status")
        elif c in ("igc_continuo", "igc_faixa"):
            cols.append(f"q.{c}")
        else:
            cols.append(f"s.{c}")
    key = "regexp_replace(coalesce(s.company_tax_id, ''), '[^0-9]', '', 'g')"
    if safe:
        status_on = f"cs.company_tax_id = {key} AND {key} <> ''"
        holding_on = f"regexp_replace(hc.company_tax_id, '[^0-9]', '', 'g') = {key} AND {key} <> ''"
    else:
        status_on = f"cs.company_tax_id = {key}"
        holding_on = f"hc.company_tax_id = {key} AND s.company_tax_id IS NOT NULL"
    return (
        "SELECT " + ",\n    ".join(cols) + f"""
  FROM stage_institutions s
  LEFT JOIN group_membership gm ON gm.cod_ies = s.cod_ies
  LEFT JOIN customer_status cs ON {status_on}
  LEFT JOIN quality_index q ON q.cod_ies = s.cod_ies AND q.ano_igc = s.nu_ano_censo
  LEFT JOIN group_clusters gc ON gc.group_code = gm.group_code
  LEFT JOIN holding_clusters hc ON {holding_on}
  WHERE s.nu_ano_censo IN ({_YEARS_IN}) OR s.nu_ano_censo IS NULL"""
    )


# Shared CTEs of the model (DuckDB): staging, status, both marts, enrollment per institution-year.
MODEL_CTES = (
    STAGE_INSTITUTIONS_CTE
    + ",\n"
    + CONTRACT_ROLLUP_CTE
    + ",\nmarket_institutions AS (\n  "
    + _mart_select(False)
    + "\n),\nmarket_institutions_safe_keys AS (\n  "
    + _mart_select(True)
    + "\n),\nmarket_courses AS (\n  SELECT "
    + ", ".join(COURSE_MART_COLUMNS)
    + f" FROM census_courses WHERE nu_ano_censo IN ({_YEARS_IN})\n),"
    + """
inst_enrollment AS (
  SELECT cod_ies, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment
  FROM market_courses GROUP BY cod_ies, nu_ano_censo
)"""
)


def with_model(select: str, extra_ctes: str = "") -> str:
    """A full query over the model CTEs, with optional further CTEs."""
    return "WITH " + MODEL_CTES + ("," + extra_ctes if extra_ctes else "") + "\n" + select


_HEADLINE = [c for c in COURSE_HEADLINE if c != "inserted_at"]

MARKET_INSTITUTIONS_SQL = with_model("SELECT * FROM market_institutions")
MARKET_INSTITUTIONS_SAFE_KEYS_SQL = with_model("SELECT * FROM market_institutions_safe_keys")
MARKET_COURSES_SQL = with_model("SELECT " + ", ".join(_HEADLINE) + " FROM market_courses")

BLEND_COURSE_MEASURES_SQL = with_model(
    """SELECT m.cod_ies, m.nu_ano_censo, m.group_code, m.vendor_customer_status, m.qt_doc_exe,
       b.course_rows, b.qt_ing, b.qt_mat, b.qt_conc
FROM market_institutions m
LEFT JOIN (SELECT cod_ies, nu_ano_censo, CAST(count(*) AS BIGINT) AS course_rows,
                  CAST(sum(qt_ing) AS BIGINT) AS qt_ing, CAST(sum(qt_mat) AS BIGINT) AS qt_mat,
                  CAST(sum(qt_conc) AS BIGINT) AS qt_conc
           FROM market_courses GROUP BY 1, 2) b
  ON b.cod_ies = m.cod_ies AND b.nu_ano_censo = m.nu_ano_censo"""
)

COURSE_DRILL_IN_SQL = with_model(
    f"""SELECT c.cod_ies, c.nu_ano_censo, c.co_curso, c.no_curso, c.tp_modalidade_ensino, c.qt_mat,
       m.group_code, m.cluster_grupo, m.executivo, m.vendor_customer_status
FROM market_courses c
JOIN market_institutions m ON m.cod_ies = c.cod_ies AND m.nu_ano_censo = c.nu_ano_censo
WHERE m.nu_ano_censo = '{CURRENT_YEAR}' AND m.vendor_customer_status = 'ACTIVE'"""
)

# Executive assignment per mart row (DuckDB CTE).
WITH_EXECUTIVES_CTE = f"""
with_executives AS (
  SELECT m.cod_ies, m.nu_ano_censo, m.group_code, coalesce(e.executivo, '{DEFAULT_EXECUTIVE}') AS executivo,
         m.vendor_customer_status
  FROM market_institutions m LEFT JOIN account_executives e ON e.group_code = m.group_code
)"""

MARKET_INSTITUTIONS_WITH_EXECUTIVES_SQL = with_model(
    "SELECT cod_ies, nu_ano_censo, group_code, executivo FROM with_executives", WITH_EXECUTIVES_CTE
)

# Best status per group and year (NULL years one year of their own), as a CTE.
SIBLING_STATUS_CTE = """
group_best AS (
  SELECT group_code, nu_ano_censo,
         max(CASE vendor_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 WHEN 'NEVER' THEN 1 END) AS best
  FROM market_institutions WHERE group_code IS NOT NULL GROUP BY 1, 2
),
sibling AS (
  SELECT m.cod_ies, m.nu_ano_censo, m.group_code, m.vendor_customer_status,
         CASE WHEN m.group_code IS NULL THEN m.vendor_customer_status
              ELSE CASE g.best WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' WHEN 1 THEN 'NEVER' END END
           AS group_customer_status
  FROM market_institutions m
  LEFT JOIN group_best g ON g.group_code = m.group_code AND g.nu_ano_censo IS NOT DISTINCT FROM m.nu_ano_censo
)"""

SIBLING_CUSTOMER_STATUS_SQL = with_model("SELECT * FROM sibling", SIBLING_STATUS_CTE)


def rolling_market_window(census: DataFrame, courses: DataFrame, n_years: int = 5) -> DataFrame:
    """Rows per year of both marts over the ``n_years`` most recent census years found in the data.

    The window comes from the institution table so both marts stay aligned; the
    year list has at most ``n_years`` rows and is broadcast to both scans.
    NULL-year institution rows, kept by the institution mart, are counted too.
    """
    from ..operators.relational import recent_years, rolling_window

    years = recent_years(census, n_years)
    inst = (
        rolling_window(census.select("nu_ano_censo"), years, keep_null=True)
        .groupBy("nu_ano_censo")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("institutions").alias("mart"), "nu_ano_censo", "n_rows")
    )
    crs = (
        rolling_window(courses.select("nu_ano_censo"), years)
        .groupBy("nu_ano_censo")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("courses").alias("mart"), "nu_ano_censo", "n_rows")
    )
    return inst.unionByName(crs)


ROLLING_MARKET_WINDOW_SQL = """
WITH yrs AS (SELECT DISTINCT nu_ano_censo FROM census_institutions WHERE nu_ano_censo IS NOT NULL
             ORDER BY nu_ano_censo DESC LIMIT 5)
SELECT 'institutions' AS mart, nu_ano_censo, CAST(count(*) AS BIGINT) AS n_rows FROM census_institutions
WHERE nu_ano_censo IN (SELECT nu_ano_censo FROM yrs) OR nu_ano_censo IS NULL GROUP BY 2
UNION ALL
SELECT 'courses', nu_ano_censo, CAST(count(*) AS BIGINT) FROM census_courses
WHERE nu_ano_censo IN (SELECT nu_ano_censo FROM yrs) GROUP BY 2
"""
