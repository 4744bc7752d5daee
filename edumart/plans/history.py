"""Year-over-year history: growth series, market evolution, cohorts and lifecycles.

Year-on-year values look exactly one census year back (``previous_year_values``),
never across a gap.  Series are aggregated to one row per series and year first,
so each window partition is at most one row per census year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import growth, ratio, year_number
from ..operators.relational import previous_year_values
from ..schemas import CURRENT_YEAR
from .marts import with_model
from .staging import course_latest_load_cte


def enrollment_growth(courses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Year-on-year enrollment change per series ``by`` (for example institution and course).

    ``enrollment`` sums ``qt_mat`` per series and year (NULL if all NULL);
    ``prev_enrollment`` is the immediately preceding year's value and ``growth``
    the relative change, NULL across a gap or from a zero or NULL base.
    """
    by = list(by)
    per = courses.groupBy(*by, "nu_ano_censo").agg(F.sum("qt_mat").alias("enrollment"))
    per = previous_year_values(per, by, {"prev_enrollment": "enrollment"})
    per = per.withColumn("growth", growth("enrollment", "prev_enrollment"))
    return per.select(*by, "nu_ano_censo", "enrollment", "prev_enrollment", "growth")


def course_growth(courses: DataFrame) -> DataFrame:
    """Year-on-year enrollment change per institution and course over the mart years."""
    return enrollment_growth(courses, ["cod_ies", "co_curso"])


def modality_growth(courses: DataFrame) -> DataFrame:
    """Year-on-year enrollment change per institution and teaching modality (NULL its own series)."""
    return enrollment_growth(courses, ["cod_ies", "tp_modalidade_ensino"])


def market_evolution(institutions: DataFrame, courses: DataFrame, by: str = "cat_administrativa") -> DataFrame:
    """Institutions and enrollment per census year and segment, with year-on-year change."""
    members = institutions.where(F.col("nu_ano_censo").isNotNull()).select("nu_ano_censo", by, "cod_ies").distinct()
    enr = courses.groupBy("cod_ies", "nu_ano_censo").agg(F.sum("qt_mat").alias("_mat"))
    per = (
        members.join(enr, ["cod_ies", "nu_ano_censo"], "left")
        .groupBy("nu_ano_censo", by)
        .agg(F.count(F.lit(1)).alias("n_institutions"), F.sum("_mat").alias("enrollment"))
    )
    per = previous_year_values(per, [by], {"prev_enrollment": "enrollment"})
    return per.select(
        "nu_ano_censo",
        by,
        "n_institutions",
        "enrollment",
        "prev_enrollment",
        growth("enrollment", "prev_enrollment").alias("enrollment_growth"),
    )


def market_evolution_by_state(latest_courses: DataFrame) -> DataFrame:
    """Enrollment and institutions per state of offer and year over all history, with national share."""
    per = (
        latest_courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("nu_ano_censo", "sg_uf")
        .agg(
            F.count_distinct("cod_ies").alias("n_institutions"),
            F.coalesce(F.sum("qt_mat"), F.lit(0)).cast("bigint").alias("enrollment"),
        )
    )
    # One row per state and year here, so the per-year window is small.
    per = per.withColumn("_year_total", F.sum("enrollment").over(Window.partitionBy("nu_ano_censo")))
    per = previous_year_values(per, ["sg_uf"], {"prev_enrollment": "enrollment"})
    return per.select(
        "nu_ano_censo",
        "sg_uf",
        "n_institutions",
        "enrollment",
        ratio("enrollment", "_year_total").alias("national_share"),
        "prev_enrollment",
        growth("enrollment", "prev_enrollment").alias("growth"),
    )


def quality_trend(quality: DataFrame) -> DataFrame:
    """Index and band per institution and index year, with change from the previous year."""
    per = quality.groupBy("cod_ies", "ano_igc").agg(
        F.max("igc_continuo").alias("igc_continuo"), F.max("igc_faixa").alias("igc_faixa")
    )
    per = previous_year_values(per, ["cod_ies"], {"prev_igc": "igc_continuo", "prev_faixa": "igc_faixa"}, "ano_igc")
    return per.select(
        "cod_ies",
        "ano_igc",
        "igc_continuo",
        "igc_faixa",
        "prev_igc",
        "prev_faixa",
        (F.col("igc_continuo") - F.col("prev_igc")).alias("igc_change"),
        (F.col("igc_faixa") - F.col("prev_faixa")).alias("faixa_change"),
    )


def institution_cohorts(census: DataFrame) -> DataFrame:
    """Institutions by first census year seen and the share present in each later year."""
    present = census.where(F.col("nu_ano_censo").isNotNull()).select("cod_ies", "nu_ano_censo").distinct()
    cohort = present.groupBy("cod_ies").agg(F.min("nu_ano_censo").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = present.join(cohort, "cod_ies").groupBy("cohort", "nu_ano_censo").agg(F.count(F.lit(1)).alias("n_present"))
    out = per.join(sizes, "cohort")
    return out.select("cohort", "nu_ano_censo", "cohort_size", "n_present", ratio("n_present", "cohort_size").alias("share"))


def _span(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(F.col("nu_ano_censo").isNotNull()).groupBy(*keys).agg(
        F.min("nu_ano_censo").alias("first_year"),
        F.max("nu_ano_censo").alias("last_year"),
        F.count_distinct("nu_ano_censo").alias("n_years"),
        F.max(F.col("nu_ano_censo") == CURRENT_YEAR).alias("_has_current"),
    ).withColumn(
        "gap_years",
        (year_number("last_year") - year_number("first_year") + 1 - F.col("n_years")).cast("bigint"),
    )


def institution_lifecycle(census: DataFrame, registry: DataFrame) -> DataFrame:
    """Entry, exit and gaps of each institution in the census, and whether the registry knows it."""
    span = _span(census, ["cod_ies"])
    known = registry.select("cod_ies").distinct().withColumn("in_registry", F.lit(True))
    out = span.join(known, "cod_ies", "left")
    return out.select(
        "cod_ies",
        "first_year",
        "last_year",
        "n_years",
        "gap_years",
        (F.col("last_year") == CURRENT_YEAR).alias("in_current"),
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
    )


def course_lifecycle(courses: DataFrame) -> DataFrame:
    """First and last census year, years present and gap years of every course."""
    span = _span(courses, ["cod_ies", "co_curso"])
    return span.select(
        "cod_ies", "co_curso", "first_year", "last_year", "n_years", "gap_years", F.col("_has_current").alias("in_current")
    )


def course_portfolio_changes(courses: DataFrame, first_year: int = 2014, last_year: int = int(CURRENT_YEAR)) -> DataFrame:
    """Courses opened and closed by each institution from one census year to the next.

    Presence per (institution, course, year) meets itself shifted one year by a
    full outer join on unique keys, so the shuffle is even however large an
    institution's portfolio is.  A course that skips a year closes, then reopens.
    """
    present = (
        courses.where(F.col("nu_ano_censo").isNotNull())
        .select("cod_ies", "co_curso", year_number("nu_ano_censo").alias("_y"))
        .distinct()
    )
    now = present.withColumn("_now", F.lit(True))
    before = present.select("cod_ies", "co_curso", (F.col("_y") + 1).alias("_y")).withColumn("_before", F.lit(True))
    both = now.join(before, ["cod_ies", "co_curso", "_y"], "full_outer").where(F.col("_y").between(first_year, last_year))
    now_c, before_c = F.coalesce("_now", F.lit(False)), F.coalesce("_before", F.lit(False))
    return both.groupBy("cod_ies", F.col("_y").cast("string").alias("nu_ano_censo")).agg(
        F.count(F.when(now_c, F.lit(1))).alias("n_courses"),
        F.count(F.when(now_c & ~before_c, F.lit(1))).alias("n_opened"),
        F.count(F.when(before_c & ~now_c, F.lit(1))).alias("n_closed"),
    )


def institution_enrollment_history(latest_courses: DataFrame) -> DataFrame:
    """Courses, intake, enrollment and graduates per institution for every census year."""
    return (
        latest_courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("cod_ies", "nu_ano_censo")
        .agg(
            F.count_distinct("co_curso").alias("n_courses"),
            *[F.sum(c).alias(c) for c in ("qt_ing", "qt_mat", "qt_mat_ead", "qt_conc")],
        )
    )


def ead_shift(courses: DataFrame) -> DataFrame:
    """Share of enrollment in distance learning per institution and year, with change."""
    per = courses.groupBy("cod_ies", "nu_ano_censo").agg(
        F.sum("qt_mat").alias("qt_mat"), F.sum("qt_mat_ead").alias("qt_mat_ead")
    )
    per = per.withColumn("ead_share", ratio("qt_mat_ead", "qt_mat"))
    per = previous_year_values(per, ["cod_ies"], {"prev_share": "ead_share"})
    return per.select(
        "cod_ies",
        "nu_ano_censo",
        "qt_mat",
        "qt_mat_ead",
        "ead_share",
        "prev_share",
        (F.col("ead_share") - F.col("prev_share")).alias("share_change"),
    )


def faculty_qualification_trend(census: DataFrame) -> DataFrame:
    """Share of faculty with doctorates and master's degrees per state and year."""
    per = (
        census.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("nu_ano_censo", "sg_uf")
        .agg(
            F.sum("qt_doc_exe").alias("faculty"),
            F.sum("qt_doc_ex_mest").alias("masters"),
            F.sum("qt_doc_ex_dout").alias("doctors"),
        )
    )
    return per.withColumns({"doctor_share": ratio("doctors", "faculty"), "master_share": ratio("masters", "faculty")})


# ------------------------------------------------------------------ reference SQL
def _prev_join(alias: str, series: list[str], year: str = "nu_ano_censo") -> str:
    cond = " AND ".join(f"{alias}.{c} IS NOT DISTINCT FROM g.{c}" for c in series)
    return f"{cond} AND CAST({alias}.{year} AS INT) = CAST(g.{year} AS INT) - 1"


def _series_growth_sql(series: list[str]) -> str:
    keys = ", ".join(series)
    return with_model(
        f"""SELECT g.{', g.'.join(series)}, g.nu_ano_censo, g.enrollment, p.enrollment AS prev_enrollment,
       CAST(g.enrollment - p.enrollment AS DOUBLE) / NULLIF(p.enrollment, 0) AS growth
FROM per g LEFT JOIN per p ON {_prev_join('p', series)}""",
        f"""
per AS (SELECT {keys}, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment
        FROM market_courses GROUP BY {keys}, nu_ano_censo)""",
    )


COURSE_GROWTH_SQL = _series_growth_sql(["cod_ies", "co_curso"])
MODALITY_GROWTH_SQL = _series_growth_sql(["cod_ies", "tp_modalidade_ensino"])

MARKET_EVOLUTION_SQL = with_model(
    f"""SELECT g.nu_ano_censo, g.cat_administrativa, g.n_institutions, g.enrollment, p.enrollment AS prev_enrollment,
       CAST(g.enrollment - p.enrollment AS DOUBLE) / NULLIF(p.enrollment, 0) AS enrollment_growth
FROM seg g LEFT JOIN seg p ON {_prev_join('p', ['cat_administrativa'])}""",
    """
seg AS (
  SELECT m.nu_ano_censo, m.cat_administrativa, CAST(count(*) AS BIGINT) AS n_institutions,
         CAST(sum(e.enrollment) AS BIGINT) AS enrollment
  FROM (SELECT DISTINCT nu_ano_censo, cat_administrativa, cod_ies FROM market_institutions
        WHERE nu_ano_censo IS NOT NULL) m
  LEFT JOIN inst_enrollment e ON e.cod_ies = m.cod_ies AND e.nu_ano_censo = m.nu_ano_censo
  GROUP BY 1, 2
)""",
)

MARKET_EVOLUTION_BY_STATE_SQL = (
    "WITH "
    + course_latest_load_cte("sg_uf", "qt_mat")
    + f""",
st AS (
  SELECT nu_ano_censo, sg_uf, CAST(count(DISTINCT cod_ies) AS BIGINT) AS n_institutions,
         CAST(coalesce(sum(qt_mat), 0) AS BIGINT) AS enrollment
  FROM course_latest_load WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
)
SELECT g.nu_ano_censo, g.sg_uf, g.n_institutions, g.enrollment,
       CAST(g.enrollment AS DOUBLE) / NULLIF(sum(g.enrollment) OVER (PARTITION BY g.nu_ano_censo), 0) AS national_share,
       p.enrollment AS prev_enrollment,
       CAST(g.enrollment - p.enrollment AS DOUBLE) / NULLIF(p.enrollment, 0) AS growth
FROM st g LEFT JOIN st p ON {_prev_join('p', ['sg_uf'])}"""
)

QUALITY_TREND_SQL = f"""
WITH q AS (SELECT cod_ies, ano_igc, max(igc_continuo) AS igc_continuo, max(igc_faixa) AS igc_faixa
           FROM quality_index GROUP BY 1, 2)
SELECT g.cod_ies, g.ano_igc, g.igc_continuo, g.igc_faixa, p.igc_continuo AS prev_igc, p.igc_faixa AS prev_faixa,
       g.igc_continuo - p.igc_continuo AS igc_change, g.igc_faixa - p.igc_faixa AS faixa_change
FROM q g LEFT JOIN q p ON {_prev_join('p', ['cod_ies'], 'ano_igc')}
"""

INSTITUTION_COHORTS_SQL = """
WITH present AS (SELECT DISTINCT cod_ies, nu_ano_censo FROM census_institutions WHERE nu_ano_censo IS NOT NULL),
cohort AS (SELECT cod_ies, min(nu_ano_censo) AS cohort FROM present GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort, p.nu_ano_censo, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS n_present,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS share
FROM present p JOIN cohort c USING (cod_ies) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, p.nu_ano_censo, s.cohort_size
"""

INSTITUTION_LIFECYCLE_SQL = f"""
SELECT cod_ies, min(nu_ano_censo) AS first_year, max(nu_ano_censo) AS last_year,
       CAST(count(DISTINCT nu_ano_censo) AS BIGINT) AS n_years,
       CAST(CAST(max(nu_ano_censo) AS INT) - CAST(min(nu_ano_censo) AS INT) + 1 - count(DISTINCT nu_ano_censo) AS BIGINT) AS gap_years,
       max(nu_ano_censo) = '{CURRENT_YEAR}' AS in_current,
       cod_ies IN (SELECT cod_ies FROM registry_snapshots) AS in_registry
FROM census_institutions WHERE nu_ano_censo IS NOT NULL GROUP BY cod_ies
"""

COURSE_LIFECYCLE_SQL = f"""
SELECT cod_ies, co_curso, min(nu_ano_censo) AS first_year, max(nu_ano_censo) AS last_year,
       CAST(count(DISTINCT nu_ano_censo) AS BIGINT) AS n_years,
       CAST(CAST(max(nu_ano_censo) AS INT) - CAST(min(nu_ano_censo) AS INT) + 1 - count(DISTINCT nu_ano_censo) AS BIGINT) AS gap_years,
       bool_or(nu_ano_censo = '{CURRENT_YEAR}') AS in_current
FROM census_courses WHERE nu_ano_censo IS NOT NULL GROUP BY cod_ies, co_curso
"""

COURSE_PORTFOLIO_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT cod_ies, co_curso, CAST(nu_ano_censo AS INT) AS y FROM census_courses WHERE nu_ano_censo IS NOT NULL),
both_years AS (
  SELECT coalesce(a.cod_ies, b.cod_ies) AS cod_ies, coalesce(a.y, b.y + 1) AS y,
         a.co_curso IS NOT NULL AS now, b.co_curso IS NOT NULL AS before
  FROM p a FULL OUTER JOIN p b ON a.cod_ies = b.cod_ies AND a.co_curso = b.co_curso AND a.y = b.y + 1
)
SELECT cod_ies, CAST(y AS VARCHAR) AS nu_ano_censo,
       CAST(count(*) FILTER (WHERE now) AS BIGINT) AS n_courses,
       CAST(count(*) FILTER (WHERE now AND NOT before) AS BIGINT) AS n_opened,
       CAST(count(*) FILTER (WHERE before AND NOT now) AS BIGINT) AS n_closed
FROM both_years WHERE y BETWEEN 2014 AND {CURRENT_YEAR} GROUP BY cod_ies, y
"""

INSTITUTION_ENROLLMENT_HISTORY_SQL = (
    "WITH "
    + course_latest_load_cte("qt_ing", "qt_mat", "qt_mat_ead", "qt_conc")
    + """
SELECT cod_ies, nu_ano_censo, CAST(count(DISTINCT co_curso) AS BIGINT) AS n_courses,
       CAST(sum(qt_ing) AS BIGINT) AS qt_ing, CAST(sum(qt_mat) AS BIGINT) AS qt_mat,
       CAST(sum(qt_mat_ead) AS BIGINT) AS qt_mat_ead, CAST(sum(qt_conc) AS BIGINT) AS qt_conc
FROM course_latest_load WHERE nu_ano_censo IS NOT NULL GROUP BY cod_ies, nu_ano_censo"""
)

EAD_SHIFT_SQL = with_model(
    f"""SELECT g.cod_ies, g.nu_ano_censo, g.qt_mat, g.qt_mat_ead, g.ead_share, p.ead_share AS prev_share,
       g.ead_share - p.ead_share AS share_change
FROM per g LEFT JOIN per p ON {_prev_join('p', ['cod_ies'])}""",
    """
per AS (SELECT cod_ies, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS qt_mat, CAST(sum(qt_mat_ead) AS BIGINT) AS qt_mat_ead,
               CAST(sum(qt_mat_ead) AS DOUBLE) / NULLIF(sum(qt_mat), 0) AS ead_share
        FROM market_courses GROUP BY 1, 2)""",
)

FACULTY_QUALIFICATION_TREND_SQL = """
SELECT nu_ano_censo, sg_uf, CAST(sum(qt_doc_exe) AS BIGINT) AS faculty, CAST(sum(qt_doc_ex_mest) AS BIGINT) AS masters,
       CAST(sum(qt_doc_ex_dout) AS BIGINT) AS doctors,
       CAST(sum(qt_doc_ex_dout) AS DOUBLE) / NULLIF(sum(qt_doc_exe), 0) AS doctor_share,
       CAST(sum(qt_doc_ex_mest) AS DOUBLE) / NULLIF(sum(qt_doc_exe), 0) AS master_share
FROM census_institutions WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
"""


def market_as_known(courses: DataFrame) -> DataFrame:
    """Enrollment per institution and census year as the loads known at the end of each calendar year gave it.

    There is one ``as_of`` for every calendar year (UTC) with a load.  Of a course's loads known then, the newest counts,
    and of equally new ones the largest enrollment.  ``revision`` is the change since the ``as_of`` before.
    A later load takes the place of an earlier one, so only the differences that it makes are added up over time.
    """
    loaded = F.expr("year(date_from_unix_date(CAST(floor(unix_micros(inserted_at) / 86400000000) AS INT)))")
    keys = ["cod_ies", "nu_ano_censo"]
    rows = courses.select(*keys, "co_curso", "inserted_at", "qt_mat", loaded.alias("loaded"))
    load_years = sorted(r.loaded for r in rows.select("loaded").distinct().collect() if r.loaded is not None)  # calendar years
    newest = F.max(F.struct("inserted_at", "qt_mat"))["qt_mat"]
    by_load = rows.where("nu_ano_censo IS NOT NULL AND loaded IS NOT NULL").groupBy(*keys, "co_curso", "loaded").agg(newest.alias("mat"))
    of_course = Window.partitionBy(*keys, "co_curso").orderBy("loaded")
    changes = (
        by_load.withColumns({"old": F.lag("mat").over(of_course), "first": F.row_number().over(of_course) == 1})
        .groupBy(*keys, "loaded")
        .agg(
            F.count_if("first").alias("courses"),
            F.sum(F.coalesce("mat", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("students"),
            F.sum(F.col("mat").isNotNull().cast("long") - F.col("old").isNotNull().cast("long")).alias("counted"),
        )
    )
    years = F.array(*map(F.lit, load_years)) if load_years else F.array().cast("array<int>")
    from_first = changes.groupBy(*keys).agg(F.min("loaded").alias("since")).select(*keys, F.explode(F.filter(years, lambda y: y >= F.col("since"))).alias("loaded"))
    so_far = Window.partitionBy(*keys).orderBy("loaded")
    known = from_first.join(changes, [*keys, "loaded"], "left").select(
        *keys, "loaded", F.sum("courses").over(so_far).alias("n_courses"),
        F.when(F.sum("counted").over(so_far) > 0, F.sum("students").over(so_far)).alias("enrollment"),
    )
    return known.select(
        F.make_date("loaded", F.lit(12), F.lit(31)).alias("as_of"), *keys, "n_courses", "enrollment",
        (F.col("enrollment") - F.lag("enrollment").over(so_far)).alias("revision"),
    )


MARKET_AS_KNOWN_SQL = """
WITH ends AS (SELECT DISTINCT make_date(CAST(year(inserted_at AT TIME ZONE 'UTC') AS INT), 12, 31) AS as_of FROM census_courses),
known AS (
  SELECT as_of, cod_ies, co_curso, nu_ano_censo, qt_mat
  FROM census_courses JOIN ends ON CAST(inserted_at AT TIME ZONE 'UTC' AS DATE) <= as_of WHERE nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, cod_ies, co_curso, nu_ano_censo ORDER BY inserted_at DESC, qt_mat DESC NULLS LAST) = 1
),
per AS (
  SELECT as_of, cod_ies, nu_ano_censo, count(*) AS n_courses, CAST(sum(qt_mat) AS BIGINT) AS enrollment FROM known GROUP BY 1, 2, 3
),
ordered AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS before FROM ends)
SELECT p.as_of, p.cod_ies, p.nu_ano_censo, p.n_courses, p.enrollment, p.enrollment - b.enrollment AS revision
FROM per p JOIN ordered o USING (as_of)
LEFT JOIN per b ON b.as_of = o.before AND b.cod_ies = p.cod_ies AND b.nu_ano_censo = p.nu_ano_censo"""
