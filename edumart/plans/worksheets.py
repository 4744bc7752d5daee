"""Course and institution worksheets: totals, hierarchies, breakdowns, ratios, concentration.

Wide families are summed in one aggregate and only then unpivoted, so the
course table is scanned once and the shuffle carries one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio
from ..schemas import MART_YEARS, STAGES, STUDENT_FAMILIES
from .marts import with_model

TOTAL_MEASURES = ("qt_vg_total", "qt_inscrito_total", "qt_ing", "qt_mat", "qt_conc")


def course_totals(courses: DataFrame, by: Sequence[str] = ("tp_modalidade_ensino", "tp_grau_academico")) -> DataFrame:
    """Vacancies, applicants, intake, enrolled and graduated per year and ``by`` (default: modality and degree)."""
    return courses.groupBy("nu_ano_censo", *by).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(m).alias(m) for m in TOTAL_MEASURES]
    )


def hierarchy_totals(courses: DataFrame, levels: list[str], measures: tuple[str, ...] = ("qt_ing", "qt_mat", "qt_conc")) -> DataFrame:
    """Per year, measures along a three-level hierarchy with a subtotal at each level.

    Rows are added up at the finest level first, so ``ROLLUP`` repeats only those totals once per level, not every
    row.  The ``level`` column (3 = finest, 0 = year total) tells a subtotal from a real
    NULL code.  The all-years grand total is dropped.
    """
    n = len(levels)
    finest = courses.groupBy("nu_ano_censo", *levels).agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(m).alias(m) for m in measures])
    rolled = finest.rollup("nu_ano_censo", *levels).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(m).alias(m) for m in measures],
    )
    rolled = rolled.where(F.col("_gid") < (1 << n))
    # _gid has one bit per rolled-up level, lowest bit for the finest level.
    level = F.lit(n) - F.expr(f"bit_count(_gid)")
    return rolled.select("nu_ano_censo", level.cast("bigint").alias("level"), *levels, "n_rows", *measures)


def course_totals_by_area(courses: DataFrame) -> DataFrame:
    """Intake, enrolled and graduated per year along the area-of-knowledge hierarchy, with subtotals."""
    return hierarchy_totals(courses, ["co_cine_area_geral", "co_cine_area_especifica", "co_cine_area_detalhada"])


def course_totals_by_geography(courses: DataFrame) -> DataFrame:
    """Intake, enrolled and graduated per year along region, state and municipality, with subtotals."""
    return hierarchy_totals(courses, ["co_regiao", "sg_uf", "co_municipio"])


def student_breakdown(courses: DataFrame) -> DataFrame:
    """Students per stage, family and category, with the share of the stage total.

    One aggregate sums every family column per year and ``stack`` unpivots the
    sums, so the course table is read once and the shuffle carries one row per
    year.  The statement is handed to Spark whole (a parameterized query over
    the DataFrame) instead of as hundreds of column objects.  Families need not
    add up to the stage total, so the share always divides by ``qt_<stage>``.
    """
    cells = [(s, fam, cat) for s in STAGES for fam, cats in STUDENT_FAMILIES.items() for cat in cats]
    sums = ", ".join([f"sum(qt_{s}) AS total_{s}" for s in STAGES] + [f"sum(qt_{s}_{c}) AS qt_{s}_{c}" for s, _, c in cells])
    stacked = ", ".join(f"'{s}', '{fam}', '{cat}', qt_{s}_{cat}, total_{s}" for s, fam, cat in cells)
    query = f"""
        SELECT nu_ano_censo, stage, family, category, n_students, stage_total,
               try_divide(CAST(n_students AS DOUBLE), CAST(stage_total AS DOUBLE)) AS share
        FROM (SELECT nu_ano_censo, {sums} FROM {{courses}} GROUP BY nu_ano_censo)
        LATERAL VIEW stack({len(cells)}, {stacked}) cells AS stage, family, category, n_students, stage_total
    """
    return courses.sparkSession.sql(query, courses=courses)


def institution_profile(
    census: DataFrame, years: tuple[str, ...] = MART_YEARS, by: Sequence[str] = ("cat_administrativa",)
) -> DataFrame:
    """Faculty and staff totals and service adoption rates per year and ``by`` (default: administrative category)."""
    sums = {
        "faculty": "qt_doc_exe",
        "faculty_female": "qt_doc_ex_femi",
        "faculty_male": "qt_doc_ex_masc",
        "faculty_masters": "qt_doc_ex_mest",
        "faculty_doctors": "qt_doc_ex_dout",
        "staff": "qt_tec_total",
    }
    rates = {
        "rate_portal_capes": "in_acesso_portal_capes",
        "rate_repository": "in_repositorio_institucional",
        "rate_online_catalog": "in_catalogo_online",
    }
    return (
        census.where(F.col("nu_ano_censo").isin(*years))
        .groupBy("nu_ano_censo", *by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.sum(src).alias(out) for out, src in sums.items()],
            *[F.avg(F.col(src).cast("double")).alias(out) for out, src in rates.items()],
        )
    )


def vacancy_fill_rate(courses: DataFrame) -> DataFrame:
    """Intake against vacancies per year, general area and modality (rates may exceed 1)."""
    per = courses.groupBy("nu_ano_censo", "co_cine_area_geral", "tp_modalidade_ensino").agg(
        F.sum("qt_vg_total").alias("qt_vg_total"), F.sum("qt_ing").alias("qt_ing")
    )
    return per.withColumn("fill_rate", ratio("qt_ing", "qt_vg_total"))


def applicant_competition(courses: DataFrame) -> DataFrame:
    """Applicants per vacancy per course name (trimmed, lower case) and year."""
    named = courses.where(F.col("no_curso").isNotNull()).withColumn("course_name", F.lower(F.trim("no_curso")))
    per = named.groupBy("nu_ano_censo", "course_name").agg(
        F.count_distinct("cod_ies", "co_curso").alias("n_offers"),
        F.sum("qt_inscrito_total").alias("qt_inscrito_total"),
        F.sum("qt_vg_total").alias("qt_vg_total"),
    )
    return per.withColumn("applicants_per_vacancy", ratio("qt_inscrito_total", "qt_vg_total"))


def completion_ratio(courses: DataFrame) -> DataFrame:
    """Graduates relative to enrolled students per institution and year."""
    per = courses.groupBy("cod_ies", "nu_ano_censo").agg(F.sum("qt_conc").alias("qt_conc"), F.sum("qt_mat").alias("qt_mat"))
    return per.withColumn("completion_ratio", ratio("qt_conc", "qt_mat"))


def dropout_indicators(courses: DataFrame) -> DataFrame:
    """Locked, dropped-out and transferred students relative to enrollment per institution and year."""
    parts = {"locked_rate": "qt_sit_trancada", "dropout_rate": "qt_sit_desvinculado", "transfer_rate": "qt_sit_transferido"}
    per = courses.groupBy("cod_ies", "nu_ano_censo").agg(
        F.sum("qt_mat").alias("qt_mat"), *[F.sum(c).alias(c) for c in parts.values()]
    )
    return per.withColumns({out: ratio(src, "qt_mat") for out, src in parts.items()})


def market_concentration(courses: DataFrame, top: int = 5) -> DataFrame:
    """Top-five share and Herfindahl index of enrollment per year and general area.

    Totals and the index come from one aggregate; the top five per area come from
    a ``row_number() <= 5`` filter, which Spark limits per task before the shuffle.
    """
    per = (
        courses.where(F.col("co_cine_area_geral").isNotNull())
        .groupBy("nu_ano_censo", "co_cine_area_geral", "cod_ies")
        .agg(F.sum(F.coalesce(F.col("qt_mat"), F.lit(0))).alias("e"))
    )
    keys = ["nu_ano_censo", "co_cine_area_geral"]
    totals = per.groupBy(*keys).agg(
        F.sum("e").alias("total"),
        F.count(F.when(F.col("e") > 0, F.lit(1))).alias("n_institutions"),
        F.sum(F.col("e").cast("double") * F.col("e").cast("double")).alias("_sq"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col("e").desc())
    tops = per.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top).groupBy(*keys).agg(F.sum("e").alias("_top"))
    out = totals.where(F.col("total") > 0).join(tops, keys, "left")
    return out.select(
        *keys,
        "total",
        "n_institutions",
        ratio("_top", "total").alias("top5_share"),
        F.try_divide(F.col("_sq"), F.col("total").cast("double") * F.col("total").cast("double")).alias("hhi"),
    )


def approx_distinct_courses_by_area(courses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (institution, course) pairs per year and general area (HyperLogLog++)."""
    return (
        courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("nu_ano_censo", "co_cine_area_geral")
        .agg(F.approx_count_distinct(F.xxhash64("cod_ies", "co_curso"), rsd).alias("n_courses"))
    )


def approx_institutions_per_state(courses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct institutions offering courses per year and state (HyperLogLog++)."""
    return (
        courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("nu_ano_censo", "sg_uf")
        .agg(F.approx_count_distinct("cod_ies", rsd).alias("n_institutions"))
    )


def approx_enrollment_quantiles(courses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of course enrollment per year and modality.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    sorted whole; ``accuracy`` bounds the rank error by ``n_rows / accuracy``.
    """
    q = (
        courses.where(F.col("qt_mat").isNotNull())
        .groupBy("nu_ano_censo", "tp_modalidade_ensino")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile_approx("qt_mat", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select(
        "nu_ano_censo",
        "tp_modalidade_ensino",
        "n_rows",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


# ------------------------------------------------------------------ reference SQL
def _sums(cols) -> str:
    return ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in cols)


COURSE_TOTALS_SQL = with_model(
    f"""SELECT nu_ano_censo, tp_modalidade_ensino, tp_grau_academico, CAST(count(*) AS BIGINT) AS n_rows, {_sums(TOTAL_MEASURES)}
FROM market_courses GROUP BY 1, 2, 3"""
)


def _hierarchy_sql(levels: list[str]) -> str:
    a, b, c = levels
    body = f"CAST(count(*) AS BIGINT) AS n_rows, {_sums(('qt_ing', 'qt_mat', 'qt_conc'))}"
    return with_model(
        f"""SELECT nu_ano_censo, CAST(3 AS BIGINT) AS level, {a}, {b}, {c}, {body} FROM market_courses GROUP BY nu_ano_censo, {a}, {b}, {c}
UNION ALL
SELECT nu_ano_censo, CAST(2 AS BIGINT), {a}, {b}, NULL, {body} FROM market_courses GROUP BY nu_ano_censo, {a}, {b}
UNION ALL
SELECT nu_ano_censo, CAST(1 AS BIGINT), {a}, NULL, NULL, {body} FROM market_courses GROUP BY nu_ano_censo, {a}
UNION ALL
SELECT nu_ano_censo, CAST(0 AS BIGINT), NULL, NULL, NULL, {body} FROM market_courses GROUP BY nu_ano_censo"""
    )


COURSE_TOTALS_BY_AREA_SQL = _hierarchy_sql(["co_cine_area_geral", "co_cine_area_especifica", "co_cine_area_detalhada"])
COURSE_TOTALS_BY_GEOGRAPHY_SQL = _hierarchy_sql(["co_regiao", "sg_uf", "co_municipio"])


def _breakdown_sql() -> str:
    parts = []
    for s in STAGES:
        for fam, cats in STUDENT_FAMILIES.items():
            for cat in cats:
                parts.append(
                    f"SELECT nu_ano_censo, '{s}' AS stage, '{fam}' AS family, '{cat}' AS category, "
                    f"CAST(sum(qt_{s}_{cat}) AS BIGINT) AS n_students, CAST(sum(qt_{s}) AS BIGINT) AS stage_total "
                    f"FROM market_courses GROUP BY nu_ano_censo"
                )
    return with_model(
        "SELECT *, CAST(n_students AS DOUBLE) / NULLIF(stage_total, 0) AS share FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n) u"
    )


STUDENT_BREAKDOWN_SQL = _breakdown_sql()

_MART_YEARS_IN = ", ".join(f"'{y}'" for y in MART_YEARS)

INSTITUTION_PROFILE_SQL = f"""
SELECT nu_ano_censo, cat_administrativa, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(qt_doc_exe) AS BIGINT) AS faculty, CAST(sum(qt_doc_ex_femi) AS BIGINT) AS faculty_female,
       CAST(sum(qt_doc_ex_masc) AS BIGINT) AS faculty_male, CAST(sum(qt_doc_ex_mest) AS BIGINT) AS faculty_masters,
       CAST(sum(qt_doc_ex_dout) AS BIGINT) AS faculty_doctors, CAST(sum(qt_tec_total) AS BIGINT) AS staff,
       avg(CAST(in_acesso_portal_capes AS DOUBLE)) AS rate_portal_capes,
       avg(CAST(in_repositorio_institucional AS DOUBLE)) AS rate_repository,
       avg(CAST(in_catalogo_online AS DOUBLE)) AS rate_online_catalog
FROM census_institutions WHERE nu_ano_censo IN ({_MART_YEARS_IN}) GROUP BY 1, 2
"""

VACANCY_FILL_RATE_SQL = with_model(
    """SELECT nu_ano_censo, co_cine_area_geral, tp_modalidade_ensino,
       CAST(sum(qt_vg_total) AS BIGINT) AS qt_vg_total, CAST(sum(qt_ing) AS BIGINT) AS qt_ing,
       CAST(sum(qt_ing) AS DOUBLE) / NULLIF(sum(qt_vg_total), 0) AS fill_rate
FROM market_courses GROUP BY 1, 2, 3"""
)

APPLICANT_COMPETITION_SQL = with_model(
    """SELECT nu_ano_censo, lower(trim(no_curso)) AS course_name,
       CAST(count(DISTINCT (cod_ies, co_curso)) AS BIGINT) AS n_offers,
       CAST(sum(qt_inscrito_total) AS BIGINT) AS qt_inscrito_total, CAST(sum(qt_vg_total) AS BIGINT) AS qt_vg_total,
       CAST(sum(qt_inscrito_total) AS DOUBLE) / NULLIF(sum(qt_vg_total), 0) AS applicants_per_vacancy
FROM market_courses WHERE no_curso IS NOT NULL GROUP BY 1, 2"""
)

COMPLETION_RATIO_SQL = with_model(
    """SELECT cod_ies, nu_ano_censo, CAST(sum(qt_conc) AS BIGINT) AS qt_conc, CAST(sum(qt_mat) AS BIGINT) AS qt_mat,
       CAST(sum(qt_conc) AS DOUBLE) / NULLIF(sum(qt_mat), 0) AS completion_ratio
FROM market_courses GROUP BY 1, 2"""
)

DROPOUT_INDICATORS_SQL = with_model(
    """SELECT cod_ies, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS qt_mat,
       CAST(sum(qt_sit_trancada) AS BIGINT) AS qt_sit_trancada, CAST(sum(qt_sit_desvinculado) AS BIGINT) AS qt_sit_desvinculado,
       CAST(sum(qt_sit_transferido) AS BIGINT) AS qt_sit_transferido,
       CAST(sum(qt_sit_trancada) AS DOUBLE) / NULLIF(sum(qt_mat), 0) AS locked_rate,
       CAST(sum(qt_sit_desvinculado) AS DOUBLE) / NULLIF(sum(qt_mat), 0) AS dropout_rate,
       CAST(sum(qt_sit_transferido) AS DOUBLE) / NULLIF(sum(qt_mat), 0) AS transfer_rate
FROM market_courses GROUP BY 1, 2"""
)

MARKET_CONCENTRATION_SQL = with_model(
    """SELECT nu_ano_censo, co_cine_area_geral, CAST(sum(e) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE e > 0) AS BIGINT) AS n_institutions,
       CAST(sum(e) FILTER (WHERE rn <= 5) AS DOUBLE) / sum(e) AS top5_share,
       sum(CAST(e AS DOUBLE) * e) / (CAST(sum(e) AS DOUBLE) * sum(e)) AS hhi
FROM (SELECT *, row_number() OVER (PARTITION BY nu_ano_censo, co_cine_area_geral ORDER BY e DESC) AS rn
      FROM (SELECT nu_ano_censo, co_cine_area_geral, cod_ies, sum(coalesce(qt_mat, 0)) AS e
            FROM market_courses WHERE co_cine_area_geral IS NOT NULL GROUP BY 1, 2, 3) per) r
GROUP BY 1, 2 HAVING sum(e) > 0"""
)

# Exact counterparts of the approximate worksheets, for tolerance tests.
EXACT_DISTINCT_COURSES_BY_AREA_SQL = """
SELECT nu_ano_censo, co_cine_area_geral, CAST(count(DISTINCT (cod_ies, co_curso)) AS BIGINT) AS n_courses
FROM census_courses WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
"""

EXACT_INSTITUTIONS_PER_STATE_SQL = """
SELECT nu_ano_censo, sg_uf, CAST(count(DISTINCT cod_ies) AS BIGINT) AS n_institutions
FROM census_courses WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
"""
