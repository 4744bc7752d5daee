"""Sales questions on the marts: whitespace, renewal risk, group and holding views, cross-sell.

Customer status is meaningful for the current year only (older census rows carry
no tax id), so every question reads status from current-year mart rows.  Course
measures are aggregated to institution grain before they meet institution rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import growth, nonblank_tax_id, ratio, status_from_rank, status_rank, trimmed_upper, year_number
from ..operators.relational import rank_within
from ..schemas import CURRENT_YEAR, DEFAULT_EXECUTIVE
from .history import course_growth, enrollment_growth
from .marts import SIBLING_STATUS_CTE, WITH_EXECUTIVES_CTE, with_model
from .overlay import attach_executive, sibling_status

PREV_YEAR = str(int(CURRENT_YEAR) - 1)


def current_enrollment(courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Per institution: sum of ``qt_mat`` over its course-mart rows of ``year`` (NULL if all NULL)."""
    return courses.where(F.col("nu_ano_censo") == year).groupBy("cod_ies").agg(F.sum("qt_mat").alias("enrollment"))


def customers_with_status(institutions: DataFrame, status: str, year: str = CURRENT_YEAR) -> DataFrame:
    """Distinct ``cod_ies`` with a mart row of ``year`` in ``status``."""
    return (
        institutions.where((F.col("nu_ano_censo") == year) & (F.col("vendor_customer_status") == status))
        .select("cod_ies")
        .distinct()
    )


def whitespace(
    institutions: DataFrame,
    courses: DataFrame,
    min_enrollment: int = 100,
    top_n: int | None = None,
    year: str = CURRENT_YEAR,
) -> DataFrame:
    """Large current institutions that were never customers.

    ``has_tax_id`` tells true non-customers (a tax id that matched no contract)
    from rows that could not be matched at all.  With ``top_n`` the list is the
    ``top_n`` largest, by enrollment then ``cod_ies``.
    """
    never = customers_with_status(institutions, "NEVER", year)
    tax = (
        institutions.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(F.max(F.col("company_tax_id").isNotNull()).alias("has_tax_id"))
    )
    enr = current_enrollment(courses, year).where(F.col("enrollment") >= min_enrollment)
    out = never.join(enr, "cod_ies").join(tax, "cod_ies").select("cod_ies", "enrollment", "has_tax_id")
    if top_n is not None:
        out = out.orderBy(F.col("enrollment").desc(), F.col("cod_ies")).limit(top_n)
    return out


def renewal_risk(
    institutions: DataFrame,
    courses: DataFrame,
    operating: tuple[str, ...] = ("ATIVA",),
    year: str = CURRENT_YEAR,
) -> DataFrame:
    """Lapsed customers (INACTIVE) still operating, with their current enrollment.

    ``operating`` lists registry situations, compared after trimming and upper-casing.
    """
    lapsed = (
        institutions.where(
            (F.col("nu_ano_censo") == year)
            & (F.col("vendor_customer_status") == "INACTIVE")
            & trimmed_upper("situacao_ies").isin(*operating)
        )
        .select("cod_ies")
        .distinct()
    )
    return lapsed.join(current_enrollment(courses, year), "cod_ies", "left").select("cod_ies", "enrollment")


def _consolidated_view(members: DataFrame, key: str, courses: DataFrame, year: str) -> DataFrame:
    """Shared body of the group and holding views over (key, cod_ies, status) members."""
    m = members.join(current_enrollment(courses, year), "cod_ies", "left")
    active = F.col("vendor_customer_status") == "ACTIVE"
    out = m.groupBy(key).agg(
        F.count_distinct("cod_ies").alias("n_institutions"),
        F.count_distinct(F.when(active, F.col("cod_ies"))).alias("n_active"),
        F.count_distinct(F.when(F.col("vendor_customer_status") == "INACTIVE", F.col("cod_ies"))).alias("n_inactive"),
        F.count_distinct(F.when(F.col("vendor_customer_status") == "NEVER", F.col("cod_ies"))).alias("n_never"),
        F.sum("enrollment").alias("enrollment"),
        F.coalesce(F.sum(F.when(active, F.col("enrollment"))), F.lit(0)).alias("_active_enrollment"),
    )
    return out.withColumn("active_share", ratio("_active_enrollment", "enrollment")).drop("_active_enrollment")


def group_view(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Per current group: members by status, enrollment, share of it at active customers."""
    members = (
        institutions.where((F.col("nu_ano_censo") == year) & F.col("group_code").isNotNull())
        .select("group_code", "cod_ies", "vendor_customer_status")
        .distinct()
    )
    return _consolidated_view(members, "group_code", courses, year)


def holding_view(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Group view keyed by controlling legal entity: the normalized, non-blank tax id."""
    members = (
        institutions.where(F.col("nu_ano_censo") == year)
        .select(nonblank_tax_id("company_tax_id").alias("holding_id"), "cod_ies", "vendor_customer_status")
        .where(F.col("holding_id").isNotNull())
        .distinct()
    )
    return _consolidated_view(members, "holding_id", courses, year)


def cross_sell(
    institutions: DataFrame,
    courses: DataFrame,
    min_growth: float = 0.0,
    year: str = CURRENT_YEAR,
    by: str = "co_curso",
) -> DataFrame:
    """Growing courses (or another series ``by``, such as the modality) at current active customers.

    Growth is computed over all mart years first; filtering on status before
    would drop the base year, whose rows carry no status.
    """
    g = enrollment_growth(courses, ["cod_ies", by]).where((F.col("nu_ano_censo") == year) & (F.col("growth") > min_growth))
    return g.join(customers_with_status(institutions, "ACTIVE", year), "cod_ies", "left_semi").select(
        "cod_ies", by, "enrollment", "prev_enrollment", "growth"
    )


def cross_sell_by_modality(
    institutions: DataFrame,
    courses: DataFrame,
    min_growth: float = 0.0,
    year: str = CURRENT_YEAR,
) -> DataFrame:
    """Growing teaching modalities at current active customers."""
    return cross_sell(institutions, courses, min_growth, year, by="tp_modalidade_ensino")


def account_executive_book(institutions: DataFrame, executives: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Per owner: groups, current institutions, and how many are active or never customers."""
    owned = attach_executive(institutions.where(F.col("nu_ano_censo") == year), executives, DEFAULT_EXECUTIVE)
    return owned.groupBy("executivo").agg(
        F.count_distinct("group_code").alias("n_groups"),
        F.count_distinct("cod_ies").alias("n_institutions"),
        F.count_distinct(F.when(F.col("vendor_customer_status") == "ACTIVE", F.col("cod_ies"))).alias("n_active"),
        F.count_distinct(F.when(F.col("vendor_customer_status") == "NEVER", F.col("cod_ies"))).alias("n_never"),
    )


def whitespace_by_state(institutions: DataFrame, courses: DataFrame, min_enrollment: int = 100, year: str = CURRENT_YEAR) -> DataFrame:
    """Whitespace institutions and their enrollment per state of their current mart rows."""
    ws = whitespace(institutions, courses, min_enrollment, year=year)
    states = institutions.where(F.col("nu_ano_censo") == year).select("cod_ies", "sg_uf").distinct()
    return (
        ws.join(states, "cod_ies")
        .groupBy("sg_uf")
        .agg(
            F.count_distinct("cod_ies").alias("n_institutions"),
            F.sum("enrollment").alias("enrollment"),
            F.count_distinct(F.when(F.col("has_tax_id"), F.col("cod_ies"))).alias("n_with_tax_id"),
        )
    )


def customer_penetration_by_segment(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Share of current institutions and enrollment at active customers per state and academic organization."""
    members = (
        institutions.where(F.col("nu_ano_censo") == year)
        .select("sg_uf", "organizacao_academica", "cod_ies", "vendor_customer_status")
        .distinct()
        .join(current_enrollment(courses, year), "cod_ies", "left")
    )
    active = F.col("vendor_customer_status") == "ACTIVE"
    per_inst = members.groupBy("sg_uf", "organizacao_academica", "cod_ies").agg(
        F.max(active).alias("_active"), F.max("enrollment").alias("enrollment")
    )
    out = per_inst.groupBy("sg_uf", "organizacao_academica").agg(
        F.count(F.lit(1)).alias("n_institutions"),
        F.count(F.when(F.col("_active"), F.lit(1))).alias("n_active"),
        F.sum("enrollment").alias("enrollment"),
        F.sum(F.when(F.col("_active"), F.col("enrollment"))).alias("active_enrollment"),
    )
    out = out.withColumn(
        "active_enrollment",
        F.coalesce("active_enrollment", F.when(F.col("enrollment").isNotNull(), F.lit(0).cast("bigint"))),
    )
    return out.select(
        "sg_uf",
        "organizacao_academica",
        "n_institutions",
        "n_active",
        "enrollment",
        "active_enrollment",
        ratio("n_active", "n_institutions").alias("institution_share"),
        ratio("active_enrollment", "enrollment").alias("enrollment_share"),
    )


def municipality_coverage(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Current institutions, enrollment and active-customer coverage per municipality of offer.

    Course rows are summed per (state, municipality, institution) before the
    active flag is joined, so a distance-learning institution with rows in every
    municipality meets the join once per municipality.
    """
    per_inst = (
        courses.where(F.col("nu_ano_censo") == year)
        .groupBy("sg_uf", "co_municipio", "cod_ies")
        .agg(F.sum("qt_mat").alias("_mat"))
    )
    active = customers_with_status(institutions, "ACTIVE", year).withColumn("_active", F.lit(True))
    flagged = per_inst.join(active, "cod_ies", "left")
    out = flagged.groupBy("sg_uf", "co_municipio").agg(
        F.count_distinct("cod_ies").alias("n_institutions"),
        F.sum("_mat").alias("enrollment"),
        F.count_distinct(F.when(F.col("_active"), F.col("cod_ies"))).alias("n_active"),
        F.sum(F.when(F.col("_active"), F.col("_mat"))).alias("active_enrollment"),
    )
    out = out.withColumn(
        "active_enrollment",
        F.coalesce("active_enrollment", F.when(F.col("enrollment").isNotNull(), F.lit(0).cast("bigint"))),
    )
    return out.withColumn("active_share", ratio("active_enrollment", "enrollment"))


def financing_dependence(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Share of enrolled students with financing or scholarships per current institution."""
    sums = (
        courses.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(*[F.sum(c).alias(c) for c in ("qt_mat", "qt_mat_financ", "qt_mat_fies", "qt_mat_prounii", "qt_mat_prounip")])
    )
    status = (
        institutions.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(F.max(status_rank("vendor_customer_status")).alias("_rank"))
    )
    out = sums.join(status, "cod_ies", "left")
    return out.select(
        "cod_ies",
        "qt_mat",
        "qt_mat_financ",
        "qt_mat_fies",
        "qt_mat_prounii",
        "qt_mat_prounip",
        ratio("qt_mat_financ", "qt_mat").alias("financed_share"),
        ratio(F.col("qt_mat_prounii") + F.col("qt_mat_prounip"), "qt_mat").alias("scholarship_share"),
        F.coalesce(status_from_rank("_rank"), F.lit("NEVER")).alias("vendor_customer_status"),
    )


def new_courses_at_customers(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Courses offered this year and not the year before, at current active customers."""
    prev = str(int(year) - 1)
    now = (
        courses.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies", "co_curso")
        .agg(
            F.max("no_curso").alias("no_curso"),
            F.max("tp_modalidade_ensino").alias("tp_modalidade_ensino"),
            F.sum("qt_mat").alias("qt_mat"),
        )
    )
    before = courses.where(F.col("nu_ano_censo") == prev).select("cod_ies", "co_curso").distinct()
    return (
        now.join(before, ["cod_ies", "co_curso"], "left_anti")
        .join(customers_with_status(institutions, "ACTIVE", year), "cod_ies", "left_semi")
        .select("cod_ies", "co_curso", "no_curso", "tp_modalidade_ensino", "qt_mat")
    )


def institution_360(
    institutions: DataFrame,
    courses: DataFrame,
    quality: DataFrame,
    executives: DataFrame,
    year: str = CURRENT_YEAR,
) -> DataFrame:
    """One account-planning row per current institution.

    Status and group status are the best over its current rows; the owner is the
    smallest executive it gets; ``igc_2023`` is the latest published index; growth
    compares this year's enrollment with the previous year's.
    """
    prev = str(int(year) - 1)
    cur = institutions.where(F.col("nu_ano_censo") == year)
    sib = sibling_status(institutions).where(F.col("nu_ano_censo") == year)
    status = sib.groupBy("cod_ies").agg(
        F.max(status_rank("vendor_customer_status")).alias("_own"),
        F.max(status_rank("group_customer_status")).alias("_grp"),
        F.count_distinct("group_code").alias("n_groups"),
    )
    owner = attach_executive(cur, executives, DEFAULT_EXECUTIVE).groupBy("cod_ies").agg(F.min("executivo").alias("executivo"))
    igc = quality.where(F.col("ano_igc") == prev).groupBy("cod_ies").agg(F.max("igc_continuo").alias(f"igc_{prev}"))
    enr = (
        courses.where(F.col("nu_ano_censo").isin(year, prev))
        .groupBy("cod_ies")
        .agg(
            F.sum(F.when(F.col("nu_ano_censo") == year, F.col("qt_mat"))).alias("enrollment"),
            F.sum(F.when(F.col("nu_ano_censo") == prev, F.col("qt_mat"))).alias("prev_enrollment"),
        )
    )
    out = status.join(owner, "cod_ies", "left").join(igc, "cod_ies", "left").join(enr, "cod_ies", "left")
    return out.select(
        "cod_ies",
        status_from_rank("_own").alias("vendor_customer_status"),
        status_from_rank("_grp").alias("group_customer_status"),
        "n_groups",
        "executivo",
        f"igc_{prev}",
        "enrollment",
        "prev_enrollment",
        growth("enrollment", "prev_enrollment").alias("growth"),
    )


def top_institutions_by_state(courses: DataFrame, n: int = 10, year: str = CURRENT_YEAR) -> DataFrame:
    """The ``n`` institutions with the most current enrollment in each state of offer (ties kept).

    ``rank <= n`` lets Spark keep only each task's top rows per state before the
    shuffle (a partial ``WindowGroupLimit``), so a state holding a third of all
    institutions still ships only its leaders.
    """
    per = (
        courses.where((F.col("nu_ano_censo") == year) & F.col("sg_uf").isNotNull())
        .groupBy("sg_uf", "cod_ies")
        .agg(F.sum(F.coalesce(F.col("qt_mat"), F.lit(0))).alias("enrollment"))
    )
    ranked = rank_within(per, ["sg_uf"], [F.col("enrollment").desc()])
    return ranked.where(F.col("rank") <= n).select("sg_uf", "cod_ies", "enrollment", "rank")


def area_growth_ranking(courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Rank general areas by enrollment growth from the previous year (ties share a rank)."""
    prev = str(int(year) - 1)
    per = (
        courses.where(F.col("co_cine_area_geral").isNotNull() & F.col("nu_ano_censo").isin(year, prev))
        .groupBy("co_cine_area_geral")
        .agg(
            F.sum(F.when(F.col("nu_ano_censo") == prev, F.col("qt_mat"))).alias(f"enrollment_{prev}"),
            F.sum(F.when(F.col("nu_ano_censo") == year, F.col("qt_mat"))).alias(f"enrollment_{year}"),
        )
        .withColumn("growth", growth(f"enrollment_{year}", f"enrollment_{prev}"))
    )
    # One row per area: a global window over a handful of areas.
    ranked = rank_within(per, [], [F.col("growth").desc_nulls_last()], "growth_rank")
    return ranked.withColumn("growth_rank", F.when(F.col("growth").isNotNull(), F.col("growth_rank"))).select(
        "co_cine_area_geral", f"enrollment_{prev}", f"enrollment_{year}", "growth", "growth_rank"
    )


# ------------------------------------------------------------------ reference SQL
_Y = CURRENT_YEAR
_P = PREV_YEAR

WHITESPACE_CTE = f"""
whitespace AS (
  SELECT n.cod_ies, e.enrollment, t.has_tax_id
  FROM (SELECT DISTINCT cod_ies FROM market_institutions
        WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'NEVER') n
  JOIN inst_enrollment e ON e.cod_ies = n.cod_ies AND e.nu_ano_censo = '{_Y}'
  JOIN (SELECT cod_ies, bool_or(company_tax_id IS NOT NULL) AS has_tax_id
        FROM market_institutions WHERE nu_ano_censo = '{_Y}' GROUP BY 1) t ON t.cod_ies = n.cod_ies
  WHERE e.enrollment >= 100
)"""

WHITESPACE_SQL = with_model("SELECT * FROM whitespace", WHITESPACE_CTE)

RENEWAL_RISK_SQL = with_model(
    f"""SELECT l.cod_ies, e.enrollment
FROM (SELECT DISTINCT cod_ies FROM market_institutions
      WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'INACTIVE'
        AND upper(trim(situacao_ies)) = 'ATIVA') l
LEFT JOIN inst_enrollment e ON e.cod_ies = l.cod_ies AND e.nu_ano_censo = '{_Y}'"""
)


def _view_sql(key_expr: str, key_name: str, where: str) -> str:
    return with_model(
        f"""SELECT {key_name},
       CAST(count(DISTINCT cod_ies) AS BIGINT) AS n_institutions,
       CAST(count(DISTINCT CASE WHEN vendor_customer_status = 'ACTIVE' THEN cod_ies END) AS BIGINT) AS n_active,
       CAST(count(DISTINCT CASE WHEN vendor_customer_status = 'INACTIVE' THEN cod_ies END) AS BIGINT) AS n_inactive,
       CAST(count(DISTINCT CASE WHEN vendor_customer_status = 'NEVER' THEN cod_ies END) AS BIGINT) AS n_never,
       CAST(sum(enrollment) AS BIGINT) AS enrollment,
       coalesce(sum(CASE WHEN vendor_customer_status = 'ACTIVE' THEN enrollment END), 0)
         / CAST(NULLIF(sum(enrollment), 0) AS DOUBLE) AS active_share
FROM (SELECT DISTINCT {key_expr} AS {key_name}, m.cod_ies, m.vendor_customer_status
      FROM market_institutions m WHERE m.nu_ano_censo = '{_Y}' AND {where}) mem
LEFT JOIN (SELECT cod_ies AS c, enrollment FROM inst_enrollment WHERE nu_ano_censo = '{_Y}') e ON e.c = mem.cod_ies
GROUP BY {key_name}"""
    )


GROUP_VIEW_SQL = _view_sql("m.group_code", "group_code", "m.group_code IS NOT NULL")
HOLDING_VIEW_SQL = _view_sql(
    "regexp_replace(m.company_tax_id, '[^0-9]', '', 'g')",
    "holding_id",
    "regexp_replace(m.company_tax_id, '[^0-9]', '', 'g') <> ''",
)


def _growth_sql(series: list[str], out_cols: str, extra_where: str = "") -> str:
    keys = ", ".join(series)
    on = " AND ".join(f"p.{c} IS NOT DISTINCT FROM g.{c}" for c in series)
    return f"""
grown AS (
  SELECT g.*, p.enrollment AS prev_enrollment,
         CAST(g.enrollment - p.enrollment AS DOUBLE) / NULLIF(p.enrollment, 0) AS growth
  FROM (SELECT {keys}, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment
        FROM market_courses GROUP BY {keys}, nu_ano_censo) g
  LEFT JOIN (SELECT {keys}, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment
             FROM market_courses GROUP BY {keys}, nu_ano_censo) p
    ON {on} AND CAST(p.nu_ano_censo AS INT) = CAST(g.nu_ano_censo AS INT) - 1
)"""


CROSS_SELL_SQL = with_model(
    f"""SELECT cod_ies, co_curso, enrollment, prev_enrollment, growth FROM grown
WHERE nu_ano_censo = '{_Y}' AND growth > 0
  AND cod_ies IN (SELECT cod_ies FROM market_institutions
                  WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'ACTIVE')""",
    _growth_sql(["cod_ies", "co_curso"], ""),
)

CROSS_SELL_BY_MODALITY_SQL = with_model(
    f"""SELECT cod_ies, tp_modalidade_ensino, enrollment, prev_enrollment, growth FROM grown
WHERE nu_ano_censo = '{_Y}' AND growth > 0
  AND cod_ies IN (SELECT cod_ies FROM market_institutions
                  WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'ACTIVE')""",
    _growth_sql(["cod_ies", "tp_modalidade_ensino"], ""),
)

ACCOUNT_EXECUTIVE_BOOK_SQL = with_model(
    f"""SELECT executivo,
       CAST(count(DISTINCT group_code) AS BIGINT) AS n_groups,
       CAST(count(DISTINCT cod_ies) AS BIGINT) AS n_institutions,
       CAST(count(DISTINCT CASE WHEN vendor_customer_status = 'ACTIVE' THEN cod_ies END) AS BIGINT) AS n_active,
       CAST(count(DISTINCT CASE WHEN vendor_customer_status = 'NEVER' THEN cod_ies END) AS BIGINT) AS n_never
FROM with_executives WHERE nu_ano_censo = '{_Y}' GROUP BY executivo""",
    WITH_EXECUTIVES_CTE,
)

WHITESPACE_BY_STATE_SQL = with_model(
    f"""SELECT s.sg_uf,
       CAST(count(DISTINCT w.cod_ies) AS BIGINT) AS n_institutions,
       CAST(sum(w.enrollment) AS BIGINT) AS enrollment,
       CAST(count(DISTINCT CASE WHEN w.has_tax_id THEN w.cod_ies END) AS BIGINT) AS n_with_tax_id
FROM whitespace w
JOIN (SELECT DISTINCT cod_ies, sg_uf FROM market_institutions WHERE nu_ano_censo = '{_Y}') s ON s.cod_ies = w.cod_ies
GROUP BY s.sg_uf""",
    WHITESPACE_CTE,
)

CUSTOMER_PENETRATION_BY_SEGMENT_SQL = with_model(
    f"""SELECT sg_uf, organizacao_academica,
       CAST(count(*) AS BIGINT) AS n_institutions,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS n_active,
       CAST(sum(enrollment) AS BIGINT) AS enrollment,
       CAST(coalesce(sum(enrollment) FILTER (WHERE is_active),
                     CASE WHEN sum(enrollment) IS NOT NULL THEN 0 END) AS BIGINT) AS active_enrollment,
       CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / count(*) AS institution_share,
       coalesce(sum(enrollment) FILTER (WHERE is_active), 0) / CAST(NULLIF(sum(enrollment), 0) AS DOUBLE) AS enrollment_share
FROM (SELECT m.sg_uf, m.organizacao_academica, m.cod_ies,
             bool_or(m.vendor_customer_status = 'ACTIVE') AS is_active, max(e.enrollment) AS enrollment
      FROM (SELECT DISTINCT sg_uf, organizacao_academica, cod_ies, vendor_customer_status
            FROM market_institutions WHERE nu_ano_censo = '{_Y}') m
      LEFT JOIN inst_enrollment e ON e.cod_ies = m.cod_ies AND e.nu_ano_censo = '{_Y}'
      GROUP BY 1, 2, 3) per
GROUP BY sg_uf, organizacao_academica"""
)

MUNICIPALITY_COVERAGE_SQL = with_model(
    f"""SELECT c.sg_uf, c.co_municipio,
       CAST(count(DISTINCT c.cod_ies) AS BIGINT) AS n_institutions,
       CAST(sum(c.qt_mat) AS BIGINT) AS enrollment,
       CAST(count(DISTINCT CASE WHEN a.cod_ies IS NOT NULL THEN c.cod_ies END) AS BIGINT) AS n_active,
       CAST(coalesce(sum(CASE WHEN a.cod_ies IS NOT NULL THEN c.qt_mat END),
                     CASE WHEN sum(c.qt_mat) IS NOT NULL THEN 0 END) AS BIGINT) AS active_enrollment,
       coalesce(sum(CASE WHEN a.cod_ies IS NOT NULL THEN c.qt_mat END), 0)
         / CAST(NULLIF(sum(c.qt_mat), 0) AS DOUBLE) AS active_share
FROM market_courses c
LEFT JOIN (SELECT DISTINCT cod_ies FROM market_institutions
           WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'ACTIVE') a ON a.cod_ies = c.cod_ies
WHERE c.nu_ano_censo = '{_Y}'
GROUP BY c.sg_uf, c.co_municipio"""
)

FINANCING_DEPENDENCE_SQL = with_model(
    f"""SELECT s.*,
       CAST(s.qt_mat_financ AS DOUBLE) / NULLIF(s.qt_mat, 0) AS financed_share,
       CAST(s.qt_mat_prounii + s.qt_mat_prounip AS DOUBLE) / NULLIF(s.qt_mat, 0) AS scholarship_share,
       coalesce(st.status, 'NEVER') AS vendor_customer_status
FROM (SELECT cod_ies, CAST(sum(qt_mat) AS BIGINT) AS qt_mat, CAST(sum(qt_mat_financ) AS BIGINT) AS qt_mat_financ,
             CAST(sum(qt_mat_fies) AS BIGINT) AS qt_mat_fies, CAST(sum(qt_mat_prounii) AS BIGINT) AS qt_mat_prounii,
             CAST(sum(qt_mat_prounip) AS BIGINT) AS qt_mat_prounip
      FROM market_courses WHERE nu_ano_censo = '{_Y}' GROUP BY cod_ies) s
LEFT JOIN (SELECT cod_ies,
                  CASE max(CASE vendor_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 ELSE 1 END)
                    WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' ELSE 'NEVER' END AS status
           FROM market_institutions WHERE nu_ano_censo = '{_Y}' GROUP BY cod_ies) st ON st.cod_ies = s.cod_ies"""
)

NEW_COURSES_AT_CUSTOMERS_SQL = with_model(
    f"""SELECT cod_ies, co_curso, max(no_curso) AS no_curso, max(tp_modalidade_ensino) AS tp_modalidade_ensino,
       CAST(sum(qt_mat) AS BIGINT) AS qt_mat
FROM market_courses c
WHERE nu_ano_censo = '{_Y}'
  AND NOT EXISTS (SELECT 1 FROM market_courses p WHERE p.nu_ano_censo = '{_P}'
                  AND p.cod_ies = c.cod_ies AND p.co_curso = c.co_curso)
  AND cod_ies IN (SELECT cod_ies FROM market_institutions
                  WHERE nu_ano_censo = '{_Y}' AND vendor_customer_status = 'ACTIVE')
GROUP BY cod_ies, co_curso"""
)

INSTITUTION_360_SQL = with_model(
    f"""SELECT s.cod_ies,
       CASE s.own WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' WHEN 1 THEN 'NEVER' END AS vendor_customer_status,
       CASE s.grp WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' WHEN 1 THEN 'NEVER' END AS group_customer_status,
       s.n_groups, o.executivo, q.igc_{_P}, e.enrollment, e.prev_enrollment,
       CAST(e.enrollment - e.prev_enrollment AS DOUBLE) / NULLIF(e.prev_enrollment, 0) AS growth
FROM (SELECT cod_ies,
             max(CASE vendor_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 WHEN 'NEVER' THEN 1 END) AS own,
             max(CASE group_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 WHEN 'NEVER' THEN 1 END) AS grp,
             CAST(count(DISTINCT group_code) AS BIGINT) AS n_groups
      FROM sibling WHERE nu_ano_censo = '{_Y}' GROUP BY cod_ies) s
LEFT JOIN (SELECT cod_ies, min(executivo) AS executivo FROM with_executives
           WHERE nu_ano_censo = '{_Y}' GROUP BY cod_ies) o ON o.cod_ies = s.cod_ies
LEFT JOIN (SELECT cod_ies, max(igc_continuo) AS igc_{_P} FROM quality_index
           WHERE ano_igc = '{_P}' GROUP BY cod_ies) q ON q.cod_ies = s.cod_ies
LEFT JOIN (SELECT cod_ies,
                  CAST(sum(CASE WHEN nu_ano_censo = '{_Y}' THEN qt_mat END) AS BIGINT) AS enrollment,
                  CAST(sum(CASE WHEN nu_ano_censo = '{_P}' THEN qt_mat END) AS BIGINT) AS prev_enrollment
           FROM market_courses WHERE nu_ano_censo IN ('{_Y}', '{_P}') GROUP BY cod_ies) e ON e.cod_ies = s.cod_ies""",
    SIBLING_STATUS_CTE + "," + WITH_EXECUTIVES_CTE,
)

TOP_INSTITUTIONS_BY_STATE_SQL = with_model(
    f"""SELECT sg_uf, cod_ies, enrollment, rnk AS rank FROM (
  SELECT sg_uf, cod_ies, enrollment, CAST(rank() OVER (PARTITION BY sg_uf ORDER BY enrollment DESC) AS BIGINT) AS rnk
  FROM (SELECT sg_uf, cod_ies, CAST(sum(coalesce(qt_mat, 0)) AS BIGINT) AS enrollment
        FROM market_courses WHERE nu_ano_censo = '{_Y}' AND sg_uf IS NOT NULL GROUP BY 1, 2) per
) WHERE rnk <= 10"""
)

AREA_GROWTH_RANKING_SQL = with_model(
    f"""SELECT co_cine_area_geral, enrollment_{_P}, enrollment_{_Y}, growth,
       CASE WHEN growth IS NOT NULL THEN CAST(rank() OVER (ORDER BY growth DESC NULLS LAST) AS BIGINT) END AS growth_rank
FROM (SELECT co_cine_area_geral, enrollment_{_P}, enrollment_{_Y},
             CAST(enrollment_{_Y} - enrollment_{_P} AS DOUBLE) / NULLIF(enrollment_{_P}, 0) AS growth
      FROM (SELECT co_cine_area_geral,
                   CAST(sum(CASE WHEN nu_ano_censo = '{_P}' THEN qt_mat END) AS BIGINT) AS enrollment_{_P},
                   CAST(sum(CASE WHEN nu_ano_censo = '{_Y}' THEN qt_mat END) AS BIGINT) AS enrollment_{_Y}
            FROM market_courses WHERE co_cine_area_geral IS NOT NULL AND nu_ano_censo IN ('{_Y}', '{_P}')
            GROUP BY 1) a) g"""
)


def cluster_summary(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Institutions, status counts and enrollment per (group cluster, holding cluster) label pair."""
    cur = institutions.where(F.col("nu_ano_censo") == year)
    members = cur.groupBy("cluster_grupo", "cluster_mant", "cod_ies").agg(
        F.max(F.col("vendor_customer_status") == "ACTIVE").alias("_active"),
        F.max(F.col("vendor_customer_status") == "NEVER").alias("_never"),
    )
    m = members.join(current_enrollment(courses, year), "cod_ies", "left")
    return m.groupBy("cluster_grupo", "cluster_mant").agg(
        F.count(F.lit(1)).alias("n_institutions"),
        F.count(F.when(F.col("_active"), F.lit(1))).alias("n_active"),
        F.count(F.when(F.col("_never"), F.lit(1))).alias("n_never"),
        F.sum("enrollment").alias("enrollment"),
    )


CLUSTER_SUMMARY_SQL = with_model(
    f"""SELECT m.cluster_grupo, m.cluster_mant, CAST(count(*) AS BIGINT) AS n_institutions,
       CAST(count(*) FILTER (WHERE m.is_active) AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE m.is_never) AS BIGINT) AS n_never,
       CAST(sum(e.enrollment) AS BIGINT) AS enrollment
FROM (SELECT cluster_grupo, cluster_mant, cod_ies, bool_or(vendor_customer_status = 'ACTIVE') AS is_active,
             bool_or(vendor_customer_status = 'NEVER') AS is_never
      FROM market_institutions WHERE nu_ano_censo = '{_Y}' GROUP BY 1, 2, 3) m
LEFT JOIN inst_enrollment e ON e.cod_ies = m.cod_ies AND e.nu_ano_censo = '{_Y}'
GROUP BY 1, 2"""
)


def institution_scorecard(
    institutions: DataFrame,
    courses: DataFrame,
    quality: DataFrame,
    year: str = CURRENT_YEAR,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per current institution against the median of its peers (same state and category).

    Measures: enrollment, growth from the previous year, completion and dropout
    rates, and the latest quality index.  Peer medians come from
    ``percentile_approx``, a mergeable sketch with partial aggregation, so a peer
    group holding a large share of all institutions is never sorted whole.
    ``*_vs_peers`` is the institution's value over the peer median (NULL when
    either is NULL or the median is 0).
    """
    prev = str(int(year) - 1)
    cur = (
        institutions.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(
            F.max("sg_uf").alias("sg_uf"),
            F.max("cat_administrativa").alias("cat_administrativa"),
            F.max(status_rank("vendor_customer_status")).alias("_rank"),
        )
    )
    now = F.col("nu_ano_censo") == year
    per = (
        courses.where(F.col("nu_ano_censo").isin(year, prev))
        .groupBy("cod_ies")
        .agg(
            F.sum(F.when(now, F.col("qt_mat"))).alias("enrollment"),
            F.sum(F.when(~now, F.col("qt_mat"))).alias("_prev"),
            F.sum(F.when(now, F.col("qt_conc"))).alias("_conc"),
            F.sum(F.when(now, F.col("qt_sit_desvinculado"))).alias("_drop"),
        )
        .select(
            "cod_ies",
            "enrollment",
            growth("enrollment", "_prev").alias("growth"),
            ratio("_conc", "enrollment").alias("completion_ratio"),
            ratio("_drop", "enrollment").alias("dropout_rate"),
        )
    )
    igc = quality.where(F.col("ano_igc") == prev).groupBy("cod_ies").agg(F.max("igc_continuo").alias("igc"))
    card = cur.join(per, "cod_ies", "left").join(igc, "cod_ies", "left")
    measures = ["enrollment", "growth", "completion_ratio", "dropout_rate", "igc"]
    peers = card.groupBy("sg_uf", "cat_administrativa").agg(
        F.count(F.lit(1)).alias("n_peers"),
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, accuracy).alias(f"peer_{m}") for m in measures],
    )
    # NULL state or category: compare with the peers that share the NULL (null-safe keys).
    keys = {k: F.coalesce(F.col(k), F.lit("\u0000")) for k in ("sg_uf", "cat_administrativa")}
    out = card.withColumns({f"_{k}": v for k, v in keys.items()}).join(
        peers.withColumns({f"_{k}": v for k, v in keys.items()}).drop("sg_uf", "cat_administrativa"),
        ["_sg_uf", "_cat_administrativa"],
        "left",
    )
    return out.select(
        "cod_ies",
        "sg_uf",
        "cat_administrativa",
        status_from_rank("_rank").alias("vendor_customer_status"),
        "n_peers",
        *measures,
        *[ratio(m, f"peer_{m}").alias(f"{m}_vs_peers") for m in measures],
    )


def sales_leads(institutions: DataFrame, courses: DataFrame, year: str = CURRENT_YEAR, min_enrollment: int = 100) -> DataFrame:
    """The sales question each institution of the current year answers, from the two marts.

    ``lead`` is whitespace for a never-customer of at least ``min_enrollment``
    students, renewal_risk for a lapsed customer still in operation, cross_sell
    for an active customer with growing courses, and NULL for the rest.
    """
    current = (
        institutions.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(
            F.max(status_rank("vendor_customer_status")).alias("_rank"),
            F.max("igc_continuo").alias("igc_continuo"),
            F.bool_or(F.lower(F.trim("situacao_ies")) == "ativa").alias("_operating"),
        )
        .withColumn("vendor_customer_status", status_from_rank("_rank"))
    )
    # Growth looks one year back, so no other year of a partitioned mart is read.
    compared = courses.where(year_number("nu_ano_censo").isin(int(year) - 1, int(year)))
    per = (
        course_growth(compared)
        .where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(F.sum("enrollment").alias("enrollment"), F.count_if(F.col("growth") > 0).alias("growing_courses"))
    )
    status = F.col("vendor_customer_status")
    growing = F.coalesce("growing_courses", F.lit(0))
    lead = (
        F.when((status == "NEVER") & (F.col("enrollment") >= min_enrollment), "whitespace")
        .when((status == "INACTIVE") & F.col("_operating"), "renewal_risk")
        .when((status == "ACTIVE") & (growing > 0), "cross_sell")
    )
    return current.join(per, "cod_ies", "left").select(
        "cod_ies", "vendor_customer_status", "igc_continuo", "enrollment", growing.alias("growing_courses"), lead.alias("lead")
    )


SALES_LEADS_SQL = with_model(
    f"""SELECT i.cod_ies, CASE i.rnk WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' ELSE 'NEVER' END AS vendor_customer_status,
       i.igc_continuo, e.enrollment, coalesce(g.n, 0) AS growing_courses,
       CASE WHEN i.rnk = 1 AND e.enrollment >= 100 THEN 'whitespace' WHEN i.rnk = 2 AND i.operating THEN 'renewal_risk'
            WHEN i.rnk = 3 AND g.n > 0 THEN 'cross_sell' END AS lead
FROM inst i LEFT JOIN enrolled e USING (cod_ies) LEFT JOIN growing g USING (cod_ies)""",
    f"""
inst AS (
  SELECT cod_ies, max(CASE vendor_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 ELSE 1 END) AS rnk,
         max(igc_continuo) AS igc_continuo, bool_or(lower(trim(situacao_ies)) = 'ativa') AS operating
  FROM market_institutions WHERE nu_ano_censo = '{CURRENT_YEAR}' GROUP BY 1),
enrolled AS (SELECT cod_ies, CAST(sum(qt_mat) AS BIGINT) AS enrollment FROM market_courses WHERE nu_ano_censo = '{CURRENT_YEAR}' GROUP BY 1),
yearly AS (SELECT cod_ies, co_curso, nu_ano_censo, sum(qt_mat) AS students FROM market_courses GROUP BY 1, 2, 3),
growing AS (
  SELECT a.cod_ies, count(*) AS n FROM yearly a JOIN yearly b USING (cod_ies, co_curso)
  WHERE a.nu_ano_censo = '{CURRENT_YEAR}' AND b.nu_ano_censo = '{PREV_YEAR}' AND b.students > 0 AND a.students > b.students GROUP BY 1)""",
)

INSTITUTION_SCORECARD_SQL = with_model(
    f"""SELECT c.cod_ies, c.sg_uf, c.cat_administrativa,
       CASE c.rnk WHEN 3 THEN 'ACTIVE' WHEN 2 THEN 'INACTIVE' WHEN 1 THEN 'NEVER' END AS vendor_customer_status,
       p.n_peers, c.enrollment, c.growth, c.completion_ratio, c.dropout_rate, c.igc,
       c.enrollment / NULLIF(p.m_enrollment, 0) AS enrollment_vs_peers,
       c.growth / NULLIF(p.m_growth, 0) AS growth_vs_peers,
       c.completion_ratio / NULLIF(p.m_completion_ratio, 0) AS completion_ratio_vs_peers,
       c.dropout_rate / NULLIF(p.m_dropout_rate, 0) AS dropout_rate_vs_peers,
       c.igc / NULLIF(p.m_igc, 0) AS igc_vs_peers
FROM card c
JOIN peers p ON p.sg_uf IS NOT DISTINCT FROM c.sg_uf AND p.cat_administrativa IS NOT DISTINCT FROM c.cat_administrativa""",
    f"""
card AS (
  SELECT i.cod_ies, i.sg_uf, i.cat_administrativa, i.rnk, e.enrollment,
         CAST(e.enrollment - e.prev AS DOUBLE) / NULLIF(e.prev, 0) AS growth,
         CAST(e.conc AS DOUBLE) / NULLIF(e.enrollment, 0) AS completion_ratio,
         CAST(e.dropped AS DOUBLE) / NULLIF(e.enrollment, 0) AS dropout_rate, q.igc
  FROM (SELECT cod_ies, max(sg_uf) AS sg_uf, max(cat_administrativa) AS cat_administrativa,
               max(CASE vendor_customer_status WHEN 'ACTIVE' THEN 3 WHEN 'INACTIVE' THEN 2 WHEN 'NEVER' THEN 1 END) AS rnk
        FROM market_institutions WHERE nu_ano_censo = '{_Y}' GROUP BY cod_ies) i
  LEFT JOIN (SELECT cod_ies,
                    CAST(sum(CASE WHEN nu_ano_censo = '{_Y}' THEN qt_mat END) AS BIGINT) AS enrollment,
                    sum(CASE WHEN nu_ano_censo = '{_P}' THEN qt_mat END) AS prev,
                    sum(CASE WHEN nu_ano_censo = '{_Y}' THEN qt_conc END) AS conc,
                    sum(CASE WHEN nu_ano_censo = '{_Y}' THEN qt_sit_desvinculado END) AS dropped
             FROM market_courses WHERE nu_ano_censo IN ('{_Y}', '{_P}') GROUP BY cod_ies) e ON e.cod_ies = i.cod_ies
  LEFT JOIN (SELECT cod_ies, max(igc_continuo) AS igc FROM quality_index WHERE ano_igc = '{_P}' GROUP BY 1) q
    ON q.cod_ies = i.cod_ies
),
peers AS (
  SELECT sg_uf, cat_administrativa, CAST(count(*) AS BIGINT) AS n_peers,
         quantile_disc(CAST(enrollment AS DOUBLE), 0.5) AS m_enrollment, quantile_disc(growth, 0.5) AS m_growth,
         quantile_disc(completion_ratio, 0.5) AS m_completion_ratio, quantile_disc(dropout_rate, 0.5) AS m_dropout_rate,
         quantile_disc(igc, 0.5) AS m_igc
  FROM card GROUP BY 1, 2
)""",
)
