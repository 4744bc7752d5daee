"""Runnable jobs: one function per published query, each ``(spark, root) -> DataFrame``.

``root`` is a landing folder holding one Parquet dataset per raw table.  Every
job reads the raw tables (or tables Spark derives from them) and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .model import Model
from .plans import (
    accounts,
    checks,
    cluster_rules,
    history,
    load,
    marts,
    models,
    network,
    opportunities,
    overlay,
    quality,
    release,
    sales,
    staging,
    worksheets,
)
from .schemas import COURSE_HEADLINE, CURRENT_YEAR
from .session import run_dir, shared_dir, table_dir
from .sources.publish import publish, read_published


# ------------------------------------------------------------------ the model
def stage_institutions(spark: SparkSession, root: str) -> DataFrame:
    """All census institution history with the latest registry snapshot on current-year rows."""
    return Model(spark, root).staged_institutions


def stage_courses(spark: SparkSession, root: str) -> DataFrame:
    """Pass-through course staging, written with every column; returns the headline columns."""
    staged = Model(spark, root).staged_courses
    target = run_dir(spark, "stage_courses")
    publish(staged, target, ["nu_ano_censo"])
    return read_published(spark, target, staged.schema).select(*COURSE_HEADLINE)


def institution_quality_index(spark: SparkSession, root: str) -> DataFrame:
    """Quality index per institution and index year as published; repeats kept."""
    return staging.institution_quality_index(Model(spark, root).raw.quality)


def group_cluster_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Commercial cluster of each group, as supplied (repeats and conflicts kept)."""
    return overlay.group_cluster_lookup(Model(spark, root).raw.group_clusters)


def holding_cluster_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Commercial cluster of each controlling legal entity, id as stored."""
    return overlay.holding_cluster_lookup(Model(spark, root).raw.holding_clusters)


def contract_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized tax id: ``has_active`` (any contract in force or renewing) and ``n_contracts``."""
    return overlay.contract_rollup(Model(spark, root).raw.contracts)


def customer_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalized tax id, ACTIVE or INACTIVE, rolled up from the contracts."""
    return Model(spark, root).customer_status


def current_registry(spark: SparkSession, root: str) -> DataFrame:
    """Newest registry snapshot of every institution, registry-only ones included."""
    return Model(spark, root).current_registry


def market_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Primary mart: institution by census year (2020-2024) with registry, quality, status and clusters."""
    return Model(spark, root).market_institutions


def market_institutions_safe_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary mart with blank tax ids matching nothing and holding ids normalized on both sides."""
    return Model(spark, root).market_institutions_safe_keys


def market_courses(spark: SparkSession, root: str) -> DataFrame:
    """Course mart headline columns; the full 184-column mart is published as a temp view."""
    mart = Model(spark, root).market_courses
    mart.createOrReplaceTempView("market_courses")
    return marts.market_courses_headline(mart)


def blend_course_measures(spark: SparkSession, root: str) -> DataFrame:
    """Course rows and intake/enrollment/graduate sums on each institution-mart row."""
    m = Model(spark, root)
    return marts.blend_course_measures(m.market_institutions, m.market_courses)


def course_drill_in(spark: SparkSession, root: str) -> DataFrame:
    """Courses of current customers with group, cluster, owner and status inherited."""
    m = Model(spark, root)
    return marts.course_drill_in(m.market_institutions, m.market_courses)


def market_institutions_with_executives(spark: SparkSession, root: str) -> DataFrame:
    """Each mart row with the executive(s) owning its group, default owner otherwise."""
    m = Model(spark, root)
    return marts.market_institutions_with_executives(m.market_institutions, m.raw.executives)


def sibling_customer_status(spark: SparkSession, root: str) -> DataFrame:
    """Each mart row with the best customer status found among the rows of its group and year."""
    return marts.sibling_customer_status(Model(spark, root).market_institutions)


def course_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Newest load per course-year, written with all columns; returns the headline columns."""
    latest = Model(spark, root).course_latest_load
    target = run_dir(spark, "course_latest_load")
    publish(latest, target, ["nu_ano_censo"])
    return read_published(spark, target, latest.schema).select(*COURSE_HEADLINE)


def institution_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Newest load of each (institution, census year), all 30 columns unchanged."""
    return staging.institution_latest_load(Model(spark, root).raw.institutions)


def group_cluster_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Label every group in every census year by enrollment, spread and ownership."""
    m = Model(spark, root)
    return overlay.group_cluster_assignment(m.staged_institutions, m.raw.courses, m.raw.membership)


# --------------------------------------------------------------- sales questions
def _mi_mc(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> tuple[Model, DataFrame, DataFrame]:
    """The model of one current year and both marts: as published below ``marts``, or built from the raw tables."""
    m = Model(spark, root, year)
    if marts is None:
        return m, m.market_institutions, m.market_courses
    return m, *(load.read_mart(spark, marts, name) for name in release.RELEASED)


def whitespace(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Large current institutions that were never customers."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.whitespace(mi, mc, min_enrollment=100, year=year)


def renewal_risk(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Lapsed customers (INACTIVE) still operating, with their current enrollment."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.renewal_risk(mi, mc, year=year)


def group_view(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Per current group: members by status, enrollment, share of it at active customers."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.group_view(mi, mc, year=year)


def holding_view(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Group view keyed by controlling legal entity: the normalized, non-blank tax id."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.holding_view(mi, mc, year=year)


def cross_sell(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Growing courses at current active customers."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.cross_sell(mi, mc, min_growth=0.0, year=year)


def cross_sell_by_modality(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Growing teaching modalities at current active customers."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.cross_sell_by_modality(mi, mc, min_growth=0.0, year=year)


def account_executive_book(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Per owner: groups, current institutions, and how many are active or never customers."""
    m, mi, _ = _mi_mc(spark, root, year, marts)
    return sales.account_executive_book(mi, m.raw.executives, year=year)


def whitespace_by_state(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Whitespace institutions and their enrollment per state of their current mart rows."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.whitespace_by_state(mi, mc, min_enrollment=100, year=year)


def customer_penetration_by_segment(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Share of current institutions and enrollment at active customers per state and academic organization."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.customer_penetration_by_segment(mi, mc, year=year)


def municipality_coverage(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Current institutions, enrollment and active-customer coverage per municipality of offer."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.municipality_coverage(mi, mc, year=year)


def financing_dependence(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Share of enrolled students with financing or scholarships per current institution."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.financing_dependence(mi, mc, year=year)


def new_courses_at_customers(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Courses offered this year and not the year before, at current active customers."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.new_courses_at_customers(mi, mc, year=year)


def institution_360(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """One account-planning row per current institution."""
    m, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.institution_360(mi, mc, m.raw.quality, m.raw.executives, year=year)


def top_institutions_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` institutions with the most current enrollment in each state of offer (ties kept)."""
    return sales.top_institutions_by_state(Model(spark, root).market_courses, n=10)


def area_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank general areas by enrollment growth from the previous year (ties share a rank)."""
    return sales.area_growth_ranking(Model(spark, root).market_courses)


# ---------------------------------------------------------------------- history
def course_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year enrollment change per institution and course over the mart years."""
    return history.course_growth(Model(spark, root).market_courses)


def modality_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year enrollment change per institution and teaching modality (NULL its own series)."""
    return history.modality_growth(Model(spark, root).market_courses)


def market_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Institutions and enrollment per census year and segment, with year-on-year change."""
    _, mi, mc = _mi_mc(spark, root)
    return history.market_evolution(mi, mc)


def market_evolution_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment and institutions per state of offer and year over all history, with national share."""
    return history.market_evolution_by_state(Model(spark, root).latest_courses("sg_uf", "qt_mat"))


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Index and band per institution and index year, with change from the previous year."""
    return history.quality_trend(Model(spark, root).raw.quality)


def institution_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Institutions by first census year seen and the share present in each later year."""
    return history.institution_cohorts(Model(spark, root).raw.institutions)


def institution_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Entry, exit and gaps of each institution in the census, and whether the registry knows it."""
    m = Model(spark, root)
    return history.institution_lifecycle(m.raw.institutions, m.raw.registry)


def course_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last census year, years present and gap years of every course."""
    return history.course_lifecycle(Model(spark, root).raw.courses)


def course_portfolio_changes(spark: SparkSession, root: str) -> DataFrame:
    """Courses opened and closed by each institution from one census year to the next."""
    return history.course_portfolio_changes(Model(spark, root).raw.courses)


def institution_enrollment_history(spark: SparkSession, root: str) -> DataFrame:
    """Courses, intake, enrollment and graduates per institution for every census year."""
    courses = Model(spark, root).latest_courses("qt_ing", "qt_mat", "qt_mat_ead", "qt_conc")
    return history.institution_enrollment_history(courses)


def ead_shift(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrollment in distance learning per institution and year, with change."""
    return history.ead_shift(Model(spark, root).market_courses)


def faculty_qualification_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of faculty with doctorates and master's degrees per state and year."""
    return history.faculty_qualification_trend(Model(spark, root).raw.institutions)


# ------------------------------------------------------------------- worksheets
def course_totals(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies, applicants, intake, enrolled and graduated per year, modality and degree."""
    return worksheets.course_totals(Model(spark, root).market_courses)


def course_totals_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Intake, enrolled and graduated per year along the area-of-knowledge hierarchy, with subtotals."""
    return worksheets.course_totals_by_area(Model(spark, root).market_courses)


def course_totals_by_geography(spark: SparkSession, root: str) -> DataFrame:
    """Intake, enrolled and graduated per year along region, state and municipality, with subtotals."""
    return worksheets.course_totals_by_geography(Model(spark, root).market_courses)


def student_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Students per stage, family and category, with the share of the stage total."""
    return worksheets.student_breakdown(Model(spark, root).market_courses)


def institution_profile(spark: SparkSession, root: str) -> DataFrame:
    """Faculty and staff totals and service adoption rates per year and administrative category."""
    return worksheets.institution_profile(Model(spark, root).raw.institutions)


def vacancy_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Intake against vacancies per year, general area and modality (rates may exceed 1)."""
    return worksheets.vacancy_fill_rate(Model(spark, root).market_courses)


def applicant_competition(spark: SparkSession, root: str) -> DataFrame:
    """Applicants per vacancy per course name (trimmed, lower case) and year."""
    return worksheets.applicant_competition(Model(spark, root).market_courses)


def completion_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Graduates relative to enrolled students per institution and year."""
    return worksheets.completion_ratio(Model(spark, root).market_courses)


def dropout_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Locked, dropped-out and transferred students relative to enrollment per institution and year."""
    return worksheets.dropout_indicators(Model(spark, root).market_courses)


def market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top-five share and Herfindahl index of enrollment per year and general area."""
    return worksheets.market_concentration(Model(spark, root).market_courses)


def approx_distinct_courses_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct (institution, course) pairs per year and general area (HyperLogLog++)."""
    return worksheets.approx_distinct_courses_by_area(Model(spark, root).raw.courses)


def approx_institutions_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct institutions offering courses per year and state (HyperLogLog++)."""
    return worksheets.approx_institutions_per_state(Model(spark, root).raw.courses)


def approx_enrollment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of course enrollment per year and modality."""
    return worksheets.approx_enrollment_quantiles(Model(spark, root).market_courses)


# ------------------------------------------------------------------------ checks
def grain_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per table and key value that is repeated, has a NULL part, or is a blank tax id."""
    m = Model(spark, root)
    return checks.grain_violations({name: m.raw.table(name) for name in checks.DECLARED_GRAINS})


def blend_violations(spark: SparkSession, root: str) -> DataFrame:
    """Secondary keys with no primary row, with their row counts, after checking the contract."""
    _, mi, mc = _mi_mc(spark, root)
    return checks.blend_violations(mi, mc)


def trace_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trace chosen mart rows to the raw rows behind them, one row per contributing source."""
    m = Model(spark, root)
    names = ["census_institutions", "registry_snapshots", "quality_index", "customer_contracts", "group_membership", "holding_clusters"]
    return checks.trace_mart_rows(m.market_institutions, {n: m.raw.table(n) for n in names})


def snapshot_ties(spark: SparkSession, root: str) -> DataFrame:
    """Institutions whose newest registry snapshots tie (NULL times tie with each other)."""
    return checks.snapshot_ties(Model(spark, root).raw.registry)


def orphan_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract ids that are NULL, blank, or match no institution of the current registry."""
    m = Model(spark, root)
    return checks.orphan_contracts(m.raw.contracts, m.current_registry)


def unmatched_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Current institutions whose tax id cannot reach the commercial overlay, by cause."""
    m = Model(spark, root)
    return checks.unmatched_tax_ids(m.market_institutions, m.customer_status)


def tax_id_formats(spark: SparkSession, root: str) -> DataFrame:
    """How company tax ids are written in the registry, contracts and holding feed."""
    m = Model(spark, root)
    return checks.tax_id_formats({n: m.raw.table(n) for n in ("registry_snapshots", "customer_contracts", "holding_clusters")})


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per census year, the course columns that are entirely NULL (absent from that edition)."""
    return checks.schema_drift_report(Model(spark, root).raw.courses)


def census_reload_diff(spark: SparkSession, root: str) -> DataFrame:
    """Course-years loaded more than once, with enrollment at the first and the last load."""
    return checks.census_reload_diff(Model(spark, root).raw.courses)


def quality_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Institutions per published band and index year, with the range of the continuous index."""
    return quality.quality_band_distribution(Model(spark, root).raw.quality)


def quality_by_customer_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest published index of current institutions, compared across customer statuses."""
    m = Model(spark, root)
    return quality.quality_by_customer_status(m.market_institutions, m.raw.quality)


def cluster_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Computed cluster labels against the stored ones, counted per year."""
    m = Model(spark, root)
    assigned = overlay.group_cluster_assignment(m.staged_institutions, m.raw.courses, m.raw.membership)
    return overlay.cluster_backtest(assigned, m.raw.group_clusters)


def cluster_summary(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """Institutions, status counts and enrollment per (group cluster, holding cluster) label pair."""
    _, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.cluster_summary(mi, mc, year=year)


def rolling_market_window(spark: SparkSession, root: str) -> DataFrame:
    """Rows per year of both marts over the ``n_years`` most recent census years found in the data."""
    m = Model(spark, root)
    return marts.rolling_market_window(m.raw.institutions, m.raw.courses)


def registry_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity history of each institution's registry status, legal entity and tax id."""
    return staging.registry_change_history(Model(spark, root).raw.registry)


# ------------------------------------------------------------------ load flows
def refresh_commercial_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Land the five commercial feeds below the shared folder, each replacing its previous version."""
    return load.refresh_commercial_overlay(spark, root, table_dir(spark, "landing"))


def rebuild_curated_layer(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the eight curated tables below the shared folder, replacing the previous release."""
    return load.rebuild_curated_layer(spark, Model(spark, root).raw, table_dir(spark, "curated"))


# --------------------------------------------------------------------- network
def ownership_components(spark: SparkSession, root: str) -> DataFrame:
    """Institutions grouped into ownership clusters linked, transitively, through shared keys."""
    m = Model(spark, root)
    return network.ownership_components(m.raw.registry, m.raw.membership)


def institution_similarity(spark: SparkSession, root: str) -> DataFrame:
    """For each current institution, the ``k`` institutions with the most similar portfolio by area."""
    return network.institution_similarity(Model(spark, root).market_courses, k=5)


# ---------------------------------------------------------------------- models
def enrollment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-year enrollment per institution and general area from a least-squares trend."""
    return models.enrollment_forecast(Model(spark, root).latest_courses("co_cine_area_geral", "qt_mat"))


def customer_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score never-customer institutions by their resemblance to active customers."""
    m, mi, mc = _mi_mc(spark, root)
    return models.customer_propensity(mi, mc, m.raw.quality)


def renewal_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each active customer lapses, learned from current lapsed customers."""
    m, mi, mc = _mi_mc(spark, root)
    return models.renewal_churn_model(mi, mc, m.raw.quality)


# ------------------------------------------------------------- added queries
def group_cluster_drift(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose computed cluster changes from one census year to the next, with the measures behind it."""
    m = Model(spark, root)
    return overlay.group_cluster_drift(overlay.group_cluster_assignment(m.staged_institutions, m.raw.courses, m.raw.membership))


def institution_scorecard(spark: SparkSession, root: str, year: str = CURRENT_YEAR, marts: str | None = None) -> DataFrame:
    """One row per current institution against the median of its peers (same state and category)."""
    m, mi, mc = _mi_mc(spark, root, year, marts)
    return sales.institution_scorecard(mi, mc, m.raw.quality, year=year)


# -------------------------------------------------------- accounts over time
def customer_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer status of every institution at the end of each census year, and whether it was won or lost."""
    raw = Model(spark, root).raw
    return accounts.customer_status_history(
        raw.institutions, raw.registry, raw.table("contract_terms"), institution_enrollment_history(spark, root)
    )


def renewal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Product lines whose cover runs out within a year, per customer, with the enrollment at stake."""
    raw = Model(spark, root).raw
    return accounts.renewal_calendar(raw.table("contract_terms"), raw.registry, institution_enrollment_history(spark, root))


def churn_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Active customers of past years: whether they lapsed within a year, and the chance foreseen at the time."""
    raw = Model(spark, root).raw
    return accounts.churn_backtest(
        raw.institutions, raw.registry, raw.table("contract_terms"), raw.quality, institution_enrollment_history(spark, root)
    )


def peer_benchmark_history(spark: SparkSession, root: str) -> DataFrame:
    """Each institution and census year beside the medians of its state and category peers."""
    m = Model(spark, root)
    courses = m.latest_courses("qt_mat", "qt_conc", "qt_sit_desvinculado")
    return accounts.peer_benchmark_history(staging.institution_latest_load(m.raw.institutions), courses, m.raw.quality)


def institution_lineage_history(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment history and cohorts that follow institutions through mergers and changes of code."""
    raw = Model(spark, root).raw
    return accounts.institution_lineage_history(
        raw.table("institution_successions"), raw.institutions, institution_enrollment_history(spark, root)
    )


# ------------------------------------------------------------ workbook feeds
def _landed_workbooks(spark: SparkSession, root: str) -> str:
    landing = table_dir(spark, "workbooks")
    load.land_workbook_feeds(spark, spark.read.parquet(f"{root}/workbook_files.parquet"), landing)
    return landing


def workbook_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivered registry and quality workbooks; returns the rows of both landing tables."""
    landing = _landed_workbooks(spark, root)
    registry, quality = (load.read_sheet_rows(spark, landing, feed).withColumn("feed", F.lit(feed)) for feed in load.WORKBOOK_FEEDS)
    both = registry.unionByName(quality, allowMissingColumns=True).drop("exported_at", "sheet_row")
    return both.select("feed", "file_name", *[c for c in both.columns if c not in ("feed", "file_name", "inserted_at")], "inserted_at")


def trace_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """The delivered workbook and sheet row behind every registry and quality value of the institution mart."""
    landing = _landed_workbooks(spark, root)
    registry, quality = (load.read_sheet_rows(spark, landing, feed) for feed in load.WORKBOOK_FEEDS)
    return checks.trace_sheet_rows(Model(spark, root).raw.institutions, registry, quality)


# ------------------------------------------------------- past reports and sales openings
def market_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment as the reports at the end of each year gave it, with later revisions."""
    return history.market_as_known(Model(spark, root).raw.courses)


def cluster_rule_search(spark: SparkSession, root: str) -> DataFrame:
    """The group-cluster rule that fitted the years before each census year best, tested on that year."""
    shared_dir(spark)
    return cluster_rules.cluster_rule_search(group_cluster_assignment(spark, root), Model(spark, root).raw.group_clusters)


def _current_statuses(spark: SparkSession, root: str) -> DataFrame:
    raw = Model(spark, root).raw
    return accounts.statuses_in(raw.institutions, raw.registry, raw.table("contract_terms"), CURRENT_YEAR)


def expansion_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Growing courses that active customers don't offer yet in the states where they teach."""
    return opportunities.expansion_gaps(Model(spark, root).raw.courses, _current_statuses(spark, root))


def competing_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five active customers that compete most with each institution that was never one."""
    shared_dir(spark)
    return opportunities.competing_customers(Model(spark, root).raw.courses, _current_statuses(spark, root))


def gated_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish both marts where they keep their contract; returns the verdict on every institution and year."""
    m = Model(spark, root, newest_loads=True)
    return release.gated_release(m.market_institutions, m.market_courses, table_dir(spark, "gated"))
