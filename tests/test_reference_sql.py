"""Each query against an independently written DuckDB query over the same Parquet tables."""

import pytest

from edumart import jobs
from edumart.model import Model
from edumart.plans import (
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
from edumart.schemas import COURSE_HEADLINE

from .oracle import assert_same, duck

# (job, reference SQL) pairs; the job name is the query name.
CASES = [
    (jobs.gated_release, release.GATED_RELEASE_SQL),
    (jobs.market_as_known, history.MARKET_AS_KNOWN_SQL),
    (jobs.cluster_rule_search, cluster_rules.CLUSTER_RULE_SEARCH_SQL),
    (jobs.expansion_gaps, opportunities.EXPANSION_GAPS_SQL),
    (jobs.competing_customers, opportunities.COMPETING_CUSTOMERS_SQL),
    (jobs.stage_institutions, staging.STAGE_INSTITUTIONS_SQL),
    (jobs.stage_courses, staging.STAGE_COURSES_SQL),
    (jobs.institution_quality_index, staging.INSTITUTION_QUALITY_INDEX_SQL),
    (jobs.current_registry, staging.CURRENT_REGISTRY_SQL),
    (jobs.course_latest_load, staging.COURSE_LATEST_LOAD_SQL),
    (jobs.institution_latest_load, staging.INSTITUTION_LATEST_LOAD_SQL),
    (jobs.registry_change_history, staging.REGISTRY_CHANGE_HISTORY_SQL),
    (jobs.group_cluster_lookup, overlay.GROUP_CLUSTER_LOOKUP_SQL),
    (jobs.holding_cluster_lookup, overlay.HOLDING_CLUSTER_LOOKUP_SQL),
    (jobs.contract_rollup, overlay.CONTRACT_ROLLUP_SQL),
    (jobs.customer_status, overlay.CUSTOMER_STATUS_SQL),
    (jobs.group_cluster_assignment, overlay.GROUP_CLUSTER_ASSIGNMENT_SQL),
    (jobs.cluster_backtest, overlay.CLUSTER_BACKTEST_SQL),
    (jobs.market_institutions, marts.MARKET_INSTITUTIONS_SQL),
    (jobs.market_institutions_safe_keys, marts.MARKET_INSTITUTIONS_SAFE_KEYS_SQL),
    (jobs.market_courses, marts.MARKET_COURSES_SQL),
    (jobs.blend_course_measures, marts.BLEND_COURSE_MEASURES_SQL),
    (jobs.course_drill_in, marts.COURSE_DRILL_IN_SQL),
    (jobs.market_institutions_with_executives, marts.MARKET_INSTITUTIONS_WITH_EXECUTIVES_SQL),
    (jobs.sibling_customer_status, marts.SIBLING_CUSTOMER_STATUS_SQL),
    (jobs.rolling_market_window, marts.ROLLING_MARKET_WINDOW_SQL),
    (jobs.whitespace, sales.WHITESPACE_SQL),
    (jobs.renewal_risk, sales.RENEWAL_RISK_SQL),
    (jobs.group_view, sales.GROUP_VIEW_SQL),
    (jobs.holding_view, sales.HOLDING_VIEW_SQL),
    (jobs.cross_sell, sales.CROSS_SELL_SQL),
    (jobs.cross_sell_by_modality, sales.CROSS_SELL_BY_MODALITY_SQL),
    (jobs.account_executive_book, sales.ACCOUNT_EXECUTIVE_BOOK_SQL),
    (jobs.whitespace_by_state, sales.WHITESPACE_BY_STATE_SQL),
    (jobs.customer_penetration_by_segment, sales.CUSTOMER_PENETRATION_BY_SEGMENT_SQL),
    (jobs.municipality_coverage, sales.MUNICIPALITY_COVERAGE_SQL),
    (jobs.financing_dependence, sales.FINANCING_DEPENDENCE_SQL),
    (jobs.new_courses_at_customers, sales.NEW_COURSES_AT_CUSTOMERS_SQL),
    (jobs.institution_360, sales.INSTITUTION_360_SQL),
    (jobs.top_institutions_by_state, sales.TOP_INSTITUTIONS_BY_STATE_SQL),
    (jobs.area_growth_ranking, sales.AREA_GROWTH_RANKING_SQL),
    (jobs.cluster_summary, sales.CLUSTER_SUMMARY_SQL),
    (jobs.course_growth, history.COURSE_GROWTH_SQL),
    (jobs.modality_growth, history.MODALITY_GROWTH_SQL),
    (jobs.market_evolution, history.MARKET_EVOLUTION_SQL),
    (jobs.market_evolution_by_state, history.MARKET_EVOLUTION_BY_STATE_SQL),
    (jobs.quality_trend, history.QUALITY_TREND_SQL),
    (jobs.institution_cohorts, history.INSTITUTION_COHORTS_SQL),
    (jobs.institution_lifecycle, history.INSTITUTION_LIFECYCLE_SQL),
    (jobs.course_lifecycle, history.COURSE_LIFECYCLE_SQL),
    (jobs.course_portfolio_changes, history.COURSE_PORTFOLIO_CHANGES_SQL),
    (jobs.institution_enrollment_history, history.INSTITUTION_ENROLLMENT_HISTORY_SQL),
    (jobs.ead_shift, history.EAD_SHIFT_SQL),
    (jobs.faculty_qualification_trend, history.FACULTY_QUALIFICATION_TREND_SQL),
    (jobs.course_totals, worksheets.COURSE_TOTALS_SQL),
    (jobs.course_totals_by_area, worksheets.COURSE_TOTALS_BY_AREA_SQL),
    (jobs.course_totals_by_geography, worksheets.COURSE_TOTALS_BY_GEOGRAPHY_SQL),
    (jobs.student_breakdown, worksheets.STUDENT_BREAKDOWN_SQL),
    (jobs.institution_profile, worksheets.INSTITUTION_PROFILE_SQL),
    (jobs.vacancy_fill_rate, worksheets.VACANCY_FILL_RATE_SQL),
    (jobs.applicant_competition, worksheets.APPLICANT_COMPETITION_SQL),
    (jobs.completion_ratio, worksheets.COMPLETION_RATIO_SQL),
    (jobs.dropout_indicators, worksheets.DROPOUT_INDICATORS_SQL),
    (jobs.market_concentration, worksheets.MARKET_CONCENTRATION_SQL),
    (jobs.grain_violations, checks.GRAIN_VIOLATIONS_SQL),
    (jobs.blend_violations, checks.BLEND_VIOLATIONS_SQL),
    (jobs.trace_mart_rows, checks.TRACE_MART_ROWS_SQL),
    (jobs.snapshot_ties, checks.SNAPSHOT_TIES_SQL),
    (jobs.orphan_contracts, checks.ORPHAN_CONTRACTS_SQL),
    (jobs.unmatched_tax_ids, checks.UNMATCHED_TAX_IDS_SQL),
    (jobs.tax_id_formats, checks.TAX_ID_FORMATS_SQL),
    (jobs.schema_drift_report, checks.SCHEMA_DRIFT_REPORT_SQL),
    (jobs.census_reload_diff, checks.CENSUS_RELOAD_DIFF_SQL),
    (jobs.quality_band_distribution, quality.QUALITY_BAND_DISTRIBUTION_SQL),
    (jobs.quality_by_customer_status, quality.QUALITY_BY_CUSTOMER_STATUS_SQL),
    (jobs.refresh_commercial_overlay, load.REFRESH_COMMERCIAL_OVERLAY_SQL),
    (jobs.rebuild_curated_layer, load.REBUILD_CURATED_LAYER_SQL),
    (jobs.institution_similarity, network.INSTITUTION_SIMILARITY_SQL),
    (jobs.ownership_components, network.OWNERSHIP_COMPONENTS_SQL),
    (jobs.enrollment_forecast, models.ENROLLMENT_FORECAST_SQL),
    (jobs.group_cluster_drift, overlay.GROUP_CLUSTER_DRIFT_SQL),
    (jobs.institution_scorecard, sales.INSTITUTION_SCORECARD_SQL),
    (jobs.customer_status_history, accounts.CUSTOMER_STATUS_HISTORY_SQL),
    (jobs.renewal_calendar, accounts.RENEWAL_CALENDAR_SQL),
    (jobs.peer_benchmark_history, accounts.PEER_BENCHMARK_HISTORY_SQL),
    (jobs.institution_lineage_history, accounts.INSTITUTION_LINEAGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    from .conftest import data_root

    root = data_root(sf)
    if job is jobs.course_latest_load and sf == "odd":
        # Different rows share the newest load there, and each of them is right.
        newest = f"SELECT DISTINCT {', '.join(COURSE_HEADLINE)} FROM census_courses c WHERE inserted_at = (SELECT max(inserted_at) FROM census_courses b " \
            "WHERE b.cod_ies = c.cod_ies AND b.co_curso = c.co_curso AND b.nu_ano_censo IS NOT DISTINCT FROM c.nu_ano_censo)"
        keys = {r[:3]: r for r in map(tuple, job(spark, root).select("cod_ies", "co_curso", "nu_ano_censo", *COURSE_HEADLINE).drop("inserted_at").collect())}
        valid = duck(root).execute(f"SELECT cod_ies, co_curso, nu_ano_censo, * EXCLUDE (inserted_at) FROM ({newest})").fetchall()
        assert set(keys.values()) <= set(valid) and set(keys) == {r[:3] for r in valid} and len(keys) == job(spark, root).count()
        return
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sales_leads_match_reference_sql(spark, sf):
    from .conftest import data_root

    root = data_root(sf)
    m = Model(spark, root)
    assert_same(sales.sales_leads(m.market_institutions, m.market_courses), duck(root), sales.SALES_LEADS_SQL)
