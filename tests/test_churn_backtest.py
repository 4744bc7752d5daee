"""The lapse backtest: outcomes, foresight against chance, and no view of later years."""

from pyspark.sql import functions as F

from edumart.plans import accounts
from edumart.plans.history import institution_enrollment_history
from edumart.plans.staging import course_latest_load
from edumart.sources.tables import Inputs


def _scores(raw, until=None):
    def cut(df, year):
        return df if until is None else df.where(F.col(year) <= until)

    terms = raw.table("contract_terms")
    if until is not None:  # what was known at the end of the year: no later contract, no later end
        day = F.lit(f"{until}-12-31").cast("date")
        terms = terms.where(F.col("start_date") <= day).withColumn("end_date", F.when(F.col("end_date") <= day, F.col("end_date")))
    courses = institution_enrollment_history(cut(course_latest_load(raw.courses, ["qt_ing", "qt_mat", "qt_mat_ead", "qt_conc"]), "nu_ano_censo"))
    out = accounts.churn_backtest(cut(raw.institutions, "nu_ano_censo"), raw.registry, terms, cut(raw.quality, "ano_igc"), courses)
    return {(r.cod_ies, r.nu_ano_censo): r for r in out.collect()}


def test_scores_foresee_lapses_and_ignore_later_years(spark, sf001):
    raw = Inputs(spark, sf001)
    full = _scores(raw)
    early = _scores(raw, "2019")
    status = accounts.customer_status_history(raw.institutions, raw.registry, raw.table("contract_terms"), institution_enrollment_history(raw.courses))
    active = {(r.cod_ies, r.nu_ano_censo) for r in status.where("status = 'ACTIVE' and nu_ano_censo < '2024'").collect()}
    assert set(full) == active
    same = {k: r.score for k, r in early.items()}
    assert same and all(
        (s is None and full[k].score is None) or abs(s - full[k].score) < 1e-12 for k, s in same.items()
    )
    lost = [r.score for r in full.values() if r.lapsed and r.score is not None]
    kept = [r.score for r in full.values() if not r.lapsed and r.score is not None]
    assert all(0 <= s <= 1 for s in lost + kept)
    wins = sum((a > b) + 0.5 * (a == b) for a in lost for b in kept)
    assert wins / (len(lost) * len(kept)) > 0.55
