"""Queries without one exact answer: approximations within their bounds, graph against union-find,
models by held-out accuracy on built rows."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from edumart import jobs
from edumart.plans import models, worksheets

from .conftest import data_root
from .oracle import duck


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, sf):
    root = data_root(sf)
    con = duck(root)
    for job, sql, key, col in [
        (jobs.approx_distinct_courses_by_area, worksheets.EXACT_DISTINCT_COURSES_BY_AREA_SQL, "co_cine_area_geral", "n_courses"),
        (jobs.approx_institutions_per_state, worksheets.EXACT_INSTITUTIONS_PER_STATE_SQL, "sg_uf", "n_institutions"),
    ]:
        exact = {(r[0], r[1]): r[2] for r in con.execute(sql).fetchall()}
        got = {(r["nu_ano_censo"], r[key]): r[col] for r in job(spark, root).collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_bound(spark, sf):
    root = data_root(sf)
    con = duck(root)
    values = {}
    for y, m, q in con.execute(
        "SELECT nu_ano_censo, tp_modalidade_ensino, qt_mat FROM census_courses "
        "WHERE nu_ano_censo IN ('2020','2021','2022','2023','2024') AND qt_mat IS NOT NULL"
    ).fetchall():
        values.setdefault((y, m), []).append(q)
    got = {(r.nu_ano_censo, r.tp_modalidade_ensino): r for r in jobs.approx_enrollment_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        assert got[k].n_rows == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (k, q, v)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ownership_components_match_union_find(spark, sf):
    root = data_root(sf)
    con = duck(root)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for c, tax, ent in con.execute(
        "SELECT cod_ies, regexp_replace(company_tax_id, '[^0-9]', '', 'g'), cod_mantenedora FROM registry_snapshots"
    ).fetchall():
        parent.setdefault(c, c)
        for k in ([("t", tax)] if tax else []) + ([("m", ent)] if ent is not None else []):
            keys.setdefault(k, []).append(c)
    for c, g in con.execute("SELECT cod_ies, group_code FROM group_membership").fetchall():
        parent.setdefault(c, c)
        if g is not None:
            keys.setdefault(("g", g), []).append(c)
    for members in keys.values():
        for x in members[1:]:
            a, b = find(members[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {c: find(c) for c in parent}
    size = {}
    for r in roots.values():
        size[r] = size.get(r, 0) + 1
    got = {r.cod_ies: (r.component_id, r.component_size) for r in jobs.ownership_components(spark, root).collect()}
    assert got == {c: (r, size[r]) for c, r in roots.items()}


def _built_features(spark, n=400, seed=3):
    # Made-up institutions: customers are larger, more often scored and better rated.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = float(i % 2)
        base = [rng.normal(7 + 1.5 * label, 0.7), rng.normal(0.05 * label, 0.1), rng.uniform(0, 1), rng.normal(0, 0.1),
                rng.uniform(0, 1), rng.normal(0, 0.1),
                rng.normal(3 + label, 0.5), float(rng.integers(1, 4)), rng.normal(2.5 + 0.8 * label, 0.4), 1.0,
                rng.normal(0, 0.2), rng.normal(4 + label, 0.5)]
        rows.append((i, label, *[float(x) for x in base]))
    return spark.createDataFrame(rows, "cod_ies long, label double, " + ", ".join(f"{f} double" for f in models.FEATURES))


def test_classifier_held_out_accuracy(spark):
    data = _built_features(spark)
    train, test = data.where(F.col("cod_ies") % 5 != 0), data.where(F.col("cod_ies") % 5 == 0)
    scored = models.predict_probability(models.fit_classifier(train, "label"), test, "p").collect()
    accuracy = sum((r.p >= 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    assert accuracy >= 0.85


def test_classifier_scores_after_an_observed_query(spark):
    # Every published table is counted by an observation, so models are often used in such a session.
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    assert counted.get == {"n": 3}
    data = _built_features(spark, n=60)
    model = models.fit_classifier(data, "label")
    scored = models.predict_probability(model, data, "p")
    assert scored.columns == [*data.columns, "p"]
    got = {r.cod_ies: r.p for r in scored.collect()}
    *prepare, classifier = model.stages
    for stage in prepare:
        data = stage.transform(data)
    for r in data.collect():
        assert abs(got[r.cod_ies] - classifier.predictProbability(r["_features"])[1]) < 1e-12


def test_unseen_scores_follow_the_positive_status(spark):
    # Never-customers that look like customers must lead the list: with the labels swapped they would trail it.
    status = F.when((F.col("label") == 1) & (F.col("cod_ies") % 5 != 1), "ACTIVE").otherwise("NEVER")
    data = _built_features(spark).withColumn("vendor_customer_status", status)
    ranked = models._scored_unseen(data.drop("label"), "ACTIVE", "NEVER", "propensity").orderBy("rank").collect()
    lookalikes = {i for i in range(400) if i % 2 == 1 and i % 5 == 1}
    assert len(ranked) == 240 and len(lookalikes & {r.cod_ies for r in ranked[:50]}) >= 30
    alone = models._scored_unseen(data.where("vendor_customer_status = 'NEVER'"), "ACTIVE", "NEVER", "propensity").collect()
    assert len(alone) == 240 and all(r.propensity is None and r["rank"] is None for r in alone)


def test_propensity_and_churn_rank_the_right_institutions(spark, sf001):
    for job, col in ((jobs.customer_propensity, "propensity"), (jobs.renewal_churn_model, "churn_probability")):
        out = job(spark, sf001).collect()
        assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
        assert all(0.0 <= r[col] <= 1.0 for r in out)
        assert len({r.cod_ies for r in out}) == len(out)
    never = duck(sf001).execute(
        "SELECT count(DISTINCT cod_ies) FROM census_institutions WHERE nu_ano_censo = '2024'"
    ).fetchone()[0]
    assert len(jobs.customer_propensity(spark, sf001).collect()) <= never
