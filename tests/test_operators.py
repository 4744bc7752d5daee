"""Operators against brute-force versions on small built inputs, and scalar-function properties."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edumart.functions.columns import normalize_tax_id, tax_id_join_key
from edumart.operators.graph import connected_components
from edumart.operators.relational import global_row_number, lookup_join, previous_year_values
from edumart.operators.similarity import top_k_cosine
from edumart.plans.checks import tax_id_format
from edumart.plans.models import enrollment_forecast


def test_connected_components_match_union_find(spark):
    # A chain 1-2-3 through two keys, a star on key "s", an isolated node, a node on a key of its own.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (10, "s"), (11, "s"), (12, "s"), (20, "z")]
    nodes = [1, 2, 3, 10, 11, 12, 20, 30]
    comp = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, key string"),
    )
    got = {r.node: r.component for r in comp.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10, 20: 20, 30: 30}


def test_connected_components_on_a_long_chain(spark):
    # 0-1-2-...-63 linked pairwise through keys, plus a second chain 100..131.
    edges = [(i, f"k{i}") for i in range(64)] + [(i + 1, f"k{i}") for i in range(63)]
    edges += [(100 + i, f"m{i}") for i in range(32)] + [(101 + i, f"m{i}") for i in range(31)]
    nodes = sorted({n for n, _ in edges})
    comp = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, key string"),
        max_rounds=15,
    )
    got = {r.node: r.component for r in comp.collect()}
    assert got == {n: (0 if n < 100 else 100) for n in nodes}


def test_top_k_cosine_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    items = list(range(1, 41))
    dims = ["a", "b", "c", "d"]
    rows = [(i, d, float(rng.integers(0, 4))) for i in items for d in dims]
    rows = [r for r in rows if r[2] > 0]
    vec = {i: np.array([sum(w for j, d2, w in rows if j == i and d2 == d) for d in dims]) for i in items}
    vec = {i: v for i, v in vec.items() if v.any()}
    got = top_k_cosine(spark.createDataFrame([r for r in rows if r[0] in vec], "item long, dim string, weight double"), k=3, block_size=7)
    got = {(r.item, r.rank): r.neighbor for r in got.collect()}
    for i, v in vec.items():
        sims = sorted(
            ((-round(float(v @ w / (np.linalg.norm(v) * np.linalg.norm(w))), 12), j) for j, w in vec.items() if j != i)
        )[:3]
        assert [got[(i, k)] for k in (1, 2, 3)] == [j for _, j in sims]


def test_forecast_matches_least_squares(spark):
    # Made-up history with a gap year and a one-year series.
    rows = [(1, "01", "2015", 10), (1, "01", "2016", 14), (1, "01", "2018", 25), (1, "02", "2020", 7), (2, "01", "2019", None)]
    df = spark.createDataFrame(rows, "cod_ies long, co_cine_area_geral string, nu_ano_censo string, qt_mat long")
    out = {(r.cod_ies, r.co_cine_area_geral): r for r in enrollment_forecast(df).collect()}
    slope, intercept = np.polyfit([15, 16, 18], [10, 14, 25], 1)
    r = out[(1, "01")]
    assert math.isclose(r.slope, slope) and math.isclose(r.forecast, intercept + slope * 19)
    assert r.forecast_year == "2019" and r.last_enrollment == 25
    assert out[(1, "02")].forecast == 7.0 and out[(2, "01")].forecast == 0.0


def test_previous_year_never_steps_over_a_gap(spark):
    df = spark.createDataFrame([("x", "2020", 1), ("x", "2021", 2), ("x", "2023", 4), (None, "2022", 9), (None, "2023", 8)], "s string, nu_ano_censo string, v long")
    got = {(r.s, r.nu_ano_censo): r.prev for r in previous_year_values(df, ["s"], {"prev": "v"}).collect()}
    assert got == {("x", "2020"): None, ("x", "2021"): 1, ("x", "2023"): None, (None, "2022"): None, (None, "2023"): 9}


def test_lookup_join_keeps_null_keys_and_multiplies_repeats(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v long")
    got = sorted((r.id, r.v) for r in lookup_join(left, right, ["k"]).collect())
    assert got == [(1, 1), (1, 2), (2, None), (3, None)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789./- abc٣", max_size=20)), min_size=1, max_size=8))
def test_tax_id_normalization_is_idempotent_and_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        normalize_tax_id("t").alias("n"), normalize_tax_id(normalize_tax_id("t")).alias("nn"), tax_id_join_key("t").alias("k")
    ).collect()
    for v, r in zip(values, rows):
        assert r.n == r.nn
        assert r.k is not None
        assert (r.n is None) == (v is None)
        assert r.k == "".join(ch for ch in (v or "") if ch in "0123456789")


def test_tax_id_formats(spark):
    # Made-up ids, one per format.
    cases = {
        "12345678000199": "digits14",
        "12.345.678/0001-99": "formatted",
        " 12345678000199 ": "padded",
        "12.345": "other_digits",
        "n/a": "no_digits",
        None: "null",
        "12345678000199\n": "other_digits",
    }
    df = spark.createDataFrame([(k,) for k in cases], "company_tax_id string")
    got = {r.company_tax_id: r.f for r in df.select("company_tax_id", tax_id_format("company_tax_id").alias("f")).collect()}
    assert got == cases


def test_no_cartesian_products_in_the_marts(spark, sf0001):
    from edumart import jobs

    for name in ("market_institutions", "institution_360", "group_view", "municipality_coverage"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan, name


def test_year_filter_reaches_the_course_scan(spark, sf0001):
    from edumart import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = jobs.course_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [In(nu_ano_censo" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "qt_mat_fies" not in read_schema and "qt_mat" in read_schema



def test_global_row_number_matches_a_sort(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(rng.integers(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double")
    got = {r.id: r.rank for r in global_row_number(df, [F.col("score").desc(), F.col("id").asc()], partitions=7).collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_mart_scans_each_source_once(spark, sf0001):
    from edumart import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = jobs.market_institutions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for table in ("census_institutions", "registry_snapshots", "customer_contracts", "quality_index", "group_membership"):
        assert plan.count(f"{table}.parquet]") == 1, table
    assert plan.count("\n") < 120


def test_sales_questions_read_only_the_columns_they_use(spark, sf0001):
    import re

    from edumart import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = jobs.whitespace(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*census_institutions\.parquet", plan)
    assert scans and all(len(cols.split(",")) <= 3 for cols in scans), scans


def test_newest_load_analyses_read_few_course_columns(spark, sf0001):
    import re

    from edumart import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        for job in (jobs.market_evolution_by_state, jobs.institution_enrollment_history, jobs.enrollment_forecast):
            plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            for columns in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
                assert len(columns.split(",")) <= 8, (job.__name__, columns)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_hot_keys_are_spread_and_join_alike(spark):
    from edumart.operators.relational import split_join

    facts = spark.createDataFrame([(1, i) for i in range(500)] + [(k, 0) for k in range(2, 60)] + [(None, 1)], "k long, v long")
    lookup = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (99, "d"), (None, "e")], "k long, name string")
    joined = split_join(facts, lookup, ["k"], spread_by="v")
    assert joined.columns == ["k", "v", "name"]
    assert joined.exceptAll(facts.join(lookup, "k")).count() == 0 and joined.count() == 1002


def test_newest_rows_keep_whole_rows_of_a_file_table(spark, tmp_path):
    from edumart.operators.relational import newest_rows

    rows = [(1, 5, "old"), (1, 7, "new"), (1, 7, "new"), (2, None, "only"), (2, None, "only"), (3, None, "none"), (3, 1, "timed"), (None, 1, "x"), (None, 2, "y")]
    spark.createDataFrame(rows, "k long, t long, text string").repartition(4).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(map(tuple, newest_rows(table, ["k"], "t").collect()), key=str) == sorted([(1, 7, "new"), (2, None, "only"), (3, 1, "timed"), (None, 2, "y")], key=str)
