"""Edge cases of the model on hand-built rows: snapshot picks, key matching, gating, blend laws."""

import copy

import pytest
from pyspark.sql import functions as F

from edumart import jobs
from edumart.model import Model
from edumart.plans import checks, marts, overlay, sales, staging

from .fixtures import base_tables, ts, write_root


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_root(spark, str(tmp_path_factory.mktemp("edge")), base_tables())


def variant(spark, tmp_path_factory, change):
    tables = copy.deepcopy(base_tables())
    change(tables)
    return write_root(spark, str(tmp_path_factory.mktemp("variant")), tables)


def by_key(df, *cols):
    return {(r.cod_ies, r.nu_ano_censo): tuple(r[c] for c in cols) for r in df.collect()}


def test_market_institutions_rows(spark, root):
    mi = jobs.market_institutions(spark, root)
    got = by_key(mi, "vendor_customer_status", "cluster_grupo", "cluster_mant", "igc_faixa")
    assert got == {
        (1, "2023"): ("NEVER", "A", None, 4),
        (1, "2024"): ("ACTIVE", "A", "H1", None),
        (2, "2024"): ("INACTIVE", None, None, None),
        (3, "2024"): ("NEVER", "A", None, None),
        (4, "2024"): ("NEVER", None, None, None),
        (5, "2024"): ("ACTIVE", None, "H1", None),
        (6, "2024"): ("NEVER", None, None, None),
        (7, None): ("NEVER", None, None, None),
        (8, "2024"): ("INACTIVE", None, None, None),
    }
    assert mi.count() == 9
    assert len(mi.columns) == 49 and "sg_ies" not in mi.columns


def test_registry_columns_only_on_current_year(spark, root):
    staged = jobs.stage_institutions(spark, root)
    rows = {(r.cod_ies, r.nu_ano_censo): r for r in staged.collect()}
    assert staged.count() == 10
    assert rows[(1, "2024")].company_tax_id == "11.111.111/0001-11"
    assert rows[(1, "2023")].company_tax_id is None and rows[(1, "2019")].situacao_ies is None
    assert rows[(3, "2024")].company_tax_id == "03.333.333/0001-33"
    assert rows[(7, None)].company_tax_id is None
    assert 9 not in {k[0] for k in rows}


def test_customer_status_never_emits_never(spark, root):
    st = {r.company_tax_id: r.vendor_customer_status for r in jobs.customer_status(spark, root).collect()}
    assert st == {"11111111000111": "ACTIVE", "22222222000122": "INACTIVE", "88888888000188": "INACTIVE", None: "ACTIVE"}


def test_course_mart_drops_null_and_old_years(spark, root):
    assert jobs.market_courses(spark, root).count() == 8


def test_blend_keeps_primary_rows_and_sums(spark, root):
    b = jobs.blend_course_measures(spark, root)
    assert b.count() == 9
    assert b.agg(F.sum("qt_doc_exe")).first()[0] == 90
    assert by_key(b, "qt_mat")[(1, "2024")] == (200,)
    assert by_key(b, "course_rows")[(7, None)] == (None,)


def test_whitespace_and_renewal_risk(spark, root):
    assert [r.cod_ies for r in jobs.whitespace(spark, root).collect()] == [3]
    assert [(r.cod_ies, r.enrollment) for r in jobs.renewal_risk(spark, root).collect()] == [(2, 80)]


def test_cross_sell_needs_the_immediately_preceding_year(spark, root):
    rows = [(r.cod_ies, r.co_curso, r.growth) for r in jobs.cross_sell(spark, root).collect()]
    assert rows == [(1, 10, 0.5)]


def test_sibling_status(spark, root):
    got = by_key(jobs.sibling_customer_status(spark, root), "group_customer_status")
    assert got[(3, "2024")] == ("ACTIVE",)
    assert got[(4, "2024")] == ("NEVER",) and got[(6, "2024")] == ("NEVER",)
    assert got[(8, "2024")] == ("INACTIVE",)


def test_blend_violations(spark, root):
    rows = [(r.cod_ies, r.nu_ano_censo, r.n_course_rows) for r in jobs.blend_violations(spark, root).collect()]
    assert rows == [(1, "2022", 1)]


def test_blend_contract_fails_on_type_mismatch(spark, root):
    m = Model(spark, root)
    bad = m.market_courses.withColumn("nu_ano_censo", F.col("nu_ano_censo").cast("int"))
    with pytest.raises(TypeError):
        checks.blend_violations(m.market_institutions, bad)
    with pytest.raises(ValueError):
        checks.blend_violations(m.market_institutions, m.market_courses.drop("cod_ies"))


def test_blank_contract_id_matches_rows_without_tax_id(spark, tmp_path_factory):
    r = variant(spark, tmp_path_factory, lambda t: t["customer_contracts"].append({"company_tax_id": "n/a", "contract_status": "VIGENTE"}))
    got = by_key(jobs.market_institutions(spark, r), "vendor_customer_status")
    for key in [(1, "2023"), (4, "2024"), (6, "2024"), (7, None)]:
        assert got[key] == ("ACTIVE",)
    safe = by_key(jobs.market_institutions_safe_keys(spark, r), "vendor_customer_status")
    for key in [(1, "2023"), (4, "2024"), (6, "2024"), (7, None)]:
        assert safe[key] == ("NEVER",)


def test_safe_keys_normalize_holding_ids(spark, root):
    assert by_key(jobs.market_institutions_safe_keys(spark, root), "cluster_mant")[(2, "2024")] == ("H2",)


def test_repeated_lookup_rows_multiply_and_are_reported(spark, tmp_path_factory):
    r = variant(spark, tmp_path_factory, lambda t: t["quality_index"].append(dict(t["quality_index"][1])))
    assert jobs.market_institutions(spark, r).count() == 10
    v = {(x.table_name, x.key_value): x.problem for x in jobs.grain_violations(spark, r).collect()}
    assert v[("quality_index", "1|2023")] == "repeated"
    assert v[("customer_contracts", "NULL")] == "null"


def test_tied_snapshots_pick_one_row_for_any_order(spark, tmp_path_factory):
    def tie(t):
        t["registry_snapshots"].append(
            {"cod_ies": 2, "company_tax_id": "22.222.222/0001-22", "situacao_ies": "Ativa", "inserted_at": ts("2024-06-01")}
        )

    r = variant(spark, tmp_path_factory, tie)
    reg = Model(spark, r).raw.registry
    picks = set()
    for df in (reg, reg.orderBy(F.rand(1)), reg.repartition(3).orderBy(F.col("company_tax_id").desc())):
        cur = staging.current_registry(df).where("cod_ies = 2").collect()
        assert len(cur) == 1
        picks.add(cur[0].company_tax_id)
    assert len(picks) == 1
    ties = {x.cod_ies: (x.n_tied, x.n_distinct) for x in jobs.snapshot_ties(spark, r).collect()}
    assert ties == {2: (2, 2)}


def test_without_group_sheet_group_columns_are_null(spark, root):
    m = Model(spark, root)
    mi = marts.market_institutions(
        m.staged_institutions,
        m.customer_status,
        staging.institution_quality_index(m.raw.quality),
        overlay.group_cluster_lookup(m.raw.group_clusters),
        overlay.holding_cluster_lookup(m.raw.holding_clusters),
        None,
    )
    assert mi.where(F.col("group_code").isNotNull() | F.col("cluster_grupo").isNotNull()).count() == 0
    assert mi.count() == 9


def test_whitespace_top_n_orders_by_enrollment(spark, root):
    m = Model(spark, root)
    top = sales.whitespace(m.market_institutions, m.market_courses, min_enrollment=0, top_n=1).collect()
    assert [r.cod_ies for r in top] == [3]
