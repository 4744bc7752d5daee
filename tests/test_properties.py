"""Laws of the model on the given tables: row counts kept, sums kept, input order irrelevant."""

import pytest
from pyspark.sql import functions as F

from edumart import jobs
from edumart.model import Model
from edumart.plans import marts, overlay, staging

from .conftest import data_root


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_staging_keeps_every_census_row(spark, sf):
    root = data_root(sf)
    m = Model(spark, root)
    assert m.staged_institutions.count() == m.raw.institutions.count()
    assert jobs.stage_courses(spark, root).count() == m.raw.courses.count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_blend_keeps_primary_rows_and_sums(spark, sf):
    root = data_root(sf)
    m = Model(spark, root)
    blended = jobs.blend_course_measures(spark, root)
    assert blended.count() == m.market_institutions.count()

    def total(df, c):
        return df.agg(F.sum(c)).first()[0]

    assert total(blended, "qt_doc_exe") == total(m.market_institutions, "qt_doc_exe")
    # Each distinct institution-year carries exactly the course sum of its keys.
    keys = ["cod_ies", "nu_ano_censo"]
    per_key = blended.select(*keys, "qt_mat").distinct()
    expected = m.market_courses.groupBy(*keys).agg(F.sum("qt_mat").alias("qt_mat"))
    assert same_rows(per_key.where(F.col("qt_mat").isNotNull()), expected.join(per_key.select(*keys), keys, "left_semi").where(F.col("qt_mat").isNotNull()))


def test_input_order_never_matters(spark):
    root = data_root("odd")
    raw = Model(spark, root).raw

    def shuffled(df, seed):
        return df.orderBy(F.rand(seed)).repartition(5)

    def mart(reorder):
        staged = staging.stage_institutions(reorder(raw.institutions, 1), reorder(raw.registry, 2))
        return marts.market_institutions(
            staged,
            overlay.customer_status(reorder(raw.contracts, 3)),
            staging.institution_quality_index(reorder(raw.quality, 4)),
            overlay.group_cluster_lookup(reorder(raw.group_clusters, 5)),
            overlay.holding_cluster_lookup(reorder(raw.holding_clusters, 6)),
            reorder(raw.membership, 7),
        )

    assert same_rows(mart(lambda df, _: df), mart(shuffled))
    assert same_rows(staging.course_latest_load(raw.courses), staging.course_latest_load(shuffled(raw.courses, 9)))
