"""The sales leads of a year: which years of the course mart count, and which are read."""

import pytest

from edumart.plans import sales

INSTITUTIONS = "cod_ies long, nu_ano_censo string, vendor_customer_status string, igc_continuo double, situacao_ies string"
COURSES = "cod_ies long, co_curso long, nu_ano_censo string, qt_mat long"


@pytest.fixture(scope="module")
def institutions(spark):
    rows = [(i, "2023", status, 2.5, " ativa ") for i, status in enumerate(("ACTIVE", "ACTIVE", "NEVER", "INACTIVE", "ACTIVE"), 1)]
    return spark.createDataFrame([*rows, (6, "2022", "ACTIVE", None, None)], INSTITUTIONS)


@pytest.fixture(scope="module")
def courses(spark):
    return spark.createDataFrame(
        [
            (1, 10, "2022", 20), (1, 10, "2023", 15), (1, 10, "2023", 15),  # repeats add up, so this course grows
            (2, 20, "2021", 5), (2, 20, "2023", 50),  # no growth over a gap
            (3, 30, "2023", 60), (3, 31, "2023", 40), (3, None, "2023", None), (3, 30, None, 900), (3, 30, "2024", 1),
            (5, 50, "2022", None), (5, 50, "2023", 7), (5, None, "2022", 1), (5, None, "2023", 2), (6, 60, "2022", 9),
        ],
        COURSES,
    )


def test_growth_comes_from_the_year_before(institutions, courses):
    found = {r.cod_ies: (r.enrollment, r.growing_courses, r.lead) for r in sales.sales_leads(institutions, courses, "2023").collect()}
    assert found == {1: (30, 1, "cross_sell"), 2: (50, 0, None), 3: (100, 0, "whitespace"), 4: (None, 0, "renewal_risk"), 5: (9, 1, "cross_sell")}


def test_reads_only_the_years_that_it_compares(spark, institutions, courses, tmp_path):
    courses.write.partitionBy("nu_ano_censo").parquet(str(tmp_path / "courses"))
    mart = spark.read.schema(COURSES).parquet(str(tmp_path / "courses"))
    leads = sales.sales_leads(institutions, mart, "2023")
    assert sorted(map(tuple, leads.collect())) == sorted(map(tuple, sales.sales_leads(institutions, courses, "2023").collect()))
    filters = leads._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "2022" in filters and "2023" in filters
