"""The command-line runner publishes a job's result as a new table version."""

import pytest

from edumart.__main__ import available_jobs, main
from edumart import jobs
from edumart.plans import load
from edumart.sources.publish import read_published
from edumart.sources.tables import Inputs


def test_runner_lists_every_job():
    names = available_jobs()
    assert {"whitespace", "market_institutions", "rebuild_curated_layer"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runner_publishes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "ws")
    main(["whitespace", sf0001, out])
    assert read_published(spark, out).columns == ["cod_ies", "enrollment", "has_tax_id"]
    with pytest.raises(SystemExit):
        main(["whitespace", sf0001])


def test_sales_jobs_take_a_year_and_published_marts(spark, sf0001, tmp_path):
    curated, out = str(tmp_path / "curated"), str(tmp_path / "ws")
    load.rebuild_curated_layer(spark, Inputs(spark, sf0001), curated, "2022")
    for job in (jobs.whitespace, jobs.group_view, jobs.institution_360):
        built, published = job(spark, sf0001, "2022"), job(spark, sf0001, "2022", curated)
        assert built.exceptAll(published).count() == 0 and built.count() == published.count() > 0
    main(["whitespace", sf0001, out, "--year", "2022", "--marts", curated])
    assert read_published(spark, out).count() == jobs.whitespace(spark, sf0001, "2022").count()
    with pytest.raises(SystemExit):
        main(["current_registry", sf0001, out, "--year", "2022"])
