"""Publishing: manifests, the gate before a release, and the yearly release as a whole.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from edumart.plans import load, release
from edumart.sources.files import validate_landing
from edumart.schemas import INSTITUTION_SCHEMA
from edumart.sources.publish import current_version, publish, read_manifest, read_published
from edumart.sources.tables import Inputs

from .fixtures import base_tables, write_root

INSTITUTIONS = "cod_ies long, nu_ano_censo string, name string"
COURSES = "cod_ies long, nu_ano_censo string, co_curso long"


def test_a_manifest_describes_a_published_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2019", "a"), (2, "2024", "b"), (3, None, "c")], INSTITUTIONS)
    path = publish(rows, str(tmp_path), ["nu_ano_censo"])
    manifest = read_manifest(spark, path)
    assert (manifest["n_rows"], manifest["first_nu_ano_censo"], manifest["last_nu_ano_censo"]) == (3, "2019", "2024")
    back = read_published(spark, str(tmp_path))
    assert back.schema == rows.schema and back.exceptAll(rows).count() == 0


def test_courses_that_lie_by_year_are_landed_without_a_shuffle(spark, tmp_path):
    courses = Inputs(spark, write_root(spark, str(tmp_path / "raw"), base_tables())).courses
    editions = {year: str(tmp_path / year) for year in ("2023", "2024")}
    for year, path in editions.items():
        courses.where(F.col("nu_ano_censo") == year).write.parquet(path)
    landing, seen = str(tmp_path / "landing"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(landing, "course load")
    try:
        load.refresh_domain(spark, "courses", editions, landing, fmt="parquet")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A job that reads a shuffle has a stage for each of its sides.
    assert max(len(seen.getJobInfo(job).stageIds) for job in seen.getJobIdsForGroup(landing)) == 1
    landed, given = load.read_landing(spark, landing, "courses"), courses.where(F.col("nu_ano_censo").isin(*editions))
    assert landed.count() == given.count() > 0 and landed.exceptAll(given.select(*landed.columns)).isEmpty()


def test_only_unambiguous_keys_are_published(spark, tmp_path):
    institutions = spark.createDataFrame([(1, "2024", "a"), (1, "2024", "a"), (2, "2024", "x"), (2, "2024", "y"), (3, None, "c")], INSTITUTIONS)
    courses = spark.createDataFrame([(1, "2024", 10), (1, "2024", 11), (2, "2024", 20), (4, "2024", 40)], COURSES)
    verdicts = {(r.cod_ies, r.n_institution_rows, r.n_courses): r.verdict for r in release.gated_release(institutions, courses, str(tmp_path)).collect()}
    assert verdicts == {(1, 1, 2): "published", (2, 2, 1): "ambiguous", (3, 1, 0): "no_year", (4, 0, 1): "no_institution"}
    tables = {name: {tuple(r) for r in read_published(spark, str(tmp_path), table=name).collect()} for name in (*release.RELEASED, "held_back_institutions", "held_back_courses")}
    assert tables == {
        "market_institutions": {(1, "2024", "a")}, "market_courses": {(1, "2024", 10), (1, "2024", 11)},
        "held_back_institutions": {(2, "2024", "x", "ambiguous"), (2, "2024", "y", "ambiguous"), (3, None, "c", "no_year")},
        "held_back_courses": {(2, "2024", 20, "ambiguous"), (4, "2024", 40, "no_institution")},
    }


def test_a_release_that_breaks_its_contract_is_held_back(spark, tmp_path):
    institutions = spark.createDataFrame([(1, "2024", "a")], INSTITUTIONS)
    good = spark.createDataFrame([(1, "2024", 10)], COURSES)
    release.gated_release(institutions, good, str(tmp_path))
    before = current_version(spark, str(tmp_path))
    with pytest.raises(release.ReleaseHeldBack, match="repeated courses"):
        release.gated_release(institutions, good.union(good), str(tmp_path))
    assert current_version(spark, str(tmp_path)) == before
    assert read_published(spark, str(tmp_path), table="market_courses").count() == 1


def test_a_failed_release_leaves_the_one_before_readable(spark, tmp_path):
    root = write_root(spark, str(tmp_path / "raw"), base_tables())
    raw, landing, curated = Inputs(spark, root), str(tmp_path / "landing"), str(tmp_path / "curated")
    deliveries = {d: ([f"{root}/{load.DOMAINS[d].table}.parquet"], "parquet") for d in load.DOMAINS}
    release.yearly_release(spark, deliveries, root, landing, curated, "2023")
    assert {r.nu_ano_censo for r in load.read_mart(spark, curated, "market_institutions").collect()} == {"2019", "2023", None}
    before, landed = current_version(spark, curated), current_version(spark, f"{landing}/quality_index")
    broken = deliveries | {"registry": ([f"{root}/missing.parquet"], "parquet")}
    with pytest.raises(ExceptionGroup):
        release.yearly_release(spark, broken, root, landing, curated, "2024")
    assert current_version(spark, curated) == before and current_version(spark, f"{landing}/quality_index") != landed
    release.yearly_release(spark, deliveries, root, landing, curated, "2024")
    assert {r.nu_ano_censo for r in load.read_mart(spark, curated, "market_institutions").collect()} == {"2023", "2024", None}
    assert load.read_landing(spark, landing, "institutions").count() == raw.institutions.count()


def test_badly_typed_edition_rows_are_named(spark):
    # Each row breaks one declared type.
    rows = [("2024", "1", "12,5", "true"), ("2024", "2", "7", "maybe"), ("2024", "x3", "7", "false"), ("2024", "4", "7", "0")]
    text = spark.createDataFrame(rows, "nu_ano_censo string, cod_ies string, qt_doc_exe string, in_catalogo_online string")
    clean, rejected = validate_landing(text, INSTITUTION_SCHEMA, required=["cod_ies"])
    assert {r.cod_ies: r.rejected_column for r in rejected.collect()} == {"1": "qt_doc_exe", "2": "in_catalogo_online", "x3": "cod_ies"}
    assert [r.cod_ies for r in clean.collect()] == [4]
