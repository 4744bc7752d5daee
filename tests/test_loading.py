"""Loading editions: stacking by name, validation and quarantine, versioned replacement."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edumart.plans import load
from edumart.schemas import INSTITUTION_SCHEMA, QUALITY_SCHEMA
from edumart.sources.files import read_yearly_editions, validate_landing
from edumart.sources.publish import current_version, publish, read_published

HEADER = "nu_ano_censo,cod_ies,nome_ies,qt_doc_exe,in_catalogo_online,inserted_at"


def write_text(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def editions(tmp_path):
    # Made-up editions: the second reorders its header and adds a column; one count is not a number.
    a = write_text(
        tmp_path / "e2022.csv",
        HEADER + "\n2022,0042,\"  Faculdade São João \",10,1,2023-05-01T00:00:00.123456Z\n2022,7,\"Escola, \"\"Norte\"\"\",3,0,2023-05-01T00:00:00Z\n",
    )
    b = write_text(
        tmp_path / "e2023.csv",
        "cod_ies,nu_ano_censo,qt_doc_exe,nome_ies,inserted_at,in_catalogo_online,qt_tec_total\n"
        "42,2023,12,Faculdade São João,2024-05-01T00:00:00Z,true,5\n"
        "8,2023,\"3,5\",Instituto,2024-05-01T00:00:00Z,false,1\n",
    )
    return [str(a), str(b)]


def test_editions_stack_by_name_and_quarantine_bad_values(spark, editions):
    stacked = read_yearly_editions(spark, editions, "csv")
    clean, rejected = validate_landing(stacked, INSTITUTION_SCHEMA, required=["nu_ano_censo", "cod_ies"])
    rows = {(r.cod_ies, r.nu_ano_censo): r for r in clean.collect()}
    assert set(rows) == {(42, "2022"), (7, "2022"), (42, "2023")}
    assert rows[(42, "2022")].nome_ies == "  Faculdade São João "
    assert rows[(7, "2022")].nome_ies == 'Escola, "Norte"'
    assert rows[(42, "2022")].inserted_at.microsecond == 123456
    assert rows[(42, "2023")].qt_tec_total == 5 and rows[(42, "2022")].qt_tec_total is None
    assert rows[(42, "2022")].in_catalogo_online is True and rows[(7, "2022")].in_catalogo_online is False
    bad = rejected.collect()
    assert [(r.cod_ies, r.rejected_column) for r in bad] == [("8", "qt_doc_exe")]
    assert clean.columns == [f.name for f in INSTITUTION_SCHEMA.fields]


def test_missing_required_column_raises_before_writing(spark, tmp_path):
    path = write_text(tmp_path / "e.csv", "cod_ies,nome_ies\n1,x\n")
    with pytest.raises(ValueError, match="nu_ano_censo"):
        validate_landing(read_yearly_editions(spark, [str(path)], "csv"), INSTITUTION_SCHEMA)


def test_latin1_editions(spark, tmp_path):
    path = write_text(tmp_path / "e.csv", "nu_ano_censo,cod_ies,nome_ies\n2024,1,Associação Educacional\n", "iso-8859-1")
    df = read_yearly_editions(spark, [str(path)], "csv", options={"encoding": "ISO-8859-1"})
    assert df.first().nome_ies == "Associação Educacional"


def test_refresh_replaces_the_table_and_a_failed_load_keeps_the_old_one(spark, editions, tmp_path):
    landing = str(tmp_path / "landing")
    load.refresh_domain(spark, "institutions", editions, landing, fmt="csv")
    first = load.read_landing(spark, landing, "institutions")
    assert first.count() == 3
    assert dict(first.dtypes)["nu_ano_censo"] == "string"
    # Loading twice gives the same table.
    load.refresh_domain(spark, "institutions", editions, landing, fmt="csv")
    again = load.read_landing(spark, landing, "institutions")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    # A reload without the 2022 edition drops that year entirely.
    load.refresh_domain(spark, "institutions", editions[1:], landing, fmt="csv")
    assert {r.nu_ano_censo for r in load.read_landing(spark, landing, "institutions").collect()} == {"2023"}
    before = current_version(spark, f"{landing}/census_institutions")
    broken = write_text(tmp_path / "broken.csv", "cod_ies,nome_ies\n1,x\n")
    with pytest.raises(ValueError):
        load.refresh_domain(spark, "institutions", [str(broken)], landing, fmt="csv")
    assert current_version(spark, f"{landing}/census_institutions") == before
    assert load.read_landing(spark, landing, "institutions").count() == 1  # the 2023 row with "3,5" is quarantined


def test_uncommitted_version_is_never_read(spark, tmp_path):
    target = str(tmp_path / "t")
    publish(spark.range(3), target)
    # A version folder without its commit marker, as a crashed writer would leave it.
    os.makedirs(os.path.join(target, "v=99999999T999999999999999-deadbeef"))
    assert read_published(spark, target).count() == 3


def test_extra_course_columns_pass_through(spark, tmp_path):
    from edumart.schemas import COURSE_SCHEMA

    src = str(tmp_path / "courses.parquet")
    row = {f.name: None for f in COURSE_SCHEMA.fields}
    row.update({"cod_ies": 1, "co_curso": 2, "nu_ano_censo": "2024", "qt_mat": 5})
    df = spark.createDataFrame([tuple(row.values())], COURSE_SCHEMA).withColumn("qt_new_measure", F.lit(7).cast("bigint"))
    df.write.parquet(src)
    landing = str(tmp_path / "landing")
    load.refresh_domain(spark, "courses", [src], landing, fmt="parquet")
    out = load.read_landing(spark, landing, "courses")
    assert out.columns[-1] == "qt_new_measure" and out.first().qt_new_measure == 7
    assert out.columns[: len(COURSE_SCHEMA.fields)] == [f.name for f in COURSE_SCHEMA.fields]


def test_absent_landing_table_reads_empty_when_allowed(spark, tmp_path):
    from edumart.sources.tables import scan_landing

    df = scan_landing(spark, str(tmp_path), "quality_index", missing_ok=True)
    assert df.count() == 0 and [f.name for f in df.schema.fields] == [f.name for f in QUALITY_SCHEMA.fields]
    with pytest.raises(Exception):
        scan_landing(spark, str(tmp_path), "quality_index").count()


def test_editions_without_load_time_are_stamped(spark, tmp_path):
    import datetime as dt

    path = write_text(tmp_path / "e.csv", "nu_ano_censo,cod_ies\n2024,1\n")
    stamp = dt.datetime(2025, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    landing = str(tmp_path / "landing")
    load.refresh_domain(spark, "institutions", [str(path)], landing, fmt="csv", loaded_at=stamp)
    row = load.read_landing(spark, landing, "institutions").first()
    assert row.inserted_at.replace(tzinfo=dt.timezone.utc) == stamp


def test_an_edition_with_a_badly_typed_column_loses_only_its_bad_rows(spark, tmp_path):
    # Made-up editions: the second stores the index band as text, once not a number.
    columns = "cod_ies long, ano_igc string, igc_continuo double, "
    spark.createDataFrame([(1, "2022", 2.5, 3)], columns + "igc_faixa long").write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([(1, "2023", 2.6, "3"), (2, "2023", 1.5, "SC")], columns + "igc_faixa string").write.parquet(str(tmp_path / "b"))
    landing = str(tmp_path / "landing")
    result = load.refresh_domain(spark, "quality", [str(tmp_path / "a"), str(tmp_path / "b")], landing, fmt="parquet")
    rows = load.read_landing(spark, landing, "quality").collect()
    assert {(r.cod_ies, r.ano_igc, r.igc_continuo, r.igc_faixa) for r in rows} == {(1, "2022", 2.5, 3), (1, "2023", 2.6, 3)}
    assert [(r.cod_ies, r.rejected_column) for r in spark.read.parquet(result.rejected_path).collect()] == [("2", "igc_faixa")]


def test_a_failed_rebuild_keeps_the_whole_previous_release(spark, sf0001, tmp_path, monkeypatch):
    from edumart.plans import marts
    from edumart.sources.tables import Inputs

    curated = str(tmp_path / "curated")
    load.rebuild_curated_layer(spark, Inputs(spark, sf0001), curated, "2023")
    before = current_version(spark, curated)
    years = {r.nu_ano_censo for r in load.read_mart(spark, curated, "market_courses").select("nu_ano_censo").distinct().collect()}
    assert years == {"2019", "2020", "2021", "2022", "2023"}

    real = marts.market_courses
    monkeypatch.setattr(marts, "market_courses", lambda *a: real(*a).withColumn("qt_mat", F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        load.rebuild_curated_layer(spark, Inputs(spark, sf0001), curated)
    assert current_version(spark, curated) == before


def test_rows_stored_with_their_types_are_not_read_again_for_rejects(spark, tmp_path):
    typed = T.StructType.fromDDL("cod_ies long, nome string")
    spark.createDataFrame([(1, "a"), (None, None)], typed).write.parquet(str(tmp_path / "typed"))
    clean, rejected = validate_landing(spark.read.parquet(str(tmp_path / "typed")), typed)
    assert {tuple(r) for r in clean.collect()} == {(1, "a"), (None, None)}
    assert rejected.inputFiles() == [] and rejected.count() == 0
    # The rejected frame looks as it does where a value can fail.
    text = spark.createDataFrame([("x", "a")], "cod_ies string, nome string")
    assert rejected.dtypes == validate_landing(text, typed)[1].dtypes
