"""Streams reach the batch result for any arrival order and survive restarts."""

import os

from pyspark.sql import functions as F

from edumart.plans import overlay, staging
from edumart.schemas import CONTRACTS_SCHEMA, COURSE_SCHEMA, REGISTRY_SCHEMA
from edumart.streaming import jobs as streams

from .fixtures import base_tables, ts


def _arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(query):
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()


def test_contract_status_stream_equals_batch_after_restarts(spark, tmp_path):
    rows = [(r["company_tax_id"], r["contract_status"]) for r in base_tables()["customer_contracts"]]
    src, tgt, ck = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ck")
    # Arrival in reverse order, one file per row, with a repeated row; a restart after each wave.
    waves = [rows[::-1][:3], rows[::-1][3:] + rows[:1]]
    n = 0
    for wave in waves:
        for row in wave:
            _arrive(spark, [row], CONTRACTS_SCHEMA, src, f"f{n:03d}")
            n += 1
        _run(streams.start_contract_status(spark, f"{src}/*", tgt, ck, max_files_per_trigger=1))
        streams.compact_contract_status(spark, tgt)
    got = {r.company_tax_id: r.vendor_customer_status for r in streams.current_contract_status(spark, tgt).collect()}
    want = {r.company_tax_id: r.vendor_customer_status for r in overlay.customer_status(spark.createDataFrame(rows, CONTRACTS_SCHEMA)).collect()}
    assert got == want


def _files_per_update(target):
    updates = os.path.join(target, "updates")
    return [sum(f.endswith(".parquet") for f in os.listdir(os.path.join(updates, u))) for u in os.listdir(updates)]


def test_a_batch_of_contracts_costs_only_its_own_rows(spark, tmp_path):
    src, tgt, ck = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ck")
    # Made-up tax ids, many enough to reach every shuffle partition.
    _arrive(spark, [(str(i), "VIGENTE" if i % 2 else None) for i in range(100)], CONTRACTS_SCHEMA, src, "a")
    _run(streams.start_contract_status(spark, f"{src}/*", tgt, ck))
    assert _files_per_update(tgt) == [1]
    assert not os.path.exists(os.path.join(ck, "state"))
    got = {r.company_tax_id: r.vendor_customer_status for r in streams.current_contract_status(spark, tgt).collect()}
    assert got == {str(i): "ACTIVE" if i % 2 else "INACTIVE" for i in range(100)}


def test_registry_stream_ignores_late_older_rows(spark, tmp_path):
    fields = [f.name for f in REGISTRY_SCHEMA.fields]
    rows = [tuple(r.get(f) for f in fields) for r in base_tables()["registry_snapshots"]]
    newest_first = sorted(rows, key=lambda r: (r[-1] is None, r[-1] or ts("1900-01-01")), reverse=True)
    src, tgt, ck = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ck")
    for i, wave in enumerate([newest_first[:4], newest_first[4:]]):
        _arrive(spark, wave, REGISTRY_SCHEMA, src, f"w{i}")
        _run(streams.start_registry_current(spark, f"{src}/*", tgt, ck))
        if i == 0:
            streams.compact_registry_current(spark, tgt)
    got = {r.cod_ies: r.company_tax_id for r in streams.current_registry_table(spark, tgt).collect()}
    want = {r.cod_ies: r.company_tax_id for r in staging.current_registry(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect()}
    assert got == want and got[1] == "11.111.111/0001-11"


def test_a_batch_of_registry_rows_costs_only_its_own_rows(spark, tmp_path):
    src, tgt, ck = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ck")
    base = {f.name: None for f in REGISTRY_SCHEMA.fields}
    # Made-up institutions, each exported twice.
    rows = [tuple(dict(base, cod_ies=i, sigla_ies=day, inserted_at=ts(day)).values()) for i in range(100) for day in ("2024-02-01", "2024-01-01")]
    _arrive(spark, rows, REGISTRY_SCHEMA, src, "a")
    _run(streams.start_registry_current(spark, f"{src}/*", tgt, ck))
    assert _files_per_update(tgt) == [1]
    assert not os.path.exists(os.path.join(ck, "state"))
    assert {(r.cod_ies, r.sigla_ies) for r in streams.current_registry_table(spark, tgt).collect()} == {(i, "2024-02-01") for i in range(100)}


def test_course_landing_lands_each_file_once(spark, tmp_path):
    base = {f.name: None for f in COURSE_SCHEMA.fields}
    rows = []
    for i, year in enumerate(["2023", "2024", None, "2024"]):
        r = dict(base, cod_ies=1, co_curso=i, nu_ano_censo=year, qt_mat=i * 10, inserted_at=ts("2025-01-01"))
        rows.append(tuple(r.values()))
    rows.append(rows[1])  # a repeated row stays repeated
    src, landing, ck = str(tmp_path / "src"), str(tmp_path / "landing"), str(tmp_path / "ck")
    _arrive(spark, rows[:2], COURSE_SCHEMA, src, "e1")
    _run(streams.start_course_landing(spark, f"{src}/*", landing, ck))
    _run(streams.start_course_landing(spark, f"{src}/*", landing, ck))  # restart with nothing new
    _arrive(spark, rows[2:], COURSE_SCHEMA, src, "e2")
    _run(streams.start_course_landing(spark, f"{src}/*", landing, ck))
    out = streams.read_course_landing(spark, landing)
    assert out.count() == 5
    assert out.where(F.col("nu_ano_censo").isNull()).count() == 1
    assert out.exceptAll(spark.createDataFrame(rows, COURSE_SCHEMA)).count() == 0


def _key_rows(spark, rows, kinds="cod_ies long, co_curso long, nu_ano_censo string, qt_mat string"):
    return spark.createDataFrame(rows, kinds).coalesce(1)


def test_a_badly_typed_course_file_loses_only_its_bad_rows(spark, tmp_path):
    # Made-up editions: counts as text, one with a decimal comma; one without course ids; one that isn't Parquet at all.
    src, landing, ck = tmp_path / "src", str(tmp_path / "landing"), str(tmp_path / "ck")
    _key_rows(spark, [(1, 10, "2024", "7"), (1, 11, "2024", "12,5"), (1, 12, "2023", None)]).write.parquet(str(src / "text"))
    _key_rows(spark, [(2, 20, "2024", 5)], "cod_ies long, co_curso long, nu_ano_censo string, qt_mat int").write.parquet(str(src / "numbers"))
    _key_rows(spark, [(3, "2024", "5")], "cod_ies long, nu_ano_censo string, qt_mat string").write.parquet(str(src / "nokey"))
    (src / "broken").mkdir()
    (src / "broken" / "part.parquet").write_bytes(b"cut off in transfer")
    _run(streams.start_course_landing(spark, f"{src}/*", landing, ck, max_files_per_trigger=2))
    landed = {(r.cod_ies, r.co_curso, r.nu_ano_censo, r.qt_mat) for r in streams.read_course_landing(spark, landing).collect()}
    assert landed == {(1, 10, "2024", 7), (1, 12, "2023", None), (2, 20, "2024", 5)}
    rejected = streams.read_rejected_courses(spark, landing).collect()
    assert {(r.cod_ies, r.rejected_column, r.qt_mat) for r in rejected if r.cod_ies} == {("1", "qt_mat", "12,5"), ("3", "co_curso", "5")}
    assert [r.source_file.endswith("broken/part.parquet") for r in rejected if r.source_file] == [True]


def test_a_batch_that_is_tried_again_adds_nothing(spark, tmp_path):
    _key_rows(spark, [(1, 10, "2024", "7"), (1, 11, "2024", "x")]).write.parquet(str(tmp_path / "src"))
    files = spark.read.format("binaryFile").load(str(tmp_path / "src")).select("path")
    land = streams._land_files(str(tmp_path / "landing"), "parquet")
    land(files, 0)
    land(files, 0)
    assert streams.read_course_landing(spark, str(tmp_path / "landing")).count() == 1
    assert streams.read_rejected_courses(spark, str(tmp_path / "landing")).count() == 1
    assert streams.read_course_landing(spark, str(tmp_path / "elsewhere")).count() == 0


def test_course_csv_files_stream_in(spark, tmp_path):
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "a.csv").write_text("nu_ano_censo,cod_ies,co_curso,qt_mat\n2024,1,2,3\n2024,x,2,3\n")
    _run(streams.start_course_landing(spark, str(tmp_path / "src"), str(tmp_path / "landing"), str(tmp_path / "ck"), fmt="csv"))
    assert [(r.cod_ies, r.qt_mat) for r in streams.read_course_landing(spark, str(tmp_path / "landing")).collect()] == [(1, 3)]
    assert [r.rejected_column for r in streams.read_rejected_courses(spark, str(tmp_path / "landing")).collect()] == ["cod_ies"]
