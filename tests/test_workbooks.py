"""Workbook deliveries: cells, headers, damaged files, and landing with a quarantine.  All content is made up."""

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import types as T

from edumart import jobs
from edumart.plans import checks, load
from edumart.schemas import QUALITY_SCHEMA
from edumart.sources.publish import current_version, read_published
from edumart.sources.workbooks import Cell, read_workbooks, typed_value, workbook_files

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXPORTED = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
FILES = "feed string, file_name string, exported_at timestamp, content binary"


def workbook(rows, sheet="xl/worksheets/sheet1.xml"):
    """The bytes of a workbook: dates as styled serial numbers, every other text in the shared-string table; None rows are blank."""
    shared, lines = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row or ()):
            ref = f'r="{chr(65 + c)}{r}"'
            if isinstance(v, dt.datetime):
                cells.append(f'<c {ref} s="1"><v>{(v - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)}</v></c>')
            elif isinstance(v, str) and c % 2:
                cells.append(f'<c {ref} t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            elif isinstance(v, str):
                shared.append(v)
                cells.append(f'<c {ref} t="s"><v>{len(shared) - 1}</v></c>')
            elif v is not None:
                cells.append(f"<c {ref}><v>{v}</v></c>")
        lines.append(f'<row r="{r}">{"".join(cells)}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets><sheet name="Data" r:id="x7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships><Relationship Id="x7" Target="{sheet.removeprefix("xl/")}"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        zf.writestr(sheet, f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
    return out.getvalue()


def damaged(content):
    """The same file with bytes of its sheet changed, so that reading fails half way through."""
    at = content.index(b"xl/worksheets/sheet1.xml") + 400
    return content[:at] + bytes(b ^ 255 for b in content[at : at + 40]) + content[at + 40 :]


@pytest.mark.parametrize("kind,text,type_name,value", [
    ("text", " a ", "string", " a "), ("number", "2013", "string", "2013"), ("number", "2013.0", "string", "2013"), ("number", "1.5", "string", ValueError),
    ("date", "2024-01-01T00:00:00", "string", ValueError), ("number", "1E3", "bigint", 1000), ("text", "12.0", "bigint", 12), ("text", "12,5", "bigint", ValueError),
    ("number", "2.5", "bigint", ValueError), ("number", "9223372036854775808", "bigint", ValueError), ("number", "1E999999999", "bigint", ValueError),
    ("text", "3.25", "double", 3.25), ("text", "SC", "double", ValueError), ("text", "NaN", "double", ValueError), ("number", "1E999", "double", ValueError),
    ("text", "2020-02-29", "date", dt.date(2020, 2, 29)), ("text", "2021-02-29", "date", ValueError), ("text", "29/02/2020", "date", ValueError),
    ("number", "36526", "date", ValueError), ("date", "2000-01-01T00:00:00", "date", dt.date(2000, 1, 1)), ("flag", "1", "boolean", True),
])
def test_cells_become_values_of_their_column(spark, kind, text, type_name, value):
    target = T.StructType.fromDDL(f"c {type_name}")["c"].dataType
    if value is ValueError:
        with pytest.raises(ValueError):
            typed_value(Cell(kind, text), target)
    else:
        assert typed_value(Cell(kind, text), target) == value


@pytest.fixture
def deliveries(spark):
    header = ["ANO_IGC ", "note", "igc_faixa", "Cod_IES", "igc_continuo"]
    quality = workbook([header, [2022, "x", 4, 1, 3.25], None, ["2022", None, 2, 2, "SC"], ["2022", None, None, None, 2.5], ["2021", None, None, "3", "1.5"]])
    many = workbook([["cod_ies"], *([i] for i in range(5000))])
    registry = workbook([
        ["cod_ies", "company_tax_id", "data_criacao_ies", "situacao_ies", "inserted_at"],
        [7, "12.345.678/0001-99", dt.datetime(2000, 1, 1), " Ativa & <x>", "ignored"], [8, None, "soon", "Ativa", None],
    ], sheet="xl/worksheets/first.xml")
    rows = [
        ("quality", "a.xlsx", quality), ("quality", "a.xlsx", quality), ("quality", "cut.xlsx", quality[: len(quality) // 2]), ("quality", "damaged.xlsx", damaged(many)),
        ("quality", "nokey.xlsx", workbook([["ano_igc"], [2020]])), ("quality", "empty.xlsx", b""), ("registry", "r.xlsx", registry), ("prices", "p.xlsx", quality), (None, "n.xlsx", quality),
    ]
    return spark.createDataFrame([(feed, name, EXPORTED, content) for feed, name, content in rows], FILES)


def test_feeds_land_with_their_quarantine(spark, deliveries, tmp_path):
    root = str(tmp_path)
    load.land_workbook_feeds(spark, deliveries, root)
    landed = load.read_sheet_rows(spark, root, "quality").collect()
    assert sorted((r.cod_ies, r.ano_igc, r.igc_continuo, r.igc_faixa, r.sheet_row) for r in landed) == [(1, "2022", 3.25, 4, 2)] * 2 + [(3, "2021", 1.5, None, 6)] * 2
    assert {r.file_name for r in landed} == {"a.xlsx"} and load.read_landing(spark, root, "quality").schema == QUALITY_SCHEMA
    bad = {(r.file_name, r.sheet_row, r.bad_column, r.bad_value) for r in read_published(spark, f"{root}/quality_index_rejected").collect()}
    assert bad == {("a.xlsx", 4, "igc_continuo", "SC"), ("a.xlsx", 5, "cod_ies", None)}
    files = {r.file_name for r in read_published(spark, f"{root}/quality_index_rejected_files").collect()}
    assert files == {"cut.xlsx", "damaged.xlsx", "nokey.xlsx", "empty.xlsx"}
    (row,) = load.read_landing(spark, root, "registry").collect()
    assert (row.cod_ies, row.company_tax_id, row.data_criacao_ies, row.situacao_ies, row.nome_ies) == (7, "12.345.678/0001-99", dt.date(2000, 1, 1), " Ativa & <x>", None)
    assert read_published(spark, f"{root}/unknown_feed_files").count() == 2


def test_a_failed_feed_leaves_the_other_feeds_table(spark, deliveries, tmp_path, monkeypatch):
    root = str(tmp_path)
    load.land_workbook_feeds(spark, deliveries, root)
    before = current_version(spark, f"{root}/registry_snapshots"), current_version(spark, f"{root}/quality_index")
    split = load.split_records

    def fails_for_the_registry(records):
        if "company_tax_id" in records.columns:
            raise OSError("storage is full")
        return split(records)

    monkeypatch.setattr(load, "split_records", fails_for_the_registry)
    with pytest.raises(ExceptionGroup):
        load.land_workbook_feeds(spark, deliveries, root)
    assert current_version(spark, f"{root}/registry_snapshots") == before[0]
    assert current_version(spark, f"{root}/quality_index") != before[1] and load.read_landing(spark, root, "quality").count() == 4


def test_workbooks_in_storage_keep_their_own_load_times(spark, tmp_path):
    (tmp_path / "igc.xlsx").write_bytes(workbook([["cod_ies", "ano_igc", "inserted_at"], [1, "2022", dt.datetime(2023, 3, 15, 12)], [2, "2022", "2023-03-15T12:00:00.000001"]]))
    load.refresh_domain(spark, "quality", [str(tmp_path / "igc.xlsx")], str(tmp_path / "landing"), fmt="xlsx")
    landed = load.read_landing(spark, str(tmp_path / "landing"), "quality").selectExpr("cod_ies", "CAST(inserted_at AS string) AS at").collect()
    assert {(r.cod_ies, r.at) for r in landed} == {(1, "2023-03-15 12:00:00"), (2, "2023-03-15 12:00:00.000001")}


def test_rows_are_handed_on_while_a_long_sheet_is_read(spark, tmp_path):
    (tmp_path / "long.xlsx").write_bytes(workbook([["cod_ies"], *([i] for i in range(2500))]))
    files = workbook_files(spark, str(tmp_path / "long.xlsx"))
    assert read_workbooks(files, QUALITY_SCHEMA).where("cod_ies = sheet_row - 2").count() == 2500


def test_mart_rows_lead_to_their_sheet_rows(spark):
    keys = spark.createDataFrame([(1, "2024"), (1, "2024"), (1, "2023"), (2, "2024"), (3, "2019")], "cod_ies long, nu_ano_censo string")
    old, new = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    place = "file_name string, exported_at timestamp, sheet_row long"
    registry = spark.createDataFrame([(1, "a", old, 2), (1, "b", new, 2), (1, "b", new, 2), (1, "c", new, 9), (3, "a", old, 3)], f"cod_ies long, {place}")
    quality = spark.createDataFrame([(1, "2023", "q", old, 5), (1, "2022", "q", old, 6), (1, None, "q", old, 7), (2, "2024", "q", old, 8)], f"cod_ies long, ano_igc string, {place}")
    found = {(r.cod_ies, r.nu_ano_censo, r.feed, r.file_name, r.sheet_row) for r in checks.trace_sheet_rows(keys, registry, quality).collect()}
    assert found == {(1, "2024", "registry", "b", 2), (1, "2024", "registry", "c", 9), (1, "2023", "quality", "q", 5), (2, "2024", "quality", "q", 8)}


def test_the_given_deliveries_land(spark, odd):
    landed = jobs.workbook_landing(spark, odd)
    assert landed.columns[:3] == ["feed", "file_name", "cod_ies"] and landed.columns[-1] == "inserted_at"
    assert {r.feed for r in landed.select("feed").distinct().collect()} == {"registry", "quality"}
    assert landed.where("cod_ies IS NULL OR inserted_at IS NULL").count() == 0
    traced = jobs.trace_sheet_rows(spark, odd)
    assert traced.count() == traced.distinct().count() > 0
