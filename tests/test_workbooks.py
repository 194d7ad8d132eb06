"""Workbook cells of every kind, and the ingest from workbooks to the clean table."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from lcalens.plans.ingest import clean_workbook_filings, workbook_sheet_decode
from lcalens.sources.workbooks import MOST_SHEET_ROWS, decode_workbooks, tag_workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Style 1 shows a date, style 0 a plain number.
STYLES = f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'


def workbook(rows: list[str], date1904: bool = False) -> bytes:
    """A small made-up workbook; each row is the XML of its cells."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(date1904)}"/>'
                         '<sheets><sheet name="Data" sheetId="1" r:id="a"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                         '<Relationship Id="a" Target="worksheets/data.xml"/></Relationships>')
        archive.writestr("xl/styles.xml", STYLES)
        body = "".join(f"<row>{cells}</row>" for cells in rows)
        archive.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return data.getvalue()


def text(*values: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values)


def test_cell_kinds(spark):
    cells = [
        '<c t="inlineStr"><is><r><t>東</t></r><r><t>京</t></r><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></is></c>',
        '<c t="d"><v>2023-10-01T00:00:00</v></c>', '<c t="d"><v>2023-10-01T08:30:00Z</v></c>',
        '<c s="1"><v>45200</v></c>', '<c s="1"><v>45200.5</v></c>', '<c s="1"><v>59</v></c>',
        "<c><v>541511.0</v></c>", "<c><v>1.2E+6</v></c>", "<c><v>31.940000000000001</v></c>",
        '<c t="e"><v>#N/A</v></c>', '<c t="b"><v>1</v></c>', "<c/>",
    ]
    names = [f"c{i}" for i in range(len(cells))]
    files = spark.createDataFrame([(7, workbook([text(*names), "".join(cells)]))], "book int, content binary")
    row = decode_workbooks(files, names).first()
    assert tuple(row) == (
        7, 2, "東京", "2023-10-01", "2023-10-01 08:30:00", "2023-10-01", "2023-10-01 12:00:00", "1900-02-28",
        "541511", "1200000", "31.94", "#N/A", "TRUE", None,
    )
    early = spark.createDataFrame([(workbook([text("c0"), '<c s="1"><v>0</v></c>'], date1904=True),)], "content binary")
    assert decode_workbooks(early, ["c0"]).first().c0 == "1904-01-01"


def test_ingest_keeps_the_latest_version_of_each_case(spark):
    head = text(" case_number", "CASE_STATUS", "DECISION_DATE", "NOTES")
    decided = '<c s="1"><v>45200</v></c>'
    later = '<c s="1"><v>45201</v></c>'
    books = [
        (1, "a", workbook([head, text("I-1", "old") + decided, text("I-2", "latest") + later, text("I-3", "first") + decided])),
        (2, "b", workbook([head, text("I-1", "new") + decided, text("I-2", "older") + decided, text("I-1", "newest") + decided])),
        (3, "c", workbook([head])),
        (4, "d", workbook([])),
    ]
    clean = clean_workbook_filings(spark.createDataFrame(books, "workbook_id long, source_tag string, content binary"))
    day = dt.datetime(2023, 10, 1)
    assert sorted(map(tuple, clean.select("case_number", "case_status", "source", "decision_date", "fiscal_year").collect())) == [
        ("I-1", "newest", "b", day, 2024), ("I-2", "latest", "a", day + dt.timedelta(1), 2024), ("I-3", "first", "a", day, 2024),
    ]


def test_rows_of_all_files_have_ids_of_their_own(spark):
    decoded = spark.createDataFrame(
        [("a.xlsx", 2, "x"), ("b.xlsx", 2, "y"), ("b.xlsx", MOST_SHEET_ROWS, "y"), ("new.xlsx", 2, "z"), ("new.xlsx", 3, "z")],
        "file_name string, sheet_row long, case_number string")
    sources = spark.createDataFrame([("a.xlsx", "A", 1), ("b.xlsx", "B", 2)], "file_name string, source_tag string, load_order int")
    rows = tag_workbook_rows(decoded, sources).orderBy("row_id").collect()
    assert len({r.row_id for r in rows}) == 5
    assert [r.source_tag for r in rows] == ["new.xlsx", "new.xlsx", "A", "B", "B"]


def test_published_workbooks_decode_to_rows_below_their_headers(spark, sf0001):
    rows = workbook_sheet_decode(spark, sf0001)
    files = spark.read.parquet(f"{sf0001}/workbook_files.parquet")
    found = {r.file_name: r for r in rows.groupBy("file_name").agg(
        F.min("sheet_row").alias("first"), F.max("sheet_row").alias("last"), F.count("*").alias("n"), F.count("case_number").alias("cases")).collect()}
    assert set(found) <= {r.file_name for r in files.select("file_name").collect()} and len(found) > 0
    assert all(r.first == 2 and r.last == r.n + 1 for r in found.values())
    assert sum(r.cases for r in found.values()) > 0.9 * sum(r.n for r in found.values())
