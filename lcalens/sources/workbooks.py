"""Quarterly disclosure workbooks (XLSX) decoded in parallel on the executors.

Spark has no spreadsheet source, so files are read as binary values and each
file's first sheet is decoded inside ``mapInPandas``: the archive is opened with ``zipfile`` and the sheet is parsed as a stream of XML
events, emitting rows in bounded chunks. A workbook cannot be split, so
parallelism comes from the number of files. Every cell is emitted as text
(numbers in plain decimal form, dates in ISO form), together with the columns
that name the file and the sheet row number; header cells are normalized (outer
whitespace stripped, upper-cased) and matched to the wanted column names.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decoding runs in Python workers; shipping this module's functions by value
# means executors need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CHUNK_ROWS = 20_000
# No sheet has more rows than this.
MOST_SHEET_ROWS = 1 << 20


def _col_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(el) -> str:
    """Text of a string element: plain or in formatted runs, without phonetic readings."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in el.findall(path, _NS))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship target")


def _date_1904(zf: zipfile.ZipFile) -> bool:
    pr = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    st = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml")):
        if el.tag == f"{_M}si":
            out.append(_text_of(el))
            el.clear()
    return out


def _serial_to_text(value: str, date1904: bool) -> str:
    serial = float(value)
    # The 1900 system counts a 29 February 1900 that never was, as day 60.
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
    return _stamp_text(base + dt.timedelta(days=serial))


def _number_text(value: str) -> str:
    """Plain decimal form: no exponent and no trailing zeros."""
    return format(Decimal(repr(float(value))).normalize(), "f")


def _stamp_text(stamp: dt.datetime) -> str:
    stamp = stamp.replace(microsecond=0) + dt.timedelta(seconds=round(stamp.microsecond / 1e6))
    return stamp.strftime("%Y-%m-%d") if stamp.time() == dt.time(0) else stamp.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c, shared: list[str], date_styles: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_el = c.find(f"{_M}is")
        return None if is_el is None else _text_of(is_el)
    v = c.find(f"{_M}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    try:
        if kind == "d":
            return _stamp_text(dt.datetime.fromisoformat(v.text).replace(tzinfo=None))
        if int(c.get("s", "0")) in date_styles:
            return _serial_to_text(v.text, date1904)
        return _number_text(v.text)
    except (ValueError, OverflowError):
        return v.text


def decode_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (sheet row number, {0-based column: text}) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        date1904 = _date_1904(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            implicit_row = 0
            for _, el in ET.iterparse(sheet):
                if el.tag != f"{_M}row":
                    continue
                implicit_row = int(el.get("r", implicit_row + 1))
                cells, implicit_col = {}, -1
                for c in el.findall(f"{_M}c"):
                    ref = c.get("r")
                    implicit_col = _col_index(ref) if ref else implicit_col + 1
                    text = _cell_text(c, shared, date_styles, date1904)
                    if text is not None:
                        cells[implicit_col] = text
                yield implicit_row, cells
                el.clear()


def normalize_header_text(text: str | None) -> str:
    """Header text stripped of outer whitespace and upper-cased."""
    return (text or "").strip().upper()


def _column_chunks(content: bytes, columns: list[str]) -> Iterator[dict[str, list]]:
    """The rows below the header, a bounded number at a time, as one list per wanted column."""
    rows = decode_sheet(content)
    _, header = next(rows, (0, {}))
    at: dict[str, int] = {}
    for position, text in sorted(header.items()):
        at.setdefault(normalize_header_text(text).lower(), position)
    while block := list(islice(rows, _CHUNK_ROWS)):
        yield {"sheet_row": [n for n, _ in block]} | {c: [cells.get(at.get(c)) for _, cells in block] for c in columns}


def decode_workbooks(files: DataFrame, columns: list[str]) -> DataFrame:
    """Text rows of the first sheet of each workbook in ``files``.

    ``files`` has the archive in ``content``; its other columns are kept.
    Added are ``sheet_row`` and one text column per wanted name (lower-case).
    A column whose header a file lacks is null for that file, and when two
    headers of a file normalize to the same name the first wins.
    """
    kept = [f for f in files.schema.fields if f.name != "content"]
    schema = T.StructType([*kept, T.StructField("sheet_row", T.LongType()), *[T.StructField(c, T.StringType()) for c in columns]])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.to_dict("records"):
                for chunk in _column_chunks(file["content"], columns):
                    yield pd.DataFrame({f.name: [file[f.name]] * len(chunk["sheet_row"]) for f in kept} | chunk)

    return files.mapInPandas(decode, schema)


def read_workbooks(spark: SparkSession, location: str, columns: list[str], glob: str = "*.xlsx") -> DataFrame:
    """``file_name``, ``sheet_row`` and the wanted columns of every workbook under ``location``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(location)
    return decode_workbooks(files.select(F.substring_index("path", "/", -1).alias("file_name"), "content"), columns)


def tag_workbook_rows(decoded: DataFrame, sources: DataFrame) -> DataFrame:
    """Decoded rows shaped like raw disclosure rows, with a ``row_id`` of their own over all files.

    The file tag comes from the load list; rows of a file that the list lacks
    keep the file name as their tag. Within a file, ``row_id`` grows with the
    sheet row, which is what the version ranking needs after the load order.
    """
    names = sources.select("file_name", F.col("source_tag").alias("_tag"), F.col("load_order").cast("long").alias("_order"))
    # Files outside the list are numbered below zero, by a hash of their name.
    number = F.coalesce("_order", -F.shiftrightunsigned(F.xxhash64("file_name"), 22) - 1)
    return decoded.join(names, "file_name", "left").select(
        (number * (MOST_SHEET_ROWS + 1) + F.col("sheet_row")).alias("row_id"),
        F.coalesce("_tag", "file_name").alias("source_tag"),
        *[c for c in decoded.columns if c not in ("file_name", "sheet_row")],
    )
