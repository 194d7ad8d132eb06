"""Column functions on small hand-built rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lcalens.functions import calendar as cal
from lcalens.functions.parsing import parse_date, parse_number
from lcalens.functions.patterns import pattern_found, pattern_is_valid, search_text
from lcalens.functions.text import location_label, norm_text
from lcalens.functions.wages import annualize_wage


def one_col(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_annualize_wage(spark):
    rows = [(50.0, "Hour"), (2000.0, "Week"), (4000.0, "Bi-Weekly"), (4000.0, "Bi-Monthly"),
            (4000.0, "Semi-Monthly"), (9000.0, "MONTH"), (120000.0, "Year"), (500.0, "Day"),
            (500.0, "Annual"), (500.0, None), (None, "Year")]
    df = spark.createDataFrame(rows, "rate double, unit string")
    got = [tuple(r) for r in df.select(annualize_wage("rate", "unit"), annualize_wage("rate", "unit", True)).collect()]
    assert [g[0] for g in got] == [104000, 104000, 208000, 104000, 48000, 108000, 120000, None, None, None, None]
    assert got[2][1] == 104000


def test_calendar_helpers(spark):
    ts = [dt.datetime(2023, 9, 30, 23, 59, 59), dt.datetime(2023, 10, 1), dt.datetime(2023, 12, 31),
          dt.datetime(2024, 2, 29), dt.datetime(2024, 4, 1), None]
    df = spark.createDataFrame([(t,) for t in ts], "d timestamp_ntz")
    fy = cal.fiscal_year("d")
    out = df.select(cal.calendar_year("d"), cal.month_key("d"), fy, cal.fiscal_quarter("d"), cal.fiscal_label(fy)).collect()
    assert [tuple(r) for r in out] == [
        (2023, "2023-09", 2023, 4, "FY2023"), (2023, "2023-10", 2024, 1, "FY2024"),
        (2023, "2023-12", 2024, 1, "FY2024"), (2024, "2024-02", 2024, 2, "FY2024"),
        (2024, "2024-04", 2024, 3, "FY2024"), (None, None, None, 4, None),
    ]


def test_fiscal_year_rule_on_every_day(spark):
    df = spark.range(0, 366 * 12).select(F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", cal.fiscal_year("d"), cal.fiscal_quarter("d")).collect()
    for d, fy, q in rows:
        assert fy == (d.year + 1 if d.month >= 10 else d.year)
        assert q == {10: 1, 11: 1, 12: 1, 1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3}.get(d.month, 4)


def test_parse_date_shapes(spark):
    values = ["2023-10-02", "2023-02-30", "soon", "3/7/2021", "12/31/2019", " 2024-01-05 ", "2024-01-05 13:45:10",
              "2024-01-05 24:00:00", "31/12/2021", "45200", "N/A", "", None, "2024-1-5", "TBD", "2023-10-01 00:00:00",
              "\t2024-01-05", "2024-01-05\n", "\u00a02024-01-05"]
    got = one_col(spark, values, parse_date("x"))
    assert got == [dt.datetime(2023, 10, 2), None, None, dt.datetime(2021, 3, 7), dt.datetime(2019, 12, 31),
                   dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 13, 45, 10), None, None, None, None, None, None,
                   None, None, dt.datetime(2023, 10, 1), None, None, None]


def test_parse_number_shapes(spark):
    values = ["1e3", "$1,200", "12f", "85000.00", "8.5000e+04", " 42 ", "-3.5", ".5", "5.", "inf", "NaN", "nan",
              "7/1/2023 - 6/30/2024", "1e400", "N/A", None, "+7", "\t42", "42\r"]
    got = one_col(spark, values, parse_number("x"))
    assert got == [1000.0, None, None, 85000.0, 85000.0, 42.0, -3.5, 0.5, 5.0, None, None, None, None, None,
                   None, None, 7.0, None, None]


def test_norm_text(spark):
    # Made-up names with tabs, no-break and ideographic spaces and a sharp s.
    values = ["\t acme   inc. ", None, "straße co", "a　b\u001cc", "Acme, Inc.,"]
    got = one_col(spark, values, norm_text("x"))
    assert got == ["ACME INC.", "", "STRASSE CO", "A B C", "ACME, INC.,"]
    assert one_col(spark, got, norm_text("x")) == got


def test_location_label(spark):
    df = spark.createDataFrame([("Austin", "TX"), (None, "TX"), (None, None), (" Rome ", None)], "c string, s string")
    assert [r[0] for r in df.select(location_label("c", "s")).collect()] == ["Austin, TX", ", TX", ", ", " Rome , "]


def test_pattern_validity_and_search(spark):
    queries = ["C++", "(TECH", "[A-", "INC.", "Ven.*LP", r"\d", "a\\++", "[+]+", "  ", None, "a}+", "a{2}+", "a{2,}+", "a{2,3}"]
    df = spark.createDataFrame([(q,) for q in queries], "q string")
    s = search_text("q")
    got = [tuple(r) for r in df.select(s, pattern_is_valid(s)).collect()]
    assert got == [("C++", False), ("(TECH", False), ("[A-", False), ("INC.", True), ("VEN.*LP", True),
                   ("\\D", True), ("A\\++", True), ("[+]+", True), (None, False), (None, False),
                   ("A}+", True), ("A{2}+", False), ("A{2,}+", False), ("A{2,3}", True)]


@pytest.mark.parametrize("pattern,text,expected", [("A.B", "AXB CORP", True), ("ACME  INC", "ACME INC.", False),
                                                   ("INC.", "ACME INC", False), ("\\D", "123", False)])
def test_pattern_found(spark, pattern, text, expected):
    df = spark.createDataFrame([(text, pattern)], "t string, p string")
    assert df.select(pattern_found("t", "p")).first()[0] is expected
