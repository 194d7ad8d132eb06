"""Stored copies of the clean table read back to equal values."""

import datetime as dt
import os

from lcalens.plans.audit import bad_value_quarantine
from lcalens.plans.ingest import clean_filings_frame, run_etl
from lcalens.schema import CLEAN_SCHEMA
from lcalens.sources.clean_store import load_filings, read_clean_csv, read_clean_parquet, write_clean_csv
from tests.compare import rows_of_spark


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_etl_writes_both_copies_that_read_back_equal(spark, sf0001, scratch):
    result = run_etl(spark, sf0001, scratch)
    expected = clean_filings_frame(spark, sf0001)
    assert result.rows == expected.count()
    from_parquet = read_clean_parquet(spark, result.parquet_path)
    assert from_parquet.schema == CLEAN_SCHEMA
    want = _sorted(rows_of_spark(expected))
    assert _sorted(rows_of_spark(from_parquet)) == want
    assert _sorted(rows_of_spark(read_clean_csv(spark, result.csv_path))) == want
    quarantined = spark.read.parquet(os.path.join(scratch, "bad_value_quarantine"))
    assert rows_of_spark(quarantined.groupBy("field").count()) and quarantined.count() == bad_value_quarantine(spark, sf0001).count()
    partitions = os.listdir(result.parquet_path)
    assert any(p.startswith("fiscal_year=") for p in partitions)


def test_load_prefers_parquet_and_falls_back_to_csv(spark, sf0001, scratch):
    result = run_etl(spark, sf0001, scratch)
    missing = os.path.join(scratch, "no-parquet-here")
    a = load_filings(spark, result.parquet_path, result.csv_path)
    b = load_filings(spark, missing, result.csv_path)
    assert a.schema == b.schema == CLEAN_SCHEMA
    assert _sorted(rows_of_spark(a)) == _sorted(rows_of_spark(b))


def test_csv_keeps_awkward_text(spark, scratch):
    # Made-up text values with commas, quotes, line breaks, outer spaces and a large wage.
    texts = ['Acme, "Best" Inc', "line one\nline two", "  padded  ", "plain"]
    rows = []
    for i, t in enumerate(texts):
        row = {f.name: None for f in CLEAN_SCHEMA.fields}
        row.update(case_number=f"C-{i}", employer_name=t, wage_rate_of_pay_from=12345678.0,
                   decision_date=dt.datetime(2023, 10, 1, 8, 30), fiscal_year=2024, worksite_location=", ")
        rows.append(tuple(row[f.name] for f in CLEAN_SCHEMA.fields))
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = os.path.join(scratch, "awkward.csv")
    write_clean_csv(df, path)
    assert _sorted(rows_of_spark(read_clean_csv(spark, path))) == _sorted(rows_of_spark(df))
