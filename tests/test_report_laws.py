"""Relations that must hold between reports, and reports on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lcalens.operators.enrich import enrich
from lcalens.plans import reports
from lcalens.plans import requests as rq
from lcalens.plans.ingest import enriched_filings, latest_version_per_case, superseded_versions
from lcalens.schema import CLEAN_SCHEMA
from lcalens.sources.tables import read_disclosures


@pytest.fixture(scope="module")
def e(spark, sf001):
    return enriched_filings(spark, sf001).cache()


def test_quarters_sum_to_yearly_filings(e):
    quarters = {}
    for r in reports.fiscal_quarter_counts_by_year_of(e).collect():
        quarters[r.fiscal_year] = quarters.get(r.fiscal_year, 0) + r.filings
    kpis = {r.year: r.filings for r in reports.year_kpis_of(e).collect() if r.mode == "fiscal"}
    assert quarters == kpis


def test_state_trend_never_exceeds_total(e):
    total = {r.received_month: r.filings for r in reports.monthly_filing_trend_of(e).collect()}
    by_state = {}
    for r in reports.monthly_trend_by_state_of(e).collect():
        by_state[r.received_month] = by_state.get(r.received_month, 0) + r.filings
    assert all(by_state[m] <= total[m] for m in by_state)
    assert sum(total.values()) == e.where(F.col("primary_date").isNotNull()).count()


def test_coverage_dates_lie_within_year_bounds(e):
    for r in reports.year_coverage_of(e).collect():
        start = dt.datetime.combine(r.start_date, dt.time())
        end = dt.datetime.combine(r.end_date, dt.time()) + dt.timedelta(days=1)
        assert start <= r.first_date <= r.last_date < end


def test_histogram_bins_sum_to_wages(e):
    bins = {}
    for r in reports.wage_histogram_of(e).collect():
        bins[r.fiscal_year] = bins.get(r.fiscal_year, 0) + r.filings
    wages = {r.fiscal_year: r.n for r in e.where("fiscal_year IS NOT NULL AND wage_annual_from IS NOT NULL")
             .groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert bins == wages


def test_superseded_and_winners_cover_every_raw_row(spark, sf001):
    losers = [r.row_id for r in superseded_versions(spark, sf001).collect()]
    winners = [r.row_id for r in latest_version_per_case(spark, sf001).collect()]
    raw = [r.row_id for r in read_disclosures(spark, sf001).select("row_id").collect()]
    assert sorted(losers + winners) == sorted(raw)


def _clean(spark, rows):
    data = []
    for values in rows:
        rec = {f.name: None for f in CLEAN_SCHEMA.fields}
        rec.update(values)
        data.append(tuple(rec[f.name] for f in CLEAN_SCHEMA.fields))
    return enrich(spark.createDataFrame(data, CLEAN_SCHEMA))


def test_no_valid_year_fails_naming_the_mode(spark):
    e = _clean(spark, [{"case_number": "A", "received_year": 2020, "fiscal_year": None}])
    with pytest.raises(Exception, match="fiscal"):
        reports.available_years_of(e).collect()


def test_histogram_of_a_single_wage_value(spark):
    e = _clean(spark, [
        {"case_number": c, "fiscal_year": 2024, "wage_rate_of_pay_from": 100.0, "wage_unit_of_pay": "Year"}
        for c in ("A", "B")
    ])
    rows = sorted(reports.wage_histogram_of(e).collect(), key=lambda r: r.bin)
    assert [r.filings for r in rows] == [2] + [0] * 19
    assert rows[0].lo == rows[0].hi == 100.0


def test_request_with_empty_selection_reports_zeros(spark):
    e = _clean(spark, [{"case_number": "A", "received_year": 2020, "fiscal_year": 2020,
                        "employer_name": "Acme", "primary_date": dt.datetime(2020, 5, 1)}])
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Calendar Year", 2019, "All", None, None, None, None, None),
         (2, dt.datetime(2024, 1, 1), "Fiscal Year", None, None, "acme", "", [], " ", None)],
        "request_id long, submitted_at timestamp, year_mode string, year int, worksite_state string, "
        "employer_query string, job_query string, job_picks array<string>, soc_prefix string, soc_picks array<string>")
    resolved = rq.resolve_requests(reqs, e)
    sel = rq.select_filings(resolved, e)
    got = {r.request_id: (r.year, r.filings, r.employers, r.median_wage) for r in rq.kpis_of(sel, resolved).collect()}
    assert got == {1: (2019, 0, 0, None), 2: (2020, 1, 1, None)}
    quarters = {(r.request_id, r.fiscal_quarter): r.filings for r in rq.fiscal_quarters_of(sel, resolved).collect()}
    assert quarters == {(2, 1): 0, (2, 2): 0, (2, 3): 1, (2, 4): 0}
