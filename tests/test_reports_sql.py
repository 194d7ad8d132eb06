"""The exact reports agree with their DuckDB formulation on the sf0.01 tables."""

import pytest

from lcalens.plans import reports, reports_sql
from tests.compare import assert_same_rows, duckdb_for

NAMES = [
    "year_kpis", "available_years", "available_states", "default_report_kpis", "monthly_filing_trend",
    "monthly_trend_by_state", "state_year_filings", "employer_year_rankings", "job_title_year_rankings",
    "occupation_year_rankings", "employer_median_wage", "occupation_median_wage", "state_median_wage",
    "fiscal_quarter_counts_by_year", "employers_by_state", "employer_name_variants", "employer_concentration",
    "null_group_loss", "popular_job_titles", "popular_soc_titles", "year_coverage", "fiscal_year_bounds",
    "wage_histogram", "case_status_by_year", "prevailing_wage_ratio", "dashboard_summary",
]
ORDERED = {"monthly_filing_trend"}


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    from lcalens.plans.ingest import enriched_filings
    return enriched_filings(spark, sf001).cache()


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_duckdb(enriched, sf001, name):
    df = getattr(reports, f"{name}_of")(enriched)
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, duckdb_for(sf001), sql, ordered=name in ORDERED)


def test_report_job_reads_tables(spark, sf001):
    df = reports.year_kpis(spark, sf001)
    assert_same_rows(df, duckdb_for(sf001), reports_sql.YEAR_KPIS_SQL)
