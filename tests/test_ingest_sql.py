"""The ingest jobs agree with their DuckDB formulation on the sf0.01 tables."""

import pytest

from lcalens.plans import ingest, ingest_sql
from tests.compare import assert_same_rows, duckdb_for

PAIRS = [
    (ingest.tagged_source_union, ingest_sql.TAGGED_SOURCE_UNION_SQL),
    (ingest.filing_dates_parsed, ingest_sql.FILING_DATES_PARSED_SQL),
    (ingest.filing_numbers_parsed, ingest_sql.FILING_NUMBERS_PARSED_SQL),
    (ingest.latest_version_per_case, ingest_sql.LATEST_VERSION_PER_CASE_SQL),
    (ingest.latest_version_strict, ingest_sql.LATEST_VERSION_STRICT_SQL),
    (ingest.superseded_versions, ingest_sql.SUPERSEDED_VERSIONS_SQL),
    (ingest.case_revision_history, ingest_sql.CASE_REVISION_HISTORY_SQL),
    (ingest.release_change_log, ingest_sql.RELEASE_CHANGE_LOG_SQL),
    (ingest.clean_filings_frame, ingest_sql.CLEAN_FILINGS_SQL),
    (ingest.filing_calendar_fields, ingest_sql.FILING_CALENDAR_FIELDS_SQL),
    (ingest.location_labels, ingest_sql.LOCATION_LABELS_SQL),
    (ingest.normalized_names, ingest_sql.NORMALIZED_NAMES_SQL),
    (ingest.annual_wage, ingest_sql.ANNUAL_WAGE_SQL),
    (ingest.stored_row_order, ingest_sql.STORED_ROW_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_for(sf001), sql)


@pytest.mark.parametrize("job,sql", PAIRS[:8], ids=[p[0].__name__ for p in PAIRS[:8]])
def test_matches_duckdb_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duckdb_for(odd), sql)
