"""The request jobs agree with their DuckDB formulation."""

import pytest

from lcalens.plans import requests as rq
from lcalens.plans import requests_sql
from lcalens.plans.ingest import enriched_filings
from lcalens.sources.tables import read_requests
from tests.compare import assert_same_rows, duckdb_for


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def inputs(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    e = enriched_filings(spark, tables).cache()
    requests = read_requests(spark, tables)
    resolved = rq.resolve_requests(requests, e).cache()
    sel = rq.select_filings(resolved, e).cache()
    return tables, e, requests, resolved, sel


CASES = {
    "request_selection": lambda e, req, res, sel: sel.select("request_id", "case_number"),
    "rejected_requests": lambda e, req, res, sel: rq.rejected_of(req),
    "request_reports": lambda e, req, res, sel: rq.kpis_of(sel, res),
    "request_top_employers": lambda e, req, res, sel: rq.top_employers_of(sel),
    "request_top_employers_normalized": lambda e, req, res, sel: rq.top_employers_normalized_of(sel),
    "request_top_job_titles": lambda e, req, res, sel: rq.top_job_titles_of(sel),
    "request_top_occupations": lambda e, req, res, sel: rq.top_occupations_of(sel),
    "request_filings_by_state": lambda e, req, res, sel: rq.filings_by_state_of(sel),
    "request_fiscal_quarters": lambda e, req, res, sel: rq.fiscal_quarters_of(sel, res),
    "request_preview_rows": lambda e, req, res, sel: rq.preview_rows_of(sel),
    "request_export_rows": lambda e, req, res, sel: rq.export_rows_of(sel),
    "employer_pattern_matches": lambda e, req, res, sel: rq.pattern_matches_of(req, e, "employer_query", "employer_name_norm"),
    "job_title_pattern_matches": lambda e, req, res, sel: rq.pattern_matches_of(req, e, "job_query", "job_title_norm"),
    "employer_literal_matches": lambda e, req, res, sel: rq.pattern_matches_of(req, e, "employer_query", "employer_name_norm", literal=True),
    "soc_prefix_matches": lambda e, req, res, sel: rq.soc_prefix_matches_of(req, e),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_request_job_matches_duckdb(inputs, name):
    tables, e, req, res, sel = inputs
    df = CASES[name](e, req, res, sel)
    assert_same_rows(df, duckdb_for(tables), getattr(requests_sql, f"{name.upper()}_SQL"))
