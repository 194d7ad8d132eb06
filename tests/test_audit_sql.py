"""File checks agree with their DuckDB formulation."""

import pytest

from lcalens.plans import audit, audit_sql
from tests.compare import assert_same_rows, duckdb_for

NAMES = ["source_header_mapping", "source_schema_drift", "source_load_audit", "bad_value_quarantine"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_duckdb(spark, data_root, scratch, name, tables):
    folder = f"{data_root}/{tables}"
    job = getattr(audit, name)
    df = job(spark, folder, scratch) if name == "bad_value_quarantine" else job(spark, folder)
    assert_same_rows(df, duckdb_for(folder), getattr(audit_sql, f"{name.upper()}_SQL"))
