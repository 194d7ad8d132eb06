"""Market views against their DuckDB statements, and on small rows that the test makes up."""

import datetime as dt
import os

import pytest

from lcalens.operators.components import component_roots
from lcalens.plans import market, market_sql
from lcalens.plans.ingest import enriched_filings
from lcalens.runtime import checkpoint_root, table_path
from tests.compare import assert_same_rows, duckdb_for

VIEWS = ["employer_entities", "employer_to_worksite_flows", "industry_demand_by_state", "workers_in_place_by_month", "decision_times",
         "wage_against_peers", "sponsor_profiles"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_duckdb(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(getattr(market, name)(spark, folder), duckdb_for(folder), getattr(market_sql, f"{name.upper()}_SQL"))


def test_components_of_chains_rings_and_hubs(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(100)]
    hub = [("hub", f"x{i}") for i in range(50)]
    links = spark.createDataFrame(chain + hub + [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("self", "self"), ("r1", "r2")], "a string, b string")
    got = {r.node: r.root for r in component_roots(links).collect()}
    expected = {f"c{i:03d}": "c000" for i in range(101)} | {f"x{i}": "hub" for i in range(50)} | {"hub": "hub", "r1": "r1", "r2": "r1", "r3": "r1"}
    assert got == expected
    assert component_roots(links.limit(0)).collect() == []


def test_names_join_through_shared_tax_numbers(spark):
    rows = [("ACME", "12-3456789"), ("ACME", "123456789"), ("ACME INC", "123456789"), ("ACME INC", "000000000"), ("BOLT", "000 000 000"),
            ("ZED", "1234"), ("ZED", None), ("", "123456789"), ("123456789", None)]
    got = {r[0]: tuple(r[1:]) for r in market.employer_entities_of(spark.createDataFrame(rows, "employer_name_norm string, employer_fein string")).collect()}
    assert got == {"ACME": ("ACME", 3, 2, 5), "ACME INC": ("ACME", 3, 2, 5), "BOLT": ("ACME", 3, 1, 5), "ZED": ("ZED", 1, 2, 2),
                   "123456789": ("123456789", 1, 1, 1)}


def test_positions_run_on_first_days_of_months_only(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = [(" Certified ", "california", 2.0, day("2024-01-01 09:00"), day("2024-03-01")), ("CERTIFIED", "CA", None, day("2024-01-02"), day("2024-02-29")),
            ("certified", "CA", 5.0, day("2024-01-02"), day("2024-01-31")), ("certified", "CA", 7.0, day("2024-05-01"), day("2024-04-01")),
            ("Certified - Withdrawn", "CA", 9.0, day("2024-01-01"), day("2024-03-01")), ("certified", " ", 9.0, day("2024-01-01"), day("2024-03-01")),
            ("certified", "CA", 1.0, day("2024-06-30"), day("2024-07-01"))]
    e = spark.createDataFrame(rows, "case_status string, worksite_state string, total_worker_positions double, begin_date timestamp_ntz, end_date timestamp_ntz")
    got = sorted(tuple(r) for r in market.workers_in_place_by_month_of(e).collect())
    assert got == [("2024-01", "CA", 1, 2.0), ("2024-02", "CA", 2, 2.0), ("2024-03", "CA", 1, 2.0), ("2024-07", "CA", 1, 1.0)]


def test_equal_offers_share_a_place_among_their_peers(spark):
    rows = [("a", 2024, "15-1252.00", "CA", 10.0), ("b", 2024, " 15-1252", "california", 10.0), ("c", 2024, "151252", "CA", 30.0),
            ("d", 2024, "15-1252", "CA", 31.0), ("e", 2025, "15-1252", "CA", 1.0), ("f", 2024, "15-125", "CA", 1.0), ("g", 2024, "15-1252", " ", 1.0)]
    e = spark.createDataFrame(rows, "case_number string, fiscal_year int, soc_code string, worksite_state string, wage_annual_from double")
    got = {r.case_number: (r.peers, r.peer_median, r.share_below) for r in market.wage_against_peers_of(e).collect()}
    assert got == {"a": (4, 20.0, 0.0), "b": (4, 20.0, 0.0), "c": (4, 20.0, 0.5), "d": (4, 20.0, 0.75), "e": (1, 1.0, 0.0)}


def test_employers_are_grouped_without_storing_whole_filings(spark, sf0001, scratch):
    # A copy under another path, of which no report has stored the filings yet.
    for name in ("lca_disclosures", "disclosure_sources"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(scratch, name))

    def stored_tables() -> set[str]:
        return {f for f in os.listdir(checkpoint_root(spark).removeprefix("file:")) if f.startswith("filings-")}

    before = stored_tables()
    got = sorted(market.employer_entities(spark, scratch).collect())
    assert stored_tables() == before
    assert got == sorted(market.employer_entities_of(enriched_filings(spark, scratch)).collect()) != []
    # The stored table is used once there is one.
    assert len(stored_tables()) == len(before) + 1 and sorted(market.employer_entities(spark, scratch).collect()) == got
