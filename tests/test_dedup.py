"""Version picking on hand-built cases and its independence from partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lcalens.operators.conform import conform_rows
from lcalens.operators.dedup import latest_stored_versions, latest_versions, release_changes, superseded, version_summary
from lcalens.plans.ingest import clean_filings_frame
from lcalens.sources.tables import read_disclosures, read_sources

SCHEMA = "row_id long, source string, load_order int, case_number string, decision_date timestamp_ntz, received_date timestamp_ntz"

SCHEMA_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def d(s):
    return dt.datetime.fromisoformat(s) if s else None


CASES = [
    (1, "A", "2023-08-01", "2023-07-25"), (2, "A", "2023-11-01", "2023-07-25"),
    (3, "B", "2023-08-01", "2023-07-25"), (4, "B", None, "2023-10-05"),
    (5, "C", "2023-12-01", "2023-11-20"), (6, "C", None, None),
    (7, None, "2023-08-01", None), (8, None, "2023-09-01", None),
    (9, "D", "2023-08-01", None), (10, "D", "2023-08-01", None),
]


def frame(spark, cases):
    rows = [(i, "F1", 1, c, d(dec), d(rec)) for i, c, dec, rec in cases]
    return spark.createDataFrame(rows, SCHEMA)


def test_winners_follow_the_rules(spark):
    got = {r.case_number: r.row_id for r in latest_versions(frame(spark, CASES)).collect()}
    assert got == {"A": 2, "B": 4, "C": 6, None: 8, "D": 10}
    stored = latest_stored_versions(frame(spark, CASES))
    assert stored.columns == SCHEMA_COLUMNS and {r.case_number: r.row_id for r in stored.collect()} == got and stored.count() == 5
    summary = {r.case_number: (r.row_id, r.versions) for r in version_summary(frame(spark, CASES)).collect()}
    assert summary == {"A": (2, 2), "B": (4, 2), "C": (6, 2), None: (8, 2), "D": (10, 2)}


def test_strict_variant(spark):
    got = {r.case_number: r.row_id for r in version_summary(frame(spark, CASES), strict=True).collect()}
    assert got == {"A": 2, "B": 4, "C": 5, "D": 10}


def test_later_file_wins_a_tie(spark):
    rows = [(1, "F2", 2, "X", d("2023-01-01"), None), (2, "F1", 1, "X", d("2023-01-01"), None)]
    got = version_summary(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.row_id, got.source_tag) == (1, "F2")


def test_superseded_plus_winners_cover_every_row(spark):
    df = frame(spark, CASES)
    losers = {r.row_id for r in superseded(df).collect()}
    winners = {r.row_id for r in version_summary(df).collect()}
    assert losers.isdisjoint(winners) and losers | winners == set(range(1, 11))


dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 10)).map(lambda x: dt.datetime(x.year, x.month, x.day)))
rows_strategy = st.lists(st.tuples(st.sampled_from(["A", "B", " A", None]), dates, dates, st.integers(1, 3)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.integers(1, 5))
def test_winner_matches_brute_force_under_any_partitioning(spark, rows, parts):
    data = [(i + 1, f"F{lo}", lo, c, dec, rec) for i, (c, dec, rec, lo) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    expected = {}
    for row_id, _, lo, c, dec, rec in data:
        r = dec or rec
        key = (r is None, r or dt.datetime.min, lo, row_id)
        if c not in expected or key > expected[c][0]:
            expected[c] = (key, row_id)
    got = {r.case_number: r.row_id for r in latest_versions(df).collect()}
    assert got == {c: v[1] for c, v in expected.items()}
    got2 = {r.case_number: r.row_id for r in version_summary(df).collect()}
    assert got2 == got
    again = latest_versions(latest_versions(df).withColumn("row_id", F.col("row_id")))
    assert {r.case_number: r.row_id for r in again.collect()} == got


def test_rows_of_unlisted_files_stay(spark, sf0001):
    raw, sources = read_disclosures(spark, sf0001), read_sources(spark, sf0001)
    listed = sources.filter("source_tag <> 'FY2024_Q1'")
    assert raw.filter("source_tag = 'FY2024_Q1'").count() > 0
    assert conform_rows(raw, listed).count() == raw.count()


def test_release_changes_name_only_what_a_file_alters(spark):
    rows = [
        (1, "q1", 1, "A", d("2024-01-01"), None, "filed", 1.0), (2, "q1", 1, None, d("2024-01-01"), None, "x", None),
        # A repeat of the winner, an older version, and a revision together with one that loses to it.
        (3, "q2", 2, "A", d("2024-01-01"), None, "filed", 1.0), (4, "q3", 3, "A", d("2023-01-01"), None, "old", 9.0),
        (5, "q4", 4, "A", d("2024-05-01"), None, "certified", None), (6, "q4", 4, "A", d("2024-02-01"), None, "lost", 3.0),
        (7, "q4", 4, None, d("2024-01-01"), None, "x", 2.0), (8, "q4", 4, "B", None, None, None, None),
    ]
    table = spark.createDataFrame(rows, f"{SCHEMA}, status string, pay double")
    got = {(r.source_tag, r.case_number): (r.change, r.changed_fields) for r in release_changes(table, ["status", "pay"]).collect()}
    assert got == {
        ("q1", "A"): ("added", []), ("q1", None): ("added", []), ("q4", "A"): ("revised", ["pay", "status"]),
        ("q4", None): ("revised", ["pay"]), ("q4", "B"): ("added", []),
    }
    assert release_changes(table.limit(0), ["status", "pay"]).collect() == []


def test_the_clean_table_is_made_without_sorting_whole_rows(spark, sf0001):
    plan = clean_filings_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "WindowGroupLimit" not in plan and "SortMergeJoin" not in plan
