"""Files written for saved report requests."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from lcalens.plans import requests as rq
from lcalens.plans.ingest import clean_filings_frame, enriched_filings, open_filings
from lcalens.runtime import checkpoint_root
from lcalens.schema import EXPORT_COLUMNS, PREVIEW_COLUMNS
from lcalens.sources.clean_store import write_clean_parquet
from lcalens.sources.tables import read_requests


def read_export(path: str) -> list[list[str]]:
    """Header and rows of an exported file, or of a folder of numbered files that each repeat the header."""
    files = sorted(glob.glob(os.path.join(path, "part-*.csv"))) if os.path.isdir(path) else [path]
    header, rows = None, []
    for file in files:
        with open(file, encoding="utf-8", newline="") as lines:
            first, *rest = csv.reader(lines)
        assert header in (None, first)
        header = first
        rows += rest
    return [header, *rows]


@pytest.mark.parametrize("file_rows", [rq.EXPORT_FILE_ROWS, 7])
def test_each_request_is_exported_under_its_file_name_in_stored_order(spark, sf0001, scratch, file_rows):
    e = enriched_filings(spark, sf0001)
    resolved = rq.resolve_requests(read_requests(spark, sf0001), e).cache()
    sel = rq.select_filings(resolved, e).cache()
    rq.write_exports(sel, resolved, scratch, file_rows)
    ordered = sel.select("request_id", "employer_name", "decision_date", "received_date", "case_number").orderBy(
        "request_id", F.coalesce("decision_date", "received_date").asc_nulls_last(), F.col("case_number").asc_nulls_last())
    names = {r.request_id: [] for r in resolved.where("valid").collect()}
    for r in ordered.collect():
        names[r.request_id].append(r.employer_name or "")
    assert any(names.values()) and len(os.listdir(scratch)) == len(names)
    for r in resolved.where("valid").collect():
        folder = os.path.join(scratch, f"request_id={r.request_id}")
        name = f"lca_selection_{r.year}_{'FY' if r.mode == 'fiscal' else 'CY'}.csv"
        assert [f for f in os.listdir(folder) if not f.startswith(".")] == [name]
        header, *rows = read_export(os.path.join(folder, name))
        assert header == EXPORT_COLUMNS
        assert [row[EXPORT_COLUMNS.index("employer_name")] for row in rows] == names[r.request_id]
        assert os.path.isdir(os.path.join(folder, name)) == (len(rows) > file_rows)


def test_exports_store_no_second_copy_of_the_selected_filings(spark, scratch):
    rows = [(r, "fiscal", 2024, f"C{i:05d}", f"Employer {i * 7919 % 3001}") for i in range(3000) for r in range(1, 9)]
    selection = spark.createDataFrame(rows, "request_id long, mode string, year int, case_number string, employer_name string").withColumns(
        {c: F.lit(None).cast("timestamp_ntz") for c in ("decision_date", "received_date")})
    resolved = selection.select("request_id", "mode", "year", F.lit(True).alias("valid")).distinct()

    def size(folder: str) -> int:
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f))

    kept = checkpoint_root(spark).removeprefix("file:")
    before = size(kept)
    rq.write_exports(selection, resolved, scratch)
    assert size(kept) - before < size(scratch) / 10


def test_exports_of_one_year_are_written_together(spark):
    sizes = [(1, "fiscal", 2024, 3), (2, "fiscal", 2024, 3), (3, "fiscal", 2024, 30), (4, "fiscal", 2024, 30), (5, "fiscal", 2024, 2), (6, "calendar", 2024, 9)]
    batches = rq.export_batches(spark.createDataFrame(sizes, "request_id long, mode string, year int, rows long"), 10)
    assert {r.request_id: (r.large, r.batch) for r in batches.collect()} == {
        1: (False, 0), 2: (False, 0), 5: (False, 1), 6: (False, 0), 3: (True, 0), 4: (True, 0)}


def test_request_reports_writes_every_table(spark, sf0001, scratch):
    kpis = rq.request_reports(spark, sf0001, out_dir=scratch)
    assert kpis.count() > 0
    for name in ["request_top_employers", "request_top_job_titles", "request_top_occupations",
                 "request_filings_by_state", "request_fiscal_quarters", "request_preview_rows",
                 "rejected_requests", "exports", "request_kpis"]:
        assert os.path.isdir(os.path.join(scratch, name)), name


def test_older_tables_without_job_columns_are_reported_on(spark, sf0001, scratch):
    absent = ["job_title", "soc_code", "soc_title"]
    old = os.path.join(scratch, "old")
    write_clean_parquet(clean_filings_frame(spark, sf0001).drop(*absent), old)
    requests = read_requests(spark, sf0001)
    got = {r.request_id: r for r in rq.answer_requests(requests, open_filings(spark, old), f"{scratch}/out").collect()}

    # Filters on the absent columns exclude nothing, and a job search can't be invalid.
    none = F.lit(None)
    without = requests.withColumns({"job_query": none.cast("string"), "soc_prefix": none.cast("string"),
                                    "job_picks": none.cast("array<string>"), "soc_picks": none.cast("array<string>")})
    e = enriched_filings(spark, sf0001)
    resolved = rq.resolve_requests(without, e)
    wanted = {r.request_id: r for r in rq.kpis_of(rq.select_filings(resolved, e), resolved).collect()}
    assert got == wanted and len(got) > 0

    written = set(os.listdir(f"{scratch}/out"))
    assert {"request_top_employers", "request_filings_by_state", "request_fiscal_quarters", "exports"} <= written
    assert not {"request_top_job_titles", "request_top_occupations"} & written
    preview = spark.read.parquet(f"{scratch}/out/request_preview_rows")
    assert preview.columns == ["request_id", "row_no", *[c for c in PREVIEW_COLUMNS if c not in absent]]
    export = glob.glob(f"{scratch}/out/exports/*/*.csv")[0]
    assert read_export(export)[0] == [c for c in EXPORT_COLUMNS if c not in absent]


def test_previews_put_only_the_first_days_in_order(spark):
    # Request 1 has ten filings a day, request 2 three dated ones and four without a date.
    rows = [(1, f"2024-{m:02d}-{d:02d}", f"C{m}-{d}-{i}") for m in range(1, 4) for d in range(1, 21) for i in range(10)]
    rows += [(2, day, f"C{i}") for i, day in enumerate(["2024-05-01", "2024-05-02", "2024-05-02", None, None, None, None])]
    selection = spark.createDataFrame(rows, "request_id long, day string, case_number string").select(
        "request_id", "case_number", F.to_timestamp_ntz("day", F.lit("yyyy-MM-dd")).alias("decision_date"), F.lit(None).cast("timestamp_ntz").alias("received_date"))

    def kept(n: int) -> dict[int, int]:
        return {r["request_id"]: r["count"] for r in rq.first_days(selection, n).groupBy("request_id").count().collect()}

    assert kept(2) == {1: 10, 2: 3}
    assert kept(3) == {1: 10, 2: 3}
    assert kept(11) == {1: 20, 2: 7}
