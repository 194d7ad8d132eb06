"""Physical plans: pruned scans, no Python evaluation, partial top-k limits."""

from pyspark.sql import functions as F

from lcalens.plans import ingest, reports, requests
from lcalens.sources.tables import read_requests


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(ingest.filing_dates_parsed(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,received_date:string,decision_date:string" in plan
    assert "employer_name" not in plan


def test_no_python_evaluation_in_reports(spark, sf001):
    for df in [reports.year_kpis(spark, sf001), requests.request_top_employers(spark, sf001),
               ingest.clean_filings_frame(spark, sf001)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def scans_of(df) -> list[str]:
    """The table scans of the optimized plan, with what they read."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_requests_read_only_the_years_and_columns_they_need(spark, sf001):
    e = ingest.enriched_filings(spark, sf001)
    ask = "request_id long, year_mode string, year int, worksite_state string, employer_query string, job_query string"
    rows = [(1, "Fiscal Year", 2022, None, None, None), (2, "Calendar Year", 2020, None, None, None),
            (3, "Fiscal Year", 2024, None, "(", None)]
    none = F.lit(None)
    asked = spark.createDataFrame(rows, ask).withColumns(
        {"soc_prefix": none.cast("string"), "job_picks": none.cast("array<string>"), "soc_picks": none.cast("array<string>")})
    selection = requests.select_filings(requests.resolve_requests(asked, e), e)
    filings = [s for s in scans_of(selection.select("request_id", "case_number")) if "case_number" in s]
    # Request 3 can't run, and a calendar year lies in two fiscal years.
    assert filings and all("fiscal_year#" in s and " IN (2020,2021,2022)" in s.split("PartitionFilters")[1] for s in filings)
    assert all("wage" not in s and "worksite_city" not in s for s in filings)
    read = {f.split("fiscal_year=")[1].split("/")[0] for f in requests.requested_years(
        requests.resolve_requests(asked, e), e).select("case_number", F.input_file_name()).distinct().toPandas().iloc[:, 1]}
    assert read == {"2020", "2021", "2022"}
    assert selection.where("request_id = 1").count() == e.where("fiscal_year = 2022").count()
    assert selection.where("request_id = 2").count() == e.where("received_year = 2020").count()


def test_names_are_tested_before_filings_are_joined(spark, sf001):
    e = ingest.enriched_filings(spark, sf001)
    resolved = requests.resolve_requests(read_requests(spark, sf001), e)
    plan = requests.select_filings(resolved, e)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains" in plan and "employer_name_norm#" in plan
    assert not [line for line in plan.splitlines() if "RLIKE" in line and "employer_name_norm#" in line]


def test_counts_of_requests_are_not_exchanged(spark, sf001):
    for job, name in [(requests.request_top_employers, "employer_name"), (requests.request_top_occupations, "soc_code")]:
        plan = plan_of(job(spark, sf001))
        exchanges = [line.split("Exchange hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
        assert any(x.startswith(f"{name}#") for x in exchanges)
        assert not [x for x in exchanges if x.startswith("request_id#") and f"{name}#" in x]


def raw_scans(df) -> int:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().count("lca_disclosures.parquet]")


def test_reports_read_the_stored_table(spark, sf0001):
    jobs = [reports.year_kpis, reports.wage_histogram, reports.employer_concentration,
            reports.fiscal_quarter_counts_by_year, reports.state_median_wage, reports.default_report_kpis,
            reports.prevailing_wage_ratio, ingest.stored_row_order, requests.request_selection]
    for job in jobs:
        assert raw_scans(job(spark, sf0001)) == 0, job.__name__


def test_changed_inputs_are_cleaned_anew(spark, sf0001, scratch):
    tables = f"{scratch}/tables"
    for name in ("lca_disclosures", "disclosure_sources"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    before = ingest.enriched_filings(spark, tables).count()
    # A made-up filing arrives.
    row = spark.read.parquet(f"{tables}/lca_disclosures.parquet").limit(1).withColumns(
        {"row_id": F.lit(10**9).cast("long"), "case_number": F.lit("I-NEW")})
    row.write.mode("append").parquet(f"{tables}/lca_disclosures.parquet")
    assert ingest.enriched_filings(spark, tables).count() == before + 1
