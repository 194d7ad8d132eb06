"""Saved report requests, answered all at once.

A request names a year mode and year plus optional state, employer search,
job search, job picks, occupation-code prefix and occupation picks. All
requests are answered from a stored clean table: only the years that some
request asks for are read, each distinct name is tested once against each
distinct search, and one join then decides which filings each request selects.
Filters and output columns that the stored table lacks are left out. Per-request
rankings, breakdowns and previews combine rows before they are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lcalens.functions import calendar as cal
from lcalens.functions.patterns import literal_found, pattern_found, pattern_is_valid, search_text, strip_text
from lcalens.operators.dedup import recency
from lcalens.operators.enrich import selection_labels
from lcalens.operators.rank import fill_buckets, top_k_per_group
from lcalens.plans.ingest import enriched_filings
from lcalens.plans.reports import TOP_K, kpis_by, with_year_modes
from lcalens.runtime import scratch_dir, stored
from lcalens.schema import EXPORT_COLUMNS, PREVIEW_COLUMNS
from lcalens.sources.clean_store import CSV_OPTIONS
from lcalens.sources.files import drop_staging, file_listing, move, write_text
from lcalens.sources.tables import read_requests

PREVIEW_ROWS = 50
# Rows of one exported file, which spreadsheets still open.
EXPORT_FILE_ROWS = 1_000_000
# What the reports of a request read of each selected filing.
REPORT_COLUMNS = [
    "case_number", "decision_date", "received_date", "employer_name_norm", "job_title_norm", "soc_title_norm",
    "primary_date", "fiscal_year", "received_year", "worksite_state", "employer_name", "job_title", "soc_code", "soc_title",
    "wage_annual_from", "wage_unit_of_pay",
]


def select_present(df: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` that ``df`` has, in the order given."""
    return [c for c in columns if c in df.columns]


def _has_items(c: str) -> Column:
    return F.coalesce(F.size(F.col(c)), F.lit(0)) > 0


def resolve_requests(requests: DataFrame, e: DataFrame) -> DataFrame:
    """Normalize every request's parameters and decide whether it can run.

    Columns: ``request_id``, ``mode`` ('calendar' when ``year_mode`` starts
    with 'Calendar', else 'fiscal'), ``year`` (the request's year, or the
    latest year of that mode in ``e``), ``state`` (null when absent or
    'All'), ``emp_q`` and ``job_q`` (trimmed, upper-cased search patterns,
    null when blank), ``job_picks`` and ``soc_picks`` (null when empty),
    ``prefix`` (trimmed, null when blank) and ``valid``. A filter on a column
    that ``e`` lacks is null, too: it excludes nothing and can't be invalid.
    """
    latest = (
        with_year_modes(e.select("received_year", "fiscal_year"))
        .groupBy("mode").agg(F.max("year").alias("_latest"))
    )

    def on(column: str, value: Column, name: str) -> Column:
        # A condition that is never true keeps the type.
        return F.when(F.lit(column in e.columns), value).alias(name)

    prefix = strip_text("soc_prefix")
    resolved = requests.select(
        "request_id",
        F.when(F.col("year_mode").startswith("Calendar"), F.lit("calendar")).otherwise(F.lit("fiscal")).alias("mode"),
        F.col("year").cast("int").alias("_year"),
        on("worksite_state", F.when(~F.col("worksite_state").eqNullSafe("All"), F.col("worksite_state")), "state"),
        on("employer_name_norm", search_text("employer_query"), "emp_q"),
        on("job_title_norm", search_text("job_query"), "job_q"),
        on("job_title_norm", F.when(_has_items("job_picks"), F.col("job_picks")), "job_picks"),
        on("soc_code", F.when(F.length(prefix) > 0, prefix), "prefix"),
        on("soc_title_norm", F.when(_has_items("soc_picks"), F.col("soc_picks")), "soc_picks"),
    )
    valid = (F.col("emp_q").isNull() | pattern_is_valid("emp_q")) & (
        F.col("job_q").isNull() | pattern_is_valid("job_q")
    )
    # The latest-year table has one row per mode (two rows).
    return resolved.join(F.broadcast(latest), "mode", "left").select(
        "request_id", "mode",
        F.coalesce(F.col("_year"), F.col("_latest")).cast("int").alias("year"),
        "state", "emp_q", "job_q", "job_picks", "prefix", "soc_picks", valid.alias("valid"),
    )


def requested_years(resolved: DataFrame, e: DataFrame) -> DataFrame:
    """``e`` without the fiscal years that no valid request can select from, so that their files aren't read.

    A calendar year lies in two fiscal years. One number per year is held on the driver.
    """
    years = F.when(F.col("mode") == "fiscal", F.array("year")).otherwise(F.array("year", F.col("year") + 1))
    asked = resolved.where(F.col("valid")).select(F.explode(years).alias("year")).distinct().dropna()
    return e.where(F.col("fiscal_year").isin(sorted(r["year"] for r in asked.collect())))


def matching_names(names: DataFrame, name: str, searches: DataFrame, literal: bool = False) -> DataFrame:
    """(``name``, ``q``) for each distinct name that a distinct search ``q`` finds.

    Every name is tested once against every search, which no join key can avoid.
    """
    test = literal_found(F.col(name), F.col("q")) if literal else pattern_found(F.col(name), F.col("q"))
    return names.select(name).distinct().join(searches.select("q").distinct(), test)


def _with_searches(rows: DataFrame, name: str, searches: DataFrame, found: str) -> DataFrame:
    """``rows`` with the array ``found``: the searches that find the row's ``name``, null if none does."""
    if name not in rows.columns:
        return rows.withColumn(found, F.lit(None).cast("array<string>"))
    hits = matching_names(rows, name, searches.where(F.col("q").isNotNull()), literal=False)
    # Written, so that filings are only moved for this join if there are very many matching names.
    per_name = stored(hits.groupBy(name).agg(F.collect_list("q").alias(found)), "matching-names")
    return rows.join(per_name, name, "left")


def _filters(r: DataFrame, rows: DataFrame) -> Column:
    tests = {
        "state": ("worksite_state", lambda c: c == r["state"]),
        "emp_q": ("_employer_searches", lambda c: F.array_contains(c, r["emp_q"])),
        "job_q": ("_job_searches", lambda c: F.array_contains(c, r["job_q"])),
        "job_picks": ("job_title_norm", lambda c: F.array_contains(r["job_picks"], c)),
        "prefix": ("soc_code", lambda c: c.startswith(r["prefix"])),
        "soc_picks": ("soc_title_norm", lambda c: F.array_contains(r["soc_picks"], c)),
    }
    both = (rows["mode"] == r["mode"]) & (rows["year"] == r["year"])
    for param, (column, test) in tests.items():
        if column in rows.columns:
            both &= r[param].isNull() | F.coalesce(test(rows[column]), F.lit(False))
    return both


def select_filings(resolved: DataFrame, e: DataFrame, counted: str | None = None) -> DataFrame:
    """The filings each valid request selects, with ``request_id``, ``mode`` and ``year`` in front.

    Of ``e``, only ``REPORT_COLUMNS`` and the years asked for are read. If the
    values of a column are ``counted`` per request, filings are dealt over the
    tasks by it before requests select them: each task then counts its share of
    the values, and the counts, which requests multiply, need not be exchanged.
    """
    reqs = resolved.where(F.col("valid")).select(
        "request_id", "mode", "year", "state", "emp_q", "job_q", "job_picks", "prefix", "soc_picks"
    ).alias("r")
    columns = select_present(e, REPORT_COLUMNS)
    rows = requested_years(resolved, e).select(*columns)
    rows = _with_searches(rows, "employer_name_norm", reqs.select(F.col("emp_q").alias("q")), "_employer_searches")
    rows = _with_searches(rows, "job_title_norm", reqs.select(F.col("job_q").alias("q")), "_job_searches")
    if counted:
        rows = rows.repartition(int(e.sparkSession.conf.get("spark.sql.shuffle.partitions")), counted)
    rows = with_year_modes(rows).alias("f")
    joined = rows.join(reqs, _filters(reqs, rows))
    return joined.select(F.col("r.request_id").alias("request_id"), F.col("r.mode").alias("mode"),
                         F.col("r.year").alias("year"), *[F.col(f"f.{c}") for c in columns])


def rejected_of(requests: DataFrame, searches: tuple[str, ...] = ("employer_query", "job_query")) -> DataFrame:
    """Requests of which one of the ``searches`` is not a valid pattern once upper-cased."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("query")) for c in searches])
    checks = requests.select("request_id", F.explode(fields).alias("_f")).select(
        "request_id", F.col("_f.field").alias("field"), F.col("_f.query").alias("query")
    )
    q = search_text("query")
    return checks.where(q.isNotNull() & ~pattern_is_valid(q))


def kpis_of(selection: DataFrame, resolved: DataFrame) -> DataFrame:
    """Filings, distinct normalized employers and exact median wage per valid request."""
    agg = kpis_by(selection.select("request_id", "employer_name_norm", "wage_annual_from"), ["request_id"])
    valid = resolved.where(F.col("valid")).select("request_id", "mode", "year")
    return valid.join(agg, "request_id", "left").select(
        "request_id", "mode", "year",
        F.coalesce(F.col("filings"), F.lit(0)).cast("long").alias("filings"),
        F.coalesce(F.col("employers"), F.lit(0)).cast("long").alias("employers"),
        "median_wage", "median_wage_whole",
    )


def top_employers_of(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_per_group(selection.where(F.col("employer_name").isNotNull()), ["request_id"], ["employer_name"], k)


def top_employers_normalized_of(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_per_group(selection, ["request_id"], ["employer_name_norm"], k)


def top_job_titles_of(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_per_group(selection, ["request_id"], ["job_title_norm"], k)


def top_occupations_of(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = selection.where(F.col("soc_code").isNotNull())
    return top_k_per_group(rows, ["request_id"], ["soc_code", "soc_title_norm"], k)


def filings_by_state_of(selection: DataFrame) -> DataFrame:
    return (
        selection.where(F.col("worksite_state").isNotNull())
        .groupBy("request_id", "worksite_state").agg(F.count(F.lit(1)).alias("filings"))
    )


def fiscal_quarters_of(selection: DataFrame, resolved: DataFrame) -> DataFrame:
    """Selected filings per fiscal quarter, four rows per valid fiscal request."""
    counts = (
        selection.where(F.col("mode") == "fiscal")
        .groupBy("request_id", cal.fiscal_quarter("primary_date").alias("fiscal_quarter"))
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    keys = resolved.where(F.col("valid") & (F.col("mode") == "fiscal")).select("request_id")
    return fill_buckets(counts, ["request_id"], "fiscal_quarter", "filings", F.sequence(F.lit(1), F.lit(4)), keys=keys)


def _stored_order() -> list[Column]:
    return [recency().asc_nulls_last(), F.col("case_number").asc_nulls_last()]


def first_days(selection: DataFrame, n: int) -> DataFrame:
    """The selected filings of the days that hold the first ``n`` of each request in stored order.

    Filings are counted per request and day, so that the rest need not be put
    in order. One row per request is sent to every task.
    """
    days = selection.groupBy("request_id", recency().alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("request_id").orderBy(F.col("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    needed = days.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(F.col("_before") < n)
    last = needed.groupBy("request_id").agg(F.max("_day").alias("_last"), F.bool_or(F.col("_day").isNull()).alias("_undated"))
    return selection.join(F.broadcast(last), "request_id").where(F.col("_undated") | (recency() <= F.col("_last"))).drop("_last", "_undated")


def preview_rows_of(selection: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` selected filings of each request in stored order: readable labels and the preview columns that exist."""
    w = Window.partitionBy("request_id").orderBy(*_stored_order())
    labelled = first_days(selection, n).select("*", *selection_labels())
    return (
        labelled.withColumn("row_no", F.row_number().over(w))
        .where(F.col("row_no") <= n)
        .select("request_id", F.col("row_no").cast("int"), *select_present(labelled, PREVIEW_COLUMNS))
    )


def export_file_name(mode: Column, year: Column) -> Column:
    """``lca_selection_{year}_{FY|CY}.csv``."""
    suffix = F.when(mode == "fiscal", F.lit("_FY")).otherwise(F.lit("_CY"))
    return F.concat(F.lit("lca_selection_"), year.cast("string"), suffix, F.lit(".csv"))


def export_rows_of(selection: DataFrame) -> DataFrame:
    """Every selected filing with the export columns and its request's file name."""
    return selection.select(
        "request_id", export_file_name(F.col("mode"), F.col("year")).alias("file_name"), "case_number",
        *select_present(selection, EXPORT_COLUMNS),
    )


def export_batches(sizes: DataFrame, file_rows: int) -> DataFrame:
    """Requests whose exports are written together: ``request_id``, ``large`` (more than one file) and ``batch``.

    ``sizes`` has the ``rows`` that each request selects. Requests of one year
    select many of the same filings, so they are put into one batch, up to half
    a file of small exports or four files of large ones.
    """
    large = F.col("rows") > file_rows
    earlier = Window.partitionBy("mode", "year", "large").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    return sizes.withColumn("large", large).select(
        "request_id", "large", F.floor(before / F.when(F.col("large"), 4.0 * file_rows).otherwise(file_rows / 2)).alias("batch"))


def write_exports(selection: DataFrame, resolved: DataFrame, out_path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """Write what each valid request selects as UTF-8 CSV with header: ``request_id=<id>/<file name>`` in ``out_path``.

    Rows stand in stored order. A selection of more than ``file_rows`` rows
    becomes a folder of that name with numbered files of up to so many rows,
    each with a header; an empty selection becomes a file with the header
    alone. ``selection`` is read several times, but its rows are moved only
    once, those of one filing side by side, which compresses them well. The
    files are written aside, by many tasks at once, and get their names when
    all are finished. One row per file is held on the driver.
    """
    spark = selection.sparkSession
    columns = select_present(selection, EXPORT_COLUMNS)
    sizes = stored(selection.groupBy("request_id", "mode", "year").agg(F.count(F.lit(1)).alias("rows")), "export-sizes")
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    rows = selection.select("request_id", "mode", "year", "case_number", recency().alias("_day"), *columns).join(
        F.broadcast(export_batches(sizes, file_rows)), "request_id")
    order = [F.col("_day").asc_nulls_last(), F.col("case_number").asc_nulls_last()]
    # Only large exports are cut by their order: rows with equal keys stay in one task.
    cuts = [F.when(F.col("large"), F.col(c)).asc_nulls_last() for c in ("_day", "case_number")]
    staging = scratch_dir(spark, "exports")
    (rows.repartitionByRange(2 * total // file_rows + 1, "mode", "year", "large", "batch", *cuts)
         .sortWithinPartitions("request_id", *order).select("request_id", *columns)
         .write.options(**CSV_OPTIONS).option("maxRecordsPerFile", file_rows).partitionBy("request_id").csv(staging))

    name = export_file_name(F.col("mode"), F.col("year")).alias("name")
    found = [F.regexp_extract("path", r"/request_id=(\d+)/part-(\d+)-.*\.c(\d+)\.", i).cast("long") for i in (1, 2, 3)]
    per_request: dict[int, list] = {}
    for request, task, number, path in file_listing(spark, staging).select(*found, "path").collect():
        per_request.setdefault(request, []).append((task, number, path))
    for r in resolved.where(F.col("valid")).select("request_id", name).collect():
        target = f"{out_path.rstrip('/')}/request_id={r['request_id']}/{r['name']}"
        parts = sorted(per_request.get(r["request_id"], []))
        if not parts:
            write_text(spark, target, ",".join(columns) + "\n")
        for number, (*_, path) in enumerate(parts):
            move(spark, path, target if len(parts) == 1 else f"{target}/part-{number:05d}.csv")
    drop_staging(spark, staging)


def pattern_matches_of(requests: DataFrame, e: DataFrame, query_col: str, name_col: str,
                       literal: bool = False) -> DataFrame:
    """Distinct values of ``name_col`` that each request's search finds, with their filings.

    Values are counted first (one row per distinct value), then tested against
    every distinct search, however many requests repeat it.
    """
    searches = requests.select("request_id", search_text(query_col).alias("q")).where(F.col("q").isNotNull())
    if not literal:
        searches = searches.where(pattern_is_valid("q"))
    names = e.groupBy(name_col).agg(F.count(F.lit(1)).alias("filings"))
    found = matching_names(names, name_col, searches, literal).join(names, name_col)
    return found.join(searches, "q").select("request_id", name_col, "filings")


def soc_prefix_matches_of(requests: DataFrame, e: DataFrame) -> DataFrame:
    """Filings and distinct codes each saved occupation-code prefix selects.

    Every distinct code is expanded into its own prefixes, so matching is an
    equi-join on the prefix text rather than a test of every pair.
    """
    prefixes = requests.select(strip_text("soc_prefix").alias("prefix")).where(
        F.length("prefix") > 0
    ).distinct()
    codes = e.where(F.col("soc_code").isNotNull()).groupBy("soc_code").agg(F.count(F.lit(1)).alias("n"))
    expanded = codes.select(
        "soc_code", "n",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("soc_code")),
                              lambda i: F.substring(F.col("soc_code"), 1, i))).alias("prefix"),
    ).distinct()
    matched = expanded.groupBy("prefix").agg(F.sum("n").alias("filings"), F.count(F.lit(1)).alias("codes"))
    return prefixes.join(matched, "prefix", "left").select(
        "prefix",
        F.coalesce(F.col("filings"), F.lit(0)).cast("long").alias("filings"),
        F.coalesce(F.col("codes"), F.lit(0)).cast("long").alias("codes"),
    )


# ---- Jobs over a folder of input tables ---------------------------------------

def _selection(spark: SparkSession, tables_dir: str, counted: str | None = None) -> tuple[DataFrame, DataFrame]:
    e = enriched_filings(spark, tables_dir)
    resolved = stored(resolve_requests(read_requests(spark, tables_dir), e), "requests")
    return select_filings(resolved, e, counted), resolved


def request_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request, case) pairs: the clean filings every valid request selects."""
    sel, _ = _selection(spark, tables_dir)
    return sel.select("request_id", "case_number")


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot run because a search is not a valid pattern."""
    return rejected_of(read_requests(spark, tables_dir))


def request_top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 raw employer names among each valid request's selected filings."""
    sel, _ = _selection(spark, tables_dir, counted="employer_name")
    return top_employers_of(sel)


def request_top_employers_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 normalized employer names among each valid request's selected filings."""
    sel, _ = _selection(spark, tables_dir, counted="employer_name_norm")
    return top_employers_normalized_of(sel)


def request_top_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 normalized job titles among each valid request's selected filings."""
    sel, _ = _selection(spark, tables_dir, counted="job_title_norm")
    return top_job_titles_of(sel)


def request_top_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 (occupation code, normalized title) pairs among each valid request's selected filings."""
    sel, _ = _selection(spark, tables_dir, counted="soc_code")
    return top_occupations_of(sel)


def request_filings_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected filings per worksite state for each valid request."""
    sel, _ = _selection(spark, tables_dir)
    return filings_by_state_of(sel)


def request_fiscal_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected filings per fiscal quarter, four rows per valid fiscal-year request."""
    sel, resolved = _selection(spark, tables_dir)
    return fiscal_quarters_of(sel, resolved)


def request_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 50 selected filings of each valid request in stored order, with readable labels."""
    sel, _ = _selection(spark, tables_dir)
    return preview_rows_of(sel)


def request_export_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All selected filings with the export columns; also writes the per-request CSV files."""
    sel, resolved = _selection(spark, tables_dir)
    write_exports(sel, resolved, out_dir or scratch_dir(spark, "export-files"))
    return export_rows_of(sel)


def answer_requests(requests: DataFrame, e: DataFrame, out_dir: str) -> DataFrame:
    """Answer every request from the stored table ``e``; write all reports to ``out_dir`` and return the headline figures.

    The selection is written once and every report reads it back. ``e`` may
    lack columns, as older copies do (see ``open_filings``): filters on them
    exclude nothing, their rankings are left out, and previews and exports hold
    the columns that exist.
    """
    spark, out = e.sparkSession, out_dir.rstrip("/")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    resolved = kept(resolve_requests(requests, e), "resolved_requests")
    sel = kept(select_filings(resolved, e), "selection")
    has_jobs = "job_title_norm" in e.columns
    kept(top_employers_of(sel), "request_top_employers")
    if has_jobs:
        kept(top_job_titles_of(sel), "request_top_job_titles")
    if {"soc_code", "soc_title_norm"} <= set(e.columns):
        kept(top_occupations_of(sel), "request_top_occupations")
    kept(filings_by_state_of(sel), "request_filings_by_state")
    kept(fiscal_quarters_of(sel, resolved), "request_fiscal_quarters")
    kept(preview_rows_of(sel), "request_preview_rows")
    kept(rejected_of(requests, ("employer_query", "job_query") if has_jobs else ("employer_query",)), "rejected_requests")
    write_exports(sel, resolved, f"{out}/exports")
    return kept(kpis_of(sel, resolved), "request_kpis")


def request_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every request: write each report table and the exports, return the headline figures."""
    e = enriched_filings(spark, tables_dir)
    return answer_requests(read_requests(spark, tables_dir), e, out_dir or scratch_dir(spark, "reports"))


def employer_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized employer names each saved employer search matches."""
    return pattern_matches_of(read_requests(spark, tables_dir), enriched_filings(spark, tables_dir),
                              "employer_query", "employer_name_norm")


def job_title_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized job titles each saved job search matches."""
    return pattern_matches_of(read_requests(spark, tables_dir), enriched_filings(spark, tables_dir),
                              "job_query", "job_title_norm")


def employer_literal_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized employer names containing each saved employer search as plain text."""
    return pattern_matches_of(read_requests(spark, tables_dir), enriched_filings(spark, tables_dir),
                              "employer_query", "employer_name_norm", literal=True)


def soc_prefix_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and codes per distinct saved occupation-code prefix."""
    return soc_prefix_matches_of(read_requests(spark, tables_dir), enriched_filings(spark, tables_dir))
