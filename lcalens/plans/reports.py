"""Reports over the enriched filing table.

Each ``*_of`` function takes the enriched table (49 columns) and returns a
lazily evaluated DataFrame; the functions named after a report take
``(spark, tables_dir)``, derive the enriched table from the input tables and
apply the report. Year-mode reports emit two (mode, year) keys per filing
with one ``explode`` so that the calendar and fiscal views come from a
single scan of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lcalens.functions import calendar as cal
from lcalens.functions.wages import annualize_wage
from lcalens.operators.ordering import number_rows
from lcalens.operators.rank import fill_buckets, top_k, top_k_per_group
from lcalens.operators.stats import grouped_medians, join_groups
from lcalens.plans.ingest import enriched_filings
from lcalens.runtime import scratch_dir

TOP_K = 25
PICKER_SIZE = 200
# Stands for any value of a filter.
ALL = "All"
HISTOGRAM_BINS = 20
# Rank accuracy of approximate percentiles: relative rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.01
# Smallest share of a year's filings that makes an employer a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def with_year_modes(e: DataFrame) -> DataFrame:
    """Two rows per filing: ('calendar', received_year) and ('fiscal', fiscal_year); null years dropped."""
    pairs = F.array(
        F.struct(F.lit("calendar").alias("mode"), F.col("received_year").alias("year")),
        F.struct(F.lit("fiscal").alias("mode"), F.col("fiscal_year").alias("year")),
    )
    return (
        e.withColumn("_ym", F.explode(pairs))
        .select("*", F.col("_ym.mode").alias("mode"), F.col("_ym.year").cast("int").alias("year"))
        .drop("_ym")
        .where(F.col("year").isNotNull())
    )


def kpis_by(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Filings, distinct normalized employers and exact median wage per group.

    Names are first reduced to one row per group and name, which spreads a
    group by its names, and these rows are then counted.
    """
    names = rows.select(*group_cols, "employer_name_norm").distinct().groupBy(*group_cols).agg(F.count(F.lit(1)).alias("employers"))
    wages = grouped_medians(rows, group_cols, "wage_annual_from", "median_wage")
    return join_groups(wages, names, group_cols).select(
        *group_cols, F.col("rows").alias("filings"), "employers", "median_wage",
        F.col("median_wage").cast("long").alias("median_wage_whole"),
    )


def year_kpis_of(e: DataFrame) -> DataFrame:
    """Filings, distinct normalized employers and exact median wage per (mode, year)."""
    return kpis_by(with_year_modes(e.select("received_year", "fiscal_year", "employer_name_norm", "wage_annual_from")),
                   ["mode", "year"])


def available_years_of(e: DataFrame) -> DataFrame:
    """Distinct years per mode with the default (largest) year flagged.

    A mode with no year at all fails the job with an error naming the mode:
    the two modes are left-joined to the years and a missing match raises.
    """
    spark = e.sparkSession
    years = with_year_modes(e.select("received_year", "fiscal_year")).select("mode", "year").distinct()
    modes = spark.createDataFrame([("calendar",), ("fiscal",)], "mode string")
    checked = F.broadcast(modes).join(years, "mode", "left").select(
        "mode",
        F.when(F.col("year").isNull(), F.raise_error(F.concat(F.lit("no valid year for mode "), F.col("mode"))))
        .otherwise(F.col("year")).cast("int").alias("year"),
    )
    w = Window.partitionBy("mode")
    return checked.select("mode", "year", (F.col("year") == F.max("year").over(w)).alias("is_default"))


def available_states_of(e: DataFrame) -> DataFrame:
    """Distinct non-null worksite states as stored, numbered in code-point order."""
    states = e.where(F.col("worksite_state").isNotNull()).select("worksite_state").distinct()
    return number_rows(states, [F.col("worksite_state")], "ordinal").select("worksite_state", F.col("ordinal").cast("int"))


def default_report_kpis_of(e: DataFrame) -> DataFrame:
    """Headline figures of the latest calendar year with data, no other filter."""
    latest = e.agg(F.max("received_year")).scalar()
    rows = e.where(F.col("received_year") == latest).select(
        F.col("received_year").cast("int").alias("year"), "employer_name_norm", "wage_annual_from")
    return kpis_by(rows, ["year"])


def monthly_filing_trend_of(e: DataFrame) -> DataFrame:
    """Filings per calendar month over the whole table, oldest month first."""
    return (
        e.where(F.col("received_month").isNotNull())
        .groupBy("received_month").agg(F.count(F.lit(1)).alias("filings"))
        .select("received_month", cal.month_start("received_month").alias("month_start"), "filings")
        .orderBy("month_start")
    )


def monthly_trend_by_state_of(e: DataFrame) -> DataFrame:
    """Filings per (worksite state, month), both non-null."""
    return (
        e.where(F.col("received_month").isNotNull() & F.col("worksite_state").isNotNull())
        .groupBy("worksite_state", "received_month").agg(F.count(F.lit(1)).alias("filings"))
        .select("worksite_state", "received_month", cal.month_start("received_month").alias("month_start"), "filings")
    )


def state_year_filings_of(e: DataFrame) -> DataFrame:
    """Filings per (fiscal year, state) and their share of the year's filings."""
    counts = (
        e.where(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year", "worksite_state").agg(F.count(F.lit(1)).alias("filings"))
    )
    total = F.sum("filings").over(Window.partitionBy("fiscal_year"))
    return (
        counts.withColumn("share", F.col("filings") / total)
        .where(F.col("worksite_state").isNotNull())
        .select("fiscal_year", "worksite_state", "filings", "share")
    )


def employer_year_rankings_of(e: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top raw employer names per fiscal year."""
    rows = e.where(F.col("fiscal_year").isNotNull() & F.col("employer_name").isNotNull())
    return top_k_per_group(rows, ["fiscal_year"], ["employer_name"], k)


def job_title_year_rankings_of(e: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top normalized job titles per fiscal year (the empty title included)."""
    rows = e.where(F.col("fiscal_year").isNotNull())
    return top_k_per_group(rows, ["fiscal_year"], ["job_title_norm"], k)


def occupation_year_rankings_of(e: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top (occupation code, normalized title) pairs per fiscal year."""
    rows = e.where(F.col("fiscal_year").isNotNull() & F.col("soc_code").isNotNull())
    return top_k_per_group(rows, ["fiscal_year"], ["soc_code", "soc_title_norm"], k)


def _median_by(e: DataFrame, key: str, drop_null_key: bool) -> DataFrame:
    rows = e.where(F.col("fiscal_year").isNotNull()).select("fiscal_year", key, "wage_annual_from")
    if drop_null_key:
        rows = rows.where(F.col(key).isNotNull())
    g = ["fiscal_year", key]
    med = grouped_medians(rows, g, "wage_annual_from", "median_wage")
    return med.select(*g, F.col("rows").alias("filings"), F.col("values").alias("wages"), "median_wage")


def employer_median_wage_of(e: DataFrame) -> DataFrame:
    """Median annual wage and filings per (fiscal year, normalized employer)."""
    return _median_by(e, "employer_name_norm", drop_null_key=False)


def occupation_median_wage_of(e: DataFrame) -> DataFrame:
    """Median annual wage and filings per (fiscal year, occupation code)."""
    return _median_by(e, "soc_code", drop_null_key=True)


def state_median_wage_of(e: DataFrame) -> DataFrame:
    """Median annual wage and filings per (fiscal year, worksite state)."""
    return _median_by(e, "worksite_state", drop_null_key=True)


def fiscal_quarter_counts_by_year_of(e: DataFrame) -> DataFrame:
    """Filings per fiscal quarter, four rows per fiscal year."""
    rows = e.where(F.col("fiscal_year").isNotNull()).select(
        "fiscal_year", cal.fiscal_quarter("primary_date").alias("fiscal_quarter")
    )
    counts = rows.groupBy("fiscal_year", "fiscal_quarter").agg(F.count(F.lit(1)).alias("filings"))
    return fill_buckets(counts, ["fiscal_year"], "fiscal_quarter", "filings", F.sequence(F.lit(1), F.lit(4)))


def employers_by_state_of(e: DataFrame) -> DataFrame:
    """Distinct normalized employers and filings per (fiscal year, state)."""
    return (
        e.where(F.col("fiscal_year").isNotNull() & F.col("worksite_state").isNotNull())
        .groupBy("fiscal_year", "worksite_state")
        .agg(F.count_distinct("employer_name_norm").alias("employers"), F.count(F.lit(1)).alias("filings"))
    )


def employer_name_variants_of(e: DataFrame) -> DataFrame:
    """Raw spellings behind each normalized employer name, and the most used one."""
    per_spelling = e.groupBy("employer_name_norm", "employer_name").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("employer_name").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("employer_name").alias("name"))))
    return per_spelling.groupBy("employer_name_norm").agg(
        F.count("employer_name").alias("spellings"),
        F.sum("n").cast("long").alias("filings"),
        top.alias("_top"),
    ).select(
        "employer_name_norm", "spellings", "filings",
        F.col("_top.name").alias("top_spelling"), (-F.col("_top.neg")).cast("long").alias("top_filings"),
    )


def employer_concentration_of(e: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of each fiscal year's filings held by the largest and the top-k raw employer names."""
    dated = e.where(F.col("fiscal_year").isNotNull())
    per_name = dated.groupBy("fiscal_year", "employer_name").agg(F.count(F.lit(1)).alias("n"))
    per_year = per_name.groupBy("fiscal_year").agg(
        F.sum("n").alias("filings"), F.count("employer_name").alias("named_employers"),
    )
    leaders = employer_year_rankings_of(e, k).groupBy("fiscal_year").agg(
        F.sum(F.when(F.col("rank") == 1, F.col("filings"))).alias("top1"), F.sum("filings").alias("topk"),
    )
    share = lambda part: F.coalesce(F.col(part), F.lit(0)) / F.col("filings")
    return per_year.join(leaders, "fiscal_year", "left").select(
        "fiscal_year", "filings", share("top1").alias("top1_share"), share("topk").alias("top25_share"), "named_employers",
    )


def null_group_loss_of(e: DataFrame) -> DataFrame:
    """Per fiscal year (null included), filings missing each grouping value."""
    def missing(c: str):
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))
    return e.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("filings"),
        missing("employer_name").alias("no_employer"),
        missing("worksite_state").alias("no_state"),
        missing("soc_code").alias("no_soc_code"),
        missing("wage_annual_from").alias("no_wage"),
        missing("primary_date").alias("no_date"),
    )


def popular_job_titles_of(e: DataFrame, k: int = PICKER_SIZE) -> DataFrame:
    """The k most frequent normalized job titles, the choices of the job picker."""
    return top_k(e, ["job_title_norm"], k)


def popular_soc_titles_of(e: DataFrame, k: int = PICKER_SIZE) -> DataFrame:
    """The k most frequent normalized occupation titles, the choices of the occupation picker."""
    return top_k(e, ["soc_title_norm"], k)


def year_coverage_of(e: DataFrame) -> DataFrame:
    """Bounds, first and last filing date and filings of each (mode, year)."""
    per_year = with_year_modes(e.select("received_year", "fiscal_year", "primary_date")).groupBy("mode", "year").agg(
        F.min("primary_date").alias("first_date"),
        F.max("primary_date").alias("last_date"),
        F.count(F.lit(1)).alias("filings"),
    )
    return per_year.select(
        "mode", "year",
        cal.year_start("year", "mode").alias("start_date"), cal.year_end("year", "mode").alias("end_date"),
        "first_date", "last_date", "filings",
    )


def fiscal_year_bounds_of(e: DataFrame) -> DataFrame:
    """Date range and readable labels of every selectable (mode, year)."""
    years = available_years_of(e)
    start, end = cal.year_start("year", "mode"), cal.year_end("year", "mode")
    return years.select(
        "mode", "year", start.alias("start_date"), end.alias("end_date"),
        cal.readable_date(start).alias("start_label"), cal.readable_date(end).alias("end_label"),
    )


def wage_histogram_of(e: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Annual wages per fiscal year in equal-width bins between the year's min and max; empty bins count 0."""
    wages = e.where(F.col("fiscal_year").isNotNull() & F.col("wage_annual_from").isNotNull()).select(
        "fiscal_year", F.col("wage_annual_from").alias("v")
    )
    per_year = wages.groupBy("fiscal_year").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    years = per_year.select("fiscal_year", "lo0", ((F.col("hi0") - F.col("lo0")) / F.lit(float(bins))).alias("w"))
    # The highest wage would start a bin of its own.
    regular = F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("w")).cast("int") + 1, F.lit(bins))
    binned = wages.join(years, "fiscal_year").select("fiscal_year", F.when(F.col("w") == 0, F.lit(1)).otherwise(regular).alias("bin"))
    counts = binned.groupBy("fiscal_year", "bin").agg(F.count(F.lit(1)).alias("filings"))
    filled = fill_buckets(counts, ["fiscal_year"], "bin", "filings", F.sequence(F.lit(1), F.lit(bins)))
    return filled.join(years, "fiscal_year").select(
        "fiscal_year", "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
        "filings",
    )


def approx_median_wage_by_year_of(e: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median wage per (mode, year) from a bounded-memory quantile sketch."""
    return with_year_modes(e.select("received_year", "fiscal_year", "wage_annual_from")).groupBy("mode", "year").agg(
        F.count("wage_annual_from").alias("wages"),
        F.percentile_approx("wage_annual_from", 0.5, accuracy).alias("approx_median"),
    )


def approx_wage_quantiles_of(e: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate wage deciles per fiscal year from one quantile sketch per year."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_year = (
        e.where(F.col("fiscal_year").isNotNull() & F.col("wage_annual_from").isNotNull())
        .groupBy("fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("wages"),
            F.percentile_approx("wage_annual_from", qs, accuracy).alias("_values"),
        )
    )
    return per_year.select(
        "fiscal_year", "wages",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))).alias("_qv"),
    ).select("fiscal_year", F.col("_qv.q").alias("q"), "wages", F.col("_qv.v").alias("value"))


def approx_distinct_employers_by_year_of(e: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Filings and HyperLogLog estimate of distinct normalized employers per (mode, year)."""
    return with_year_modes(e.select("received_year", "fiscal_year", "employer_name_norm")).groupBy("mode", "year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.approx_count_distinct("employer_name_norm", rsd).alias("approx_employers"),
    )


def approx_top_employers_of(e: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Raw employer names holding at least ``share`` of a fiscal year's filings.

    Counts per (year, name) are combined map-side before the shuffle, so the
    shuffle carries at most one row per name per map task however skewed the
    names are; the counts are exact, which is within any error bound.
    """
    rows = e.where(F.col("fiscal_year").isNotNull())
    per_name = rows.groupBy("fiscal_year", "employer_name").agg(F.count(F.lit(1)).alias("est_filings"))
    per_year = per_name.groupBy("fiscal_year").agg(F.sum("est_filings").alias("_n"))
    return (
        per_name.join(per_year, "fiscal_year")
        .where(F.col("employer_name").isNotNull() & (F.col("est_filings") >= F.col("_n") * share))
        .select("fiscal_year", "employer_name", "est_filings")
    )


def case_status_by_year_of(e: DataFrame) -> DataFrame:
    """Filings per fiscal year and case status (as stored), with the share of the year's filings."""
    counts = (
        e.where(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year", "case_status").agg(F.count(F.lit(1)).alias("filings"))
    )
    return counts.withColumn("share", F.col("filings") / F.sum("filings").over(Window.partitionBy("fiscal_year")))


def prevailing_wage_ratio_of(e: DataFrame) -> DataFrame:
    """Offered against prevailing wage per fiscal year and wage level.

    Both wages are annualized by their own pay unit with the standard rules.
    Only filings where both are positive count: ``filings``, the exact
    ``median_ratio`` of offered to prevailing, and ``at_or_above_share``,
    the share offering at least the prevailing wage.
    """
    prevailing = annualize_wage("prevailing_wage", "pw_unit_of_pay")
    rows = (
        e.where(F.col("fiscal_year").isNotNull())
        .select("fiscal_year", "pw_wage_level", F.col("wage_annual_from").alias("offered"), prevailing.alias("prevailing"))
        .where((F.col("offered") > 0) & (F.col("prevailing") > 0))
        .select("fiscal_year", "pw_wage_level", (F.col("offered") / F.col("prevailing")).alias("ratio"))
    )
    g = ["fiscal_year", "pw_wage_level"]
    out = grouped_medians(rows, g, "ratio", "median_ratio", {"above": F.col("ratio") >= 1})
    return out.select(*g, F.col("values").alias("filings"), "median_ratio",
                      (F.col("above") / F.col("values")).alias("at_or_above_share"))


def employer_year_over_year_of(e: DataFrame) -> DataFrame:
    """Each employer's filings and median wage per fiscal year beside those of the year before."""
    figures = employer_median_wage_of(e).select("fiscal_year", "employer_name_norm", "filings", "median_wage")
    years = Window.partitionBy("employer_name_norm").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(years) == F.col("fiscal_year") - 1
    previous = figures.select(
        "*", F.when(follows, F.lag("filings").over(years)).alias("prev_filings"),
        F.when(follows, F.lag("median_wage").over(years)).alias("prev_median_wage"),
    )
    return previous.select(
        "*", (F.col("filings") - F.col("prev_filings")).alias("filings_change"),
        F.when(F.col("prev_median_wage") != 0, F.col("median_wage") / F.col("prev_median_wage")).alias("median_wage_ratio"),
    )


def worksite_county_breakdown_of(e: DataFrame) -> DataFrame:
    """Filings and exact median wage per fiscal year, worksite state and county, all three known."""
    place = ["fiscal_year", "worksite_state", "worksite_county"]
    return grouped_medians(e.dropna(subset=place), place, "wage_annual_from", "median_wage").select(
        *place, F.col("rows").alias("filings"), F.col("values").alias("wages"), "median_wage"
    )


def dashboard_summary_of(e: DataFrame) -> DataFrame:
    """Headline figures for every combination of (mode, year), worksite state and occupation group that has filings.

    'All' stands for any state or group. A group is the two digits that an
    occupation code starts with.
    """
    rows = with_year_modes(e.select("received_year", "fiscal_year", "worksite_state", "soc_code", "employer_name_norm", "wage_annual_from"))

    def or_all(choice, name: str):
        return F.explode(F.array_compact(F.array(F.lit(ALL), F.nullif(choice, F.lit(ALL))))).alias(name)

    group = F.nullif(F.regexp_extract("soc_code", "^[0-9]{2}", 0), F.lit(""))
    figures = ["employer_name_norm", "wage_annual_from"]
    by_state = rows.select("mode", "year", or_all(F.col("worksite_state"), "worksite_state"), group.alias("group"), *figures)
    choices = by_state.select("mode", "year", "worksite_state", or_all(F.col("group"), "soc_prefix"), *figures)
    return kpis_by(choices, ["mode", "year", "worksite_state", "soc_prefix"]).drop("median_wage_whole")


# ---- Jobs over a folder of input tables ---------------------------------------

def year_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for every calendar and fiscal year."""
    return year_kpis_of(enriched_filings(spark, tables_dir))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable years per mode with the default year."""
    return available_years_of(enriched_filings(spark, tables_dir))


def available_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices of the state filter."""
    return available_states_of(enriched_filings(spark, tables_dir))


def default_report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the report's opening view."""
    return default_report_kpis_of(enriched_filings(spark, tables_dir))


def monthly_filing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per calendar month over the whole table."""
    return monthly_filing_trend_of(enriched_filings(spark, tables_dir))


def monthly_trend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per worksite state and month."""
    return monthly_trend_by_state_of(enriched_filings(spark, tables_dir))


def state_year_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and share per worksite state and fiscal year."""
    return state_year_filings_of(enriched_filings(spark, tables_dir))


def employer_year_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 raw employer names per fiscal year."""
    return employer_year_rankings_of(enriched_filings(spark, tables_dir))


def job_title_year_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 normalized job titles per fiscal year."""
    return job_title_year_rankings_of(enriched_filings(spark, tables_dir))


def occupation_year_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 occupations per fiscal year."""
    return occupation_year_rankings_of(enriched_filings(spark, tables_dir))


def employer_median_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wage per normalized employer and fiscal year."""
    return employer_median_wage_of(enriched_filings(spark, tables_dir))


def occupation_median_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wage per occupation code and fiscal year."""
    return occupation_median_wage_of(enriched_filings(spark, tables_dir))


def state_median_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wage per worksite state and fiscal year."""
    return state_median_wage_of(enriched_filings(spark, tables_dir))


def fiscal_quarter_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per fiscal quarter for every fiscal year."""
    return fiscal_quarter_counts_by_year_of(enriched_filings(spark, tables_dir))


def employers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employers and filings per worksite state and fiscal year."""
    return employers_by_state_of(enriched_filings(spark, tables_dir))


def employer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings per normalized employer name."""
    return employer_name_variants_of(enriched_filings(spark, tables_dir))


def employer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-1 and top-25 employer shares per fiscal year."""
    return employer_concentration_of(enriched_filings(spark, tables_dir))


def null_group_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings the breakdowns leave out for a missing grouping value, per fiscal year."""
    return null_group_loss_of(enriched_filings(spark, tables_dir))


def popular_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent normalized job titles."""
    return popular_job_titles_of(enriched_filings(spark, tables_dir))


def popular_soc_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent normalized occupation titles."""
    return popular_soc_titles_of(enriched_filings(spark, tables_dir))


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds, first and last date and filings of every selectable year."""
    return year_coverage_of(enriched_filings(spark, tables_dir))


def fiscal_year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date range and labels of every selectable year."""
    return fiscal_year_bounds_of(enriched_filings(spark, tables_dir))


def wage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual wage distribution per fiscal year in 20 bins."""
    return wage_histogram_of(enriched_filings(spark, tables_dir))


def approx_median_wage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median wage per calendar and fiscal year."""
    return approx_median_wage_by_year_of(enriched_filings(spark, tables_dir))


def approx_wage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate wage deciles per fiscal year."""
    return approx_wage_quantiles_of(enriched_filings(spark, tables_dir))


def approx_distinct_employers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employers per calendar and fiscal year."""
    return approx_distinct_employers_by_year_of(enriched_filings(spark, tables_dir))


def approx_top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers holding at least 1% of a fiscal year's filings."""
    return approx_top_employers_of(enriched_filings(spark, tables_dir))


def case_status_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case status mix per fiscal year."""
    return case_status_by_year_of(enriched_filings(spark, tables_dir))


def prevailing_wage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered against prevailing wage per fiscal year and wage level."""
    return prevailing_wage_ratio_of(enriched_filings(spark, tables_dir))


def employer_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sponsor trend: each employer's filings and median wage against the fiscal year before."""
    return employer_year_over_year_of(enriched_filings(spark, tables_dir))


def worksite_county_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and median wage per worksite county and fiscal year."""
    return worksite_county_breakdown_of(enriched_filings(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the headline figures of all common filters as the table ``dashboard_summary``, so that they need no scan of the filings.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    path = f"{(out_dir or scratch_dir(spark, 'dashboard')).rstrip('/')}/dashboard_summary"
    dashboard_summary_of(enriched_filings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
