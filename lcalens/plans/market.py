"""Market views of the filings: who sponsors workers, where they are placed, and how long decisions take.

Each ``*_of`` function takes the enriched table; the functions named after a
report take ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lcalens.functions.text import state_code
from lcalens.operators.components import component_roots
from lcalens.operators.conform import typed_fields
from lcalens.operators.stats import counts_below, grouped_medians, medians_of_counts, value_counts
from lcalens.plans.ingest import enriched_columns_of, enriched_filings
from lcalens.runtime import stored
from lcalens.sources.tables import read_disclosures

# Industry sectors that span several two-digit codes.
SECTOR_RANGES = {"31": "31-33", "32": "31-33", "33": "31-33", "44": "44-45", "45": "44-45", "48": "48-49", "49": "48-49"}


def _workers():
    return F.sum(F.coalesce(F.col("total_worker_positions"), F.lit(0.0))).alias("workers")


def _certified():
    return F.lower(F.trim("case_status")) == "certified"


def employer_entities_of(e: DataFrame) -> DataFrame:
    """One row per normalized employer name, with the employer that it belongs to.

    Names that share a tax number of nine digits, directly or through other
    names, are one employer, which goes by its most frequent name.
    """
    named = e.where(F.col("employer_name_norm") != "")
    names = named.groupBy("employer_name_norm").agg(F.count(F.lit(1)).alias("filings"))
    digits = F.regexp_replace("employer_fein", "[^0-9]", "")
    # A mark keeps names and numbers apart that read the same.
    links = named.where(F.length(digits) == 9).select(F.concat(F.lit("n"), "employer_name_norm").alias("a"), F.concat(F.lit("#"), digits).alias("b"))
    roots = component_roots(links).where(F.col("node").startswith("n")).select(F.substr("node", F.lit(2)).alias("employer_name_norm"), "root")
    grouped = names.join(roots, "employer_name_norm", "left").withColumn("root", F.coalesce("root", F.concat(F.lit("n"), "employer_name_norm")))
    employers = grouped.groupBy("root").agg(
        F.min(F.struct((-F.col("filings")).alias("rank"), F.col("employer_name_norm").alias("name")))["name"].alias("employer"),
        F.count(F.lit(1)).alias("names"), F.sum("filings").alias("employer_filings"),
    )
    return grouped.join(employers, "root").select("employer_name_norm", "employer", "names", "filings", "employer_filings")


def employer_to_worksite_flows_of(e: DataFrame) -> DataFrame:
    """Filings and positions per fiscal year from employers' home states to worksite states, with shares of the home state."""
    places = e.select("fiscal_year", state_code("employer_state").alias("home_state"), state_code("worksite_state").alias("work_state"),
                      "total_worker_positions").dropna(subset=["fiscal_year", "home_state", "work_state"])
    flows = places.groupBy("fiscal_year", "home_state", "work_state").agg(F.count(F.lit(1)).alias("filings"), _workers())
    home = Window.partitionBy("fiscal_year", "home_state")
    return flows.withColumn("share", F.col("filings") / F.sum("filings").over(home))


def industry_demand_by_state_of(e: DataFrame) -> DataFrame:
    """Filings and positions per fiscal year, industry sector and worksite state.

    ``concentration`` is the sector's share of the state's filings over its
    share of all filings of the year: above 1, the state files more in it than the country.
    """
    code = F.regexp_extract(F.trim("naics_code"), "^[0-9]{2}", 0)
    ranges = F.create_map(*[F.lit(v) for pair in SECTOR_RANGES.items() for v in pair])
    sector = F.when(code != "", F.coalesce(F.try_element_at(ranges, code), code))
    rows = e.select("fiscal_year", sector.alias("sector"), state_code("worksite_state").alias("state"), "total_worker_positions").dropna(
        subset=["fiscal_year", "sector", "state"])
    cells = rows.groupBy("fiscal_year", "sector", "state").agg(F.count(F.lit(1)).alias("filings"), _workers())

    def total(*keys: str):
        return F.sum("filings").over(Window.partitionBy("fiscal_year", *keys))

    return cells.withColumn("concentration", (F.col("filings") / total("state")) / (total("sector") / total()))


def workers_in_place_by_month_of(e: DataFrame) -> DataFrame:
    """Certified filings, and their positions, that run on the first day of each month per worksite state.

    Filings count at the month in which they start and are taken off after
    their last; running totals of these changes give the months between.
    """
    begin, end = F.to_date("begin_date"), F.to_date("end_date")
    month = F.trunc(begin, "month")
    rows = e.where(_certified()).select(
        state_code("worksite_state").alias("state"), F.coalesce("total_worker_positions", F.lit(0.0)).alias("workers"),
        F.when(month == begin, month).otherwise(F.add_months(month, 1)).alias("first"), F.add_months(F.trunc(end, "month"), 1).alias("after"),
    ).where(F.col("state").isNotNull() & (F.col("first") < F.col("after")))
    changes = rows.select("state", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("n"), F.col("workers").alias("w")),
        F.struct(F.col("after").alias("month"), F.lit(-1).alias("n"), (-F.col("workers")).alias("w")),
    )).alias("c")).groupBy("state", "c.month").agg(F.sum("c.n").alias("n"), F.sum("c.w").alias("w"))
    months = Window.partitionBy("state").orderBy("month")
    totals = changes.select("state", "month", F.lead("month").over(months).alias("next"), F.sum("n").over(months).alias("filings"),
                            F.sum("w").over(months).alias("workers")).where("filings > 0")
    each = F.explode(F.sequence(F.col("month"), F.add_months("next", -1), F.expr("interval 1 month")))
    return totals.select(each.alias("m"), "state", "filings", "workers").select(
        F.date_format("m", "yyyy-MM").alias("month"), "state", "filings", "workers")


def decision_times_of(raw: DataFrame) -> DataFrame:
    """Cases per month of receipt, how many were decided, and after how many days.

    ``raw`` holds every version of each case. A case is received on its first
    received date and decided on its first decision or certification from then on.
    """
    dates = ["received_date", "decision_date", "original_cert_date"]
    parsed = typed_fields(raw, ["case_number"], dates).where(F.col("case_number").isNotNull())
    days = parsed.select("case_number", *[F.to_date(d).alias(d) for d in dates])
    cases = days.groupBy("case_number").agg(
        F.min("received_date").alias("received"),
        # At most one entry per calendar day, however often a case number repeats.
        F.array_union(F.collect_set("decision_date"), F.collect_set("original_cert_date")).alias("decisions"),
    ).where(F.col("received").isNotNull())
    first = F.array_min(F.filter("decisions", lambda d: d >= F.col("received")))
    waits = cases.select(F.date_format("received", "yyyy-MM").alias("month"), F.datediff(first, "received").alias("days"))
    medians = grouped_medians(waits, ["month"], "days", "median_days")
    counts = waits.dropna().groupBy("month", "days").agg(F.count(F.lit(1)).alias("n"))
    upto, month = Window.partitionBy("month").orderBy("days"), Window.partitionBy("month")
    reached = counts.select("month", "days", (10 * F.sum("n").over(upto) >= 9 * F.sum("n").over(month)).alias("enough"))
    p90 = reached.where("enough").groupBy("month").agg(F.min("days").alias("p90_days"))
    return medians.join(p90, "month", "left").select(
        "month", F.col("rows").alias("cases"), F.col("values").alias("decided"), "median_days", "p90_days")


def wage_against_peers_of(e: DataFrame) -> DataFrame:
    """Where each filing's annual wage stands among filings for the same occupation, worksite state and fiscal year.

    An occupation is the first six digits of its code, however it is written.
    ``share_below`` is the share of these peers, the filing included, that
    offer less. Filings that lack one of the four values are left out.
    """
    digits = F.regexp_replace("soc_code", "[^0-9]", "")
    group = ["fiscal_year", "occupation", "state"]
    offers = e.select(
        "case_number", "fiscal_year", F.when(F.length(digits) >= 6, F.left(digits, F.lit(6))).alias("occupation"),
        state_code("worksite_state").alias("state"), "wage_annual_from",
    ).dropna(subset=[*group, "wage_annual_from"])
    counts = value_counts(offers, group, "wage_annual_from")
    medians = medians_of_counts(counts, group, "wage_annual_from", "peer_median").select(*group, F.col("rows").alias("peers"), "peer_median")
    # One row per group and wage, so equal offers are placed once.
    places = counts_below(counts, group, "wage_annual_from").drop("n").join(medians, group)
    return offers.join(places, [*group, "wage_annual_from"]).select(
        "case_number", *group, "wage_annual_from", "peers", "peer_median", (F.col("below") / F.col("peers")).alias("share_below"))


def sponsor_profiles_of(e: DataFrame) -> DataFrame:
    """One row per employer, all spellings of its name together: size, active years, main state and occupation, and pay.

    The main state and occupation are those of most filings, the first in
    code point order if several have as many.
    """
    names = stored(employer_entities_of(e).select("employer_name_norm", "employer"), "employer-names")
    filings = e.select(
        "employer_name_norm", "fiscal_year", state_code("worksite_state").alias("state"), F.nullif("soc_title_norm", F.lit("")).alias("occupation"),
        "wage_annual_from", F.coalesce(_certified(), F.lit(False)).cast("int").alias("certified"),
    ).join(names, "employer_name_norm").drop("employer_name_norm")

    def most_frequent(c: str, name: str) -> DataFrame:
        counts = filings.dropna(subset=[c]).groupBy("employer", c).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("employer").agg(F.min(F.struct(-F.col("n"), c))[c].alias(name), F.count(F.lit(1)).alias(f"{c}s"))

    sizes = filings.groupBy("employer").agg(
        F.count(F.lit(1)).alias("filings"), F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        (F.sum("certified") / F.count(F.lit(1))).alias("certified_share"),
    )
    medians = grouped_medians(filings, ["employer"], "wage_annual_from", "median_wage").select("employer", "median_wage")
    return (
        sizes.join(medians, "employer").join(most_frequent("state", "top_state"), "employer", "left")
        .join(most_frequent("occupation", "top_occupation"), "employer", "left")
        .select("employer", "filings", "first_year", "last_year", F.coalesce("states", F.lit(0)).cast("long").alias("states"),
                "top_state", "top_occupation", "median_wage", "certified_share")
    )


# ---- Jobs over a folder of input tables ---------------------------------------

def employer_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which spellings of employer names are one employer, by shared tax numbers."""
    return employer_entities_of(enriched_columns_of(spark, tables_dir, ["employer_name_norm", "employer_fein"]))


def employer_to_worksite_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where workers are placed, by their employer's home state."""
    return employer_to_worksite_flows_of(enriched_filings(spark, tables_dir))


def industry_demand_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industries and regions with high demand for foreign workers."""
    return industry_demand_by_state_of(enriched_filings(spark, tables_dir))


def workers_in_place_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified positions that run at the start of each month per worksite state."""
    return workers_in_place_by_month_of(enriched_filings(spark, tables_dir))


def decision_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long applications wait for their first decision, by month of receipt."""
    return decision_times_of(read_disclosures(spark, tables_dir))


def wage_against_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every offered wage compares with its market."""
    return wage_against_peers_of(enriched_filings(spark, tables_dir))


def sponsor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per sponsoring employer."""
    return sponsor_profiles_of(enriched_filings(spark, tables_dir))
