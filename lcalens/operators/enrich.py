"""Derived columns of the clean and enriched filing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.functions import calendar as cal
from lcalens.functions.text import location_label, norm_text
from lcalens.functions.wages import annualize_wage
from lcalens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ENRICHED_COLUMNS, PRIMARY_DATE_ORDER, TARGET_FIELDS


def clean_helpers() -> list[Column]:
    """The seven helper columns the ingest stores beside the 38 fields."""
    pd = cal.primary_date(*PRIMARY_DATE_ORDER)
    return [
        pd.alias("primary_date"),
        cal.calendar_year(pd).alias("received_year"),
        cal.month_key(pd).alias("received_month"),
        cal.fiscal_year(pd).alias("fiscal_year"),
        location_label("worksite_city", "worksite_state").alias("worksite_location"),
        location_label("employer_city", "employer_state").alias("employer_location"),
    ]


def to_clean(winners: DataFrame) -> DataFrame:
    """Project conformed winning rows onto the 45 stored columns, in order."""
    return winners.select(*TARGET_FIELDS, "source", *clean_helpers()).select(
        *[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields]
    )


def enriched_columns() -> list[Column]:
    """Normalized names and the annual wage used by every report."""
    return [
        norm_text("employer_name").alias("employer_name_norm"),
        norm_text("job_title").alias("job_title_norm"),
        norm_text("soc_title").alias("soc_title_norm"),
        annualize_wage("wage_rate_of_pay_from", "wage_unit_of_pay").alias("wage_annual_from"),
    ]


def enrich(clean: DataFrame) -> DataFrame:
    """The clean table plus normalized names and annual wage (49 columns)."""
    return clean.select(*CLEAN_COLUMNS, *enriched_columns())


def selection_labels() -> list[Column]:
    """Readable date, fiscal quarter and fiscal label of a selected filing."""
    return [
        cal.date_label("primary_date").alias("primary_date_str"),
        cal.fiscal_quarter("primary_date").alias("fiscal_quarter"),
        cal.fiscal_label("fiscal_year").alias("fy_label"),
    ]


def ensure_derived(df: DataFrame) -> DataFrame:
    """Derive whichever helper columns a stored filings table lacks.

    ``primary_date`` and each normalized name or the annual wage are computed
    only when absent. The calendar year and month are recomputed when the year
    column is absent or entirely null, and the fiscal year likewise; stored
    values are kept otherwise. The only job this runs is one small aggregate
    that tells which year columns are entirely null.
    """
    cols = set(df.columns)
    out = df
    if "primary_date" not in cols:
        present = [c for c in PRIMARY_DATE_ORDER if c in cols]
        pd = F.coalesce(*[F.col(c) for c in present]) if present else F.lit(None)
        out = out.withColumn("primary_date", pd.cast("timestamp_ntz"))
    probes = [c for c in ("received_year", "fiscal_year") if c in cols]
    filled = {}
    if probes:
        row = out.agg(*[F.count(F.col(c)).alias(c) for c in probes]).first()
        filled = {c: row[c] > 0 for c in probes}
    pd = F.col("primary_date")
    if not filled.get("received_year", False):
        out = out.withColumn("received_year", cal.calendar_year(pd)).withColumn(
            "received_month", cal.month_key(pd)
        )
    elif "received_month" not in cols:
        out = out.withColumn("received_month", cal.month_key(pd))
    if not filled.get("fiscal_year", False):
        out = out.withColumn("fiscal_year", cal.fiscal_year(pd))
    for name, src in (("employer_name_norm", "employer_name"), ("job_title_norm", "job_title"),
                      ("soc_title_norm", "soc_title")):
        if name not in cols and src in cols:
            out = out.withColumn(name, norm_text(src))
    if "wage_annual_from" not in cols and "wage_rate_of_pay_from" in cols:
        unit = F.col("wage_unit_of_pay") if "wage_unit_of_pay" in cols else F.lit(None).cast("string")
        out = out.withColumn("wage_annual_from", annualize_wage("wage_rate_of_pay_from", unit))
    ordered = [c for c in ENRICHED_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in ENRICHED_COLUMNS]
    return out.select(*ordered, *rest)
