"""Column names and types of the filing tables.

A raw disclosure row carries every field as cell text. The clean table keeps
38 filing fields at fixed types and appends seven helpers; reporting adds four
enriched columns on top. Everything here is plain data so that every job and
test binds to one declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 filing fields of the clean schema, in stored order.
TARGET_FIELDS = [
    "case_number", "case_status", "received_date", "decision_date", "original_cert_date",
    "visa_class", "job_title", "soc_code", "soc_title", "full_time_position",
    "begin_date", "end_date", "total_worker_positions",
    "new_employment", "continued_employment", "change_previous_employment",
    "new_concurrent_employment", "change_employer", "amended_petition",
    "employer_name", "employer_city", "employer_state", "employer_postal_code",
    "employer_country", "employer_fein", "naics_code",
    "worksite_city", "worksite_county", "worksite_state", "worksite_postal_code",
    "wage_rate_of_pay_from", "wage_rate_of_pay_to", "wage_unit_of_pay",
    "prevailing_wage", "pw_unit_of_pay", "pw_wage_level", "pw_oes_year",
    "total_worksite_locations",
]

# Fields parsed as dates.
DATE_FIELDS = ["received_date", "decision_date", "original_cert_date", "begin_date", "end_date"]

# Fields parsed as numbers.
NUMBER_FIELDS = [
    "total_worker_positions", "new_employment", "continued_employment",
    "change_previous_employment", "new_concurrent_employment", "change_employer",
    "wage_rate_of_pay_from", "wage_rate_of_pay_to", "prevailing_wage", "pw_oes_year",
    "total_worksite_locations",
]

# The remaining 22 fields stay text.
TEXT_FIELDS = [f for f in TARGET_FIELDS if f not in DATE_FIELDS and f not in NUMBER_FIELDS]

# Extra fields that newer files carry; never part of the clean schema.
EXTRA_RAW_FIELDS = ["secondary_entity", "agent_firm_name"]

# Cell texts that spreadsheet readers treat as missing; compared exactly.
NULL_TOKENS = ["", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Order in which the first present date becomes the primary date.
PRIMARY_DATE_ORDER = ["received_date", "decision_date", "begin_date", "original_cert_date", "end_date"]


def field_type(name: str) -> T.DataType:
    """Spark type of one of the 38 filing fields."""
    if name in DATE_FIELDS:
        return T.TimestampNTZType()
    if name in NUMBER_FIELDS:
        return T.DoubleType()
    return T.StringType()


# Helpers appended by the ingest, in stored order.
CLEAN_HELPERS = [
    ("source", T.StringType()),
    ("primary_date", T.TimestampNTZType()),
    ("received_year", T.IntegerType()),
    ("received_month", T.StringType()),
    ("fiscal_year", T.IntegerType()),
    ("worksite_location", T.StringType()),
    ("employer_location", T.StringType()),
]

# Columns added for reporting on top of the clean table.
ENRICHED_HELPERS = [
    ("employer_name_norm", T.StringType()),
    ("job_title_norm", T.StringType()),
    ("soc_title_norm", T.StringType()),
    ("wage_annual_from", T.DoubleType()),
]

CLEAN_SCHEMA = T.StructType(
    [T.StructField(f, field_type(f), True) for f in TARGET_FIELDS]
    + [T.StructField(n, t, True) for n, t in CLEAN_HELPERS]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

ENRICHED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField(n, t, True) for n, t in ENRICHED_HELPERS]
)
ENRICHED_COLUMNS = ENRICHED_SCHEMA.fieldNames()

# Raw rows as they come from the sheet reader: every field is text.
RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False), T.StructField("source_tag", T.StringType(), False)]
    + [T.StructField(f, T.StringType(), True) for f in TARGET_FIELDS + EXTRA_RAW_FIELDS]
)

# Columns of a report preview and of an export, in display order.
PREVIEW_COLUMNS = [
    "primary_date_str", "fy_label", "fiscal_quarter", "employer_name", "job_title",
    "soc_code", "soc_title", "worksite_state", "wage_annual_from",
]
EXPORT_COLUMNS = [
    "primary_date", "fiscal_year", "received_year", "worksite_state", "employer_name",
    "job_title", "soc_code", "soc_title", "wage_annual_from", "wage_unit_of_pay",
]
