"""DuckDB statements that state what the ingest jobs return.

They are an independent formulation of the same rules, used by the tests to
check the Spark jobs; each input table is a view under its own name.
``FILINGS_CTES`` defines ``typed`` (conformed raw rows), ``clean`` (one row
per case, 45 columns) and ``e`` (clean plus normalized names and annual wage)
so that report statements can start from it.
"""

from __future__ import annotations

from lcalens.schema import DATE_FIELDS, NULL_TOKENS, NUMBER_FIELDS, TARGET_FIELDS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
# Unicode whitespace as Python's str.isspace() sees it, spelled out for RE2.
_WS = r"'[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+'"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _stripped(c: str) -> str:
    return f"trim({_tok(c)}, ' ')"


def date_sql(c: str) -> str:
    s = _stripped(c)
    return (
        f"CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({s}, '%m/%d/%Y') END"
    )


def number_sql(c: str) -> str:
    s = _stripped(c)
    v = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
        f"AND NOT isinf({v}) AND NOT isnan({v}) THEN {v} END"
    )


def norm_sql(c: str) -> str:
    return f"replace(upper(trim(regexp_replace(coalesce({c}, ''), {_WS}, ' ', 'g'))), 'ẞ', 'SS')"


def wage_sql(rate: str, unit: str, fixed: bool = False) -> str:
    u = f"lower({unit})"
    order = [("hour", 2080), ("bi", 26), ("week", 52)] if fixed else [("hour", 2080), ("week", 52), ("bi", 26)]
    order += [("month", 12), ("year", 1)]
    whens = " ".join(f"WHEN contains({u}, '{n}') THEN {f}" for n, f in order)
    return f"({rate} * CASE {whens} END)"


def _typed_field(f: str) -> str:
    if f in DATE_FIELDS:
        return f"{date_sql(f)} AS {f}"
    if f in NUMBER_FIELDS:
        return f"{number_sql(f)} AS {f}"
    return f"{_tok(f)} AS {f}"


_TYPED_COLS = ",\n  ".join(_typed_field(f) for f in TARGET_FIELDS)
_FIELDS = ", ".join(TARGET_FIELDS)

TYPED_ROWS_CTE = f"""typed AS (
  SELECT d.row_id, d.source_tag AS source, CAST(s.load_order AS INTEGER) AS load_order,
  {_TYPED_COLS}
  FROM lca_disclosures d JOIN disclosure_sources s ON d.source_tag = s.source_tag
)"""

FILINGS_CTES = f"""WITH {TYPED_ROWS_CTE},
ranked AS (
  SELECT *, coalesce(decision_date, received_date) AS recency,
    row_number() OVER (PARTITION BY case_number ORDER BY (coalesce(decision_date, received_date) IS NULL) DESC,
      coalesce(decision_date, received_date) DESC, load_order DESC, row_id DESC) AS rk
  FROM typed
),
winners AS (SELECT * FROM ranked WHERE rk = 1),
dated AS (
  SELECT *, coalesce(received_date, decision_date, begin_date, original_cert_date, end_date) AS primary_date
  FROM winners
),
clean AS (
  SELECT {_FIELDS}, source, primary_date,
    CAST(year(primary_date) AS INTEGER) AS received_year,
    strftime(primary_date, '%Y-%m') AS received_month,
    CAST(CASE WHEN month(primary_date) >= 10 THEN year(primary_date) + 1 ELSE year(primary_date) END AS INTEGER) AS fiscal_year,
    coalesce(worksite_city, '') || ', ' || coalesce(worksite_state, '') AS worksite_location,
    coalesce(employer_city, '') || ', ' || coalesce(employer_state, '') AS employer_location
  FROM dated
),
e AS (
  SELECT *, {norm_sql('employer_name')} AS employer_name_norm, {norm_sql('job_title')} AS job_title_norm,
    {norm_sql('soc_title')} AS soc_title_norm,
    {wage_sql('wage_rate_of_pay_from', 'wage_unit_of_pay')} AS wage_annual_from
  FROM clean
)
"""

TAGGED_SOURCE_UNION_SQL = f"WITH {TYPED_ROWS_CTE} SELECT * FROM typed"

FILING_DATES_PARSED_SQL = (
    "SELECT row_id, " + ", ".join(f"{date_sql(f)} AS {f}" for f in DATE_FIELDS) + " FROM lca_disclosures"
)

FILING_NUMBERS_PARSED_SQL = (
    "SELECT row_id, " + ", ".join(f"{number_sql(f)} AS {f}" for f in NUMBER_FIELDS) + " FROM lca_disclosures"
)

_SUMMARY = """SELECT case_number, row_id, source AS source_tag, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY {order}) AS rk,
    count(*) OVER (PARTITION BY case_number) AS versions
  FROM (SELECT *, coalesce(decision_date, received_date) AS recency FROM typed {where})
) WHERE rk = 1"""

LATEST_VERSION_PER_CASE_SQL = f"WITH {TYPED_ROWS_CTE} " + _SUMMARY.format(
    order="(recency IS NULL) DESC, recency DESC, load_order DESC, row_id DESC", where=""
)

LATEST_VERSION_STRICT_SQL = f"WITH {TYPED_ROWS_CTE} " + _SUMMARY.format(
    order="recency DESC NULLS LAST, load_order DESC, row_id DESC", where="WHERE case_number IS NOT NULL"
)

SUPERSEDED_VERSIONS_SQL = FILINGS_CTES + """
SELECT r.row_id, r.source AS source_tag, r.case_number, w.row_id AS winner_row_id,
  w.source AS winner_source_tag, r.recency
FROM ranked r JOIN winners w ON r.case_number IS NOT DISTINCT FROM w.case_number
WHERE r.rk > 1"""

CASE_REVISION_HISTORY_SQL = FILINGS_CTES + """
SELECT r.case_number, count(*) AS versions, count(DISTINCT r.source) AS files,
  arg_min(r.source, r.load_order) AS first_source, arg_max(r.source, r.load_order) AS last_source,
  any_value(w.source) AS winner_source, any_value(w.case_status) AS winner_status,
  list_sort(list_distinct(list(r.case_status) FILTER (WHERE r.case_status IS NOT NULL))) AS statuses
FROM ranked r JOIN winners w ON r.case_number IS NOT DISTINCT FROM w.case_number
GROUP BY r.case_number HAVING count(*) >= 2"""

_CHANGED = ", ".join(f"CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in sorted(TARGET_FIELDS) if f != "case_number")

# The whole table after every file, compared with that after the file before.
RELEASE_CHANGE_LOG_SQL = f"""WITH {TYPED_ROWS_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY load_order, source) AS file_no FROM typed),
files AS (SELECT DISTINCT file_no, source AS tag, load_order AS place FROM numbered),
state AS (
  SELECT f.file_no AS upto, f.tag, f.place, n.* FROM files f JOIN numbered n ON n.file_no <= f.file_no
  QUALIFY row_number() OVER (PARTITION BY f.file_no, case_number ORDER BY (coalesce(decision_date, received_date) IS NULL) DESC,
    coalesce(decision_date, received_date) DESC, load_order DESC, row_id DESC) = 1
),
compared AS (
  SELECT a.tag AS source_tag, a.place AS load_order, a.case_number, CASE WHEN b.upto IS NULL THEN 'added' ELSE 'revised' END AS change,
    CASE WHEN b.upto IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_fields
  FROM state a LEFT JOIN state b ON b.upto = a.upto - 1 AND a.case_number IS NOT DISTINCT FROM b.case_number
)
SELECT * FROM compared WHERE change = 'added' OR len(changed_fields) > 0"""

CLEAN_FILINGS_SQL = FILINGS_CTES + "SELECT * FROM clean"

FILING_CALENDAR_FIELDS_SQL = FILINGS_CTES + """
SELECT case_number, primary_date, received_year, received_month, fiscal_year,
  CASE WHEN month(primary_date) IN (10, 11, 12) THEN 1 WHEN month(primary_date) IN (1, 2, 3) THEN 2
       WHEN month(primary_date) IN (4, 5, 6) THEN 3 ELSE 4 END AS fiscal_quarter,
  'FY' || CAST(fiscal_year AS VARCHAR) AS fy_label,
  strftime(primary_date, '%Y-%m-%d') AS primary_date_str
FROM clean"""

LOCATION_LABELS_SQL = FILINGS_CTES + "SELECT case_number, worksite_location, employer_location FROM clean"

NORMALIZED_NAMES_SQL = FILINGS_CTES + "SELECT case_number, employer_name_norm, job_title_norm, soc_title_norm FROM e"

ANNUAL_WAGE_SQL = FILINGS_CTES + f"""
SELECT case_number, wage_annual_from,
  {wage_sql('wage_rate_of_pay_from', 'wage_unit_of_pay', fixed=True)} AS wage_annual_fixed
FROM e"""

STORED_ROW_ORDER_SQL = FILINGS_CTES + """
SELECT case_number, coalesce(decision_date, received_date) AS recency,
  row_number() OVER (ORDER BY coalesce(decision_date, received_date) ASC NULLS LAST, case_number ASC NULLS LAST) AS position
FROM clean"""
