"""DuckDB statements that state what the exact reports return.

Each starts from the ``e`` relation of ``FILINGS_CTES`` (the enriched clean
table) and is used by the tests to check the Spark reports. Approximate
reports have no statement here; their tests check the error bounds instead.
"""

from __future__ import annotations

from lcalens.plans.ingest_sql import FILINGS_CTES, wage_sql

_BASE = FILINGS_CTES.rstrip() + """,
ym AS (
  SELECT 'calendar' AS mode, CAST(received_year AS INTEGER) AS year, * FROM e WHERE received_year IS NOT NULL
  UNION ALL
  SELECT 'fiscal' AS mode, CAST(fiscal_year AS INTEGER) AS year, * FROM e WHERE fiscal_year IS NOT NULL
)
"""

YEAR_KPIS_SQL = _BASE + """
SELECT mode, year, count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
  median(wage_annual_from) AS median_wage, CAST(trunc(median(wage_annual_from)) AS BIGINT) AS median_wage_whole
FROM ym GROUP BY mode, year"""

AVAILABLE_YEARS_SQL = _BASE + """
SELECT mode, year, year = max(year) OVER (PARTITION BY mode) AS is_default
FROM (SELECT DISTINCT mode, year FROM ym)"""

AVAILABLE_STATES_SQL = _BASE + """
SELECT worksite_state, CAST(row_number() OVER (ORDER BY worksite_state) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT worksite_state FROM e WHERE worksite_state IS NOT NULL)"""

DEFAULT_REPORT_KPIS_SQL = _BASE + """
SELECT CAST(received_year AS INTEGER) AS year, count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
  median(wage_annual_from) AS median_wage, CAST(trunc(median(wage_annual_from)) AS BIGINT) AS median_wage_whole
FROM e WHERE received_year = (SELECT max(received_year) FROM e) GROUP BY received_year"""

MONTHLY_FILING_TREND_SQL = _BASE + """
SELECT received_month, CAST(strptime(received_month || '-01', '%Y-%m-%d') AS DATE) AS month_start, count(*) AS filings
FROM e WHERE received_month IS NOT NULL GROUP BY received_month ORDER BY month_start"""

MONTHLY_TREND_BY_STATE_SQL = _BASE + """
SELECT worksite_state, received_month, CAST(strptime(received_month || '-01', '%Y-%m-%d') AS DATE) AS month_start,
  count(*) AS filings
FROM e WHERE received_month IS NOT NULL AND worksite_state IS NOT NULL GROUP BY worksite_state, received_month"""

STATE_YEAR_FILINGS_SQL = _BASE + """
SELECT fiscal_year, worksite_state, filings, filings / sum(filings) OVER (PARTITION BY fiscal_year) AS share
FROM (SELECT fiscal_year, worksite_state, count(*) AS filings FROM e WHERE fiscal_year IS NOT NULL
      GROUP BY fiscal_year, worksite_state)
QUALIFY worksite_state IS NOT NULL"""


def _ranking(keys: list[str], where: str, k: int = 25) -> str:
    key_list = ", ".join(keys)
    key_order = ", ".join(f"{c} ASC" for c in keys)
    return _BASE + f"""
SELECT fiscal_year, CAST(rk AS INTEGER) AS rank, {key_list}, filings FROM (
  SELECT fiscal_year, {key_list}, filings,
    row_number() OVER (PARTITION BY fiscal_year ORDER BY filings DESC, {key_order}) AS rk
  FROM (SELECT fiscal_year, {key_list}, count(*) AS filings FROM e WHERE fiscal_year IS NOT NULL {where}
        GROUP BY fiscal_year, {key_list})
) WHERE rk <= {k}"""


EMPLOYER_YEAR_RANKINGS_SQL = _ranking(["employer_name"], "AND employer_name IS NOT NULL")
JOB_TITLE_YEAR_RANKINGS_SQL = _ranking(["job_title_norm"], "")
OCCUPATION_YEAR_RANKINGS_SQL = _ranking(["soc_code", "soc_title_norm"], "AND soc_code IS NOT NULL")


def _median_by(key: str, where: str) -> str:
    return _BASE + f"""
SELECT fiscal_year, {key}, count(*) AS filings, count(wage_annual_from) AS wages, median(wage_annual_from) AS median_wage
FROM e WHERE fiscal_year IS NOT NULL {where} GROUP BY fiscal_year, {key}"""


EMPLOYER_MEDIAN_WAGE_SQL = _median_by("employer_name_norm", "")
OCCUPATION_MEDIAN_WAGE_SQL = _median_by("soc_code", "AND soc_code IS NOT NULL")
STATE_MEDIAN_WAGE_SQL = _median_by("worksite_state", "AND worksite_state IS NOT NULL")

_QUARTER = ("CASE WHEN month(primary_date) IN (10, 11, 12) THEN 1 WHEN month(primary_date) IN (1, 2, 3) THEN 2 "
            "WHEN month(primary_date) IN (4, 5, 6) THEN 3 ELSE 4 END")

FISCAL_QUARTER_COUNTS_BY_YEAR_SQL = _BASE + f"""
SELECT y.fiscal_year, CAST(q.q AS INTEGER) AS fiscal_quarter, coalesce(c.filings, 0) AS filings
FROM (SELECT DISTINCT fiscal_year FROM e WHERE fiscal_year IS NOT NULL) y
CROSS JOIN (SELECT range AS q FROM range(1, 5)) q
LEFT JOIN (SELECT fiscal_year, {_QUARTER} AS fq, count(*) AS filings FROM e WHERE fiscal_year IS NOT NULL GROUP BY ALL) c
  ON c.fiscal_year = y.fiscal_year AND c.fq = q.q"""

EMPLOYERS_BY_STATE_SQL = _BASE + """
SELECT fiscal_year, worksite_state, count(DISTINCT employer_name_norm) AS employers, count(*) AS filings
FROM e WHERE fiscal_year IS NOT NULL AND worksite_state IS NOT NULL GROUP BY fiscal_year, worksite_state"""

EMPLOYER_NAME_VARIANTS_SQL = _BASE + """,
per AS (SELECT employer_name_norm, employer_name, count(*) AS n FROM e GROUP BY ALL),
top AS (
  SELECT employer_name_norm, employer_name, n FROM (
    SELECT *, row_number() OVER (PARTITION BY employer_name_norm ORDER BY n DESC, employer_name ASC) AS rk
    FROM per WHERE employer_name IS NOT NULL) WHERE rk = 1
)
SELECT p.employer_name_norm, count(p.employer_name) AS spellings, CAST(sum(p.n) AS BIGINT) AS filings,
  any_value(t.employer_name) AS top_spelling, any_value(t.n) AS top_filings
FROM per p LEFT JOIN top t ON p.employer_name_norm = t.employer_name_norm
GROUP BY p.employer_name_norm"""

EMPLOYER_CONCENTRATION_SQL = _BASE + """,
per AS (SELECT fiscal_year, employer_name, count(*) AS n FROM e WHERE fiscal_year IS NOT NULL GROUP BY ALL),
named_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY n DESC, employer_name ASC) AS rk
  FROM per WHERE employer_name IS NOT NULL
)
SELECT t.fiscal_year, t.filings,
  coalesce(r.top1, 0) / t.filings AS top1_share, coalesce(r.top25, 0) / t.filings AS top25_share,
  t.named_employers
FROM (SELECT fiscal_year, CAST(sum(n) AS BIGINT) AS filings, count(employer_name) AS named_employers
      FROM per GROUP BY fiscal_year) t
LEFT JOIN (SELECT fiscal_year, sum(n) FILTER (WHERE rk = 1) AS top1, sum(n) FILTER (WHERE rk <= 25) AS top25
           FROM named_ranked GROUP BY fiscal_year) r ON r.fiscal_year = t.fiscal_year"""

NULL_GROUP_LOSS_SQL = _BASE + """
SELECT fiscal_year, count(*) AS filings,
  count(*) FILTER (WHERE employer_name IS NULL) AS no_employer,
  count(*) FILTER (WHERE worksite_state IS NULL) AS no_state,
  count(*) FILTER (WHERE soc_code IS NULL) AS no_soc_code,
  count(*) FILTER (WHERE wage_annual_from IS NULL) AS no_wage,
  count(*) FILTER (WHERE primary_date IS NULL) AS no_date
FROM e GROUP BY fiscal_year"""


def _popular(key: str, k: int = 200) -> str:
    return _BASE + f"""
SELECT CAST(rk AS INTEGER) AS rank, {key}, filings FROM (
  SELECT {key}, filings, row_number() OVER (ORDER BY filings DESC, {key} ASC) AS rk
  FROM (SELECT {key}, count(*) AS filings FROM e GROUP BY {key})
) WHERE rk <= {k}"""


POPULAR_JOB_TITLES_SQL = _popular("job_title_norm")
POPULAR_SOC_TITLES_SQL = _popular("soc_title_norm")

_START = ("CASE WHEN mode = 'fiscal' THEN make_date(year - 1, 10, 1) ELSE make_date(year, 1, 1) END")
_END = ("CASE WHEN mode = 'fiscal' THEN make_date(year, 9, 30) ELSE make_date(year, 12, 31) END")

YEAR_COVERAGE_SQL = _BASE + f"""
SELECT mode, year, {_START} AS start_date, {_END} AS end_date, first_date, last_date, filings FROM (
  SELECT mode, year, min(primary_date) AS first_date, max(primary_date) AS last_date, count(*) AS filings
  FROM ym GROUP BY mode, year)"""

FISCAL_YEAR_BOUNDS_SQL = _BASE + f"""
SELECT mode, year, {_START} AS start_date, {_END} AS end_date,
  strftime({_START}, '%b %d, %Y') AS start_label, strftime({_END}, '%b %d, %Y') AS end_label
FROM (SELECT DISTINCT mode, year FROM ym)"""

WAGE_HISTOGRAM_SQL = _BASE + """,
w AS (SELECT fiscal_year, wage_annual_from AS v FROM e WHERE fiscal_year IS NOT NULL AND wage_annual_from IS NOT NULL),
b AS (SELECT fiscal_year, min(v) AS lo0, max(v) AS hi0, (max(v) - min(v)) / 20.0 AS width FROM w GROUP BY fiscal_year),
binned AS (
  SELECT w.fiscal_year, CASE WHEN b.width = 0 THEN 1 ELSE least(CAST(floor((w.v - b.lo0) / b.width) AS INTEGER) + 1, 20) END AS bin
  FROM w JOIN b ON w.fiscal_year = b.fiscal_year
),
counts AS (SELECT fiscal_year, bin, count(*) AS filings FROM binned GROUP BY ALL)
SELECT b.fiscal_year, CAST(g.bin AS INTEGER) AS bin, b.lo0 + (g.bin - 1) * b.width AS lo, b.lo0 + g.bin * b.width AS hi,
  coalesce(c.filings, 0) AS filings
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 21)) g
LEFT JOIN counts c ON c.fiscal_year = b.fiscal_year AND c.bin = g.bin"""

CASE_STATUS_BY_YEAR_SQL = _BASE + """
SELECT fiscal_year, case_status, filings, filings / sum(filings) OVER (PARTITION BY fiscal_year) AS share
FROM (SELECT fiscal_year, case_status, count(*) AS filings FROM e WHERE fiscal_year IS NOT NULL GROUP BY ALL)"""

PREVAILING_WAGE_RATIO_SQL = _BASE + f""",
r AS (
  SELECT fiscal_year, pw_wage_level, wage_annual_from / p AS ratio FROM (
    SELECT *, {wage_sql('prevailing_wage', 'pw_unit_of_pay')} AS p FROM e WHERE fiscal_year IS NOT NULL)
  WHERE wage_annual_from > 0 AND p > 0
)
SELECT fiscal_year, pw_wage_level, count(*) AS filings, median(ratio) AS median_ratio,
  avg(CASE WHEN ratio >= 1 THEN 1.0 ELSE 0.0 END) AS at_or_above_share
FROM r GROUP BY fiscal_year, pw_wage_level"""

DASHBOARD_SUMMARY_SQL = _BASE.rstrip() + """,
c AS (SELECT mode, year, nullif(worksite_state, 'All') AS state, nullif(regexp_extract(soc_code, '^[0-9][0-9]'), '') AS prefix,
        employer_name_norm, wage_annual_from FROM ym),
s AS (SELECT * FROM c WHERE state IS NOT NULL UNION ALL SELECT * REPLACE ('All' AS state) FROM c),
p AS (SELECT * FROM s WHERE prefix IS NOT NULL UNION ALL SELECT * REPLACE ('All' AS prefix) FROM s)
SELECT mode, year, state AS worksite_state, prefix AS soc_prefix, count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
  median(wage_annual_from) AS median_wage
FROM p GROUP BY ALL"""
