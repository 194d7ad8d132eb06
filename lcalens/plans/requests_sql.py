"""DuckDB statements that state what the request jobs return.

DuckDB matches patterns with RE2 rather than Java's engine. The two agree on
the patterns these statements are used with (literals, '.', '*', classes);
a pattern that RE2 rejects, such as a repeated quantifier, is invalid in both.
"""

from __future__ import annotations

from lcalens.plans.ingest_sql import _WS
from lcalens.plans.reports_sql import _BASE


def _strip(c: str) -> str:
    ws = _WS.strip("'")
    return f"regexp_replace({c}, '^{ws}|{ws}$', '', 'g')"


def _search(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN length({s}) > 0 THEN replace(upper({s}), 'ẞ', 'SS') END"


def _valid(q: str) -> str:
    return f"({q} IS NULL OR try(regexp_matches('', {q})) IS NOT NULL)"


REQUEST_CTES = _BASE.rstrip() + f""",
latest AS (SELECT mode, max(year) AS latest FROM ym GROUP BY mode),
req AS (
  SELECT request_id,
    CASE WHEN starts_with(year_mode, 'Calendar') THEN 'calendar' ELSE 'fiscal' END AS mode,
    year AS req_year,
    CASE WHEN worksite_state IS NULL OR worksite_state = 'All' THEN NULL ELSE worksite_state END AS state,
    {_search('employer_query')} AS emp_q, {_search('job_query')} AS job_q,
    CASE WHEN len(job_picks) > 0 THEN job_picks END AS job_picks,
    CASE WHEN length({_strip('soc_prefix')}) > 0 THEN {_strip('soc_prefix')} END AS prefix,
    CASE WHEN len(soc_picks) > 0 THEN soc_picks END AS soc_picks
  FROM report_requests
),
resolved AS (
  SELECT r.*, CAST(coalesce(r.req_year, l.latest) AS INTEGER) AS y, {_valid('r.emp_q')} AND {_valid('r.job_q')} AS valid
  FROM req r LEFT JOIN latest l ON r.mode = l.mode
),
sel AS (
  SELECT r.request_id, r.mode AS req_mode, r.y AS req_y, f.*
  FROM resolved r JOIN ym f ON f.mode = r.mode AND f.year = r.y
  WHERE r.valid
    AND (r.state IS NULL OR f.worksite_state = r.state)
    AND (r.emp_q IS NULL OR regexp_matches(f.employer_name_norm, r.emp_q))
    AND (r.job_q IS NULL OR regexp_matches(f.job_title_norm, r.job_q))
    AND (r.job_picks IS NULL OR coalesce(list_contains(r.job_picks, f.job_title_norm), false))
    AND (r.prefix IS NULL OR coalesce(starts_with(f.soc_code, r.prefix), false))
    AND (r.soc_picks IS NULL OR coalesce(list_contains(r.soc_picks, f.soc_title_norm), false))
)
"""

REQUEST_SELECTION_SQL = REQUEST_CTES + "SELECT request_id, case_number FROM sel"

REJECTED_REQUESTS_SQL = _BASE.rstrip() + f""",
checks AS (
  SELECT request_id, 'employer_query' AS field, employer_query AS query FROM report_requests
  UNION ALL SELECT request_id, 'job_query', job_query FROM report_requests
)
SELECT request_id, field, query FROM checks
WHERE {_search('query')} IS NOT NULL AND try(regexp_matches('', {_search('query')})) IS NULL"""

REQUEST_REPORTS_SQL = REQUEST_CTES + """
SELECT r.request_id, r.mode, r.y AS year, count(s.request_id) AS filings,
  count(DISTINCT s.employer_name_norm) AS employers, median(s.wage_annual_from) AS median_wage,
  CAST(trunc(median(s.wage_annual_from)) AS BIGINT) AS median_wage_whole
FROM resolved r LEFT JOIN sel s ON s.request_id = r.request_id
WHERE r.valid GROUP BY r.request_id, r.mode, r.y"""


def _request_top(keys: list[str], where: str, k: int = 25) -> str:
    key_list = ", ".join(keys)
    key_order = ", ".join(f"{c} ASC" for c in keys)
    return REQUEST_CTES + f"""
SELECT request_id, CAST(rk AS INTEGER) AS rank, {key_list}, filings FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY filings DESC, {key_order}) AS rk
  FROM (SELECT request_id, {key_list}, count(*) AS filings FROM sel WHERE true {where} GROUP BY request_id, {key_list})
) WHERE rk <= {k}"""


REQUEST_TOP_EMPLOYERS_SQL = _request_top(["employer_name"], "AND employer_name IS NOT NULL")
REQUEST_TOP_EMPLOYERS_NORMALIZED_SQL = _request_top(["employer_name_norm"], "")
REQUEST_TOP_JOB_TITLES_SQL = _request_top(["job_title_norm"], "")
REQUEST_TOP_OCCUPATIONS_SQL = _request_top(["soc_code", "soc_title_norm"], "AND soc_code IS NOT NULL")

REQUEST_FILINGS_BY_STATE_SQL = REQUEST_CTES + """
SELECT request_id, worksite_state, count(*) AS filings FROM sel WHERE worksite_state IS NOT NULL
GROUP BY request_id, worksite_state"""

REQUEST_FISCAL_QUARTERS_SQL = REQUEST_CTES + """
SELECT r.request_id, CAST(q.q AS INTEGER) AS fiscal_quarter, coalesce(c.filings, 0) AS filings
FROM (SELECT request_id FROM resolved WHERE valid AND mode = 'fiscal') r
CROSS JOIN (SELECT range AS q FROM range(1, 5)) q
LEFT JOIN (
  SELECT request_id, CASE WHEN month(primary_date) IN (10, 11, 12) THEN 1 WHEN month(primary_date) IN (1, 2, 3) THEN 2
    WHEN month(primary_date) IN (4, 5, 6) THEN 3 ELSE 4 END AS fq, count(*) AS filings
  FROM sel GROUP BY ALL
) c ON c.request_id = r.request_id AND c.fq = q.q"""

REQUEST_PREVIEW_ROWS_SQL = REQUEST_CTES + """
SELECT request_id, CAST(rn AS INTEGER) AS row_no, strftime(primary_date, '%Y-%m-%d') AS primary_date_str,
  'FY' || CAST(fiscal_year AS VARCHAR) AS fy_label,
  CASE WHEN month(primary_date) IN (10, 11, 12) THEN 1 WHEN month(primary_date) IN (1, 2, 3) THEN 2
    WHEN month(primary_date) IN (4, 5, 6) THEN 3 ELSE 4 END AS fiscal_quarter,
  employer_name, job_title, soc_code, soc_title, worksite_state, wage_annual_from
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY coalesce(decision_date, received_date) ASC NULLS LAST,
    case_number ASC NULLS LAST) AS rn FROM sel
) WHERE rn <= 50"""

REQUEST_EXPORT_ROWS_SQL = REQUEST_CTES + """
SELECT request_id, 'lca_selection_' || CAST(req_y AS VARCHAR) || CASE WHEN req_mode = 'fiscal' THEN '_FY' ELSE '_CY' END || '.csv' AS file_name,
  case_number, primary_date, fiscal_year, received_year, worksite_state, employer_name, job_title, soc_code, soc_title,
  wage_annual_from, wage_unit_of_pay
FROM sel"""


def _matches(query: str, name: str, literal: bool = False) -> str:
    test = f"contains(n.{name}, s.q)" if literal else f"regexp_matches(n.{name}, s.q)"
    valid = "" if literal else "AND try(regexp_matches('', q)) IS NOT NULL"
    return _BASE.rstrip() + f""",
searches AS (SELECT request_id, {_search(query)} AS q FROM report_requests),
names AS (SELECT {name}, count(*) AS filings FROM e GROUP BY {name})
SELECT s.request_id, n.{name}, n.filings
FROM (SELECT * FROM searches WHERE q IS NOT NULL {valid}) s JOIN names n ON {test}"""


EMPLOYER_PATTERN_MATCHES_SQL = _matches("employer_query", "employer_name_norm")
JOB_TITLE_PATTERN_MATCHES_SQL = _matches("job_query", "job_title_norm")
EMPLOYER_LITERAL_MATCHES_SQL = _matches("employer_query", "employer_name_norm", literal=True)

SOC_PREFIX_MATCHES_SQL = _BASE.rstrip() + f""",
prefixes AS (SELECT DISTINCT {_strip('soc_prefix')} AS prefix FROM report_requests
             WHERE length({_strip('soc_prefix')}) > 0)
SELECT p.prefix, count(e.soc_code) AS filings, count(DISTINCT e.soc_code) AS codes
FROM prefixes p LEFT JOIN e ON starts_with(e.soc_code, p.prefix)
GROUP BY p.prefix"""
