"""DuckDB statements that state what the market views return."""

from __future__ import annotations

from lcalens.functions.text import STATE_CODES
from lcalens.plans.ingest_sql import date_sql, norm_sql
from lcalens.plans.reports_sql import _BASE

_CODES = "MAP {" + ", ".join(f"'{name}': '{code}'" for name, code in STATE_CODES.items()) + "}"


def _state(c: str) -> str:
    return f"nullif(coalesce({_CODES}[{norm_sql(c)}], {norm_sql(c)}), '')"


EMPLOYER_ENTITIES_SQL = "WITH RECURSIVE" + _BASE.strip()[len("WITH"):] + """,
names AS (SELECT employer_name_norm AS name, count(*) AS filings FROM e WHERE employer_name_norm <> '' GROUP BY 1),
marks AS (SELECT DISTINCT employer_name_norm AS name, regexp_replace(employer_fein, '[^0-9]', '', 'g') AS fein
          FROM e WHERE employer_name_norm <> '' AND length(regexp_replace(employer_fein, '[^0-9]', '', 'g')) = 9),
near AS (SELECT DISTINCT a.name AS a, b.name AS b FROM marks a JOIN marks b USING (fein)),
reach AS (SELECT name AS a, name AS b FROM names UNION SELECT r.a, n.b FROM reach r JOIN near n ON r.b = n.a),
roots AS (SELECT a AS name, min(b) AS root FROM reach GROUP BY a),
grouped AS (SELECT n.name, n.filings, r.root FROM names n JOIN roots r USING (name))
SELECT name AS employer_name_norm, first_value(name) OVER (PARTITION BY root ORDER BY filings DESC, name) AS employer,
  count(*) OVER (PARTITION BY root) AS names, filings, CAST(sum(filings) OVER (PARTITION BY root) AS BIGINT) AS employer_filings
FROM grouped"""

EMPLOYER_TO_WORKSITE_FLOWS_SQL = _BASE.rstrip() + f""",
p AS (SELECT fiscal_year, {_state('employer_state')} AS home_state, {_state('worksite_state')} AS work_state, total_worker_positions AS w FROM e)
SELECT fiscal_year, home_state, work_state, count(*) AS filings, sum(coalesce(w, 0)) AS workers,
  count(*) / sum(count(*)) OVER (PARTITION BY fiscal_year, home_state) AS share
FROM p WHERE fiscal_year IS NOT NULL AND home_state IS NOT NULL AND work_state IS NOT NULL GROUP BY 1, 2, 3"""

INDUSTRY_DEMAND_BY_STATE_SQL = _BASE.rstrip() + f""",
p AS (SELECT fiscal_year, {_state('worksite_state')} AS state, total_worker_positions AS w, substr(trim(naics_code), 1, 2) AS code FROM e),
q AS (SELECT fiscal_year, state, w, CASE WHEN code IN ('31', '32', '33') THEN '31-33' WHEN code IN ('44', '45') THEN '44-45'
        WHEN code IN ('48', '49') THEN '48-49' WHEN regexp_full_match(code, '[0-9][0-9]') THEN code END AS sector FROM p),
r AS (SELECT * FROM q WHERE fiscal_year IS NOT NULL AND state IS NOT NULL AND sector IS NOT NULL)
SELECT fiscal_year, sector, state, count(*) AS filings, sum(coalesce(w, 0)) AS workers,
  (count(*) / (SELECT count(*) FROM r b WHERE b.fiscal_year = a.fiscal_year AND b.state = a.state))
  / ((SELECT count(*) FROM r b WHERE b.fiscal_year = a.fiscal_year AND b.sector = a.sector)
     / (SELECT count(*) FROM r b WHERE b.fiscal_year = a.fiscal_year)) AS concentration
FROM r a GROUP BY fiscal_year, sector, state"""

WORKERS_IN_PLACE_BY_MONTH_SQL = _BASE.rstrip() + f""",
p AS (SELECT {_state('worksite_state')} AS state, CAST(begin_date AS DATE) AS b, CAST(end_date AS DATE) AS d, coalesce(total_worker_positions, 0) AS w
      FROM e WHERE lower(trim(case_status)) = 'certified' AND begin_date IS NOT NULL AND end_date IS NOT NULL),
days AS (SELECT state, w, unnest(generate_series(date_trunc('month', b), date_trunc('month', d), INTERVAL 1 MONTH)) AS m, b, d FROM p WHERE state IS NOT NULL)
SELECT strftime(m, '%Y-%m') AS month, state, count(*) AS filings, sum(w) AS workers FROM days WHERE m >= b AND m <= d GROUP BY 1, 2"""

DECISION_TIMES_SQL = f"""
WITH v AS (
  SELECT CASE WHEN case_number NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN case_number END AS c,
    CAST({date_sql('received_date')} AS DATE) AS r, CAST({date_sql('decision_date')} AS DATE) AS d, CAST({date_sql('original_cert_date')} AS DATE) AS o
  FROM lca_disclosures
), received AS (SELECT c, min(r) AS r FROM v WHERE c IS NOT NULL GROUP BY c HAVING min(r) IS NOT NULL),
decided AS (SELECT a.c, min(x.d) AS d FROM received a JOIN (SELECT c, d FROM v UNION ALL SELECT c, o FROM v) x ON x.c = a.c AND x.d >= a.r GROUP BY a.c)
SELECT strftime(r, '%Y-%m') AS month, count(*) AS cases, count(d) AS decided, median(d - r) AS median_days,
  CAST(quantile_disc(d - r, 0.9) AS INTEGER) AS p90_days
FROM received LEFT JOIN decided USING (c) GROUP BY 1"""

WAGE_AGAINST_PEERS_SQL = _BASE.rstrip() + f""",
p AS (SELECT case_number, fiscal_year, regexp_extract(regexp_replace(soc_code, '[^0-9]', '', 'g'), '^[0-9]{{6}}') AS occupation,
        {_state('worksite_state')} AS state, wage_annual_from FROM e),
q AS (SELECT * FROM p WHERE fiscal_year IS NOT NULL AND occupation <> '' AND state IS NOT NULL AND wage_annual_from IS NOT NULL)
SELECT *, count(*) OVER g AS peers, median(wage_annual_from) OVER g AS peer_median,
  (rank() OVER (PARTITION BY fiscal_year, occupation, state ORDER BY wage_annual_from) - 1) / count(*) OVER g AS share_below
FROM q WINDOW g AS (PARTITION BY fiscal_year, occupation, state)"""

SPONSOR_PROFILES_SQL = EMPLOYER_ENTITIES_SQL.replace("SELECT name AS employer_name_norm, first_value", """, entities AS (
SELECT name AS employer_name_norm, first_value""") + f"""),
f AS (SELECT employer, fiscal_year, {_state('worksite_state')} AS state, nullif(soc_title_norm, '') AS occupation, wage_annual_from AS wage,
        coalesce(lower(trim(case_status)) = 'certified', false) AS certified FROM e JOIN entities USING (employer_name_norm))
SELECT employer, count(*) AS filings, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year, count(DISTINCT state) AS states,
  (SELECT state FROM f b WHERE b.employer = a.employer AND state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS top_state,
  (SELECT occupation FROM f b WHERE b.employer = a.employer AND occupation IS NOT NULL GROUP BY occupation ORDER BY count(*) DESC, occupation LIMIT 1)
    AS top_occupation,
  median(wage) AS median_wage, avg(CAST(certified AS INTEGER)) AS certified_share
FROM f a GROUP BY employer"""
