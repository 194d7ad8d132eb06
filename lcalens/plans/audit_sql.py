"""DuckDB statements that state what the file checks return."""

from __future__ import annotations

from lcalens.plans.ingest_sql import TYPED_ROWS_CTE, _WS, _tok, date_sql, number_sql
from lcalens.schema import DATE_FIELDS, EXTRA_RAW_FIELDS, NUMBER_FIELDS, TARGET_FIELDS

_TARGETS = ", ".join(f"('{f.upper()}', '{f}')" for f in TARGET_FIELDS)
_NORM = f"upper(regexp_replace(header_text, '^{_WS.strip(chr(39))}|{_WS.strip(chr(39))}$', '', 'g'))"

_MAPPING = f"""mapping AS (
  SELECT h.source_tag, CAST(h.col_pos AS INTEGER) AS col_pos, h.header_text, h.normalized, t.target,
    count(*) OVER (PARTITION BY h.source_tag, h.normalized) > 1 AS colliding, t.target IS NULL AS extra
  FROM (SELECT *, {_NORM} AS normalized FROM sheet_headers) h
  LEFT JOIN (VALUES {_TARGETS}) t(upper_name, target) ON h.normalized = t.upper_name
)"""

SOURCE_HEADER_MAPPING_SQL = f"WITH {_MAPPING} SELECT * FROM mapping"

SOURCE_SCHEMA_DRIFT_SQL = f"""WITH {_MAPPING}
SELECT s.source_tag, CAST(s.load_order AS INTEGER) AS load_order, t.target AS field, 'missing' AS status
FROM disclosure_sources s CROSS JOIN (VALUES {_TARGETS}) t(upper_name, target)
WHERE NOT EXISTS (SELECT 1 FROM mapping m WHERE m.source_tag = s.source_tag AND m.target = t.target)
UNION ALL
SELECT DISTINCT s.source_tag, CAST(s.load_order AS INTEGER), m.normalized, 'extra'
FROM mapping m JOIN disclosure_sources s ON s.source_tag = m.source_tag WHERE m.extra"""


def _bad(f: str, parsed: str) -> str:
    return f"({_tok(f)} IS NOT NULL AND ({parsed}) IS NULL)"


_CELLS = " UNION ALL ".join(
    f"SELECT row_id, source_tag, case_number, '{f}' AS field, {f} AS raw_value FROM lca_disclosures "
    f"WHERE {_bad(f, date_sql(f) if f in DATE_FIELDS else number_sql(f))}"
    for f in DATE_FIELDS + NUMBER_FIELDS
)

BAD_VALUE_QUARANTINE_SQL = _CELLS

_ALL = ", ".join(TARGET_FIELDS + EXTRA_RAW_FIELDS)
_ANY_BAD_DATE = " OR ".join(_bad(f, date_sql(f)) for f in DATE_FIELDS)

SOURCE_LOAD_AUDIT_SQL = f"""WITH {TYPED_ROWS_CTE},
winners AS (
  SELECT source FROM (
    SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY (coalesce(decision_date, received_date) IS NULL) DESC,
      coalesce(decision_date, received_date) DESC, load_order DESC, row_id DESC) AS rk FROM typed) WHERE rk = 1
),
per_file AS (
  SELECT source_tag, count(*) AS rows,
    count(*) FILTER (WHERE {_tok('case_number')} IS NULL) AS null_keys,
    count(DISTINCT {_tok('case_number')}) AS distinct_keys,
    count(*) FILTER (WHERE {_ANY_BAD_DATE}) AS bad_dates,
    count(*) FILTER (WHERE {_bad('wage_rate_of_pay_from', number_sql('wage_rate_of_pay_from'))}) AS bad_wages
  FROM lca_disclosures GROUP BY source_tag
),
repeats AS (
  SELECT source_tag, sum(n - 1) AS repeated_rows FROM (
    SELECT source_tag, {_ALL}, count(*) AS n FROM lca_disclosures GROUP BY ALL) GROUP BY source_tag
),
won AS (SELECT source AS source_tag, count(*) AS won FROM winners GROUP BY source)
SELECT s.source_tag, CAST(s.load_order AS INTEGER) AS load_order,
  CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, CAST(coalesce(p.null_keys, 0) AS BIGINT) AS null_keys,
  CAST(coalesce(p.distinct_keys, 0) AS BIGINT) AS distinct_keys, CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows,
  CAST(coalesce(p.bad_dates, 0) AS BIGINT) AS bad_dates, CAST(coalesce(p.bad_wages, 0) AS BIGINT) AS bad_wages,
  CAST(coalesce(w.won, 0) AS BIGINT) AS won
FROM disclosure_sources s LEFT JOIN per_file p ON p.source_tag = s.source_tag
LEFT JOIN repeats r ON r.source_tag = s.source_tag LEFT JOIN won w ON w.source_tag = s.source_tag"""
