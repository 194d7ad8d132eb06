"""Approximate reports stay within their error bounds of the exact answers."""

import pytest

from lcalens.plans import reports
from lcalens.plans.ingest import enriched_filings


@pytest.fixture(scope="module")
def enriched(spark, data_root):
    return enriched_filings(spark, f"{data_root}/sf0.1").cache()


def _wages_by(e, mode):
    col = "received_year" if mode == "calendar" else "fiscal_year"
    out = {}
    for r in e.where(f"{col} IS NOT NULL AND wage_annual_from IS NOT NULL").select(col, "wage_annual_from").collect():
        out.setdefault(r[0], []).append(r[1])
    return out


def test_approx_median_rank_error(enriched):
    got = reports.approx_median_wage_by_year_of(enriched).collect()
    for mode in ("calendar", "fiscal"):
        wages = _wages_by(enriched, mode)
        for r in [g for g in got if g.mode == mode]:
            ws = wages.get(r.year, [])
            assert r.wages == len(ws)
            if not ws:
                assert r.approx_median is None
                continue
            n = len(ws)
            assert r.approx_median in ws
            assert sum(w < r.approx_median for w in ws) <= 0.51 * n
            assert sum(w <= r.approx_median for w in ws) >= 0.49 * n


def test_approx_deciles(enriched):
    wages = _wages_by(enriched, "fiscal")
    got = sorted(reports.approx_wage_quantiles_of(enriched).collect(), key=lambda r: (r.fiscal_year, r.q))
    assert {r.fiscal_year for r in got} == set(wages)
    prev = {}
    for r in got:
        ws, n = wages[r.fiscal_year], len(wages[r.fiscal_year])
        assert r.wages == n and r.value in ws
        assert sum(w < r.value for w in ws) <= (r.q + 0.01) * n
        assert sum(w <= r.value for w in ws) >= (r.q - 0.01) * n
        assert r.value >= prev.get(r.fiscal_year, float("-inf"))
        prev[r.fiscal_year] = r.value


def test_approx_distinct_employers(enriched):
    exact = {(r.mode, r.year): r for r in reports.year_kpis_of(enriched).collect()}
    for r in reports.approx_distinct_employers_by_year_of(enriched).collect():
        ex = exact[(r.mode, r.year)]
        assert r.filings == ex.filings
        tol = 1 if ex.employers < 20 else 0.05 * ex.employers
        assert abs(r.approx_employers - ex.employers) <= tol


def test_heavy_hitters(enriched):
    rows = enriched.where("fiscal_year IS NOT NULL").select("fiscal_year", "employer_name").collect()
    counts, totals = {}, {}
    for fy, name in rows:
        totals[fy] = totals.get(fy, 0) + 1
        if name is not None:
            counts[(fy, name)] = counts.get((fy, name), 0) + 1
    got = {(r.fiscal_year, r.employer_name): r.est_filings for r in reports.approx_top_employers_of(enriched).collect()}
    for (fy, name), c in counts.items():
        if c >= 0.01 * totals[fy]:
            assert (fy, name) in got
    for (fy, name), est in got.items():
        assert counts[(fy, name)] >= 0.005 * totals[fy]
        assert abs(est - counts[(fy, name)]) <= 0.002 * totals[fy]
