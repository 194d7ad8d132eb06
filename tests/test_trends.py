"""Employer trends and county figures against rows worked out by hand."""

from lcalens.plans.reports import employer_year_over_year_of, worksite_county_breakdown_of


def test_employer_year_over_year(spark):
    filings = [
        (2020, "ACME", 10.0), (2020, "ACME", 30.0), (2021, "ACME", 50.0), (2023, "ACME", 40.0),
        (2021, "", None), (2022, "", 5.0), (2020, "ZERO", 0.0), (2021, "ZERO", 7.0), (None, "ACME", 99.0),
    ]
    e = spark.createDataFrame(filings, "fiscal_year int, employer_name_norm string, wage_annual_from double")
    assert {tuple(r) for r in employer_year_over_year_of(e).collect()} == {
        (2020, "ACME", 2, 20.0, None, None, None, None),
        (2021, "ACME", 1, 50.0, 2, 20.0, -1, 2.5),
        (2023, "ACME", 1, 40.0, None, None, None, None),
        (2021, "", 1, None, None, None, None, None),
        (2022, "", 1, 5.0, 1, None, 0, None),
        (2020, "ZERO", 1, 0.0, None, None, None, None),
        (2021, "ZERO", 1, 7.0, 1, 0.0, 0, None),
    }


def test_worksite_county_breakdown(spark):
    filings = [
        (2020, "CA", "Kern", 10.0), (2020, "CA", "Kern", 20.0), (2020, "CA", "Kern", None), (2020, "CA", "kern", 1.0),
        (2020, "TX", "Kern", None), (2020, "CA", None, 5.0), (2020, None, "Kern", 5.0), (None, "CA", "Kern", 5.0),
    ]
    e = spark.createDataFrame(filings, "fiscal_year int, worksite_state string, worksite_county string, wage_annual_from double")
    assert {tuple(r) for r in worksite_county_breakdown_of(e).collect()} == {
        (2020, "CA", "Kern", 3, 2, 15.0), (2020, "CA", "kern", 1, 1, 1.0), (2020, "TX", "Kern", 1, 0, None),
    }
