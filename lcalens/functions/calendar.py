"""Calendar and fiscal helpers of a filing.

The federal fiscal year starts on 1 October, so October to December count
toward the next year and fall into fiscal quarter 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lcalens.schema import PRIMARY_DATE_ORDER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def primary_date(*dates) -> Column:
    """First non-null of the given dates (received, decision, begin, original certification, end)."""
    cols = dates or PRIMARY_DATE_ORDER
    return F.coalesce(*[_col(c) for c in cols])


def calendar_year(d) -> Column:
    return F.year(_col(d)).cast("int")


def month_key(d) -> Column:
    """``yyyy-MM`` of a date, null when the date is null."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(key) -> Column:
    """First day of a ``yyyy-MM`` month key, as a date."""
    return F.to_date(F.concat(_col(key), F.lit("-01")), "yyyy-MM-dd")


def fiscal_year(d) -> Column:
    """Fiscal year of a date: its year, plus one for October to December."""
    return F.year(F.add_months(F.to_date(_col(d)), 3)).cast("int")


def fiscal_quarter(d) -> Column:
    """Oct-Dec 1, Jan-Mar 2, Apr-Jun 3, Jul-Sep 4; 4 when the date is null."""
    return F.coalesce(F.quarter(F.add_months(F.to_date(_col(d)), 3)), F.lit(4)).cast("int")


def fiscal_label(fy) -> Column:
    """``FY2024`` style label; null stays null."""
    return F.concat(F.lit("FY"), _col(fy).cast("int").cast("string"))


def date_label(d) -> Column:
    """``yyyy-MM-dd`` text of a date, null when null."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def year_start(year, mode) -> Column:
    """First day of a calendar year, or 1 October of the year before for a fiscal year."""
    y = _col(year)
    return F.when(_col(mode) == "fiscal", F.make_date(y - 1, F.lit(10), F.lit(1))).otherwise(
        F.make_date(y, F.lit(1), F.lit(1))
    )


def year_end(year, mode) -> Column:
    """Last day of a calendar year, or 30 September for a fiscal year."""
    y = _col(year)
    return F.when(_col(mode) == "fiscal", F.make_date(y, F.lit(9), F.lit(30))).otherwise(
        F.make_date(y, F.lit(12), F.lit(31))
    )


def readable_date(d) -> Column:
    """English label such as ``Oct 01, 2023``."""
    return F.date_format(_col(d), "MMM dd, yyyy")
