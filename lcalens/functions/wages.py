"""Annualization of the offered wage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay-unit substrings and their yearly multipliers, tested in this order; the first match wins.
UNIT_FACTORS = [("hour", 2080), ("week", 52), ("bi", 26), ("month", 12), ("year", 1)]

# The same rules with 'bi' tested before 'week', so that 'Bi-Weekly' gets 26.
UNIT_FACTORS_FIXED = [("hour", 2080), ("bi", 26), ("week", 52), ("month", 12), ("year", 1)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def annual_factor(unit, fix_biweekly: bool = False) -> Column:
    """Yearly multiplier of a pay unit, null when no rule matches."""
    u = F.lower(_col(unit))
    rules = UNIT_FACTORS_FIXED if fix_biweekly else UNIT_FACTORS
    expr = None
    for needle, factor in rules:
        cond = u.contains(needle)
        expr = F.when(cond, F.lit(float(factor))) if expr is None else expr.when(cond, F.lit(float(factor)))
    return expr


def annualize_wage(rate, unit, fix_biweekly: bool = False) -> Column:
    """Rate times the multiplier of its unit; null for a null rate or an unknown unit.

    By default 'week' is tested before 'bi', so 'Bi-Weekly' is multiplied by 52,
    which keeps published figures comparable; ``fix_biweekly=True`` gives 26.
    """
    return (_col(rate).cast("double") * annual_factor(unit, fix_biweekly)).cast("double")
