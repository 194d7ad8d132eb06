"""Text normalization and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() sees it: Java's Unicode \s plus U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c) -> Column:
    """Normalized text for searching and grouping; never null.

    Null becomes the empty string. Every run of Unicode whitespace becomes one
    space, the ends are stripped, and letters are upper-cased by full Unicode
    rules. Punctuation stays.
    """
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_RUN, " ")
    return F.upper(F.trim(collapsed))


def location_label(city, state) -> Column:
    """``city, state`` with null parts as empty text; the separator always stays."""
    return F.concat(
        F.coalesce(_col(city), F.lit("")), F.lit(", "), F.coalesce(_col(state), F.lit(""))
    )


# Two-letter postal codes of the 50 states and the District of Columbia.
STATE_CODES = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR", "CALIFORNIA": "CA", "COLORADO": "CO",
    "CONNECTICUT": "CT", "DELAWARE": "DE", "DISTRICT OF COLUMBIA": "DC", "FLORIDA": "FL", "GEORGIA": "GA", "HAWAII": "HI",
    "IDAHO": "ID", "ILLINOIS": "IL", "INDIANA": "IN", "IOWA": "IA", "KANSAS": "KS", "KENTUCKY": "KY", "LOUISIANA": "LA",
    "MAINE": "ME", "MARYLAND": "MD", "MASSACHUSETTS": "MA", "MICHIGAN": "MI", "MINNESOTA": "MN", "MISSISSIPPI": "MS",
    "MISSOURI": "MO", "MONTANA": "MT", "NEBRASKA": "NE", "NEVADA": "NV", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM", "NEW YORK": "NY", "NORTH CAROLINA": "NC", "NORTH DAKOTA": "ND", "OHIO": "OH", "OKLAHOMA": "OK",
    "OREGON": "OR", "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC", "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT", "VERMONT": "VT", "VIRGINIA": "VA", "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV", "WISCONSIN": "WI", "WYOMING": "WY",
}


def state_code(c) -> Column:
    """Normalized state with full names as postal codes; other text stays, and null or blank text gives null."""
    name = norm_text(c)
    codes = F.create_map(*[F.lit(v) for pair in STATE_CODES.items() for v in pair])
    return F.when(name != "", F.coalesce(F.try_element_at(codes, name), name))
