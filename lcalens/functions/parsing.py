"""Lenient parsing of cell text into typed values.

Spreadsheet cells arrive as text. A cell equal to one of the null tokens is
missing; anything else is parsed by shape, and text that does not have an
accepted shape becomes null instead of failing the job. Every expression here
is a native Spark ``Column``. A cell is stripped once and handed to its parser
as the item of an array: that keeps the code of wide projections small, which
would otherwise be too long for Java to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lcalens.schema import NULL_TOKENS

# Shapes end in \z, as $ would allow a line break.
# Accepted date shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (hours 00-23, minutes and seconds 00-59), M/d/yyyy.
_ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_US_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# A plain decimal number: sign, digits with optional point or point and digits, exponent.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c) -> Column:
    """The cell text, or null when it equals a null token exactly."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def stripped_cell(c) -> Column:
    """Cell text without null tokens and without spaces at either end."""
    return F.trim(null_tokens_to_null(c))


def date_from_stripped(s: Column) -> Column:
    """Parse a stripped cell (see ``stripped_cell``) into ``timestamp_ntz``.

    A regular expression checks the exact shape (and the time ranges); the
    calendar check and the value come from zone-free built-in parsers with a
    fixed pattern.
    """
    ntz = "timestamp_ntz"
    day_of_time_shape = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return (
        F.when(s.rlike(_ISO_DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd").cast(ntz))
        .when(s.rlike(_ISO_TIME_SHAPE) & day_of_time_shape.isNotNull(), F.to_timestamp_ntz(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(_US_SHAPE), F.try_to_date(s, "M/d/yyyy").cast(ntz))
        .cast(ntz)
    )


def number_from_stripped(s: Column) -> Column:
    """Parse a stripped cell into a double; only plain decimal numbers with a finite value."""
    v = F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_date(c) -> Column:
    """Parse one date cell into ``timestamp_ntz``.

    Accepts exactly the shapes ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and
    ``M/d/yyyy`` naming a real calendar date and time, ignoring
    spaces at either end; the value is that local date-time, midnight
    when no time is given. Bare numbers, day-first dates with a day above 12,
    impossible dates and words all become null.
    """
    return F.transform(F.array(stripped_cell(c)), date_from_stripped)[0]


def parse_number(c) -> Column:
    """Parse one numeric cell into a double.

    Only plain decimal numbers are accepted (sign, digits, optional point,
    optional exponent). Currency signs, thousands separators, trailing letters,
    ranges, ``inf`` and ``NaN`` become null, and so does a value too large for
    a finite double.
    """
    return F.transform(F.array(stripped_cell(c)), number_from_stripped)[0]


def is_unparseable(raw, parsed) -> Column:
    """True when a cell holds a value (not a null token) that parsed to null."""
    return null_tokens_to_null(raw).isNotNull() & _col(parsed).isNull()
