"""Search patterns of saved report requests.

Searches upper-case the trimmed query and apply it as a Java regular
expression anywhere in the normalized text. Validity is checked on the
executors by asking the JVM to compile the pattern, so an invalid query
marks its request instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing Unicode whitespace, as Python's str.strip() removes it.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_text(c) -> Column:
    """The text without leading and trailing whitespace; null stays null."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def search_text(query) -> Column:
    """Stripped, upper-cased query; null when the query is null or blank."""
    t = strip_text(query)
    return F.when(F.length(t) > 0, F.upper(t))


def _possessive_quantifier(p: Column) -> Column:
    # Escaped characters and character classes are masked first; a quantifier
    # directly followed by '+' is then the possessive form ('C++'), which the
    # classic pattern syntax rejects as a repeated quantifier. A brace that
    # closes no count is a plain character.
    masked = F.regexp_replace(p, r"\\.", "E")
    masked = F.regexp_replace(masked, r"\[\^?\]?[^\]]*\]", "C")
    return masked.rlike(r"([*+?]|\{\d+(,\d*)?\})\+")


def pattern_is_valid(pattern) -> Column:
    """True when a non-null pattern compiles as a Java regular expression.

    A quantifier repeated by '+' (such as ``C++``) is treated as invalid, as in
    the classic syntax where it is an error.
    """
    p = _col(pattern)
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    return p.isNotNull() & compiled.isNotNull() & ~_possessive_quantifier(p)


def pattern_found(text, pattern) -> Column:
    """True when the pattern is found anywhere in the text (Java ``find`` semantics)."""
    return F.regexp_like(_col(text), _col(pattern))


def literal_found(text, needle) -> Column:
    """True when the needle occurs in the text character for character."""
    return F.instr(_col(text), _col(needle)) > 0
