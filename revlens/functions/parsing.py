"""Column expressions that repair text exported from the catalogue and review systems.

Every function takes and returns a ``Column`` built from Spark built-ins, so the
repairs stay inside whole-stage code generation and never call Python per row.
None of them raises on bad input: a value that does not parse becomes null,
which keeps the jobs safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is usable only when it is made of digits and dots alone.
RATING_PATTERN = r"\A[0-9.]+\z"
# Whole numbers with an optional sign, after surrounding white space is removed.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal numbers with an optional sign, point and exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Year-month-day with dashes, one- or two-digit month and day, then optionally
# a space or a 'T' and anything after it (a time of day, for instance).
LENIENT_DATE_PATTERN = r"(?s)\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?\z"
LENIENT_DATE_PREFIX = r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
# Exactly yyyy-MM-dd and nothing else.
STRICT_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Text that is empty or holds only white space.
BLANK_PATTERN = r"\A\s*\z"

NOT_AVAILABLE = "Not Available"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def parse_rating(c: Column | str) -> Column:
    """Star rating as a double: digits and dots only, else null.

    ``'10'`` gives 10.0 and ``'4.5'`` gives 4.5, while ``' 4'``, ``'-1'``,
    ``'1.2.3'``, ``'.'`` and ``''`` give null.
    """
    c = _col(c)
    return F.when(c.rlike(RATING_PATTERN), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Whole number within int range, after trimming; ``'1,234'`` and ``'12.0'`` give null."""
    s = strip_ws(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Decimal number as a double, after trimming; words such as ``'n/a'`` give null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_lenient_date(c: Column | str) -> Column:
    """Calendar date from ``yyyy-M-d`` text, optionally followed by a time.

    Impossible days such as ``2021-02-30``, slashes, month-first dates and
    words give null.
    """
    s = strip_ws(c)
    return F.when(
        s.rlike(LENIENT_DATE_PATTERN),
        F.regexp_extract(s, LENIENT_DATE_PREFIX, 1).try_cast("date"),
    )


def parse_strict_date(c: Column | str) -> Column:
    """Calendar date only when the whole text is ``yyyy-MM-dd`` and names a real day."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), c.try_cast("date"))


def standardize_words(c: Column | str) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def standard_brand(c: Column | str) -> Column:
    """Brand name as it is compared across systems: word-capitalized and trimmed."""
    return strip_ws(standardize_words(c))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def fill_blank(c: Column | str, value: str | None = NOT_AVAILABLE) -> Column:
    """Replace null, empty or white-space-only text with ``value``."""
    return F.when(is_blank(c), F.lit(value)).otherwise(_col(c))
