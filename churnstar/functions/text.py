"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.  Spark's trim() removes only
# the ASCII space, so stripping uses this class.  The zero-width space (U+200B)
# is not white space and is kept.
UNICODE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Thousands separators, NaN, Infinity and type suffixes
# such as 1.5d are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def first_char(c: Column | str) -> Column:
    """First character, case kept; empty text becomes null."""
    return F.nullif(F.substring(_col(c), 1, 1), F.lit(""))


def gender_code(c: Column | str) -> Column:
    """Gender code: first character after stripping white space; blank is null."""
    return first_char(strip_text(c))


def parse_number(c: Column | str) -> Column:
    """Text to double; blanks, junk and null give null.

    The text is stripped of white space first and must then be a plain decimal
    number (``NUMBER_PATTERN``); ``1e3`` is 1000.
    """
    stripped = strip_text(c)
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def yes_is_true(c: Column | str) -> Column:
    """True exactly when the text is ``Yes``; anything else, null included, is false."""
    return _col(c).eqNullSafe(F.lit("Yes"))


def one_is_true(c: Column | str) -> Column:
    """True exactly when the value is 1; null is false."""
    return _col(c).eqNullSafe(F.lit(1))


def probability_text(c: Column | str) -> Column:
    """A probability with exactly two decimals.

    Rounded from the exact binary value of the double with ties to the even
    digit (0.125 gives 0.12, 0.375 gives 0.38, 0.165 gives 0.17 because the
    double lies above the tie).  ``format_number`` rounds half-even on the
    exact value; its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")
