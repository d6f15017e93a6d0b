"""Parsing of delivered feed text into typed values.

Feeds deliver every value as text. The rules are strict and identical for
every feed:

* blank text (empty or only white space) is null;
* a date must read ``yyyy-mm-dd`` and be a real calendar day;
* an integer is an optional minus sign and digits and must fit 32 bits;
* money is an optional minus sign, digits and optionally a point and digits,
  rounded half-up to cents, null when it needs more than 10 digits before the
  point; separators, letters and exponents are rejected;
* a rate is written like money and rounded half-up to 4 decimals, with at most
  one digit before the point.

Each rule gates the text with a regular expression before a ``try_cast``, so
lenient cast forms (``1e5``, `` 5``, ``+5``) never parse and a bad value
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

WHITE_SPACE = " \t\n\x0b\f\r"

MONEY_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(5,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space; null stays null."""
    return F.trim(_col(c), F.lit(WHITE_SPACE)) == F.lit("")


def blank_to_null(c: Column | str) -> Column:
    """The text itself, or null when it is blank."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def normalise_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label; blank becomes null."""
    label = F.lower(F.trim(_col(c), F.lit(WHITE_SPACE)))
    return F.when(label != F.lit(""), label)


def parse_date(c: Column | str) -> Column:
    """``yyyy-mm-dd`` text that names a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_int(c: Column | str) -> Column:
    """Optional minus sign and digits fitting 32 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Decimal text rounded half-up to cents as decimal(12,2), else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY_TYPE))


def parse_rate(c: Column | str) -> Column:
    """Decimal text rounded half-up to 4 places as decimal(5,4), else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(RATE_TYPE))
