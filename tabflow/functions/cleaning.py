"""Column expressions for turning exported text into typed values.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation, and none of them raises under ANSI mode: text that does not parse
gives NULL instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  No exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A number as a float parser accepts it, exponent included, but no NaN or infinity.
FLOAT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# month/day/four-digit year with one- or two-digit month and day, e.g. 1/5/2014.
DATE_MDY_UNPADDED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# month/day/four-digit year with two-digit month and day, e.g. 01/05/2014.
DATE_MDY_PADDED = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """The text without leading and trailing whitespace."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_chars(c: str | Column, chars: str) -> Column:
    """The text with every character of ``chars`` removed."""
    return F.regexp_replace(_col(c), "[" + re.escape(chars) + "]", "")


def plain_decimal_text(c: str | Column) -> Column:
    """The text without surrounding blanks when it is a plain decimal number, else NULL."""
    s = strip_blanks(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s)


def whole_value(c: str | Column) -> Column:
    """Whole value of a plain decimal text, truncated toward zero, as bigint.

    '30.9' gives 30, ' 41.5 ' gives 41 and '-0.5' gives 0.  Exponent forms, 'NaN',
    empty, NULL and any other text give NULL, as does a value outside bigint.
    """
    integer_part = F.regexp_extract(plain_decimal_text(c), r"^([+-]?[0-9]+)", 1)
    return integer_part.try_cast("bigint")


def decimal_value(c: str | Column, precision: int = 18, scale: int = 3) -> Column:
    """Exact value of a plain decimal text as ``decimal(precision, scale)``; NULL otherwise."""
    return plain_decimal_text(c).try_cast(f"decimal({precision},{scale})")


def number_value(c: str | Column, group_sep: str = ",") -> Column:
    """A numeric text read as double after removing thousands separators and blanks.

    '12,345.60' gives 12345.6 and '1e3' gives 1000.0; 'NaN', 'n/a', '-', empty and
    NULL give NULL.
    """
    s = strip_blanks(strip_chars(c, group_sep)) if group_sep else strip_blanks(c)
    return F.when(s.rlike(FLOAT_NUMBER), s.try_cast("double"))


def money_amount(c: str | Column, strip: str = "$,", precision: int = 18, scale: int = 2) -> Column:
    """A currency text as an exact decimal: every character of ``strip`` removed, blanks ignored.

    '-$3.25' gives -3.25 and '$1,234.50' gives 1234.50; 'n/a' or 'USD 5.10' give NULL.
    """
    return decimal_value(strip_chars(c, strip), precision, scale)


def parse_date_unpadded(c: str | Column) -> Column:
    """month/day/year text with one- or two-digit month and day, as a date.

    Impossible dates such as 2/30/2014, other layouts and trailing text give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(DATE_MDY_UNPADDED), F.try_to_date(s, "M/d/yyyy"))


def parse_date_padded(c: str | Column) -> Column:
    """Strict MM/dd/yyyy text as a date; unpadded or impossible dates give NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_MDY_PADDED), F.try_to_date(s, "MM/dd/yyyy"))


def line_amounts(qty: str | Column, price: str | Column, paid: str | Column) -> tuple[Column, Column]:
    """List total and discount of a sale line in 64-bit arithmetic.

    ``actual_total`` = quantity × unit price, ``discount`` = list total − amount paid.
    Both widen to bigint before multiplying, so no 32-bit product wraps.
    """
    actual_total = _col(qty).cast("bigint") * _col(price).cast("bigint")
    discount = actual_total - _col(paid).cast("bigint")
    return actual_total, discount


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def split_words(c: str | Column, sep: str = " ") -> Column:
    """Split text at every occurrence of ``sep``, keeping empty tokens.

    'a  b' gives ['a', '', 'b'] and an empty line gives [''].
    """
    return F.split(_col(c), re.escape(sep), -1)
