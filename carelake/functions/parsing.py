"""Failure-tolerant parsing of raw text columns.

Raw tables keep every source value as text.  These helpers turn text into
typed values the way the staging layer needs: anything that does not parse
becomes NULL instead of failing the job.  They are plain Column expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a CSV reader treats as a missing value (the pandas default list,
# including the empty string).
NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number: optional sign, digits with an optional fraction.
# No separators, currency signs, blanks or exponents.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# The same with an optional exponent, or NaN.
DOUBLE_PATTERN = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
MDY_PATTERN = r"^[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9][0-9][0-9]\z"
COMPACT_DATE_PATTERN = "^" + "[0-9]" * 8 + r"\z"
ISO_DATE_PATTERN = "^" + "[0-9]" * 4 + r"-[0-9][0-9]-[0-9][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def markers_to_null(c: Column | str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Null-marker text (exact match) becomes NULL; other text is kept."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(PLAIN_NUMBER_PATTERN)


def try_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse a plain decimal, rounding half away from zero to `scale`;
    NULL for other text or on overflow."""
    c = _col(c)
    return F.when(plain_number(c), c.try_cast(f"decimal({precision},{scale})"))


def try_whole_number(c: Column | str) -> Column:
    """Parse a plain decimal rounded to a whole number ('2.5' is 3) as int."""
    return try_decimal(c, 38, 0).try_cast("int")


def try_double(c: Column | str) -> Column:
    """Parse a double; 'NaN' gives NaN, junk gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_mdy_date(c: Column | str) -> Column:
    """Month/day/four-digit-year text (one or two digits for month and day)
    forming a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_compact_date(c: Column | str) -> Column:
    """Exactly eight digits YYYYMMDD forming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """YYYY-MM-DD text forming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, denominator)


def row_hash(columns: Iterable[str], null_token: str) -> Column:
    """Lower-case hex MD5 of the columns joined by '|' in the given order,
    each NULL written as `null_token`.  The separator is not escaped."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in columns]
    return F.md5(F.concat_ws("|", *parts))
