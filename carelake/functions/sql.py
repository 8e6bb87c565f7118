"""Spark SQL text for the parsing helpers, for models written as SQL.

Each function returns the SQL equivalent of the Column helper of the same
name in `carelake.functions.parsing`, so SQL models and DataFrame code parse
text identically.  Patterns avoid curly braces so the text can sit inside
templates with `{table}` placeholders.
"""

from __future__ import annotations

from collections.abc import Iterable

from carelake.functions.parsing import (
    COMPACT_DATE_PATTERN,
    DOUBLE_PATTERN,
    ISO_DATE_PATTERN,
    MDY_PATTERN,
    PLAIN_NUMBER_PATTERN,
)


def blank_to_null(c: str) -> str:
    return f"nullif({c}, '')"


def try_decimal(c: str, precision: int = 18, scale: int = 2) -> str:
    return (
        f"CASE WHEN {c} RLIKE r'{PLAIN_NUMBER_PATTERN}' "
        f"THEN try_cast({c} AS DECIMAL({precision},{scale})) END"
    )


def try_whole_number(c: str) -> str:
    return f"try_cast({try_decimal(c, 38, 0)} AS INT)"


def try_double(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{DOUBLE_PATTERN}' THEN try_cast({c} AS DOUBLE) END"


def parse_mdy_date(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{MDY_PATTERN}' THEN try_to_date({c}, 'M/d/yyyy') END"


def parse_compact_date(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{COMPACT_DATE_PATTERN}' THEN try_to_date({c}, 'yyyyMMdd') END"


def parse_iso_date(c: str) -> str:
    return f"CASE WHEN {c} RLIKE r'{ISO_DATE_PATTERN}' THEN try_to_date({c}, 'yyyy-MM-dd') END"


def row_hash(columns: Iterable[str], null_token: str) -> str:
    parts = ", ".join(f"coalesce({c}, '{null_token}')" for c in columns)
    return f"md5(concat_ws('|', {parts}))"
