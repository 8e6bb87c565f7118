"""DuckDB SQL snippets used to state expected results of the models.

They mirror `carelake.functions.sql` in DuckDB's dialect so an independent
engine can recompute a query's result over the same Parquet tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from carelake.functions.parsing import (
    COMPACT_DATE_PATTERN,
    ISO_DATE_PATTERN,
    MDY_PATTERN,
    PLAIN_NUMBER_PATTERN,
)


def blank(c: str) -> str:
    return f"nullif({c}, '')"


def dec(c: str, precision: int = 18, scale: int = 2) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{PLAIN_NUMBER_PATTERN}') "
        f"THEN TRY_CAST({c} AS DECIMAL({precision},{scale})) END"
    )


def whole(c: str) -> str:
    return f"TRY_CAST({dec(c, 38, 0)} AS INTEGER)"


def mdy(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{MDY_PATTERN}') THEN TRY_STRPTIME({c}, '%m/%d/%Y')::DATE END"


def compact(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{COMPACT_DATE_PATTERN}') "
        f"THEN TRY_STRPTIME({c}, '%Y%m%d')::DATE END"
    )


def iso(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{ISO_DATE_PATTERN}') THEN TRY_STRPTIME({c}, '%Y-%m-%d')::DATE END"


def row_hash(columns: Iterable[str], token: str) -> str:
    parts = ", ".join(f"coalesce({c}, '{token}')" for c in columns)
    return f"md5(concat_ws('|', {parts}))"
