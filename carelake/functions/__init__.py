"""Column-level helpers: tolerant parsing, null markers, fingerprints."""

from carelake.functions.parsing import (
    NULL_MARKERS,
    blank_to_null,
    markers_to_null,
    parse_compact_date,
    parse_iso_date,
    parse_mdy_date,
    plain_number,
    row_hash,
    safe_ratio,
    try_decimal,
    try_double,
    try_whole_number,
)

__all__ = [
    "NULL_MARKERS",
    "blank_to_null",
    "markers_to_null",
    "parse_compact_date",
    "parse_iso_date",
    "parse_mdy_date",
    "plain_number",
    "row_hash",
    "safe_ratio",
    "try_decimal",
    "try_double",
    "try_whole_number",
]
