"""Ordering helpers: top-k with a rank number, and ranks over small results.

`top_k` keeps the first k rows of a total order.  Spark plans
`orderBy(...).limit(k)` as a per-partition top-k followed by a merge of at
most k rows per partition, so the full input is never sorted or moved to
one task.  The rank column is then numbered over those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first `k` rows under `order` (a total order), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank_no") -> DataFrame:
    """Number every row under `order`.  Meant for small aggregated results
    (a few rows per group key), since the numbering runs in one task."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
