"""Global running counts without a single-partition window.

A window over a whole table ordered by one key runs in one task.  Here rows
are first assigned to ordered buckets (a hash prefix or a value range), the
small table of per-bucket counts is prefix-summed, and each row adds its
rank inside its bucket.  Work is spread over buckets; only the bucket table
(bounded by the number of buckets) is ordered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(
    df: DataFrame,
    partition: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    out: str = "row_no",
) -> DataFrame:
    """row_number() over (PARTITION BY partition ORDER BY bucket, *order).

    `bucket` must be monotone with the order (rows of a lower bucket come
    first)."""
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(*partition, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*partition)
                .orderBy("__bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    inner = Window.partitionBy(*partition, "__bucket").orderBy(*order)
    ranked = with_bucket.withColumn("__inner", F.row_number().over(inner))
    return (
        ranked.join(before, [*partition, "__bucket"])
        .withColumn(out, F.col("__before") + F.col("__inner"))
        .drop("__bucket", "__before", "__inner")
    )
