"""Declarative data tests as DataFrame aggregations.

A test counts failures and passes when the count is 0.  NULL handling:
`not_null` counts NULL rows; `unique` counts distinct non-NULL values seen
more than once; `accepted_values` counts distinct non-NULL values outside
the list; `relationships` counts child rows with a non-NULL key that no
parent row carries.

Row-level tests of one model run as a single aggregation pass; `unique` and
`relationships` each need one shuffle on the key, which is pre-aggregated
map-side so a hot key costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("model", "column_name", "test", "failures")


@dataclass(frozen=True)
class NotNull:
    column: str
    name = "not_null"


@dataclass(frozen=True)
class Unique:
    column: str
    name = "unique"


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: Sequence[str]
    name = "accepted_values"


@dataclass(frozen=True)
class Relationships:
    column: str
    parent: DataFrame
    parent_column: str
    name = "relationships"


def not_null_failures(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def accepted_values_failures(column: str, values: Sequence[str]) -> Column:
    c = F.col(column)
    return F.count_distinct(F.when(~c.isin(*values), c))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row, `failures`: distinct non-NULL values occurring more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failures"))
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """The repeating values themselves, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def relationship_violations(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact comparison)."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    )
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def run_checks(model: str, df: DataFrame, checks: Sequence) -> DataFrame:
    """Run a model's tests; one row per test with its failure count."""
    row_level = [c for c in checks if isinstance(c, (NotNull, AcceptedValues))]
    parts: list[DataFrame] = []
    if row_level:
        exprs = []
        for i, check in enumerate(row_level):
            if isinstance(check, NotNull):
                exprs.append(not_null_failures(check.column).alias(f"c{i}"))
            else:
                exprs.append(accepted_values_failures(check.column, check.values).alias(f"c{i}"))
        counts = df.agg(*exprs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check.column).alias("column_name"),
                        F.lit(check.name).alias("test"),
                        F.col(f"c{i}").cast("bigint").alias("failures"),
                    )
                    for i, check in enumerate(row_level)
                ]
            )
        )
        parts.append(
            counts.select(rows.alias("r")).select(
                F.lit(model).alias("model"), "r.column_name", "r.test", "r.failures"
            )
        )
    for check in checks:
        if isinstance(check, Unique):
            failures = unique_failures(df, check.column)
        elif isinstance(check, Relationships):
            failures = relationship_violations(
                df, check.column, check.parent, check.parent_column
            ).agg(F.count(F.lit(1)).alias("failures"))
        else:
            continue
        parts.append(
            failures.select(
                F.lit(model).alias("model"),
                F.lit(check.column).alias("column_name"),
                F.lit(check.name).alias("test"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
