"""The versioned adverse-report feed.

Batches of the feed arrive numbered; each is committed as one version of a
`VersionedTable`.  The feed gained a nullable `serious_flag` column at
version 4; that schema change is committed as its own log entry just before
the first batch that carries it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.versioned_table import VersionedTable

BASE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType(), True),
        T.StructField("drug_name", T.StringType(), True),
        T.StructField("reaction", T.StringType(), True),
        T.StructField("event_date", T.StringType(), True),
        T.StructField("age_years", T.LongType(), True),
    ]
)

# Columns added to the feed, with their type and the version adding them.
ADDED_COLUMNS = (("serious_flag", T.StringType(), 4),)

CURRENT_COLUMNS = (
    "version", "report_id", "drug_name", "reaction", "event_date", "age_years", "serious_flag",
)


def load_feed(
    spark: SparkSession, batches: DataFrame, path: str, renames: Sequence[tuple[str, str, int]] = ()
) -> VersionedTable:
    """Apply every batch of `batches` to a new table at `path`.

    `renames` has old name, new name and the first version under the new name.
    Versions between two changes of the columns are committed by one write."""
    table = VersionedTable(spark, path)
    table.create(BASE_SCHEMA)
    changes = [(version, table.add_column, name, kind) for name, kind, version in ADDED_COLUMNS]
    changes += [(version, table.rename_column, old, new) for old, new, version in renames]
    for version, change, name, how in sorted(changes, key=lambda c: c[0]):
        table.append_versions(batches.where(F.col("version") < version))
        batches = batches.where(F.col("version") >= version)
        change(name, how, version)
        if change == table.rename_column:
            batches = batches.withColumnRenamed(name, how)
    table.append_versions(batches)
    return table


def current(table: VersionedTable, serious: str | None = None) -> DataFrame:
    condition = F.col("serious_flag") == serious if serious is not None else None
    return table.scan(condition).select(*CURRENT_COLUMNS)


def evolved_columns(table: VersionedTable) -> DataFrame:
    return table.scan().select("report_id", "serious_flag", "version")


def as_of_version(table: VersionedTable, version: int) -> DataFrame:
    return table.scan_as_of_version(version)


def as_of_time(table: VersionedTable, when: dt.datetime) -> DataFrame:
    return table.scan_as_of_time(when)


def history(table: VersionedTable) -> DataFrame:
    return table.history()
