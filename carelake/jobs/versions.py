"""Queries over the versioned report feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import versions as V
from carelake.session import run_folder
from carelake.sources.raw import read_table

# Parameters of the named queries: the version and the point in time read.
AS_OF_VERSION = 3
AS_OF_TIME = dt.datetime(2025, 3, 12, 0, 0, 0)
# Old and new name of the renamed column, and the first version under the new one.
RENAMED = ("drug_name", "product_name", 9)


def _feed(spark: SparkSession, root: str):
    batches = read_table(spark, root, "report_batches")
    return V.load_feed(spark, batches, run_folder(spark, "report_feed"))


def append_version(spark: SparkSession, root: str) -> DataFrame:
    return V.current(_feed(spark, root))


def evolve_columns(spark: SparkSession, root: str) -> DataFrame:
    return V.evolved_columns(_feed(spark, root))


def scan_current(spark: SparkSession, root: str) -> DataFrame:
    return V.current(_feed(spark, root), serious=None)


def scan_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    return V.as_of_version(_feed(spark, root), AS_OF_VERSION)


def scan_as_of_time(spark: SparkSession, root: str) -> DataFrame:
    return V.as_of_time(_feed(spark, root), AS_OF_TIME)


def version_history(spark: SparkSession, root: str) -> DataFrame:
    return V.history(_feed(spark, root))


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """The current feed after its drug column was renamed between two versions."""
    batches = read_table(spark, root, "report_batches")
    table = V.load_feed(spark, batches, run_folder(spark, "report_feed"), renames=[RENAMED])
    columns = [RENAMED[1] if c == RENAMED[0] else c for c in V.CURRENT_COLUMNS]
    return table.scan().select(*columns)
