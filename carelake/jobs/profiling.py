"""Raw-table profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.common import raw_tables
from carelake.plans import profiling as P
from carelake.sources.raw import read_raw

# The quarter `events_in_quarter` extracts when run as a named query.
DEFAULT_QUARTER = "2024q4"


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.table_row_counts(raw_tables(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.null_profile(raw_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_keys(read_raw(spark, root, "payment_rows"))


def payments_by_nature(spark: SparkSession, root: str) -> DataFrame:
    return P.payments_by_nature(read_raw(spark, root, "payment_rows"))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.value_distribution(read_raw(spark, root, "event_rows"), read_raw(spark, root, "patient_rows"))


def condition_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.condition_volume(read_raw(spark, root, "condition_rows"))


def top_conditions(spark: SparkSession, root: str) -> DataFrame:
    return P.top_conditions(read_raw(spark, root, "condition_rows"))


def metadata_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.metadata_audit(raw_tables(spark, root))


def row_hash(spark: SparkSession, root: str) -> DataFrame:
    return P.event_row_hash(read_raw(spark, root, "event_rows"))


def events_in_quarter(spark: SparkSession, root: str) -> DataFrame:
    return P.events_in_quarter(read_raw(spark, root, "event_rows"), DEFAULT_QUARTER)


def capped_extract(spark: SparkSession, root: str) -> DataFrame:
    return P.capped_extract(read_raw(spark, root, "event_rows"))


def reloaded_report_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.reloaded_report_changes(read_raw(spark, root, "event_rows"))


def payment_resends(spark: SparkSession, root: str) -> DataFrame:
    return P.payment_resends(read_raw(spark, root, "payment_rows"))
