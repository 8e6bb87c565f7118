"""Streaming queries: each consumes what is available, then reports state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_folder
from carelake.sources.raw import table_path
from carelake.streaming import event_first_seen, file_load, payment_load_counts


def stream_event_first_seen(spark: SparkSession, root: str) -> DataFrame:
    state = run_folder(spark, "stream_event_first_seen")
    event_first_seen.run(spark, table_path(root, "event_rows"), state)
    return event_first_seen.current(spark, state)


def stream_payment_load_counts(spark: SparkSession, root: str) -> DataFrame:
    state = run_folder(spark, "stream_payment_load_counts")
    payment_load_counts.run(spark, table_path(root, "payment_rows"), state)
    return payment_load_counts.current(spark, state)


def incremental_file_load(spark: SparkSession, root: str) -> DataFrame:
    state = run_folder(spark, "incremental_file_load")
    file_load.run(spark, table_path(root, "landed_files"), state)
    return file_load.loaded(spark, state)
