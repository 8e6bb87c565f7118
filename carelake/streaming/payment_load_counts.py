"""Running per-source-file row counts and dollar totals over raw payments.

The streaming aggregation keeps cumulative counts per file in its state and
emits changed files each micro-batch (update mode); the latest emitted row
per file is its current total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import plain_number
from carelake.sources.raw import RAW_SCHEMAS
from carelake.streaming.common import batch_writer, file_stream, read_batches, run_available

AMOUNT = "total_amount_of_payment_usdollars"

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("parsed_rows", T.LongType()),
        T.StructField("total", T.DecimalType(38, 6)),
        T.StructField("last_loaded_at", T.TimestampNTZType()),
        T.StructField("batch", T.IntegerType()),
    ]
)


def load_counts(payments: DataFrame) -> DataFrame:
    parsed = F.when(plain_number(AMOUNT), F.col(AMOUNT).try_cast("decimal(28,6)"))
    return payments.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(parsed).alias("parsed_rows"),
        F.sum(parsed).cast("decimal(38,6)").alias("total"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def run(spark: SparkSession, source: str, state: str) -> None:
    stream = file_stream(spark, RAW_SCHEMAS["payment_rows"], source)
    run_available(load_counts(stream), f"{state}/checkpoint", batch_writer(f"{state}/changes"), "update")


def current(spark: SparkSession, state: str) -> DataFrame:
    changes = read_batches(spark, f"{state}/changes", CHANGE_SCHEMA)
    latest = changes.groupBy("_source_file").agg(
        F.max_by(F.struct("rows", "parsed_rows", "total", "last_loaded_at"), "batch").alias("c")
    )
    return latest.select(
        "_source_file",
        "c.rows",
        "c.parsed_rows",
        F.round("c.total", 2).cast("decimal(38,2)").alias("total_usd"),
        "c.last_loaded_at",
    )
