"""The earliest loaded raw row of every report, maintained as rows stream in.

State: per primaryid, the minimum of (load time missing?, load time, row
fingerprint, source file), so the winner does not depend on arrival order or
batching.  Each micro-batch emits the keys it changed (update mode); the
current answer is the minimum per key over all emitted rows, which is
unchanged by replays because the minimum is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import row_hash
from carelake.sources.raw import EVENT_COLUMNS, RAW_SCHEMAS
from carelake.streaming.common import batch_writer, file_stream, read_batches, run_available

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("primaryid", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("missing_time", T.BooleanType()),
                    T.StructField("_loaded_at", T.TimestampNTZType()),
                    T.StructField("_row_hash", T.StringType()),
                    T.StructField("_source_file", T.StringType()),
                ]
            ),
        ),
    ]
)


def first_seen_changes(events: DataFrame) -> DataFrame:
    stamped = events.withColumn("_row_hash", row_hash(EVENT_COLUMNS, "None"))
    best = F.struct(
        F.col("_loaded_at").isNull().alias("missing_time"),
        "_loaded_at",
        "_row_hash",
        "_source_file",
    )
    return stamped.groupBy("primaryid").agg(F.min(best).alias("best"))


def run(spark: SparkSession, source: str, state: str) -> None:
    """Consume all event row files available under `source`."""
    stream = file_stream(spark, RAW_SCHEMAS["event_rows"], source)
    run_available(first_seen_changes(stream), f"{state}/checkpoint", batch_writer(f"{state}/changes"), "update")


def current(spark: SparkSession, state: str) -> DataFrame:
    changes = read_batches(spark, f"{state}/changes", CHANGE_SCHEMA)
    final = changes.groupBy("primaryid").agg(F.min("best").alias("best"))
    return final.select("primaryid", "best._loaded_at", "best._source_file", "best._row_hash")
