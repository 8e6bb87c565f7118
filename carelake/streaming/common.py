"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to <path>/batch=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_available(stream: DataFrame, checkpoint: str, sink: Callable, output_mode: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*")


def file_stream(spark: SparkSession, schema, path: str, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet file stream over a folder or a single table file (for a
    file, its folder is the base path)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A one-file glob: the source then lists matching files under the
        # table's folder instead of treating the file itself as a folder.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = path[:-1] + "[t]"
    return reader.parquet(path)
