"""Incremental loading of landed files: each path once, from its earliest landing.

Landings stream in, in any order and any number at a time.  Of every
micro-batch, each path's earliest landing is loaded by the bulk-copy rules
(fields by position, reports of valid pages): its rows go to the raw tables and
their number to the ledger.  Landings of a path already loaded are set aside as
skipped.  Should an earlier landing arrive after a later one, it is loaded too,
and readers see its rows in place of the later ones.

Everything is written per batch id and the ledger comes last, so stopping and
restarting never loads a path twice, and a rerun with no new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import path_exists
from carelake.sources import landed as L
from carelake.sources.raw import RAW_SCHEMAS
from carelake.streaming.common import file_stream, run_available

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def _ledger(spark: SparkSession, state: str, before_batch: int | None = None) -> DataFrame:
    path = f"{state}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA.add("batch", T.LongType()))
    df = spark.read.schema(LEDGER_SCHEMA.add("batch", T.LongType())).option("basePath", path).parquet(
        f"{path}/batch=*"
    )
    return df.where(F.col("batch") < before_batch) if before_batch is not None else df


def _process(state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(df: DataFrame, name: str) -> DataFrame:
            path = f"{state}/{name}/batch={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        done = _ledger(spark, state, batch_id).groupBy("file_path").agg(F.min("landed_at").alias("loaded_at"))
        new = (
            L.earliest_landings(batch).join(done, "file_path", "left")
            .where("loaded_at IS NULL OR landed_at < loaded_at").drop("loaded_at")
        )
        times = new.select(F.col("file_path").alias("_source_file"), F.col("landed_at").alias("_loaded_at"))
        counts = []
        for name, copied in (
            ("payment_rows", L.copy_payments(new.where("dataset = 'payments'"), "position")),
            ("event_rows", L.copy_events(new.where("dataset = 'events'"))),
        ):
            rows = copied.where("status = 'loaded'").withColumnRenamed("file_path", "_source_file").join(times, "_source_file")
            stored = put(rows.select(*RAW_SCHEMAS[name].fieldNames()), name)
            counts.append(stored.groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows_loaded")))
        loaded_rows = new.select("file_path", "dataset", "landed_at").join(counts[0].unionByName(counts[1]), "file_path", "left")
        left = batch.join(new.select("file_path", "landed_at"), ["file_path", "landed_at"], "left_anti")
        put(left.select("file_path", "landed_at", F.lit("LOAD_SKIPPED").alias("status")), "skipped")
        put(loaded_rows.withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0))), "ledger")

    return handle


def run(spark: SparkSession, source: str, state: str, **limits: int) -> None:
    """Load what has landed at `source` since the last run; `limits` as in `file_stream`."""
    stream = file_stream(spark, LANDED_SCHEMA, source, **limits)
    run_available(stream, f"{state}/checkpoint", _process(state), "append")


def run_folder_source(spark: SparkSession, folder: str, state: str, files_per_batch: int = 1000) -> None:
    """Load the files dropped into `folder` since the last run, laid out as a landing area:
    `<dataset>/run_date=<date>/<path>`.  A file's modification time is its landing.

    The stream's checkpoint remembers the files already read, so each is opened once
    however often the job restarts and however old its time is; a file written again under
    the same path is not read again.  Files stay where they are.  Files elsewhere in the
    folder are left alone."""
    files = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")  # by default, files a week older than the newest would be passed over
        .load(folder))
    place = r"/([^/]+)/run_date=(\d{4}-\d\d-\d\d)/(.+)$"
    part = lambda k: F.regexp_extract("path", place, k)
    landed = files.where(F.col("path").rlike(place)).select(
        part(3).alias("file_path"), part(1).alias("dataset"), F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("file_format"),
        part(2).cast("date").alias("run_date"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content")
    run_available(landed, f"{state}/checkpoint", _process(state), "append")


def loaded(spark: SparkSession, state: str) -> DataFrame:
    """One row for each path: dataset, landing loaded, and its number of rows."""
    first = F.min_by(F.struct("dataset", "landed_at", "rows_loaded"), "landed_at")
    return _ledger(spark, state).groupBy("file_path").agg(first.alias("first")).select("file_path", "first.*")


def raw_rows(spark: SparkSession, state: str, name: str) -> DataFrame:
    """The rows loaded into the raw table `name`, those of each path's earliest landing."""
    path = f"{state}/{name}"
    rows = spark.read.schema(RAW_SCHEMAS[name]).option("basePath", path).parquet(f"{path}/batch=*")
    kept = loaded(spark, state).select(F.col("file_path").alias("_source_file"), F.col("landed_at").alias("_loaded_at"))
    return rows.drop("batch").join(kept, ["_source_file", "_loaded_at"], "left_semi")


def skipped(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/skipped"
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*")
