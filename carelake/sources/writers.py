"""Writers: raw tables, bulk-copy results and the landing area."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.raw import RAW_SCHEMAS


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", **options) -> int:
    """Write `df` as Parquet and return the rows written, counted during the
    write itself (no second pass over the data)."""
    seen = Observation("rows_written")
    writer = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode(mode)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return int(seen.get.get("n", 0))


def write_raw_tables(
    spark: SparkSession, tables: dict[str, DataFrame], location: str, mode: str = "overwrite"
) -> DataFrame:
    """Write each raw table unchanged to `<location>/<name>` with its declared
    schema.  'overwrite' replaces earlier contents; 'append' adds the input
    once more.  Returns table_name, mode, rows_written."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    results = []
    for name, df in sorted(tables.items()):
        declared = RAW_SCHEMAS.get(name)
        if declared is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
        results.append((name, mode, write_counted(df, f"{location}/{name}", mode)))
    return spark.createDataFrame(
        results, "table_name string, mode string, rows_written bigint"
    )


def read_written_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{location}/{name}")


LANDING_RESULT = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def landing_place() -> F.Column:
    """Where a file goes in a landing area: <dataset>/run_date=<date>/<its whole path>.
    Steps up (`..`) are spelt out, so no file leaves the area."""
    inside = F.regexp_replace(F.ltrim(F.col("file_path"), F.lit("/")), r"(^|/)\.\.(?=/|$)", "$1%2E%2E")
    day = F.concat(F.lit("run_date="), F.date_format("run_date", "yyyy-MM-dd"))
    return F.concat_ws("/", "dataset", day, inside)


def landed_sizes(spark: SparkSession, area: str) -> DataFrame:
    """`place` and `bytes` of every file in a landing area."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(area)
    end = "/".join(area.rstrip("/").rsplit("/", 2)[-2:])
    return files.select(F.element_at(F.split("path", rf"\Q/{end}/\E", 2), 2).alias("place"), F.col("length").alias("bytes"))


def filesystem_for(uri: str):
    """A pyarrow filesystem and path for a Hadoop-style URI or local path."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def _write_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sizes = []
        for target, content in zip(pdf["target"], pdf["content"]):
            filesystem, path = filesystem_for(target)
            filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
            data = bytes(content)
            with filesystem.open_output_stream(path) as out:
                out.write(data)
            sizes.append(len(data))
        yield pd.DataFrame({"file_path": pdf["file_path"], "target": pdf["target"], "bytes": sizes})


def land_files(landings: DataFrame, area: str) -> DataFrame:
    """Write each landing's exact bytes under the landing area, one file per
    row, from the executors.  Each row replaces only its own target file."""
    target = F.concat(F.lit(f"{area.rstrip('/')}/"), landing_place())
    return landings.select("file_path", target.alias("target"), "content").mapInPandas(
        _write_files, LANDING_RESULT
    )
