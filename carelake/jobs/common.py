"""Shared pieces of the entry points."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.warehouse import Layers, build_layers
from carelake.session import run_folder
from carelake.sources.raw import RAW_COLUMNS, read_raw, table_path

# Seed of every reproducible draw (label, split, forest, model).
DEFAULT_SEED = 42


def study_end() -> dt.date:
    """The `as_of` date of patient ages: today, as in the source models."""
    return dt.date.today()


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW_COLUMNS}


def raw_paths(root: str) -> dict[str, str]:
    return {name: table_path(root, name) for name in RAW_COLUMNS}


def layers(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> Layers:
    return build_layers(spark, raw_tables(spark, root), as_of or study_end())


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result as a new table in the shared folder and read it back.

    Used for marts ("fully rebuilt table") and to cut long lineages: the
    returned DataFrame depends only on the written files."""
    path = f"{run_folder(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def content_key(rows: DataFrame, *settings) -> str:
    """A name for what is made from these rows with these settings: changed rows or
    settings give another name, their order doesn't matter."""
    total = F.sum(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)).cast("decimal(38,0)"))
    found = rows.agg(F.count(F.lit(1)), total).first()
    return hashlib.sha1(repr((*found, sorted(rows.columns), settings)).encode()).hexdigest()[:16]
