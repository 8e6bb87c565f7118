"""A Parquet table with numbered versions, changing columns and time travel.

Layout under one folder:

  data/commit=<id>/version=<n>/part-*.parquet   rows appended by version n
  log/part-*.parquet                            one row per log entry: version,
                                                time, operation, columns, rows
                                                added and the commit's id

An append writes a new `commit=<id>` folder, then its log entries; files are never
rewritten, and scans read only the commits in the log, so an append that stopped
half-way leaves nothing behind that a reader sees or a retry doubles.

Adding or renaming a column is a log entry of its own.  A column keeps its place in
the list of columns, so a place tells under which names older files hold it; rows
from before a column was added read as NULL.  A name once used never comes to mean
another column.  Reading as of version v prunes to `version <= v` and returns the
columns v had, under the names of the time.  There is one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.LongType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), True),
        T.StructField("operation", T.StringType(), False),
        T.StructField("columns", T.ArrayType(T.StringType()), False),
        T.StructField("types", T.ArrayType(T.StringType()), False),
        T.StructField("added_rows", T.LongType(), False),
        T.StructField("commit", T.StringType(), True),
    ]
)


class VersionRefused(ValueError):
    """Raised when a commit would change an existing version or clash with a column."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/log"
        self._entries: list | None = None

    # -- log ---------------------------------------------------------------
    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _log_entries(self) -> list:
        """Log rows, read once and then kept current by this (single) writer."""
        if self._entries is None:
            self._entries = sorted(self.log().collect(), key=lambda r: r.entry)
        return self._entries

    def _write_log(self, operation: str, schema: T.StructType, versions: list[tuple], commit: str | None = None) -> None:
        """One entry for each (version, time, rows added)."""
        entries = self._log_entries()
        names, types = schema.fieldNames(), [f.dataType.simpleString() for f in schema]
        rows = [
            T.Row(**dict(zip(LOG_SCHEMA.fieldNames(), (number, version, time, operation, names, types, added, commit))))
            for number, (version, time, added) in enumerate(versions, len(entries) + 1)
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        entries += rows

    def current_schema(self) -> T.StructType:
        if not self._log_entries():
            raise VersionRefused("table does not exist")
        last = self._log_entries()[-1]
        return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in zip(last.columns, last.types)])

    def versions(self) -> list[int]:
        return sorted(r.version for r in self._log_entries() if r.operation == "append")

    def _check_new_name(self, name: str) -> None:
        if name == "version" or any(name in r.columns for r in self._log_entries()):
            raise VersionRefused(f"column {name} exists or existed before")

    # -- commits -----------------------------------------------------------
    def create(self, schema: T.StructType, committed_at=None) -> None:
        if self._log_entries():
            raise VersionRefused("table already exists")
        self._write_log("create", schema, [(0, committed_at, 0)])

    def add_column(self, name: str, data_type: T.DataType, version: int, committed_at=None) -> None:
        """Add a nullable column, effective from `version` on."""
        schema = self.current_schema()
        self._check_new_name(name)
        wider = T.StructType(schema.fields + [T.StructField(name, data_type, True)])
        self._write_log("add_column", wider, [(version, committed_at, 0)])

    def rename_column(self, old: str, new: str, version: int, committed_at=None) -> None:
        """Rename a column, effective from `version` on; no data file is touched."""
        schema = self.current_schema()
        if old not in schema.fieldNames():
            raise VersionRefused(f"there is no column {old}")
        self._check_new_name(new)
        renamed = T.StructType([T.StructField(new if f.name == old else f.name, f.dataType, True) for f in schema])
        self._write_log("rename_column", renamed, [(version, committed_at, 0)])

    def append(self, batch: DataFrame, version: int, committed_at) -> int:
        """Commit `batch` as `version`.  Columns not in the current schema are
        dropped; missing ones are NULL.  Returns the rows added."""
        added = batch.count()
        self._append(batch.withColumn("version", F.lit(version)), [(version, committed_at, added)])
        return added

    def append_versions(self, batches: DataFrame) -> None:
        """Commit every version of `batches`, which tells each row's `version` and
        `committed_at`, in one write.  Only one row per version comes to the driver."""
        counts = batches.groupBy("version").agg(F.min("committed_at"), F.count(F.lit(1)))
        self._append(batches, [tuple(r) for r in counts.orderBy("version").collect()])

    def _append(self, rows: DataFrame, versions: list[tuple]) -> None:
        schema, known = self.current_schema(), set(self.versions())
        for version, _, _ in versions:
            if version in known:
                raise VersionRefused(f"version {version} already exists")
        if not versions:
            return
        commit = f"c{uuid.uuid4().hex}"
        conformed = rows.select(
            *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema],
            F.col("version").cast("long").alias("version"),
        )
        conformed.write.partitionBy("version").parquet(f"{self.data_path}/commit={commit}")
        self._write_log("append", schema, versions, commit)

    # -- scans -------------------------------------------------------------
    def _read(self, columns: list[str]) -> DataFrame:
        """All committed rows, their columns named `columns` in order, and `version`."""
        entries = self._log_entries()
        names = [
            list(dict.fromkeys(e.columns[place] for e in reversed(entries) if place < len(e.columns)))
            for place in range(len(columns))
        ]
        fields = [(n, t) for own, t in zip(names, entries[-1].types) for n in own] + [("version", "bigint")]
        schema = T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in fields])
        commits = dict.fromkeys(f"{self.data_path}/commit={e.commit}" for e in entries if e.commit and e.added_rows)
        if commits:
            df = self.spark.read.schema(schema).option("basePath", self.data_path).parquet(*commits)
        else:
            df = self.spark.createDataFrame([], schema)
        return df.select(*[F.coalesce(*own).alias(c) for own, c in zip(names, columns)], "version")

    def scan(self, condition=None) -> DataFrame:
        """All rows of the current version, optionally filtered."""
        df = self._read(self.current_schema().fieldNames())
        return df.where(condition) if condition is not None else df

    def scan_as_of_version(self, version: int) -> DataFrame:
        """Rows committed up to `version`, with the columns it had."""
        columns = [r.columns for r in self._log_entries() if r.version <= version][-1]
        return self._read(columns).where(F.col("version") <= version).drop("version")

    def version_at(self, when: dt.datetime) -> int | None:
        done = [
            r.version
            for r in self._log_entries()
            if r.operation == "append" and r.committed_at is not None and r.committed_at <= when
        ]
        return max(done) if done else None

    def scan_as_of_time(self, when: dt.datetime) -> DataFrame:
        """The table as of the last version committed at or before `when`;
        empty with the first version's columns when none was."""
        version = self.version_at(when)
        if version is None:
            return self.scan_as_of_version(0)
        return self.scan_as_of_version(version)

    def history(self) -> DataFrame:
        """One row per committed version: time, operation, rows added, rows in
        total, and the number of columns."""
        appends = self.log().where("operation = 'append'")
        running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
        return appends.select(
            "version",
            "committed_at",
            "operation",
            "added_rows",
            F.sum("added_rows").over(running).alias("total_rows"),
            F.size("columns").alias("column_count"),
        )
