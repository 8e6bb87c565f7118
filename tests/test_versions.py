"""Versioned feed: appends, schema evolution, time travel and history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.jobs import versions as J
from carelake.operators.versioned_table import VersionedTable, VersionRefused
from carelake.plans import versions_expected as E
from carelake.session import run_folder
from tests.oracle import assert_same

CASES = [
    (J.append_version, E.APPEND_VERSION),
    (J.evolve_columns, E.EVOLVE_COLUMNS),
    (J.scan_current, E.SCAN_CURRENT),
    (J.scan_as_of_version, E.SCAN_AS_OF_VERSION_3),
    (J.scan_as_of_time, E.SCAN_AS_OF_2025_03_12),
    (J.version_history, E.VERSION_HISTORY),
    (J.rename_column, E.RENAME_COLUMN),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_ten_then_five_scenario(spark):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("report_id", "drug_name", "reaction", "event_date")] +
                          [T.StructField("age_years", T.LongType())])
    table = VersionedTable(spark, run_folder(spark, "scenario"))
    table.create(schema)
    first = spark.createDataFrame([(f"r{i}", "d", "x", "2024-01-01", i) for i in range(10)], schema)
    assert table.append(first, 1, dt.datetime(2025, 1, 1)) == 10
    v1_before = sorted(table.scan_as_of_version(1).collect())
    table.add_column("serious_flag", T.StringType(), 2)
    wide = T.StructType(schema.fields + [T.StructField("serious_flag", T.StringType())])
    second = spark.createDataFrame([(f"s{i}", "d", "x", None, i, "Y") for i in range(5)], wide)
    table.append(second, 2, dt.datetime(2025, 1, 2))
    current = table.scan()
    assert current.count() == 15 and len(current.columns) == 7
    assert current.where("serious_flag IS NULL").count() == 10
    assert table.scan(F.col("serious_flag") == "Y").count() == 5
    v1 = table.scan_as_of_version(1)
    assert v1.count() == 10 and "serious_flag" not in v1.columns
    assert sorted(v1.collect()) == v1_before
    with pytest.raises(VersionRefused):
        table.append(second, 2, dt.datetime(2025, 1, 3))
    assert table.scan().count() == 15
    assert table.scan_as_of_time(dt.datetime(2024, 12, 31)).count() == 0


def test_renamed_columns_keep_their_old_name_in_old_versions(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("drug", T.StringType())])
    table = VersionedTable(spark, run_folder(spark, "renames"))
    table.create(schema)
    table.append(spark.createDataFrame([("a", "x")], schema), 1, dt.datetime(2025, 1, 1))
    files = set(spark.read.parquet(table.data_path).inputFiles())
    table.rename_column("drug", "product", 2)
    for old, new in (("drug", "other"), ("product", "id"), ("product", "drug"), ("none", "other")):
        with pytest.raises(VersionRefused):
            table.rename_column(old, new, 3)
    table.append(spark.createDataFrame([("b", "y")], "id string, product string"), 2, dt.datetime(2025, 1, 2))
    again = VersionedTable(spark, table.path)
    assert [r.operation for r in again.log().orderBy("entry").collect()] == ["create", "append", "rename_column", "append"]
    assert sorted((r.id, r["product"], r.version) for r in again.scan().collect()) == [("a", "x", 1), ("b", "y", 2)]
    assert [r.asDict() for r in again.scan_as_of_version(1).collect()] == [{"id": "a", "drug": "x"}]
    assert files < set(spark.read.parquet(table.data_path).inputFiles())


def test_an_append_that_stopped_before_its_log_entry_leaves_no_rows(spark, monkeypatch):
    table = VersionedTable(spark, run_folder(spark, "stopped"))
    table.create(T.StructType([T.StructField("id", T.StringType())]))
    rows = spark.createDataFrame([("a",)], "id string")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(table, "_write_log", stop)
        with pytest.raises(RuntimeError):
            table.append(rows, 1, dt.datetime(2025, 1, 1))
    assert table.scan().count() == 0
    table.append(rows, 1, dt.datetime(2025, 1, 1))
    assert [tuple(r) for r in table.scan().collect()] == [("a", 1)]
