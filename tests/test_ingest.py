"""Landed-file parsing, bulk copies, load reports and writers.

All file contents below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from carelake.sources import writers as Wr
from carelake.session import run_folder

LANDED = "file_path string, dataset string, file_format string, run_date date, landed_at timestamp_ntz, content binary"
T0 = dt.datetime(2024, 2, 1, 4, 0)


def _files(spark, items):
    rows = [(p, ds, "csv" if ds == "payments" else "json", dt.date(2024, 2, 1), ts, c)
            for p, ds, ts, c in items]
    return spark.createDataFrame(rows, LANDED)


def _csv(header, rows):
    lines = [",".join(header)] + [",".join(r) for r in rows]
    return ("\n".join(lines) + "\n").encode("latin-1")


def test_landing_area_replaces_only_its_file(spark):
    area = run_folder(spark, "landing-test")
    first = _files(spark, [("x/a.csv", "payments", T0, b"one"), ("x/b.csv", "payments", T0, b"two")])
    Wr.land_files(first, area).collect()
    again = _files(spark, [("x/a.csv", "payments", T0, b"three!")])
    Wr.land_files(again, area).collect()
    Wr.land_files(again, area).collect()
    Wr.land_files(_files(spark, [("y/a.csv", "payments", T0, b"four"), ("/../z.csv", "payments", T0, b"5")]), area).collect()
    day = "payments/run_date=2024-02-01"
    assert {r.place: r.bytes for r in Wr.landed_sizes(spark, area).collect()} == {
        f"{day}/x/a.csv": 6, f"{day}/x/b.csv": 3, f"{day}/y/a.csv": 4, f"{day}/%2E%2E/z.csv": 1}


def test_raw_table_write_modes(spark, small):
    tables = {"payment_rows": spark.read.parquet(f"{small}/payment_rows.parquet")}
    location = run_folder(spark, "raw-test")
    first = Wr.write_raw_tables(spark, tables, location, "overwrite").collect()
    Wr.write_raw_tables(spark, tables, location, "overwrite").collect()
    n = first[0].rows_written
    assert Wr.read_written_raw(spark, location, "payment_rows").count() == n
    Wr.write_raw_tables(spark, tables, location, "append").collect()
    assert Wr.read_written_raw(spark, location, "payment_rows").count() == 2 * n


def test_only_plain_numbers_parse(spark):
    from carelake.functions.parsing import try_decimal, try_double

    texts = ["12.5", "12.5\n", "12d", "0x1p3", "NaN", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_decimal("t").cast("string"), try_double("t").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("12.50", "12.5"), (None, None), (None, None), (None, None), (None, "NaN"), (None, "1000.0")]
