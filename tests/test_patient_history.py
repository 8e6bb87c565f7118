"""Versions of patient records, and patients as of a time.

The patients are made up for these tests."""

import datetime as dt

from carelake.jobs import warehouse as J
from carelake.plans import patient_history as H
from carelake.plans.warehouse_expected import PATIENT_HISTORY
from carelake.session import run_folder
from tests.oracle import assert_same


def test_matches_duckdb(spark, medium, odd):
    for root in (medium, odd):
        assert_same(J.patient_history(spark, root), root, PATIENT_HISTORY)


def test_versions(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    nan = float("nan")
    rows = [
        ("a", "Ann", nan, t[0]), ("a", "Ann", nan, t[1]), ("a", "Bea", None, t[2]), ("a", "Ann", nan, t[3]), ("a", "Ann", nan, t[3]),
        ("", None, 1.0, t[0]), ("b", "x", 1.0, t[0]), ("b", "y", 1.0, t[2]), ("b", "x", 1.0, t[2]), (None, "z", 1.0, t[0])]
    patients = spark.createDataFrame(rows, "patient_id string, first_name string, latitude double, _loaded_at timestamp_ntz")
    folder = run_folder(spark, "history")
    H.store_history(spark, patients, folder)
    versions = H.stored_versions(spark, folder)
    found = versions.orderBy("patient_id", "version_no").select("patient_id", "version_no", "valid_from", "valid_to", "is_current", "changed_columns")
    both = ["first_name", "latitude"]
    assert [tuple(r) for r in found.collect()] == [
        ("", 1, t[0], None, True, []), ("a", 1, t[0], t[2], False, []), ("a", 2, t[2], t[3], False, both), ("a", 3, t[3], None, True, both)]
    assert [(r.patient_id, r.rows) for r in H.quarantined_patients(spark, folder).collect()] == [("b", 3)]
    assert {(r.patient_id, r.first_name) for r in H.patients_as_of(versions, t[2]).collect()} == {("", None), ("a", "Bea")}
    assert H.patients_as_of(versions, dt.datetime(2023, 1, 1)).count() == 0
    H.store_history(spark, patients.limit(0), f"{folder}-none")
    assert H.stored_versions(spark, f"{folder}-none").count() == 0
