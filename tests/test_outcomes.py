"""Models learned from outcomes on record find planted signals.

Reports and encounters are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.jobs import outcomes as J
from carelake.plans import observed_outcomes as O

REPORT = "report_id string, drug_name string, reaction string, age_years long, serious_flag string"
CONDITION = (
    "patient_id string, encounter_id string, condition_start_date date, snomed_code string, code_system string, condition_description string")


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_reaction_decides(spark):
    serious = {"stroke", "sepsis"}
    reactions = ["stroke", "rash", "sepsis", "nausea", "cough"]
    rows = [(f"r{i}", f" Drug{i % 7}", reactions[i % 5], i % 90 if i % 4 else None, "Y" if reactions[i % 5] in serious else "N") for i in range(300)]
    rows += [(f"u{i}", f"drug{i % 7} ", reactions[i % 5].upper(), None, None) for i in range(50)] + [("new", "x", "y", None, "?")]
    found = J.event_severity(spark, spark.createDataFrame(rows, REPORT)).collect()
    assert len(found) == 51 and all(0 <= r.probability <= 1 for r in found)
    high = [r.probability for r in found if r.reaction in serious]
    assert min(high) > max(r.probability for r in found if r.reaction in {"rash", "nausea", "cough"})
    runs = spark.read.parquet(J.runs_folder(spark, "event_severity")).where("name = 'auc'")
    assert runs.agg(F.max_by("value", "started_at")).first()[0] > 0.9
    again = J.event_severity(spark, spark.createDataFrame(rows, REPORT)).collect()
    assert {r.report_id: r.probability for r in again} == {r.report_id: r.probability for r in found}


def test_no_flagged_reports(spark):
    assert J.event_severity(spark, spark.createDataFrame([("a", "b", "c", 1, None)], REPORT)).first().probability == 0.5
    assert J.event_severity(spark, spark.createDataFrame([], REPORT)).count() == 0


def test_encounters(spark):
    rows = [
        ("p", "a", day(0), "1", None, "x"), ("p", "a", day(9), "late", None, "x"), ("p", "b", day(30), "2", None, "x"),
        ("p", "c", day(61), "3", None, "x"), ("p", "d", day(61), "3", None, "x"), ("q", "e", day(91), "4", None, "x"),
        ("q", "f", day(62), "4", None, "x"), (None, "g", day(0), "4", None, "x"), ("q", "h", None, "4", None, "x")]
    found = {r.encounter_id: r for r in O.encounters(spark.createDataFrame(rows, CONDITION)).collect()}
    assert {k: r.readmitted for k, r in found.items()} == {"a": 1, "b": 0, "c": 0, "d": 0}
    assert "code=late" not in found["a"].tokens and {"code=1", "system=missing", "gap=missing"} <= set(found["a"].tokens)
