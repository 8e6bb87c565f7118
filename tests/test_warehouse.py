"""Staging models, marts and data tests against independent DuckDB SQL."""

import datetime as dt

import pytest

from carelake.jobs import warehouse as J
from carelake.jobs.common import raw_paths
from carelake.plans import models as M
from carelake.plans import warehouse as W
from carelake.plans import warehouse_expected as E
from carelake.session import run_folder
from carelake.sources.raw import RAW_SCHEMAS
from tests.oracle import assert_same

CASES = [
    ("stg_payments", E.STG_PAYMENTS),
    ("stg_adverse_events", E.STG_ADVERSE_EVENTS),
    ("stg_patients", E.STG_PATIENTS),
    ("stg_conditions", E.STG_CONDITIONS),
    ("fct_provider_payments", E.FCT_PROVIDER_PAYMENTS),
    ("fct_adverse_events", E.FCT_ADVERSE_EVENTS),
    ("mart_patient_risk", E.MART_PATIENT_RISK),
    ("risk_tier_counts", E.RISK_TIER_COUNTS),
    ("orphan_conditions", E.ORPHAN_CONDITIONS),
    ("quality_report", E.QUALITY_REPORT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_duckdb(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(J, name)(spark, root), root, sql)


def _payments(spark, rows):
    cols = RAW_SCHEMAS["payment_rows"].fieldNames()
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS["payment_rows"])


def test_payment_parsing_edges(spark):
    base = {"record_id": "1", "_loaded_at": dt.datetime(2024, 1, 1), "_source_file": "f"}
    rows = [
        {**base, "total_amount_of_payment_usdollars": "12.345", "date_of_payment": "01/05/2023",
         "number_of_payments_included_in_total_amount": "2.5"},
        {**base, "total_amount_of_payment_usdollars": "1,200", "date_of_payment": "1/5/2023",
         "number_of_payments_included_in_total_amount": "x"},
        {**base, "total_amount_of_payment_usdollars": "$5.00", "date_of_payment": "02/30/2023",
         "number_of_payments_included_in_total_amount": "3"},
        {**base, "record_id": "", "total_amount_of_payment_usdollars": "-1.41",
         "date_of_payment": "2023-01-05", "covered_recipient_type": " "},
    ]
    out = M.stg_payments(spark, _payments(spark, rows)).collect()
    amounts = [r.payment_amount_usd for r in out]
    assert [str(a) if a is not None else None for a in amounts] == ["12.35", None, None, "-1.41"]
    assert [r.payment_date for r in out] == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None]
    assert [r.payment_count for r in out] == [3, None, 3, None]
    assert out[3].record_id == "" and out[3].recipient_type == " "


def test_age_normalisation_and_dedup(spark):
    schema = RAW_SCHEMAS["event_rows"]
    cols = schema.fieldNames()
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    specs = [("1", "7", "800", t0), ("2", "18", "802", t0), ("3", "26", "803", t0),
             ("4", "10", "804", t0), ("5", "5", "805", t0), ("6", "40", "YR", t0),
             ("7", "40", "801", t1), ("7", "41", "801", t0)]
    data = []
    for pid, age, unit, ts in specs:
        r = dict.fromkeys(cols)
        r.update(primaryid=pid, age=age, age_cod=unit, _loaded_at=ts, _source_file="s", sex="0")
        data.append(tuple(r[c] for c in cols))
    out = {r.report_id: r for r in M.stg_adverse_events(
        spark, spark.createDataFrame(data, schema)).collect()}
    years = {k: (str(v.patient_age_years) if v.patient_age_years is not None else None)
             for k, v in out.items()}
    assert years == {"1": "70.000000", "2": "1.500000", "3": "0.500000", "4": "0.027397",
                     "5": None, "6": None, "7": "41.000000"}
    assert out["1"].patient_sex == "U"


def test_condition_activity_and_tiers(spark):
    pschema, cschema = RAW_SCHEMAS["patient_rows"], RAW_SCHEMAS["condition_rows"]
    p = dict.fromkeys(pschema.fieldNames())
    p.update(id="p1", birthdate="2000-12-31", deathdate="2001-01-01")
    q = dict(p, id="p2", deathdate=None)
    patients = spark.createDataFrame(
        [tuple(r[c] for c in pschema.fieldNames()) for r in (p, q)], pschema)
    conds = []
    for i, stop in enumerate([None, "", "junk", None]):
        c = dict.fromkeys(cschema.fieldNames())
        c.update(patient="p1", code=str(i), stop_dt=stop, start_dt="2000-01-01")
        conds.append(tuple(c[k] for k in cschema.fieldNames()))
    conditions = spark.createDataFrame(conds, cschema)
    stg_c = M.stg_conditions(spark, conditions)
    assert [r.is_active for r in stg_c.orderBy("snomed_code").collect()] == [True, False, False, True]
    mart = M.mart_patient_risk(spark, M.stg_patients(spark, patients), stg_c, dt.date(2030, 6, 1))
    rows = {r.patient_id: r for r in mart.collect()}
    assert rows["p1"].age_at_study_end == 1 and rows["p1"].is_deceased
    assert rows["p1"].comorbidity_score == 2 and rows["p1"].risk_tier == "medium"
    assert rows["p2"].total_condition_count == 0 and rows["p2"].risk_tier == "low"
    assert rows["p2"].age_at_study_end == 30


def test_warehouse_rerun_is_stable(spark, small):
    first = sorted(J.build_warehouse(spark, small).collect())
    second = sorted(J.build_warehouse(spark, small).collect())
    assert first == second and len(first) == 10
    mart = spark.table("marts.mart_patient_risk")
    view = spark.table("reporting.rpt_patient_risk")
    assert mart.exceptAll(view).count() == 0 and view.exceptAll(mart).count() == 0
    assert {r.namespace for r in spark.sql("SHOW DATABASES").collect()} >= {
        "raw", "staging", "marts", "reporting"}


def test_warehouse_leaves_other_tables_alone(spark, small):
    spark.sql(f"CREATE DATABASE other_marts LOCATION '{run_folder(spark, 'other')}'")
    spark.sql("CREATE TABLE other_marts.fct_adverse_events USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="other_marts.fct_adverse_events"):
        W.publish_warehouse(spark, raw_paths(small), run_folder(spark, "warehouse"), "2025-01-01", prefix="other_")
    assert spark.table("other_marts.fct_adverse_events").collect()[0].x == 1
    spark.sql("DROP TABLE other_marts.fct_adverse_events")
    built = W.publish_warehouse(spark, raw_paths(small), run_folder(spark, "warehouse"), "2025-01-01", prefix="other_")
    assert built.count() == 10 and spark.catalog.tableExists("other_reporting.rpt_patient_risk")


def test_capped_report_lowercases_and_caps(spark, small):
    J.build_warehouse(spark, small).collect()
    from carelake.plans.warehouse import capped_report
    df = capped_report(spark, "SELECT payment_id AS ID FROM reporting.rpt_provider_payments")
    assert df.columns == ["id"] and df.count() == 100
    df = capped_report(spark, "SELECT payment_id FROM reporting.rpt_provider_payments LIMIT 7")
    assert df.count() == 7
