"""Profiling and report queries against independent DuckDB SQL."""

from bisect import bisect_left, bisect_right

import pytest

from carelake.jobs import profiling as JP
from carelake.plans import profiling as P
from carelake.jobs import reports as JR
from carelake.plans import profiling_expected as E
from carelake.plans.profiling import quarter_bounds
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (JP.table_row_counts, E.TABLE_ROW_COUNTS),
    (JP.null_profile, E.NULL_PROFILE),
    (JP.duplicate_keys, E.DUPLICATE_KEYS),
    (JP.payments_by_nature, E.PAYMENTS_BY_NATURE),
    (JP.value_distribution, E.VALUE_DISTRIBUTION),
    (JP.condition_volume, E.CONDITION_VOLUME),
    (JP.top_conditions, E.TOP_CONDITIONS),
    (JP.metadata_audit, E.METADATA_AUDIT),
    (JP.row_hash, E.ROW_HASH),
    (JP.events_in_quarter, E.EVENTS_IN_2024Q4),
    (JP.capped_extract, E.CAPPED_EXTRACT),
    (JP.reloaded_report_changes, E.RELOADED_REPORT_CHANGES),
    (JP.payment_resends, E.PAYMENT_RESENDS),
    (JR.reports_by_quarter, E.REPORTS_BY_QUARTER),
    (JR.avg_payment_by_state, E.AVG_PAYMENT_BY_STATE),
    (JR.initial_vs_followup, E.INITIAL_VS_FOLLOWUP),
    (JR.event_cohorts, E.EVENT_COHORTS),
    (JR.manufacturer_totals, E.MANUFACTURER_TOTALS),
    (JR.physician_totals, E.PHYSICIAN_TOTALS),
    (JR.receive_vs_report_quarter, E.RECEIVE_VS_REPORT_QUARTER),
    (JR.patient_age_risk_profile, E.PATIENT_AGE_RISK_PROFILE),
    (JR.drug_reaction_signals, E.DRUG_REACTION_SIGNALS),
    (JR.manufacturer_payments_and_reports, E.MANUFACTURER_PAYMENTS_AND_REPORTS),
    (JR.escalating_payments, E.ESCALATING_PAYMENTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_quarter_bounds():
    assert quarter_bounds("2024q4") == ("20241001", "20241231")
    assert quarter_bounds("24Q1") == ("20240101", "20240331")
    for bad in ("2024q5", "q4", "2024-4", ""):
        with pytest.raises(ValueError):
            quarter_bounds(bad)


def test_approx_distinct_recipients_close(spark, medium):
    got = {r.paying_manufacturer: (r.payments, r.recipients_approx)
           for r in JR.approx_distinct_recipients(spark, medium).collect()}
    want = duckdb_rows(medium, f"""
        SELECT paying_manufacturer, count(*),
          count(DISTINCT CASE WHEN recipient_npi <> '' THEN recipient_npi END)
        FROM ({E.FCT_PROVIDER_PAYMENTS}) GROUP BY 1""")
    assert len(got) == len(want)
    for mfr, n, exact in want:
        payments, approx = got[mfr]
        assert payments == n
        if exact < 100:
            assert approx == exact
        else:
            assert abs(approx - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_error(spark, medium):
    rows = JR.approx_payment_quantiles(spark, medium).collect()
    amounts = duckdb_rows(medium, f"""
        SELECT payment_nature, list(payment_amount_usd ORDER BY payment_amount_usd)
        FROM ({E.FCT_PROVIDER_PAYMENTS}) GROUP BY 1""")
    sorted_by_nature = {k: v for k, v in amounts}
    assert len(rows) == 3 * len(sorted_by_nature)
    for r in rows:
        values = sorted_by_nature[r.payment_nature]
        assert r.n == len(values)
        lo = bisect_left(values, r.amount_usd) + 1
        hi = bisect_right(values, r.amount_usd)
        n = len(values)
        assert lo <= (r.q + 0.01) * n + 1 and hi >= (r.q - 0.01) * n - 1





def test_payment_resends_use_more_tasks_for_more_payments(spark, monkeypatch):
    monkeypatch.setattr(P, "PAYMENTS_PER_TASK", 10)
    payments = spark.range(100).selectExpr(
        "cast(id % 97 as string) as record_id", "if(id = 1, null, cast(id as string)) as total_amount_of_payment_usdollars",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id)) as _loaded_at", "'file' || id % 2 as _source_file")
    found = P.payment_resends(payments)
    assert found.rdd.getNumPartitions() == 11
    assert sorted((r.record_id, r.rows, r.amounts, r.source_files) for r in found.collect()) == [("0", 2, 2, 2), ("1", 2, 1, 2), ("2", 2, 2, 2)]
