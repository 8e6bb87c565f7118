"""Staging, marts, reporting, warehouse build and data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.common import layers, publish, raw_paths, raw_tables, study_end
from carelake.plans import models as M
from carelake.plans import warehouse as W
from carelake.plans.patient_history import store_history, stored_versions
from carelake.session import run_folder
from carelake.sources.raw import read_table


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_payments


def stg_adverse_events(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_adverse_events


def stg_patients(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_patients


def stg_conditions(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_conditions


def fct_provider_payments(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, layers(spark, root).fct_provider_payments, "fct_provider_payments")


def fct_adverse_events(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, layers(spark, root).fct_adverse_events, "fct_adverse_events")


def mart_patient_risk(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, layers(spark, root).mart_patient_risk, "mart_patient_risk")


def risk_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.risk_tier_counts(layers(spark, root).mart_patient_risk)


def orphan_conditions(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return W.orphan_conditions(lay.stg_conditions, lay.stg_patients)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Results of the declared data tests.  Models that take a shuffle to build are
    written once for all of their tests."""

    def keep(model: DataFrame, name: str) -> DataFrame:
        return publish(spark, model, name) if name in ("stg_adverse_events", "mart_patient_risk") else model

    return W.quality_report(W.build_layers(spark, raw_tables(spark, root), study_end(), keep))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return W.publish_warehouse(
        spark, raw_paths(root), run_folder(spark, "warehouse"), study_end()
    )


# The analyst query run by `capped_report`: payment volume per state over
# the reporting view.
DEFAULT_ANALYST_QUERY = """
SELECT recipient_state AS Recipient_State,
       COUNT(*) AS Payments,
       SUM(payment_amount_usd) AS Total_USD
FROM reporting.rpt_provider_payments
GROUP BY recipient_state
ORDER BY Payments DESC, Recipient_State
"""


def capped_report(spark: SparkSession, root: str) -> DataFrame:
    build_warehouse(spark, root)
    return W.capped_report(spark, DEFAULT_ANALYST_QUERY)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every patient's record over the first load and later resends.  The
    full records and the quarantined patients are stored beside the result."""
    loads = read_table(spark, root, "patient_rows").unionByName(read_table(spark, root, "patient_resends"))
    folder = run_folder(spark, "patient_history")
    store_history(spark, M.stg_patients(spark, loads), folder)
    return stored_versions(spark, folder).select("patient_id", "version_no", "valid_from", "valid_to", "is_current", "changed_columns")
