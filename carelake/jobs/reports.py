"""Analyst report queries over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.common import layers
from carelake.plans import reports as R
from carelake.sources.raw import read_table


def reports_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return R.reports_by_quarter(layers(spark, root).fct_adverse_events)


def avg_payment_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_payment_by_state(layers(spark, root).fct_provider_payments)


def initial_vs_followup(spark: SparkSession, root: str) -> DataFrame:
    return R.initial_vs_followup(layers(spark, root).fct_adverse_events)


def event_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.event_cohorts(layers(spark, root).fct_adverse_events)


def manufacturer_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.manufacturer_totals(layers(spark, root).fct_provider_payments)


def physician_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.physician_totals(layers(spark, root).fct_provider_payments)


def receive_vs_report_quarter(spark: SparkSession, root: str) -> DataFrame:
    return R.receive_vs_report_quarter(layers(spark, root).fct_adverse_events)


def patient_age_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.patient_age_risk_profile(layers(spark, root).mart_patient_risk)


def approx_distinct_recipients(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_recipients(layers(spark, root).fct_provider_payments)


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_payment_quantiles(layers(spark, root).fct_provider_payments)


def drug_reaction_signals(spark: SparkSession, root: str) -> DataFrame:
    return R.drug_reaction_signals(read_table(spark, root, "report_batches"))


def manufacturer_payments_and_reports(spark: SparkSession, root: str) -> DataFrame:
    models = layers(spark, root)
    return R.manufacturer_payments_and_reports(models.fct_provider_payments, models.fct_adverse_events)


def escalating_payments(spark: SparkSession, root: str) -> DataFrame:
    return R.escalating_payments(layers(spark, root).fct_provider_payments)
