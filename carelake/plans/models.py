"""Staging and mart models written as Spark SQL.

Each model is a SELECT with `{name}` placeholders for its inputs.  The same
text serves two uses:

* `run_model(spark, SQL, payment_rows=df)` binds DataFrames and returns the
  model as a lazy DataFrame (one Catalyst plan, nothing materialised);
* `warehouse.build_warehouse` binds catalog names and publishes the text as
  permanent views (staging) or fully rebuilt tables (marts).

Staging types every raw text column tolerantly (bad values become NULL),
renames columns and, for adverse events, keeps the earliest loaded row per
report.  Marts filter required fields and derive flags, years, quarters and
patient risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.functions import sql as S
from carelake.sources.raw import EVENT_COLUMNS


def run_model(spark: SparkSession, model_sql: str, **inputs) -> DataFrame:
    """Bind DataFrames (or SQL literals given as str) into a model and plan it."""
    return spark.sql(model_sql, **inputs)


def date_literal(day: dt.date | str) -> str:
    """SQL text of a DATE literal, for the `as_of` placeholder."""
    return f"DATE'{dt.date.fromisoformat(str(day)).isoformat()}'"


def _text(raw: str, staged: str | None = None) -> str:
    return f"{S.blank_to_null(raw)} AS {staged or raw}"


STG_PAYMENTS_SQL = f"""
SELECT
  record_id,
  {_text('covered_recipient_type', 'recipient_type')},
  {_text('covered_recipient_npi', 'recipient_npi')},
  {_text('physician_profile_id')},
  {_text('physician_first_name')},
  {_text('physician_last_name')},
  {_text('recipient_state')},
  {_text('recipient_country')},
  {_text('submitting_applicable_manufacturer_or_applicable_gpo_name', 'submitting_manufacturer')},
  {_text('applicable_manufacturer_or_applicable_gpo_making_payment_name', 'paying_manufacturer')},
  {S.try_decimal('total_amount_of_payment_usdollars', 18, 2)} AS payment_amount_usd,
  {S.parse_mdy_date('date_of_payment')} AS payment_date,
  {S.try_whole_number('number_of_payments_included_in_total_amount')} AS payment_count,
  {_text('form_of_payment_or_transfer_of_value', 'payment_form')},
  {_text('nature_of_payment_or_transfer_of_value', 'payment_nature')},
  {S.try_whole_number('program_year')} AS program_year,
  _loaded_at,
  _source_file
FROM {{payment_rows}}
"""

_AGE_RAW = S.try_decimal("age", 8, 2)

STG_ADVERSE_EVENTS_SQL = f"""
WITH typed AS (
  SELECT
    {_text('primaryid', 'report_id')},
    {_text('caseid', 'case_id')},
    {_text('caseversion', 'case_version')},
    {_text('i_f_cod', 'initial_or_followup')},
    {S.parse_compact_date('event_dt')} AS event_date,
    {S.parse_compact_date('mfr_dt')} AS manufacturer_receive_date,
    {S.parse_compact_date('init_fda_dt')} AS initial_fda_receive_date,
    {S.parse_compact_date('fda_dt')} AS fda_receive_date,
    {_text('rept_cod', 'report_type')},
    {_text('mfr_num', 'manufacturer_report_number')},
    {_text('mfr_sndr', 'manufacturer_sender')},
    {_AGE_RAW} AS patient_age_raw,
    {_text('age_cod', 'age_unit')},
    CAST(CASE age_cod
      WHEN '800' THEN ({_AGE_RAW}) * 10
      WHEN '801' THEN ({_AGE_RAW})
      WHEN '802' THEN ({_AGE_RAW}) / 12
      WHEN '803' THEN ({_AGE_RAW}) / 52
      WHEN '804' THEN ({_AGE_RAW}) / 365
    END AS DECIMAL(15,6)) AS patient_age_years,
    {_text('age_grp', 'age_group')},
    {_text('sex', 'patient_sex_raw')},
    CASE sex WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '0' THEN 'U' END AS patient_sex,
    {S.try_decimal('wt', 8, 2)} AS patient_weight_raw,
    {_text('wt_cod', 'weight_unit')},
    {S.parse_compact_date('rept_dt')} AS report_date,
    {_text('to_mfr', 'sent_to_manufacturer')},
    {_text('occp_cod', 'reporter_occupation_raw')},
    CASE occp_cod
      WHEN '1' THEN 'physician'
      WHEN '2' THEN 'pharmacist'
      WHEN '3' THEN 'other health professional'
      WHEN '4' THEN 'lawyer'
      WHEN '5' THEN 'consumer or non-health professional'
      WHEN '6' THEN 'other'
    END AS reporter_occupation,
    {_text('reporter_country')},
    {_text('occr_country', 'occurrence_country')},
    _loaded_at,
    _source_file,
    {S.row_hash(EVENT_COLUMNS, 'None')} AS _row_hash
  FROM {{event_rows}}
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_id
                       ORDER BY _loaded_at ASC NULLS LAST, _row_hash ASC) AS _load_rank
  FROM typed
)
SELECT report_id, case_id, case_version, initial_or_followup, event_date,
  manufacturer_receive_date, initial_fda_receive_date, fda_receive_date,
  report_type, manufacturer_report_number, manufacturer_sender,
  patient_age_raw, age_unit, patient_age_years, age_group, patient_sex_raw,
  patient_sex, patient_weight_raw, weight_unit, report_date,
  sent_to_manufacturer, reporter_occupation_raw, reporter_occupation,
  reporter_country, occurrence_country, _loaded_at, _source_file
FROM ranked
WHERE _load_rank = 1
"""

STG_PATIENTS_SQL = f"""
SELECT
  id AS patient_id,
  {S.parse_iso_date('birthdate')} AS birth_date,
  {S.parse_iso_date('deathdate')} AS death_date,
  {_text('ssn')},
  {_text('drivers', 'drivers_license')},
  {_text('passport', 'passport_number')},
  {_text('prefix', 'name_prefix')},
  {_text('first', 'first_name')},
  {_text('last', 'last_name')},
  {_text('suffix', 'name_suffix')},
  {_text('maiden', 'maiden_name')},
  {_text('marital', 'marital_status')},
  {_text('race')},
  {_text('ethnicity')},
  {_text('gender')},
  {_text('birthplace')},
  {_text('address')},
  {_text('city')},
  {_text('state')},
  {_text('county')},
  {_text('zip')},
  {S.try_double(S.blank_to_null('lat'))} AS latitude,
  {S.try_double(S.blank_to_null('lon'))} AS longitude,
  {S.try_decimal('healthcare_expenses')} AS healthcare_expenses_usd,
  {S.try_decimal('healthcare_coverage')} AS healthcare_coverage_usd,
  {S.try_decimal('income')} AS income_usd,
  _loaded_at,
  _source_file
FROM {{patient_rows}}
"""

STG_CONDITIONS_SQL = f"""
SELECT
  {S.parse_iso_date('start_dt')} AS condition_start_date,
  {S.parse_iso_date('stop_dt')} AS condition_end_date,
  {_text('patient', 'patient_id')},
  {_text('encounter', 'encounter_id')},
  {_text('code', 'snomed_code')},
  {_text('system', 'code_system')},
  {_text('description', 'condition_description')},
  stop_dt IS NULL AS is_active,
  _loaded_at,
  _source_file
FROM {{condition_rows}}
"""

FCT_PROVIDER_PAYMENTS_SQL = """
SELECT
  record_id AS payment_id,
  recipient_npi, physician_profile_id, physician_first_name,
  physician_last_name, recipient_type, recipient_state, recipient_country,
  recipient_country <> 'United States' AS is_foreign_recipient,
  paying_manufacturer, submitting_manufacturer, payment_nature, payment_form,
  payment_amount_usd, payment_date, payment_count, program_year,
  year(payment_date) AS payment_year,
  quarter(payment_date) AS payment_quarter,
  _loaded_at, _source_file
FROM {stg_payments}
WHERE record_id IS NOT NULL
  AND payment_amount_usd IS NOT NULL
  AND payment_date IS NOT NULL
"""

FCT_ADVERSE_EVENTS_SQL = """
SELECT
  report_id, case_id, case_version, initial_or_followup,
  initial_or_followup = 'I' AS is_initial_report,
  report_type, patient_age_raw, age_unit, age_group, patient_age_years,
  patient_sex_raw, patient_sex, patient_weight_raw, weight_unit,
  reporter_occupation_raw, reporter_occupation, reporter_country,
  manufacturer_sender, manufacturer_report_number, sent_to_manufacturer,
  event_date, report_date, fda_receive_date, initial_fda_receive_date,
  manufacturer_receive_date,
  year(report_date) AS report_year,
  quarter(report_date) AS report_quarter,
  occurrence_country, _loaded_at, _source_file
FROM {stg_adverse_events}
WHERE report_id IS NOT NULL
"""

# Conditions are aggregated per patient before the join, so the join input
# is one row per patient however many conditions a patient has.
MART_PATIENT_RISK_SQL = """
WITH condition_summary AS (
  SELECT
    patient_id,
    count(*) AS total_condition_count,
    count_if(is_active) AS active_condition_count,
    count(DISTINCT snomed_code) AS distinct_condition_types
  FROM {stg_conditions}
  WHERE patient_id IS NOT NULL
  GROUP BY patient_id
),
joined AS (
  SELECT p.*,
    coalesce(c.active_condition_count, 0) AS comorbidity_score,
    coalesce(c.total_condition_count, 0) AS total_condition_count,
    coalesce(c.distinct_condition_types, 0) AS distinct_condition_types
  FROM {stg_patients} p
  LEFT JOIN condition_summary c ON p.patient_id = c.patient_id
)
SELECT
  patient_id, first_name, last_name, birth_date, death_date,
  death_date IS NOT NULL AS is_deceased,
  year(coalesce(death_date, {as_of})) - year(birth_date) AS age_at_study_end,
  gender, race, ethnicity, marital_status, state, zip,
  income_usd, healthcare_expenses_usd, healthcare_coverage_usd,
  comorbidity_score, total_condition_count, distinct_condition_types,
  comorbidity_score >= 5 AS polypharmacy_flag,
  CASE WHEN comorbidity_score >= 5 THEN 'high'
       WHEN comorbidity_score >= 2 THEN 'medium'
       ELSE 'low' END AS risk_tier,
  _loaded_at, _source_file
FROM joined
"""


def stg_payments(spark: SparkSession, payment_rows: DataFrame) -> DataFrame:
    return run_model(spark, STG_PAYMENTS_SQL, payment_rows=payment_rows)


def stg_adverse_events(spark: SparkSession, event_rows: DataFrame) -> DataFrame:
    return run_model(spark, STG_ADVERSE_EVENTS_SQL, event_rows=event_rows)


def stg_patients(spark: SparkSession, patient_rows: DataFrame) -> DataFrame:
    return run_model(spark, STG_PATIENTS_SQL, patient_rows=patient_rows)


def stg_conditions(spark: SparkSession, condition_rows: DataFrame) -> DataFrame:
    return run_model(spark, STG_CONDITIONS_SQL, condition_rows=condition_rows)


def fct_provider_payments(spark: SparkSession, staged: DataFrame) -> DataFrame:
    return run_model(spark, FCT_PROVIDER_PAYMENTS_SQL, stg_payments=staged)


def fct_adverse_events(spark: SparkSession, staged: DataFrame) -> DataFrame:
    return run_model(spark, FCT_ADVERSE_EVENTS_SQL, stg_adverse_events=staged)


def mart_patient_risk(
    spark: SparkSession, patients: DataFrame, conditions: DataFrame, as_of: dt.date | str
) -> DataFrame:
    return run_model(
        spark,
        MART_PATIENT_RISK_SQL,
        stg_patients=patients,
        stg_conditions=conditions,
        as_of=_Raw(date_literal(as_of)),
    )


class _Raw:
    """A value inserted into model text verbatim (not quoted as a string)."""

    def __init__(self, text: str):
        self.text = text

    def __format__(self, spec: str) -> str:
        return self.text
