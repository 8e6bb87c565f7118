"""DuckDB SQL stating what the warehouse queries return.

Each constant is one SELECT over the raw tables registered under their own
names (payment_rows, event_rows, patient_rows, condition_rows).  Tests run
it in DuckDB and compare with the Spark result; patient ages use the
current date, like the default `as_of`.
"""

from __future__ import annotations

from carelake.plans.duckdb_text import blank, compact, dec, iso, mdy, row_hash, whole
from carelake.sources.raw import EVENT_COLUMNS

STG_PAYMENTS = f"""
SELECT record_id,
  {blank('covered_recipient_type')} AS recipient_type,
  {blank('covered_recipient_npi')} AS recipient_npi,
  {blank('physician_profile_id')} AS physician_profile_id,
  {blank('physician_first_name')} AS physician_first_name,
  {blank('physician_last_name')} AS physician_last_name,
  {blank('recipient_state')} AS recipient_state,
  {blank('recipient_country')} AS recipient_country,
  {blank('submitting_applicable_manufacturer_or_applicable_gpo_name')} AS submitting_manufacturer,
  {blank('applicable_manufacturer_or_applicable_gpo_making_payment_name')} AS paying_manufacturer,
  {dec('total_amount_of_payment_usdollars')} AS payment_amount_usd,
  {mdy('date_of_payment')} AS payment_date,
  {whole('number_of_payments_included_in_total_amount')} AS payment_count,
  {blank('form_of_payment_or_transfer_of_value')} AS payment_form,
  {blank('nature_of_payment_or_transfer_of_value')} AS payment_nature,
  {whole('program_year')} AS program_year,
  _loaded_at, _source_file
FROM payment_rows
"""

_AGE = dec("age", 8, 2)

STG_ADVERSE_EVENTS = f"""
SELECT * EXCLUDE (_row_hash) FROM (
SELECT
  {blank('primaryid')} AS report_id, {blank('caseid')} AS case_id,
  {blank('caseversion')} AS case_version, {blank('i_f_cod')} AS initial_or_followup,
  {compact('event_dt')} AS event_date, {compact('mfr_dt')} AS manufacturer_receive_date,
  {compact('init_fda_dt')} AS initial_fda_receive_date, {compact('fda_dt')} AS fda_receive_date,
  {blank('rept_cod')} AS report_type, {blank('mfr_num')} AS manufacturer_report_number,
  {blank('mfr_sndr')} AS manufacturer_sender,
  {_AGE} AS patient_age_raw, {blank('age_cod')} AS age_unit,
  CAST(CASE age_cod WHEN '800' THEN ({_AGE}) * 10 WHEN '801' THEN ({_AGE})
    WHEN '802' THEN ({_AGE}) / 12 WHEN '803' THEN ({_AGE}) / 52
    WHEN '804' THEN ({_AGE}) / 365 END AS DECIMAL(15,6)) AS patient_age_years,
  {blank('age_grp')} AS age_group, {blank('sex')} AS patient_sex_raw,
  CASE sex WHEN '1' THEN 'M' WHEN '2' THEN 'F' WHEN '0' THEN 'U' END AS patient_sex,
  {dec('wt', 8, 2)} AS patient_weight_raw, {blank('wt_cod')} AS weight_unit,
  {compact('rept_dt')} AS report_date, {blank('to_mfr')} AS sent_to_manufacturer,
  {blank('occp_cod')} AS reporter_occupation_raw,
  CASE occp_cod WHEN '1' THEN 'physician' WHEN '2' THEN 'pharmacist'
    WHEN '3' THEN 'other health professional' WHEN '4' THEN 'lawyer'
    WHEN '5' THEN 'consumer or non-health professional' WHEN '6' THEN 'other'
  END AS reporter_occupation,
  {blank('reporter_country')} AS reporter_country, {blank('occr_country')} AS occurrence_country,
  _loaded_at, _source_file,
  {row_hash(EVENT_COLUMNS, 'None')} AS _row_hash
FROM event_rows
QUALIFY row_number() OVER (PARTITION BY {blank('primaryid')}
  ORDER BY _loaded_at ASC NULLS LAST, _row_hash ASC) = 1)
"""

STG_PATIENTS = f"""
SELECT id AS patient_id, {iso('birthdate')} AS birth_date, {iso('deathdate')} AS death_date,
  {blank('ssn')} AS ssn, {blank('drivers')} AS drivers_license, {blank('passport')} AS passport_number,
  {blank('prefix')} AS name_prefix, {blank('first')} AS first_name, {blank('last')} AS last_name,
  {blank('suffix')} AS name_suffix, {blank('maiden')} AS maiden_name,
  {blank('marital')} AS marital_status, {blank('race')} AS race, {blank('ethnicity')} AS ethnicity,
  {blank('gender')} AS gender, {blank('birthplace')} AS birthplace, {blank('address')} AS address, {blank('city')} AS city,
  {blank('state')} AS state, {blank('county')} AS county, {blank('zip')} AS zip,
  TRY_CAST({blank('lat')} AS DOUBLE) AS latitude, TRY_CAST({blank('lon')} AS DOUBLE) AS longitude,
  {dec('healthcare_expenses')} AS healthcare_expenses_usd,
  {dec('healthcare_coverage')} AS healthcare_coverage_usd,
  {dec('income')} AS income_usd, _loaded_at, _source_file
FROM patient_rows
"""

STG_CONDITIONS = f"""
SELECT {iso('start_dt')} AS condition_start_date, {iso('stop_dt')} AS condition_end_date,
  {blank('patient')} AS patient_id, {blank('encounter')} AS encounter_id,
  {blank('code')} AS snomed_code, {blank('system')} AS code_system,
  {blank('description')} AS condition_description, stop_dt IS NULL AS is_active,
  _loaded_at, _source_file
FROM condition_rows
"""

FCT_PROVIDER_PAYMENTS = f"""
SELECT record_id AS payment_id, recipient_npi, physician_profile_id, physician_first_name,
  physician_last_name, recipient_type, recipient_state, recipient_country,
  recipient_country <> 'United States' AS is_foreign_recipient, paying_manufacturer,
  submitting_manufacturer, payment_nature, payment_form, payment_amount_usd, payment_date,
  payment_count, program_year, CAST(year(payment_date) AS INTEGER) AS payment_year,
  CAST(quarter(payment_date) AS INTEGER) AS payment_quarter, _loaded_at, _source_file
FROM ({STG_PAYMENTS})
WHERE record_id IS NOT NULL AND payment_amount_usd IS NOT NULL AND payment_date IS NOT NULL
"""

FCT_ADVERSE_EVENTS = f"""
SELECT report_id, case_id, case_version, initial_or_followup,
  initial_or_followup = 'I' AS is_initial_report, report_type, patient_age_raw, age_unit,
  age_group, patient_age_years, patient_sex_raw, patient_sex, patient_weight_raw, weight_unit,
  reporter_occupation_raw, reporter_occupation, reporter_country, manufacturer_sender,
  manufacturer_report_number, sent_to_manufacturer, event_date, report_date, fda_receive_date,
  initial_fda_receive_date, manufacturer_receive_date,
  CAST(year(report_date) AS INTEGER) AS report_year,
  CAST(quarter(report_date) AS INTEGER) AS report_quarter,
  occurrence_country, _loaded_at, _source_file
FROM ({STG_ADVERSE_EVENTS})
WHERE report_id IS NOT NULL
"""

MART_PATIENT_RISK = f"""
WITH c AS (
  SELECT patient_id, count(*) AS total, count(*) FILTER (WHERE is_active) AS active,
         count(DISTINCT snomed_code) AS kinds
  FROM ({STG_CONDITIONS}) GROUP BY patient_id
), p AS ({STG_PATIENTS})
SELECT p.patient_id, first_name, last_name, birth_date, death_date,
  death_date IS NOT NULL AS is_deceased,
  CAST(year(coalesce(death_date, current_date)) - year(birth_date) AS INTEGER) AS age_at_study_end,
  gender, race, ethnicity, marital_status, state, zip, income_usd, healthcare_expenses_usd,
  healthcare_coverage_usd, coalesce(c.active, 0) AS comorbidity_score,
  coalesce(c.total, 0) AS total_condition_count, coalesce(c.kinds, 0) AS distinct_condition_types,
  coalesce(c.active, 0) >= 5 AS polypharmacy_flag,
  CASE WHEN coalesce(c.active, 0) >= 5 THEN 'high' WHEN coalesce(c.active, 0) >= 2 THEN 'medium'
       ELSE 'low' END AS risk_tier,
  p._loaded_at, p._source_file
FROM p LEFT JOIN c ON p.patient_id = c.patient_id
"""

RISK_TIER_COUNTS = f"""
SELECT risk_tier, count(*) AS patients FROM ({MART_PATIENT_RISK}) GROUP BY risk_tier
"""

ORPHAN_CONDITIONS = f"""
SELECT patient_id, encounter_id, snomed_code, condition_start_date
FROM ({STG_CONDITIONS}) c
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({STG_PATIENTS}) p WHERE p.patient_id = c.patient_id)
"""


def _not_null(model: str, sql: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM ({sql})"
    )


def _unique(model: str, sql: str, col: str) -> str:
    return (
        f"SELECT '{model}', '{col}', 'unique', count(*) FROM (SELECT {col} FROM ({sql}) "
        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
    )


def _accepted(model: str, sql: str, col: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{model}', '{col}', 'accepted_values', count(DISTINCT {col}) "
        f"FILTER (WHERE {col} NOT IN ({listed})) FROM ({sql})"
    )


_OCCUPATIONS = (
    "physician", "pharmacist", "other health professional", "lawyer",
    "consumer or non-health professional", "other",
)

QUALITY_REPORT = "SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, " \
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n" + "\nUNION ALL\n".join([
        _not_null("stg_payments", STG_PAYMENTS, "record_id"),
        _unique("stg_payments", STG_PAYMENTS, "record_id"),
        _not_null("stg_adverse_events", STG_ADVERSE_EVENTS, "report_id"),
        _unique("stg_adverse_events", STG_ADVERSE_EVENTS, "report_id"),
        _not_null("stg_patients", STG_PATIENTS, "patient_id"),
        _unique("stg_patients", STG_PATIENTS, "patient_id"),
        _not_null("stg_conditions", STG_CONDITIONS, "patient_id"),
        f"SELECT 'stg_conditions', 'patient_id', 'relationships', count(*) FROM ({ORPHAN_CONDITIONS})",
        *[_not_null("fct_provider_payments", FCT_PROVIDER_PAYMENTS, c) for c in (
            "payment_id", "payment_amount_usd", "payment_date", "paying_manufacturer")],
        _unique("fct_provider_payments", FCT_PROVIDER_PAYMENTS, "payment_id"),
        _not_null("fct_adverse_events", FCT_ADVERSE_EVENTS, "report_id"),
        _unique("fct_adverse_events", FCT_ADVERSE_EVENTS, "report_id"),
        _accepted("fct_adverse_events", FCT_ADVERSE_EVENTS, "initial_or_followup", ("I", "F")),
        _accepted("fct_adverse_events", FCT_ADVERSE_EVENTS, "patient_sex", ("M", "F", "U")),
        _accepted("fct_adverse_events", FCT_ADVERSE_EVENTS, "reporter_occupation", _OCCUPATIONS),
        *[_not_null("mart_patient_risk", MART_PATIENT_RISK, c) for c in (
            "patient_id", "risk_tier", "comorbidity_score", "polypharmacy_flag")],
        _unique("mart_patient_risk", MART_PATIENT_RISK, "patient_id"),
        _accepted("mart_patient_risk", MART_PATIENT_RISK, "risk_tier", ("low", "medium", "high")),
    ]) + "\n)"

_RECORD = (
    "birth_date", "death_date", "ssn", "drivers_license", "passport_number", "name_prefix", "first_name",
    "last_name", "name_suffix", "maiden_name", "marital_status", "race", "ethnicity", "gender", "birthplace",
    "address", "city", "state", "county", "zip", "latitude", "longitude", "healthcare_expenses_usd",
    "healthcare_coverage_usd", "income_usd",
)
_ALL_PATIENTS = STG_PATIENTS.replace(
    "FROM patient_rows", "FROM (SELECT * FROM patient_rows UNION ALL SELECT * FROM patient_resends)")

PATIENT_HISTORY = f"""
WITH loads AS (SELECT DISTINCT * EXCLUDE (_source_file) FROM ({_ALL_PATIENTS})),
ordered AS (
  SELECT * FROM loads WHERE patient_id NOT IN (
    SELECT patient_id FROM loads GROUP BY patient_id, _loaded_at HAVING count(*) > 1)),
compared AS (
  SELECT o, lag(o) OVER (PARTITION BY patient_id ORDER BY _loaded_at) AS b FROM ordered o),
changes AS (
  SELECT o.patient_id AS patient_id, o._loaded_at AS valid_from, b IS NULL AS is_first,
    list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _RECORD)}],
      lambda x: x IS NOT NULL) AS changed
  FROM compared),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from) AS valid_to
  FROM changes WHERE is_first OR len(changed) > 0)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from)::INTEGER,
  valid_from, valid_to, valid_to IS NULL, CASE WHEN is_first THEN [] ELSE changed END
FROM versions
"""
