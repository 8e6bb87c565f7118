"""DuckDB SQL stating what the profiling and report queries return.

Tables are registered under their own names; facts reuse the statements
of `warehouse_expected`.
"""

from __future__ import annotations

from carelake.functions.parsing import PLAIN_NUMBER_PATTERN
from carelake.plans.duckdb_text import compact, row_hash
from carelake.plans.warehouse_expected import (
    FCT_ADVERSE_EVENTS,
    FCT_PROVIDER_PAYMENTS,
    MART_PATIENT_RISK,
)
from carelake.sources.raw import CONDITION_COLUMNS, EVENT_COLUMNS, PATIENT_COLUMNS, PAYMENT_COLUMNS

TABLE_ROW_COUNTS = """
SELECT 'condition_rows' AS table_name, count(*) AS row_count FROM condition_rows
UNION ALL SELECT 'event_rows', count(*) FROM event_rows
UNION ALL SELECT 'patient_rows', count(*) FROM patient_rows
UNION ALL SELECT 'payment_rows', count(*) FROM payment_rows
"""


def _nulls(table: str, cols: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in cols
    )


NULL_PROFILE = _nulls("payment_rows", (
    "record_id", "total_amount_of_payment_usdollars", "date_of_payment",
    "covered_recipient_npi", "nature_of_payment_or_transfer_of_value",
)) + "\nUNION ALL\n" + _nulls("event_rows", ("primaryid", "caseid", "event_dt", "sex", "age", "occr_country"))

DUPLICATE_KEYS = """
SELECT record_id, count(*) AS n FROM payment_rows GROUP BY record_id HAVING count(*) > 1
ORDER BY n DESC, record_id LIMIT 10
"""

PAYMENTS_BY_NATURE = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_usd DESC NULLS LAST,
  nature_of_payment_or_transfer_of_value ASC NULLS LAST) AS INTEGER) AS rank_no
FROM (
  SELECT nature_of_payment_or_transfer_of_value, count(*) AS payment_count,
    CAST(round(sum(CASE WHEN regexp_matches(total_amount_of_payment_usdollars, '{PLAIN_NUMBER_PATTERN}')
      THEN TRY_CAST(total_amount_of_payment_usdollars AS DECIMAL(28,6)) END), 2) AS DECIMAL(38,2)) AS total_usd
  FROM payment_rows GROUP BY 1)
"""

VALUE_DISTRIBUTION = """
SELECT 'age_group' AS dimension, age_grp AS value1, NULL::VARCHAR AS value2, count(*) AS n
FROM event_rows GROUP BY age_grp
UNION ALL
SELECT 'gender_race', gender, race, count(*) FROM patient_rows GROUP BY gender, race
"""

CONDITION_VOLUME = """
SELECT count(DISTINCT patient) AS unique_patients, count(*) AS total_conditions,
  CAST(round(CAST(count(*) AS DECIMAL(20,0)) / nullif(count(DISTINCT patient), 0), 1) AS DECIMAL(20,1)) AS avg_per_patient,
  count(*) FILTER (WHERE stop_dt IS NULL) AS still_active
FROM condition_rows
"""

TOP_CONDITIONS = """
SELECT description, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, description ASC NULLS LAST) AS INTEGER) AS rank_no
FROM condition_rows GROUP BY description ORDER BY n DESC, description ASC NULLS LAST LIMIT 10
"""


def _audit(table: str, cols, token: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {row_hash(cols, token)} IS NULL) "
        f"AS null_hashes, count(DISTINCT _source_file) AS distinct_source_files, "
        f"min(_loaded_at) AS earliest_load, max(_loaded_at) AS latest_load FROM {table}"
    )


METADATA_AUDIT = "\nUNION ALL\n".join([
    _audit("condition_rows", CONDITION_COLUMNS, "nan"),
    _audit("event_rows", EVENT_COLUMNS, "None"),
    _audit("patient_rows", PATIENT_COLUMNS, "nan"),
    _audit("payment_rows", PAYMENT_COLUMNS, "nan"),
])

ROW_HASH = f"""
SELECT primaryid, _loaded_at, _source_file, {row_hash(EVENT_COLUMNS, 'None')} AS _row_hash
FROM event_rows
"""

EVENTS_IN_2024Q4 = f"""
SELECT * FROM event_rows
WHERE {compact('fda_dt')} BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
"""

CAPPED_EXTRACT = f"""
SELECT CAST(row_number() OVER (ORDER BY primaryid, _loaded_at, h) AS INTEGER) AS rank_no,
  primaryid, _loaded_at, fda_dt
FROM (SELECT *, {row_hash(EVENT_COLUMNS, 'None')} AS h FROM event_rows)
ORDER BY primaryid, _loaded_at, h LIMIT 26000
"""

RELOADED_REPORT_CHANGES = f"""
SELECT primaryid, count(*) AS rows, count(DISTINCT _loaded_at) AS loads,
  count(DISTINCT h) AS distinct_contents, count(DISTINCT h) > 1 AS changed,
  min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM (SELECT *, {row_hash(EVENT_COLUMNS, 'None')} AS h FROM event_rows)
GROUP BY primaryid HAVING count(*) > 1
"""

PAYMENT_RESENDS = """
SELECT record_id, count(*) AS rows, count(DISTINCT total_amount_of_payment_usdollars) AS amounts,
  min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
  count(DISTINCT _source_file) AS source_files
FROM payment_rows GROUP BY record_id HAVING count(*) > 1
"""

REPORTS_BY_QUARTER = f"""
SELECT report_year, report_quarter, count(*) AS reports,
  CAST(row_number() OVER (ORDER BY count(*) DESC, report_year ASC NULLS LAST,
    report_quarter ASC NULLS LAST) AS INTEGER) AS rank_no
FROM ({FCT_ADVERSE_EVENTS}) GROUP BY 1, 2
"""

AVG_PAYMENT_BY_STATE = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(payment_amount_usd) DESC, recipient_state) AS INTEGER) AS rank_no,
  recipient_state, count(*) AS payments, CAST(avg(payment_amount_usd) AS DOUBLE) AS avg_payment_usd
FROM ({FCT_PROVIDER_PAYMENTS}) WHERE recipient_state IS NOT NULL AND recipient_state <> ''
GROUP BY recipient_state ORDER BY avg_payment_usd DESC, recipient_state LIMIT 5
"""

INITIAL_VS_FOLLOWUP = f"""
SELECT CASE WHEN is_initial_report THEN 'initial' WHEN NOT is_initial_report THEN 'follow-up'
  ELSE 'unknown' END AS report_kind, count(*) AS reports
FROM ({FCT_ADVERSE_EVENTS}) GROUP BY 1
"""

EVENT_COHORTS = f"""
SELECT report_year, report_quarter, reporter_country, reporter_occupation, patient_sex,
  CASE WHEN patient_age_years IS NULL THEN 'unknown' WHEN patient_age_years < 18 THEN 'under 18'
       WHEN patient_age_years < 65 THEN '18 to 64' ELSE '65 and over' END AS age_band,
  count(*) AS reports
FROM ({FCT_ADVERSE_EVENTS}) GROUP BY ALL
"""

MANUFACTURER_TOTALS = f"""
SELECT *, CASE WHEN sum(total_usd) OVER () <> 0
  THEN CAST(total_usd AS DOUBLE) / CAST(sum(total_usd) OVER () AS DOUBLE) END AS share
FROM (SELECT paying_manufacturer, count(*) AS payments,
  CAST(sum(payment_amount_usd) AS DECIMAL(38,2)) AS total_usd,
  count(DISTINCT CASE WHEN recipient_npi <> '' THEN recipient_npi END) AS recipients
  FROM ({FCT_PROVIDER_PAYMENTS}) GROUP BY paying_manufacturer)
"""

PHYSICIAN_TOTALS = f"""
SELECT recipient_npi, count(*) AS payments, CAST(sum(payment_amount_usd) AS DECIMAL(38,2)) AS total_usd,
  count(DISTINCT paying_manufacturer) AS manufacturers, min(payment_date) AS first_payment,
  max(payment_date) AS last_payment
FROM ({FCT_PROVIDER_PAYMENTS}) WHERE recipient_npi IS NOT NULL AND recipient_npi <> ''
GROUP BY recipient_npi
"""

RECEIVE_VS_REPORT_QUARTER = f"""
SELECT CAST(year(fda_receive_date) AS INTEGER) AS receive_year,
  CAST(quarter(fda_receive_date) AS INTEGER) AS receive_quarter, report_year, report_quarter,
  count(*) AS reports
FROM ({FCT_ADVERSE_EVENTS}) GROUP BY ALL
"""

PATIENT_AGE_RISK_PROFILE = f"""
SELECT CAST(floor(age_at_study_end / 10) * 10 AS INTEGER) AS age_band, risk_tier,
  count(*) AS patients, count(*) FILTER (WHERE is_deceased) AS deceased
FROM ({MART_PATIENT_RISK}) GROUP BY ALL
"""

DRUG_REACTION_SIGNALS = """
WITH r AS (SELECT lower(trim(drug_name)) AS drug, lower(trim(reaction)) AS reaction FROM report_batches),
pairs AS (SELECT drug, reaction, count(*) AS n FROM r GROUP BY ALL),
drugs AS (SELECT drug, count(*) AS d FROM r GROUP BY ALL),
reactions AS (SELECT reaction, count(*) AS e FROM r GROUP BY ALL)
SELECT p.drug, p.reaction, n, d, e, CASE WHEN e > n THEN (n / d) / ((e - n) / ((SELECT count(*) FROM r) - d)) END AS prr
FROM pairs p JOIN drugs ON p.drug IS NOT DISTINCT FROM drugs.drug
  JOIN reactions ON p.reaction IS NOT DISTINCT FROM reactions.reaction
"""

MANUFACTURER_PAYMENTS_AND_REPORTS = f"""
WITH p AS (SELECT upper(trim(paying_manufacturer)) AS m, count(*) AS n, sum(payment_amount_usd) AS usd
           FROM ({FCT_PROVIDER_PAYMENTS}) GROUP BY 1),
e AS (SELECT upper(trim(manufacturer_sender)) AS m, count(*) AS n FROM ({FCT_ADVERSE_EVENTS}) GROUP BY 1)
SELECT coalesce(p.m, e.m) AS manufacturer, coalesce(p.n, 0) AS payments, coalesce(usd, 0) AS total_usd, coalesce(e.n, 0) AS reports
FROM p FULL JOIN e ON p.m = e.m WHERE coalesce(p.m, e.m) <> ''
"""

ESCALATING_PAYMENTS = f"""
WITH totals AS (
  SELECT recipient_npi, date_trunc('month', payment_date)::DATE AS month, sum(payment_amount_usd) AS usd
  FROM ({FCT_PROVIDER_PAYMENTS}) WHERE recipient_npi <> '' GROUP BY ALL),
rises AS (
  SELECT a.recipient_npi, a.month FROM totals a
  JOIN totals b ON a.recipient_npi = b.recipient_npi AND a.month = b.month + INTERVAL 1 MONTH AND a.usd > b.usd),
runs AS (
  SELECT s.recipient_npi, s.month AS first_month, s.usd AS first_usd, e.month AS last_month, e.usd AS last_usd,
    datediff('month', s.month, e.month) + 1 AS months
  FROM totals s JOIN totals e ON s.recipient_npi = e.recipient_npi AND e.month >= s.month)
SELECT recipient_npi, first_month, months::INTEGER, first_usd, last_usd FROM runs
WHERE months >= 3 AND months - 1 = (
  SELECT count(*) FROM rises r
  WHERE r.recipient_npi = runs.recipient_npi AND r.month > runs.first_month AND r.month <= runs.last_month)
QUALIFY row_number() OVER (PARTITION BY recipient_npi ORDER BY months DESC, first_month) = 1
"""
