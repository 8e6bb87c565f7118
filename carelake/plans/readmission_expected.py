"""DuckDB SQL stating what the deterministic readmission queries return."""

from carelake.plans.warehouse_expected import MART_PATIENT_RISK

PATIENT_FEATURES = f"""
SELECT patient_id, CAST(age_at_study_end AS INTEGER) AS age_at_study_end,
  CAST(comorbidity_score AS INTEGER) AS comorbidity_score,
  CAST(total_condition_count AS INTEGER) AS total_condition_count,
  CAST(distinct_condition_types AS INTEGER) AS distinct_condition_types,
  CAST(polypharmacy_flag AS INTEGER) AS polypharmacy_flag,
  CAST(income_usd AS DOUBLE) AS income_usd,
  CAST(healthcare_expenses_usd AS DOUBLE) AS healthcare_expenses_usd,
  CASE WHEN CAST(income_usd AS DOUBLE) + 1 <> 0
       THEN CAST(healthcare_expenses_usd AS DOUBLE) / (CAST(income_usd AS DOUBLE) + 1) END
    AS expense_to_income_ratio
FROM ({MART_PATIENT_RISK}) WHERE patient_id IS NOT NULL
"""

FEATURE_TABLE = f"""
WITH f AS (SELECT DISTINCT * FROM ({PATIENT_FEATURES}))
SELECT * FROM f WHERE patient_id IN (SELECT patient_id FROM f GROUP BY 1 HAVING count(*) = 1)
"""

ALL_LOADS = "(SELECT * FROM patient_rows UNION ALL SELECT * FROM patient_resends)"

QUARANTINED_FEATURES = f"""
WITH f AS ({PATIENT_FEATURES.replace("FROM patient_rows", f"FROM {ALL_LOADS}")}),
v AS (SELECT f AS whole, patient_id, count(*) AS n FROM f GROUP BY ALL)
SELECT patient_id, sum(n) AS feature_rows, count(*) AS versions FROM v GROUP BY 1 HAVING count(*) > 1
"""

SCORING_GATE = """
SELECT request_id,
  list_filter([
    CASE WHEN age_at_study_end IS NULL THEN 'age_at_study_end' END,
    CASE WHEN comorbidity_score IS NULL THEN 'comorbidity_score' END,
    CASE WHEN total_condition_count IS NULL THEN 'total_condition_count' END,
    CASE WHEN distinct_condition_types IS NULL THEN 'distinct_condition_types' END,
    CASE WHEN polypharmacy_flag IS NULL THEN 'polypharmacy_flag' END,
    CASE WHEN income_usd IS NULL THEN 'income_usd' END,
    CASE WHEN healthcare_expenses_usd IS NULL THEN 'healthcare_expenses_usd' END], lambda x: x IS NOT NULL)
    AS missing_fields,
  age_at_study_end IS NOT NULL AND comorbidity_score IS NOT NULL AND total_condition_count IS NOT NULL
    AND distinct_condition_types IS NOT NULL AND polypharmacy_flag IS NOT NULL
    AND income_usd IS NOT NULL AND healthcare_expenses_usd IS NOT NULL AS scorable,
  CASE WHEN income_usd + 1 <> 0 THEN healthcare_expenses_usd / (income_usd + 1) END
    AS expense_to_income_ratio
FROM scoring_requests
"""
