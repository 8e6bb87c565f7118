"""DuckDB SQL stating what the versioned-feed queries return."""

APPEND_VERSION = """
SELECT version, report_id, drug_name, reaction, event_date, age_years,
  CASE WHEN version >= 4 THEN serious_flag END AS serious_flag
FROM report_batches
"""

EVOLVE_COLUMNS = """
SELECT report_id, CASE WHEN version >= 4 THEN serious_flag END AS serious_flag, version
FROM report_batches
"""

SCAN_CURRENT = APPEND_VERSION

SCAN_AS_OF_VERSION_3 = """
SELECT report_id, drug_name, reaction, event_date, age_years FROM report_batches WHERE version <= 3
"""

SCAN_AS_OF_2025_03_12 = """
WITH v AS (SELECT max(version) AS v FROM report_batches
           WHERE committed_at <= TIMESTAMP '2025-03-12 00:00:00')
SELECT report_id, drug_name, reaction, event_date, age_years,
  CASE WHEN version >= 4 THEN serious_flag END AS serious_flag
FROM report_batches, v WHERE version <= v.v
"""

VERSION_HISTORY = """
SELECT version, min(committed_at) AS committed_at, 'append' AS operation, count(*) AS added_rows,
  CAST(sum(count(*)) OVER (ORDER BY version) AS BIGINT) AS total_rows,
  CAST(CASE WHEN version >= 4 THEN 6 ELSE 5 END AS INTEGER) AS column_count
FROM report_batches GROUP BY version
"""

RENAME_COLUMN = APPEND_VERSION.replace("drug_name", "drug_name AS product_name")
