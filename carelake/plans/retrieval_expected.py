"""DuckDB SQL stating the report narratives."""

from carelake.plans.warehouse_expected import FCT_ADVERSE_EVENTS

EVENT_DOCUMENTS = f"""
SELECT report_id,
  concat_ws(' ',
    CASE WHEN a IS NOT NULL AND s IS NOT NULL THEN 'Adverse event reported for a ' || a || '-year-old ' || s || ' patient.'
         WHEN a IS NOT NULL THEN 'Adverse event reported for a ' || a || '-year-old patient.'
         WHEN s IS NOT NULL THEN 'Adverse event reported for a ' || s || ' patient of unknown age.'
         ELSE 'Adverse event reported for a patient of unknown age and sex.' END,
    CASE WHEN age_group <> '' THEN 'Age group: ' || age_group || '.' END,
    CASE WHEN occurrence_country <> '' THEN 'Event occurred in ' || occurrence_country || '.' END,
    CASE WHEN reporter_country <> '' THEN 'Report submitted from ' || reporter_country || '.' END,
    CASE WHEN reporter_occupation <> '' THEN 'Reported by a ' || reporter_occupation || '.' END,
    CASE WHEN is_initial_report THEN 'This is a initial report.'
         WHEN NOT is_initial_report THEN 'This is a follow-up report.'
         ELSE 'Whether this is an initial or follow-up report is not known.' END,
    CASE WHEN report_quarter IS NOT NULL AND report_year IS NOT NULL
         THEN 'Reported in Q' || report_quarter || ' ' || report_year || '.' END) AS text,
  {{'report_id': report_id, 'report_year': report_year, 'report_quarter': report_quarter,
   'reporter_country': reporter_country, 'is_initial_report': is_initial_report}} AS metadata
FROM (SELECT *, CAST(trunc(patient_age_years) AS INTEGER)::VARCHAR AS a,
        CASE patient_sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS s
      FROM ({FCT_ADVERSE_EVENTS}))
"""
