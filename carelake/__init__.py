"""carelake: a Spark-native health-data warehouse.

Raw provider payments, adverse drug event reports and synthetic patients are
loaded from landed CSV and JSON files, typed into staging models and marts,
profiled and tested, and fed into readmission-risk, payment-anomaly and
report-retrieval jobs.  Every job is a DataFrame / Spark SQL plan.

Layout:
  functions/  column-level parsing and hashing helpers
  sources/    raw table schemas, landed-file parsing and loaders
  operators/  generic, reusable DataFrame operators (checks, dedup, top-k,
              isolation forest, nearest neighbours, versioned tables)
  plans/      the health models and analyses built from those operators
  streaming/  Structured Streaming jobs over landed files and raw rows
  jobs/       entry points taking (spark, data_root) for each named query
"""

__version__ = "0.1.0"
