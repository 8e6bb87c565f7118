"""Declared schemas of the four raw tables and readers that enforce them.

Every source column is nullable text; load metadata follows.  Schemas are
passed explicitly on every read, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw payment columns, in source (and fingerprint) order.
PAYMENT_COLUMNS = (
    "record_id",
    "covered_recipient_type",
    "covered_recipient_npi",
    "physician_profile_id",
    "physician_first_name",
    "physician_last_name",
    "recipient_state",
    "recipient_country",
    "submitting_applicable_manufacturer_or_applicable_gpo_name",
    "applicable_manufacturer_or_applicable_gpo_making_payment_name",
    "total_amount_of_payment_usdollars",
    "date_of_payment",
    "number_of_payments_included_in_total_amount",
    "form_of_payment_or_transfer_of_value",
    "nature_of_payment_or_transfer_of_value",
    "program_year",
)

# Shorter output names of three long payment columns in loader results.
PAYMENT_SHORT_NAMES = {
    "submitting_applicable_manufacturer_or_applicable_gpo_name": "submitting_mfr_or_gpo_name",
    "applicable_manufacturer_or_applicable_gpo_making_payment_name": "paying_mfr_or_gpo_name",
    "number_of_payments_included_in_total_amount": "number_of_payments",
}

# Raw adverse event columns, named as in the quarterly extract.
EVENT_COLUMNS = (
    "primaryid", "caseid", "caseversion", "i_f_cod", "event_dt", "mfr_dt",
    "init_fda_dt", "fda_dt", "rept_cod", "mfr_num", "mfr_sndr", "age",
    "age_cod", "age_grp", "sex", "wt", "wt_cod", "rept_dt", "to_mfr",
    "occp_cod", "reporter_country", "occr_country",
)

# Raw synthetic patient columns.
PATIENT_COLUMNS = (
    "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix",
    "first", "last", "suffix", "maiden", "marital", "race", "ethnicity",
    "gender", "birthplace", "address", "city", "state", "county", "fips",
    "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income",
)

# Raw condition columns (source headers `start` and `stop` are renamed).
CONDITION_COLUMNS = (
    "start_dt", "stop_dt", "patient", "encounter", "code", "system", "description",
)

RAW_COLUMNS = {
    "payment_rows": PAYMENT_COLUMNS,
    "event_rows": EVENT_COLUMNS,
    "patient_rows": PATIENT_COLUMNS,
    "condition_rows": CONDITION_COLUMNS,
}

# Token standing for NULL inside a row fingerprint, per raw table: the CSV
# loaders write 'nan', the JSON loader 'None'.
NULL_TOKENS = {
    "payment_rows": "nan",
    "event_rows": "None",
    "patient_rows": "nan",
    "condition_rows": "nan",
}

METADATA_FIELDS = (
    T.StructField("_loaded_at", T.TimestampNTZType(), True),
    T.StructField("_source_file", T.StringType(), True),
)


def text_schema(columns, with_metadata: bool = True, with_hash: bool = False) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if with_metadata:
        fields += list(METADATA_FIELDS)
    if with_hash:
        fields.append(T.StructField("_row_hash", T.StringType(), True))
    return T.StructType(fields)


RAW_SCHEMAS = {name: text_schema(cols) for name, cols in RAW_COLUMNS.items()}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any other input table stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))
