"""The warehouse layers: raw -> staging -> marts -> reporting.

`build_layers` composes the staging and mart models over raw DataFrames as
lazy plans.  `publish_warehouse` materialises them into the catalog, one
namespace per layer: raw tables are registered over their files with their
declared schemas, staging models become views, marts are written as new
tables on every run, and reporting views expose the marts unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import checks as C
from carelake.plans import models as M
from carelake.sources.raw import RAW_SCHEMAS

STAGING_MODELS = {
    "stg_payments": (M.STG_PAYMENTS_SQL, {"payment_rows": "raw.payment_rows"}),
    "stg_adverse_events": (M.STG_ADVERSE_EVENTS_SQL, {"event_rows": "raw.event_rows"}),
    "stg_patients": (M.STG_PATIENTS_SQL, {"patient_rows": "raw.patient_rows"}),
    "stg_conditions": (M.STG_CONDITIONS_SQL, {"condition_rows": "raw.condition_rows"}),
}

MART_MODELS = {
    "fct_provider_payments": (M.FCT_PROVIDER_PAYMENTS_SQL, {"stg_payments": "staging.stg_payments"}),
    "fct_adverse_events": (
        M.FCT_ADVERSE_EVENTS_SQL,
        {"stg_adverse_events": "staging.stg_adverse_events"},
    ),
    "mart_patient_risk": (
        M.MART_PATIENT_RISK_SQL,
        {"stg_patients": "staging.stg_patients", "stg_conditions": "staging.stg_conditions"},
    ),
}

REPORTING_VIEWS = {
    "rpt_provider_payments": "fct_provider_payments",
    "rpt_adverse_events": "fct_adverse_events",
    "rpt_patient_risk": "mart_patient_risk",
}

OCCUPATIONS = (
    "physician",
    "pharmacist",
    "other health professional",
    "lawyer",
    "consumer or non-health professional",
    "other",
)


@dataclass
class Layers:
    """Staging models and marts as lazy DataFrames over one set of raw tables."""

    stg_payments: DataFrame
    stg_adverse_events: DataFrame
    stg_patients: DataFrame
    stg_conditions: DataFrame
    fct_provider_payments: DataFrame
    fct_adverse_events: DataFrame
    mart_patient_risk: DataFrame


def build_layers(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    as_of: dt.date | str,
    keep: Callable[[DataFrame, str], DataFrame] = lambda model, name: model,
) -> Layers:
    """Every model over the raw tables.  `keep` gets each model with its name and
    returns what later models read: the plan itself, or a table written from it."""
    sp = keep(M.stg_payments(spark, raw["payment_rows"]), "stg_payments")
    se = keep(M.stg_adverse_events(spark, raw["event_rows"]), "stg_adverse_events")
    spa = keep(M.stg_patients(spark, raw["patient_rows"]), "stg_patients")
    sc = keep(M.stg_conditions(spark, raw["condition_rows"]), "stg_conditions")
    return Layers(
        stg_payments=sp,
        stg_adverse_events=se,
        stg_patients=spa,
        stg_conditions=sc,
        fct_provider_payments=keep(M.fct_provider_payments(spark, sp), "fct_provider_payments"),
        fct_adverse_events=keep(M.fct_adverse_events(spark, se), "fct_adverse_events"),
        mart_patient_risk=keep(M.mart_patient_risk(spark, spa, sc, as_of), "mart_patient_risk"),
    )


def filled_objects(raw: dict[str, DataFrame], layers: Layers) -> DataFrame:
    """Rows and non-NULL values (load metadata aside) of every raw table and model."""
    objects = [("raw", name, df) for name, df in raw.items()]
    objects += [("staging" if name.startswith("stg_") else "marts", name, df) for name, df in vars(layers).items()]
    parts = []
    for layer, name, df in objects:
        filled = [F.count(F.col(c)) for c in df.columns if not c.startswith("_")]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), reduce(add, filled).alias("filled_values")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "row_count", "filled_values"))
    return reduce(DataFrame.unionByName, parts)


def risk_tier_counts(mart: DataFrame) -> DataFrame:
    """Patients per risk tier; repeated patient rows count each time."""
    return mart.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("patients"))


def orphan_conditions(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Staged conditions whose non-NULL patient id matches no staged patient."""
    return C.relationship_violations(conditions, "patient_id", patients, "patient_id").select(
        "patient_id", "encounter_id", "snomed_code", "condition_start_date"
    )


def declared_tests(layers: Layers) -> list[tuple[str, DataFrame, list]]:
    """The 24 declared data tests, grouped by model."""
    return [
        ("stg_payments", layers.stg_payments, [C.NotNull("record_id"), C.Unique("record_id")]),
        (
            "stg_adverse_events",
            layers.stg_adverse_events,
            [C.NotNull("report_id"), C.Unique("report_id")],
        ),
        ("stg_patients", layers.stg_patients, [C.NotNull("patient_id"), C.Unique("patient_id")]),
        (
            "stg_conditions",
            layers.stg_conditions,
            [
                C.NotNull("patient_id"),
                C.Relationships("patient_id", layers.stg_patients, "patient_id"),
            ],
        ),
        (
            "fct_provider_payments",
            layers.fct_provider_payments,
            [
                C.NotNull("payment_id"),
                C.NotNull("payment_amount_usd"),
                C.NotNull("payment_date"),
                C.NotNull("paying_manufacturer"),
                C.Unique("payment_id"),
            ],
        ),
        (
            "fct_adverse_events",
            layers.fct_adverse_events,
            [
                C.NotNull("report_id"),
                C.Unique("report_id"),
                C.AcceptedValues("initial_or_followup", ("I", "F")),
                C.AcceptedValues("patient_sex", ("M", "F", "U")),
                C.AcceptedValues("reporter_occupation", OCCUPATIONS),
            ],
        ),
        (
            "mart_patient_risk",
            layers.mart_patient_risk,
            [
                C.NotNull("patient_id"),
                C.NotNull("risk_tier"),
                C.NotNull("comorbidity_score"),
                C.NotNull("polypharmacy_flag"),
                C.Unique("patient_id"),
                C.AcceptedValues("risk_tier", ("low", "medium", "high")),
            ],
        ),
    ]


def quality_report(layers: Layers) -> DataFrame:
    """Failures and pass/fail status of every declared test."""
    parts = [C.run_checks(model, df, tests) for model, df, tests in declared_tests(layers)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return C.with_status(out)


# Table property of everything that `publish_warehouse` makes.
MADE_BY = ("made_by", "carelake.warehouse")


def _claimed(spark: SparkSession, name: str) -> str:
    """`name`, if it is free or was published by an earlier build; else an error."""
    if spark.catalog.tableExists(name):
        found = {(r.key, r.value) for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if MADE_BY not in found:
            raise ValueError(f"{name} exists and was not made by a warehouse build; choose another prefix")
    return name


def publish_warehouse(
    spark: SparkSession,
    raw_paths: dict[str, str],
    location: str,
    as_of: dt.date | str,
    prefix: str = "",
) -> DataFrame:
    """Publish every layer into the catalog and report rows per object.

    `raw_paths` maps each raw table name to its Parquet path; they are
    registered as external tables in namespace `raw` with declared schemas.
    Marts are written under `location` (a new folder for each run) and
    registered in namespace `marts`; staging and reporting are views.  `prefix`
    is put before the names of the four namespaces.  Objects of an earlier build
    are registered anew, their files stay; any other object of such a name is an
    error, before anything changes.
    Returns one row per object: layer, object_name, kind, row_count."""
    made = "TBLPROPERTIES ('{}' = '{}')".format(*MADE_BY)
    space = {layer: f"{prefix}{layer}" for layer in ("raw", "staging", "marts", "reporting")}
    wanted = {"raw": raw_paths, "staging": STAGING_MODELS, "marts": MART_MODELS, "reporting": REPORTING_VIEWS}
    for layer, names in wanted.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {space[layer]} LOCATION '{location}/{layer}.db'")
        for name in names:
            _claimed(spark, f"{space[layer]}.{name}")

    def register(name: str, path: str, schema: T.StructType) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}' {made}")

    def bound(sql: str, names: dict[str, str], **extra: str) -> str:
        return sql.format(**{k: f"{prefix}{v}" for k, v in names.items()}, **extra)

    for name, path in raw_paths.items():
        register(f"{space['raw']}.{name}", path, RAW_SCHEMAS[name])
    objects = []
    for name, (sql, names) in STAGING_MODELS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {space['staging']}.{name} {made} AS {bound(sql, names)}")
        objects.append(("staging", name, "view"))
    for name, (sql, names) in MART_MODELS.items():
        mart = spark.sql(bound(sql, names, as_of=M.date_literal(as_of)))
        mart.write.mode("errorifexists").parquet(f"{location}/marts/{name}")
        register(f"{space['marts']}.{name}", f"{location}/marts/{name}", mart.schema)
        objects.append(("marts", name, "table"))
    for view, mart in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {space['reporting']}.{view} {made} AS SELECT * FROM {space['marts']}.{mart}")
        objects.append(("reporting", view, "view"))
    counts = [
        spark.table(f"{space[layer]}.{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            "row_count",
        )
        for layer, name, kind in objects
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def capped_report(spark: SparkSession, query: str, max_rows: int = 100) -> DataFrame:
    """Run an analyst query and return at most `max_rows` rows with lower-case
    column names.  A smaller LIMIT inside the query stands.  The cap bounds
    result size only; it is not an access-control boundary."""
    df = spark.sql(query)
    return df.toDF(*[c.lower() for c in df.columns]).limit(max_rows)
