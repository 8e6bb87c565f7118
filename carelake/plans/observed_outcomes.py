"""Examples for models that learn from outcomes on record: serious reports, and
encounters followed by another within 30 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.plans.readmission import stratified_split
from carelake.plans.token_classifier import token

RETURN_DAYS = 30


def severity_examples(reports: DataFrame) -> DataFrame:
    """Drug, reaction and age of each report as tokens, with `label` 1 for serious, 0 for
    not serious and NULL for reports without a flag.  Copies of a report count once."""
    label = F.when(F.col("serious_flag") == "Y", 1).when(F.col("serious_flag") == "N", 0)
    named = reports.select(
        "report_id", F.lower(F.trim("drug_name")).alias("drug"), F.lower(F.trim("reaction")).alias("reaction"),
        "age_years", label.alias("label")).distinct()
    decade = F.floor(F.col("age_years") / 10)
    return named.withColumn("tokens", F.array(
        token("drug", F.col("drug")), token("reaction", F.col("reaction")), token("decade", decade)))


def _scale(value: Column) -> Column:
    """Steps that widen with the value: 0, 1, 2-3, 4-7 and so on."""
    return F.floor(F.log2(value + 1))


def encounters(conditions: DataFrame) -> DataFrame:
    """One row for each patient and encounter: its date, whether the patient had another
    encounter 1 to 30 days later, and what its date and earlier ones tell.

    Encounters less than 30 days before the latest of all are left out: whether the
    patient came back isn't known yet.  Of an encounter's conditions only those that
    start on its date are used; later ones weren't known then."""
    by_date = (
        conditions.where("patient_id IS NOT NULL AND encounter_id IS NOT NULL AND condition_start_date IS NOT NULL")
        .groupBy("patient_id", "encounter_id", "condition_start_date")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array(
            token("code", F.col("snomed_code")), token("system", F.col("code_system")),
            token("condition", F.col("condition_description"))))))).alias("found")))
    dated = by_date.groupBy("patient_id", "encounter_id").agg(
        F.min("condition_start_date").alias("encounter_date"), F.min_by("found", "condition_start_date").alias("found"))
    days = Window.partitionBy("patient_id").orderBy("day")
    earlier = days.rangeBetween(Window.unboundedPreceding, -1)
    followed = (
        dated.withColumn("day", F.unix_date("encounter_date"))
        .withColumns({
            "readmitted": (F.count("day").over(days.rangeBetween(1, RETURN_DAYS)) > 0).cast("int"),
            "visits": F.count("day").over(earlier),
            "gap": F.col("day") - F.max("day").over(earlier)}))
    latest = dated.agg(F.max("encounter_date")).scalar()
    known = followed.where(F.date_diff(latest, "encounter_date") >= RETURN_DAYS)
    past = F.array(token("visits", _scale(F.col("visits"))), token("gap", _scale(F.col("gap"))), token("month", F.month("encounter_date")))
    return known.select("patient_id", "encounter_id", "encounter_date", "readmitted", F.concat("found", past).alias("tokens"))


# Details of a patient that don't depend on what happened after an encounter.
PATIENT_DETAILS = ("gender", "race", "ethnicity", "marital_status", "name_prefix", "state", "county", "zip")


def return_examples(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters with tokens of the patient added, and the `split` of the patient: a
    fifth of them is tested.  Patients without a record count too.  Deaths, expenses
    and coverage are left out, since they sum up what came later."""
    seen = encounters(conditions)
    details = F.array(
        *[token(c, F.col(c)) for c in PATIENT_DETAILS], token("income", F.floor(F.col("income_usd") / 10000)))
    known = patients.groupBy("patient_id").agg(F.min(F.struct("birth_date", details.alias("details"))).alias("patient"))
    split = stratified_split(seen.select("patient_id", F.lit(0).alias("readmitted")).distinct()).select("patient_id", "split")
    years = F.floor(F.date_diff("encounter_date", "patient.birth_date") / 3652.5)
    about = F.coalesce("patient.details", F.array(F.lit("patient=missing")))
    return (
        seen.join(known, "patient_id", "left").join(split, "patient_id")
        .withColumn("tokens", F.concat("tokens", about, F.array(token("decade", years))))
        .withColumn("label", F.col("readmitted")).drop("patient"))
