"""Every version of each patient's record, with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOAD_COLUMNS = ("_loaded_at", "_source_file")


def _differs(name: str) -> Column:
    """Whether a column differs from the row before; NULL equals NULL."""
    return ~F.col(name).eqNullSafe(F.col(f"before.{name}"))


def record_changes(patients: DataFrame) -> DataFrame:
    """Rows of staged patients that change the record, and all rows of patients without
    a known order.

    `changed_columns` names what differs from the row loaded before, and is empty for a
    patient's first row.  `unordered` is true for every row of a patient with differing
    rows of one load time.  Rows without a patient id are no patient's and left out.
    Rows of one load time are neighbours: if any of them differ, so do two neighbours."""
    values = [c for c in patients.columns if c not in (*LOAD_COLUMNS, "patient_id")]
    loads = Window.partitionBy("patient_id").orderBy("_loaded_at")
    compared = patients.where("patient_id IS NOT NULL").withColumn("before", F.lag(F.struct("_loaded_at", *values)).over(loads))
    changed = F.when(F.col("before").isNotNull(), F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in values])))
    clash = (F.size("changed") > 0) & ~_differs("_loaded_at")
    return (
        compared.withColumn("changed", changed)
        .withColumn("unordered", F.coalesce(F.max(clash).over(Window.partitionBy("patient_id")), F.lit(False)))
        .where("unordered OR before IS NULL OR size(changed) > 0")
        .withColumn("changed_columns", F.coalesce("changed", F.array().cast("array<string>")))
        .drop("before", "changed"))


def numbered_versions(changes: DataFrame) -> DataFrame:
    """Version number and period of validity for each change of a patient's record."""
    order = Window.partitionBy("patient_id").orderBy("_loaded_at")
    return changes.withColumns({
        "version_no": F.row_number().over(order),
        "valid_from": F.col("_loaded_at"),
        "valid_to": F.lead("_loaded_at").over(order),
    }).withColumn("is_current", F.col("valid_to").isNull()).drop("_loaded_at")


def store_history(spark: SparkSession, patients: DataFrame, path: str) -> None:
    """Write the versions of all patients to `path`, and in the same pass, marked as
    `unordered`, the rows of those whose versions have no known order."""
    numbered_versions(record_changes(patients)).write.parquet(path)


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """The full record of every version."""
    return spark.read.parquet(path).where("NOT unordered").drop("unordered")


def patients_as_of(versions: DataFrame, moment) -> DataFrame:
    """Each patient's record as it was at a point in time."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def quarantined_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patients left out of the history, with the rows that were loaded for them."""
    return spark.read.parquet(path).where("unordered").groupBy("patient_id").agg(F.count(F.lit(1)).alias("rows"))
