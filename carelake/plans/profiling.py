"""Profiling of the raw tables: sizes, NULLs, repeats, distributions, audits.

All queries read raw text as loaded.  Each is one or two aggregation passes;
group keys with few values (natures, age groups, descriptions) are reduced
map-side before the shuffle, so a hot key costs one row per partition.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import parse_compact_date, plain_number, row_hash
from carelake.operators.ranking import rank_all, top_k
from carelake.sources.raw import NULL_TOKENS, RAW_COLUMNS

NULL_PROFILE_COLUMNS = {
    "payment_rows": (
        "record_id",
        "total_amount_of_payment_usdollars",
        "date_of_payment",
        "covered_recipient_npi",
        "nature_of_payment_or_transfer_of_value",
    ),
    "event_rows": ("primaryid", "caseid", "event_dt", "sex", "age", "occr_country"),
}


# Payments compared at once when repeated record ids are looked for.
PAYMENTS_PER_TASK = 250_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_row_hash(df: DataFrame, table: str) -> DataFrame:
    """Stamp `_row_hash` over the table's source columns with its NULL token."""
    return df.withColumn("_row_hash", row_hash(RAW_COLUMNS[table], NULL_TOKENS[table]))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    return _union(parts).orderBy("table_name")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, columns in NULL_PROFILE_COLUMNS.items():
        counts = tables[name].agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                    for i, c in enumerate(columns)
                ]
            )
        )
        parts.append(
            counts.select("total_rows", rows.alias("r")).select(
                F.lit(name).alias("table_name"),
                "r.column_name",
                "total_rows",
                F.col("r.null_count").cast("bigint").alias("null_count"),
            )
        )
    return _union(parts)


def duplicate_keys(payments: DataFrame, k: int = 10) -> DataFrame:
    counts = payments.groupBy("record_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return top_k(counts, k, [F.desc("n"), F.asc("record_id")]).select("record_id", "n")


def payments_by_nature(payments: DataFrame) -> DataFrame:
    amount = F.col("total_amount_of_payment_usdollars")
    parsed = F.when(plain_number(amount), amount.try_cast("decimal(28,6)"))
    nature = "nature_of_payment_or_transfer_of_value"
    totals = payments.groupBy(nature).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.round(F.sum(parsed), 2).cast("decimal(38,2)").alias("total_usd"),
    )
    return rank_all(totals, [F.desc_nulls_last("total_usd"), F.asc_nulls_last(nature)]).withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def value_distribution(events: DataFrame, patients: DataFrame) -> DataFrame:
    ages = events.groupBy("age_grp").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("age_group").alias("dimension"),
        F.col("age_grp").alias("value1"),
        F.lit(None).cast("string").alias("value2"),
        "n",
    )
    people = patients.groupBy("gender", "race").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("gender_race").alias("dimension"),
        F.col("gender").alias("value1"),
        F.col("race").alias("value2"),
        "n",
    )
    return ages.unionByName(people)


def condition_volume(conditions: DataFrame) -> DataFrame:
    out = conditions.agg(
        F.count_distinct("patient").alias("unique_patients"),
        F.count(F.lit(1)).alias("total_conditions"),
        F.count_if(F.col("stop_dt").isNull()).alias("still_active"),
    )
    avg = F.round(
        F.try_divide(
            F.col("total_conditions").cast("decimal(20,0)"),
            F.nullif(F.col("unique_patients"), F.lit(0)).cast("decimal(20,0)"),
        ),
        1,
    ).cast("decimal(20,1)")
    return out.select(
        "unique_patients", "total_conditions", avg.alias("avg_per_patient"), "still_active"
    )


def top_conditions(conditions: DataFrame, k: int = 10) -> DataFrame:
    counts = conditions.groupBy("description").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, k, [F.desc("n"), F.asc_nulls_last("description")])
    return ranked.select("description", "n", F.col("rank_no").cast("int").alias("rank_no"))


def metadata_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in sorted(tables.items()):
        stamped = df if "_row_hash" in df.columns else with_row_hash(df, name)
        parts.append(
            stamped.agg(
                F.count_if(F.col("_row_hash").isNull()).alias("null_hashes"),
                F.count_distinct("_source_file").alias("distinct_source_files"),
                F.min("_loaded_at").alias("earliest_load"),
                F.max("_loaded_at").alias("latest_load"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(parts)


def event_row_hash(events: DataFrame) -> DataFrame:
    return with_row_hash(events, "event_rows").select(
        "primaryid", "_loaded_at", "_source_file", "_row_hash"
    )


_QUARTER = re.compile(r"(?:20)?([0-9]{2})[qQ]([1-4])")


def quarter_bounds(quarter: str) -> tuple[str, str]:
    """First and last day of a quarter given as '2024q4' or '24Q1' (20xx),
    as YYYYMMDD text."""
    m = _QUARTER.fullmatch(quarter) if isinstance(quarter, str) else None
    if not m:
        raise ValueError(f"quarter must look like '2024q4' or '24Q1', got {quarter!r}")
    year, q = 2000 + int(m.group(1)), int(m.group(2))
    last_day = {1: "0331", 2: "0630", 3: "0930", 4: "1231"}[q]
    first_month = 3 * (q - 1) + 1
    return f"{year}{first_month:02d}01", f"{year}{last_day}"


def events_in_quarter(events: DataFrame, quarter: str) -> DataFrame:
    """Raw reports received (fda_dt) within the quarter, ends included.

    Eight-digit dates order like their text, so the range test on the text
    is pushed to the Parquet scan for row-group pruning; the exact date
    parse then drops malformed values inside the range."""
    start, end = quarter_bounds(quarter)
    fda = F.col("fda_dt")
    return events.where(fda.between(start, end) & parse_compact_date(fda).isNotNull())


def capped_extract(events: DataFrame, n: int = 26000) -> DataFrame:
    """The first n raw reports by id (then load time and fingerprint)."""
    stamped = with_row_hash(events, "event_rows")
    order = [F.asc_nulls_last("primaryid"), F.asc_nulls_last("_loaded_at"), F.asc_nulls_last("_row_hash")]
    ranked = top_k(stamped, n, order)
    return ranked.select(
        F.col("rank_no").cast("int").alias("rank_no"), "primaryid", "_loaded_at", "fda_dt"
    )


def reloaded_report_changes(events: DataFrame) -> DataFrame:
    """Report ids loaded more than once: loads, distinct contents, change flag."""
    stamped = with_row_hash(events, "event_rows")
    per_version = stamped.groupBy("primaryid", "_loaded_at", "_row_hash").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_version.groupBy("primaryid").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.count_distinct("_row_hash").alias("distinct_contents"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return out.where("rows > 1").select(
        "primaryid",
        F.col("rows").cast("bigint").alias("rows"),
        "loads",
        "distinct_contents",
        (F.col("distinct_contents") > 1).alias("changed"),
        "first_loaded_at",
        "last_loaded_at",
    )


def payment_resends(payments: DataFrame) -> DataFrame:
    """Record ids that arrived more than once, with distinct amounts and files.

    Most ids are unique, so grouping before the shuffle would only fill memory.  Payments
    are spread by id over as many tasks as their number asks for; each sorts its own and
    groups only those that share an id."""
    amount = "total_amount_of_payment_usdollars"
    spread = payments.select("record_id", amount, "_loaded_at", "_source_file").repartition(
        1 + payments.count() // PAYMENTS_PER_TASK, "record_id"
    )
    repeated = spread.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("record_id"))).where("n > 1")
    # The highest rank among an id's values is how many distinct ones it has.
    for name in (amount, "_source_file"):
        ranked = F.dense_rank().over(Window.partitionBy("record_id").orderBy(F.col(name).asc_nulls_last()))
        repeated = repeated.withColumn(f"{name}_no", F.when(F.col(name).isNotNull(), ranked).otherwise(0).cast("bigint"))
    return repeated.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(f"{amount}_no").alias("amounts"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.max("_source_file_no").alias("source_files"),
    )
