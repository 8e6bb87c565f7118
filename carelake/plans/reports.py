"""Analyst reports over the marts.

Each report is a grouped aggregation over a fact table.  Aggregations are
partial (map-side) before the shuffle, so the hot paying manufacturer and
the busiest physicians cost one partial row per partition, and ranking
happens only over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import rank_all, top_k


def _non_empty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def reports_by_quarter(events: DataFrame) -> DataFrame:
    counts = events.groupBy("report_year", "report_quarter").agg(
        F.count(F.lit(1)).alias("reports")
    )
    order = [F.desc("reports"), F.asc_nulls_last("report_year"), F.asc_nulls_last("report_quarter")]
    return rank_all(counts, order).withColumn("rank_no", F.col("rank_no").cast("int"))


def avg_payment_by_state(payments: DataFrame, k: int = 5) -> DataFrame:
    per_state = (
        payments.where(_non_empty("recipient_state"))
        .groupBy("recipient_state")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.try_divide(
                F.sum("payment_amount_usd").cast("double"), F.count("payment_amount_usd")
            ).alias("avg_payment_usd"),
        )
    )
    ranked = top_k(per_state, k, [F.desc("avg_payment_usd"), F.asc("recipient_state")])
    return ranked.select(
        F.col("rank_no").cast("int").alias("rank_no"),
        "recipient_state",
        "payments",
        "avg_payment_usd",
    )


def initial_vs_followup(events: DataFrame) -> DataFrame:
    flag = F.col("is_initial_report")
    kind = (
        F.when(flag, F.lit("initial"))
        .when(~flag, F.lit("follow-up"))
        .otherwise(F.lit("unknown"))
    )
    return events.groupBy(kind.alias("report_kind")).agg(F.count(F.lit(1)).alias("reports"))


def age_band(years) -> F.Column:
    return (
        F.when(years.isNull(), F.lit("unknown"))
        .when(years < 18, F.lit("under 18"))
        .when(years < 65, F.lit("18 to 64"))
        .otherwise(F.lit("65 and over"))
    )


def event_cohorts(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "report_year",
        "report_quarter",
        "reporter_country",
        "reporter_occupation",
        "patient_sex",
        age_band(F.col("patient_age_years")).alias("age_band"),
    ).agg(F.count(F.lit(1)).alias("reports"))


def manufacturer_totals(payments: DataFrame) -> DataFrame:
    npi = F.when(_non_empty("recipient_npi"), F.col("recipient_npi"))
    per_mfr = payments.groupBy("paying_manufacturer").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_amount_usd").cast("decimal(38,2)").alias("total_usd"),
        F.count_distinct(npi).alias("recipients"),
    )
    # One row a manufacturer is few enough for a window over them all, which
    # spares a second scan of the payments for the grand total.
    grand = F.sum("total_usd").over(Window.partitionBy())
    return per_mfr.withColumn(
        "share",
        F.when(grand != 0, F.col("total_usd").cast("double") / grand.cast("double")),
    )


def physician_totals(payments: DataFrame) -> DataFrame:
    return (
        payments.where(_non_empty("recipient_npi"))
        .groupBy("recipient_npi")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_amount_usd").cast("decimal(38,2)").alias("total_usd"),
            F.count_distinct("paying_manufacturer").alias("manufacturers"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )


def receive_vs_report_quarter(events: DataFrame) -> DataFrame:
    received = F.col("fda_receive_date")
    return events.groupBy(
        F.year(received).alias("receive_year"),
        F.quarter(received).alias("receive_quarter"),
        "report_year",
        "report_quarter",
    ).agg(F.count(F.lit(1)).alias("reports"))


def patient_age_risk_profile(mart: DataFrame) -> DataFrame:
    band = (F.floor(F.col("age_at_study_end") / 10) * 10).cast("int")
    return mart.groupBy(band.alias("age_band"), "risk_tier").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("is_deceased")).alias("deceased"),
    )


def approx_distinct_recipients(payments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct recipient NPIs per manufacturer from mergeable HLL sketches.

    Sketches stay in exact list mode for small counts and switch to HLL
    (about 0.8% standard error at lgConfigK 14) for large ones; being
    mergeable they can also be stored per day and unioned later."""
    npi = F.when(_non_empty("recipient_npi"), F.col("recipient_npi"))
    return payments.groupBy("paying_manufacturer").agg(
        F.count(F.lit(1)).alias("payments"),
        F.hll_sketch_estimate(F.hll_sketch_agg(npi, lg_config_k)).alias("recipients_approx"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_payment_quantiles(payments: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of payment amount per nature (GK sketches, rank
    error about 1/accuracy of the group size)."""
    per_nature = payments.groupBy("payment_nature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("payment_amount_usd", list(QUANTILES), accuracy).alias("qs"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("qs").alias("v"))
    return per_nature.select("payment_nature", "n", F.explode(pairs).alias("p")).select(
        "payment_nature",
        F.col("p.q").alias("q"),
        "n",
        F.col("p.v").cast("decimal(18,2)").alias("amount_usd"),
    )


def drug_reaction_signals(reports: DataFrame) -> DataFrame:
    """The proportional reporting ratio of every drug and reaction: the share of the
    drug's reports that name the reaction, over that share for all other drugs.

    Totals are sums over the counted pairs, which are as many as drugs times
    reactions at most, however many reports there are."""
    named = [F.lower(F.trim(F.col(c))).alias(n) for c, n in (("drug_name", "drug"), ("reaction", "reaction"))]
    pairs = reports.select(*named).groupBy("drug", "reaction").agg(F.count(F.lit(1)).alias("reports"))
    everything = pairs.agg(F.sum("reports")).scalar()
    counted = pairs.withColumns({
        "drug_reports": F.sum("reports").over(Window.partitionBy("drug")),
        "reaction_reports": F.sum("reports").over(Window.partitionBy("reaction")),
    })
    others = F.try_divide(F.col("reaction_reports") - F.col("reports"), everything - F.col("drug_reports"))
    return counted.withColumn("prr", F.try_divide(F.col("reports") / F.col("drug_reports"), others))


def manufacturer_payments_and_reports(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Payments made and adverse event reports sent by each manufacturer, matched by
    name in upper case without surrounding spaces."""

    def counted(rows: DataFrame, name: str, amount: F.Column, kind: str) -> DataFrame:
        manufacturer = F.upper(F.trim(F.col(name))).alias("manufacturer")
        return rows.select(manufacturer, amount.alias("usd")).where("manufacturer != ''").groupBy("manufacturer").agg(
            F.count(F.lit(1)).alias("n"), F.sum("usd").alias("usd")).withColumn("kind", F.lit(kind))

    both = counted(payments, "paying_manufacturer", F.col("payment_amount_usd"), "payment").unionByName(
        counted(events, "manufacturer_sender", F.lit(0).cast("decimal(18,2)"), "report"))
    return both.groupBy("manufacturer").agg(
        F.sum(F.when(F.col("kind") == "payment", F.col("n")).otherwise(0)).alias("payments"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(38,2)").alias("total_usd"),
        F.sum(F.when(F.col("kind") == "report", F.col("n")).otherwise(0)).alias("reports"),
    )


def escalating_payments(payments: DataFrame, min_months: int = 3) -> DataFrame:
    """Physicians whose monthly totals rise for at least `min_months` months on end.

    A run is a series of calendar months, each with payments and each after the first
    with a larger total than the month before.  Each physician's longest run counts,
    of equally long ones the earliest."""
    month = F.trunc("payment_date", "month")
    totals = payments.where(_non_empty("recipient_npi")).groupBy("recipient_npi", month.alias("month")).agg(
        F.sum("payment_amount_usd").cast("decimal(38,2)").alias("usd"))
    order = Window.partitionBy("recipient_npi").orderBy("month")
    rises = (F.add_months(F.lag("month").over(order), 1) == F.col("month")) & (F.col("usd") > F.lag("usd").over(order))
    runs = (
        totals.withColumn("opens", F.when(rises, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("recipient_npi", "run")
        .agg(
            F.count(F.lit(1)).cast("int").alias("months"), F.min("month").alias("first_month"),
            F.min("usd").alias("first_total_usd"), F.max("usd").alias("last_total_usd"))
    )
    longest = F.max_by(F.struct("first_month", "months", "first_total_usd", "last_total_usd"), F.struct("months", -F.col("run")))
    return runs.where(F.col("months") >= min_months).groupBy("recipient_npi").agg(longest.alias("best")).select("recipient_npi", "best.*")
