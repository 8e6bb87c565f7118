"""Unusual provider payments, scored by an isolation forest.

Features are amount, number of payments, quarter and the foreign-recipient
flag (1 or 0), as doubles.  Payments missing any feature keep a NULL score
and flag.  100 trees of 256 rows, seed 42, 5% flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import isolation_forest as IF
from carelake.operators.ranking import top_k

COLUMNS = (
    "payment_id", "payment_amount_usd", "payment_count", "payment_quarter", "is_foreign_recipient", "_loaded_at", "_source_file",
)
FEATURES = ("f_amount", "f_count", "f_quarter", "f_foreign")
N_TREES = 100
SAMPLE_SIZE = 256
CONTAMINATION = 0.05


def payment_features(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        "payment_amount_usd",
        "_loaded_at",
        "_source_file",
        F.col("payment_amount_usd").cast("double").alias("f_amount"),
        F.col("payment_count").cast("double").alias("f_count"),
        F.col("payment_quarter").cast("double").alias("f_quarter"),
        F.col("is_foreign_recipient").cast("int").cast("double").alias("f_foreign"),
    )


def row_key() -> F.Column:
    """Content key of a payment row for sampling."""
    return F.xxhash64(*[F.col(c) for c in FEATURES])


def fit(payments: DataFrame, seed: int = 42):
    return IF.fit_forest(payment_features(payments), FEATURES, row_key(), N_TREES, SAMPLE_SIZE, seed)


def score(spark: SparkSession, payments: DataFrame, nodes: DataFrame, sample_size: int) -> DataFrame:
    """Payments with their `raw_score`."""
    return IF.score_rows(spark, payment_features(payments), FEATURES, nodes, sample_size)


def flag(scored: DataFrame) -> DataFrame:
    """Stored scores, shifted, with the lowest of them flagged."""
    return IF.flag_lowest(scored, "raw_score", CONTAMINATION)


def summary(scores: DataFrame) -> DataFrame:
    scored = scores.where(F.col("anomaly_score").isNotNull())
    out = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if("is_anomaly").alias("flagged"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
    )
    return out.select(
        "scored_rows",
        "flagged",
        F.try_divide(F.col("flagged").cast("double"), F.col("scored_rows").cast("double")).alias("flag_rate"),
        "mean_score",
        "min_score",
    )


def top_anomalies(scores: DataFrame, k: int = 5) -> DataFrame:
    scored = scores.where(F.col("anomaly_score").isNotNull())
    order = [F.asc("anomaly_score"), F.asc_nulls_last("payment_id"), F.asc_nulls_last("payment_amount_usd")]
    return top_k(scored, k, order).select(
        F.col("rank_no").cast("int").alias("rank_no"), "payment_id", "payment_amount_usd", "anomaly_score"
    )
