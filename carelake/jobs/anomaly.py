"""Payment anomaly queries.  The forest is fitted once for the same
payments and seed, saved under the shared folder, and reused by the scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.jobs.common import DEFAULT_SEED, content_key, layers, publish
from carelake.plans import anomaly as A
from carelake.session import path_exists, shared_dir
from carelake.sources.writers import write_counted


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, layers(spark, root).fct_provider_payments.select(*A.COLUMNS), "payments")


def forest(spark: SparkSession, facts: DataFrame, seed: int = DEFAULT_SEED):
    key = content_key(A.payment_features(facts).select(*A.FEATURES), seed, A.N_TREES, A.SAMPLE_SIZE)
    folder = f"{shared_dir(spark)}/models/isolation-{key}"
    if not path_exists(spark, f"{folder}/nodes/_SUCCESS"):
        nodes, psi = A.fit(facts, seed)
        write_counted(nodes.withColumn("sample_size", F.lit(psi)), f"{folder}/nodes", "overwrite")
    nodes = spark.read.parquet(f"{folder}/nodes")
    psi = nodes.select("sample_size").first().sample_size
    return nodes.drop("sample_size"), psi


def isolation_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = forest(spark, _facts(spark, root))
    return nodes


def _scores(spark: SparkSession, root: str) -> DataFrame:
    facts = _facts(spark, root)
    nodes, psi = forest(spark, facts)
    return A.flag(publish(spark, A.score(spark, facts, nodes, psi), "scores"))


def anomaly_score_flag(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).select("payment_id", "anomaly_score", "is_anomaly")


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.summary(_scores(spark, root))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.top_anomalies(_scores(spark, root))
