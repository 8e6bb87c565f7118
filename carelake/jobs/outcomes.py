"""Models that learn from outcomes on record, fitted once for each set of examples."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.jobs.common import content_key, layers, publish
from carelake.plans import observed_outcomes as O
from carelake.plans.readmission import rank_auc
from carelake.plans.token_classifier import PARAMS, fit_tokens, score_tokens
from carelake.session import path_exists, shared_dir
from carelake.sources.raw import read_table


def fitted(spark: SparkSession, name: str, train: DataFrame, test: DataFrame) -> PipelineModel | None:
    """The saved model of these training rows.  The first call fits it and logs its
    parameters and its AUC on `test` as one run.  No training rows give no model."""
    folder = f"{shared_dir(spark)}/models/{name}-{content_key(train, sorted(PARAMS.items()))}"
    if not path_exists(spark, f"{folder}/metadata/_SUCCESS"):
        if train.isEmpty():
            return None
        fit_tokens(train).write().overwrite().save(folder)
        scored = score_tokens(PipelineModel.load(folder), test).select(F.col("label").alias("readmitted"), "probability")
        log_run(spark, name, {**PARAMS, "auc": rank_auc(scored).first().auc})
    return PipelineModel.load(folder)


def log_run(spark: SparkSession, name: str, values: dict[str, float | None]) -> None:
    run, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run, now, "param" if k in PARAMS else "metric", k, v) for k, v in values.items()]
    spark.createDataFrame(
        rows, "run_id string, started_at timestamp_ntz, kind string, name string, value double",
    ).write.mode("append").parquet(runs_folder(spark, name))


def runs_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/runs/{name}"


def event_severity(spark: SparkSession, reports: DataFrame) -> DataFrame:
    """Probability that each report without a flag is serious, learned from four fifths
    of the flagged reports and measured on the others."""
    examples = publish(spark, O.severity_examples(reports), "severity_examples")
    flagged = examples.where("label IS NOT NULL")
    tested = F.pmod(F.crc32("report_id"), F.lit(5)) == 0
    model = fitted(spark, "event_severity", flagged.where(~tested), flagged.where(tested))
    return score_tokens(model, examples.where("label IS NULL").drop("label"))


def observed_readmission(spark: SparkSession, conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Probability that each encounter of a tested patient is followed by another within
    30 days, learned from the encounters of the other patients."""
    examples = publish(spark, O.return_examples(conditions, patients), "return_examples")
    train, test = (examples.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    return score_tokens(fitted(spark, "observed_readmission", train, test), test).drop("label")


def train_event_severity(spark: SparkSession, root: str) -> DataFrame:
    return event_severity(spark, read_table(spark, root, "report_batches"))


def train_observed_readmission(spark: SparkSession, root: str) -> DataFrame:
    models = layers(spark, root)
    return observed_readmission(spark, models.stg_conditions, models.stg_patients)
