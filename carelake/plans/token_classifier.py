"""A yes-or-no model over named values.

Each example is a set of tokens such as `reaction=nausea` or `age=missing`.  Tokens are
hashed to a fixed number of places, so the model's size and the driver's memory don't
grow with the vocabulary, unseen values are no error, and a missing value is evidence
like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAMS = {"maxIter": 50.0, "regParam": 0.01, "numFeatures": float(1 << 16)}


def token(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("missing")))


def fit_tokens(examples: DataFrame) -> PipelineModel:
    """Logistic regression of `label` (0 or 1) on the distinct `tokens` of each row."""
    hashed = HashingTF(inputCol="tokens", outputCol="features", binary=True, numFeatures=int(PARAMS["numFeatures"]))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=int(PARAMS["maxIter"]), regParam=PARAMS["regParam"])
    return Pipeline(stages=[hashed, model]).fit(examples.select("tokens", F.col("label").cast("double").alias("label")))


def score_tokens(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """`examples` with the `probability` of label 1 in place of `tokens`; without a
    model, one half."""
    if model is None:
        return examples.drop("tokens").withColumn("probability", F.lit(0.5))
    scored = model.transform(examples).withColumn("chance", F.get(vector_to_array("probability"), 1))
    return scored.select(*[c for c in examples.columns if c != "tokens"], F.col("chance").alias("probability"))
