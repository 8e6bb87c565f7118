"""Isolation forest: planted outliers, determinism, NULL handling."""

import numpy as np
from pyspark.sql import functions as F

from carelake.jobs import anomaly as J
from carelake.operators import isolation_forest as IF

FEATURES = ("a", "b")


def _data(spark):
    rng = np.random.default_rng(7)
    rows = [(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, size=(2000, 2)))]
    rows += [("out1", 40.0, 40.0), ("out2", -35.0, 30.0), ("nul", None, 1.0)]
    return spark.createDataFrame(rows, "id string, a double, b double")


def _scores(spark, df):
    nodes, psi = IF.fit_forest(df, FEATURES, F.xxhash64("a", "b"), n_trees=50, sample_size=128, seed=3)
    scored = IF.score_rows(spark, df, FEATURES, nodes, psi)
    return IF.flag_lowest(scored, "raw_score", 0.05)


def test_planted_outliers_rank_first_and_nulls_stay_null(spark):
    out = {r.id: r for r in _scores(spark, _data(spark)).collect()}
    ranked = [k for _, k in sorted((r.anomaly_score, k) for k, r in out.items()
                                   if r.anomaly_score is not None)]
    assert ranked.index("out1") < 5 and ranked.index("out2") < 5
    assert out["out1"].is_anomaly and out["out2"].is_anomaly
    assert out["nul"].anomaly_score is None and out["nul"].is_anomaly is None
    flagged = sum(1 for r in out.values() if r.is_anomaly)
    assert 0.04 <= flagged / (len(out) - 1) <= 0.05 + 1e-3


def test_scores_do_not_depend_on_partitioning(spark):
    df = _data(spark)
    a = {r.id: r.raw_score for r in _scores(spark, df.repartition(1)).collect()}
    b = {r.id: r.raw_score for r in _scores(spark, df.repartition(7, "id")).collect()}
    assert a == b


def test_lower_quantile_is_exact(spark):
    values = [-0.5, -0.50001, -0.50002, -0.7, -0.2, -0.2, None, 0.0, -1.0, -0.50001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    for share in (0.05, 0.2, 1 / 3, 0.5, 0.9, 1.0):
        assert IF.lower_quantile(df, share) == min(v for v in known if sum(k <= v for k in known) >= share * len(known))
    assert IF.lower_quantile(df.where("v IS NULL"), 0.05) is None


def test_summary_and_top_agree_with_the_scores(spark, small):
    scores = [r for r in J.anomaly_score_flag(spark, small).collect() if r.anomaly_score is not None]
    summary = J.anomaly_summary(spark, small).first()
    flagged = sum(r.is_anomaly for r in scores)
    assert (summary.scored_rows, summary.flagged) == (len(scores), flagged) and 0 < flagged <= 0.05 * len(scores)
    lowest = sorted(r.anomaly_score for r in scores)[:5]
    top = J.top_anomalies(spark, small).orderBy("rank_no").collect()
    assert [r.anomaly_score for r in top] == lowest and summary.min_score == lowest[0]


def test_path_length_constants():
    c = IF.average_path_length(np.array([0.0, 1.0, 2.0, 256.0]))
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert abs(c[3] - (2 * (np.log(255) + 0.5772156649015329) - 2 * 255 / 256)) < 1e-12


def test_small_inputs_use_every_row(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(10)], "a double, b double")
    samples = IF.draw_samples(df, F.xxhash64("a", "b"), 10, 5, 256, 1)
    assert samples.groupBy("tree_id").count().where("count != 10").count() == 0


def test_repeated_rows_fill_every_tree(spark):
    """Few distinct values among many rows still give full samples, in proportion."""
    df = spark.range(20_000).selectExpr("cast(pmod(id, 4) = 0 as double) a", "cast(0 as double) b")
    samples = IF.draw_samples(df, F.xxhash64("a", "b"), 20_000, 100, 256, 1).groupBy("tree_id").agg(F.count("*").alias("n"), F.avg("a").alias("share")).collect()
    assert len(samples) == 100 and {r.n for r in samples} == {256}
    assert abs(np.mean([r.share for r in samples]) - 0.25) < 0.02
