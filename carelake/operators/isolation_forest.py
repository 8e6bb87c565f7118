"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fit
  1. Every input row gets a content key.  For tree t a row is a candidate
     when hash(seed, t, key) falls under a threshold chosen so that about
     twice the sample size is drawn per tree; candidates are exploded only
     for the trees that drew them, so the table is never multiplied by the
     number of trees.  Each tree keeps its `sample_size` smallest hashes.
  2. Trees grow in `applyInPandas`, one group per tree, with a generator
     seeded by (seed, tree): random non-constant feature, uniform split,
     depth at most ceil(log2(sample size)).

Score
  The forest has at most trees x (2 x sample_size - 1) nodes whatever the
  data size, so it is collected and broadcast.  `mapInPandas` walks every
  tree for a whole Arrow batch at once with numpy.  The raw score is
  -2^(-mean path length / c(sample size)); lower is more unusual.

Everything depends on row content and the seed only, so results do not
depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("left", T.IntegerType(), False),
        T.StructField("right", T.IntegerType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("depth", T.IntegerType(), False),
    ]
)

EULER_GAMMA = 0.5772156649015329


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful BST search over n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _unit_hash(*parts: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the parts."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(2**53)).cast("double")) / F.lit(float(2**53))


def draw_samples(
    rows: DataFrame,
    key: Column,
    n_rows: int,
    n_trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """(tree_id, features...) with min(sample_size, n_rows) rows per tree.

    Rows are drawn, not values.  Equal rows are counted first; each tree enters a
    value with the probability that any of its copies is drawn, and then draws how
    many are.  About twice the sample enters, and a random order picks from it."""
    psi = min(sample_size, n_rows)
    keep = min(1.0, 2.0 * psi / max(n_rows, 1))
    counted = rows.withColumn("_key", key).groupBy("_key", *rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: _unit_hash(F.lit(seed), t, F.col("_key")) >= F.pow(F.lit(1.0 - keep), F.col("_copies")),
    )
    entered = counted.select("*", F.explode(trees).alias("tree_id"))

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            drawn, orders = [], [np.empty(0)]
            for row_key, tree, n in zip(pdf["_key"], pdf["tree_id"], pdf["_copies"]):
                rng = np.random.default_rng([seed, tree, row_key % 2**64])
                if keep < 1:  # the first copy drawn, then the others after it
                    any_drawn = -np.expm1(n * np.log1p(-keep))
                    first = min(n, max(1, math.ceil(np.log1p(-rng.random() * any_drawn) / np.log1p(-keep))))
                    n = 1 + rng.binomial(n - first, keep)
                drawn.append(n)
                orders.append(rng.random(n))
            out = pdf.loc[pdf.index.repeat(drawn)]
            yield out.assign(_order=np.concatenate(orders))

    schema = T.StructType([*entered.schema.fields, T.StructField("_order", T.DoubleType())])
    w = Window.partitionBy("tree_id").orderBy("_order", "_key")
    return (
        entered.mapInPandas(copies, schema)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") <= psi)
        .drop("_pick", "_order", "_copies")
    )


def grow_tree(points: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node_id, feature, threshold, left, right, size, depth) of one
    isolation tree; leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(points)), 0, -1, 0)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, None, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][3 + side] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(rng.choice(candidates))
        threshold = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < threshold
        nodes[node_id][1] = f
        nodes[node_id][2] = threshold
        stack.append((idx[~go_left], depth + 1, node_id, 1))
        stack.append((idx[go_left], depth + 1, node_id, 0))
    return [tuple(n) for n in nodes]


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    key: Column,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> tuple[DataFrame, int]:
    """Grow the forest.  Returns (nodes table, sample size used)."""
    complete = rows.where(F.greatest(*[F.col(c).isNull() for c in features]) == F.lit(False))
    n_rows = complete.count()
    if n_rows == 0:
        raise ValueError("no complete rows to fit")
    psi = min(sample_size, n_rows)
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    samples = draw_samples(
        complete.select(*[F.col(c).cast("double").alias(c) for c in features], key.alias("_k")),
        F.col("_k"),
        n_rows,
        n_trees,
        sample_size,
        seed,
    )
    cols = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("_key", kind="mergesort")
        rng = np.random.default_rng([seed, tree_id])
        nodes = grow_tree(pdf[cols].to_numpy(dtype=float), rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out

    nodes = samples.select("tree_id", "_key", *cols).groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    return nodes, psi


def _forest_arrays(nodes: Sequence) -> dict:
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r.tree_id, []).append(r)
    trees = []
    for tree_id in sorted(by_tree):
        rs = sorted(by_tree[tree_id], key=lambda r: r.node_id)
        trees.append(
            (
                np.array([r.feature for r in rs], dtype=np.int64),
                np.array([r.threshold if r.threshold is not None else 0.0 for r in rs], dtype=float),
                np.array([r.left for r in rs], dtype=np.int64),
                np.array([r.right for r in rs], dtype=np.int64),
                np.array([r.depth for r in rs], dtype=float)
                + average_path_length(np.array([r.size for r in rs], dtype=float)),
            )
        )
    return {"trees": trees}


def path_lengths(x: np.ndarray, trees: list) -> np.ndarray:
    """Mean path length of each row of x over the trees."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for feature, threshold, left, right, leaf_length in trees:
        node = np.zeros(len(x), dtype=np.int64)
        active = feature[node] >= 0
        while active.any():
            r = rows[active]
            n = node[r]
            go_left = x[r, feature[n]] < threshold[n]
            node[r] = np.where(go_left, left[n], right[n])
            active = feature[node] >= 0
        total += leaf_length[node]
    return total / len(trees)


def score_rows(
    spark: SparkSession,
    rows: DataFrame,
    features: Sequence[str],
    nodes: DataFrame,
    sample_size: int,
    out: str = "raw_score",
) -> DataFrame:
    """Append the raw isolation score (NULL when any feature is NULL)."""
    forest = spark.sparkContext.broadcast(_forest_arrays(nodes.collect()))
    c_psi = float(average_path_length(np.array([sample_size]))[0]) or 1.0
    cols = list(features)
    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.DoubleType(), True)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = forest.value["trees"]
        for pdf in batches:
            x = pdf[cols].astype(float).to_numpy()
            complete = ~np.isnan(x).any(axis=1)
            result = np.full(len(pdf), np.nan)
            if complete.any():
                result[complete] = -np.power(2.0, -path_lengths(x[complete], trees) / c_psi)
            pdf[out] = pd.Series(result, index=pdf.index).where(complete, None)
            yield pdf

    return rows.mapInPandas(score, schema)


def lower_quantile(values: DataFrame, share: float, bins: int = 10_000) -> float | None:
    """The smallest value in [-1, 0] of a one-column table that at least `share` of its
    non-NULL values don't exceed; exact.  At most bins + 1 counts come to the driver,
    which tell the bin to look into."""
    value = F.col(values.columns[0])
    bin_of = F.floor(value * bins)
    counts = values.where(value.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    before, wanted = 0, math.ceil(share * sum(r.n for r in counts))
    for r in counts:
        if before + r.n >= wanted:
            inside = values.where(bin_of == r.bin).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            upto = inside.withColumn("upto", F.sum("n").over(Window.orderBy("value")))
            return upto.where(F.col("upto") >= wanted - before).agg(F.min("value")).first()[0]
        before += r.n
    return None


def flag_lowest(scored: DataFrame, raw: str, contamination: float = 0.05) -> DataFrame:
    """Shift scores so 0 sits at the `contamination` quantile and flag rows below it.
    `scored` is read three times and should be a stored table."""
    offset = F.lit(lower_quantile(scored.select(raw), contamination)).cast("double")
    return scored.withColumn("anomaly_score", F.col(raw) - offset).withColumn("is_anomaly", F.col("anomaly_score") < 0)
