"""Exact top-k search by integer inner product.

Rows are lists of term weights.  Queries meet all rows, in blocks: a block of rows
is turned into postings (for each term, the rows that hold it and their weights),
and each query adds its own weight times the postings of its terms to one array of
scores.  The best of every block are selected and merged, so the result is that of
comparing every query with every row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and queries that meet in one task.  A row is copied once for each block of
# queries, a query once for each block of rows.
ROW_BLOCK = 8192
QUERY_BLOCK = 8192


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """`floor(scale * x)` of each component; null for a vector that is null or
    holds a null or non-finite component."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinite))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def postings(weights: pd.Series) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each term, where it is held and with which weights.  A term that most
    rows hold covers all of them, with weight zero where it is missing."""
    table = np.zeros((len(weights), max(map(len, weights), default=0)), np.int64)
    for row, own in zip(table, weights):
        row[: len(own)] = own
    found = []
    for column in np.ascontiguousarray(table.T):
        rows = np.flatnonzero(column)
        found.append((slice(None), column) if 2 * len(rows) > len(column) else (rows, column[rows]))
    return found


def best_of_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block; equal scores go to the smaller id."""
    ids, terms, found = rows["id"].to_numpy(), postings(rows["weights"]), []
    for query, weights in zip(queries["id"], queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(weights[: len(terms)]):
            at, values = terms[term]
            scores[at] += weights[term] * values
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            others = others[own >= np.partition(own, -k)[-k]]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(best), query), ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest inner product for every query.

    Both tables have the columns `id` (long) and `weights` (array of long, a
    missing tail counts as zeros).  Returns `query_id`, `rank` from 1, `vec_id`
    and `score`; a query's own id is never among its results, equal scores go to
    the smaller id, and a query with fewer than k other rows gets them all.  Rows
    with a null id or null weights take no part.  Rows that repeat an id count
    once, with the smallest of their weights.  No queries or no rows: no result."""
    rows, queries = (
        t.where("id is not null and weights is not null").groupBy("id").agg(F.min("weights").alias("weights"))
        for t in (rows.select("id", "weights"), queries.select("id", "weights")))
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    cells = ["row_block", "query_block"]
    placed = rows.select("*", block(row_blocks).alias(cells[0]), each(query_blocks).alias(cells[1]))
    asked = queries.select("*", block(query_blocks).alias(cells[1]), each(row_blocks).alias(cells[0]))
    found = (
        placed.groupBy(*cells).cogroup(asked.groupBy(*cells))
        .applyInPandas(lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))
