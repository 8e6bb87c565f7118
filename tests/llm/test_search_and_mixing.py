"""Exact search against brute force; the mix keeps to its targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import mixing, topk_search


def test_top_k_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", 20)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 100]) for i in range(150)]
    odd = [(200, None), (201, [None, 1.0]), (202, [float("nan")]), (203, [float("inf")]), (204, []), (0, vectors[0][1]), (None, [1.0])]
    rows = spark.createDataFrame(vectors + odd, "id long, v array<double>").select("id", topk_search.integer_weights(F.col("v")).alias("weights"))
    found = topk_search.top_k(rows, rows.where("id % 10 = 0"), k=5).collect()
    weights = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for query in range(0, 150, 10):
        scores = [(-int(weights[query] @ w), i) for i, w in weights.items() if i != query] + [(0, 204)]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, found)) == want
    assert topk_search.top_k(rows.limit(0), rows.limit(0)).count() == 0
    assert topk_search.top_k(rows.where("id < 3"), rows.where("id = 0")).count() == 2


def test_targets_stop_at_three_times_the_size():
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert mixing.capped_targets([10, 100, 0, 90], [5, 2, 1, 5]) == pytest.approx([30, 170 * 2 / 7, 0, 170 * 5 / 7])
    assert mixing.capped_targets([], []) == [] and mixing.capped_targets([0], [1]) == [0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation(size):
    assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_mix_keeps_to_targets(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = mixing.words_taken(docs).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    sources = rows.groupby("source_size").agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert (sources.index == sources["size"]).all() and (abs(sources["taken"] - sources["target"]) < 100).all()
    again = mixing.words_taken(docs.repartition(5, "n_chars")).toPandas()
    assert rows.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.words("text")).alias("n")).toPandas()
    merged = rows[rows["taken"] > 0].merge(mixed, on="doc_id", how="outer")
    assert (merged["taken"] == merged["n"]).all()


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mixing.words_taken(odd_docs).collect()
    assert len(rows) == 9 and all(r["size"] == r.taken == 0 for r in rows if r.doc_id in (3, 4, 5))
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.words_taken(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_cut_words_keeps_white_space_inside():
    assert mixing.cut_words(" a  b\tc\nd é ", [(3, 1), (0, 2)]) == "a  b\nd"
    assert mixing.cut_words(" a  b\n", [(1, 1), (0, 1)]) == " a  b\n"


def test_many_sources(spark):
    """As many sources as a crawl has hosts; targets equal those of a plain version."""
    docs = spark.range(200_000).selectExpr("id as doc_id", "repeat('w ', cast(id % 7 as int)) as text", "cast(id as string) as source")
    rows = mixing.words_taken(docs).toPandas().sort_values("source_size", kind="stable")
    names = sorted(map(str, range(200_000)))
    left = dict(zip(names, mixing.capped_targets([int(n) % 7 for n in names], [(5, 2, 1)[k % 3] for k in range(len(names))])))
    assert rows["target"].to_numpy() == pytest.approx([left[str(i)] for i in rows["doc_id"]])
    assert (rows["taken"] <= 3 * rows["size"]).all() and abs(rows["taken"].sum() - rows["size"].sum()) < 0.2 * rows["size"].sum()
