"""Near-duplicate groups equal those found by comparing all fingerprints."""

import random

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import simhash
from carelake.llm.components import components


def test_every_word_has_one_home_within_three_bits():
    halves = np.random.default_rng(1).integers(0, 1 << 32, 5000)
    moved = halves ^ simhash.home(halves)
    assert np.bitwise_count(moved).max() == 3 and (moved >> 23 == 0).all()
    assert (simhash.home(simhash.home(halves)) == simhash.home(halves)).all()


def test_shingle_hashes_are_those_of_spark(spark):
    found = spark.createDataFrame([("a b c",), ("x",)], "t string").select(F.xxhash64("t")).collect()
    assert [simhash.fingerprint("A  b\tC"), simhash.fingerprint("X\n")] == [r[0] for r in found]


def test_components_of_a_path_and_a_hub(spark):
    rows = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    draw = random.Random(3)
    draw.shuffle(rows)
    found = {r.node: r.root for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def brute_groups(prints, ids):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    groups = ids.copy()
    while True:
        new = np.where(near, groups[None, :], ids.max()).min(1)
        if (new == groups).all():
            return groups
        groups = new


def test_fingerprints_in_tight_clusters(spark, monkeypatch):
    """Many fingerprints around a few centres, with anchors cut into small tiles."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(4)
    centres = rng.integers(-(1 << 62), 1 << 62, 6)
    prints = np.unique([c ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 5))) for c in centres for _ in range(120)])
    found = simhash.fingerprint_groups(spark.createDataFrame([(int(p),) for p in prints], "p long")).toPandas().sort_values("print")
    assert (found["print"].to_numpy() == prints).all()
    assert (found["group"].to_numpy() == brute_groups(prints, prints)).all()


def test_crowded_anchor_merges_pairs_as_it_goes(monkeypatch):
    """One anchor with chains of near fingerprints gives the groups of all pairs, however
    few pairs are held at a time, and fewer links than members."""
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 16, 600) | rng.integers(0, 3, 600) << 40)
    one, home = np.zeros(len(prints), int), np.ones(len(prints), bool)
    whole = simhash.links_at_anchors(one, home, prints, 3)
    monkeypatch.setattr(simhash, "PAIRS", 10)
    a, b = simhash.links_at_anchors(one, home, prints, 3)
    assert (a == whole[0]).all() and (b == whole[1]).all() and len(a) < len(prints)
    wanted = brute_groups(prints, prints)
    assert dict(zip(a, b)) == {p: g for p, g in zip(prints, wanted) if p != g}


def test_fingerprints_go_to_few_anchors():
    prints = np.random.default_rng(6).integers(-(1 << 62), 1 << 62, 20_000)
    assert len(simhash.anchors(prints, 3)[0]) < 31 * len(prints)


def test_documents_against_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = simhash.near_duplicates(docs).toPandas()
    prints = np.array([int(p, 16) for p in found["fingerprint"]], np.uint64)
    assert (found["component_id"].to_numpy() == brute_groups(prints, found["doc_id"].to_numpy())).all()
    assert simhash.drop_near_duplicates(docs).count() == found["component_id"].nunique()


def test_odd_rows(odd_docs, no_docs):
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()]
    assert len(found) == 9 and {g for i, _, g in found if i in (1, 2)} == {1}
    assert {(p, g) for i, p, g in found if i in (3, 4, 5)} == {("0" * 16, 3)}
    assert [g for i, _, g in found if i is None] == [None]
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert simhash.near_duplicates(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0
