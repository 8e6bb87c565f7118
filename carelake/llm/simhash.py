"""Near-duplicate groups by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in a few bits are linked, and linked texts form groups.

Links are found through anchor points.  Two fingerprints that differ in at most
3 bits differ in at most 1 bit in one of their halves, so each half is searched
on its own.  The anchors of a half are the code words of the perfect Golay
[23, 12] code, each with every value of the 9 remaining bits: every half lies
within covering radius 3 of exactly one anchor, its home.  A fingerprint is
copied to each anchor that can be home to a half within the allowed distance of
its own (about 15 of two million), and fingerprints meet only at anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import free_name, written
from carelake.llm.components import components

# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101

# An anchor with more fingerprints than this is compared in tiles.  The average anchor
# holds that many from about two billion distinct fingerprints on.
TILE = 1 << 14

# Pairs of near fingerprints that a task holds before it merges them into groups.
PAIRS = 1 << 20


def fingerprint(text: str, words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's `words`-word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42), repeats
    included.  A text of fewer words is one shingle; one of none gives zero."""
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(found[k:] for k in range(words))))) or [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(words: int = 3):
    """Column function of `fingerprint`; a null text counts as empty."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", words) for t in texts], dtype="int64")

    return run


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word by the generator
    polynomial, and the error of at most 3 bits behind each remainder."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << bit - 11
        return word

    low = np.array([remainder(w) for w in range(1 << 12)], np.int64)
    high = np.array([remainder(w << 12) for w in range(1 << 11)], np.int64)
    error = np.zeros(1 << 11, np.int64)
    for n in range(4):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            error[low[word & 0xFFF] ^ high[word >> 12]] = word
    return low, high, error


def home(half: np.ndarray) -> np.ndarray:
    """The anchor of each 32-bit half: its low 23 bits moved to the nearest code word."""
    low, high, error = golay_tables()
    return half ^ error[low[half & 0xFFF] ^ high[half >> 12 & 0x7FF]]


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor and whether the anchor is home, for each anchor that a
    fingerprint is copied to.  Bit 32 of an anchor tells the half."""
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(32), n)]
    rows, keys, homes = [], [], []
    for side, half in enumerate((prints & 0xFFFFFFFF, prints >> 32 & 0xFFFFFFFF)):
        reached = np.sort(np.stack([home(half ^ f) for f in flips], axis=1), axis=1)
        first = np.ones(reached.shape, bool)
        first[:, 1:] = reached[:, 1:] != reached[:, :-1]
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append(reached[row, column] | side << 32)
        homes.append(reached[row, column] == home(half)[row])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of n positions."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_at_anchors(group: np.ndarray, is_home: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints which meet at one anchor and differ in
    at most `distance` bits.  Rows come by group, home rows first.

    Each fingerprint is tied to the first of its component at the anchor, so a
    group of copies gives as many links as members, not as pairs."""
    row, near, root = np.nonzero(is_home)[0], 1, np.arange(len(group))
    pairs, held = [(row[:0], row[:0])], 0
    while len(row := row[row + near < len(group)]):
        row = row[group[row] == group[row + near]]
        close = row[np.bitwise_count(prints[row] ^ prints[row + near]) <= distance]
        pairs.append((close, close + near))
        held += len(close)
        near += 1
        if held > PAIRS:
            root = _components(len(group), *map(np.concatenate, zip(*pairs)))
            pairs, held = [(np.arange(len(group)), root)], 0
    root = _components(len(group), *map(np.concatenate, zip(*pairs)))
    tied = prints != prints[root]
    return prints[tied], prints[root][tied]


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (`a`, `b`) that join all distinct fingerprints within `distance` bits.

    `prints` has one column of distinct fingerprints.  An anchor with many
    fingerprints is cut into tiles of at most two chunks of about TILE, which
    together hold every pair, so no task ever holds an unbounded group."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            row, key, is_home = anchors(own, distance)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row]), pa.array(is_home)], ["anchor", "print", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            groups = _groups(held)
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield _linked(held.slice(0, whole), groups[:whole])
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _linked(held, _groups(held))

    def _groups(batch: pa.RecordBatch) -> np.ndarray:
        """A number for each run of rows with the same anchor and tile."""
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in ("anchor", "one", "other")])
        return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))]) if keys.shape[1] else keys[0]

    def _linked(batch: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("home", "print")]
        a, b = links_at_anchors(groups, *values, distance)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = prints.mapInArrow(place, "anchor long, print long, home boolean")
    crowded = written(
        placed.groupBy("anchor").count().where(F.col("count") > TILE)
        .select("anchor", F.ceil(F.col("count") / TILE).alias("chunks")), "crowded")
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks"))
    tiles = (
        placed.join(crowded, "anchor", "left").withColumn("chunk", F.when(F.col("chunks").isNotNull(), chunk).otherwise(0))
        .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1)))
        .select("anchor", F.least("chunk", "mate").alias("one"), F.greatest("chunk", "mate").alias("other"), "print", "home"))
    return (
        tiles.repartition("anchor", "one", "other")
        .sortWithinPartitions("anchor", "one", "other", F.desc("home"))
        .mapInArrow(compare, "a long, b long"))


def fingerprint_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """`print` and `group` for every distinct fingerprint: those linked directly
    or through others share the smallest fingerprint of their group."""
    distinct = prints.select(F.col(f"`{prints.columns[0]}`").alias("print")).distinct()
    found = components(near_links(distinct, distance)).withColumnsRenamed({"node": "print", "root": "group"})
    return distinct.join(found, "print", "left").select("print", F.coalesce("group", "print").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's `fingerprint` and the `component_id` of its group: the
    smallest key reachable through links, its own included.

    Returns the key column and these two, one row for each row of `docs`,
    repeated rows included.  Empty, blank and null texts share fingerprint zero
    and are linked like any other.  A null key stays null and never names a
    group unless it has no other.  An empty table gives an empty result."""
    marked = written(docs.select(F.col(f"`{key}`").alias("id"), fingerprints(words)(F.col(f"`{text}`")).alias("print")), "fingerprints")
    smallest = marked.groupBy("print").agg(F.min("id").alias("id"))
    groups = written(fingerprint_groups(smallest.select("print"), distance).join(smallest, "print"), "groups")
    names = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.select("print", "group").join(names, "group").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each near-duplicate group: that of the smallest key
    (null last), and of repeated keys the first as stored.

    Columns stay as they are.  All blank and null texts form one group."""
    row, own = free_name(docs.columns, "row_number"), free_name(docs.columns, "fingerprint")
    marked = written(
        docs.withColumn(own, fingerprints(words)(F.col(f"`{text}`"))).withColumn(row, F.monotonically_increasing_id()), "marked")
    rows = marked.select(F.col(own).alias("print"), F.struct(F.col(f"`{key}`").isNull(), F.col(f"`{key}`"), F.col(row).alias("row")).alias("rank"))
    first = rows.groupBy("print").agg(F.min("rank").alias("rank"))
    kept = (
        fingerprint_groups(first.select("print"), distance).join(first, "print")
        .groupBy("group").agg(F.min("rank").alias("rank")).select(F.col("rank.row").alias(row)))
    return marked.join(kept, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))
