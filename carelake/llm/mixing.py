"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of fixed length.
The mix is written in shards of equally many slots; each shard draws how many of its
slots go to each source from a multinomial distribution with the target weights.  A
source numbers its slots over all shards, and slot n takes the n-th block of a
pseudorandom permutation of the source's blocks, starting over once all are used: no
block comes a third time before all have come twice.  Joining slots with blocks by
index gives the spans of documents that make up the mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import free_name, written

WORD = r"[^\x20\x09-\x0D]+"

# The plan of the mix has one row of numbers for each source, which every worker holds.
MOST_SOURCES = 2_000_000

# Slices of a source whose lengths are summed on their own.
SLICES = 256


def capped_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the sum of `sizes` by weight, with no share above `most` times its own
    size; what a full share can't take goes to the others by weight."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        closed = set(full or open_)
        open_ = [i for i in open_ if i not in closed]
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of `range(size)` puts each index.

    A four-round Feistel network permutes the next power of four; values outside
    the range go through it again until they fall inside."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = value[walking] >> half, value[walking] & mask
        for turn in range(1, 5):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        value[walking] = left << half | right
        walking = walking[value[walking] >= size]
    return value.astype(np.int64)


@dataclass
class Plan:
    """What the mix takes from each source; arrays follow the order of sources."""

    sources: list[str | None]
    sizes: list[int]
    targets: list[float]
    blocks: np.ndarray  # blocks the source has
    quota: np.ndarray  # slots it gets in the whole mix


def plan_mix(sizes: dict[str | None, int], weights: tuple[float, ...], most: int, block_words: int) -> Plan:
    """Targets and slots for each source.  Sources in code point order, null last,
    take the weights in turn."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    own = [sizes[s] for s in sources]
    targets = capped_targets(own, [weights[i % len(weights)] for i in range(len(own))], most)
    blocks = np.array([-(-n // block_words) for n in own], np.int64)
    quota = [min(round(t * b / n), most * b) if n else 0 for t, b, n in zip(targets, blocks.tolist(), own)]
    return Plan(sources, own, targets, blocks, np.array(quota, np.int64))


class Settlement:
    """Evens out what sources drew.  Draws scatter around the quotas; the slots that a
    source drew beyond its own go, in order, to the sources that drew too few."""

    def __init__(self, drawn: np.ndarray, quota: np.ndarray):
        self.drawn, self.quota = drawn, quota
        self.over = np.append(0, np.cumsum(np.maximum(drawn - quota, 0)))
        self.under = np.append(0, np.cumsum(np.maximum(quota - drawn, 0)))

    def __call__(self, source: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source and slot number for slots drawn by one source."""
        owner, number = np.full(len(slots), source), slots.copy()
        extra = slots >= self.quota[source]
        place = self.over[source] + slots[extra] - self.quota[source]
        owner[extra] = np.searchsorted(self.under[1:], place, side="right")
        number[extra] = self.drawn[owner[extra]] + place - self.under[owner[extra]]
        return owner, number


def words(text: str) -> Column:
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")


def content_mark(docs: DataFrame) -> Column:
    """Hash of a row's columns (without maps, which have no hash)."""
    return F.xxhash64(*(f"`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()))


def _pieces(sized: DataFrame, block_words: int) -> DataFrame:
    """The part of each document that lies in each block of its source.

    A document's place in its source is a running sum over one slice of the source
    plus the lengths of the slices before, so a source of any size is spread."""
    sliced = sized.where("size > 0").withColumn("slice", F.pmod("mark", F.lit(SLICES)))
    within = Window.partitionBy("number", "slice").orderBy("mark", "row")
    before = Window.partitionBy("number").orderBy("slice")
    slices = sliced.groupBy("number", "slice").agg(F.sum("size").alias("length"))
    slices = slices.select("number", "slice", (F.sum("length").over(before) - F.col("length")).alias("offset"))
    placed = (
        sliced.withColumn("inside", F.sum("size").over(within) - F.col("size"))
        .join(slices, ["number", "slice"]).withColumn("start", F.col("inside") + F.col("offset")))
    size = F.lit(block_words)
    return (
        placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))))
        .withColumn("first_word", F.greatest(F.col("block") * size - F.col("start"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * size - F.col("start"), "size") - F.col("first_word"))
        .select("number", "block", "row", "first_word", "n_words"))


def _slots(sized: DataFrame, plan: Plan, shard_slots: int, seed: int) -> DataFrame:
    """`shard`, `place` (order inside the shard), source `number`, `block` and
    `copy` (times the block came before) for every slot of the mix."""
    spark, quota, blocks = sized.sparkSession, plan.quota, plan.blocks
    total = int(quota.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slots = min(shard_slots, total - shard * shard_slots)
                counts = np.random.default_rng([seed, shard]).multinomial(slots, quota / total)
                drawn = np.flatnonzero(counts)
                yield pd.DataFrame({"shard": shard, "number": drawn, "slots": counts[drawn]})

    draws = written(spark.range(-(-total // shard_slots)).mapInPandas(draw, "shard long, number long, slots long"), "draws")
    drawn = np.zeros(len(quota), np.int64)
    for number, slots in draws.groupBy("number").agg(F.sum("slots")).collect():  # one row for each source
        drawn[number] = slots
    settled = spark.sparkContext.broadcast(Settlement(drawn, quota))  # a few numbers for each source

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for shard, number, slots, end in batch.itertuples(index=False):
                owner, slot = settled.value(number, np.arange(end - slots, end))
                block = np.empty(slots, np.int64)
                for one in np.unique(owner):
                    own, size = owner == one, int(blocks[one])
                    block[own] = permuted(slot[own] % size, size, seed * MOST_SOURCES + int(one))
                order = np.random.default_rng([seed, shard, number]).integers(0, 1 << 62, slots)
                found.append((np.full(slots, shard), order, owner, block, slot // blocks[owner]))
                held += slots
                if held >= 100_000:
                    yield filled(found)
                    found, held = [], 0
            if found:
                yield filled(found)

    def filled(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("shard", "place", "number", "block", "copy"), map(np.concatenate, zip(*found)))))

    # The running sums of a source end up in one task; its slots are filled by many.
    end = F.sum("slots").over(Window.partitionBy("number").orderBy("shard"))
    return draws.select("shard", "number", "slots", end.alias("end")).repartition("shard", "number").mapInPandas(
        fill, "shard long, place long, number long, block long, copy long")


def mix_spans(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block_words: int = 64,
              shard_slots: int = 8192, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The spans of documents that make up the mix, and the sizes behind it.

    `sized` is a stored table with a row number that tells rows apart (`row`), a hash
    of the row's content that orders them (`mark`), the `source` and the number of
    words (`size`).  Sources, in code point order with
    null last, take `weights` in turn and share the total number of words; a source
    gives at most `most` times its own words.  The first result has `shard`, `place`,
    `row`, `copy`, `first_word` and `n_words`; the second adds `source_size` and
    `target` to these.  Rows of size 0 give no span, repeated rows count each, no
    rows give no spans.  Equal rows and seed give the equal mix,
    however the rows are stored."""
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).limit(MOST_SOURCES + 1).collect())
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"the mix has weights for {MOST_SOURCES} sources at most")
    plan = plan_mix(sizes, weights, most, block_words)
    listed = sized.sparkSession.createDataFrame(
        list(zip(range(len(sizes)), plan.sources, plan.sizes, plan.targets)),
        "number long, named string, source_size long, target double")
    sized = sized.join(listed, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    # Both sides grow with the data, though what they are made from looks small.
    spans = _slots(sized, plan, shard_slots, seed).join(_pieces(sized, block_words).hint("merge"), ["number", "block"])
    return spans.select("shard", "place", "row", "copy", "first_word", "n_words"), sized.drop("number", "mark")


def words_taken(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """For each row of `docs`: key, words in the text (`size`), words in its source
    (`source_size`), words the mix takes from the source (`target`) and from this
    row (`taken`, repeats counted).  Settings as in `mix_spans`."""
    sized = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"), content_mark(docs).alias("mark"),
            F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), words(text).alias("size")), "sizes")
    spans, sizes = mix_spans(sized, **settings)
    taken = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The given spans (first word, number of words) of a text, in order.  Spans that
    touch keep the white space between them; others are set apart by a line break."""
    raw = text.encode()
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[np.frombuffer(raw, np.uint8)], [True]])))
    runs: list[list[int]] = []
    for first, words in sorted(spans):
        if runs and runs[-1][1] == first:
            runs[-1][1] += words
        else:
            runs.append([first, first + words])
    if runs == [[0, len(edges) // 2]]:
        return text
    return b"\n".join(raw[edges[2 * a] : edges[2 * b - 1]] for a, b in runs).decode()


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", **settings) -> DataFrame:
    """`docs` as the mix takes them, with the same columns.

    A document comes once for each time that the mix goes through its source; in
    the last, partial pass it keeps only the words of the blocks drawn.  Documents
    from which nothing is taken are left out.  Settings as in `mix_spans`."""
    row, cuts = free_name(docs.columns, "row"), free_name(docs.columns, "cuts")
    stored = written(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    sized = written(stored.select(F.col(row).alias("row"), content_mark(docs).alias("mark"), F.col(f"`{source}`").alias("source"), words(text).alias("size")), "sizes")
    spans = (
        mix_spans(sized, **settings)[0].groupBy("row", "copy")
        .agg(F.collect_list(F.struct("first_word", "n_words")).alias(cuts)).select(F.col("row").alias(row), cuts))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["first_word"], s["n_words"]) for s in own]) for t, own in zip(texts, spans)], dtype=object)

    return stored.join(spans, row).withColumn(text, cut(F.col(f"`{text}`"), F.col(cuts))).select(*(f"`{c}`" for c in docs.columns))
