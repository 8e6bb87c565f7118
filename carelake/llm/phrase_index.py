"""Find benchmark passages in a corpus through a positional inverted index.

`index_texts` writes, for every block of documents, the places of each word.  The index
is built once and serves any number of benchmarks.  `find_passages` takes each window of
consecutive benchmark words from its rarest word: only blocks that hold this word see the
item at all, and there the places of the other words, moved back by their offsets, are
intersected from the rarest on.  With some slack the same step finds windows whose words
stand near, not exactly at, their places.

The corpus is never shuffled; only the places of words that the benchmark has leave the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.common import text_blocks, written

# Characters of text in one block of the index, and benchmark words searched for at once.
BLOCK_CHARS = 8_000_000
ITEM_WORDS = 2_000_000

# Empty places between documents; more than any slack, so no window spans two of them.
GAP = 64

# Words are runs of 0-9, a-z and everything beyond ASCII; A-Z count as a-z.
CAPITALS, SMALL = (bytes(range(first, first + 26)).decode() for first in b"Aa")
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_BYTES = bytes(
    c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).translate(bytes.maketrans(CAPITALS.encode(), SMALL.encode())))


def index_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of `docs`, written under the shared folder.

    It has one row per document (`block`, `key`, `first`: its first place in the block,
    `n_words`) and one per word of a block (`block`, `word`, `places`: packed 32-bit
    numbers, ascending).  Null texts have no words; rows that repeat are indexed each."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, texts in text_blocks(batches, BLOCK_CHARS):
            words = [(t or "").encode().translate(WORD_BYTES).split() for t in texts]
            counts = np.array(list(map(len, words)))
            first = np.cumsum(counts + GAP) - counts
            yield batch(
                block, key=keys, first=pa.array(first, pa.int32()), n_words=pa.array(counts, pa.int64()))
            coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
            codes = coded.indices.to_numpy()
            places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(codes))
            ends = np.append(0, np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))) * 4
            packed = places[np.argsort(codes, kind="stable")].astype("<i4")
            yield batch(
                block, word=coded.dictionary.cast(pa.string()),
                places=pa.Array.from_buffers(pa.binary(), len(coded.dictionary), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(packed)]))

    def batch(block: int, **columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns["block"] = pa.array(np.full(size, block), pa.int64())
        return pa.RecordBatch.from_pydict({f.name: columns.get(f.name, pa.nulls(size, f.type)) for f in schema})

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = source.select("key").limit(0).toArrow().schema
    for name, kind in {"block": pa.int64(), "first": pa.int32(), "n_words": pa.int64(), "word": pa.string(), "places": pa.binary()}.items():
        schema = schema.append(pa.field(name, kind))
    fields = StructType.fromDDL("block long, first int, n_words long, word string, places binary")
    return written(source.mapInArrow(postings, StructType([source.schema["key"], *fields])), "index")


def occurrences(places: list[np.ndarray], slack: int = 0) -> np.ndarray:
    """Where a window starts whose k-th word has the places `places[k]`: its first word
    stands there, each other word at most `slack` places from its own.  The lists are
    intersected from the rarest word on."""
    rarest, *others = sorted(range(len(places)), key=lambda k: len(places[k]))
    around = np.arange(-slack, slack + 1) if rarest else np.zeros(1, np.int64)
    starts = np.unique((places[rarest] - rarest)[:, None] + around)
    for k in others:
        if not len(starts):
            break
        free = slack if k else 0
        at = np.searchsorted(places[k], starts + (k - free))
        nearest = places[k][np.minimum(at, len(places[k]) - 1)]
        starts = starts[(at < len(places[k])) & (nearest <= starts + (k + free))]
    return starts


def search_block(index: pd.DataFrame, items: pd.DataFrame, window: int, slack: int) -> pd.DataFrame:
    """The items found in each document of one block, with the starts of exact windows."""
    is_doc = index["word"].isna().to_numpy()
    first = np.sort(index["first"].to_numpy()[is_doc].astype(np.int64))
    places = {w: np.frombuffer(p, "<i4").astype(np.int64) for w, p in zip(index["word"][~is_doc], index["places"][~is_doc])}
    found = []
    for item, words in zip(items["item"], items["words"]):
        own, size = [places.get(w) for w in words], min(window, len(words))
        windows = [w for w in (own[k:k + size] for k in range(len(own) - size + 1)) if all(p is not None for p in w)]
        if not windows:
            continue
        exact = np.unique(np.concatenate([occurrences(w) for w in windows]))
        near = np.unique(np.concatenate([exact, *(occurrences(w, slack) for w in windows if slack)]))
        docs, begins = np.unique(np.searchsorted(first, near, "right") - 1, return_index=True)
        for doc, starts in zip(docs.tolist(), np.split(near, begins[1:])):
            found.append((index["block"].iloc[0], first[doc], item, size, starts[np.isin(starts, exact)]))
    return pd.DataFrame(found, columns=["block", "first", "item", "size", "starts"])


def find_passages(
        index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text",
        window: int = 10, slack: int = 2) -> DataFrame:
    """Benchmark items found in each indexed document: one row per document.

    A window is `window` consecutive words of an item; an item of fewer words is one
    window, one without words none.  Returns `key`, `n_words` and

    * `n_hit`: the document's words inside any exact occurrence of a window,
    * `items`: ids, as text, of the items with such an occurrence, sorted,
    * `near_items`: the same for windows whose words after the first each stand at most
      `slack` places from where the phrase has them; exact ones are among them.

    Items with a null id or text take no part; of repeated ids, each text counts.  With no
    items or no documents found, counts are zero and lists empty."""
    if not 0 <= slack < GAP:
        raise ValueError(f"slack must be from 0 to {GAP - 1}")
    words = F.filter(F.split(F.translate(F.col(f"`{text}`"), CAPITALS, SMALL), SEPARATORS), lambda w: w != "")
    items = written(
        items.where(F.col(f"`{key}`").isNotNull()).select(F.col(f"`{key}`").cast("string").alias("item"), words.alias("words"))
        .where("size(words) > 0").distinct(), "items")
    parts = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // ITEM_WORDS) or 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts)).cast("int"))

    asked = items.select(F.explode("words").alias("word")).distinct()
    postings = written(index.where("word is not null").join(asked, "word", "left_semi"), "postings")
    counts = postings.groupBy("word").agg(F.sum(F.length("places")).alias("n"))

    # The rarest word of every window; windows with a word that no document has are out.
    sized = (
        items.select("item", "words", "part", F.posexplode("words").alias("at", "word")).join(counts, "word", "left")
        .groupBy("item", "words", "part").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("sizes")))
    size = F.least(F.size("words"), F.lit(window))
    windows = sized.select("item", "words", "part", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1),
        lambda k: F.array_min(F.transform(F.slice("sizes", k, size), lambda s: F.struct(s["n"].alias("n"), s["word"].alias("word")))))).alias("rarest"))
    rarest = windows.where("rarest.n > 0").select("item", "words", "part", F.col("rarest.word").alias("word")).distinct()
    sent = rarest.join(postings.select("word", F.col("block").alias("home")), "word").select("home", "part", "item", "words").distinct()

    documents = index.where("word is null")
    places = documents.select("block", "first", "word", "places").unionByName(postings.select("block", "first", "word", "places"))
    places = places.withColumn("of", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = places.groupBy("block", "of").cogroup(sent.groupBy("home", "part")).applyInPandas(
        lambda a, b: search_block(a, b, window, slack),
        "block long, first int, item string, size int, starts array<int>")
    exact = F.when(F.size("starts") > 0, F.col("item"))
    merged = found.groupBy("block", "first").agg(
        F.array_sort(F.collect_set(exact)).alias("items"), F.array_sort(F.collect_set("item")).alias("near_items"),
        F.array_sort(F.flatten(F.collect_list(F.transform(
            "starts", lambda s: F.struct(s.alias("start"), (s + F.col("size")).alias("end")))))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["upto"], s["end"]).alias("upto"),
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["upto"], s["start"]))).alias("n")),
        lambda seen: seen["n"])
    hits = merged.select("block", "first", covered.alias("n_hit"), "items", "near_items")
    none = F.array().cast("array<string>")
    return documents.select("block", "first", "key", "n_words").join(hits, ["block", "first"], "left").select(
        "key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *(F.coalesce(c, none).alias(c) for c in ("items", "near_items")))
