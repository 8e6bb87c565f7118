"""Align the tokens of two tokenizers over the same texts.

A byte-level vocabulary (A) and a SentencePiece model (B) cut the same bytes in
different places.  All texts of a batch are merged in lockstep: one pair of vectors
holds the current A token and B token of every text, each step links the two and moves
on whichever ends first, and texts that are finished leave the vectors.  Where both end
together, a group of tokens is complete.  Long texts enter as several lanes that start
where both tokenizers cut, so the steps of a batch stay few whatever its longest text.

How often two ids are linked in the whole corpus shows which tokens correspond; these
counts are shuffled by id pair, and only those a block of texts needs return to it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.bpe import SPLIT_PATTERN, BytePairCodec, byte_alphabet
from carelake.llm.common import text_blocks, written

# Characters of text merged at once, and tokens after which a long text gets another lane.
BLOCK_CHARS = 2_000_000
LANE_TOKENS = 2048

# Characters of units whose pieces are remembered.
UNIT_CHARS = 8_000_000

# No piece holds a line break, or a space after another character, so merges stay inside these.
UNIT = re.compile(r"\n[^ \n]*| +[^ \n]*")

LONG_SPACE = re.compile(r"\s{2000}")


class TokenPair:
    """Both tokenizers, with the byte length of every token."""

    def __init__(self, vocabulary: str, pieces: bytes):
        model, letters = json.loads(vocabulary)["model"], byte_alphabet()
        ranks = {bytes(map(letters.get, token)): i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("ids that don't follow the order of merges are not supported")
        self.vocabulary = vocabulary
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("\n" in name or "▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that go on after a space or line break are not supported")
        self.piece_bytes = [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]
        size_of = {i: len(token) for token, i in ranks.items()}
        self.sizes = np.array([size_of.get(i, 0) for i in range(max(size_of) + 1)]), np.array(list(map(len, self.piece_bytes)))
        self.units: dict[str, bytes | None] = {}
        self.unit_chars = 0

    @cached_property
    def careful(self) -> BytePairCodec:
        """An encoder with the same results that no run of white space is too long for."""
        codec = BytePairCodec(self.vocabulary)
        codec.cut = None  # strings of special tokens are plain text here
        return codec

    def _byte_level(self, text: str) -> bytes:
        if LONG_SPACE.search(text):
            return self.careful.encode(text)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def _learn(self, units: list[str]) -> None:
        """Store the packed piece ids of units; None for those they don't give back."""
        texts = [f"\n{unit}" for unit in units]
        for unit, ids in zip(units, self.pieces.encode(texts, num_threads=1)):
            del ids[:2]  # the space put first and the line break
            exact = b"".join(map(self.piece_bytes.__getitem__, ids)) == unit.encode()
            self.units[unit] = array("I", ids).tobytes() if exact else None
            self.unit_chars += len(unit)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of a text under both tokenizers, a space put before it; none
        for an empty text or one that the pieces cannot give back."""
        if not text:
            return b"", b""
        if self.unit_chars > UNIT_CHARS:
            self.units.clear()
            self.unit_chars = 0
        units = UNIT.findall(f" {text}")
        if new := [unit for unit in set(units) if unit not in self.units]:
            self._learn(new)
        coded = list(map(self.units.__getitem__, units))
        return (b"", b"") if None in coded else (self._byte_level(f" {text}"), b"".join(coded))


@lru_cache(maxsize=1)
def token_pair(vocabulary: str, pieces: bytes) -> TokenPair:
    return TokenPair(vocabulary, pieces)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First A and B token of every lane: those of each text (`firsts`, its first A
    token) and, every LANE_TOKENS tokens, those after the next end that both share."""
    last = np.arange(LANE_TOKENS - 1, len(ends_a) - 1, LANE_TOKENS)
    other = np.searchsorted(ends_b, ends_a[last])
    while (apart := ends_b[other] != ends_a[last]).any():
        last[apart] += 1
        other[apart] = np.searchsorted(ends_b, ends_a[last[apart]])
    starts = np.unique(np.concatenate([firsts, last + 1]))
    starts = starts[starts < len(ends_a)]
    before = np.where(starts > 0, ends_a[starts - 1], 0)
    return starts, np.searchsorted(ends_b, before, "right")


def merge(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens whose bytes overlap, as A and B token numbers, and for each
    link whether both tokens end there.  `ends_*` are running byte ends over all texts."""
    a, b = lanes(ends_a, ends_b, firsts)
    stop = np.append(a[1:], len(ends_a))
    found = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        for column, values in zip(found, (a, b, end_a == end_b)):
            column.append(values)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(c) if c else np.empty(0, np.int64) for c in found)


@lru_cache(maxsize=4)
def printed(size: int, mark: str) -> np.ndarray:
    """Decimal ids below `size`, each followed by `mark`."""
    return np.char.add(np.arange(size).astype(f"S{len(str(size))}"), mark.encode())


def group_texts(ids_a, ids_b, cut_a, cut_b, sizes, n_tokens) -> list[str]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`, in order.  `cut_*` are the last tokens
    of the groups, `n_tokens` the tokens of each text on both sides."""
    parts = []
    for ids, cut, size, mark in ((ids_a, cut_a, sizes[0], "|"), (ids_b, cut_b, sizes[1], ";")):
        text = printed(size, ",")[ids]
        text[cut] = printed(size, mark)[ids[cut]]
        parts.append(text)
    # A group's A tokens stand after all B tokens of the groups before it, and so on.
    group_a = np.searchsorted(cut_a, np.arange(len(ids_a)))
    group_b = np.searchsorted(cut_b, np.arange(len(ids_b)))
    whole = np.empty(len(ids_a) + len(ids_b), np.result_type(*parts))
    whole[np.arange(len(ids_a)) + np.append(0, cut_b + 1)[group_a]] = parts[0]
    whole[np.arange(len(ids_b)) + cut_a[group_b] + 1] = parts[1]
    length = np.char.str_len(whole)
    letters = whole.view(np.uint8)
    letters = letters[letters != 0].tobytes().decode("ascii")
    ends = np.append(0, np.cumsum(length))[np.cumsum(n_tokens)].tolist()
    return [letters[start:end - 1] if end > start else "" for start, end in zip([0, *ends], ends)]


def align_texts(texts: list[str | None], tokens: TokenPair) -> dict[str, list]:
    """Counts, groups and linked id pairs of each text."""
    coded = [tokens.encode(text) for text in texts]
    ids_a, ids_b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*coded))
    n_a, n_b = (np.array([len(ids) // 4 for ids in side]) for side in zip(*coded))
    doc_a = np.repeat(np.arange(len(texts)), n_a)
    ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(tokens.sizes, (ids_a, ids_b)))
    a, b, cut = merge(ends_a, ends_b, (np.cumsum(n_a) - n_a)[n_a > 0])
    cut_a, cut_b = np.sort(a[cut.astype(bool)]), np.sort(b[cut.astype(bool)])
    size_a, size_b = map(len, tokens.sizes)
    pair, times = np.unique((doc_a[a] * size_a + ids_a[a]) * size_b + ids_b[b], return_counts=True)
    doc, pair = np.divmod(pair, size_a * size_b)
    total, where = np.unique(pair, return_inverse=True)
    links = np.bincount(where, times).astype(np.int64)
    at = np.searchsorted(doc, np.arange(1, len(texts)))
    return {
        "n_a": n_a, "n_b": n_b,
        "n_groups": np.bincount(doc_a[cut_a], minlength=len(texts)),
        "n_links": np.bincount(doc_a[a], minlength=len(texts)),
        "groups": group_texts(ids_a, ids_b, cut_a, cut_b, (size_a, size_b), n_a + n_b),
        "pairs": [p.tobytes() for p in np.split(pair, at)],
        "times": [t.astype("<u4").tobytes() for t in np.split(times, at)],
        # The first text of a block carries the totals of the whole block.
        "totals": [[
            {"pair": p, "piece": p % size_b, "links": n} for p, n in zip(total.tolist(), links.tolist())]] + [None] * (len(texts) - 1)}


FIELDS = {
    "block": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups": pa.string(), "pairs": pa.binary(), "times": pa.binary(),
    "totals": pa.list_(pa.struct({"pair": pa.int64(), "piece": pa.int64(), "links": pa.int64()}))}
ALIGNED = (
    "block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs binary, times binary, totals array<struct<pair: long, piece: long, links: long>>")


def count_links(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one block with the corpus-wide counts of their links."""
    counts = counts.sort_by("pair")
    known, links, best = (counts[c].to_numpy() for c in ("pair", "links", "best"))
    sums, bests = [], []
    for pairs, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist()):
        at, times = np.searchsorted(known, np.frombuffer(pairs, np.int64)), np.frombuffer(times, "<u4").astype(np.int64)
        sums.append(int((links[at] * times).sum()))
        bests.append(int((best[at] * times).sum()))
    kept = texts.drop_columns(["block", "pairs", "times"])
    return kept.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align_tokenizers(
        docs: DataFrame, vocabulary: str, pieces: str, key: str = "doc_id", text: str = "text",
        groups: Column | None = None) -> DataFrame:
    """One row per row of `docs`, with the tokens of both tokenizers aligned.

    `vocabulary` is the path of a byte-level `tokenizers` JSON file (A), `pieces` that of
    a SentencePiece model (B).  Returns the key column and

    * `n_a`, `n_b`: tokens; `n_groups`: groups that end where both tokenizers cut;
      `n_links`: pairs of tokens whose bytes overlap,
    * `n_best`: links to the A id that the B id is linked with most often in all texts,
      ties included; `count_sum`: corpus-wide counts of the text's links, added up,
    * `groups`: the groups as `a1,a2|b1;a3|b2,b3`, or what the expression `groups` makes
      of that column, such as a digest.

    Null and empty texts, and texts that the pieces cannot give back byte by byte (those
    with U+2581), have zeros and empty groups.  Very long texts are merged in several
    lanes; memory grows with the longest text.  Repeated rows each count.  Other columns
    of `docs` are not read, so their names don't matter; an empty table gives no rows."""
    with open(vocabulary, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(*files.value)
        for block, keys, texts in text_blocks(batches, BLOCK_CHARS):
            found = {"block": [block] * len(texts)} | align_texts(texts, tokens)
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(found[name], kind) for name, kind in FIELDS.items())], ["key", *FIELDS])

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    aligned = source.mapInArrow(align, StructType([source.schema["key"], *StructType.fromDDL(ALIGNED)]))
    if groups is not None:
        aligned = aligned.withColumn("groups", groups)
    aligned = written(aligned, "aligned")

    in_block = aligned.where("totals is not null").select("block", F.inline("totals"))
    links = written(in_block.groupBy("pair", "piece").agg(F.sum("links").alias("links")), "links")
    most = links.groupBy("piece").agg(F.max("links").alias("most"))
    counts = links.join(most, "piece").select("pair", "links", (F.col("links") == F.col("most")).cast("int").alias("best"))
    returned = in_block.select(F.col("block").alias("home"), "pair").join(counts, "pair")
    texts = aligned.drop("totals")
    kept = [f for f in texts.schema if f.name not in ("block", "pairs", "times")]
    result = StructType([*kept, *StructType.fromDDL("n_best long, count_sum long")])
    return (
        texts.groupBy("block").cogroup(returned.groupBy("home")).applyInArrow(count_links, result)
        .withColumnRenamed("key", key))

