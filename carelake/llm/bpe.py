"""Byte-pair encoding and decoding of whole texts.

Encoding works on prefixes.  The encoding of every prefix of a piece of text
ends in exactly one token, and dropping that token leaves the encoding of a
shorter prefix.  An automaton over the vocabulary lists the tokens that end at
each position; the one that may follow the last token of the prefix before it
is stored, and following the stored tokens back from the end gives the ids.
Time is linear in the text, also for pieces of 100,000 letters without a space.

Two tokens may stand side by side if no merge would have crossed the boundary
between them.  Undoing their own merges, latest first, gives every pair of
parts that ever touched there; the boundary holds if none of these pairs has a
merge of its own that was due earlier.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import Memo, free_name

# How byte-level vocabularies split text before any merge.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary (`tokenizers` JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        if spec["pre_tokenizer"].get("add_prefix_space") or not spec["pre_tokenizer"].get("use_regex", True):
            raise ValueError("a prefix space or another split pattern is not supported")
        alphabet, ids = byte_alphabet(), model["vocab"]
        self.text_of = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.text_of[i] = bytes(alphabet[c] for c in token)
        self.size = list(map(len, self.text_of))

        # Merge number of each token (0: a single byte), and the two parts it joins.
        self.rank = [0] * len(self.text_of)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for number, pair in enumerate(model["merges"], 1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            joined = ids[left + right]
            if joined in self.parts:
                raise ValueError("two merges make the same token")
            self.rank[joined], self.parts[joined] = number, (ids[left], ids[right])
            self.merge[ids[left], ids[right]] = number

        self.endings = ahocorasick.Automaton()
        reachable = {i for i, number in enumerate(self.rank) if not number and self.size[i] == 1}
        for i, (left, right) in self.parts.items():
            if left in reachable and right in reachable and self._apart(left, right, self.rank[i]):
                reachable.add(i)
        for i in reachable:
            self.endings.add_word(self.text_of[i].decode("latin-1"), i)
        self.endings.make_automaton()

        self.special = {}
        for token in spec.get("added_tokens") or ():
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError("added tokens that absorb their surroundings are not supported")
            self.special[token["content"]] = token["id"]
            self.text_of += [b""] * (token["id"] + 1 - len(self.text_of))
            self.text_of[token["id"]] = token["content"].encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.split = regex.compile(SPLIT_PATTERN)
        self.packed = Memo(lambda piece: np.array(self.encode_piece(piece), "<u4").tobytes())
        self.words = Memo(self._word)
        self.pairs: dict[int, bool] = {}

    def _apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge crosses from `left` to `right` earlier than merge `before`."""
        rank, merge = self.rank, self.merge
        while True:
            if merge.get((left, right), before) < before:
                return False
            if rank[left] > rank[right]:
                # A crossing merge of the same number lies further right and comes later.
                before, left = rank[left], self.parts[left][1]
            elif rank[right]:
                # Here it lies further left and comes first.
                before, right = rank[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece of the split pattern."""
        raw = piece.encode().decode("latin-1")
        size, pairs = self.size, self.pairs
        last = [-1] * (len(raw) + 1)  # last token of the prefix that ends here
        for end, token in self.endings.iter(raw):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size[token]
            if start:
                pair = last[start] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= 400_000:
                        pairs.clear()
                    fits = pairs[pair] = self._apart(last[start], token)
                if not fits:
                    continue
            last[end] = token
        ids, end = [], len(raw)
        while end:
            ids.append(last[end])
            end -= size[last[end]]
        return ids[::-1]

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.split.findall(text)))

    def _word(self, word: str) -> bytes | None:
        """Ids of a word with the space before it; None if white space ends it,
        since the split pattern joins such runs with the space that follows."""
        return None if not word or word[-1].isspace() else self._pieces(f" {word}")

    def _plain(self, text: str) -> bytes:
        """Ids of text without added tokens, word by word where that is exact."""
        first, *words = text.split(" ")
        if not words:
            return self._pieces(text)
        last = words.pop()
        found = [self.words[w] for w in words]
        if None in found or first[-1:].isspace():
            return self._pieces(text)
        return b"".join([self._pieces(first), *found, self._pieces(f" {last}")])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self.cut:
            return self._plain(text)
        parts = self.cut.split(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if k % 2 else self._plain(part) for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """`docs` with `token_ids` (packed ids), `n_tokens` and the `decoded` text added.

    `vocabulary` is the path of the vocabulary file, read once by the caller's
    process; executors get its content, whose size does not depend on the data.
    A null text counts as empty and gives no ids and an empty decoded text.
    Columns of those three names are replaced; all others pass through, and
    repeated rows stay."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("token_ids binary, decoded string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        run = codec(definition.value)
        ids = [run.encode(t or "") for t in texts]
        return pd.DataFrame({"token_ids": ids, "decoded": list(map(run.decode, ids))}, dtype=object)

    coded = free_name(docs.columns, "coded")
    return (
        docs.withColumn(coded, round_trip(F.col(f"`{text}`")))
        .withColumns({
            "token_ids": F.col(f"{coded}.token_ids"),
            "n_tokens": (F.length(f"{coded}.token_ids") / 4).cast("long"),
            "decoded": F.col(f"{coded}.decoded")})
        .drop(coded)
    )
