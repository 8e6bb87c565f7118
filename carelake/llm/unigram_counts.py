"""Token counts under a unigram vocabulary, without making the tokens.

The best segmentation of a text has the highest sum of piece scores.  An automaton
lists the vocabulary pieces that end at each position; for every prefix only the
best score and its number of pieces are carried on.  Among equal scores the longest
last piece wins, as in the tokenizers that use such vocabularies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import Memo

# Stands for a space in pieces.
SPACE = "▁"

# How far below the lowest piece an unknown character scores.
UNKNOWN = 10.0


class UnigramCounter:
    """Counts the pieces of texts for one vocabulary of (piece, score).

    Characters that no piece covers count one for each UTF-8 byte if the vocabulary
    has a piece for every byte (`<0x00>` to `<0xFF>`), else one for each run."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        pieces = dict(pieces)
        by_byte = {f"<0x{b:02X}>" for b in range(256)}
        self.by_byte = by_byte <= pieces.keys()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN
        self.endings = ahocorasick.Automaton()
        for piece, score in pieces.items():
            if piece and piece not in by_byte:
                self.endings.add_word(piece, (len(piece), score))
        if len(self.endings):
            self.endings.make_automaton()
        # Without a piece that has a space after a letter, no piece spans two words.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = Memo(lambda word: self.pieces(f"{SPACE}{word.replace(' ', SPACE)}"))

    def pieces(self, text: str) -> int:
        """Pieces in the best segmentation of a text whose spaces are already marked."""
        score, count, tail = [0.0], [0], [False]  # tail: the prefix ends in an unknown character
        matches = self.endings.iter(text) if len(self.endings) else iter(())
        end, (size, own) = next(matches, (len(text), (0, 0.0)))
        for here, character in enumerate(text):
            best, pieces, known = None, 0, False
            while end == here:
                start = here + 1 - size
                if best is None or score[start] + own > best:
                    best, pieces = score[start] + own, count[start] + 1
                known = known or size == 1
                end, (size, own) = next(matches, (len(text), (0, 0.0)))
            unknown = not known and (best is None or score[here] + self.unknown > best)
            if unknown:
                best = score[here] + self.unknown
                pieces = count[here] + (len(character.encode()) if self.by_byte else not tail[here])
            score.append(best)
            count.append(pieces)
            tail.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, which gets a space put before it; 0 if it is empty."""
        if not text:
            return 0
        if not self.by_word:
            return self.pieces(SPACE + text.replace(" ", SPACE))
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # further spaces belong to the word after them
            words = [run[1:] for run in re.findall(" +[^ ]*", " " + " ".join(words))]
        return sum(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(pieces)


def read_pieces(model: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a sentencepiece model file, without control symbols."""
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=model)
    return tuple(
        (file.id_to_piece(i), file.get_score(i)) for i in range(file.get_piece_size())
        if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i)))


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and `n_tokens` for every row of `docs`; 0 for a null or empty text.

    `pieces` goes to every executor; its size is that of the vocabulary.  Repeated
    rows each give a row; an empty table gives none."""
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        count = counter(sent.value).count
        return pd.Series([count(t or "") for t in texts], dtype="int64")

    return docs.select(F.col(f"`{key}`"), run(F.col(f"`{text}`")).alias("n_tokens"))
