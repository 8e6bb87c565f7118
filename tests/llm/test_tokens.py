"""Encoding, decoding and counting agree with the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from carelake.llm.bpe import codec, encode_texts
from carelake.llm.unigram_counts import UnigramCounter, count_tokens, read_pieces

PARTS = ["the", " of", " ", "  ", "\n", "\t ", "a", "é", "漢", "😀", "'s", "12", "!", " ", "　", "\x1c", "<|endoftext|>", "tion"]


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def ids(library, text):
    return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_encoding_equals_library(library, vocabulary):
    own, draw = codec(open(vocabulary, encoding="utf-8").read()), random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 4000, "abcab" * 900, " " * 3000, "haha" * 700]
    for text in texts:
        assert own.encode(text) == ids(library, text), repr(text)
        assert own.decode(own.encode(text)) == text


def test_encode_texts_on_odd_rows(odd_docs, no_docs, library, vocabulary):
    rows = encode_texts(odd_docs, vocabulary).collect()
    assert len(rows) == 9 and rows[0]["row"] == 7 and rows[0]["coded"] == 1
    for r in rows:
        assert bytes(r.token_ids) == ids(library, r.text or "") and r.decoded == (r.text or "")
        assert r.n_tokens == len(r.token_ids) / 4
    assert encode_texts(no_docs, vocabulary).count() == 0


def unigram(pieces, by_byte=False):
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, by_byte))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    return library


TIES = [("a", -1.0), ("b", -1.5), ("ab", -2.5), ("ba", -2.0), ("▁", -1.0), ("▁a", -2.0), ("aa", -2.0)]


@pytest.mark.parametrize("pieces", [TIES, [*TIES, ("b▁a", -3.0)]])
def test_counts_with_ties_and_unknown_characters(pieces):
    own, library, draw = UnigramCounter(pieces), unigram(pieces), random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choices("aab bxy", k=draw.randint(1, 14))).lstrip()
        assert own.count(text) == len(library.encode(text).ids), text


def test_counts_with_public_pieces(odd_docs, no_docs):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = unigram(pieces, by_byte=True)
    for row, text in zip(count_tokens(odd_docs, pieces).collect(), [r.text for r in odd_docs.collect()]):
        if not (text or "").startswith(" "):
            assert row.n_tokens == len(library.encode(text or "").ids)
    assert count_tokens(no_docs, pieces).count() == 0
