"""Aligned tokens against both tokenizer libraries and a plain merge in Python."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from carelake.llm import token_alignment
from carelake.llm.bpe import byte_alphabet


@pytest.fixture(scope="module")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(rows, vocabulary, pieces):
    """Every text's tokens by the libraries, links and groups by comparing byte ranges."""
    a_model = tokenizers.Tokenizer.from_file(vocabulary)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    letters = {c: bytes([b]) for c, b in byte_alphabet().items()}
    found = []
    for key, text in rows:
        a = b = []
        if text:
            a = [(i, b"".join(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids]
            b = [
                (i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
                for i in b_model.encode(text)]
            if b"".join(t for _, t in a) != f" {text}".encode() or b"".join(t for _, t in b) != f" {text}".encode():
                a = b = []
        ends = [np.cumsum([0, *(len(t) for _, t in side)]).tolist() for side in (a, b)]
        links = [
            (a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
            if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = ";".join(
            "|".join(",".join(str(t[0]) for t, e in zip(side, end[1:]) if start < e <= stop) for side, end in zip((a, b), ends))
            for start, stop in zip(shared, shared[1:]))
        found.append((key, len(a), len(b), max(len(shared) - 1, 0), groups, links))
    count = Counter(link for row in found for link in row[-1])
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return [
        (key, n_a, n_b, n_groups, len(links), groups, sum(count[link] == most[link[1]] for link in links), sum(count[link] for link in links))
        for key, n_a, n_b, n_groups, groups, links in found]


def test_alignment_equals_a_plain_merge(spark, vocabulary, pieces, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 300)
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", 7)
    draw = random.Random(3)
    parts = ["hello", " ", "  ", "\n", "\n\n ", "Übergrößen", "日本語", "the ", "ing", "<|endoftext|>", "<s>", "don't", "\t", "1234", "🙂", "\0", "\r\n", " "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(60)]
    rows = list(enumerate(texts + [None, "", " ", "\n", "a▁b", texts[0], texts[0], "a" + " " * 2500 + "b"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as pairs", "3 as key").repartition(3)
    found = token_alignment.align_tokenizers(docs, vocabulary, pieces)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted(map(tuple, found.select(*columns).collect())) == plain_alignment(rows, vocabulary, pieces)


def test_odd_tables(odd_docs, no_docs, vocabulary, pieces):
    rows = token_alignment.align_tokenizers(odd_docs, vocabulary, pieces).collect()
    assert len(rows) == 9 and sum(r.doc_id is None for r in rows) == 1
    assert all((r.n_links == 0) == (r.doc_id in (3, 4)) == (r.groups == "") for r in rows)
    assert token_alignment.align_tokenizers(no_docs, vocabulary, pieces).count() == 0
