"""Passages found through the index against a scan of every document."""

import random
import re

from carelake.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def scan(docs, items, window, slack):
    """Every window tried at every word of every document."""
    found = []
    for key, text in docs:
        own, hit, exact, near = words(text), set(), set(), set()
        for item, passage in items:
            passage = words(passage) if item is not None else []
            size = min(window, len(passage))
            for k in range(len(passage) - size + 1 if size else 0):
                part = passage[k:k + size]
                for start in range(len(own)):
                    if own[start:start + size] == part:
                        hit.update(range(start, start + size))
                        exact.add(str(item))
                    if own[start] == part[0] and all(w in own[max(start + j - slack, 0):start + j + slack + 1] for j, w in enumerate(part)):
                        near.add(str(item))
        found.append((key, len(own), len(hit), sorted(exact), near))
    return found


def test_passages_equal_a_scan(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 2_000)
    monkeypatch.setattr(phrase_index, "ITEM_WORDS", 100)
    draw = random.Random(5)
    vocabulary = ["the", "of", "and", "Zürich", "x1", "ÉTÉ", "été", "日本", "rare", "odd"]
    sentence = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, [9, 6, 5, 1, 1, 1, 1, 1, 1, 1], k=n))
    items = [(i, sentence(draw.randint(1, 14))) for i in range(30)] + [(30, None), (31, " .. "), (None, "the of"), (3, "rare odd rare"), (3, "rare odd rare")]
    docs = [(i, sentence(draw.randint(0, 120))) for i in range(60)]
    docs += [(100 + i, f"{sentence(5)}; {items[i][1].upper()} {sentence(5)}") for i in range(10)] + [(200, None), (201, ""), (0, docs[0][1]), (None, docs[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as first", "2 as word").repartition(3)
    index = phrase_index.index_texts(table)
    found = phrase_index.find_passages(index, spark.createDataFrame(items, "item_id long, text string"), window=5, slack=1)
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted(((r.key, r.n_words, r.n_hit, r["items"], set(r.near_items)) for r in found.collect()), key=order)
    assert got == sorted(scan(docs, items, 5, 1), key=order)


def test_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "w0 w1 w2")], "item_id long, text string")
    assert phrase_index.find_passages(phrase_index.index_texts(no_docs), items).count() == 0
    index = phrase_index.index_texts(odd_docs)
    assert {r.n_hit for r in phrase_index.find_passages(index, items.limit(0)).collect()} == {0}
    assert [r.key for r in phrase_index.find_passages(index, items).where("n_hit = 3").orderBy("key").collect()] == [1, 2, 2]
