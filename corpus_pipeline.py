"""Prepare a document corpus for language-model training.

`run` takes the table `documents` through the stages in order: drop documents that
fail the quality rules or come from failing sources, drop those without a readable
language, keep one of each group of near-duplicates, mix sources to target weights,
and encode the texts.  Each stage is a function of the session, the documents so far
and the folder of tables; its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, language_mix, mixing, quality_rules, simhash
from carelake.llm.common import free_name, table, written
from carelake.llm.jobs import tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and whose source is not rejected."""
    return quality_rules.keep_good_documents(docs)


def drop_unreadable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one or more of the languages learned from `lang`: those whose
    letters the best mixture of languages explains better than chance.  Without any
    labelled text there is nothing to judge by, and all stay."""
    model = language_mix.learn_languages(docs)
    if not model.languages:
        return docs
    shares = language_mix.language_shares(model)
    found = free_name(docs.columns, "language")
    named = docs.withColumn(found, shares(F.col("text")))
    return named.where(F.col(f"{found}.fit") > language_mix.CHANCE).select(*(f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as the mix of sources takes them: some repeated, some cut."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token ids of every document, and whether decoding gives its text back."""
    coded = bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("round_trip"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language identification", drop_unreadable),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus made from the table `documents` in the folder `root`."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
