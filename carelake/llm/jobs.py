"""Entry points that apply the corpus operators to whole tables.

Each takes `(spark, root)`, where `root` holds the tables as `<name>.parquet`,
and returns one row for each row of its table, with digests where the operator's
own output would be large.  Tokenizer files are read from the folder named by
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, html_text, language_mix, license_scan, mixing, phrase_index, quality_rules, simhash, token_alignment, topk_search, unigram_counts
from carelake.llm.common import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again:
    token count, digest of the packed ids and digest of the decoded text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word
    shingles, fingerprints linked at 3 or fewer differing bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), words=3, distance=3)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every vector
    whose id is divisible by 50, among all others.  Vectors that are null or hold
    null or non-finite components take no part."""
    rows = table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.integer_weights(F.col("embedding")).alias("weights"))
    return topk_search.top_k(rows, rows.where("id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed to weights 5, 2, 1
    and none gives more than three times its own words."""
    return mixing.words_taken(table(spark, root, "documents"), weights=(5, 2, 1), most=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a
    held-out fifth, with the share of the text that it covers."""
    return language_mix.identify_languages(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Places of licence phrases in every document and the licences it names."""
    found = license_scan.scan_licenses(table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("granted", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "reusable")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document in its best segmentation by piece scores."""
    pieces = unigram_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return unigram_counts.count_tokens(table(spark, root, "documents"), pieces)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is kept, given its own text and how
    often the documents of its source fail."""
    return quality_rules.judge_documents(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    found = html_text.extract_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of 10 benchmark words or more, and
    the benchmark items found."""
    index = phrase_index.index_texts(table(spark, root, "documents"))
    return phrase_index.find_passages(index, table(spark, root, "benchmark"), window=10).select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under two tokenizers, aligned by their bytes: counts, how
    common its links are in the whole corpus, and a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.align_tokenizers(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), groups=digest,
    ).withColumnRenamed("groups", "groups_sha256")
