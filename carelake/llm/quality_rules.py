"""Quality rules for documents and for the hosts they come from.

Each document is held against a few rules.  The share of a host's documents that fail
any of them tells what the host is worth, but says little for a host with few
documents.  A beta distribution fitted to the failure rates of all hosts therefore
serves as prior, and pulls each rate towards the common one, the more so the fewer
documents there are.  Hosts whose shrunk rate stays above a limit are rejected with
all their documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import free_name, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a window of three found twice or more in it.

    Windows are compared by 64-bit hash.  Most texts repeat none, which a count of
    distinct hashes shows.  For the others, equal windows become neighbours when
    sorted by hash, which takes n log n steps for n words."""

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))

    def again(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))

        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = F.array_sort(F.transform(bound(ordered, again), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        total = F.aggregate(
            places, start,
            lambda done, at: F.struct((done["words"] + F.least(at - done["last"], F.lit(3))).alias("words"), at.alias("last")),
            lambda done: done["words"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    last = F.size(words) - 2
    return F.when(last >= 2, bound(F.transform(F.sequence(F.lit(1), last), window), covered)).otherwise(0)


def document_rules(text: Column) -> Column:
    """Measures of a text as a struct; a null text has no words.

    `n_words`, `word_chars` (characters in words), `n_repeat_words` (words in windows
    of three found again in the text), `n_symbols`, `n_lines` and `n_dup_lines`
    (lines with a word, and those equal to an earlier one)."""
    whole = F.coalesce(text, F.lit(""))
    by_word = bound(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("characters"), repeated_words(words).alias("repeated")))
    by_line = bound(F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.struct(
        F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated")))
    return bound(F.struct(by_word.alias("words"), by_line.alias("lines")), lambda found: F.struct(
        found["words"]["n"].cast("long").alias("n_words"),
        found["words"]["characters"].cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        found["lines"]["n"].cast("long").alias("n_lines"),
        found["lines"]["repeated"].cast("long").alias("n_dup_lines"),
        found["words"]["repeated"].cast("long").alias("n_repeat_words")))


# A text of under 50 words, or with over half of its words in repeated windows.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

# What counts against a host: a base rule failed, over a tenth of the characters in
# words are symbols, or over 30 % of the lines are repeats.
ANY_FAILED = f"{BASE_FAILED} or 10 * n_symbols > word_chars or 10 * n_dup_lines > 3 * n_lines"


MOST_STRENGTH = 100.0


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures, shrunk `failure_rate` and the `common_rate` for each `host`.

    The prior's mean is the mean rate of all hosts; its strength follows from their
    variance beyond what chance gives (method of moments).  One row of sums comes
    back from the cluster.  The prior weighs at most as much as MOST_STRENGTH documents:
    many hosts of one document hide how much rates vary, and a large host must still
    be judged by its own."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"), F.count_if(F.expr(ANY_FAILED)).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))).first()
    chance = (mean or 0.0) * (1 - (mean or 0.0))
    spread = (variance or 0.0) - chance * (noise or 0.0)
    strength = min(max(chance / spread - 1, 1.0), MOST_STRENGTH) if spread > 1e-9 else MOST_STRENGTH
    shrunk = (F.col("failures") + F.lit((mean or 0.0) * strength)) / (F.col("documents") + F.lit(strength))
    return hosts.withColumns({"failure_rate": shrunk, "common_rate": F.lit(mean or 0.0)})


def rejected_hosts(measured: DataFrame, limit: float = 0.5) -> DataFrame:
    """Hosts whose shrunk failure rate is over `limit` and well over the common rate: a
    host goes for being worse than others, not because the whole corpus is poor.

    Well over is twice the common rate or halfway from it to 1, whichever is less, so
    that a host can be rejected however poor the others are."""
    common = F.col("common_rate")
    worse = F.least(2 * common, (1 + common) / 2, F.lit(0.999))
    rates = host_rates(measured).where(F.col("host").isNotNull())
    return written(rates.where(F.col("failure_rate") > F.greatest(F.lit(limit), worse)).select("host"), "hosts")


def judge_documents(docs: DataFrame, limit: float = 0.5, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Key, measures, `base_failed`, `host_rejected` and `kept` for every row.

    A document is kept if it passes the base rules and its host is not rejected.
    Documents without a host are judged alone; repeated rows are judged alike and
    count each for their host; an empty table gives none."""
    measured = written(
        docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{host}`").alias("host"), F.col(f"`{text}`").alias("text"))
        .select("id", "host", document_rules(F.col("text")).alias("measures")).select("id", "host", "measures.*"), "measures")
    worst = rejected_hosts(measured, limit).withColumn("host_rejected", F.lit(True))
    return (
        measured.join(worst, "host", "left")
        .withColumns({"base_failed": F.expr(BASE_FAILED), "host_rejected": F.coalesce("host_rejected", F.lit(False))})
        .withColumn("kept", F.expr("not base_failed and not host_rejected"))
        .withColumnRenamed("id", key).drop("host"))


def keep_good_documents(docs: DataFrame, limit: float = 0.5, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with their columns."""
    found = free_name(docs.columns, "measures")
    measured = written(docs.withColumn(found, document_rules(F.col(f"`{text}`"))), "measured")
    origin = F.col(f"`{host}`").alias("host")
    worst = rejected_hosts(measured.select(origin, f"{found}.*"), limit)
    passed = measured.where(~F.expr(BASE_FAILED.replace("n_", f"{found}.n_")))
    return passed.join(worst, passed[f"`{host}`"] == worst["host"], "left_anti").select(*(f"`{c}`" for c in docs.columns))
