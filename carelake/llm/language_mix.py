"""Languages of a text as a mixture.

Every language has a distribution over letter 3-grams, counted on labelled texts.  A
text is taken as a mixture of languages: expectation-maximisation finds the shares
that make its 3-grams most likely.  More languages always fit better, so each one in
the set costs a penalty, and the set with the highest penalised likelihood is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 3-grams are counted in this many bins.
BINS = 1 << 12

# Mean log-likelihood of 3-grams drawn by chance from all bins.  Text in a learned language, or in several, lies above.
CHANCE = -float(np.log(BINS))

# Overlapping 3-grams repeat each letter three times and count a third each.
WEIGHT = 1 / 3

# Lower-case ASCII letters and all bytes of other characters; the rest is a space.
LETTERS = np.array([b | 0x20 if chr(b).isalpha() or b >= 0x80 else 0x20 for b in range(128)] + list(range(128, 256)), np.uint32)


def gram_counts(texts: list[str]) -> np.ndarray:
    """Weighted counts of letter 3-grams in each text, as a row of BINS bins."""
    raw = [np.frombuffer(f"  {t} ".lower().encode(), np.uint8) for t in texts]
    row = np.repeat(np.arange(len(raw)), list(map(len, raw)))
    letters = LETTERS[np.concatenate(raw)] if raw else np.empty(0, np.uint32)
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    held = (second != 0x20) & (row[2:] == row[:-2])
    grams = (first[held] << 16 | second[held] << 8 | third[held]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(row[2:][held] * BINS + grams, minlength=len(raw) * BINS)
    return counts.reshape(len(raw), BINS) * WEIGHT


@dataclass
class LanguageModel:
    """Languages and, for each, the probability of every 3-gram bin."""

    languages: list[str]
    grams: np.ndarray

    def shares(self, counts: np.ndarray, among: list[int], steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
        """Most likely shares of the given languages in each text, and the log-likelihood."""
        grams, total = self.grams[among], np.maximum(counts.sum(1, keepdims=True), 1e-9)
        shares = np.full((len(counts), len(among)), 1 / len(among))
        for _ in range(steps if len(among) > 1 else 0):
            new = shares * ((counts / (shares @ grams)) @ grams.T) / total
            settled = np.abs(new - shares).max(initial=0) < 1e-3
            shares = new
            if settled:
                break
        return shares, (counts * np.log(shares @ grams)).sum(1)

    def fit(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Mean log-likelihood of the 3-grams of each text, given its shares of all languages."""
        return (counts * np.log(shares @ self.grams)).sum(1) / np.maximum(counts.sum(1), 1e-9)

    def mixture(self, counts: np.ndarray, penalty: float) -> np.ndarray:
        """Shares of all languages in each text, zero outside the chosen set.

        The full set bounds what any set can reach.  A text whose best single
        language comes within one penalty of that bound has this language alone.
        From the others the smallest share is dropped as long as that pays."""
        alone = counts @ np.log(self.grams.T)
        every = list(range(len(self.languages)))
        result = np.eye(len(every))[alone.argmax(1)]
        cost = penalty * np.log(np.maximum(counts.sum(1), 2))
        full, bound = self.shares(counts, every)
        for i in np.flatnonzero(bound - alone.max(1) > cost):
            own, among, shares, best = counts[i : i + 1], every, full[i], bound[i]
            while len(among) > 1:
                fewer = [a for k, a in enumerate(among) if k != shares.argmin()]
                less, likelihood = self.shares(own, fewer)
                if best - likelihood[0] > cost[i]:
                    break
                among, shares, best = fewer, less[0], likelihood[0]
            result[i] = 0
            result[i, among] = shares
        return result


def _batches(texts: list[str], most: int = 256) -> Iterator[list[str]]:
    """Runs of texts with at most `most` texts and, beyond the first, 4 million characters."""
    batch, size = [], 0
    for text in texts:
        if batch and (len(batch) == most or size + len(text) > 4_000_000):
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the 3-grams of every labelled text and return the model.

    Rows with a null text or language are passed over.  What comes back from the
    cluster is one row of BINS counts for each language, whatever the number of
    texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                for part in _batches(texts.tolist()):
                    sums[name] = sums.get(name, 0) + gram_counts(part).sum(0)
        for name, counts in sums.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"language": name, "bin": bins, "n": counts[bins]})

    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language")).dropna()
    found = rows.mapInPandas(count, "language string, bin int, n double").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["language"].unique())
    grams = np.full((len(languages), BINS), 0.5)
    grams[[languages.index(x) for x in found["language"]], found["bin"]] += found["n"].round(3)
    return LanguageModel(languages, grams / grams.sum(1, keepdims=True))


def language_shares(model: LanguageModel, penalty: float = 3.0):
    """Column function that gives the `main` language of a text, its `share`, and the
    chosen `languages` with their `shares`, largest first.  `fit` is the mean
    log-likelihood of its 3-grams under this mixture.

    A text that is null or has no letter, and any text if no language was learned,
    has main language `und`, share 0, no languages and no fit."""

    @F.pandas_udf("main string, share double, languages array<string>, shares array<double>, fit double")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _batches([t or "" for t in texts]):
            readable = [any(map(str.isalpha, t)) and bool(model.languages) for t in part]
            counts = gram_counts([t for t, r in zip(part, readable) if r])
            mixtures = model.mixture(counts, penalty) if any(readable) else counts
            mixed = iter(zip(mixtures, model.fit(counts, mixtures) if any(readable) else ()))
            for r in readable:
                if not r:
                    rows.append(("und", 0.0, [], [], None))
                    continue
                shares, fit = next(mixed)
                order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                names, values = [model.languages[i] for i in order], [min(1.0, float(shares[i])) for i in order]
                rows.append((names[0], values[0], names, values, float(fit)))
        return pd.DataFrame(rows, columns=["main", "share", "languages", "shares", "fit"]).astype({"fit": float})

    return run


def held_out(key: Column) -> Column:
    """A fifth of all rows, told by the key alone, kept out of learning."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, penalty: float = 3.0, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Learn from the labelled rows that are not held out, then name the language of
    every row from its text alone: key, `held_out`, `lang_pred`, `score` (its share of
    the text), and the whole mixture in `languages` and `shares`.

    Repeated rows are named alike; a null key is never held out."""
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"), held_out(F.col(f"`{key}`")).alias("held_out"))
    model = learn_languages(rows.where("not held_out"), "text", "lang")
    found = rows.select("id", "held_out", language_shares(model, penalty)("text").alias("found"))
    return found.select(F.col("id").alias(key), "held_out", F.col("found.main").alias("lang_pred"), F.col("found.share").alias("score"), "found.languages", "found.shares")
