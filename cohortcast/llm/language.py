"""Identify the languages of a text as a mixture, by expectation-maximisation over character n-grams.

Each language is a distribution over character trigrams.  A text is taken as drawn from a mix of some
of them; expectation-maximisation finds the proportions.  More languages always fit better, so a set of
languages wins only if its likelihood gains more than a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.common import bounded_sample, fold_of
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: Documents of known language that the trigrams are counted in, at most.
MOST_TRAINING = 50_000

#: Trigrams are told apart by a hash of so many bits.
HASH_BITS = 16

#: Rounds of expectation-maximisation, and log-likelihood that a further language must add, in units of
#: log(number of trigrams).
ROUNDS, PENALTY = 12, 5.0


def trigrams(text: str | None) -> np.ndarray:
    """Hashed character trigrams of a text in lower case, white space and digits counting as one space."""
    characters = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(characters < 65, np.uint32(32), characters)
    letters = np.concatenate(([np.uint32(32)], letters, [np.uint32(32)])).astype(np.uint64)
    mixed = (letters[:-2] * np.uint64(1_000_003) + letters[1:-1]) * np.uint64(1_000_003) + letters[2:]
    found = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
    return found[(letters[:-2] != 32) | (letters[1:-1] != 32)].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and, for each hashed trigram, its probability in each of them."""

    names: tuple[str, ...]
    probabilities: np.ndarray

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """(language, share) of a text, largest share first; none for a text without letters."""
        if not self.names or not any(map(str.isalpha, text or "")):
            return []
        grams, counts = np.unique(trigrams(text), return_counts=True)
        likely = self.probabilities[grams]
        alone = counts @ np.log(likely)
        best = [int(np.argmax(alone))]
        shares, likelihood = np.ones(1), alone[best[0]]
        penalty = PENALTY * np.log(counts.sum() + 1)
        while len(best) < len(self.names):
            # The language to try next is the one that gains most where the present mix explains least.
            mix = likely[:, best] @ shares
            gain = counts @ np.log(0.9 * mix[:, None] + 0.1 * likely)
            gain[best] = -np.inf
            tried = [*best, int(np.argmax(gain))]
            new_shares, new_likelihood = self._fit(likely[:, tried], counts)
            if new_likelihood - likelihood < penalty:
                break
            best, shares, likelihood = tried, new_shares, new_likelihood
        return [(self.names[best[i]], float(shares[i])) for i in np.argsort(-shares, kind="stable")]

    @staticmethod
    def _fit(likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        shares = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(ROUNDS):
            joint = likely * shares
            shares = counts @ (joint / joint.sum(1, keepdims=True)) / counts.sum()
        return shares, float(counts @ np.log(likely @ shares))

    def identify(self, text: Column) -> Column:
        """The mixture of a text as an array of (language, share) structs, largest share first."""

        @F.pandas_udf("found array<struct<language:string,share:double>>")
        def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                rows = [[{"language": x, "share": s} for x, s in self.mixture(t)] for t in batch]
                yield pd.DataFrame({"found": rows})

        return identified(text).found


def fit(rows: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of each language in ``rows``; rows without a language or text teach nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in zip(batch[language], batch[text], strict=True):
                total = totals.setdefault(name, np.zeros(1 << HASH_BITS, np.int64))
                total += np.bincount(trigrams(own), minlength=1 << HASH_BITS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"name": name, "gram": at, "n": total[at]})

    known = rows.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(language, text)
    counts = known.mapInPandas(count, "name string, gram long, n long").groupBy("name", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = tuple(sorted(counts.name.unique()))
    table = np.full((1 << HASH_BITS, len(names)), 0.1)
    table[counts.gram.to_numpy(), [names.index(x) for x in counts.name]] += counts.n.to_numpy()
    return LanguageModel(names, table / table.sum(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; ``held_out`` marks the quarter that taught the model nothing.

    ``lang_pred`` is the language with the largest share and ``score`` that share; a text without
    letters is ``und`` with score 0.  ``languages`` has the whole mixture.
    """
    documents = read_table(spark, data_dir, "documents")
    fold = fold_of("doc_id", 4)
    training = documents.where((fold != 2) & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    # The ids alone decide the sample, so that counting the rows reads no text.
    model = fit(bounded_sample(training, "doc_id", MOST_TRAINING))
    rows = documents.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), model.identify(F.col("text")).alias("languages"))
    first = F.try_element_at("languages", F.lit(1))
    return rows.select(
        "doc_id", "held_out", F.coalesce(first.language, F.lit("und")).alias("lang_pred"),
        F.coalesce(F.least(first.share, F.lit(1.0)), F.lit(0.0)).alias("score"), "languages",
    )
