"""Find secrets in texts, with a random forest that removes false positives.

A pattern picks out candidates: long runs of letters, digits and a few signs, and shorter ones that are
assigned to a name or quoted.  Most of them are hashes, ids, placeholders or plain words.  The forest judges
each by its length, the transitions between its characters, how much of it dictionary words cover, the
path of the text and the words beside it.  It is trained on findings that people have labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.common import bounded_sample

ship_with_tasks(__name__)

#: Labelled findings the forest is trained on, at most.
MOST_LABELLED = 50_000

#: Share of the documents that have a dictionary word, at least.  It bounds the dictionary, however many documents
#: there are: to the different words of an average document, divided by this share.
COMMON = 0.001

TREES, DEPTH = 40, 10

#: The forms a candidate takes: a value assigned without quotes, which ends where the next parameter begins; a long
#: run of letters, digits and a few signs that is not itself a name with a value; and a quoted value.
CANDIDATE = re.compile(r"""
    (?:(?<==)|(?<=[=:]\s))(?![=/]|\w+://)(?:[^\s"'<>&?;,]|[&?;,](?![\w.%-]+=)){7,}[^\s"'<>&?;,.)\]}]
    |(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_.-]{20,}+(?!=+[^\s"'=])={0,2}
    |(?<=[=:]\s["'])[^\s"']{8,}|(?<=[=:]["'])[^\s"']{8,}
""", re.VERBOSE)

#: Words that tell what the text beside a candidate or its path is about, by kind.
HINTS = {
    "secret": "token secret key password passwd pwd pass auth credential credentials private access bearer login".split(),
    "digest": "sha md5 hash checksum digest commit revision etag integrity fingerprint crc blob".split(),
    "name": "id uuid guid ref version build url href path file image data class isbn order session trace request".split(),
    "sample": "example sample test tests dummy fake placeholder your changeme redacted docs doc fixture fixtures mock spec template demo".split(),
}
LETTERS = re.compile(r"[a-z]+")


def _hints(words: list[str]) -> list[float]:
    return [float(sum(w in kind for w in words)) for kind in HINTS.values()]


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def described(text: str, start: int, end: int, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of the candidate at ``text[start:end]``."""
    found = text[start:end]
    n = len(found)
    kinds = list(map(_kind, found))
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    counts = Counter(found)
    entropy = -sum(c / n * log2(c / n) for c in counts.values())
    repeats = sum(a == b for a, b in zip(found, found[1:], strict=False))
    vowels = sum((a in "aeiou") != (b in "aeiou") for a, b in zip(found.lower(), found.lower()[1:], strict=False))
    low, covered, at = found.lower(), 0, 0
    while at < n:
        step = next((k for k in range(min(12, n - at), 3, -1) if low[at:at + k] in dictionary), 0)
        covered += step
        at += step or 1
    before = LETTERS.findall(text[max(0, start - 40):start].lower())[-3:]
    after = LETTERS.findall(text[end:end + 30].lower())[:2]
    assigned = bool(re.search(r"""[=:]\s*["']?$""", text[max(0, start - 3):start]))
    return [
        float(n), changes / n, repeats / n, vowels / n, entropy, len(counts) / n, *(kinds.count(k) / n for k in range(4)),
        float(all(c in "0123456789abcdef" for c in low)), covered / n, float(assigned), float(text[start - 1:start] in ("'", '"')),
        *_hints(before), *_hints(after), *_hints(LETTERS.findall((path or "").lower())), float((path or "").count("/")),
    ]


def common_words(documents: DataFrame, least: float = COMMON) -> frozenset[str]:
    """The dictionary: words of 4 to 12 letters that two documents, and the share ``least`` of all, have."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))))
    counts = documents.select(words.alias("word")).groupBy("word").count()
    return frozenset(r.word for r in counts.where(F.col("count") >= max(2, least * documents.count())).select("word").collect())


def fit(labelled: DataFrame, dictionary: frozenset[str]) -> RandomForestClassificationModel | float:
    """Train on ``labelled`` findings: text, path, start, end (characters) and is_secret; at most ``MOST_LABELLED``.

    Findings without a text, place or label teach nothing.  If the others are all secrets or all harmless, there is
    nothing to tell apart: every candidate then has the probability returned, 1 or 0; 0 without any findings.
    """

    @F.pandas_udf("array<double>")
    def features(text: pd.Series, path: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([described(*row, dictionary) for row in zip(text, start, end, path, strict=True)])

    usable = labelled.dropna(subset=["text", "start", "end", "is_secret"]).where("0 <= start and start < end and end <= length(text)")
    kinds = {r.is_secret for r in usable.select("is_secret").distinct().collect()}
    if len(kinds) < 2:
        return float(True in kinds)
    rows = bounded_sample(usable, "text", MOST_LABELLED).select(
        array_to_vector(features("text", "path", "start", "end")).alias("features"), F.col("is_secret").cast("double").alias("label")
    )
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)


def candidates(text: Column, path: Column, dictionary: frozenset[str]) -> Column:
    """The candidates of a text as structs of start, end (characters) and features; none for a null text."""

    @F.pandas_udf("found array<struct<start:int,end:int,features:array<double>>>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, paths in batches:
            yield pd.DataFrame({"found": [
                [{"start": m.start(), "end": m.end(), "features": described(t, *m.span(), p, dictionary)} for m in CANDIDATE.finditer(t or "")]
                for t, p in zip(texts, paths, strict=True)
            ]})

    return search(text, path).found


def find_secrets(documents: DataFrame, labelled: DataFrame, path: str = "source", least: float = 0.5) -> DataFrame:
    """Every secret in ``documents``: doc_id, start and end in characters, probability, and secret_sha256.

    The secret itself is given by its place and hash only, so that the result can be passed around.  A
    candidate counts as a secret if the forest gives it a probability of at least ``least``.  Null and
    empty texts have none; repeated rows are reported each.  Other columns are not read.  Without labelled
    secrets nothing is found, and without labelled false positives every candidate is.
    """
    dictionary = common_words(documents)
    forest = fit(labelled, dictionary)
    rows = documents.select("doc_id", "text", F.inline(candidates(F.col("text"), F.col(path), dictionary)))
    # The secret is cut out before the forest runs, so that texts go no further.
    rows = rows.select(
        "doc_id", "start", "end", array_to_vector("features").alias("features"),
        F.sha2(F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).cast("binary"), 256).alias("secret_sha256"),
    )
    if isinstance(forest, float):
        judged = rows.withColumn("probability", F.lit(forest))
    else:
        judged = forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least).select("doc_id", "start", "end", "probability", "secret_sha256")
