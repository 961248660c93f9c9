"""Score document quality with a Gaussian-kernel classifier trained on labelled documents.

A document is described by statistics of its characters, words and lines.  Random Fourier features
turn the kernel into plain dot products: cosines of random projections whose products approximate the
kernel.  Every partition sums the normal equations of its labelled rows, ridge regression solves the
total, and isotonic regression on rows kept aside turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.common import bounded_sample, fold_of
from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: Labelled documents the classifier is fitted on, at most.
MOST_LABELLED = 20_000

#: Cosine features, and the width of the kernel in standard deviations of the statistics.
FEATURES, WIDTH = 256, 3.0

RIDGE = 1e-2

#: One fold in so many is kept for calibration.
CALIBRATION = 4

_SIGNS = b"!|#$%&*<>{}[]=_~^@/\\"


def statistics(text: str | None) -> list[float]:
    """Shares and lengths that tell prose from junk; all of them are bounded, and an empty text has zeros."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    total, n = max(len(raw), 1), max(len(words), 1)
    lines = raw.split(b"\n")
    common = Counter(words).most_common(1)[0][1] if words else 0
    share = lambda some: float(counts[some].sum()) / total
    return [
        share(slice(97, 123)), share(slice(65, 91)), share(slice(48, 58)), share(slice(128, 256)),
        share(list(_SIGNS[:2])), share(list(_SIGNS[2:])), share(list(b".,;:'\"?-")), share([10]),
        min(len(raw) / n, 40.0) / 10, len(set(words)) / n, common / n, len(set(lines)) / len(lines),
        float(np.log1p(len(words))) / 5, min(float(np.log1p(n / len(lines))), 6.0) / 3,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def described(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([statistics(t) for t in batch])


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the statistics, weights of the cosine features, and the calibration's steps."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def cosines(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / WIDTH, (rows.shape[1], FEATURES))
        cosines = np.cos((rows - self.centre) / self.scale @ directions + random.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([cosines * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is good."""
        if not len(texts):
            return np.zeros(0)
        raw = self.cosines(np.array([statistics(t) for t in texts])) @ self.weights
        return np.interp(raw, self.raw, self.calibrated)

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series(self.scores(batch))

        return scored(text)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (raw score, share of label 1) that fit the labels best, by pooling adjacent violators.

    Each pool counts half a positive and half a negative row more than it has, so that no share is 0 or 1.
    """
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, lowest and highest raw score
    for x, y in zip(raw[order].tolist(), labels[order].tolist(), strict=True):
        pools.append([y, 1, x, x])
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    shares = np.maximum.accumulate([(p[0] + 0.5) / (p[1] + 1) for p in pools])
    return np.array([x for p in pools for x in p[2:]]), np.repeat(shares, 2)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", fold: str = "fold") -> QualityModel:
    """Fit a model on ``labelled``, whose rows must be few enough to fit on one machine many times over.

    Rows whose ``fold`` is 0 modulo 4 calibrate the scores and are not used for the weights.  Null
    labels are passed over.  Without labels of both kinds, all texts score 0.5.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where(F.col(label).isNotNull()).select(
        described(F.col(text)).alias("x"), F.col(label).cast("double").alias("y"), (F.col(fold) % CALIBRATION == 0).alias("aside")
    ).checkpoint()
    width = len(statistics(""))
    blank = QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if rows.select("aside", "y").distinct().count() < 4:
        return blank
    moments = rows.select([f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("mean", F.mean), ("std", F.stddev_pop)) for i in range(width)]).first()
    centre, scale = np.array(moments[:width]), np.array(moments[width:])
    scaled = QualityModel(centre, np.where(scale > 1e-6, scale, 1.0), blank.weights, blank.raw, blank.calibrated)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                cosines = scaled.cosines(np.stack(batch.x.to_numpy()))
                total += cosines.T @ np.hstack([cosines, batch[["y"]].to_numpy()])
        yield pd.DataFrame({"total": [total.tobytes()]})

    # A partition sends one matrix of half a megabyte; with so few rows, eight partitions do.
    parts = rows.where("not aside").repartition(8).mapInPandas(sums, "total binary").collect()
    total = sum(np.frombuffer(bytes(p.total)).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    aside = rows.where("aside").toPandas()
    raw, calibrated = isotonic(scaled.cosines(np.stack(aside.x.to_numpy())) @ weights, aside.y.to_numpy())
    return QualityModel(scaled.centre, scaled.scale, weights, raw, calibrated)


def fit_on_labels(documents: DataFrame, labels: DataFrame, folds: int = 5) -> QualityModel:
    """Fit on at most ``MOST_LABELLED`` labelled documents, leaving out the fold that CRC-32 of the id puts at 0."""
    fold = fold_of("doc_id", folds)
    known = labels.where(F.col("quality").isNotNull() & (fold != 0)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The sample is small by its bound, so the texts stay where they are.
    few = F.broadcast(bounded_sample(known, "doc_id", MOST_LABELLED))
    return fit(documents.select("doc_id", "text").join(few, "doc_id").withColumn("fold", F.crc32(F.concat(F.lit("aside"), F.col("doc_id").cast("string")))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks the fifth whose labels the model never saw."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_on_labels(documents, read_table(spark, data_dir, "labels"))
    rows = documents.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def drop_poor(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``documents`` without those that score below ``least``, in their own columns."""
    score = fit_on_labels(documents, labels).score(F.col("text"))
    return documents.select(F.struct("*").alias("kept"), score.alias("score")).where(F.col("score") >= least).select("kept.*")
