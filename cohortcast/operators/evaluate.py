"""Forecast scoring: pairing with actuals, relative error, misses, error rates and sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per ``key``, the values of the row with the greatest ``order`` tuple (last one wins).

    ``max_by`` over a struct combines map-side: a key listed many times costs one partial row
    per task, not a sorted group.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(F.max_by(packed, ordering).alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the values of the row with the smallest ``order`` tuple (first one wins)."""
    packed = F.struct(*[F.col(c).alias(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def relative_error(predicted: Column, actual: Column) -> Column:
    """``|predicted - actual| / actual`` when ``actual > 0``, else 1 (also when both are 0)."""
    return F.when(actual > 0, F.abs(predicted - actual) / actual).otherwise(F.lit(1.0))


def score_summary(scored: DataFrame, group: Sequence[str], margin: float) -> DataFrame:
    """Per group: lines, matched lines, misses (``error > margin``) and both error rates.

    ``scored`` has one row per forecast line with ``actual`` (null when unmatched) and
    ``error``.  ``error_rate`` divides by matched lines (null when none); ``error_rate_lines``
    divides by lines + 1, the count of a forecast file with its header line.
    """
    matched = F.col("actual").isNotNull()
    miss = matched & (F.col("error") > F.lit(margin))
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(matched).alias("n_matched"),
        F.count_if(miss).alias("n_misses"),
    )
    return agg.select(
        *group,
        F.col("n_forecasts").cast("bigint").alias("n_forecasts"),
        F.col("n_matched").cast("bigint").alias("n_matched"),
        F.col("n_misses").cast("bigint").alias("n_misses"),
        F.try_divide(F.col("n_misses").cast("double"), F.col("n_matched").cast("double")).alias("error_rate"),
        (F.col("n_misses").cast("double") / (F.col("n_forecasts") + 1).cast("double")).alias("error_rate_lines"),
    )


def margins(steps: int, step: float) -> list[float]:
    """``i * step`` for ``i = 0 .. steps-1``, computed as doubles."""
    return [i * step for i in range(steps)]


def accuracy_sweep(scored: DataFrame, group: Sequence[str], margin_list: Sequence[float],
                   with_forecasts: bool = False) -> DataFrame:
    """Per group and margin: matched lines, misses and accuracy, from ONE aggregation.

    Every margin is a ``count_if`` column of the same aggregate; the per-group row is then
    turned into one row per margin with ``inline``.  No row is replicated per margin.
    """
    matched = F.col("actual").isNotNull()
    aggs = [F.count(F.lit(1)).alias("_lines"), F.count_if(matched).alias("_matched")]
    aggs += [F.count_if(matched & (F.col("error") > F.lit(m))).alias(f"_m{i}") for i, m in enumerate(margin_list)]
    per_group = scored.groupBy(*group).agg(*aggs)
    curve = F.array(*[
        F.struct(F.lit(m).cast("double").alias("margin"), F.col(f"_m{i}").cast("bigint").alias("n_misses"))
        for i, m in enumerate(margin_list)
    ])
    rows = per_group.select(*group, "_lines", "_matched", F.inline(curve))
    cols = [*group, "margin"]
    if with_forecasts:
        cols.append(F.col("_lines").cast("bigint").alias("n_forecasts"))
    cols += [
        F.col("_matched").cast("bigint").alias("n_matched"),
        "n_misses",
        F.try_divide((F.col("_matched") - F.col("n_misses")).cast("double"), F.col("_matched").cast("double")).alias("accuracy"),
    ]
    return rows.select(*cols)
