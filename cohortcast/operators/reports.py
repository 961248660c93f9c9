"""Report shaping: searches, upserted series, two-row comparisons and age pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import trim_space


def text_search(df: DataFrame, text: str, id_col: str, name_parts: Sequence[str]) -> DataFrame:
    """Rows whose id, or whose name (trimmed parts joined by one space), contains ``text``.

    Case is ignored by lower-casing both sides; accents are not removed.
    """
    needle = text.lower()
    name = F.concat_ws(" ", *[trim_space(F.coalesce(F.col(p), F.lit(""))) for p in name_parts])
    hit = F.lower(F.col(id_col)).contains(needle) | F.lower(name).contains(needle)
    return df.filter(F.coalesce(hit, F.lit(False)))


def upsert_point(series: DataFrame, points: DataFrame, key: str, x: str, y: str,
                 first_order: Sequence[str]) -> DataFrame:
    """Upsert one point per key into a series of ``(key, x, y)`` points.

    The first existing point at the point's ``x`` (by ``first_order``, nulls first) takes the
    new value and is flagged; without one, the point is appended, flagged.  Output: ``key,
    x double, y double, is_forecast``.  Only the rows at the point's ``x`` are ranked, so a long
    series is never gathered into one task.
    """
    p = points.select(key, F.col(x).alias("_px"), F.col(y).alias("_py"))
    # The left join leaves a point without series rows at its x as one row of its own: the appended point.
    here = series.withColumnRenamed(x, "_px")
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in first_order])
    at_point = p.join(here, [key, "_px"], "left").withColumn("_first", F.row_number().over(w) == 1)
    at_point = at_point.select(
        key, F.col("_px").cast("double").alias("x"),
        F.when(F.col("_first"), F.col("_py")).otherwise(F.col(y)).cast("double").alias("y"),
        F.col("_first").alias("is_forecast"))
    elsewhere = series.join(p, key).filter(~F.col(x).eqNullSafe(F.col("_px"))).select(
        key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), F.lit(False).alias("is_forecast"))
    return at_point.unionByName(elsewhere)


def two_row_comparison(df: DataFrame, shared: Sequence[str], first: dict, second: dict) -> DataFrame:
    """Emit two rows per input row in one pass (``inline`` of a two-element array of structs)."""
    a = F.struct(*[F.col(c).alias(c) for c in shared], *[v.alias(k) for k, v in first.items()])
    b = F.struct(*[F.col(c).alias(c) for c in shared], *[v.alias(k) for k, v in second.items()])
    return df.select(F.inline(F.array(a, b)))
