"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: str, folds: int) -> Column:
    """Fold 0..folds-1 of a row: CRC-32 of its id written as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, or all rows if there are fewer.

    The share is set by a count, so that the sample is spread over the whole table and stays the
    same from run to run.
    """
    total = rows.count()
    if total <= most:
        return rows
    slots = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(slots)) < int(slots * most / total))
