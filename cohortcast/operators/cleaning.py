"""Row filters and column conversions that prepare a panel.

All are narrow transformations (no shuffle); filters on stored columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.columns import fill_blank, is_bad_number, parse_double, parse_int


def period_range(df: DataFrame, period: str, first: int, last: int) -> DataFrame:
    """Keep ``first <= period <= last``; a null period never qualifies."""
    return df.filter(F.col(period).between(first, last))


def min_exposure(df: DataFrame, exposure: str | Column, minimum: float) -> DataFrame:
    """Keep rows with exposure strictly above ``minimum``; null exposure never qualifies."""
    e = F.col(exposure) if isinstance(exposure, str) else exposure
    return df.filter(e > minimum)


def min_usage(df: DataFrame, usage: str | Column, exposure: str | Column, ratio: float) -> DataFrame:
    """Keep rows with usage strictly above ``ratio`` per unit of exposure."""
    u = F.col(usage) if isinstance(usage, str) else usage
    e = F.col(exposure) if isinstance(exposure, str) else exposure
    return df.filter(u > e * F.lit(ratio))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all columns when omitted)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def per_exposure(values: Mapping[str, Column], exposure: Column) -> dict[str, Column]:
    """Each value divided by exposure; null when either is null or exposure is zero."""
    return {name: F.try_divide(v.cast("double"), exposure.cast("double")) for name, v in values.items()}


def fill_blanks(df: DataFrame, columns: Iterable[str], fill: str = "0") -> DataFrame:
    """Null, empty or white-space-only text in ``columns`` becomes ``fill``."""
    return df.withColumns({c: fill_blank(c, fill) for c in columns})


def cast_text_columns(
    df: DataFrame,
    int_columns: Sequence[str],
    double_columns: Sequence[str],
    bad_count: str | None = "bad_fields",
) -> DataFrame:
    """Read text fields as numbers after trimming; unreadable text becomes null.

    ``bad_count`` counts, per row, the fields that held text that is not a number (null and
    blank fields are not counted), so rejected values stay visible.
    """
    parsed = {c: parse_int(c) for c in int_columns}
    parsed.update({c: parse_double(c) for c in double_columns})
    out = df
    if bad_count:
        flags = [is_bad_number(c, p).cast("int") for c, p in parsed.items()]
        total = flags[0]
        for f in flags[1:]:
            total = total + f
        out = out.withColumn(bad_count, total)
    return out.withColumns(parsed)


def rates_or_zero(values: Mapping[str, str], exposure: str) -> dict[str, Column]:
    """Per-exposure values at ingest: 0.0 whenever the value or the exposure is unusable."""
    e = parse_double(exposure)
    return {
        name: F.coalesce(F.try_divide(parse_double(src), F.when(e != 0, e)), F.lit(0.0))
        for name, src in values.items()
    }


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Select and rename published columns: ``(source, target, cast type or None)``, in order."""
    cols = []
    for src, dst, typ in mapping:
        c = F.col(src)
        if typ:
            c = c.cast(typ)
        cols.append(c.alias(dst))
    return df.select(*cols)
