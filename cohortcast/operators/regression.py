"""Per-group polynomial age curves from sufficient statistics.

For a group of rows with age ``x`` and label ``y``, the design vector is
``z = [x, x^2/10^2, ..., x^d/10^d, 1]`` (intercept last).  One aggregation computes the power
sums ``S_k = sum x^k`` (k = 0..2d) and ``T_k = sum y x^k`` (k = 0..d) for every group at once;
``G = sum z z'`` and ``b = sum z y`` follow from them.  The aggregation combines map-side, so a
hot group costs one partial row per task, and the fits need no second pass over the data.

Fitting runs on the aggregated rows, vectorised over groups with NumPy inside ``mapInPandas``:

* ``gd``: full-batch gradient descent, ``w(t) = w(t-1) - step/sqrt(t) * (G w(t-1) - b) / n`` from
  ``w(0) = [0, ..., 0, 1]``, stopping at ``max_iter`` or at the first ``t > 1`` with
  ``|w(t) - w(t-1)| < tol * max(|w(t)|, 1)``.
* ``ols``: exact least squares, solved in a basis shifted to age 30 for conditioning and mapped
  back; null when the group has fewer than ``d + 1`` distinct ages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.spec import CurveSettings

_SHIFT = 30.0


def _scale(j: int) -> float:
    """Scale of feature term j (the intercept is term 0): 1 for j <= 1, else 10^j."""
    return 1.0 if j <= 1 else 10.0**j


def moment_aggs(age: Column, label: Column, degree: int, weight: Column | None = None,
                shift: float = 0.0) -> list[Column]:
    """Aggregates ``S0..S2d`` and ``T0..Td`` (optionally weighted, optionally of ``age - shift``)."""
    x = age.cast("double") - F.lit(shift) if shift else age.cast("double")
    y = label.cast("double")
    w = weight.cast("double") if weight is not None else None
    out = []
    for k in range(2 * degree + 1):
        term = F.pow(x, float(k)) if k > 1 else (x if k == 1 else F.lit(1.0))
        out.append(F.sum(term * w if w is not None else term).alias(f"S{k}"))
    for k in range(degree + 1):
        term = F.pow(x, float(k)) if k > 1 else (x if k == 1 else F.lit(1.0))
        out.append(F.sum(y * term * w if w is not None else y * term).alias(f"T{k}"))
    return out


def group_moments(rows: DataFrame, keys: Sequence[str], age: str, label: str, degree: int,
                  shift: float = 0.0) -> DataFrame:
    """Power sums per group over rows with a non-null label."""
    return (
        rows.filter(F.col(label).isNotNull() & F.col(age).isNotNull())
        .groupBy(*keys)
        .agg(*moment_aggs(F.col(age), F.col(label), degree, shift=shift),
             F.count_distinct(age).alias("n_ages"))
    )


def weighted_sum_moments(df: DataFrame, keys: Sequence[str], weight: str, degree: int) -> DataFrame:
    """Combine already-aggregated moments of several peers: ``sum(weight * S_k)`` per key."""
    names = [f"S{k}" for k in range(2 * degree + 1)] + [f"T{k}" for k in range(degree + 1)]
    return df.groupBy(*keys).agg(*[F.sum(F.col(n) * F.col(weight)).alias(n) for n in names])


def _design(pdf: pd.DataFrame, degree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build G (N, d+1, d+1) and b (N, d+1) in the scaled basis, intercept last."""
    n = len(pdf)
    p = degree + 1
    S = np.stack([pdf[f"S{k}"].to_numpy(dtype=float) for k in range(2 * degree + 1)], axis=1)
    T = np.stack([pdf[f"T{k}"].to_numpy(dtype=float) for k in range(degree + 1)], axis=1)
    powers = list(range(1, degree + 1)) + [0]
    G = np.empty((n, p, p))
    b = np.empty((n, p))
    for i, pi in enumerate(powers):
        b[:, i] = T[:, pi] / _scale(pi)
        for j, pj in enumerate(powers):
            G[:, i, j] = S[:, pi + pj] / (_scale(pi) * _scale(pj))
    return G, b, S[:, 0]


def descend(G: np.ndarray, b: np.ndarray, n: np.ndarray, step: float, max_iter: int,
            tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectorised gradient descent over groups; a group that has settled drops out.

    In the eigenbasis of a group's matrix each coordinate descends by itself and lengths stay as they
    are, so a step takes a few products of numbers and no product with a matrix.  A group without rows
    or with a descent that diverges has no weights (NaN) and counts as having taken all steps.
    """
    w = np.full(b.shape, np.nan)
    iters = np.full(len(b), max_iter, dtype=np.int64)
    groups = np.flatnonzero((n > 0) & np.isfinite(G).all(axis=(1, 2)) & np.isfinite(b).all(axis=1))
    values, basis = np.linalg.eigh(G[groups])
    size = n[groups, None]
    slope, pull = values / size, np.einsum("nji,nj->ni", basis, b[groups]) / size
    z = basis[:, -1, :]  # the start: all weights 0 but the intercept, which is 1
    ends = np.full(z.shape, np.nan)
    left = np.arange(len(groups))
    with np.errstate(all="ignore"):
        for t in range(1, max_iter + 1):
            if not left.size:
                break
            move = (step / np.sqrt(t)) * (slope * z - pull)
            z = z - move
            settled = np.linalg.norm(move, axis=1) < tol * np.maximum(np.linalg.norm(z, axis=1), 1.0)
            settled &= t > 1
            going = ~settled & np.isfinite(z).all(axis=1)
            if not going.all():
                ends[left[settled]] = z[settled]
                iters[groups[left[settled]]] = t
                z, slope, pull, left = z[going], slope[going], pull[going], left[going]
        ends[left] = z
        w[groups] = np.einsum("nij,nj->ni", basis, ends)
    return w, iters


def _finite(a: np.ndarray) -> np.ndarray:
    out = a.astype(float).copy()
    out[~np.isfinite(out)] = np.nan
    return out


def gd_fit(moments: DataFrame, keys: Sequence[str], settings: CurveSettings,
           passthrough: Sequence[str] = ()) -> DataFrame:
    """Fit one gradient-descent curve per moment row.

    Output: keys, passthrough columns, ``n``, ``iterations``, ``intercept``, ``w1..wd``; a
    non-finite coefficient becomes null.
    """
    d = settings.degree
    moment_cols = [f"S{k}" for k in range(2 * d + 1)] + [f"T{k}" for k in range(d + 1)]
    keep = list(keys) + [c for c in passthrough if c not in keys]
    src = moments.select(*keep, *moment_cols)
    key_fields = [f for f in src.schema.fields if f.name in keep]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        + ["n bigint", "iterations int", "intercept double"] + [f"w{j} double" for j in range(1, d + 1)]
    )
    step, max_iter, tol = settings.step, settings.max_iter, settings.tol

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            G, b, n = _design(pdf, d)
            w, iters = descend(G, b, n, step, max_iter, tol)
            w = _finite(w)
            out = pdf[[f.name for f in key_fields]].copy()
            out["n"] = n.astype("int64")
            out["iterations"] = iters.astype("int32")
            out["intercept"] = w[:, -1]
            for j in range(1, d + 1):
                out[f"w{j}"] = w[:, j - 1]
            yield out

    return src.mapInPandas(fit, schema)


def ols_fit(moments: DataFrame, keys: Sequence[str], degree: int,
            passthrough: Sequence[str] = ()) -> DataFrame:
    """Exact least-squares curves from moments of ``age - 30``.

    The shifted basis keeps the normal equations well conditioned; coefficients are mapped
    back to ``intercept + sum_j w_j x^j / scale_j``.  Null when ``n_ages <= degree``.
    """
    d = degree
    moment_cols = [f"S{k}" for k in range(2 * d + 1)] + [f"T{k}" for k in range(d + 1)]
    keep = list(keys) + [c for c in passthrough if c not in keys]
    src = moments.select(*keep, "n_ages", *moment_cols)
    key_fields = [f for f in src.schema.fields if f.name in keep]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        + ["n bigint", "n_ages bigint", "intercept double"] + [f"w{j} double" for j in range(1, d + 1)]
    )
    from math import comb

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            S = np.stack([pdf[f"S{k}"].to_numpy(dtype=float) for k in range(2 * d + 1)], axis=1)
            T = np.stack([pdf[f"T{k}"].to_numpy(dtype=float) for k in range(d + 1)], axis=1)
            A = np.empty((m, d + 1, d + 1))
            for i in range(d + 1):
                for j in range(d + 1):
                    A[:, i, j] = S[:, i + j]
            ok = pdf["n_ages"].to_numpy() > d
            beta = np.full((m, d + 1), np.nan)
            if ok.any():
                with np.errstate(all="ignore"):
                    try:
                        beta[ok] = np.linalg.solve(A[ok], T[ok][..., None])[..., 0]
                    except np.linalg.LinAlgError:
                        for r in np.nonzero(ok)[0]:
                            try:
                                beta[r] = np.linalg.solve(A[r], T[r])
                            except np.linalg.LinAlgError:
                                pass
            # y = sum_i beta_i (x - s)^i = sum_j c_j x^j; then w_j = c_j * scale_j.
            coef = np.zeros((m, d + 1))
            for i in range(d + 1):
                for j in range(i + 1):
                    coef[:, j] += beta[:, i] * comb(i, j) * (-_SHIFT) ** (i - j)
            coef = _finite(coef)
            out = pdf[[f.name for f in key_fields]].copy()
            out["n"] = S[:, 0].astype("int64")
            out["n_ages"] = pdf["n_ages"].astype("int64")
            out["intercept"] = coef[:, 0]
            for j in range(1, d + 1):
                out[f"w{j}"] = coef[:, j] * _scale(j)
            yield out

    return src.mapInPandas(fit, schema)


SHIFT = _SHIFT


def curve_value(age: Column, degree: int, intercept: str = "intercept") -> Column:
    """``intercept + sum_j w_j * age^j / scale_j`` with weights in columns ``w1..wd``."""
    x = age.cast("double")
    v = F.col(intercept)
    for j in range(1, degree + 1):
        term = x if j == 1 else F.pow(x, float(j)) / F.lit(_scale(j))
        v = v + F.col(f"w{j}") * term
    return v


def finite_or_null(c: Column) -> Column:
    return F.when(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), c)


ship_with_tasks(__name__)
