"""Grouped least-squares and ridge models from aggregated moments.

A linear model needs only the cross-products of ``z = [1, x_1..x_p, y]``.
Those sums are one grouped aggregate in Spark (partial aggregation on every
executor, one small row per group after the shuffle), so a fit never moves
the rows themselves. Each group's tiny ``(p+2) x (p+2)`` system is then
solved on executors by a pandas UDF. Moments of folds add and subtract, so
cross-validation needs one aggregate per (group, fold): training moments are
the total minus the held-out fold.

Coefficient arrays are ``[intercept, b_1..b_p]``; a predictor left out of a
subset has coefficient 0. A null array means the fit does not exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative tolerances: a centred predictor whose spread is this small
# relative to its raw second moment is constant; a correlation matrix whose
# smallest eigenvalue is below RANK_TOL is rank-deficient.
CONSTANT_TOL = 1e-10
RANK_TOL = 1e-10


def moment_terms(p: int) -> list[tuple[int, int]]:
    """Index pairs (i <= j) of the upper triangle of the augmented moments."""
    k = p + 2
    return [(i, j) for i in range(k) for j in range(i, k)]


def moments_column(features: str | Column, label: str | Column, p: int) -> Column:
    """Aggregate: upper-triangle sums of ``z z^T`` as one ``array<double>``."""
    f = F.col(features) if isinstance(features, str) else features
    y = F.col(label) if isinstance(label, str) else label
    z = [F.lit(1.0)] + [f[i].cast("double") for i in range(p)] + [y.cast("double")]
    return F.array(*[F.sum(z[i] * z[j]) for i, j in moment_terms(p)])


def grouped_moments(df: DataFrame, group_cols: list[str], p: int, features: str = "features", label: str = "label") -> DataFrame:
    """One row per group with ``moments``, the augmented cross-product sums."""
    return df.groupBy(*group_cols).agg(moments_column(features, label, p).alias("moments"))


def add_moments(a: Column, b: Column, sign: float = 1.0) -> Column:
    """Elementwise ``a + sign * b`` of two moment arrays, JVM-side."""
    return F.zip_with(a, b, lambda x, y: x + F.lit(sign) * y)


def sum_moments(arrays: Column) -> Column:
    """Elementwise sum of an array of moment arrays (for example a group's folds)."""
    return F.aggregate(
        F.slice(arrays, 2, F.greatest(F.size(arrays) - 1, F.lit(0))),
        arrays[0],
        lambda acc, m: F.zip_with(acc, m, lambda x, y: x + y),
    )


def _matrix(m: np.ndarray, p: int) -> np.ndarray:
    k = p + 2
    s = np.zeros((k, k))
    iu = np.triu_indices(k)
    s[iu] = m
    return s + s.T - np.diag(np.diag(s))


def _centred(s: np.ndarray, p: int):
    n = s[0, 0]
    xbar = s[0, 1 : p + 1] / n
    ybar = s[0, p + 1] / n
    sxx = s[1 : p + 1, 1 : p + 1]
    c = sxx - n * np.outer(xbar, xbar)
    cy = s[1 : p + 1, p + 1] - n * xbar * ybar
    return n, xbar, ybar, sxx, c, cy


def _subset(mask: int, p: int) -> np.ndarray:
    return np.array([i for i in range(p) if (mask >> i) & 1], dtype=int)


def solve_ols(s: np.ndarray, p: int, mask: int) -> np.ndarray | None:
    """OLS with intercept on the predictors in ``mask``; None if it does not exist."""
    idx = _subset(mask, p)
    n, xbar, ybar, sxx, c, cy = _centred(s, p)
    if n < len(idx) + 1:
        return None
    coef = np.zeros(p + 1)
    if len(idx):
        cs = c[np.ix_(idx, idx)]
        d = np.diag(cs)
        raw = np.diag(sxx)[idx]
        if np.any(d <= CONSTANT_TOL * np.maximum(raw, 1e-300)):
            return None
        scale = np.sqrt(d)
        corr = cs / np.outer(scale, scale)
        if np.linalg.eigvalsh(corr)[0] <= RANK_TOL:
            return None
        coef[1 + idx] = np.linalg.solve(cs, cy[idx])
    coef[0] = ybar - xbar @ coef[1:]
    return coef


def solve_ridge(s: np.ndarray, p: int, mask: int, alpha: float) -> np.ndarray | None:
    """Ridge on centred predictors scaled to unit length, reported on the original scale.

    Minimising ``|y_c - X_n beta|^2 + alpha |beta|^2`` with ``X_n = X_c D^-1``
    is the same as solving ``(C + alpha diag(C)) b = c`` for ``b = D^-1 beta``.
    Constant predictors get coefficient 0.
    """
    idx = _subset(mask, p)
    n, xbar, ybar, sxx, c, cy = _centred(s, p)
    if n < 2:
        return None
    coef = np.zeros(p + 1)
    if len(idx):
        d = np.diag(c)[idx]
        raw = np.diag(sxx)[idx]
        live = idx[d > CONSTANT_TOL * np.maximum(raw, 1e-300)]
        if len(live):
            cs = c[np.ix_(live, live)]
            coef[1 + live] = np.linalg.solve(cs + alpha * np.diag(np.diag(cs)), cy[live])
    coef[0] = ybar - xbar @ coef[1:]
    return coef


def sse(s: np.ndarray, coef: np.ndarray) -> float:
    """Sum of squared residuals of ``coef`` on the rows summarised by ``s``."""
    v = np.concatenate([-coef, [1.0]])
    return float(max(v @ s @ v, 0.0))


def sst(s: np.ndarray, p: int) -> float:
    """Sum of squared deviations of the label from its mean."""
    n = s[0, 0]
    return float(max(s[p + 1, p + 1] - s[0, p + 1] ** 2 / n, 0.0)) if n > 0 else 0.0


def fit(s: np.ndarray, p: int, mask: int, alpha: float | None) -> np.ndarray | None:
    """OLS when ``alpha`` is None, else ridge."""
    return solve_ols(s, p, mask) if alpha is None else solve_ridge(s, p, mask, alpha)


def _solve_series(m: pd.Series, p: pd.Series, mask: pd.Series, alpha: pd.Series) -> pd.Series:
    out = []
    for mi, pi, ki, ai in zip(m, p, mask, alpha):
        if mi is None:
            out.append(None)
            continue
        pi = int(pi)
        a = None if ai is None or (isinstance(ai, float) and np.isnan(ai)) else float(ai)
        coef = fit(_matrix(np.asarray(mi, dtype=float), pi), pi, int(ki), a)
        out.append(None if coef is None else coef.tolist())
    return pd.Series(out, dtype=object)


# Not deterministic for the optimizer, so that a filter on the result does not solve each system twice.
solve_udf = F.pandas_udf(_solve_series, T.ArrayType(T.DoubleType())).asNondeterministic()


def _fold_r2_series(train: pd.Series, test: pd.Series, p: pd.Series, mask: pd.Series, alpha: pd.Series) -> pd.Series:
    out = []
    for tr, te, pi, ki, ai in zip(train, test, p, mask, alpha):
        pi = int(pi)
        a = None if ai is None or (isinstance(ai, float) and np.isnan(ai)) else float(ai)
        st = _matrix(np.asarray(te, dtype=float), pi)
        total = sst(st, pi)
        coef = fit(_matrix(np.asarray(tr, dtype=float), pi), pi, int(ki), a)
        out.append(None if coef is None or total == 0.0 else 1.0 - sse(st, coef) / total)
    return pd.Series(out, dtype=object)


fold_r2_udf = F.pandas_udf(_fold_r2_series, T.DoubleType())


def _fold_sse_series(train: pd.Series, test: pd.Series, p: pd.Series, mask: pd.Series, alpha: pd.Series) -> pd.Series:
    out = []
    for tr, te, pi, ki, ai in zip(train, test, p, mask, alpha):
        pi = int(pi)
        a = None if ai is None or (isinstance(ai, float) and np.isnan(ai)) else float(ai)
        s_tr = _matrix(np.asarray(tr, dtype=float), pi)
        coef = fit(s_tr, pi, int(ki), a)
        if coef is None:
            out.append(None)
        else:
            out.append([sse(s_tr, coef), s_tr[0, 0], sse(_matrix(np.asarray(te, dtype=float), pi), coef)])
    return pd.Series(out, dtype=object)


fold_sse_udf = F.pandas_udf(_fold_sse_series, T.ArrayType(T.DoubleType()))


def all_predictors_mask(p: int) -> int:
    """Bit mask selecting all ``p`` predictors."""
    return (1 << p) - 1


def solve(moments: Column, p: int, mask: int | Column | None = None, alpha: float | None = None) -> Column:
    """Coefficient array of the fit on ``moments`` (null when it does not exist)."""
    mask_col = F.lit(all_predictors_mask(p)) if mask is None else (F.lit(mask) if isinstance(mask, int) else mask)
    alpha_col = F.lit(alpha).cast("double") if alpha is not None else F.lit(None).cast("double")
    return solve_udf(moments, F.lit(p), mask_col.cast("long"), alpha_col)


def predict(features: str | Column, coef: str | Column) -> Column:
    """``b0 + sum(x_i * b_i)`` per row, JVM-side; null when ``coef`` is null."""
    f = F.col(features) if isinstance(features, str) else features
    b = F.col(coef) if isinstance(coef, str) else coef
    terms = F.zip_with(f, F.slice(b, 2, F.size(b) - 1), lambda x, w: x * w)
    return F.when(b.isNotNull(), b[0] + F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v))


def coefficient_rows(coefs: DataFrame, group_cols: list[str], names: list[str], coef: str = "coef") -> DataFrame:
    """Long table: one row per (group, term) with its coefficient."""
    terms = F.array(*[F.struct(F.lit(n).alias("term"), F.col(coef)[i].alias("coefficient")) for i, n in enumerate(["intercept", *names])])
    return coefs.where(F.col(coef).isNotNull()).select(*group_cols, F.explode(terms).alias("t")).select(
        *group_cols, "t.term", "t.coefficient"
    )


def subset_scores(packed: DataFrame, keys: list[str], p: int, alpha: float | None, k: int) -> DataFrame:
    """(keys, mask, r2) for every non-empty predictor subset of every group.

    ``packed`` has one row per group with its k folds' moments, ``trains`` and
    ``tests``. A group's systems are solved in one pass where its row lies; r2
    is the mean over the folds, null if one has no score.
    """
    schema = T.StructType([*[packed.schema[c] for c in keys], T.StructField("mask", T.LongType()), T.StructField("r2", T.DoubleType())])

    def score(folds: list[tuple], mask: int) -> float | None:
        scores = []
        for train, test, total in folds:
            coef = fit(train, p, mask, alpha)
            if coef is None or total == 0.0:
                return None
            scores.append(1.0 - sse(test, coef) / total)
        return float(np.mean(scores)) if len(scores) == k else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                tests = [_matrix(np.asarray(m, dtype=float), p) for m in row["tests"]]
                trains = [_matrix(np.asarray(m, dtype=float), p) for m in row["trains"]]
                folds = [(a, b, sst(b, p)) for a, b in zip(trains, tests, strict=True)]
                masks = range(1, 1 << p)
                found = pd.DataFrame({"mask": masks, "r2": pd.Series([score(folds, m) for m in masks], dtype=object)})
                yield found.assign(**{c: row[c] for c in keys})[[*keys, "mask", "r2"]]

    tasks = packed.sparkSession.sparkContext.defaultParallelism
    return packed.select(*keys, "trains", "tests").repartition(tasks, *keys).mapInPandas(run, schema)
