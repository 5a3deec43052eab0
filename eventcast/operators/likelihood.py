"""Poisson and logistic regressions per group by maximum likelihood, from sums.

Each round solves a weighted least-squares problem whose sums are one grouped aggregate, so the rows
never leave their partitions and the driver holds a few hundred numbers per group. Where the likelihood only grows towards infinite coefficients, as with
separable data, the rounds keep moving some row's prediction by about the same amount; such groups
have no fit. Where a finite maximum exists, the moves vanish within a few rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.operators import linear
from eventcast.sources.storage import materialize

ROUNDS = 30
STILL = 1e-9
# a group whose predictions still move this much after half of the rounds has no finite maximum
DRIFT = 0.5


def _poisson(eta: Column, trials: Column) -> tuple[Column, Column]:
    mean = F.exp(eta)
    return mean, mean


def _logistic(eta: Column, trials: Column) -> tuple[Column, Column]:
    share = 1 / (1 + F.exp(-eta))
    return trials * share, trials * share * (1 - share)


FAMILIES = {
    "poisson": (_poisson, lambda y, n: F.log(y + 0.1)),
    "logistic": (_logistic, lambda y, n: F.log((y + 0.5) / (n - y + 0.5))),
}


def _solve(left: list[float], right: list[float]) -> list[float] | None:
    """Solution of the symmetric system with the upper triangle ``left``; None if it is singular."""
    b = np.array(right)
    matrix = np.zeros((len(b), len(b)))
    matrix[np.triu_indices(len(b))] = left
    matrix += np.triu(matrix, 1).T
    scale = np.sqrt(np.diag(matrix))
    if not np.isfinite(matrix).all() or not np.isfinite(b).all() or np.any(scale <= 0):
        return None
    scaled = matrix / np.outer(scale, scale)
    return None if np.linalg.cond(scaled) > 1e15 else (np.linalg.solve(scaled, b / scale) / scale).tolist()


def fit(
    rows: DataFrame, group_cols: list[str], p: int, family: str, features: str = "features", label: str = "label", trials: str | None = None
) -> DataFrame:
    """(group..., ``coef``) of every group with a unique finite maximum; ``coef`` is [intercept, b_1..b_p].

    'poisson' models the expected count with a log link; 'logistic' the share of ``label`` successes
    among ``trials`` (1 by default). Rows without trials carry no weight. Groups with fewer than
    p + 1 rows or with linearly dependent predictors have no fit.
    """
    moments, link = FAMILIES[family]
    n = F.col(trials).cast("double") if trials else F.lit(1.0)
    y = F.col(label).cast("double")
    used = materialize(rows.where(n > 0).select(*group_cols, F.col(features).alias("x"), y.alias("y"), n.alias("n")))
    squares = linear.grouped_moments(used, group_cols, p, "x", "y")
    regular = squares.where(linear.solve(F.col("moments"), p).isNotNull()).select(*group_cols)
    keys = [f for f in used.schema.fields if f.name in group_cols]
    schema = T.StructType([*keys, T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("last", T.ArrayType(T.DoubleType()))])
    names = [f.name for f in keys]
    open_fits, fits = [(*r, None, None) for r in regular.select(*names).collect()], []

    z = [F.lit(1.0)] + [F.col("x")[i] for i in range(p)]
    eta = F.coalesce(linear.predict("x", "coef"), link(F.col("y"), F.col("n")))
    move = F.max(F.abs(linear.predict("x", "coef") - linear.predict("x", "last")))
    mean, weight = moments(F.col("eta"), F.col("n"))
    left = F.array(*[F.sum(F.col("w") * z[i] * z[j]) for i in range(p + 1) for j in range(i, p + 1)])
    right = F.array(*[F.sum(z[i] * (F.col("w") * F.col("eta") + F.col("y") - F.col("mean"))) for i in range(p + 1)])
    for turn in range(ROUNDS):
        if not open_fits:
            break
        # the driver has just held these few numbers per group, so they fit in each task too
        state = F.broadcast(used.sparkSession.createDataFrame(open_fits, schema))
        weighed = used.join(state, names).withColumn("eta", eta).withColumns({"mean": mean, "w": weight})
        sums = weighed.groupBy(*names).agg(F.first("coef").alias("coef"), move.alias("moved"), left.alias("left"), right.alias("right")).collect()
        fits += [(*(r[k] for k in names), r["coef"], None) for r in sums if r["moved"] is not None and r["moved"] <= STILL]
        moving = [(r, _solve(r["left"], r["right"])) for r in sums if r["moved"] is None or STILL < r["moved"] < (DRIFT if 2 * turn >= ROUNDS else float("inf"))]
        open_fits = [(*(r[k] for k in names), coef, r["coef"]) for r, coef in moving if coef]
    return used.sparkSession.createDataFrame(fits, schema).drop("last")
