"""Least-squares models fitted in one distributed pass.

The normal equations need only the cross-product sums X'X and X'y, which are
a single aggregation over the training rows (map-side partial sums, one row
out).  The k-by-k system (k = number of features + 1) is then solved on the
driver; it is tiny whatever the data size.  Predictions are a plain Spark
expression, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str,
                      ridge: float = 0.0) -> dict[str, float]:
    """Coefficients (with 'intercept') of target ~ features over rows where all are non-null."""
    names = ["intercept", *features]
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    kept = df.where(F.col(target).isNotNull())
    for f in features:
        kept = kept.where(F.col(f).isNotNull())
    k = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(cols[i] * y).alias(f"xy_{i}") for i in range(k)]
    row = kept.agg(*sums).first()
    if row is None or row["xx_0_0"] is None:
        return {n: float("nan") for n in names}
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    if ridge:
        xtx[1:, 1:] += ridge * np.eye(k - 1)
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return dict(zip(names, map(float, beta)))


def predict(coefficients: dict[str, float]) -> Column:
    expr = F.lit(coefficients["intercept"])
    for name, value in coefficients.items():
        if name != "intercept":
            expr = expr + F.lit(value) * F.col(name)
    return expr
