"""Regression of a cell's value on its neighbours' values and on other counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.session import materialize


def with_lags(values: DataFrame, weights: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``values`` with the mean of some columns over each cell's neighbours, 0 where it has none.

    ``columns`` maps each new column to the one that it averages.
    """
    there = values.select(F.col("cell_id").alias("dst"), *[F.col(c).alias(name) for name, c in columns.items()])
    lags = weights.select("src", "dst").join(there, "dst").groupBy(F.col("src").alias("cell_id")).agg(*[F.avg(c).alias(c) for c in columns])
    joined = values.join(lags, "cell_id", "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in columns})


def spatial_lag_model(values: DataFrame, weights: DataFrame, y: str, x: Sequence[str]) -> DataFrame:
    """``term, estimate, std_error, z_score`` of ``y = rho Wy + a + b x + error``, by two-stage least squares.

    ``values`` has one row per cell with ``cell_id``, ``y`` and the columns ``x``.
    ``W`` takes the mean over a cell's neighbours. ``Wy`` depends on the errors,
    so its fit on ``x``, ``Wx`` and ``W(Wx)`` stands for it (Kelejian and Prucha
    1998). Terms are ``rho``, ``intercept`` and the names in ``x``. All values
    are null where the cells do not determine them.

    One pass over the cells adds up the products of all pairs of columns. Both
    stages follow from these few sums.
    """
    once, twice = [f"{c}_lag" for c in x], [f"{c}_lag_lag" for c in x]
    lagged = materialize(with_lags(values.select("cell_id", y, *x), weights, {"y_lag": y, **dict(zip(once, x))}))
    lagged = with_lags(lagged, weights, dict(zip(twice, once))).withColumn("one", F.lit(1.0))
    names = ["one", *x, *once, *twice, "y_lag", y]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = lagged.agg(*[F.sum(F.col(names[i]).cast("double") * F.col(names[j])) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0

    # Columns of the model, as combinations of the columns above: the fit of Wy, then 1 and x.
    known, lag, target = len(names) - 2, len(names) - 2, len(names) - 1
    model = np.zeros((len(names), len(x) + 2))
    model[:known, 0] = np.linalg.pinv(products[:known, :known], hermitian=True) @ products[:known, lag]
    model[range(len(x) + 1), range(1, len(x) + 2)] = 1.0
    squares = model.T @ products @ model
    terms = ["rho", "intercept", *x]
    rows = [(term, None, None, None) for term in terms]
    size = np.sqrt(np.diag(squares))
    if size.all() and np.linalg.eigvalsh(squares / np.outer(size, size))[0] > 1e-12:
        inverse = np.linalg.inv(squares)
        estimate = inverse @ model.T @ products[:, target]
        rest = np.zeros(len(names))
        rest[target], rest[lag], rest[: len(x) + 1] = 1.0, -estimate[0], -estimate[1:]
        error = np.sqrt(max(rest @ products @ rest, 0.0) / products[0, 0] * np.diag(inverse))
        rows = [(t, float(b), float(e), float(b / e) if e else None) for t, b, e in zip(terms, estimate, error)]
    return values.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, z_score double")
