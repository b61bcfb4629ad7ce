"""Least-squares regression on many columns.

The products of all pairs of columns are summed in one aggregation, which adds
up within tasks before anything is shuffled; one row of sums reaches the
driver, where a small system of equations gives the weights.  Values are summed
as whole numbers, so that the same rows give the same weights in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values are summed in whole multiples of one over this.
STEPS = 1_000_000

# Directions in which the columns hardly vary, relative to the widest, get no weight.
LEAST_SPREAD = 1e-9


@dataclass(frozen=True)
class LinearModel:
    n: int
    intercept: float
    weights: dict[str, float]

    def predicted(self) -> Column:
        """The prediction from a row's columns; null where one of them is."""
        return reduce(lambda total, w: total + F.col(w[0]) * F.lit(w[1]), self.weights.items(), F.lit(self.intercept))


def fit_linear(rows: DataFrame, features: Sequence[str], target: str) -> LinearModel | None:
    """The line through ``target`` with the least squared error; None without complete rows.

    Rows with a null in any of the columns are left out.  Values beyond a
    billion fail the job.
    """
    columns = [*features, target]
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))
    whole = rows.where(complete).select(*(F.round(F.col(c) * STEPS).cast("decimal(15,0)").alias(f"v{i}") for i, c in enumerate(columns)))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = whole.agg(F.count("*"), *(F.sum(f"v{i}") for i in range(len(columns))), *(F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i, j in pairs)).first()
    n = sums[0]
    if not n:
        return None
    totals, products = [int(s) for s in sums[1 : len(columns) + 1]], sums[len(columns) + 1 :]
    # Exact until the last division, so that close columns lose no digits.
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(pairs, products):
        spread[i, j] = spread[j, i] = (n * int(product) - totals[i] * totals[j]) / (n * STEPS) ** 2
    weights = np.linalg.pinv(spread[:-1, :-1], rcond=LEAST_SPREAD, hermitian=True) @ spread[:-1, -1]
    means = np.array(totals) / (n * STEPS)
    return LinearModel(n, float(means[-1] - weights @ means[:-1]), dict(zip(features, weights.tolist())))
