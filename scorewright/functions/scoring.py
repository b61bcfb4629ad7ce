"""Row-wise scoring expressions.

Scores are computed across the columns of one row, so they need no shuffle and
add their terms in a fixed left-to-right order: the same inputs always give
bit-identical doubles and therefore the same ceiling percentage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.policy import GradingPolicy


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def family_sum(cols: Sequence[str | Column]) -> Column:
    """Left-to-right sum of columns; one null term makes the sum null."""
    if not cols:
        raise ValueError("family_sum needs at least one column")
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast(T.DoubleType()), _col(den).cast(T.DoubleType()))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def weighted_sum(terms: Sequence[tuple[str | Column, float]]) -> Column:
    """Sum of ``column * weight`` in the given order; null if any term is null."""
    return family_sum([_col(c) * F.lit(float(w)) for c, w in terms])


def ceiling_percent(score: str | Column, round_digits: int | None = None) -> Column:
    """Smallest integer not below 100 * score, as a bigint.

    With ``round_digits`` the percentage is first rounded half away from zero,
    so 84.00000000000001 (0.84 computed in doubles) counts as 84.
    """
    pct = _col(score) * F.lit(100)
    if round_digits is not None:
        pct = F.round(pct, round_digits)
    return F.ceil(pct).cast(T.LongType())


def threshold_label(value: str | Column, scale: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first threshold (high to low) that ``value`` reaches.

    A chain of ``CASE WHEN`` in the JVM: null in gives null out.
    """
    v = _col(value)
    expr = None
    for threshold, label in scale:
        cond = v >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
    return F.when(v.isNotNull(), expr)


def letter_grade(ceiling: str | Column, policy: GradingPolicy) -> Column:
    return threshold_label(ceiling, policy.letter_scale, policy.lowest_letter)
