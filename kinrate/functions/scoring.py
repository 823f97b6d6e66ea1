"""Column expressions for similarity, prediction and scoring arithmetic.

Division follows IEEE rules where the evaluation defines them (x/0 is +Infinity, 0/0
is NaN), written as explicit cases because Spark's ANSI mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
INF = float("inf")

# Added before rounding a prediction, so that one landing on an exact half rounds up no matter
# in which order its weighted sum was accumulated.
HALF_GUARD = 1e-9
# Added before an error is put into its tenth; errors are exact to the last few bits.
TENTH_GUARD = 1e-12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def similarity_from_distance(sq_distance: Column | str) -> Column:
    """``1 / (1 + d)`` for a sum of squared rating differences ``d``; in (0, 1]."""
    return F.lit(1.0) / (F.lit(1.0) + _col(sq_distance))


def ratio_or_nan(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with x/0 = +-Infinity and 0/0 = NaN, as IEEE division gives."""
    num, den = _col(num), _col(den)
    return (F.when(den != 0, num / den)
            .when(num.isNull() | den.isNull(), F.lit(None))
            .when(num > 0, F.lit(INF))
            .when(num < 0, F.lit(-INF))
            .otherwise(F.lit(NAN)))


def mean_or_nan(total: Column | str, count: Column | str) -> Column:
    """``total / count``, NaN when ``count`` is 0 (a mean over no keys)."""
    total, count = _col(total), _col(count)
    return F.when(count != 0, total / count).otherwise(F.lit(NAN))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when ``den`` is 0 (a prediction with zero total weight)."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den)


def relative_error(prediction: Column | str, actual: Column | str) -> Column:
    """``|p - a| / a``; +Infinity when a = 0 and p != 0, NaN when both are 0."""
    p, a = _col(prediction), _col(actual)
    return (F.when(a != 0, F.abs(p - a) / a)
            .when(p == 0, F.lit(NAN))
            .otherwise(F.lit(INF)))


def round_half_up(c: Column | str, guard: float = HALF_GUARD) -> Column:
    """Round to a whole number, exact halves upward (2.5 -> 3, -2.5 -> -2)."""
    return F.floor(_col(c) + F.lit(0.5 + guard))


def is_hit(prediction: Column | str, actual: Column | str, tolerance: float = 1.0) -> Column:
    """True when the rounded prediction is within ``tolerance`` of the actual rating."""
    return F.abs(round_half_up(prediction) - _col(actual)) <= F.lit(float(tolerance))
