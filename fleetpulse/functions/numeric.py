"""Numeric column helpers: integer means, clamps, score shapes and three rounding rules.

The health scores must equal, bit for bit, values produced with three different rounding rules:

* ``round_exact_half_even``: round the double's exact binary value to ``n`` decimals, exact ties
  to even (2.675 is stored just below 2.675, so it gives 2.67). Used for subsystem scores.
* ``round_scaled_half_even``: multiply by ``10**n`` in double, round to the nearest integer with
  ties to even, divide back (2.675 gives 2.68). Used for the final score.
* ``round_half_up``: half up on the double's shortest decimal form (0.6665 gives 0.667). Used for
  habit metrics. This is Spark's own ``round``.

All three stay JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer quotient truncated toward zero; NULL when either side is NULL."""
    return F.call_function("div", _col(a), _col(b))


def int_mean(c: str | Column) -> Column:
    """Aggregate: mean of a bigint column truncated to an integer (sum div count)."""
    x = _col(c)
    return int_div(F.sum(x), F.count(x))


def clip(v: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp to ``[lo, hi]``. Fill NULL and NaN first: ``least`` skips NULL and ranks NaN highest."""
    return F.least(F.lit(hi), F.greatest(F.lit(lo), v))


def over(x: str | Column, threshold: float, per_unit: float) -> Column:
    """Lose ``per_unit`` points for every unit above ``threshold``, clamped to 0..100."""
    return clip(F.lit(100.0) - F.greatest(F.lit(0.0), _col(x) - F.lit(threshold)) * F.lit(per_unit))


def away(x: str | Column, target: float, per_unit: float) -> Column:
    """Lose ``per_unit`` points for every unit on either side of ``target``, clamped to 0..100."""
    return clip(F.lit(100.0) - F.abs(F.lit(target) - _col(x)) * F.lit(per_unit))


def round_exact_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round the exact binary value of a double to ``digits`` decimals, exact ties to even.

    ``format_number`` formats the exact value with half-even rounding; the grouping commas it
    adds from 1,000 up are removed before the cast back to double.
    """
    text = F.regexp_replace(F.format_number(_col(x), digits), ",", "")
    return text.cast("double")


def round_scaled_half_even(x: str | Column, digits: int = 2) -> Column:
    """``rint(x * 10**digits) / 10**digits`` in double: the rounding NumPy and pandas apply."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def round_half_up(x: str | Column, digits: int) -> Column:
    """Half up on the double's shortest decimal form, as SQL ``ROUND`` on a double."""
    return F.round(_col(x), digits)


def exact_quotient_half_up(numerator: str | Column, denominator: int, digits: int) -> Column:
    """``numerator / denominator`` for an integer numerator, rounded half up on the exact
    quotient and returned as double (903 / 60 gives 15.1)."""
    n = _col(numerator).cast("decimal(20,0)")
    q = n / F.lit(denominator).cast("decimal(10,0)")
    return F.round(q, digits).cast("double")


def nan_to(c: str | Column, default: float) -> Column:
    """Replace NaN by ``default``; NULL stays NULL."""
    return F.nanvl(_col(c), F.lit(float(default)))


# Readings are summed as decimals with this many fractional digits, exactly and in any order.
MEAN_SCALE = 9
# Readings from this size on, infinite ones and NaN are summed as doubles instead.
MEAN_LIMIT = 1e18


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact, order-independent sum of a double column.

    Each value enters as the decimal of its shortest form, rounded to ``MEAN_SCALE`` places.
    Partial sums merge exactly, so batch, streaming and any partitioning give the same bits. Values that
    no decimal holds are summed beside them: the result is a struct of both sums.
    """
    x = _col(c)
    ordinary = F.abs(x) < MEAN_LIMIT
    exact = F.sum(F.when(ordinary, x).cast(f"decimal(38,{MEAN_SCALE})"))
    return F.struct(exact.alias("exact"), F.sum(F.when(~ordinary, x)).alias("rest"))


def total_of_sums(c: str | Column) -> Column:
    """Aggregate: the sum of several :func:`exact_sum` results."""
    x = _col(c)
    return F.struct(F.sum(x["exact"]).alias("exact"), F.sum(x["rest"]).alias("rest"))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean from an :func:`exact_sum` and a count: the sum rounded once to double, then divided. NaN if any
    value was, NULL if there was none."""
    exact, rest = _col(total)["exact"].cast("double"), _col(total)["rest"]
    return F.when(_col(count) > 0, F.coalesce(exact + rest, exact, rest) / _col(count))


def exact_mean(c: str | Column) -> Column:
    """Aggregate: mean of a double column from an exact sum (NULL when no value)."""
    x = _col(c)
    return mean_of(exact_sum(x), F.count(x))
