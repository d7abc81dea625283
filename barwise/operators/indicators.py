"""Moving averages and crossovers over bar series.

Each series is one key (a contract, or a parameter set and a contract) ordered
by ``ts``. A bar series holds at most one row per bucket, so its length is set by
the calendar and the interval, not by how many ticks a contract trades.

Periods of exponential averages may be Python ints or Columns, so that one plan computes many.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Decay exponent of one full block: d ** block <= e ** -50, about 2e-22, far below
# double precision, while the in-block rescaling d ** -pos stays below e ** 50.
_BLOCK_DECAY = 50.0


def _lit(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def series_window(keys: list[str], order: str = "ts"):
    return Window.partitionBy(*keys).orderBy(order)


def with_row_number(df: DataFrame, keys: list[str], out: str = "rn", order: str = "ts") -> DataFrame:
    return df.withColumn(out, F.row_number().over(series_window(keys, order)))


def ema(df: DataFrame, keys: list[str], value: str, period, out: str, order: str = "ts", rn: str | None = None) -> DataFrame:
    """Exponential average seeded by the mean of the first ``period`` values.

    Null for the first n-1 rows, the mean of the first n at row n, then
    ``alpha * x + (1 - alpha) * previous`` with ``alpha = 2 / (n + 1)``.

    The recurrence is evaluated as a blocked scan in window functions only. Rows
    from the seed on are cut into blocks of ``ceil(50 / ln(1 / d))`` rows, with
    ``d = 1 - alpha``: inside a block a running sum of ``c * d ** -pos`` gives the
    value started from zero, and the value entering a block is the end value of
    the block before, because anything older is scaled by at most ``d ** block <=
    e ** -50``, below double precision. The result does not depend on
    partitioning or on series length, and the series is never collected.
    """
    p = f"_{out}_"
    w = series_window(keys, order)
    n = _lit(period).cast("double")
    rows = df
    rn_col = rn
    if rn_col is None:
        rn_col = p + "rn"
        rows = rows.withColumn(rn_col, F.row_number().over(w))
    alpha = F.lit(2.0) / (n + F.lit(1.0))
    d = F.lit(1.0) - alpha
    block = F.when(n <= 1, F.lit(1.0)).otherwise(
        F.ceil(F.lit(_BLOCK_DECAY) / F.log(F.try_divide(n + 1, n - 1))).cast("double")
    )
    j = (F.col(rn_col) - n).cast("long")
    rows = rows.withColumn(p + "cs", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn(p + "j", F.when(j >= 0, j))
    rows = rows.withColumn(p + "blk", F.floor(F.col(p + "j") / block).cast("long"))
    rows = rows.withColumn(p + "pos", (F.col(p + "j") - F.col(p + "blk") * block).cast("long"))
    c = F.when(F.col(p + "j") == 0, F.col(p + "cs") / n).otherwise(alpha * F.col(value))
    within = Window.partitionBy(*keys, p + "blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    scaled = F.sum(F.when(F.col(p + "j").isNotNull(), c * F.pow(d, -F.col(p + "pos")))).over(within)
    rows = rows.withColumn(p + "L", F.pow(d, F.col(p + "pos")) * scaled)
    block_end = F.col(p + "pos") == (block - 1)
    carry = F.last(F.when(block_end, F.col(p + "L")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    value_expr = F.when(
        F.col(p + "j").isNotNull(),
        F.pow(d, F.col(p + "pos") + 1) * F.coalesce(carry, F.lit(0.0)) + F.col(p + "L"),
    )
    rows = rows.withColumn(out, value_expr)
    return rows.drop(*[c for c in rows.columns if c.startswith(p)])


def sma(df: DataFrame, keys: list[str], value: str, period: int, out: str, order: str = "ts") -> DataFrame:
    """Mean of the current value and the ``period - 1`` before it; null until ``period`` rows exist."""
    frame = series_window(keys, order).rowsBetween(-(period - 1), 0)
    return df.withColumn(
        out, F.when(F.count(F.col(value)).over(frame) == period, F.avg(F.col(value)).over(frame))
    )


def sign_of(fast: Column, slow: Column) -> Column:
    """Sign of ``fast - slow`` rounded to 9 places."""
    apart = fast - slow
    return F.when(F.abs(apart) >= 5e-10, F.signum(apart)).when(apart.isNotNull(), F.lit(0.0)).cast("int")


def cross(sign: Column, series: WindowSpec) -> Column:
    """+1 when ``sign`` turns positive after the last non-zero one was negative, -1 for the
    opposite; a touch of zero is not a cross."""
    prev = F.last(F.when(sign != 0, sign), ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    return F.when((sign > 0) & (prev < 0), F.lit(1)).when((sign < 0) & (prev > 0), F.lit(-1)).otherwise(F.lit(0)).cast("int")


def crossover(df: DataFrame, keys: list[str], fast: str, slow: str, out: str = "cross", order: str = "ts") -> DataFrame:
    """``df`` with the crosses (see :func:`cross`) of two of its columns."""
    rows = df.withColumn(f"_{out}_sign", sign_of(F.col(fast), F.col(slow)))
    return rows.withColumn(out, cross(F.col(f"_{out}_sign"), series_window(keys, order))).drop(f"_{out}_sign")


def trailing(total: Column, length: int, series: WindowSpec) -> Column:
    """What a running sum has gained over the current row and the ``length - 1`` before it."""
    return total - F.coalesce(F.lag(total, length).over(series), F.lit(0))


def trailing_sum(df: DataFrame, keys: list[str], value: str, length: int | str, out: str, order: str = "ts", rn: str | None = None,
                 choices: list[int] | None = None) -> DataFrame:
    """Sum of the whole numbers in ``value`` over the current row and the ``length - 1`` before it.

    It is the difference of two running sums, which takes one step a row whatever the length. ``length``
    may name a column: the earlier sum then is one for each of ``choices``, the lengths it holds, or is
    found by an equi-join on the row number (``rn``, if known).
    """
    w, p = series_window(keys, order), f"_{out}_"
    rows = df.withColumn(p + "cum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if choices or not isinstance(length, str):
        gained = [F.when(F.lit(True) if n == length else F.col(length) == n, trailing(F.col(p + "cum"), n, w)) for n in choices or [length]]
        return rows.withColumn(out, F.coalesce(*gained).cast("long")).drop(p + "cum")
    rn_col = rn or p + "rn"
    if rn is None:
        rows = with_row_number(rows, keys, rn_col, order)
    earlier = rows.select(*keys, (F.col(rn_col) + F.col(length)).alias(rn_col), F.col(p + "cum").alias(p + "prev"))
    rows = rows.join(earlier, [*keys, rn_col], "left")
    rows = rows.withColumn(out, (F.col(p + "cum") - F.coalesce(p + "prev", F.lit(0))).cast("long"))
    return rows.drop(p + "cum", p + "prev", *([rn_col] if rn is None else []))


def array_functions() -> tuple[Callable, Callable]:
    """The same averages and crosses on numpy arrays, for functions that see a whole series or go on with one.

    They are made anew by each call, so that they travel to the workers inside the function that uses them.
    """

    def average(x: np.ndarray, before: int, total: float, last: float, period: int) -> tuple[np.ndarray, float, float]:
        """Averages of ``x`` (NaN until there is one) after ``before`` earlier values, whose sum was ``total`` and last average
        ``last``; and both for what follows."""
        out, first = np.full(len(x), np.nan), max(0, period - before)  # the value that makes the first average
        if first > len(x):
            return out, total + x.sum(), last
        if first:
            total += x[:first].sum()
            last = out[first - 1] = total / period
        series = pd.Series(np.concatenate([[last], x[first:]])).ewm(alpha=2 / (period + 1), adjust=False).mean().to_numpy()
        out[first:] = series[1:]
        return out, total, series[-1]

    def crosses(fast: np.ndarray, slow: np.ndarray, sign: int = 0) -> tuple[np.ndarray, int]:
        """Crosses of two lines after the last non-zero ``sign`` of their difference, and that sign for what follows."""
        apart = np.nan_to_num(fast - slow)
        signs = np.concatenate([[sign], np.where(np.abs(apart) >= 5e-10, np.sign(apart), 0)]).astype(int)
        known = signs[np.maximum.accumulate(np.where(signs != 0, np.arange(len(signs)), 0))]
        return np.where((signs[1:] != 0) & (known[:-1] != 0) & (signs[1:] != known[:-1]), signs[1:], 0), known[-1]

    return average, crosses
