"""How well indicators rank the price moves that follow them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A Column, or a function from the series window to one, as in ``custom.with_column_indicator``.
Indicator = Column | Callable[[Window], Column]


def trend_indicators() -> dict[str, Indicator]:
    """How far the fast average is above the slow one, the close above its daily average, and the net cross."""
    return {
        "ema_gap": F.try_divide("ema_fast", "ema_slow") - 1,
        "daily_gap": F.try_divide("close", "daily_sma") - 1,
        "net_cross": F.col("net_cross"),
    }


def rank_correlations(bars: DataFrame, indicators: Mapping[str, Indicator], horizons: Sequence[int]) -> DataFrame:
    """Per symbol, indicator and horizon, the correlation of the indicator's ranks with those of the move that follows.

    The move at a horizon is the relative change of the close over that many bars. Values equal to 9 decimals
    share their mean rank. Bars where either side is null or NaN do not count; fewer than 3 bars, or only one
    value on a side, give null.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    values = [(i if isinstance(i, Column) else i(series)).cast("double").alias(f"_value_{k}") for k, i in enumerate(indicators.values())]
    moves = [(F.try_divide(F.lead("close", h).over(series), F.col("close")) - 1).alias(f"_move_{h}") for h in horizons]
    known = lambda c: F.round(F.nanvl(c, F.lit(None).cast("double")), 9)
    pairs = [F.struct(F.lit(name).alias("indicator"), F.lit(h).alias("horizon"), known(f"_value_{k}").alias("value"), known(f"_move_{h}").alias("move"))
             for k, name in enumerate(indicators) for h in horizons]
    rows = bars.select("symbol", *values, *moves).select("symbol", F.inline(F.array(*pairs)))
    rows = rows.withColumn("_both", F.col("value").isNotNull() & F.col("move").isNotNull())

    keys = ["symbol", "indicator", "horizon"]
    for side in ("value", "move"):  # twice the mean rank: the first rank of a tie and its last
        order = Window.partitionBy(*keys, "_both").orderBy(side)
        rows = rows.withColumn(f"_{side}_rank", F.when(F.col("_both"), (F.rank().over(order) + F.count(F.lit(1)).over(order)).cast("double")))
    a, b = F.col("_value_rank"), F.col("_move_rank")
    varied = (F.count(a) >= 3) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))  # corr fails on a side with one value
    return rows.groupBy(*keys).agg(F.count(a).alias("n_bars"), F.when(varied, correlation).alias("rank_corr"))
