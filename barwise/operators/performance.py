"""Trade performance: counts, profit, wins and losses, and currency totals.

Every report is one ``groupBy`` with partial aggregation, so hot groups are
combined map-side. A zero-profit trade is a loss; with no closed trades the
counts and sum are 0 and the ratios null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import constants as C

METRICS = ["n_trades", "sum_profit", "profit_per_trade", "wins", "losses", "win_pct"]


def metric_aggs(pnl: str = "pnl") -> list[Column]:
    p = F.col(pnl)
    return [
        F.count(p).alias("n_trades"),
        F.coalesce(F.sum(p), F.lit(0.0)).cast("double").alias("sum_profit"),
        F.count_if(p > 0).alias("wins"),
        F.count_if(p <= 0).alias("losses"),
    ]


def with_ratios(df: DataFrame, zero_when_empty: bool = False) -> DataFrame:
    """profit_per_trade and win_pct; null without trades unless ``zero_when_empty``."""
    ppt = F.try_divide(F.col("sum_profit"), F.col("n_trades").cast("double"))
    pct = F.try_divide(F.col("wins") * F.lit(100.0), F.col("n_trades").cast("double"))
    if zero_when_empty:
        ppt, pct = F.coalesce(ppt, F.lit(0.0)), F.coalesce(pct, F.lit(0.0))
    return df.withColumn("profit_per_trade", ppt.cast("double")).withColumn("win_pct", pct.cast("double"))


def summarize(trades: DataFrame, by: list[str], pnl: str = "pnl") -> DataFrame:
    """Performance per group of ``by``; only groups having trade rows appear."""
    grouped = trades.groupBy(*by).agg(*metric_aggs(pnl)) if by else trades.agg(*metric_aggs(pnl))
    return with_ratios(grouped).select(*by, *METRICS)


def summarize_over(groups: DataFrame, trades: DataFrame, by: list[str], pnl: str = "pnl") -> DataFrame:
    """Performance for every row of ``groups``, zero counts where it has no closed trades."""
    agg = trades.where(F.col(pnl).isNotNull()).groupBy(*by).agg(*metric_aggs(pnl))
    joined = groups.select(*by).distinct().join(agg, by, "left")
    filled = joined.select(
        *by,
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"),
        F.coalesce("sum_profit", F.lit(0.0)).alias("sum_profit"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("losses", F.lit(0)).cast("long").alias("losses"),
    )
    return with_ratios(filled).select(*by, *METRICS)


def currency_totals(perf: DataFrame, point_value=C.DEFAULT_POINT_VALUE, fee=C.DEFAULT_FEE) -> DataFrame:
    """fee_total = n_trades * fee, net_currency = sum_profit * point_value - fee_total."""
    pv = point_value if isinstance(point_value, Column) else F.lit(float(point_value))
    fe = fee if isinstance(fee, Column) else F.lit(float(fee))
    fee_total = (F.col("n_trades") * fe).cast("double")
    return perf.withColumn("fee_total", fee_total).withColumn(
        "net_currency", (F.col("sum_profit") * pv - F.col("fee_total")).cast("double")
    )


def instrument_costs(perf: DataFrame, instruments: DataFrame, on: str = "symbol", by_order_symbol: bool = False) -> DataFrame:
    """Currency totals with each contract's point value and fee, 50 and 50 without one.

    With ``by_order_symbol`` the ledger symbol is matched to ``order_symbol``; when
    several contracts share it the smallest contract symbol is used.
    """
    key = "order_symbol" if by_order_symbol else "symbol"
    costs = instruments.groupBy(F.col(key).alias("_k")).agg(
        F.min_by(F.struct("point_value", "fee_per_trade"), F.col("symbol")).alias("_c")
    )
    joined = perf.join(costs, perf[on] == costs["_k"], "left")
    out = currency_totals(
        joined,
        F.coalesce(F.col("_c.point_value"), F.lit(C.DEFAULT_POINT_VALUE)),
        F.coalesce(F.col("_c.fee_per_trade"), F.lit(C.DEFAULT_FEE)),
    )
    return out.drop("_k", "_c")
