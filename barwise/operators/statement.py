"""Daily statement of recorded trades against the daily bars of their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock

KEYS = ["strategy", "symbol"]


def daily_positions(trades: DataFrame, days: DataFrame) -> DataFrame:
    """One row per strategy, symbol and day with a bar, from the day of the first trade on.

    ``trades`` are paired orders with their contract, point value and fee; ``days`` has symbol, ts
    and close. Trades count up to the morning close. Openings, closings and days are put in one
    time order per strategy and symbol, so no trade is compared with every day.
    """
    held = F.struct("close_ts", "open_price", F.when(F.col("direction") == C.SHORT, -F.col("size")).otherwise(F.col("size")).alias("size"))
    opened = trades.select(*KEYS, F.col("open_ts").alias("at"), held.alias("held"))
    pnl = (F.col("sell_price") - F.col("buy_price")) * F.col("size")
    closed = trades.where(F.col("close_ts").isNotNull()).select(*KEYS, F.col("close_ts").alias("at"), pnl.alias("pnl"))

    series = trades.groupBy(*KEYS, "contract", "point_value", "fee_per_trade").agg(F.min("open_ts").alias("since"))
    bars = days.select(F.col("symbol").alias("contract"), clock.at_time_of_day(F.to_date("ts"), C.DAILY_COMPLETE_TOD).alias("at"), "close")
    dated = series.join(bars, "contract").where(F.col("at") >= F.col("since"))
    dated = dated.select(*KEYS, "at", F.struct("close", "point_value", "fee_per_trade").alias("day"))

    events = opened.unionByName(closed, allowMissingColumns=True).unionByName(dated, allowMissingColumns=True)
    # Days come after the trades of the same moment; of trades opened at once, the one held longest counts.
    order = Window.partitionBy(*KEYS).orderBy("at", F.col("day").isNotNull(), F.col("held.close_ts").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = events.select(*KEYS, "at", "day", F.last("held", ignorenulls=True).over(so_far).alias("held"),
                         F.coalesce(F.sum("pnl").over(so_far), F.lit(0.0)).alias("realised"), F.count("pnl").over(so_far).alias("n_closed"))
    rows = rows.where(F.col("day").isNotNull())

    still_open = F.col("held.close_ts").isNull() | (F.col("held.close_ts") > F.col("at"))
    rows = rows.withColumn("position", F.when(still_open, F.col("held.size")).otherwise(0).cast("int"))
    unrealised = F.when(F.col("position") == 0, 0.0).otherwise((F.col("day.close") - F.col("held.open_price")) * F.col("position"))
    rows = rows.withColumn("unrealised", unrealised)
    equity = (F.col("realised") + F.col("unrealised")) * F.col("day.point_value") - F.col("day.fee_per_trade") * F.col("n_closed")
    return rows.select(*KEYS, F.to_date("at").alias("trade_date"), "position", F.col("day.close").alias("close"), "realised",
                       "unrealised", equity.alias("equity"))
