"""Market prints that follow recorded orders: the slippage they show, and what held an order up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock
from barwise.operators.bars import bucket_start


def earliest(orders: DataFrame, prints: DataFrame, since: str, what: Column, out: str) -> DataFrame:
    """``orders`` with ``out``: the smallest ``what`` over the prints of the order's contract from the time ``since`` on.

    Prints are reduced to the smallest of each minute. An order looks at single prints only in the
    minute of ``since`` and otherwise at whole minutes, so a busy contract stays cheap.
    """
    prints = prints.withColumn("_minute", bucket_start("ts", 1, None)).withColumn("_what", what)
    orders = orders.withColumn("_minute", bucket_start(since, 1, None))

    wanted = orders.select("order_id", F.col(since).alias("_since"), F.col("contract").alias("symbol"), "_minute")
    at_once = prints.join(wanted, ["symbol", "_minute"]).where(F.col("ts") >= F.col("_since"))
    at_once = at_once.groupBy("order_id").agg(F.min("_what").alias("_at_once"))

    minutes = prints.groupBy("symbol", "_minute").agg(F.min("_what").alias("_what"))
    events = minutes.unionByName(wanted.select("symbol", "_minute", "order_id"), allowMissingColumns=True)
    # From the last minute to the first; an order comes before the prints of its own minute.
    back = Window.partitionBy("symbol").orderBy(F.desc("_minute"), F.col("order_id").isNull())
    later = F.min("_what").over(back.rowsBetween(Window.unboundedPreceding, 0))
    next_minutes = events.withColumn("_later", later).where(F.col("order_id").isNotNull()).select("order_id", "_later")

    found = orders.join(next_minutes, "order_id", "left").join(at_once, "order_id", "left")
    return found.withColumn(out, F.least("_at_once", "_later")).drop("_minute", "_later", "_at_once")


def first_fills(orders: DataFrame, prints: DataFrame, window_minutes: int) -> DataFrame:
    """``orders`` with ``fill``: the first print (ts, tick_id, price) of the order's contract from
    ``inserted_at`` on, null if none comes within ``window_minutes``."""
    found = earliest(orders, prints, "inserted_at", F.struct("ts", "tick_id", "price"), "fill")
    in_time = F.col("fill.ts") <= F.col("inserted_at") + F.make_dt_interval(mins=F.lit(window_minutes))
    return found.withColumn("fill", F.when(in_time, F.col("fill")))


def delays(orders: DataFrame, prints: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """How late each order was written after its bar ended, and why.

    ``no_tick_s`` of the delay went by before any newer print of the contract arrived, since only a print
    closes a bar; the rest is the program's. The larger part names the ``cause``. Without a newer print the
    whole delay counts as waiting. Orders written by the end of the bar have no delay and no cause.
    """
    orders = orders.withColumn("_end", F.col("signal_ts") + F.make_dt_interval(mins=F.lit(bar_minutes)))
    after_end = lambda c: F.greatest((clock.micros_since_epoch(c) - clock.micros_since_epoch("_end")) / 1_000_000, F.lit(0.0))
    rows = earliest(orders, prints, "_end", F.col("recv_ts"), "_arrival").withColumn("delay_s", after_end("inserted_at"))
    arrival = F.when(F.col("_arrival").isNotNull(), after_end("_arrival"))
    rows = rows.withColumn("no_tick_s", F.least(arrival, "delay_s")).withColumn("program_s", F.col("delay_s") - F.col("no_tick_s"))
    cause = F.when(F.col("delay_s") > 0, F.when(F.col("no_tick_s") >= F.col("program_s"), "no_tick").otherwise("program"))
    return rows.select("order_id", "strategy", "symbol", "signal_ts", "delay_s", "no_tick_s", "program_s", cause.alias("cause"))


def slippage(filled: DataFrame) -> DataFrame:
    """Points and currency lost per order between signal and fill price; negative is a gain."""
    sign = F.when(F.col("side") == C.BUY, 1.0).otherwise(-1.0)
    lost = sign * (F.col("fill.price") - F.col("price"))
    return filled.select("order_id", "strategy", "symbol", F.col("fill.ts").alias("fill_ts"), F.col("fill.price").alias("fill_price"),
                         lost.alias("slippage"), (lost * F.col("size") * F.col("point_value")).alias("slippage_currency"))
