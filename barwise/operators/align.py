"""Align intraday bars with the daily series without looking ahead.

The daily side is reduced to one row per (symbol, calendar date) holding that
date's bar and the latest bar of an earlier date; intraday bars then pick one by
an equi-join on (symbol, date). The per-date table grows with contracts × days,
not with bars, and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock

COMPLETED, STAMPED = "completed", "stamped"


def attach_feeds(bars: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """``bars`` (symbol, ts, close) with, per feed, a struct column (label, close) of its latest completed bar.

    Each feed has symbol, ``done`` (when its bar is complete), label and close. A bar sees what is
    complete at or before its own ts, however old; null if nothing is. Bars and feeds are put
    in one time order per contract, so any number of feeds costs one shuffle.
    """
    events = bars.select("symbol", F.col("ts").alias("done"), F.col("ts").alias("label"), "close", F.lit(None).cast("string").alias("_feed"))
    for name, feed in feeds.items():
        events = events.unionByName(feed.select("symbol", "done", "label", "close", F.lit(name).alias("_feed")))
    w = Window.partitionBy("symbol").orderBy("done", F.col("_feed").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    latest = [
        F.last(F.when(F.col("_feed") == name, F.struct("label", "close")), ignorenulls=True).over(w).alias(name) for name in feeds
    ]
    seen = events.select("symbol", F.col("label").alias("ts"), "close", "_feed", *latest)
    return seen.where(F.col("_feed").isNull()).drop("_feed")


def daily_by_date(bars: DataFrame, daily: DataFrame, fields: list[str]) -> DataFrame:
    """Per (symbol, date) of the intraday bars: ``same`` (that date's daily bar) and ``prev``."""
    days = bars.select("symbol", F.to_date("ts").alias("date")).distinct()
    d = daily.select(
        "symbol",
        F.to_date("ts").alias("date"),
        F.struct(F.to_date("ts").alias("daily_date"), *fields).alias("same"),
    )
    grid = days.join(d, ["symbol", "date"], "full")
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return grid.withColumn("prev", F.last("same", ignorenulls=True).over(w))


def attach_daily(bars: DataFrame, daily: DataFrame, fields: list[str], mode: str = COMPLETED, out: str = "daily",
                 days_from: DataFrame | None = None) -> DataFrame:
    """Each bar gets ``out`` = the latest daily bar visible at its ``ts`` and ``same_day``.

    Completed mode shows a date's bar from 13:45:00 of that date; stamped mode
    from 00:00:00. ``same_day`` is whether the bar's calendar date has a daily bar.
    ``days_from`` (any frame with symbol and ts covering the bars) lists the dates;
    passing the scanned bars keeps the per-date table off a long plan above them.
    """
    if mode not in (COMPLETED, STAMPED):
        raise ValueError(f"mode must be {COMPLETED!r} or {STAMPED!r}")
    table = daily_by_date(days_from if days_from is not None else bars, daily, fields)
    joined = bars.withColumn("_date", F.to_date("ts")).join(
        table.withColumnRenamed("date", "_date"), ["symbol", "_date"], "left"
    )
    if mode == COMPLETED:
        visible_today = F.col("same").isNotNull() & (clock.time_of_day("ts") >= C.DAILY_COMPLETE_TOD)
    else:
        visible_today = F.col("same").isNotNull()
    return (
        joined.withColumn(out, F.when(visible_today, F.col("same")).otherwise(F.col("prev")))
        .withColumn("same_day", F.col("same").isNotNull())
        .drop("_date", "same", "prev")
    )
