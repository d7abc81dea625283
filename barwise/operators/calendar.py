"""Settlement calendar and the settlement-day flag.

The calendar has one row per month, so it is always broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import clock


def _month(value) -> Column:
    if isinstance(value, Column):
        return F.trunc(value, "month")
    return F.trunc(F.to_date(F.lit(f"{value}-01") if len(str(value)) == 7 else F.lit(str(value))), "month")


def closed_days(holidays: DataFrame) -> DataFrame:
    """Dates on which the market is closed all day; notices do not close it."""
    return holidays.where(F.col("full_day")).select(F.col("holiday_date").alias("day")).distinct()


def settlement_calendar(spark: SparkSession, holidays: DataFrame, first_month="2025-01", last_month="2026-03") -> DataFrame:
    """Third Wednesday of each month, or the first trading day after it.

    After the last closed day every weekday trades, so the search for each month
    stops three days past the later of its third Wednesday and that day.
    """
    closed = closed_days(holidays)
    last_closed = closed.agg(F.max("day")).scalar()
    months = spark.range(1).select(
        F.explode(F.sequence(_month(first_month), _month(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    third = F.date_add(F.next_day(F.date_sub("month", 1), "Wed"), 14)
    days = months.withColumn("third", third).select(
        "month",
        F.explode(F.sequence(F.col("third"), F.date_add(F.greatest(F.col("third"), last_closed), 3))).alias("day"),
    )
    weekdays = days.where(F.dayofweek("day").between(2, 6))
    open_days = weekdays.join(F.broadcast(closed), "day", "left_anti")
    return open_days.groupBy("month").agg(F.min("day").alias("settlement_date"))


def months_of(bars: DataFrame, ts: str = "ts") -> tuple[Column, Column]:
    """First and last month of the bars' trading dates."""
    span = bars.select(clock.trading_date(ts).alias("d"))
    return F.trunc(span.agg(F.min("d")).scalar(), "month"), F.trunc(span.agg(F.max("d")).scalar(), "month")


def calendar_for(spark: SparkSession, holidays: DataFrame, bars: DataFrame, ts: str = "ts") -> DataFrame:
    """Settlement calendar over the months the bars span."""
    return settlement_calendar(spark, holidays, *months_of(bars, ts))


def with_notices(calendar: DataFrame, notices: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The calendar with published dates in place of the rule's, and the ``source`` of each.

    The latest notice for a month counts (of equal times the largest notice_id), among those
    published by ``as_of`` if given. One without a date withdraws the earlier ones.
    """
    seen = notices if as_of is None else notices.where(F.col("published_at") <= clock.ntz(as_of))
    latest = seen.groupBy(F.trunc("contract_month", "month").alias("month")).agg(
        F.max_by("settlement_date", F.struct("published_at", "notice_id")).alias("_published")
    )
    source = F.when(F.col("_published").isNotNull(), F.lit("published")).otherwise(F.lit("rule"))
    return calendar.join(latest, "month", "left").select(
        "month", F.coalesce("_published", "settlement_date").alias("settlement_date"), source.alias("source")
    )


def on_settlement_dates(df: DataFrame, calendar: DataFrame, day: str = "trading_date", out: str = "is_settlement") -> DataFrame:
    """``out`` is true when ``day`` is any month's settlement date, as a published one may lie outside its month."""
    dates = F.broadcast(calendar.select(F.col("settlement_date").alias("_settle")).distinct())
    return df.join(dates, F.col(day) == F.col("_settle"), "left").withColumn(out, F.col("_settle").isNotNull()).drop("_settle")


def flag_settlement(df: DataFrame, calendar: DataFrame, day: str = "trading_date", out: str = "is_settlement") -> DataFrame:
    """``out`` is true when ``day`` is its month's settlement date; never null."""
    cal = F.broadcast(calendar.select(F.col("month").alias("_month"), F.col("settlement_date").alias("_settle")))
    joined = df.join(cal, F.trunc(F.col(day), "month") == F.col("_month"), "left")
    return joined.withColumn(out, F.coalesce(F.col(day) == F.col("_settle"), F.lit(False))).drop("_month", "_settle")
