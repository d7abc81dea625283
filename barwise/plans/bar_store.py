"""A bar table that takes in new ticks and rebuilds only the trading days they touch.

A store is a folder with three tables. ``ticks`` holds each print once, as first received, by load, trading
day and block of tick ids; prints that are not valid keep their reason and make no bars. ``bars`` holds the
bars of each day that a load touched. ``builds`` names the loads of each day, and the last one counts, so
readers see a load when its rows are there and never half of it. What a stopped load left behind is never
read, and the load can be repeated. One writer per store at a time.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.operators import bars as B
from barwise.operators import ticks as ticks_of
from barwise.session import run_dir
from barwise.sources import sinks, tables

ID_BITS = 26  # tick ids of one block
PARTS = [T.StructField("load", T.LongType()), T.StructField("day", T.DateType())]
TICKS = T.StructType([*schemas.QUARANTINE.fields, *PARTS, T.StructField("id_block", T.LongType())])
BARS = T.StructType([*schemas.BARS.fields, *PARTS])
BUILDS = T.StructType([*PARTS, T.StructField("received", T.TimestampNTZType())])
BAR_KEY = ["symbol", "session", "interval_min", "ts"]


def _stored(spark: SparkSession, store: str, also: int | None = None) -> DataFrame:
    """The prints of all finished loads, and those of load ``also``."""
    loads = [r[0] for r in sinks.read(spark, f"{store}/builds", BUILDS).select("load").distinct().collect()]
    return sinks.read(spark, f"{store}/ticks", TICKS).where(F.col("load").isin([*loads, *([] if also is None else [also])]))


def take_in(ticks: DataFrame, store: str) -> int:
    """Add raw ``ticks`` to the store and rebuild the bars of the trading days with new valid prints; the load's number.

    Loads come in the order in which their ticks were received. Copies of a stored print change nothing;
    only the blocks of ids that the load holds are read to find them. Ticks without a time make no bars.
    """
    spark, load = ticks.sparkSession, time.time_ns()
    block = F.coalesce(F.shiftright("tick_id", ID_BITS).cast("long"), F.lit(-1)).alias("id_block")
    blocks = ticks.groupBy(block).agg(F.max("recv_ts")).collect()  # no more than the table has partitions
    known = _stored(spark, store).where(F.col("id_block").isin([b[0] for b in blocks]))
    fresh = ticks_of.new_prints(ticks, known).withColumn("load", F.lit(load)).withColumn("day", clock.trading_date("ts"))
    sinks.append(fresh.select("*", block), f"{store}/ticks", ["load", "day", "id_block"])

    valid = _stored(spark, store, load).where(F.col("reason").isNull() & F.col("day").isNotNull())
    days = [r[0] for r in valid.where(F.col("load") == load).select("day").distinct().collect()]  # a row per trading day
    if days:
        day = F.when(F.col("interval_min") == C.DAILY_INTERVAL, F.to_date("ts")).otherwise(clock.trading_date("ts"))
        bars = B.all_bars(valid.where(F.col("day").isin(days))).withColumn("load", F.lit(load)).withColumn("day", day)
        sinks.append(bars, f"{store}/bars", ["load", "day", "interval_min"])
    received = max((b[1] for b in blocks if b[1] is not None), default=None)
    sinks.append(spark.createDataFrame([(load, day, received) for day in [None, *days]], BUILDS).coalesce(1), f"{store}/builds")
    return load


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    """Prints that were taken in but are not valid, with their reason."""
    return _stored(spark, store).where(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.fieldNames())


def read_bars(spark: SparkSession, store: str, before: int | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """The bar table: the last build of each trading day. Other builds are pruned by their folders.

    With ``before``, the table as it was before that load; with ``days``, only those trading days.
    """
    builds = sinks.read(spark, f"{store}/builds", BUILDS).where("day IS NOT NULL")
    if before is not None:
        builds = builds.where(F.col("load") < before)
    if days is not None:
        builds = builds.where(F.col("day").isin(days))
    last = builds.groupBy("day").agg(F.max("load").alias("load")).collect()
    name = F.concat_ws(" ", F.col("day").cast("string"), F.col("load").cast("string"))
    bars = sinks.read(spark, f"{store}/bars", BARS)
    return bars.where(name.isin([f"{b['day']} {b['load']}" for b in last])).select(*schemas.BARS.fieldNames())


def changes(spark: SparkSession, store: str, load: int) -> DataFrame:
    """Bars that ``load`` added or altered, with ``change``: new or revised."""
    built = sinks.read(spark, f"{store}/bars", BARS).where(F.col("load") == load).select(*schemas.BARS.fieldNames())
    values = F.struct(*(c for c in schemas.BARS.fieldNames() if c not in BAR_KEY))
    days = [r[0] for r in sinks.read(spark, f"{store}/builds", BUILDS).where(F.col("load") == load).select("day").dropna().collect()]
    old = read_bars(spark, store, load, days).select(*(F.col(c).alias(f"_{c}") for c in BAR_KEY), values.alias("_old"))
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BAR_KEY]  # bars outside the sessions have none
    rows = built.withColumn("_new", values).join(old, same_key, "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
    return rows.select(*schemas.BARS.fieldNames(), F.when(F.col("_old").isNull(), "new").otherwise("revised").alias("change"))


def _received(spark: SparkSession, base_dir: str, store: str, until=None) -> DataFrame:
    """Raw ticks received since the last load, and before ``until`` if given."""
    ticks = tables.ticks(spark, base_dir)
    since = sinks.read(spark, f"{store}/builds", BUILDS).agg(F.max("received")).first()[0]
    if since is not None:
        ticks = ticks.where(F.col("recv_ts") >= F.lit(since))  # others may have come at the same moment
    return ticks if until is None else ticks.where(F.col("recv_ts") < F.lit(until))


def refresh(spark: SparkSession, base_dir: str, store: str, until=None) -> DataFrame:
    """Take in what was received since the last load, and before ``until`` if given; the bar table after it."""
    take_in(_received(spark, base_dir, store, until), store)
    return read_bars(spark, store)


def bar_store_update(spark: SparkSession, base_dir: str, load_date: dt.date = dt.date(2026, 3, 27), store: str | None = None) -> DataFrame:
    """The nightly update: take in the ticks received on ``load_date``; the bars it added or altered.

    Ticks received on earlier dates that the store at ``store`` lacks, as all do in a new one, are taken in before.
    """
    store = store or run_dir(spark, "bar_store")
    start = dt.datetime.combine(load_date, dt.time())
    earlier = _received(spark, base_dir, store, start)
    if not earlier.isEmpty():
        take_in(earlier, store)
    return changes(spark, store, take_in(_received(spark, base_dir, store, start + dt.timedelta(days=1)), store))


def incremental_bar_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bar table built in two loads: all ticks received before the last day, then that day's.

    The second load rebuilds the days that its ticks belong to and leaves the others as they are.
    """
    store = out_dir or run_dir(spark, "bar_store")
    last_day = tables.ticks(spark, base_dir).agg(F.date_trunc("day", F.max("recv_ts")).cast("timestamp_ntz")).first()[0]
    refresh(spark, base_dir, store, until=last_day)
    return refresh(spark, base_dir, store)
