"""Tick and bar jobs: ingest, quality, bars, the bar store and the daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.operators import align, bars as B, calendar, indicators, ticks as T
from barwise.plans import inputs
from barwise.session import run_dir
from barwise.sources import sinks, tables


def tick_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean tick table and quarantine under ``out_dir``, written in one pass.

    First prints are written once, partitioned by status (clean or quarantine);
    each output is one partition of that table, so readers prune to it. A rerun
    writes a new version with the same rows.
    """
    out = out_dir or run_dir(spark, "tick_ingest")
    prints = T.first_prints(tables.ticks(spark, base_dir))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    sinks.replace(prints.withColumn("status", status), f"{out}/ticks", partition_by=["status"])
    return clean_ticks(spark, out)


def _ingested(spark: SparkSession, out_dir: str):
    schema = StructType([*schemas.QUARANTINE.fields, StructField("status", StringType(), True)])
    return sinks.read(spark, f"{out_dir}/ticks", schema)


def clean_ticks(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ingested(spark, out_dir).where(F.col("status") == "clean").select(*schemas.CLEAN_TICKS.fieldNames())


def tick_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ingested(spark, out_dir).where(F.col("status") == "quarantine").select(*schemas.QUARANTINE.fieldNames())


def tick_quality_report(spark: SparkSession, base_dir: str, late_seconds: int = 60) -> DataFrame:
    return T.quality_report(tables.ticks(spark, base_dir), late_seconds)


def in_session(spark: SparkSession, base_dir: str, session: int | None = C.MORNING) -> DataFrame:
    sessions = None if session is None else [session]
    labelled = T.with_session(inputs.valid_ticks(spark, base_dir, sessions), session)
    return labelled.select("tick_id", "symbol", "ts", "price", "volume", "session")


def trading_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trading_date_parts(inputs.valid_ticks(spark, base_dir))


def time_since_open(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.time_since_open(inputs.valid_ticks(spark, base_dir))


def minute_bars(spark: SparkSession, base_dir: str, minutes: int = 5, session: int | None = C.MORNING) -> DataFrame:
    sessions = None if session is None else [session]
    return B.minute_bars(inputs.valid_ticks(spark, base_dir, sessions), minutes, session)


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.daily_bars(inputs.valid_ticks(spark, base_dir))


def tick_bar_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw ticks to the bar table, partitioned by interval; a rerun replaces the table."""
    out = out_dir or run_dir(spark, "tick_bar_build")
    clean = tick_ingest(spark, base_dir, f"{out}/ingest")
    sinks.replace(B.all_bars(clean), f"{out}/bars", partition_by=["interval_min"])
    return read_bar_table(spark, f"{out}/bars")


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read(spark, path, schemas.BARS)


def quote_history_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "quote_history_load")
    return sinks.write_and_read(B.load_quote_history(tables.daily_quotes(spark, base_dir)), f"{out}/daily_history")


def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.normalize_quotes(tables.daily_quotes(spark, base_dir))


def stamp_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.stamp_quotes(tables.daily_quotes(spark, base_dir))


def daily_series_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.daily_series(spark, base_dir)


def scan_bars(spark: SparkSession, base_dir: str, symbols=None, start=None, end=None,
              interval: int = 5, session: int | None = C.MORNING, store: str | None = None) -> DataFrame:
    """Bars of chosen contracts from the bar store (tick bars plus downloaded history).

    Without ``symbols`` every contract is chosen, and without dates every day. ``store`` is a
    folder that :func:`build_store` has filled; without it the store is built for this scan.
    """
    if store is None:
        store = run_dir(spark, "scan_bars")
        build_store(spark, base_dir, store)
    return scan_store(spark, f"{store}/build/bars", f"{store}/history/daily_history", symbols, start, end, interval, session)


def build_store(spark: SparkSession, base_dir: str, store: str) -> None:
    """Write the bar table and the downloaded history that scans read."""
    tick_bar_build(spark, base_dir, f"{store}/build")
    quote_history_load(spark, base_dir, f"{store}/history")


def scan_store(spark: SparkSession, bars_path: str, history_path: str, symbols, start, end, interval: int,
               session: int | None) -> DataFrame:
    """Scan the written bar table and daily history: the interval prunes partitions, and
    symbol, session and the ts range are pushed to the parquet reader."""
    tick_bars = B.scan(read_bar_table(spark, bars_path), symbols, start, end, interval, session)
    if interval != C.DAILY_INTERVAL:
        return tick_bars
    history = B.scan(sinks.read(spark, history_path, schemas.BARS), symbols, start, end, interval, session)
    return B.merge_daily(history, tick_bars)


def settlement_calendar(spark: SparkSession, base_dir: str, first_month="2025-01", last_month="2026-03",
                        out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "settlement_calendar")
    cal = calendar.settlement_calendar(spark, tables.holidays(spark, base_dir), first_month, last_month)
    return sinks.write_and_read(cal, f"{out}/settlement_calendar")


def published_settlement_calendar(spark: SparkSession, base_dir: str, first_month="2025-01", last_month="2026-03",
                                  as_of: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Settlement dates as the exchange published them by ``as_of``, else by the rule, written as a table."""
    out = out_dir or run_dir(spark, "published_settlement_calendar")
    rule = calendar.settlement_calendar(spark, tables.holidays(spark, base_dir), first_month, last_month)
    cal = calendar.with_notices(rule, tables.settlement_notices(spark, base_dir), as_of)
    return sinks.write_and_read(cal, f"{out}/settlement_calendar")


def _written_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled 1-minute bars, written once so that what follows does not read the ticks again."""
    one = B.labelled_minutes(inputs.valid_ticks(spark, base_dir))
    return sinks.write_and_read(one, f"{run_dir(spark, 'minutes')}/minutes")


def with_settlement(spark: SparkSession, base_dir: str, minutes: int = 5, session: int | None = C.MORNING) -> DataFrame:
    bars = B.roll_up(_written_minutes(spark, base_dir), minutes, session)
    cal = calendar.calendar_for(spark, tables.holidays(spark, base_dir), bars)
    flagged = calendar.flag_settlement(bars.withColumn("_td", clock.trading_date("ts")), cal, "_td")
    return flagged.select("symbol", "ts", "is_settlement")


def _intraday_and_daily(spark: SparkSession, base_dir: str, minutes: int, session: int | None):
    one = _written_minutes(spark, base_dir)
    history = B.load_quote_history(tables.daily_quotes(spark, base_dir))
    daily = inputs.morning_daily(B.merge_daily(history, B.daily_from_minutes(one)))
    return B.roll_up(one, minutes, session), daily


def same_day(spark: SparkSession, base_dir: str, minutes: int = 5, session: int | None = C.MORNING) -> DataFrame:
    bars, daily = _intraday_and_daily(spark, base_dir, minutes, session)
    return align.attach_daily(bars.select("symbol", "ts"), daily, ["close"]).select("symbol", "ts", "same_day")


def align_timeframes(spark: SparkSession, base_dir: str, minutes: int = 5, session: int | None = C.MORNING,
                     mode: str = align.COMPLETED) -> DataFrame:
    bars, daily = _intraday_and_daily(spark, base_dir, minutes, session)
    joined = align.attach_daily(bars.select("symbol", "ts"), daily, ["close"], mode)
    return joined.select("symbol", "ts", F.col("daily.daily_date").alias("daily_date"), F.col("daily.close").alias("daily_close"))


def align_intraday_feeds(spark: SparkSession, base_dir: str, minutes: int = 5, coarser=(15, 30, 60)) -> DataFrame:
    """Morning bars with the latest completed bar of each coarser feed and of the daily series."""
    one = _written_minutes(spark, base_dir)
    history = B.load_quote_history(tables.daily_quotes(spark, base_dir))
    daily = inputs.morning_daily(B.merge_daily(history, B.daily_from_minutes(one)))
    complete = clock.at_time_of_day(F.to_date("ts"), C.DAILY_COMPLETE_TOD)
    feeds = {"daily": daily.select("symbol", complete.alias("done"), F.col("ts").alias("label"), "close")}
    for m in coarser:
        done = F.col("ts") + F.make_dt_interval(mins=F.lit(m))
        feeds[f"m{m}"] = B.roll_up(one, m, C.MORNING).select("symbol", done.alias("done"), F.col("ts").alias("label"), "close")
    seen = align.attach_feeds(B.roll_up(one, minutes, C.MORNING).select("symbol", "ts", "close"), feeds)
    parts = [F.col(f"m{m}.{field}").alias(f"{name}_{m}") for m in coarser for field, name in (("label", "ts"), ("close", "close"))]
    return seen.select("symbol", "ts", "close", *parts, F.to_date("daily.label").alias("daily_date"), F.col("daily.close").alias("daily_close"))


def sma(spark: SparkSession, base_dir: str, period: int = 6) -> DataFrame:
    daily = inputs.morning_daily(inputs.daily_series(spark, base_dir))
    return indicators.sma(daily, ["symbol"], "close", period, "sma").select("symbol", "ts", "close", "sma")


def ema(spark: SparkSession, base_dir: str, period: int = 80, minutes: int = 5, session: int | None = C.MORNING) -> DataFrame:
    bars = minute_bars(spark, base_dir, minutes, session).select("symbol", "ts", "close")
    return indicators.ema(bars, ["symbol"], "close", period, "ema")


def crossover(spark: SparkSession, base_dir: str, fast: int = 80, slow: int = 200, minutes: int = 5,
              session: int | None = C.MORNING) -> DataFrame:
    bars = minute_bars(spark, base_dir, minutes, session).select("symbol", "ts", "close")
    rows = indicators.with_row_number(bars, ["symbol"], "_rn")
    rows = indicators.ema(rows, ["symbol"], "close", fast, "fast", rn="_rn")
    rows = indicators.ema(rows, ["symbol"], "close", slow, "slow", rn="_rn")
    return indicators.crossover(rows, ["symbol"], "fast", "slow", "cross").select("symbol", "ts", "cross")


def net_cross(spark: SparkSession, base_dir: str, lookback: int = 80, fast: int = 80, slow: int = 200) -> DataFrame:
    crosses = crossover(spark, base_dir, fast, slow)
    summed = indicators.trailing_sum(crosses, ["symbol"], "cross", lookback, "net_cross")
    return summed.select("symbol", "ts", F.col("net_cross").cast("int").alias("net_cross"))


def session_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted average price, volume and print count per contract, trading date
    and session, from valid ticks inside a session (combined map-side)."""
    ticks = T.with_session(inputs.valid_ticks(spark, base_dir), None).where(F.col("session").isNotNull())
    ticks = ticks.withColumn("trading_date", clock.trading_date("ts"))
    return ticks.groupBy("symbol", "trading_date", "session").agg(
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_prints"),
    )


def tick_latency_report(spark: SparkSession, base_dir: str, accuracy: int = 10_000, late_seconds: int = 60) -> DataFrame:
    """Feed delay of first arrivals (recv_ts - ts, milliseconds) per contract and trading
    date: median, 95th and 99th percentile, maximum, and prints later than ``late_seconds``.

    Quantiles come from ``percentile_approx``, a mergeable sketch with bounded memory per
    group (rank error at most 1 / ``accuracy``), so a busy contract is combined map-side.
    """
    prints = T.first_prints(tables.ticks(spark, base_dir))
    delay = (F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts")) / 1000.0).alias("delay_ms")
    rows = prints.select("symbol", clock.trading_date("ts").alias("trading_date"), delay)
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("symbol", "trading_date").agg(
        F.count(F.lit(1)).alias("n_prints"),
        q.alias("_q"),
        F.max("delay_ms").alias("max_ms"),
        F.count_if(F.col("delay_ms") > late_seconds * 1000.0).alias("n_late"),
    ).select(
        "symbol", "trading_date", "n_prints",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
        "max_ms", "n_late",
    )
