"""OHLCV bars from ticks, and the daily bars of the downloaded history.

Buckets are ``[start, start + m)``, anchored at the session open (08:45 for the
morning, 15:00 of the trading date for the night, midnight without a session).
Open and close break ties on ``ts`` by tick id. Every aggregate here is
partial/final, so a busy contract is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.schemas import BAR_COLUMNS
from barwise.functions import clock
from barwise.functions.codes import clean_symbol
from barwise.operators.ticks import with_session

SESSION_END = {C.MORNING: 0, C.NIGHT: C.NIGHT_END}  # daily bar stamps, seconds after midnight


def check_interval(minutes: int) -> int:
    if minutes not in C.MINUTE_INTERVALS:
        raise ValueError(f"bar interval must be one of {C.MINUTE_INTERVALS} minutes, got {minutes!r}")
    return minutes


def anchor_offset(session: int | None, minutes: int) -> int:
    """Seconds after midnight, modulo the bucket length, at which buckets start."""
    anchor = {C.MORNING: C.MORNING_OPEN, C.NIGHT: C.NIGHT_OPEN}.get(session, 0)
    return anchor % (minutes * 60)


def bucket_start(ts: str, minutes: int, session: int | None):
    """Start of the ``minutes`` bucket holding ``ts``."""
    tod = clock.time_of_day(ts)
    length = minutes * 60
    start_tod = tod - F.pmod(tod - F.lit(anchor_offset(session, minutes)), F.lit(length))
    return clock.at_time_of_day(F.to_date(ts), start_tod)


def _bar_columns(session, minutes: int):
    sess = F.lit(session).cast("int") if not isinstance(session, str) else F.col(session).cast("int")
    return [
        "symbol",
        sess.alias("session"),
        F.lit(minutes).cast("int").alias("interval_min"),
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.lit(-1).cast("long").alias("open_interest"),
    ]


def _ohlcv_from_ticks():
    order = clock.order_key()
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ]


def minute_bars(valid: DataFrame, minutes: int, session: int | None = C.MORNING) -> DataFrame:
    """Bars of ``minutes`` from valid ticks; ``session=None`` keeps every tick, anchored at midnight."""
    check_interval(minutes)
    ticks = with_session(valid, session) if session is not None else valid
    bucketed = ticks.withColumn("bucket", bucket_start("ts", minutes, session))
    bars = bucketed.groupBy("symbol", F.col("bucket").alias("ts")).agg(*_ohlcv_from_ticks())
    return bars.select(*_bar_columns(session, minutes))


def daily_bars(valid: DataFrame) -> DataFrame:
    """One bar per (symbol, session, trading date) of the ticks inside a session."""
    ticks = with_session(valid, None).where(F.col("session").isNotNull())
    ticks = ticks.withColumn("trading_date", clock.trading_date("ts"))
    bars = ticks.groupBy("symbol", "session", "trading_date").agg(*_ohlcv_from_ticks())
    return bars.withColumn("ts", stamp(F.col("trading_date"), F.col("session"))).select(
        *_bar_columns("session", C.DAILY_INTERVAL)
    )


def stamp(day, session, session_end: dict[int, int] | None = None):
    """Date plus the session-end clock time of its session (no day is added)."""
    ends = session_end or SESSION_END
    secs = F.when(session == F.lit(C.NIGHT), F.lit(ends[C.NIGHT])).otherwise(F.lit(ends[C.MORNING]))
    return clock.at_time_of_day(day, secs)


def labelled_minutes(valid: DataFrame, minutes: int = 1) -> DataFrame:
    """1-minute bars (or 5- or 15-minute ones) of valid ticks per (symbol, session label, bucket).

    The label is the tick's session (null outside both), so the one bucket that straddles
    a session edge (05:00) yields one row per label.
    """
    ticks = with_session(valid, None).withColumn("_bucket", bucket_start("ts", minutes, None))
    return ticks.groupBy("symbol", "session", F.col("_bucket").alias("ts")).agg(*_ohlcv_from_ticks())


def labelled_order():
    """The time order of labelled bars: in the bucket that two labels share, the night's last second comes first."""
    return F.when(F.col("session").isNull(), F.timestamp_add("SECOND", F.lit(30), F.col("ts"))).otherwise(F.col("ts"))


def _ohlcv_from_minutes():
    return [
        F.min_by("open", labelled_order()).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", labelled_order()).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ]


def roll_up(minutes_table: DataFrame, minutes: int, session: int | None) -> DataFrame:
    """``minutes`` bars of one session (or all hours) from :func:`labelled_minutes`."""
    check_interval(minutes)
    src = minutes_table if session is None else minutes_table.where(F.col("session") == F.lit(session))
    rolled = src.groupBy("symbol", bucket_start("ts", minutes, session).alias("bucket")).agg(*_ohlcv_from_minutes())
    return rolled.withColumnRenamed("bucket", "ts").select(*_bar_columns(session, minutes))


def daily_from_minutes(minutes_table: DataFrame) -> DataFrame:
    """Daily bars per (symbol, session, trading date) from :func:`labelled_minutes`."""
    days = (
        minutes_table.where(F.col("session").isNotNull())
        .withColumn("trading_date", clock.trading_date("ts"))
        .groupBy("symbol", "session", "trading_date")
        .agg(*_ohlcv_from_minutes())
        .withColumn("ts", stamp(F.col("trading_date"), F.col("session")))
    )
    return days.select(*_bar_columns("session", C.DAILY_INTERVAL))


def all_bars(valid: DataFrame) -> DataFrame:
    """Every minute interval for both sessions, plus daily bars, from one shuffle of the ticks.

    Ticks are dealt out by trading date and contract, which every bar lies within. So 1-minute bars and
    the coarser ones that nest inside them (all anchors are whole minutes) are made where the ticks are,
    and the bars of a date lie in few tasks. ``valid`` is read twice, first for the ranges: pass a written table.
    """
    ticks = with_session(valid, None).where(F.col("session").isNotNull())
    ticks = ticks.select("symbol", "session", clock.trading_date("ts").alias("_day"), "ts", "tick_id", "price", "volume")
    group = ["_day", "symbol", "session"]
    one = ticks.repartitionByRange("_day", "symbol").withColumn("_minute", bucket_start("ts", 1, None))
    one = one.groupBy(*group, "_minute").agg(*_ohlcv_from_ticks()).withColumnRenamed("_minute", "ts")

    def bar(minutes: int, start):
        return F.struct(F.lit(minutes).alias("interval_min"), start.alias("start"))

    starts = [
        bar(m, F.when(F.col("session") == C.MORNING, bucket_start("ts", m, C.MORNING)).otherwise(bucket_start("ts", m, C.NIGHT)))
        for m in C.MINUTE_INTERVALS
    ]
    starts.append(bar(C.DAILY_INTERVAL, stamp(F.col("_day"), F.col("session"))))
    parts = one.withColumn("_bar", F.explode(F.array(*starts))).groupBy(*group, "_bar.interval_min", "_bar.start")
    bars = parts.agg(*_ohlcv_from_minutes()).withColumnRenamed("start", "ts")
    return bars.withColumn("open_interest", F.lit(-1).cast("long")).select(*BAR_COLUMNS)


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Downloaded bars in the bar layout, one row per input row, symbol as given."""
    return quotes.select(
        "symbol",
        F.col("session").cast("int").alias("session"),
        F.date_trunc("second", F.col("trade_date").cast("timestamp_ntz")).cast("timestamp_ntz").alias("ts"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("long").alias("volume"),
        F.lit(-1).cast("long").alias("open_interest"),
    )


def stamp_quotes(quotes: DataFrame, session_end: dict[int, int] | None = None) -> DataFrame:
    return quotes.select(
        "symbol",
        "session",
        "trade_date",
        stamp(F.col("trade_date"), F.col("session"), session_end).alias("ts"),
        "close",
    )


def load_quote_history(quotes: DataFrame, session_end: dict[int, int] | None = None) -> DataFrame:
    """Latest download per (symbol, session, trade_date) as daily bars."""
    latest = (
        quotes.withColumn("symbol", clean_symbol("symbol"))
        .groupBy("symbol", "session", "trade_date")
        .agg(F.max(F.struct("downloaded_at", "close", "open", "high", "low", "volume")).alias("r"))
    )
    return latest.select(
        "symbol",
        F.col("session").cast("int").alias("session"),
        F.lit(C.DAILY_INTERVAL).cast("int").alias("interval_min"),
        stamp(F.col("trade_date"), F.col("session"), session_end).alias("ts"),
        F.col("r.open").cast("double").alias("open"),
        F.col("r.high").cast("double").alias("high"),
        F.col("r.low").cast("double").alias("low"),
        F.col("r.close").cast("double").alias("close"),
        F.col("r.volume").cast("long").alias("volume"),
        F.lit(-1).cast("long").alias("open_interest"),
    )


def merge_daily(history: DataFrame, from_ticks: DataFrame) -> DataFrame:
    """One daily series per (symbol, session): tick-derived bars win over history on a key."""
    keys = ["symbol", "session", "ts"]
    kept = history.join(from_ticks.select(*keys), keys, "left_anti").select(*BAR_COLUMNS)
    return kept.unionByName(from_ticks.select(*BAR_COLUMNS))


def scan(store: DataFrame, symbols, start, end, interval: int, session: int | None) -> DataFrame:
    """Bars of chosen contracts (``None``: every contract in ``store``), an inclusive date
    range (``None``: no bound), one interval and optionally one session."""
    if interval != C.DAILY_INTERVAL:
        check_interval(interval)
    cond = F.col("interval_min") == F.lit(interval)
    if symbols is not None:
        cond = cond & F.col("symbol").isin([s.strip().upper() for s in symbols])
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("ts") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    if session is not None:
        cond = cond & (F.col("session") == F.lit(session))
    return store.where(cond).select(*BAR_COLUMNS)
