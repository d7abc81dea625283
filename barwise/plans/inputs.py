"""Derived inputs shared by the jobs: valid ticks, bars and the daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.operators import bars as B
from barwise.operators import calendar
from barwise.operators import ticks as T
from barwise.functions.clock import session_of
from barwise.session import run_dir
from barwise.sources import sinks, tables

# Fixed clock for jobs that compare with "now"; runs never read the real clock.
DEFAULT_NOW = dt.datetime(2026, 3, 27, 14, 0, 0)
# Strategy name the default backtests record under.
DEFAULT_STRATEGY = "EmaFadeShort"


def valid_ticks(spark: SparkSession, base_dir: str, sessions: list[int] | None = None) -> DataFrame:
    """Valid ticks; with ``sessions``, only prints of those sessions, by the time of the copy that counts."""
    valid = T.valid_ticks(tables.ticks(spark, base_dir))
    return valid if sessions is None else valid.where(session_of("ts").isin(list(sessions)))


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloaded history merged with tick-derived daily bars; tick bars win on a key.

    The merge uses the tick bars twice, so they are written first and the ticks read once.
    """
    days = sinks.write_and_read(B.daily_bars(valid_ticks(spark, base_dir)), run_dir(spark, "daily_bars"))
    return B.merge_daily(B.load_quote_history(tables.daily_quotes(spark, base_dir)), days)


def morning_daily(series: DataFrame) -> DataFrame:
    return series.where(F.col("session") == C.MORNING).select("symbol", "ts", "close")


def strategy_inputs(spark: SparkSession, base_dir: str, out_dir: str, profile: C.Profile,
                    bars_path: str | None = None) -> dict[str, DataFrame]:
    """Bars, morning daily series and settlement calendar for one profile, written once
    under ``out_dir`` so the strategy plan re-reads them instead of re-aggregating ticks.

    Ticks are aggregated once, into labelled 1-minute bars; the profile's bars and the
    daily bars are rolled up from those. With ``bars_path``, a bar table that ``tick_bar_build``
    wrote, both come from there and no ticks are read."""
    if bars_path is None:
        # The profile's session, plus the morning session that the daily series reads.
        sessions = None if profile.session is None else sorted({profile.session, C.MORNING})
        minutes = sinks.write_and_read(B.labelled_minutes(valid_ticks(spark, base_dir, sessions)), f"{out_dir}/minutes")
        bars = sinks.write_and_read(B.roll_up(minutes, profile.interval_min, profile.session), f"{out_dir}/bars")
        tick_days = B.daily_from_minutes(minutes)
    elif profile.session is None:
        raise ValueError("a bar table holds the bars of each session; the profile must name one")
    else:
        store = sinks.read(spark, bars_path, schemas.BARS)
        bars = B.scan(store, None, None, None, profile.interval_min, profile.session)
        tick_days = B.scan(store, None, None, None, C.DAILY_INTERVAL, None)
    history = B.load_quote_history(tables.daily_quotes(spark, base_dir))
    daily = sinks.write_and_read(morning_daily(B.merge_daily(history, tick_days)), f"{out_dir}/daily")
    cal = sinks.write_and_read(calendar.calendar_for(spark, tables.holidays(spark, base_dir), bars), f"{out_dir}/calendar")
    return {"bars": bars, "daily": daily, "calendar": cal, "instruments": tables.instruments(spark, base_dir)}
