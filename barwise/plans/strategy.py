"""The crossover strategy as one lazy plan: features, candidates, position, orders, trades.

Parameters come either from a :class:`~barwise.constants.Profile` (literals) or,
for a parameter grid, from columns carried on every bar, with ``param_id`` added
to the series key. From the candidates on, the two forms share one code path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock
from barwise.operators import align, calendar, indicators, ledger, signals
from barwise.operators.rules import Rule

FEATURE_COLUMNS = [
    "symbol", "ts", "close", "trading_date", "tod", "ema_fast", "ema_slow", "cross", "net_cross",
    "daily_sma", "same_day", "is_settlement",
]

def param(profile: C.Profile | None, name: str):
    """A parameter as a Python value (profile) or as the bar column of that name (grid)."""
    return getattr(profile, name) if profile is not None else F.col(name)


def as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def daily_averages(daily: DataFrame, periods: list[int]) -> DataFrame:
    """The daily series with ``averages``: the mean of the last n closes for each n of ``periods``, from exact sums."""
    w = Window.partitionBy("symbol").orderBy("ts")
    total = F.sum(F.col("close").cast("decimal(38,10)")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = daily.select("symbol", "ts", F.row_number().over(w).alias("_rn"), total.alias("_sum"))
    earlier = lambda n: F.coalesce(F.lag("_sum", n).over(w), F.lit(0).cast("decimal(38,10)"))
    means = [F.when(F.col("_rn") >= n, ((F.col("_sum") - earlier(n)) / n).cast("double")) for n in periods]
    return rows.select("symbol", "ts", F.array(*means).cast("array<double>").alias("averages"))


def with_daily(rows: DataFrame, daily: DataFrame, periods: list[int], days_from: DataFrame) -> DataFrame:
    """Bars with their trading date, clock time, whether their date has a daily bar, and the daily ``averages`` they see.

    ``days_from`` (symbol, ts) names the dates; a written table keeps the per-date work off the plan of ``rows``.
    """
    rows = rows.withColumn("trading_date", clock.trading_date("ts")).withColumn("tod", clock.time_of_day("ts"))
    seen = align.attach_daily(rows, daily_averages(daily, periods), ["averages"], align.COMPLETED, "_daily", days_from.select("symbol", "ts"))
    return seen.withColumn("averages", F.col("_daily.averages")).drop("_daily")


def with_profile_daily(rows: DataFrame, daily: DataFrame, profile: C.Profile, days_from: DataFrame) -> DataFrame:
    """:func:`with_daily` with the one average of ``profile`` as ``daily_sma``; null without a period."""
    periods = [] if profile.sma_period is None else [profile.sma_period]
    average = F.col("averages")[0] if periods else F.lit(None).cast("double")
    return with_daily(rows, daily, periods, days_from).withColumn("daily_sma", average).drop("averages")


def features(bars: DataFrame, daily: DataFrame, settlement: DataFrame, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    """Per intraday bar, every input the rules read (see FEATURE_COLUMNS).

    ``daily`` is the morning daily series (symbol, ts, close); ``settlement`` the calendar.
    """
    keys = ["symbol"]
    rows = indicators.with_row_number(bars, keys, "_rn")
    rows = indicators.ema(rows, keys, "close", profile.fast_period, "ema_fast", rn="_rn")
    rows = indicators.ema(rows, keys, "close", profile.slow_period, "ema_slow", rn="_rn")
    rows = indicators.crossover(rows, keys, "ema_fast", "ema_slow", "cross")
    rows = indicators.trailing_sum(rows, keys, "cross", profile.lookback, "net_cross").drop("_rn")
    rows = with_profile_daily(rows.withColumn("net_cross", F.col("net_cross").cast("int")), daily, profile, bars)
    return calendar.flag_settlement(rows, settlement, "trading_date", "is_settlement")


def warmed_up(profile: C.Profile | None) -> Column:
    """Both averages defined and, when a daily period is set, the daily average too."""
    base = F.col("ema_fast").isNotNull() & F.col("ema_slow").isNotNull()
    if profile is not None:
        return base & F.col("daily_sma").isNotNull() if profile.sma_period is not None else base
    return base & (F.col("sma_period").isNull() | F.col("daily_sma").isNotNull())


def short_rules(profile: C.Profile) -> list[Rule]:
    """The short strategy as rules over the features."""
    warm, settle, exact = warmed_up(profile), profile.settle_exit_tod, profile.exact_exit_time
    return [
        Rule(C.SHORT_OPEN_CODE, warm & signals.entry_candidate(C.SHORT), profile.short_size),
        Rule(C.SETTLEMENT_EXIT, warm & signals.settlement_candidate(settle, exact)),
        Rule(C.DAY_CLOSE_EXIT, warm & signals.reversal_candidate(profile.close_exit_tod, exact, settle)),
    ]


@dataclass(frozen=True)
class Gate:
    """Execution-mode gate: the ledger, the mode and the fixed ``now``."""

    ledger: DataFrame
    mode: int
    now: dt.datetime


def candidates(feats: DataFrame, profile: C.Profile | None, direction: int, date_from=None, date_to=None) -> DataFrame:
    """Adds ``entry``, ``settle_exit``, ``close_exit`` and ``exit`` candidate flags."""
    active = warmed_up(profile)
    if date_from is not None:
        active = active & (F.col("trading_date") >= as_col(date_from).cast("date"))
    if date_to is not None:
        active = active & (F.col("trading_date") <= as_col(date_to).cast("date"))
    settle_tod, close_tod = param(profile, "settle_exit_tod"), param(profile, "close_exit_tod")
    exact = param(profile, "exact_exit_time")
    rows = feats.withColumn("_active", active)
    rows = rows.withColumn("entry", F.col("_active") & signals.entry_candidate(direction))
    rows = rows.withColumn("settle_exit", F.col("_active") & signals.settlement_candidate(settle_tod, exact))
    rows = rows.withColumn("close_exit", F.col("_active") & signals.reversal_candidate(close_tod, exact, settle_tod))
    return rows.withColumn("exit", F.col("settle_exit") | F.col("close_exit")).drop("_active")


def gated(rows: DataFrame, instruments: DataFrame, direction: int, gate: Gate) -> DataFrame:
    """Drops candidates the gate rejects, before the position sees them.

    Bars without a candidate never move the position, so only the others meet the ledger, once,
    with both sides of an order time in one row.
    """
    rows = signals.order_symbols(rows.where("entry OR exit"), instruments)
    open_side, close_side = (C.SELL, C.BUY) if direction == C.SHORT else (C.BUY, C.SELL)
    recorded = gate.ledger.groupBy(F.col("symbol").alias("order_symbol"), F.col("signal_ts").alias("ts")).agg(
        F.bool_or(F.col("side") == open_side).alias("_opened"), F.bool_or(F.col("side") == close_side).alias("_closed"))
    rows = rows.join(recorded, ["order_symbol", "ts"], "left")
    recent = ledger.is_recent("ts", gate.now)
    may_enter, may_exit = (recent | F.coalesce(side, F.lit(False)) for side in ("_opened", "_closed"))
    flags = {"entry": F.col("entry") & may_enter, **{name: F.col(name) & may_exit for name in ("settle_exit", "close_exit", "exit")}}
    return rows.withColumns(flags).drop("_opened", "_closed", "order_symbol")


def position_changes(rows: DataFrame, profile: C.Profile | None, direction: int, keys: list[str]) -> DataFrame:
    """The bars where the position changes, with action, code, size and position."""
    # bars without a candidate never move the position
    tracked = signals.track_position(rows.where("entry OR exit"), keys, "entry", "exit")
    size = param(profile, "short_size" if direction == C.SHORT else "long_size")
    return signals.position_changes(tracked, direction, size, "settle_exit")


def run(bars: DataFrame, daily: DataFrame, settlement: DataFrame, profile: C.Profile, direction: int = C.SHORT,
        gate: Gate | None = None, instruments: DataFrame | None = None) -> DataFrame:
    """Bars to position changes; the gate, when given, acts before the position changes."""
    rows = candidates(features(bars, daily, settlement, profile), profile, direction)
    if gate is not None and gate.mode != C.ANALYSIS_MODE:
        rows = gated(rows, instruments, direction, gate)
    return position_changes(rows, profile, direction, ["symbol"])


def trades(changes: DataFrame, direction: int, keys: list[str] | None = None) -> DataFrame:
    return signals.round_trips(changes, keys or ["symbol"], direction)
