"""User-written indicators and rules.

An indicator is either a Column built over the series window (stays in the
JVM) or a pandas function applied per series with ``applyInPandas``; a series is
one contract's bars, bounded by the calendar. Rules are Column conditions with
their own codes, fed to the same position tracking as the built-in strategy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise import constants as C
from barwise.operators import calendar, screening, signals
from barwise.operators import performance as perf
from barwise.operators.rules import Rule, follow
from barwise.plans import backtest as BT
from barwise.plans import inputs, logs, market, strategy
from barwise.session import run_dir
from barwise.sources import sinks, tables

# Exit codes of the trend rules: a long closed by a down-cross, a short by an up-cross.
LONG_REVERSED, SHORT_REVERSED = 91, 92
# Short averages on 5-minute morning bars, which the trend rules are written for.
TREND_PROFILE = C.Profile(fast_period=8, slow_period=20, lookback=8)
TREND_STRATEGY = "TrendRules"


def with_column_indicator(bars: DataFrame, name: str, build: Callable[[Window], Column], keys: Sequence[str] = ("symbol",),
                          order: str = "ts") -> DataFrame:
    """Adds ``name`` = ``build(window)``, where the window is the series ordered by ``order``."""
    return bars.withColumn(name, build(Window.partitionBy(*keys).orderBy(order)))


def with_pandas_indicator(bars: DataFrame, fn: Callable, schema: T.StructType | str, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Runs ``fn(pandas series frame) -> frame`` once per series key."""
    return bars.groupBy(*keys).applyInPandas(fn, schema)


def price_range(bars_back: int = 12) -> Callable[[Window], Column]:
    """High minus low over the current bar and the ``bars_back - 1`` before it."""
    def build(w: Window) -> Column:
        frame = w.rowsBetween(-(bars_back - 1), 0)
        return F.max("high").over(frame) - F.min("low").over(frame)
    return build


def with_indicator(spark: SparkSession, base_dir: str, minutes: int = 5, session: int | None = C.MORNING) -> DataFrame:
    """5-minute bars with a 12-bar price range column."""
    bars = market.minute_bars(spark, base_dir, minutes, session)
    return with_column_indicator(bars, "range_12", price_range(12))


def indicator_screen(spark: SparkSession, base_dir: str, indicators: Mapping[str, screening.Indicator] | None = None,
                     horizons: Sequence[int] = (1, 12, 60), profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    """How strongly each named indicator ranks the price moves that follow, per contract and horizon in bars.

    Indicators read the columns of ``strategy_features``; without any, the three behind the built-in strategy are screened.
    """
    bt = BT.Backtest(spark, base_dir, "indicator_screen", profile)
    return screening.rank_correlations(bt.features(), indicators or screening.trend_indicators(), horizons)


def first_code(rules: Sequence[tuple[Column, int]]) -> Column:
    """Code of the first rule that holds, null when none does."""
    expr = None
    for cond, code in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def apply_rule_set(features: DataFrame, entry_rules: Sequence[tuple[Column, int]], exit_rules: Sequence[tuple[Column, int]],
                   direction: int, size, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Position changes driven by user rules; earlier exit rules take priority.

    Entry codes must be those of ``direction``: 10000 to 10009 long, 10010 and above short.
    """
    for _, code in entry_rules:
        if code < C.LONG_OPEN_CODE or (C.SHORT if code >= C.SHORT_OPEN_CODE else C.LONG) != direction:
            raise ValueError(f"code {code} does not open a position of direction {direction}")
    rows = features.withColumn("_entry_code", first_code(entry_rules)).withColumn("_exit_code", first_code(exit_rules))
    rows = rows.withColumn("entry", F.col("_entry_code").isNotNull()).withColumn("exit", F.col("_exit_code").isNotNull())
    tracked = signals.track_position(rows, list(keys), "entry", "exit")
    changed = tracked.where(F.col("changed"))
    return changed.select(
        *keys, "ts", "close",
        F.when(F.col("position") == 1, F.lit("entry")).otherwise(F.lit("exit")).alias("action"),
        F.when(F.col("position") == 1, F.col("_entry_code")).otherwise(F.col("_exit_code")).alias("code"),
        F.lit(size).cast("int").alias("size"),
        "position",
    )


def apply_rules(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    """Example rule set: short on a net down-cross; exit on settlement day from 13:25
    (88) or from 13:40 once the net cross is not negative (86)."""
    feats = BT.Backtest(spark, base_dir, "apply_rules", profile).features().where(strategy.warmed_up(profile))
    same = F.col("same_day")
    entry = [(same & (F.col("net_cross") == -1), 10012)]
    exits = [
        (same & F.col("is_settlement") & (F.col("tod") >= C.hms("13:25:00")), C.SETTLEMENT_EXIT),
        (same & (F.col("tod") >= C.hms("13:40:00")) & (F.col("net_cross") >= 0), C.DAY_CLOSE_EXIT),
    ]
    return apply_rule_set(feats, entry, exits, C.SHORT, profile.short_size)


def trend_rules() -> list[Rule]:
    """Trade with the net cross when the close lies on the same side of the daily average."""
    close, average, net = F.round("close", 6), F.round("daily_sma", 6), F.col("net_cross")
    return [
        Rule(10001, (net == 1) & (close > average)),
        Rule(10011, (net == -1) & (close < average)),
        Rule(C.SETTLEMENT_EXIT, F.col("is_settlement") & (F.col("tod") >= C.hms("13:25:00"))),
        Rule(LONG_REVERSED, net == -1, closes=C.LONG),
        Rule(SHORT_REVERSED, net == 1, closes=C.SHORT),
    ]


def published_calendar(spark: SparkSession, base_dir: str, bars: DataFrame) -> DataFrame:
    """Published settlement dates over the bars' months and one more on each side."""
    first, last = calendar.months_of(bars)
    rule = calendar.settlement_calendar(spark, tables.holidays(spark, base_dir), F.add_months(first, -1), F.add_months(last, 1))
    return calendar.with_notices(rule, tables.settlement_notices(spark, base_dir))


def rule_backtest(spark: SparkSession, base_dir: str, rules: list[Rule] | None = None, profile: C.Profile = TREND_PROFILE,
                  bars_path: str | None = None, strategy_name: str = TREND_STRATEGY, now: dt.datetime = inputs.DEFAULT_NOW,
                  out_dir: str | None = None) -> DataFrame:
    """Performance of user rules per contract, opening code and exit code.

    ``rules`` are read in order over the feature columns, on bars whose date has a daily bar.
    Orders, closed trades and the run log are written under ``out_dir``. ``bars_path`` names an
    existing bar table to run from instead of the ticks.
    """
    out = out_dir or run_dir(spark, "rule_backtest")
    logs.log_event(spark, f"{out}/run_log", strategy_name, "start", now)
    bt = BT.Backtest(spark, base_dir, "rule_backtest", profile, strategy_name=strategy_name, out_dir=out, bars_path=bars_path)
    dates = sinks.write_and_read(published_calendar(spark, base_dir, bt.data["bars"]), f"{out}/published_calendar")
    feats = calendar.on_settlement_dates(bt.features().drop("is_settlement"), dates)
    changes = sinks.write_and_read(follow(feats.where("same_day"), rules or trend_rules()), f"{out}/changes")
    side = F.col("direction")
    sinks.append(signals.to_orders(changes, bt.data["instruments"], strategy_name, side), f"{out}/orders")
    trades = signals.round_trips(changes, ["symbol"], side).where(F.col("close_ts").isNotNull())
    trades = sinks.write_and_read(trades, f"{out}/backtest_trades")
    sinks.append(BT.history_rows(trades, strategy_name), f"{out}/trades")
    logs.log_event(spark, f"{out}/run_log", strategy_name, "finish", now)
    return perf.instrument_costs(perf.summarize(trades, ["symbol", "open_code", "exit_code"]), bt.data["instruments"])
