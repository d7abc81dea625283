"""Backtest jobs of the crossover strategy, in analysis and execution mode.

Each job writes its bars and daily series once under a fresh run folder, then
runs the strategy plan over them; orders, trades and logs are written as the
job goes and the returned frame reads the written tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.operators import bars, indicators
from barwise.operators import ledger as L
from barwise.operators import performance as perf
from barwise.operators import signals
from barwise.plans import inputs, logs, strategy
from barwise.session import run_dir
from barwise.sources import sinks, tables

TRADE_COLUMNS = [
    "symbol", "direction", "size", "open_ts", "open_price", "open_code", "close_ts", "close_price", "exit_code", "pnl",
]
SIGNAL_COLUMNS = ["symbol", "ts", "close", "action", "code", "size", "position"]


class Backtest:
    """One strategy run over one profile: inputs, features, position changes, orders, trades."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str, profile: C.Profile = C.DEFAULT_PROFILE,
                 direction: int = C.SHORT, strategy_name: str = inputs.DEFAULT_STRATEGY, out_dir: str | None = None,
                 bars_path: str | None = None):
        self.spark, self.base_dir, self.profile, self.direction = spark, base_dir, profile, direction
        self.strategy_name = strategy_name
        self.out = out_dir or run_dir(spark, job)
        self.data = inputs.strategy_inputs(spark, base_dir, self.out, profile, bars_path)

    def features(self) -> DataFrame:
        d = self.data
        return strategy.features(d["bars"], d["daily"], d["calendar"], self.profile)

    def changes(self, gate: strategy.Gate | None = None) -> DataFrame:
        d = self.data
        rows = strategy.run(d["bars"], d["daily"], d["calendar"], self.profile, self.direction, gate=gate,
                            instruments=d["instruments"])
        return sinks.write_and_read(rows.select(*SIGNAL_COLUMNS, "settle_exit"), f"{self.out}/changes")

    def orders(self, changes: DataFrame) -> DataFrame:
        return signals.to_orders(changes, self.data["instruments"], self.strategy_name, self.direction)

    def trades(self, changes: DataFrame) -> DataFrame:
        return strategy.trades(changes, self.direction).select(*TRADE_COLUMNS)

    def performance(self, trades: DataFrame) -> DataFrame:
        symbols = self.data["bars"].select("symbol")
        summary = perf.summarize_over(symbols, trades, ["symbol"])
        return perf.instrument_costs(summary, self.data["instruments"], "symbol")


def _full_run(spark, base_dir, job, profile, direction, strategy_name, now, bars_path=None):
    out = run_dir(spark, job)
    logs.log_event(spark, f"{out}/run_log", strategy_name, "start", now)
    bt = Backtest(spark, base_dir, job, profile, direction, strategy_name, out, bars_path)
    changes = bt.changes()
    sinks.append(bt.orders(changes), f"{bt.out}/orders")
    trades = sinks.write_and_read(bt.trades(changes), f"{bt.out}/backtest_trades")
    sinks.append(history_rows(trades, strategy_name), f"{bt.out}/trades")
    logs.log_event(spark, f"{bt.out}/run_log", strategy_name, "finish", now)
    return bt, trades


def history_rows(trades: DataFrame, strategy_name: str) -> DataFrame:
    """Closed backtest trades in the trade-history layout."""
    closed = trades.where(F.col("close_ts").isNotNull())
    is_long = F.col("direction") == C.LONG
    return closed.select(
        F.lit(strategy_name).alias("strategy"),
        "symbol",
        F.when(is_long, F.col("open_ts")).otherwise(F.col("close_ts")).alias("buy_ts"),
        F.when(is_long, F.col("close_ts")).otherwise(F.col("open_ts")).alias("sell_ts"),
        F.when(is_long, F.col("open_price")).otherwise(F.col("close_price")).alias("buy_price"),
        F.when(is_long, F.col("close_price")).otherwise(F.col("open_price")).alias("sell_price"),
        "direction", "size", "open_code", "exit_code", "pnl",
    )


def short_crossover_backtest(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
                             strategy_name: str = inputs.DEFAULT_STRATEGY, now: dt.datetime = inputs.DEFAULT_NOW,
                             bars_path: str | None = None) -> DataFrame:
    """Performance per contract of the short crossover strategy, in points and currency.

    ``bars_path`` names an existing bar table to run from instead of the ticks.
    """
    bt, trades = _full_run(spark, base_dir, "short_crossover_backtest", profile, C.SHORT, strategy_name, now, bars_path)
    return bt.performance(trades)


def long_crossover_backtest(spark: SparkSession, base_dir: str, long_size: int = 2,
                            profile: C.Profile = C.DEFAULT_PROFILE, strategy_name: str = "EmaTrendLong",
                            now: dt.datetime = inputs.DEFAULT_NOW) -> DataFrame:
    """The same exits with long entries on a net up-cross, ``long_size`` contracts each."""
    prof = C.Profile(**{**profile.as_dict(), "long_size": long_size})
    bt, trades = _full_run(spark, base_dir, "long_crossover_backtest", prof, C.LONG, strategy_name, now)
    return bt.performance(trades)


def backtest_trades(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
                    strategy_name: str = inputs.DEFAULT_STRATEGY) -> DataFrame:
    """Round trips of the short backtest; open trades keep null close fields."""
    bt = Backtest(spark, base_dir, "backtest_trades", profile, C.SHORT, strategy_name)
    return bt.trades(bt.changes())


def portfolio_performance(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    """One line over all contracts, with the flat point value and fee of 50."""
    bt = Backtest(spark, base_dir, "portfolio_performance", profile, C.SHORT)
    trades = bt.trades(bt.changes()).where(F.col("pnl").isNotNull())
    summary = perf.with_ratios(trades.agg(*perf.metric_aggs("pnl"))).select(*perf.METRICS)
    return perf.currency_totals(summary)


def strategy_features(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    return Backtest(spark, base_dir, "strategy_features", profile).features().select(*strategy.FEATURE_COLUMNS)


def after_warmup(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    feats = Backtest(spark, base_dir, "after_warmup", profile).features()
    return feats.where(strategy.warmed_up(profile)).select(*strategy.FEATURE_COLUMNS)


def _warm(spark, base_dir, job, profile):
    return Backtest(spark, base_dir, job, profile).features().where(strategy.warmed_up(profile))


def short_entry_signals(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    rows = _warm(spark, base_dir, "short_entry_signals", profile).where(signals.entry_candidate(C.SHORT))
    return rows.select("symbol", "ts", "close", F.lit(C.SELL).alias("side"), F.lit(profile.short_size).alias("size"),
                       F.lit(C.SHORT_OPEN_CODE).alias("code"))


def long_entry_signals(spark: SparkSession, base_dir: str, long_size: int = 2,
                       profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    rows = _warm(spark, base_dir, "long_entry_signals", profile).where(signals.entry_candidate(C.LONG))
    return rows.select("symbol", "ts", "close", F.lit(C.BUY).alias("side"), F.lit(long_size).alias("size"),
                       F.lit(C.LONG_OPEN_CODE).alias("code"))


def settlement_exit(spark: SparkSession, base_dir: str, settle_time: str = "13:25:00", exact: bool = True,
                    profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    rows = _warm(spark, base_dir, "settlement_exit", profile)
    rows = rows.where(signals.settlement_candidate(C.hms(settle_time), exact))
    return rows.select("symbol", "ts", "close", F.lit(C.SETTLEMENT_EXIT).alias("exit_code"))


def reversal_exit(spark: SparkSession, base_dir: str, close_time: str = "13:40:00", exact: bool = True,
                  settle_time: str = "13:25:00", profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    rows = _warm(spark, base_dir, "reversal_exit", profile)
    rows = rows.where(signals.reversal_candidate(C.hms(close_time), exact, C.hms(settle_time)))
    return rows.select("symbol", "ts", "close", F.lit(C.DAY_CLOSE_EXIT).alias("exit_code"))


def alternate_signals(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    return Backtest(spark, base_dir, "alternate_signals", profile).changes().select(*SIGNAL_COLUMNS)


def to_orders(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
              strategy_name: str = inputs.DEFAULT_STRATEGY) -> DataFrame:
    bt = Backtest(spark, base_dir, "to_orders", profile, C.SHORT, strategy_name)
    return bt.orders(bt.changes())


def gate_signals(spark: SparkSession, base_dir: str, mode: int = C.EXECUTION_MODE, now: dt.datetime = inputs.DEFAULT_NOW,
                 profile: C.Profile = C.DEFAULT_PROFILE) -> DataFrame:
    """Which candidate orders may act under ``mode`` at ``now``."""
    candidates = to_orders(spark, base_dir, profile)
    gated = L.gate(candidates, tables.order_ledger(spark, base_dir), mode, now)
    return gated.select("symbol", "signal_ts", "side", "passed")


def new_orders(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
               strategy_name: str = inputs.DEFAULT_STRATEGY) -> DataFrame:
    candidates = to_orders(spark, base_dir, profile, strategy_name)
    return L.new_orders(candidates, tables.order_ledger(spark, base_dir))


def _ledger_copy(spark: SparkSession, base_dir: str, out: str) -> str:
    """The job's own ledger table, started from the recorded ledger."""
    path = f"{out}/order_ledger"
    sinks.replace(tables.order_ledger(spark, base_dir), path)
    return path


def append_orders(spark: SparkSession, base_dir: str, run_ts: dt.datetime = inputs.DEFAULT_NOW,
                  profile: C.Profile = C.DEFAULT_PROFILE, strategy_name: str = inputs.DEFAULT_STRATEGY,
                  ledger_path: str | None = None) -> DataFrame:
    """Record the backtest's new orders in the ledger once; returns the appended rows.

    ``ledger_path`` names a lasting ledger table, on which a rerun appends nothing; without it
    the job works on a copy of the recorded ledger.
    """
    bt = Backtest(spark, base_dir, "append_orders", profile, C.SHORT, strategy_name)
    candidates = sinks.write_and_read(bt.orders(bt.changes()), f"{bt.out}/candidates")
    path = ledger_path or _ledger_copy(spark, base_dir, bt.out)
    return L.append_orders(spark, candidates, path, run_ts, f"{bt.out}/appended")


def live_order_recording(spark: SparkSession, base_dir: str, now: dt.datetime = inputs.DEFAULT_NOW,
                         run_ts: dt.datetime = inputs.DEFAULT_NOW, mode: int = C.EXECUTION_MODE,
                         profile: C.Profile = C.DEFAULT_PROFILE, strategy_name: str = inputs.DEFAULT_STRATEGY,
                         ledger_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Execution-mode replay: gate every signal before the position moves, then record
    only orders whose key is new. Returns the appended rows; a rerun appends nothing."""
    out = out_dir or run_dir(spark, "live_order_recording")
    logs.log_event(spark, f"{out}/run_log", strategy_name, "start", now)
    bt = Backtest(spark, base_dir, "live_order_recording", profile, C.SHORT, strategy_name, out)
    path = ledger_path or _ledger_copy(spark, base_dir, bt.out)
    current = sinks.read(spark, path, schemas.ORDER_LEDGER)
    changes = bt.changes(strategy.Gate(current, mode, now))
    candidates = sinks.write_and_read(bt.orders(changes), f"{bt.out}/candidates")
    appended = L.append_orders(spark, candidates, path, run_ts, f"{bt.out}/appended")
    logs.log_event(spark, f"{bt.out}/run_log", strategy_name, "finish", now)
    return appended


def order_reconciliation(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
                         strategy_name: str = inputs.DEFAULT_STRATEGY) -> DataFrame:
    """Live ledger orders of a strategy against its backtest orders, key by key."""
    key = ["symbol", "signal_ts", "side", "code"]
    backtest = to_orders(spark, base_dir, profile, strategy_name).select(*key, F.col("price").alias("backtest_price"))
    recorded = L.compact(tables.order_ledger(spark, base_dir)).where(F.col("strategy") == strategy_name)
    recorded = recorded.select(*key, F.col("order_id").alias("ledger_order_id"), F.col("price").alias("ledger_price"))
    both = recorded.join(backtest, key, "full")
    status = (
        F.when(F.col("ledger_order_id").isNotNull() & F.col("backtest_price").isNotNull(), F.lit("both"))
        .when(F.col("ledger_order_id").isNotNull(), F.lit("ledger_only"))
        .otherwise(F.lit("backtest_only"))
    )
    return both.select(*key, status.alias("status"), "ledger_order_id", "ledger_price", "backtest_price")


def bar_trace(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
              trace_path: str | None = None) -> DataFrame:
    """One readable line per bar, appended to the trace table (``trace_path``: a lasting one)."""
    bt = Backtest(spark, base_dir, "bar_trace", profile)
    lines = logs.trace_lines(bt.features())
    path = trace_path or f"{bt.out}/trace"
    sinks.append(lines, path)
    return sinks.read(spark, path, schemas.TRACE)


def trade_excursions(spark: SparkSession, base_dir: str, profile: C.Profile = C.DEFAULT_PROFILE,
                     strategy_name: str = inputs.DEFAULT_STRATEGY) -> DataFrame:
    """Per closed short trade, the worst and best price move against the entry while it was
    open, in points times size: adverse from the highest high, favorable from the lowest low
    of the bars after the entry bar up to and including the exit bar.

    Each bar is tagged with the trade it falls in by a running window over the position
    changes (trades of one contract never overlap), so no range join is needed.
    """
    bt = Backtest(spark, base_dir, "trade_excursions", profile, C.SHORT, strategy_name)
    changes = bt.changes()
    trades = bt.trades(changes).where(F.col("close_ts").isNotNull())
    marks = changes.select("symbol", "ts", "action")
    moves = bt.data["bars"].select("symbol", "ts", "high", "low").join(marks, ["symbol", "ts"], "left")
    before = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    tagged = moves.withColumn("_last", F.last("action", ignorenulls=True).over(before)).withColumn(
        "_open_ts", F.last(F.when(F.col("action") == "entry", F.col("ts")), ignorenulls=True).over(before)
    )
    held = tagged.where(F.col("_last") == "entry").groupBy("symbol", F.col("_open_ts").alias("open_ts")).agg(
        F.max("high").alias("_high"), F.min("low").alias("_low"), F.count(F.lit(1)).alias("bars_held")
    )
    joined = trades.join(held, ["symbol", "open_ts"], "left")
    return joined.select(
        "symbol", "open_ts", "close_ts", "open_price", "close_price", "size", "pnl", "bars_held",
        ((F.col("_high") - F.col("open_price")) * F.col("size")).alias("max_adverse"),
        ((F.col("open_price") - F.col("_low")) * F.col("size")).alias("max_favorable"),
    )


def daily_history_backtest(spark: SparkSession, base_dir: str, fast: int = 5, slow: int = 20, size: int = 1,
                           strategy_name: str = "DailyCross", out_dir: str | None = None) -> DataFrame:
    """Performance per contract of holding long after an up-cross and short after a down-cross,
    on the downloaded morning bars alone. Each cross closes the trade before it; the last stays open."""
    out = out_dir or run_dir(spark, "daily_history_backtest")
    days = bars.load_quote_history(tables.daily_quotes(spark, base_dir)).where(F.col("session") == C.MORNING)
    days = sinks.write_and_read(days.select("symbol", "ts", "close"), f"{out}/bars")
    rows = indicators.with_row_number(days, ["symbol"], "_rn")
    rows = indicators.ema(rows, ["symbol"], "close", fast, "fast", rn="_rn")
    rows = indicators.ema(rows, ["symbol"], "close", slow, "slow", rn="_rn")
    crosses = indicators.crossover(rows, ["symbol"], "fast", "slow", "cross").where("cross != 0")
    up = F.col("cross") == 1
    turns = crosses.select("symbol", "ts", "close", F.lit("entry").alias("action"), F.lit(size).alias("size"),
                           F.when(up, F.lit(C.LONG)).otherwise(F.lit(C.SHORT)).alias("direction"),
                           F.when(up, F.lit(C.LONG_OPEN_CODE)).otherwise(F.lit(C.SHORT_OPEN_CODE)).alias("code"))
    trades = signals.round_trips(turns, ["symbol"], F.col("direction")).where(F.col("close_ts").isNotNull())
    trades = sinks.write_and_read(trades.withColumn("exit_code", F.lit(C.DAY_CLOSE_EXIT)), f"{out}/backtest_trades")
    sinks.append(history_rows(trades, strategy_name), f"{out}/trades")
    return perf.instrument_costs(perf.summarize_over(days, trades, ["symbol"]), tables.instruments(spark, base_dir))


def strategy_run_archive(spark: SparkSession, base_dir: str, log_path: str | None = None, trace_path: str | None = None,
                         orders_path: str | None = None, trades_path: str | None = None,
                         profile: C.Profile = C.DEFAULT_PROFILE, strategy_name: str = inputs.DEFAULT_STRATEGY,
                         now: dt.datetime = inputs.DEFAULT_NOW) -> DataFrame:
    """Run the short backtest once and add its log, trace, new orders and closed trades to lasting tables.

    Returns the rows each table had and gained. Earlier rows stay as they are. A table without a
    path is the run's own: orders then start from the recorded ledger, the others empty.
    """
    out = run_dir(spark, "strategy_run_archive")
    targets = {
        "run_log": (log_path or f"{out}/run_log", schemas.RUN_LOG),
        "trace": (trace_path or f"{out}/trace", schemas.TRACE),
        "orders": (orders_path or _ledger_copy(spark, base_dir, out), schemas.ORDER_LEDGER),
        "trades": (trades_path or f"{out}/trades", schemas.TRADES),
    }
    before = {name: sinks.read(spark, path, schema).count() for name, (path, schema) in targets.items()}
    logs.log_event(spark, targets["run_log"][0], strategy_name, "start", now)
    bt = Backtest(spark, base_dir, "strategy_run_archive", profile, C.SHORT, strategy_name, f"{out}/run")
    sinks.append(logs.trace_lines(bt.features()), targets["trace"][0])
    changes = bt.changes()
    candidates = sinks.write_and_read(bt.orders(changes), f"{out}/candidates")
    L.append_orders(spark, candidates, targets["orders"][0], now, f"{out}/appended")
    sinks.append(history_rows(bt.trades(changes), strategy_name), targets["trades"][0])
    logs.log_event(spark, targets["run_log"][0], strategy_name, "finish", now)
    added = [(name, before[name], sinks.read(spark, path, schema).count() - before[name]) for name, (path, schema) in targets.items()]
    return spark.createDataFrame(added, "table_name string, rows_before long, rows_added long")
