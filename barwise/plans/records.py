"""Jobs over the recorded order ledger and its notification queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions import clock
from barwise.functions.codes import code_class
from barwise.operators import fills, statement
from barwise.operators import ledger as L
from barwise.operators import notifications as N
from barwise.operators import performance as perf
from barwise.operators import resampling
from barwise.plans import inputs
from barwise.session import run_dir
from barwise.sources import sinks, tables


def ledger_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger without orders written twice, written as a new table."""
    out = out_dir or run_dir(spark, "ledger_compaction")
    return sinks.write_and_read(L.compact(tables.order_ledger(spark, base_dir)), f"{out}/order_ledger_compacted")


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.pair_recorded(L.compact(tables.order_ledger(spark, base_dir)))


def pair_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pairs(spark, base_dir)


def trade_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.trade_pnl(_pairs(spark, base_dir))


def running_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.running_pnl(trade_pnl(spark, base_dir))


def performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per strategy present in the ledger; strategies without closed trades report zeros."""
    strategies = tables.order_ledger(spark, base_dir).select("strategy")
    return perf.summarize_over(strategies, trade_pnl(spark, base_dir), ["strategy"])


def currency_totals(spark: SparkSession, base_dir: str, point_value: float = 50.0, fee: float = 50.0) -> DataFrame:
    totals = perf.currency_totals(performance(spark, base_dir), point_value, fee)
    return totals.select("strategy", "n_trades", "sum_profit", "fee_total", "net_currency")


def performance_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.summarize(trade_pnl(spark, base_dir), ["open_code", "exit_code"])


def performance_by_session(spark: SparkSession, base_dir: str) -> DataFrame:
    pnl = trade_pnl(spark, base_dir).withColumn("session", clock.session_of("open_ts"))
    return perf.summarize(pnl, ["strategy", "session"])


def monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    pnl = trade_pnl(spark, base_dir).withColumn("month", F.trunc(clock.trading_date("close_ts"), "month"))
    return perf.summarize(pnl, ["strategy", "month"])


def ledger_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (strategy, symbol) of the ledger, in points and in the contract's currency."""
    pairs_in_ledger = tables.order_ledger(spark, base_dir).select("strategy", "symbol")
    summary = perf.summarize_over(pairs_in_ledger, trade_pnl(spark, base_dir), ["strategy", "symbol"])
    return perf.instrument_costs(summary, tables.instruments(spark, base_dir), "symbol", by_order_symbol=True)


def write_trades(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closed recorded trades appended to the trade history table."""
    out = out_dir or run_dir(spark, "write_trades")
    sinks.append(L.closed_trades(_pairs(spark, base_dir)), f"{out}/trades")
    return sinks.read(spark, f"{out}/trades", schemas.TRADES)


def open_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.open_positions(_pairs(spark, base_dir))


def classify_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.order_ledger(spark, base_dir).select("order_id", "code", code_class("code").alias("code_class"))


def pending_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.pending(tables.order_ledger(spark, base_dir), tables.notifications(spark, base_dir))


def ack_notifications(spark: SparkSession, base_dir: str, now: dt.datetime = inputs.DEFAULT_NOW,
                      out_dir: str | None = None) -> DataFrame:
    """The queue with confirmed deliveries marked sent, written as a new snapshot."""
    out = out_dir or run_dir(spark, "ack_notifications")
    acked = N.acknowledge(tables.notifications(spark, base_dir), tables.receipts(spark, base_dir), now)
    return sinks.write_and_read(acked, f"{out}/notifications")


def notification_dispatch(spark: SparkSession, base_dir: str, now: dt.datetime = inputs.DEFAULT_NOW,
                          out_dir: str | None = None) -> DataFrame:
    """Apply receipts to the queue (new snapshot), then list orders still to notify."""
    snapshot = ack_notifications(spark, base_dir, now, out_dir or run_dir(spark, "notification_dispatch"))
    return N.pending(tables.order_ledger(spark, base_dir), snapshot)


def _orders_and_prints(spark: SparkSession, base_dir: str, job: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Live orders with their contracts, and the valid prints, written once since orders meet them twice."""
    orders = L.with_contract(L.compact(tables.order_ledger(spark, base_dir)), tables.instruments(spark, base_dir))
    prints = inputs.valid_ticks(spark, base_dir).select("symbol", "ts", *columns)
    return orders, sinks.write_and_read(prints, f"{run_dir(spark, job)}/prints")


def order_slippage(spark: SparkSession, base_dir: str, window_minutes: int = 300) -> DataFrame:
    """Per live order, the first print after it was written and what the order lost against its signal price."""
    orders, prints = _orders_and_prints(spark, base_dir, "order_slippage", ["tick_id", "price"])
    return fills.slippage(fills.first_fills(orders, prints, window_minutes))


def late_order_causes(spark: SparkSession, base_dir: str, bar_minutes: int = 5) -> DataFrame:
    """Per live order, its delay after the signal's bar ended, split into waiting for a print and time lost in the program."""
    return fills.delays(*_orders_and_prints(spark, base_dir, "late_order_causes", ["recv_ts"]), bar_minutes)


def drawdown_simulation(spark: SparkSession, base_dir: str, resamples: int = 10_000, seed: int = 7) -> DataFrame:
    """Per strategy, its worst fall in currency against those of random resamples of its own closed trades."""
    trades = L.with_contract(trade_pnl(spark, base_dir), tables.instruments(spark, base_dir))
    earned = F.col("pnl") * F.col("point_value") - F.col("fee_per_trade")
    return resampling.drawdowns(trades.withColumn("earned", earned), resamples, seed)


def daily_position_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, realised and open profit in points, and equity in currency, per strategy, contract and day."""
    trades = L.with_contract(_pairs(spark, base_dir), tables.instruments(spark, base_dir))
    return statement.daily_positions(trades, inputs.morning_daily(inputs.daily_series(spark, base_dir)))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest fall of cumulative profit below its running peak (starting at 0) per
    strategy and symbol, over the closed recorded trades in close order."""
    running = L.running_pnl(trade_pnl(spark, base_dir))
    w = Window.partitionBy("strategy", "symbol").orderBy("close_ts", "open_ts").rowsBetween(Window.unboundedPreceding, 0)
    peaks = running.withColumn("peak", F.greatest(F.lit(0.0), F.max("cum_pnl").over(w)))
    return peaks.groupBy("strategy", "symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.max_by("cum_pnl", F.struct("close_ts", "open_ts")).alias("final_pnl"),
        F.max("peak").alias("peak_pnl"),
        F.max(F.col("peak") - F.col("cum_pnl")).alias("max_drawdown"),
    )
