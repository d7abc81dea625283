"""The order ledger: compaction, gating, new orders, appends and recorded trades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.functions.codes import clean_symbol, direction_of_code, is_entry_code
from barwise.sources import sinks


def compact(ledger: DataFrame) -> DataFrame:
    """One row per order key, the one with the smallest order_id (combined map-side)."""
    rest = [c for c in schemas.LEDGER_COLUMNS if c not in schemas.ORDER_KEY]
    first = ledger.groupBy(*schemas.ORDER_KEY).agg(F.min(F.struct("order_id", *[c for c in rest if c != "order_id"])).alias("r"))
    return first.select(*[F.col(c) if c in schemas.ORDER_KEY else F.col(f"r.{c}").alias(c) for c in schemas.LEDGER_COLUMNS])


def pair_recorded(orders: DataFrame) -> DataFrame:
    """Round trips per (strategy, symbol) from recorded orders, in signal_ts then order_id order.

    Entries while open and exits while flat change nothing, so the position after
    an order is simply whether it is an entry. A trade opens on an entry after a
    non-entry and closes on the first exit after an entry; those transitions
    alternate, so each opening is closed by the next transition.
    """
    w = Window.partitionBy("strategy", "symbol").orderBy("signal_ts", "order_id")
    rows = orders.withColumn("_entry", is_entry_code("code"))
    rows = rows.withColumn("_prev_entry", F.coalesce(F.lag("_entry", 1).over(w), F.lit(False)))
    moves = rows.where(F.col("_entry") != F.col("_prev_entry"))
    moves = moves.withColumn("_next", F.lead(F.struct("signal_ts", "price", "code"), 1).over(w))
    opens = moves.where(F.col("_entry"))
    direction = direction_of_code("code")
    is_long = direction == C.LONG
    close_ts, close_price = F.col("_next.signal_ts"), F.col("_next.price")
    return opens.select(
        "strategy",
        "symbol",
        direction.cast("int").alias("direction"),
        F.col("size").cast("int").alias("size"),
        F.col("signal_ts").alias("open_ts"),
        F.col("price").alias("open_price"),
        F.col("code").alias("open_code"),
        close_ts.alias("close_ts"),
        close_price.alias("close_price"),
        F.col("_next.code").alias("exit_code"),
        F.when(is_long, F.col("signal_ts")).otherwise(close_ts).alias("buy_ts"),
        F.when(is_long, F.col("price")).otherwise(close_price).alias("buy_price"),
        F.when(is_long, close_ts).otherwise(F.col("signal_ts")).alias("sell_ts"),
        F.when(is_long, close_price).otherwise(F.col("price")).alias("sell_price"),
    )


def trade_pnl(pairs: DataFrame) -> DataFrame:
    """Closed trades with pnl = (sell - buy) * size in points; no commission applies."""
    closed = pairs.where(F.col("close_ts").isNotNull())
    return closed.select(
        "strategy", "symbol", "open_ts", "close_ts", "open_code", "exit_code",
        ((F.col("sell_price") - F.col("buy_price")) * F.col("size")).cast("double").alias("pnl"),
    )


def running_pnl(pnl: DataFrame) -> DataFrame:
    w = Window.partitionBy("strategy", "symbol").orderBy("close_ts", "open_ts").rowsBetween(Window.unboundedPreceding, 0)
    return pnl.select("strategy", "symbol", "open_ts", "close_ts", "pnl", F.sum("pnl").over(w).alias("cum_pnl"))


def closed_trades(pairs: DataFrame) -> DataFrame:
    """Trade history rows: buy and sell time and price, direction, size, codes and pnl."""
    closed = pairs.where(F.col("close_ts").isNotNull())
    return closed.select(
        "strategy", "symbol", "buy_ts", "sell_ts", "buy_price", "sell_price", "direction", "size", "open_code", "exit_code",
        ((F.col("sell_price") - F.col("buy_price")) * F.col("size")).cast("double").alias("pnl"),
    )


def with_contract(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``contract``, the market symbol behind a ledger symbol, with its ``point_value`` and ``fee_per_trade``.

    Of instruments that share an order symbol the smallest symbol counts. Without one the ledger
    symbol is its own contract, with the default point value and fee.
    """
    known = instruments.groupBy(F.col("order_symbol").alias("_order_symbol")).agg(
        F.min_by(F.struct("symbol", "point_value", "fee_per_trade"), "symbol").alias("_known"))
    return rows.join(known, rows["symbol"] == known["_order_symbol"], "left").select(
        *(rows[c] for c in rows.columns),
        clean_symbol(F.coalesce("_known.symbol", rows["symbol"])).alias("contract"),
        F.coalesce("_known.point_value", F.lit(C.DEFAULT_POINT_VALUE)).alias("point_value"),
        F.coalesce("_known.fee_per_trade", F.lit(C.DEFAULT_FEE)).alias("fee_per_trade"),
    )


def open_positions(pairs: DataFrame) -> DataFrame:
    """The latest trade per (strategy, symbol) when it has no close."""
    last = pairs.groupBy("strategy", "symbol").agg(
        F.max_by(F.struct("direction", "size", "open_ts", "open_price", "open_code", "close_ts"), F.col("open_ts")).alias("t")
    )
    return last.where(F.col("t.close_ts").isNull()).select(
        "strategy", "symbol", "t.direction", "t.size", "t.open_ts", "t.open_price", "t.open_code"
    )


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Recorded (symbol, signal_ts, side) keys, for the gate."""
    return ledger.select(F.col("symbol").alias("_g_symbol"), F.col("signal_ts").alias("_g_ts"), F.col("side").alias("_g_side")).distinct()


def is_recent(ts: Column | str, now: dt.datetime, grace_minutes: int = C.GATE_GRACE_MINUTES) -> Column:
    """Whether a signal is at most ``grace_minutes`` old at ``now``; future times are."""
    return (F.col(ts) if isinstance(ts, str) else ts) >= clock.ntz(now - dt.timedelta(minutes=grace_minutes))


def gate(candidates: DataFrame, ledger: DataFrame, mode: int, now: dt.datetime, side: Column | str = "side",
         symbol: Column | str = "symbol", ts: Column | str = "signal_ts", grace_minutes: int = C.GATE_GRACE_MINUTES,
         out: str = "passed") -> DataFrame:
    """``out`` is true in analysis mode, for a recorded (signal_ts, side, symbol), or for a
    signal at most ``grace_minutes`` old; future times pass. The ledger join is skipped
    in analysis mode."""
    side_c = F.col(side) if isinstance(side, str) else side
    sym_c = F.col(symbol) if isinstance(symbol, str) else symbol
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    if mode == C.ANALYSIS_MODE:
        return candidates.withColumn(out, F.lit(True))
    keys = ledger_keys(ledger)
    cond = (sym_c == keys["_g_symbol"]) & (ts_c == keys["_g_ts"]) & (side_c == keys["_g_side"])
    joined = candidates.join(keys, cond, "left")
    passed = joined["_g_ts"].isNotNull() | is_recent(ts_c, now, grace_minutes)
    return joined.withColumn(out, passed).drop("_g_symbol", "_g_ts", "_g_side")


def new_orders(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate orders whose exact key is not in the ledger, one per key."""
    rest = [c for c in schemas.ORDER_COLUMNS if c not in schemas.ORDER_KEY]
    one = candidates.groupBy(*schemas.ORDER_KEY).agg(F.min(F.struct(*rest)).alias("r"))
    one = one.select(*[F.col(c) if c in schemas.ORDER_KEY else F.col(f"r.{c}").alias(c) for c in schemas.ORDER_COLUMNS])
    return one.join(ledger.select(*schemas.ORDER_KEY), schemas.ORDER_KEY, "left_anti").select(*schemas.ORDER_COLUMNS)


def append_orders(spark: SparkSession, candidates: DataFrame, ledger_path: str, run_ts: dt.datetime, staging_path: str) -> DataFrame:
    """Append the new orders to the ledger at ``ledger_path`` exactly once.

    The new rows are staged first, with ids above every existing one, then
    appended; a rerun finds every key recorded and appends nothing. Returns the
    appended rows. One writer per ledger at a time.
    """
    ledger = sinks.read_or_empty(spark, ledger_path, schemas.ORDER_LEDGER)
    fresh = new_orders(candidates, ledger)
    top = ledger.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    staged = fresh.select(
        (top + F.lit(1) + F.monotonically_increasing_id()).cast("long").alias("order_id"),
        *schemas.ORDER_COLUMNS,
        clock.ntz(run_ts).alias("inserted_at"),
    )
    staged = sinks.write_and_read(staged, staging_path)
    sinks.append(staged, ledger_path)
    return staged
