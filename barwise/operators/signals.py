"""Entry and exit candidates, position tracking and order rows.

Position tracking needs no loop. A bar with only an entry candidate sets the
position, one with only an exit clears it, and one with both toggles it, so the
position is the last set/clear value XOR the parity of toggles since then. A bar
changes the position where that differs from the previous bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C


def _v(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def at_clock(tod: Column, at, exact) -> Column:
    """``tod`` equals ``at`` when ``exact``, else is at or after it."""
    return F.when(_v(exact), tod == _v(at)).otherwise(tod >= _v(at))


def entry_candidate(direction: int) -> Column:
    """Net down-cross (short) or up-cross (long) on a bar whose date has a daily bar."""
    target = -1 if direction == C.SHORT else 1
    return F.col("same_day") & (F.col("net_cross") == target)


def settlement_candidate(settle_tod, exact) -> Column:
    return F.col("same_day") & F.col("is_settlement") & at_clock(F.col("tod"), settle_tod, exact)


def reversal_candidate(close_tod, exact, settle_tod, settle_exact=None) -> Column:
    """Day-close exit on an up-turned net cross; a settlement candidate takes priority."""
    settle_exact = exact if settle_exact is None else settle_exact
    return (
        F.col("same_day")
        & (F.col("net_cross") == 1)
        & at_clock(F.col("tod"), close_tod, exact)
        & ~settlement_candidate(settle_tod, settle_exact)
    )


def track_position(df: DataFrame, keys: list[str], entry: str, exit: str, order: str = "ts") -> DataFrame:
    """Adds ``position`` (1 open, 0 flat) after each bar and ``changed``; every key starts flat."""
    w = Window.partitionBy(*keys).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    e = F.coalesce(F.col(entry), F.lit(False))
    x = F.coalesce(F.col(exit), F.lit(False))
    rows = df.withColumn("_set", F.when(e & ~x, F.lit(1)).when(x & ~e, F.lit(0)))
    rows = rows.withColumn("_tog", F.sum((e & x).cast("int")).over(run))
    rows = rows.withColumn("_base", F.last("_set", ignorenulls=True).over(run))
    rows = rows.withColumn("_base_tog", F.last(F.when(F.col("_set").isNotNull(), F.col("_tog")), ignorenulls=True).over(run))
    pos = F.pmod(F.coalesce(F.col("_base"), F.lit(0)) + F.col("_tog") - F.coalesce(F.col("_base_tog"), F.lit(0)), F.lit(2))
    rows = rows.withColumn("position", pos.cast("int"))
    rows = rows.withColumn("changed", F.col("position") != F.lag("position", 1, 0).over(w))
    return rows.drop("_set", "_tog", "_base", "_base_tog")


def position_changes(tracked: DataFrame, direction: int, size, settle_flag: str = "settle_exit") -> DataFrame:
    """Rows where the position changed, with action, code and size."""
    open_code = C.SHORT_OPEN_CODE if direction == C.SHORT else C.LONG_OPEN_CODE
    changed = tracked.where(F.col("changed"))
    return changed.select(
        "*",
        F.when(F.col("position") == 1, F.lit("entry")).otherwise(F.lit("exit")).alias("action"),
        F.when(F.col("position") == 1, F.lit(open_code))
        .when(F.col(settle_flag), F.lit(C.SETTLEMENT_EXIT))
        .otherwise(F.lit(C.DAY_CLOSE_EXIT))
        .cast("int")
        .alias("code"),
        _v(size).cast("int").alias("size"),
    )


def order_symbols(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``order_symbol``: the instrument's order code, else the bar's symbol."""
    ins = instruments.select(F.col("symbol").alias("_ins_symbol"), F.col("order_symbol").alias("_order_symbol"))
    joined = changes.join(ins, changes["symbol"] == ins["_ins_symbol"], "left")
    return joined.withColumn("order_symbol", F.coalesce("_order_symbol", "symbol")).drop("_ins_symbol", "_order_symbol")


def order_side(direction: int | Column, entering: Column) -> Column:
    """Sell to open a short and buy to close it; the reverse for a long."""
    return F.when(entering == (F.lit(direction) == C.LONG), F.lit(C.BUY)).otherwise(F.lit(C.SELL)).cast("int")


def to_orders(changes: DataFrame, instruments: DataFrame, strategy, direction: int | Column, extra: list[str] | None = None) -> DataFrame:
    """One market IOC order per position change, priced at the bar close."""
    named = order_symbols(changes, instruments)
    return named.select(
        *(extra or []),
        (strategy if isinstance(strategy, Column) else F.lit(strategy)).cast("string").alias("strategy"),
        F.col("order_symbol").alias("symbol"),
        F.col("ts").alias("signal_ts"),
        order_side(direction, F.col("action") == "entry").alias("side"),
        F.abs(F.col("size")).cast("int").alias("size"),
        F.col("close").cast("double").alias("price"),
        F.lit(C.MARKET_DEAL_PRICE).alias("deal_price"),
        F.lit(C.NO_DAY_TRADE).cast("int").alias("day_trade"),
        F.lit(C.TIF_IOC).cast("int").alias("time_in_force"),
        F.col("code").cast("int").alias("code"),
    )


def round_trips(changes: DataFrame, keys: list[str], direction: int | Column) -> DataFrame:
    """Each entry with the exit that follows it; the close fields stay null while open.

    Position changes alternate entry, exit, entry, ..., so the exit is the next change.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    nxt = F.lead(F.struct("ts", "close", "code"), 1).over(w)
    paired = changes.withColumn("_next", nxt).where(F.col("action") == "entry")
    sign = F.when(F.lit(direction) == C.SHORT, F.lit(-1.0)).otherwise(F.lit(1.0))
    return paired.select(
        *keys,
        F.lit(direction).cast("int").alias("direction"),
        F.col("size").cast("int").alias("size"),
        F.col("ts").alias("open_ts"),
        F.col("close").alias("open_price"),
        F.col("code").alias("open_code"),
        F.col("_next.ts").alias("close_ts"),
        F.col("_next.close").alias("close_price"),
        F.col("_next.code").alias("exit_code"),
        (sign * (F.col("_next.close") - F.col("close")) * F.col("size")).alias("pnl"),
    )
