"""Streaming signals and order recording.

Bars arrive as a stream; the daily series, settlement dates, instruments and ledger are static. Each
micro-batch is one run of the batch plan: averages and crosses go on from the numbers that the last
micro-batch left for each contract, the rules are the same Column conditions as in a backtest, and
positions go on from the ones held. What a contract leaves is one row of a state table.

Orders are recorded before the state is written, and only if they are new. A micro-batch that is
replayed after a failure so finds either its orders or its whole result and repeats nothing. State that
was computed from stored history starts a stream in the middle of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise import constants as C
from barwise import schemas
from barwise.operators import calendar, indicators, ledger, rules, signals
from barwise.plans import strategy
from barwise.sources import sinks

ORDER_SCHEMA = T.StructType([f for f in schemas.ORDER_LEDGER.fields if f.name not in ("order_id", "inserted_at")])


@dataclass(frozen=True)
class LiveRun:
    """The strategy of a live run and the static tables it reads.

    ``settlement`` has the settlement dates, ``recorded`` the ledger that the gate looks at. The rules
    must stay the same for as long as a state table is used.
    """

    rules: list[rules.Rule]
    profile: C.Profile
    daily: DataFrame
    settlement: DataFrame
    instruments: DataFrame
    recorded: DataFrame
    strategy_name: str
    mode: int = C.ANALYSIS_MODE
    now: dt.datetime | None = None


def go_on(profile: C.Profile) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The function that adds averages and crosses to a contract's new bars, after what it carries."""
    periods, lookback = (profile.fast_period, profile.slow_period), profile.lookback

    average, crosses_of = indicators.array_functions()

    def run(bars: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        names = ["last_ts", "n", "fast_sum", "fast", "slow_sum", "slow", "sign", "crosses"]
        last_ts, n, fast_sum, fast, slow_sum, slow, sign, crosses = (
            state.iloc[0][names] if len(state) else (None, 0, 0.0, np.nan, 0.0, np.nan, 0, np.zeros(0, int)))
        bars = bars.sort_values("ts").drop_duplicates("ts")
        if last_ts is not None:
            bars = bars[bars["ts"] > last_ts]
        if bars.empty:
            return pd.DataFrame(columns=["symbol", "ts", "close", "ema_fast", "ema_slow", "cross", "net_cross", "carried"])
        x = bars["close"].to_numpy(float)
        fast_line, fast_sum, fast = average(x, n, fast_sum, fast, periods[0])
        slow_line, slow_sum, slow = average(x, n, slow_sum, slow, periods[1])
        cross, sign = crosses_of(fast_line, slow_line, sign)
        every = np.concatenate([crosses, cross]).astype(int)
        sums = np.concatenate([np.zeros(lookback, int), np.cumsum(every)])
        net = (sums[lookback:] - sums[: len(every)])[len(crosses) :]
        carried = dict(zip(names, [bars["ts"].iloc[-1], n + len(x), fast_sum, fast, slow_sum, slow, int(sign), every[-lookback:].tolist()]))
        return pd.DataFrame({"symbol": bars["symbol"], "ts": bars["ts"], "close": x, "ema_fast": fast_line, "ema_slow": slow_line, "cross": cross,
                             "net_cross": net, "carried": [None] * (len(x) - 1) + [carried]})

    return run


def take_in(bars: DataFrame, run: LiveRun, state_path: str, staging: str, record: Callable[[DataFrame], None] | None = None) -> None:
    """Act on new bars of any contracts: hand their orders to ``record`` and write the new state.

    Bars at or before the last one of their contract are ignored. Without ``record`` only the state
    goes on, as for history that was traded already.
    """
    spark = bars.sparkSession
    state = sinks.read(spark, state_path, schemas.LIVE_STATE)
    new = bars.select("symbol", "ts", "close").groupBy("symbol").cogroup(state.groupBy("symbol"))
    rows = sinks.write_and_read(new.applyInPandas(go_on(run.profile), schemas.AVERAGED_BARS), f"{staging}/averages")
    feats = rows.select(*(F.nanvl(c, F.lit(None).cast("double")).alias(c) if c.startswith("ema_") else c for c in rows.columns if c != "carried"))
    feats = strategy.with_profile_daily(feats, run.daily, run.profile, rows)
    feats = signals.order_symbols(calendar.on_settlement_dates(feats, run.settlement), run.instruments)
    passed: list = [None, None]
    if run.mode != C.ANALYSIS_MODE:
        sides = run.recorded.groupBy(F.col("symbol").alias("order_symbol"), F.col("signal_ts").alias("ts")).agg(
            *(F.bool_or(F.col("side") == side).alias(f"_side{side}") for side in (C.BUY, C.SELL)))
        feats = feats.join(sides, ["order_symbol", "ts"], "left")
        recent = ledger.is_recent("ts", run.now)
        passed = [recent | F.coalesce(f"_side{side}", F.lit(False)) for side in (C.BUY, C.SELL)]
    changes = rules.position_changes(feats.where("same_day"), run.rules, *passed, start=state)
    changes = sinks.write_and_read(changes, f"{staging}/changes")
    if record:
        record(signals.to_orders(rules.described(changes, run.rules), run.instruments, run.strategy_name, F.col("direction")))
    after = F.when(F.col("rule") == F.col("held") - 1, F.col("held")).otherwise(F.lit(rules.FLAT))
    held = changes.groupBy("symbol").agg(F.max_by(after, "ts").alias("_held"))
    moved = rows.where("carried IS NOT NULL").select("symbol", "carried.*").join(state.select("symbol", "held"), "symbol", "left")
    moved = moved.join(held, "symbol", "left").withColumn("held", F.coalesce("_held", "held", F.lit(rules.FLAT))).drop("_held")
    sinks.replace(moved.unionByName(state.join(moved, "symbol", "left_anti")), state_path)


def read_bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of bar-table files (one interval folder of the bar table)."""
    schema = T.StructType([f for f in schemas.BARS.fields if f.name != "interval_min"])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def add_signals(orders: DataFrame, path: str) -> None:
    """Add orders that the table at ``path`` does not hold yet."""
    known = sinks.read(orders.sparkSession, path, ORDER_SCHEMA)
    sinks.append(ledger.new_orders(orders, known), path)


def start_signals(bars: DataFrame, run: LiveRun, state_path: str, checkpoint: str, record: Callable[[DataFrame], None],
                  available_now: bool = True) -> StreamingQuery:
    """Act on a stream of bars; each contract's bars must arrive in time order.

    ``record`` takes the orders of a micro-batch and must add each only once, as :func:`add_signals` and
    :func:`record_orders` do. A state table that already exists at ``state_path`` is where the stream starts.
    """
    staging = f"{checkpoint.rstrip('/')}-staging"
    writer = bars.writeStream.foreachBatch(lambda batch, number: take_in(batch, run, state_path, f"{staging}/batch={number}", record))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def record_orders(orders: DataFrame, ledger_path: str, run_ts: dt.datetime, staging: str) -> None:
    """Append orders to the ledger once."""
    ledger.append_orders(orders.sparkSession, orders, ledger_path, run_ts, staging)
