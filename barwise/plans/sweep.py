"""Parameter sweeps: the short strategy for every parameter set on every contract.

Ticks are aggregated once into the closes of labelled 5-minute bars, from which come the bars of each session
mode of the grid (morning, night, all hours). Sets share what they have in common: each average is computed
once per mode and period, and crosses once per pair of periods. A bar meets a parameter set, as a row of the
separate series ``(param_id, symbol)``, only if the position may change there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock
from barwise.functions.hints import broadcast_if_small
from barwise.operators import bars as B
from barwise.operators import calendar, indicators, resampling
from barwise.operators import performance as perf
from barwise.plans import inputs, strategy
from barwise.session import run_dir
from barwise.sources import sinks, tables

ALL_HOURS = -1  # join key of the grid rows whose session is null
KEYS = ["param_id", "symbol"]
SWEEP_COLUMNS = ["param_id", "symbol", "date_from", "date_to", *perf.METRICS]


def bars_by_session_mode(closes: DataFrame) -> DataFrame:
    """Closes for the morning, the night and all hours, tagged with ``_mode``, from those of labelled bars."""
    single = closes.where(F.col("session").isNotNull()).select("symbol", "ts", "close", F.col("session").alias("_mode"))
    every = closes.groupBy("symbol", "ts").agg(F.max_by("close", B.labelled_order()).alias("close"))
    return single.unionByName(every.withColumn("_mode", F.lit(ALL_HOURS)))


def morning_series(history: DataFrame, closes: DataFrame) -> DataFrame:
    """The morning daily series: closes of the labelled bars, and the downloaded history where there are none."""
    morning = closes.where(F.col("session") == C.MORNING)
    days = morning.groupBy("symbol", F.to_date("ts").alias("_day")).agg(F.max_by("close", "ts").alias("close"))
    days = days.select("symbol", B.stamp(F.col("_day"), F.lit(C.MORNING)).alias("ts"), "close")
    return inputs.morning_daily(history).join(days, ["symbol", "ts"], "left_anti").unionByName(days)


@dataclass(frozen=True)
class Grid:
    """Bars per session mode, the parameter grid, and the features of every (param_id, symbol) where its position may change."""

    bars: DataFrame
    sets: DataFrame
    features: DataFrame


def grid_features(spark: SparkSession, base_dir: str, out: str) -> Grid:
    """Aggregate the ticks once and compute every parameter set's features over the bars."""
    closes = B.labelled_minutes(inputs.valid_ticks(spark, base_dir), 5).select("symbol", "session", "ts", "close")
    closes = sinks.write_and_read(closes, f"{out}/closes")
    bars = sinks.write_and_read(bars_by_session_mode(closes), f"{out}/bars")
    history = B.load_quote_history(tables.daily_quotes(spark, base_dir))
    daily = sinks.write_and_read(morning_series(history, closes), f"{out}/daily")
    cal = sinks.write_and_read(calendar.calendar_for(spark, tables.holidays(spark, base_dir), bars), f"{out}/calendar")
    sets = tables.param_sets(spark, base_dir).select(
        "param_id", F.coalesce(F.col("session"), F.lit(ALL_HOURS)).alias("_mode"), "fast_period", "slow_period", "lookback", "sma_period",
        "short_size", "settle_exit_tod", "close_exit_tod", "exact_exit_time")
    listed = sets.collect()  # a list made by hand; the functions below need its numbers
    grid = broadcast_if_small(spark.createDataFrame([(*r, i) for i, r in enumerate(listed)], sets.schema.add("_set", "integer")))
    smas = sorted({r["sma_period"] for r in listed} - {None})
    rows = calendar.flag_settlement(strategy.with_daily(bars, daily, smas, bars), cal, "trading_date", "is_settlement")
    rows = rows.select("_mode", "symbol", "ts", "close", F.unix_date("trading_date").alias("day"), "tod", "same_day", "is_settlement",
                       *(F.col("averages")[i].alias(f"sma_{n}") for i, n in enumerate(smas)))
    moves = rows.groupBy("_mode", "symbol").applyInPandas(possible_moves([r.asDict() for r in listed]), MOVES)
    known = lambda name: F.nanvl(name, F.lit(None).cast("double")).alias(name)
    feats = moves.join(grid, "_set").select(
        *KEYS, "ts", "close", clock.trading_date("ts").alias("trading_date"), clock.time_of_day("ts").alias("tod"), "same_day", "is_settlement",
        "sma_period", "short_size", "settle_exit_tod", "close_exit_tod", "exact_exit_time", known("ema_fast"), known("ema_slow"), "net_cross",
        known("daily_sma"))
    return Grid(bars, grid, feats)


MOVES = ("_set int, symbol string, ts timestamp_ntz, close double, same_day boolean, is_settlement boolean, ema_fast double, ema_slow double, "
         "net_cross int, daily_sma double")


def possible_moves(sets: list[dict]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that finds, for a contract's bars of one mode, the bars at which each parameter set may change its position.

    Left out are bars on which no rule can hold, and those on which the rules see the same as on the bar before: the
    same net cross, date and side of the exit times. There a rule that holds has acted already. A bar on which entry
    and exit can both hold turns the position each time and stays. The bars of one group are bounded by the calendar.
    """
    average, crosses = indicators.array_functions()

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ts")
        x, day, tod = (group[c].to_numpy() for c in ("close", "day", "tod"))
        same_day, settles = (group[c].to_numpy(bool) for c in ("same_day", "is_settlement"))
        differs = lambda values: np.concatenate([[True], values[1:] != values[:-1]])
        new_date = differs(day) | np.concatenate([[True], tod[1:] < tod[:-1]])  # trading or calendar date
        mine = [(i, s) for i, s in enumerate(sets)
                if s["_mode"] == group["_mode"].iloc[0] and None not in (s["fast_period"], s["slow_period"], s["lookback"])]
        lines = {p: average(x, 0, 0.0, np.nan, p)[0] for p in {s[c] for _, s in mine for c in ("fast_period", "slow_period")}}
        totals = {(a, b): np.cumsum(crosses(lines[a], lines[b])[0]) for a, b in {(s["fast_period"], s["slow_period"]) for _, s in mine}}
        exits = {(s["settle_exit_tod"], s["close_exit_tod"]) for _, s in mine}
        sides = {e: differs(sum((tod >= at).astype(int) + (tod > at) for at in e if at is not None) + 0 * tod) for e in exits}
        found = []
        for i, s in mine:
            fast, slow, total = lines[s["fast_period"]], lines[s["slow_period"]], totals[s["fast_period"], s["slow_period"]]
            net = total - np.concatenate([np.zeros(s["lookback"], int), total])[: len(x)]
            warm = ~np.isnan(fast) & ~np.isnan(slow)
            seen_new = new_date | differs(net) | sides[s["settle_exit_tod"], s["close_exit_tod"]] | differs(warm) | (settles & (net == -1))
            at = np.flatnonzero(warm & same_day & ((np.abs(net) == 1) | settles) & seen_new)
            sma = group[f"sma_{s['sma_period']}"].to_numpy(float) if s["sma_period"] is not None else np.full(len(x), np.nan)
            found.append((np.full(len(at), i), at, fast[at], slow[at], net[at], sma[at]))
        number, at, fast, slow, net, sma = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 6
        rows = group[["symbol", "ts", "close", "same_day", "is_settlement"]].iloc[at]
        return rows.assign(_set=number, ema_fast=fast, ema_slow=slow, net_cross=net, daily_sma=sma)

    return run


def sweep_results(spark: SparkSession, base_dir: str, date_from=None, date_to=None, out_dir: str | None = None) -> DataFrame:
    """Performance per (param_id, symbol having bars in range); written to the sweep table."""
    out = out_dir or run_dir(spark, "parameter_sweep")
    grid = grid_features(spark, base_dir, out)
    bars = grid.bars
    days = bars.join(grid.sets.select("_mode").distinct(), "_mode", "left_semi").select(clock.trading_date("ts").alias("d"))
    lo = F.lit(date_from).cast("date") if date_from is not None else days.agg(F.min("d")).scalar()
    hi = F.lit(date_to).cast("date") if date_to is not None else days.agg(F.max("d")).scalar()
    changes = strategy.position_changes(strategy.candidates(grid.features, None, C.SHORT, lo, hi), None, C.SHORT, KEYS)
    changes = sinks.write_and_read(changes.select(*KEYS, "ts", "close", "action", "code", "size", "position"), f"{out}/changes")
    trades = strategy.trades(changes, C.SHORT, KEYS)
    in_range = bars.where(clock.trading_date("ts").between(lo, hi)).select("_mode", "symbol").distinct()
    summary = perf.summarize_over(in_range.join(grid.sets, "_mode").select(*KEYS), trades, KEYS)
    result = summary.select("param_id", "symbol", lo.alias("date_from"), hi.alias("date_to"), *perf.METRICS)
    return sinks.write_and_read(result.select(*SWEEP_COLUMNS), f"{out}/sweep_results")


def monthly_sweep(grid: Grid, out: str) -> DataFrame:
    """Performance per (param_id, symbol, month having bars), each month starting flat.

    The month joins the series key, so all months are evaluated in one pass over the features.
    """
    keys = [*KEYS, "month"]
    rows = strategy.candidates(grid.features, None, C.SHORT).withColumn("month", F.trunc("trading_date", "month"))
    changes = strategy.position_changes(rows, None, C.SHORT, keys)
    changes = sinks.write_and_read(changes.select(*keys, "ts", "close", "action", "code", "size"), f"{out}/changes")
    traded = grid.bars.select("_mode", "symbol", F.trunc(clock.trading_date("ts"), "month").alias("month")).distinct()
    summary = perf.summarize_over(traded.join(grid.sets, "_mode").select(*keys), strategy.trades(changes, C.SHORT, keys), keys)
    return sinks.write_and_read(summary, f"{out}/monthly_results")


def walk_forward(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Each contract's best parameter set of one month, measured on the next.

    The results are added to the log at ``log_path`` (without it, the run's own) and returned.
    """
    out = run_dir(spark, "walk_forward")
    grid = grid_features(spark, base_dir, out)
    results = monthly_sweep(grid, out)
    last = grid.bars.agg(F.trunc(F.max(clock.trading_date("ts")), "month")).scalar()
    order = F.struct(-F.round("sum_profit", 6), F.col("param_id"))
    best = results.groupBy("symbol", "month").agg(F.min_by(F.struct("param_id", "sum_profit"), order).alias("b"))
    chosen = best.select("symbol", F.add_months("month", 1).alias("month"), "b.param_id", F.col("b.sum_profit").alias("train_profit"))
    tested = chosen.where(F.col("month") <= last).join(results, ["symbol", "month", "param_id"], "left")
    tested = tested.fillna(0, ["n_trades", "sum_profit", "wins", "losses"]).withColumnRenamed("month", "test_month")
    tested = sinks.write_and_read(tested.select("symbol", "test_month", "param_id", "train_profit", *perf.METRICS), f"{out}/tested")
    sinks.append(tested, log_path or f"{out}/walk_forward_log")
    return tested


def sweep_overfitting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether optimising pays: per contract, how often the best parameter set of half the period disappoints on the other half."""
    out = run_dir(spark, "sweep_overfitting")
    grid = grid_features(spark, base_dir, out)
    changes = strategy.position_changes(strategy.candidates(grid.features, None, C.SHORT), None, C.SHORT, KEYS)
    changes = sinks.write_and_read(changes.select(*KEYS, "ts", "close", "action", "code", "size"), f"{out}/changes")
    closed = strategy.trades(changes, C.SHORT, KEYS).where(F.col("close_ts").isNotNull())
    closed = closed.select(*KEYS, clock.trading_date("close_ts").alias("day"), "pnl")
    days = grid.bars.where(F.col("_mode") == ALL_HOURS).select("symbol", clock.trading_date("ts").alias("day")).distinct()
    return resampling.overfitting(closed, days, grid.sets)


def parameter_sweep(spark: SparkSession, base_dir: str, date_from=None, date_to=None) -> DataFrame:
    return sweep_results(spark, base_dir, date_from, date_to)


def optimise_log_rows(results: DataFrame, grid: DataFrame) -> DataFrame:
    """Per param_id: strategy, range, six metrics and ten parameter name/value pairs."""
    per_set = results.groupBy("param_id", "date_from", "date_to").agg(
        F.sum("n_trades").cast("long").alias("n_trades"),
        F.sum("sum_profit").cast("double").alias("sum_profit"),
        F.sum("wins").cast("long").alias("wins"),
        F.sum("losses").cast("long").alias("losses"),
    )
    per_set = perf.with_ratios(per_set, zero_when_empty=True)
    joined = per_set.join(grid, "param_id")
    pairs = []
    for i, name in enumerate(C.SWEEP_PARAM_NAMES, start=1):
        value = F.col(name).cast("int") if name == "exact_exit_time" else F.col(name)
        pairs += [F.lit(name).alias(f"para{i}"), F.coalesce(value.cast("double"), F.lit(0.0)).alias(f"value{i}")]
    return joined.select(
        "param_id", "strategy", "date_from", "date_to", "sum_profit", "n_trades", "profit_per_trade", "wins", "losses",
        "win_pct", *pairs,
    )


def write_sweep(spark: SparkSession, base_dir: str, date_from=None, date_to=None, log_path: str | None = None) -> DataFrame:
    """The sweep exported per parameter set and appended to the optimisation log (``log_path``: a lasting one)."""
    out = run_dir(spark, "write_sweep")
    results = sweep_results(spark, base_dir, date_from, date_to, out)
    rows = optimise_log_rows(results, tables.param_sets(spark, base_dir))
    path = log_path or f"{out}/optimise_log"
    sinks.append(rows, path)
    return sinks.read(spark, path, rows.schema)


def best_params(spark: SparkSession, base_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Per contract the parameter set with the largest profit; ties go to the smallest id."""
    return best_per_symbol(sweep_results(spark, base_dir, date_from, date_to))


def best_per_symbol(results: DataFrame) -> DataFrame:
    """Largest sum_profit per symbol, ties to the smallest param_id (one map-side aggregate)."""
    best = results.groupBy("symbol").agg(
        F.min_by(F.struct("param_id", "sum_profit", "n_trades"), F.struct(-F.col("sum_profit"), F.col("param_id"))).alias("b")
    )
    return best.select("symbol", "b.param_id", "b.sum_profit", "b.n_trades")
