"""Whether results are luck: trades drawn again at random, and parameter sets tried on dates they were not chosen on."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Resamples that one task row draws side by side, and the draws it holds at a time.
TOGETHER, HELD = 250, 1 << 20


def drawdowns(trades: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Per strategy, the drawdown of its trades in order and of random resamples of them.

    ``trades`` has strategy, symbol, open_ts, close_ts and ``earned``. A drawdown is the deepest fall of the
    running sum below its highest earlier value, 0 included. A resample draws as many trades, with replacement.
    Draws come from counts per amount: prices move in steps, so amounts stay few however many trades there are.
    The same seed and trades give the same rows.
    """
    by_close = Window.partitionBy("strategy").orderBy("close_ts", "open_ts", "symbol")
    so_far = by_close.rowsBetween(Window.unboundedPreceding, 0)
    rows = trades.where(F.col("earned").isNotNull()).withColumn("_sum", F.sum("earned").over(so_far))
    rows = rows.withColumn("_fall", F.greatest(F.max("_sum").over(so_far), F.lit(0.0)) - F.col("_sum"))
    amounts = rows.groupBy("strategy", "earned").agg(F.count(F.lit(1)).alias("n"), F.max("_fall").alias("_fall"))
    actual = amounts.groupBy("strategy").agg(
        F.sum("n").alias("n_trades"), F.sum(F.col("earned") * F.col("n")).alias("profit"), F.max("_fall").alias("drawdown"),
        F.sort_array(F.collect_list(F.struct("earned", "n"))).alias("_amounts"))
    parts = -(-resamples // TOGETHER)
    drawn = actual.select("strategy", "n_trades", "profit", "drawdown", F.col("_amounts.earned").alias("amounts"), F.col("_amounts.n").alias("counts"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).repartition(parts, "strategy", "part")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in itertools.chain.from_iterable(b.itertuples(index=False) for b in batches):
            random = np.random.default_rng([seed, zlib.crc32(str(row.strategy).encode()), row.part])
            some = min(TOGETHER, resamples - row.part * TOGETHER)
            total, fall = resample(random, np.asarray(row.amounts), np.asarray(row.counts), some)
            yield pd.DataFrame({"strategy": row.strategy, "n_trades": row.n_trades, "profit": row.profit, "drawdown": row.drawdown,
                                "total": total, "fall": fall})

    schema = "strategy string, n_trades long, profit double, drawdown double, total double, fall double"
    share = lambda condition: F.avg(condition.cast("double"))
    return drawn.mapInPandas(draw, schema).groupBy("strategy", "n_trades", "profit", "drawdown").agg(
        F.percentile("fall", F.lit(0.5)).alias("drawdown_50"), F.percentile("fall", F.lit(0.95)).alias("drawdown_95"),
        share(F.round("total", 6) < 0).alias("loss_share"), share(F.round("fall", 6) >= F.round("drawdown", 6)).alias("deeper_share"))


def resample(random: np.random.Generator, amounts: np.ndarray, counts: np.ndarray, some: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and drawdown of ``some`` resamples, drawn in pieces of bounded size."""
    upto = np.cumsum(counts)
    total, peak, fall = np.zeros(some), np.zeros(some), np.zeros(some)
    step = HELD // some
    for start in range(0, upto[-1], step):
        size = (some, min(step, upto[-1] - start))
        sums = total[:, None] + np.cumsum(amounts[np.searchsorted(upto, random.integers(0, upto[-1], size), side="right")], axis=1)
        peaks = np.maximum(np.maximum.accumulate(sums, axis=1), peak[:, None])
        total, peak, fall = sums[:, -1], peaks[:, -1], np.maximum(fall, (peaks - sums).max(axis=1))
    return total, fall


def overfitting(closed: DataFrame, days: DataFrame, sets: DataFrame, blocks: int = 8) -> DataFrame:
    """Per symbol, how often the parameter set that won one half of the period is below the median on the other half.

    ``closed`` has a row per trade (symbol, param_id, day, pnl), ``days`` the (symbol, day) that have bars and ``sets``
    the param_ids. The dates of all symbols are cut into ``blocks`` of equal length, and every choice of half the
    blocks is one split. A set without trades earned 0. Dates and sets are lists bounded by the calendar and the grid.
    """
    dates = days.agg(F.sort_array(F.collect_set("day"))).scalar()
    number = F.array_position(dates, F.col("day")) - 1
    closed = closed.withColumn("_block", F.floor(number * blocks / F.size(dates)))
    earned = closed.groupBy("symbol", "param_id").agg(
        F.array(*(F.coalesce(F.sum(F.when(F.col("_block") == b, F.col("pnl"))), F.lit(0.0)) for b in range(blocks))).alias("_earned"))
    ids = sets.agg(F.sort_array(F.collect_set("param_id"))).scalar()
    every = days.select("symbol").distinct().withColumn("param_id", F.explode(ids)).join(earned, ["symbol", "param_id"], "left")

    halves = [list(half) for half in itertools.combinations(range(blocks), blocks // 2)]
    rows = every.select("symbol", "param_id", F.coalesce("_earned", F.array(*[F.lit(0.0)] * blocks)).alias("_earned"),
                        F.posexplode(F.array(*map(F.lit, halves))).alias("split", "_half"))
    profit = lambda chosen: F.aggregate(chosen, F.lit(0.0), lambda total, b: total + F.get("_earned", b))
    others = F.array_except(F.lit(list(range(blocks))), "_half")
    rows = rows.select("symbol", "param_id", "split", profit(F.col("_half")).alias("train"), profit(others).alias("test"))
    best = F.struct(F.round("train", 6), -F.col("param_id"))
    splits = rows.groupBy("symbol", "split").agg(
        F.max_by(F.struct("train", "test"), best).alias("won"), F.median(F.round("test", 6)).alias("median"))
    failed = F.count_if(F.round("won.test", 6) < F.col("median"))
    return splits.groupBy("symbol").agg(failed.alias("n_failed"), (failed / len(halves)).alias("overfit_share"),
                                        F.avg("won.train").alias("train_profit"), F.avg("won.test").alias("test_profit"))
