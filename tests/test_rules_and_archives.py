"""User rules, lasting tables and monthly optimisation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.operators.rules import Rule, follow, position_changes
from barwise.plans import backtest, custom, market, sweep
from barwise.sources import sinks


def test_rules_open_and_close_both_ways(spark):
    """Up opens a long that only 'down' closes; the bar that closes it opens nothing."""
    moves = ["none", "up", "up", "down", "down", "down", "up", None, "stop", "up"]
    rows = [("A", dt.datetime(2026, 1, 5, 9, k), float(k), m) for k, m in enumerate(moves)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, move string")
    up, down = F.col("move") == "up", F.col("move") == "down"
    rules = [Rule(10001, up, size=3), Rule(10011, down), Rule(88, F.col("move") == "stop"), Rule(91, down, closes=C.LONG),
             Rule(92, up, closes=C.SHORT)]
    got = [(r.close, r.action, r.code, r.size, r.direction) for r in follow(bars, rules).orderBy("ts").collect()]
    assert got == [(1.0, "entry", 10001, 3, C.LONG), (3.0, "exit", 91, 3, C.LONG), (4.0, "entry", 10011, 1, C.SHORT),
                   (6.0, "exit", 92, 1, C.SHORT), (9.0, "entry", 10001, 3, C.LONG)]
    assert follow(bars.limit(0), rules).count() == 0


def walked(bars, rules, held=None):
    """Changes of one contract bar by bar; ``rules`` are (code, moves, size, closes)."""
    out = []
    for ts, close, move in bars:
        for code, moves, size, closes in rules:
            opens = None if code < 10000 else C.LONG if code < 10010 else C.SHORT
            if move in moves and (opens is not None if held is None else opens is None and closes in (None, held[0])):
                out.append((ts, code, size if held is None else held[1], opens if held is None else held[0]))
                held = (opens, size) if held is None else None
                break
    return out


def test_months_side_by_side_equal_a_walk(spark):
    pick = random.Random(8)
    first = dt.datetime(2025, 11, 20, 9)
    series = {s: [(first + dt.timedelta(hours=5 * k), float(k), pick.choice("abcdef ")) for k in range(n)] for s, n in (("A", 700), ("B", 300), ("C", 1))}
    spec = [(10001, "a", 3, None), (10011, "ab", 1, None), (88, "c", 1, None), (10002, "d", 2, None), (91, "be", 1, C.LONG), (92, "af", 1, C.SHORT)]
    bars = spark.createDataFrame([(s, *b) for s, rows in series.items() for b in rows], "symbol string, ts timestamp_ntz, close double, move string")
    rules = [Rule(code, F.col("move").isin(list(moves)), size, closes) for code, moves, size, closes in spec]
    got = sorted((r.symbol, r.ts, r.code, r.size, r.direction) for r in follow(bars, rules).collect())
    assert got == sorted((s, *c) for s, rows in series.items() for c in walked(rows, spec))
    # a position held before: B is long by the rule in fourth place
    held = position_changes(bars, rules, start=spark.createDataFrame([("B", 4)], "symbol string, held int"))
    assert sorted(r.ts for r in held.where("symbol = 'B'").collect()) == [c[0] for c in walked(series["B"], spec, (C.LONG, 2))]


def test_rules_run_alike_from_ticks_and_from_a_bar_table(spark, sf0001, scratch):
    market.tick_bar_build(spark, sf0001, scratch)
    from_ticks = custom.rule_backtest(spark, sf0001, out_dir=f"{scratch}/ticks")
    from_bars = custom.rule_backtest(spark, sf0001, bars_path=f"{scratch}/bars", out_dir=f"{scratch}/table")
    assert sorted(from_ticks.collect()) == sorted(from_bars.collect()) != []
    assert not sinks.exists(spark, f"{scratch}/table/minutes")
    assert sinks.read(spark, f"{scratch}/table/run_log", schemas.RUN_LOG).count() == 2
    trades = sinks.read(spark, f"{scratch}/table/trades", schemas.TRADES)
    assert trades.count() == from_bars.agg(F.sum("n_trades")).first()[0]
    with pytest.raises(ValueError):
        custom.rule_backtest(spark, sf0001, profile=C.TEST_PROFILE, bars_path=f"{scratch}/bars")


def test_second_archived_run_adds_no_orders(spark, sf0001, scratch):
    paths = {f"{name}_path": f"{scratch}/{name}" for name in ("log", "trace", "orders", "trades")}
    first, second = ({r.table_name: r for r in backtest.strategy_run_archive(spark, sf0001, **paths).collect()} for _ in range(2))
    assert first["orders"].rows_added > 0 == second["orders"].rows_added
    for name in ("run_log", "trace", "trades"):
        assert second[name].rows_added == first[name].rows_added == second[name].rows_before > 0


def test_walk_forward_chooses_what_a_sweep_of_the_month_finds_best(spark, sf0001, scratch):
    rows = sweep.walk_forward(spark, sf0001, f"{scratch}/log").collect()
    january = {r.symbol: (r.param_id, round(r.sum_profit, 6)) for r in sweep.best_params(spark, sf0001, "2026-01-01", "2026-01-31").collect()}
    assert {r.symbol: (r.param_id, round(r.train_profit, 6)) for r in rows if r.test_month == dt.date(2026, 2, 1)} == january
    february = {(r.param_id, r.symbol): r for r in sweep.parameter_sweep(spark, sf0001, "2026-02-01", "2026-02-28").collect()}
    for r in (r for r in rows if r.test_month == dt.date(2026, 2, 1)):
        same = february[r.param_id, r.symbol]
        assert (r.n_trades, r.wins, r.losses) == (same.n_trades, same.wins, same.losses)
        assert r.sum_profit == pytest.approx(same.sum_profit)
    assert {r.test_month.month for r in rows} == {2, 3}
