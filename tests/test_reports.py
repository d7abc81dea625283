"""Sweep exports, best parameters and user indicators on small made-up inputs."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barwise.plans import custom, sweep
from barwise.sources import tables


def test_best_per_symbol_ties_go_to_smallest_id(spark):
    # Made-up sweep rows for the test.
    rows = [(3, "A", 5.0, 2), (1, "A", 5.0, 4), (2, "A", -1.0, 1), (4, "B", 0.0, 0), (2, "B", 0.0, 0), (5, "C", -2.0, 1)]
    results = spark.createDataFrame(rows, "param_id long, symbol string, sum_profit double, n_trades long")
    got = {r.symbol: (r.param_id, r.sum_profit, r.n_trades) for r in sweep.best_per_symbol(results).collect()}
    assert got == {"A": (1, 5.0, 4), "B": (2, 0.0, 0), "C": (5, -2.0, 1)}


def test_optimise_log_encodes_parameters(spark, sf0001):
    grid = tables.param_sets(spark, sf0001)
    results = spark.createDataFrame(
        [(2, "A", dt.date(2026, 1, 5), dt.date(2026, 3, 27), 0, 0.0, 0, 0)],
        "param_id long, symbol string, date_from date, date_to date, n_trades long, sum_profit double, wins long, losses long",
    )
    row = sweep.optimise_log_rows(results, grid).first()
    assert [row[f"para{i}"] for i in range(1, 11)] == [
        "fast_period", "slow_period", "lookback", "sma_period", "short_size", "long_size",
        "settle_exit_tod", "close_exit_tod", "exact_exit_time", "session"]
    assert [row[f"value{i}"] for i in range(1, 11)] == [8.0, 20.0, 8.0, 6.0, 2.0, 0.0, 48300.0, 49200.0, 0.0, 0.0]
    assert (row.profit_per_trade, row.win_pct) == (0.0, 0.0)


def test_pandas_indicator_matches_window_indicator(spark):
    base = dt.datetime(2026, 1, 5, 9, 0)
    rows = [(s, base + dt.timedelta(minutes=5 * i), float(10 + (i * 7 + len(s)) % 5)) for s in ("A", "BB") for i in range(30)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")

    def running_max(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        return pdf.assign(peak=pdf["close"].cummax())

    by_pandas = custom.with_pandas_indicator(bars, running_max, "symbol string, ts timestamp_ntz, close double, peak double")
    by_window = custom.with_column_indicator(
        bars, "peak", lambda w: F.max("close").over(w.rowsBetween(-10_000, 0))
    )
    assert by_pandas.exceptAll(by_window.select(by_pandas.columns)).count() == 0
    assert by_window.select(by_pandas.columns).exceptAll(by_pandas).count() == 0


def test_latency_quantiles_equal_exact_ranks(spark, sf0001):
    import numpy as np

    from barwise.operators import ticks as T
    from barwise.plans import market

    report = {(r.symbol, r.trading_date): r for r in market.tick_latency_report(spark, sf0001).collect()}
    prints = T.first_prints(tables.ticks(spark, sf0001)).toPandas()
    prints["delay_ms"] = (prints["recv_ts"] - prints["ts"]).dt.total_seconds() * 1000.0
    tod = prints["ts"].dt.hour * 3600 + prints["ts"].dt.minute * 60 + prints["ts"].dt.second
    day = prints["ts"].dt.normalize()
    prints["trading_date"] = (day - pd.to_timedelta((tod <= 18000).astype(int), unit="D")).dt.date
    groups = prints.groupby(["symbol", "trading_date"])["delay_ms"]
    assert len(report) == groups.ngroups
    for key, values in groups:
        r = report[key]
        exact = np.percentile(values.to_numpy(), [50, 95, 99], method="inverted_cdf")
        assert r.n_prints == len(values)
        assert all(abs(a - float(b)) < 1e-6 for a, b in zip([r.p50_ms, r.p95_ms, r.p99_ms], exact))
        assert abs(r.max_ms - values.max()) < 1e-6 and r.n_late == int((values > 60_000).sum())
