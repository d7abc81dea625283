"""Resampled drawdowns against all possible draws, and sweep splits against a plain loop."""

import datetime as dt
import itertools
import random
import statistics

import numpy as np

from barwise.operators import resampling


def fall(earned):
    sums = [0.0, *itertools.accumulate(earned)]
    return max(max(sums[: i + 1]) - s for i, s in enumerate(sums))


def test_shares_match_all_possible_resamples(spark):
    start = dt.datetime(2026, 1, 5)
    made_up = {"steady": [4.0, 4.0, -1.0, 3.0, -2.0], "falling": [-5.0, 1.0, -5.0, 2.0], "one": [-3.0], None: [1.0, -1.0]}
    rows = [(s, "AB", start, start + dt.timedelta(days=k), e) for s, es in made_up.items() for k, e in enumerate(es)]
    rows.append(("steady", "AB", start, start, None))
    trades = spark.createDataFrame(rows[::-1], "strategy string, symbol string, open_ts timestamp_ntz, close_ts timestamp_ntz, earned double")
    got = {r["strategy"]: r for r in resampling.drawdowns(trades, 10_000, 3).collect()}
    assert got == {r["strategy"]: r for r in resampling.drawdowns(trades.repartition(3), 10_000, 3).collect()}
    assert set(got) == set(made_up)
    for name, earned in made_up.items():
        r, every = got[name], list(itertools.product(earned, repeat=len(earned)))
        falls = [fall(e) for e in every]
        assert (r["n_trades"], r["profit"], r["drawdown"]) == (len(earned), sum(earned), fall(earned))
        assert abs(r["loss_share"] - np.mean([sum(e) < 0 for e in every])) < 0.02
        assert abs(r["deeper_share"] - np.mean([f >= fall(earned) for f in falls])) < 0.02
        for q, value in ((0.5, r["drawdown_50"]), (0.95, r["drawdown_95"])):
            assert np.quantile(falls, q - 0.02, method="inverted_cdf") <= value <= np.quantile(falls, min(q + 0.02, 1), method="inverted_cdf")
    assert resampling.drawdowns(trades.limit(0), 100, 3).isEmpty()


def test_pieces_of_a_long_resample_carry_on(monkeypatch):
    amounts, counts = np.array([-2.0, 1.0, 3.0]), np.array([40, 50, 10])
    monkeypatch.setattr(resampling, "HELD", 7 * 20)
    total, deepest = resampling.resample(np.random.default_rng(1), amounts, counts, 20)
    again = np.random.default_rng(1)
    upto = np.cumsum(counts)
    draws = np.concatenate([amounts[np.searchsorted(upto, again.integers(0, 100, (20, min(7, 100 - s))), side="right")] for s in range(0, 100, 7)], axis=1)
    assert total.tolist() == draws.sum(axis=1).tolist()
    assert deepest.tolist() == [fall(d) for d in draws]


def test_splits_match_a_plain_loop(spark):
    pick, first = random.Random(5), dt.date(2026, 1, 5)
    days = [first + dt.timedelta(days=k) for k in range(21) if k % 7 < 5]
    closed = [(s, p, pick.choice(days), float(pick.randrange(-6, 7))) for s in ("AB", "CD") for p in range(1, 6) for _ in range(15)]
    with_bars = [(s, d) for s in ("AB", "CD", "EF") for d in days]
    got = resampling.overfitting(spark.createDataFrame(closed, "symbol string, param_id int, day date, pnl double"),
                                 spark.createDataFrame(with_bars, "symbol string, day date"), spark.range(1, 8).selectExpr("int(id) AS param_id"))
    got = {r["symbol"]: tuple(r)[1:] for r in got.collect()}
    assert got.pop("EF") == (0, 0.0, 0.0, 0.0)
    for symbol in ("AB", "CD"):
        failed, train_sum, test_sum = 0, 0.0, 0.0
        for half in itertools.combinations(range(8), 4):
            profit = {(p, inside): 0.0 for p in range(1, 8) for inside in (True, False)}
            for s, p, d, pnl in closed:
                if s == symbol:
                    profit[p, 8 * days.index(d) // len(days) in half] += pnl
            winner = max(range(1, 8), key=lambda p: (profit[p, True], -p))
            failed += profit[winner, False] < statistics.median(profit[p, False] for p in range(1, 8))
            train_sum, test_sum = train_sum + profit[winner, True], test_sum + profit[winner, False]
        assert np.allclose(got[symbol], (failed, failed / 70, train_sum / 70, test_sum / 70))
