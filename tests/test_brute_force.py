"""Randomised series against plain Python loops that state each rule directly."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.operators import indicators, signals

START = dt.datetime(2026, 1, 5, 9, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def loop_ema(xs, n):
    a, out, y = 2.0 / (n + 1), [], None
    for i, x in enumerate(xs):
        if i < n - 1:
            out.append(None)
        elif i == n - 1:
            y = sum(xs[:n]) / n
            out.append(y)
        else:
            y = a * x + (1 - a) * y
            out.append(y)
    return out


def loop_position(flags):
    pos, out = 0, []
    for entry, exit_ in flags:
        if pos == 0 and entry:
            pos = 1
        elif pos == 1 and exit_:
            pos = 0
        out.append(pos)
    return out


def loop_crosses(diffs, lookback):
    last, crosses = 0, []
    for d in diffs:
        sign = (d > 0) - (d < 0)
        cross = 1 if sign > 0 and last < 0 else -1 if sign < 0 and last > 0 else 0
        if sign != 0:
            last = sign
        crosses.append(cross)
    nets = [sum(crosses[max(0, i - lookback + 1): i + 1]) for i in range(len(crosses))]
    return crosses, nets


@SETTINGS
@given(st.lists(st.floats(1, 1000, allow_nan=False), min_size=1, max_size=400), st.integers(1, 60))
def test_ema_equals_recursion(spark, xs, n):
    rows = [("A", START + dt.timedelta(minutes=i), x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    got = [r.e for r in indicators.ema(df, ["symbol"], "close", n, "e").orderBy("ts").collect()]
    for g, e in zip(got, loop_ema(xs, n)):
        assert (g is None and e is None) or abs(g - e) <= 1e-9 * max(1.0, abs(e))


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=200))
def test_position_equals_state_machine(spark, flags):
    rows = [("A", START + dt.timedelta(minutes=i), e, x) for i, (e, x) in enumerate(flags)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, entry boolean, exit boolean")
    got = [r.position for r in signals.track_position(df, ["symbol"], "entry", "exit").orderBy("ts").collect()]
    assert got == loop_position(flags)


@SETTINGS
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=300), st.integers(1, 30))
def test_crosses_and_net_equal_loop(spark, diffs, lookback):
    rows = [("A", START + dt.timedelta(minutes=i), float(d)) for i, d in enumerate(diffs)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, f double").withColumn("s", F.lit(0.0))
    crossed = indicators.crossover(df, ["symbol"], "f", "s")
    netted = indicators.trailing_sum(crossed, ["symbol"], "cross", lookback, "net")
    by_col = indicators.trailing_sum(crossed.withColumn("L", F.lit(lookback)), ["symbol"], "cross", "L", "net2",
                                     choices=[lookback, lookback + 1])
    got = netted.join(by_col.select("symbol", "ts", "net2"), ["symbol", "ts"]).orderBy("ts").collect()
    crosses, nets = loop_crosses(diffs, lookback)
    assert [r.cross for r in got] == crosses
    assert [r.net for r in got] == nets == [r.net2 for r in got]
    assert all(v in (-1, 0, 1) for v in nets)


def test_many_series_at_once(spark):
    rnd = random.Random(7)
    series = {k: [rnd.uniform(50, 150) for _ in range(rnd.randint(5, 300))] for k in "ABCDEFG"}
    rows = [(k, START + dt.timedelta(minutes=i), x) for k, xs in series.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double").repartition(5)
    out = indicators.ema(df, ["symbol"], "close", F.when(F.col("symbol") < "D", 8).otherwise(21), "e")
    got = {}
    for r in out.collect():
        got.setdefault(r.symbol, []).append((r.ts, r.e))
    for k, xs in series.items():
        want = loop_ema(xs, 8 if k < "D" else 21)
        vals = [e for _, e in sorted(got[k])]
        assert all((g is None and w is None) or abs(g - w) < 1e-9 * abs(w) for g, w in zip(vals, want))
