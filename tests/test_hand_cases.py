"""Small hand-computed cases for each definition."""

import datetime as dt

from pyspark.sql import functions as F

from barwise import constants as C
from barwise.functions import clock
from barwise.functions.codes import code_class
from barwise.operators import align, bars, indicators, ledger, performance, signals

DAY = dt.date(2026, 1, 6)


def at(h, m, s=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def series(spark, values, col="close", start=at(9, 0), step=5):
    rows = [("A", start + dt.timedelta(minutes=step * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, ts timestamp_ntz, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def test_minute_bars_example(spark):
    ticks = spark.createDataFrame(
        [(1, "A", at(8, 45), 10.0, 1), (2, "A", at(8, 47), 12.0, 2), (3, "A", at(8, 49, 59), 9.0, 3), (4, "A", at(8, 50), 11.0, 4)],
        "tick_id long, symbol string, ts timestamp_ntz, price double, volume long",
    )
    got = {r.ts: (r.open, r.high, r.low, r.close, r.volume) for r in bars.minute_bars(ticks, 5, C.MORNING).collect()}
    assert got == {at(8, 45): (10, 12, 9, 9, 6), at(8, 50): (11, 11, 11, 11, 4)}


def test_bar_ties_break_by_tick_id(spark):
    ticks = spark.createDataFrame(
        [(7, "A", at(9, 0), 5.0, 1), (3, "A", at(9, 0), 6.0, 1), (9, "A", at(9, 1), 4.0, 1), (8, "A", at(9, 1), 2.0, 1)],
        "tick_id long, symbol string, ts timestamp_ntz, price double, volume long",
    )
    r = bars.minute_bars(ticks, 5, C.MORNING).first()
    assert (r.open, r.close) == (6.0, 4.0)


def test_thirty_minute_buckets_anchor_at_open(spark):
    ticks = spark.createDataFrame(
        [(1, "A", at(9, 10), 1.0, 1), (2, "A", at(9, 20), 1.0, 1)],
        "tick_id long, symbol string, ts timestamp_ntz, price double, volume long",
    )
    assert sorted(r.ts for r in bars.minute_bars(ticks, 30, C.MORNING).collect()) == [at(8, 45), at(9, 15)]


def test_unknown_interval_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        bars.check_interval(7)


def test_ema_period_3(spark):
    out = indicators.ema(series(spark, [10, 11, 12, 13, 9, 8, 14]), ["symbol"], "close", 3, "ema")
    assert ordered(out, "ema") == [None, None, 11.0, 12.0, 10.5, 9.25, 11.625]


def test_sma_period_3(spark):
    out = indicators.sma(series(spark, [10, 11, 12, 13]), ["symbol"], "close", 3, "sma")
    assert ordered(out, "sma") == [None, None, 11.0, 12.0]


def test_crossover_and_net_cross(spark):
    df = series(spark, [1, 0, 1, 0, -1, -2, 3], col="fast").withColumn("slow", F.lit(0.0))
    crossed = indicators.crossover(df, ["symbol"], "fast", "slow")
    assert ordered(crossed, "cross") == [0, 0, 0, 0, -1, 0, 1]
    net = indicators.trailing_sum(crossed, ["symbol"], "cross", 3, "net")
    assert ordered(net, "net") == [0, 0, 0, 0, -1, -1, 0]
    net_col = indicators.trailing_sum(crossed.withColumn("L", F.lit(3)), ["symbol"], "cross", "L", "net")
    assert ordered(net_col, "net") == [0, 0, 0, 0, -1, -1, 0]


def test_position_example(spark):
    flags = [(False, True), (True, False), (True, False), (True, True), (True, True), (False, True)]
    rows = [("A", at(9, 5 * i), e, x) for i, (e, x) in enumerate(flags)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, entry boolean, exit boolean")
    assert ordered(signals.track_position(df, ["symbol"], "entry", "exit"), "position") == [0, 1, 1, 0, 1, 0]


def _recorded(spark):
    # Made-up orders for the test: one short sold at 100 and bought back three times.
    rows = []
    oid = 1
    for i, buy in enumerate([90.0, 105.0, 100.0]):
        rows.append((oid, "S", "X", at(9, 10 * i), 1, 2, 100.0, "M", 0, 1, 10010, at(9, 10 * i)))
        rows.append((oid + 1, "S", "X", at(9, 10 * i + 5), 0, 2, buy, "M", 0, 1, 86, at(9, 10 * i + 5)))
        oid += 2
    from barwise import schemas

    return spark.createDataFrame(rows, schemas.ORDER_LEDGER)


def test_trade_pnl_running_and_performance(spark):
    pnl = ledger.trade_pnl(ledger.pair_recorded(_recorded(spark)))
    assert [r.pnl for r in pnl.orderBy("open_ts").collect()] == [20.0, -10.0, 0.0]
    assert [r.cum_pnl for r in ledger.running_pnl(pnl).orderBy("close_ts").collect()] == [20.0, 10.0, 10.0]
    summary = performance.currency_totals(performance.summarize(pnl, ["strategy"])).first()
    assert (summary.n_trades, summary.sum_profit, summary.wins, summary.losses) == (3, 10.0, 1, 2)
    assert abs(summary.win_pct - 100.0 / 3) < 1e-9 and abs(summary.profit_per_trade - 10.0 / 3) < 1e-9
    assert (summary.fee_total, summary.net_currency) == (150.0, 350.0)


def test_no_trades_reports_zero_and_null_ratios(spark):
    groups = spark.createDataFrame([("S",)], "strategy string")
    trades = spark.createDataFrame([], "strategy string, pnl double")
    r = performance.currency_totals(performance.summarize_over(groups, trades, ["strategy"])).first()
    assert (r.n_trades, r.sum_profit, r.profit_per_trade, r.win_pct, r.fee_total, r.net_currency) == (0, 0.0, None, None, 0.0, 0.0)


def test_entry_while_open_and_exit_while_flat_are_ignored(spark):
    from barwise import schemas

    rows = [
        (1, "S", "X", at(9, 0), 0, 1, 10.0, "M", 0, 1, 86, at(9, 0)),
        (2, "S", "X", at(9, 5), 0, 1, 10.0, "M", 0, 1, 10000, at(9, 5)),
        (3, "S", "X", at(9, 10), 0, 1, 12.0, "M", 0, 1, 10001, at(9, 10)),
        (4, "S", "X", at(9, 15), 1, 1, 15.0, "M", 0, 1, 88, at(9, 15)),
        (5, "S", "X", at(9, 20), 0, 1, 16.0, "M", 0, 1, 10000, at(9, 20)),
    ]
    pairs = ledger.pair_recorded(spark.createDataFrame(rows, schemas.ORDER_LEDGER)).orderBy("open_ts").collect()
    assert [(p.open_price, p.close_price, p.exit_code) for p in pairs] == [(10.0, 15.0, 88), (16.0, None, None)]
    assert pairs[0].direction == C.LONG and pairs[0].buy_price == 10.0 and pairs[0].sell_price == 15.0


def test_time_since_open(spark):
    df = spark.createDataFrame([(at(8, 45),), (at(13, 45),), (at(5, 0),), (at(5, 0, 1),)], "ts timestamp_ntz")
    got = [r.s for r in df.select(clock.seconds_since_open("ts").alias("s")).collect()]
    assert got == [0, 18000, 72900, -13499]


def test_trading_date_and_session(spark):
    df = spark.createDataFrame([(at(0, 30),), (at(5, 0),), (at(5, 0, 1),), (at(13, 45),), (at(15, 0),)], "ts timestamp_ntz")
    rows = df.select(clock.trading_date("ts").alias("d"), clock.session_of("ts").alias("s")).collect()
    assert [r.d for r in rows] == [DAY - dt.timedelta(days=1)] * 2 + [DAY] * 3
    assert [r.s for r in rows] == [1, 1, None, None, 1]


def test_gate(spark):
    from barwise import schemas

    now = at(14, 0)
    candidates = spark.createDataFrame([("X", at(9, 0), 1), ("X", at(8, 59, 59), 1)], "symbol string, signal_ts timestamp_ntz, side int")
    empty = spark.createDataFrame([], schemas.ORDER_LEDGER)
    got = [r.passed for r in ledger.gate(candidates, empty, C.EXECUTION_MODE, now).orderBy(F.desc("signal_ts")).collect()]
    assert got == [True, False]
    assert all(r.passed for r in ledger.gate(candidates, empty, C.ANALYSIS_MODE, now).collect())
    recorded = spark.createDataFrame([(1, "T", "X", at(8, 59, 59), 1, 1, 1.0, "M", 0, 1, 86, now)], schemas.ORDER_LEDGER)
    assert all(r.passed for r in ledger.gate(candidates, recorded, C.EXECUTION_MODE, now).collect())


def test_append_orders_is_idempotent(spark, scratch):
    from barwise import schemas

    order = ("S", "X", at(9, 0), 1, 2, 100.0, "M", 0, 1, 10010)
    batch = spark.createDataFrame(
        [order, order],
        "strategy string, symbol string, signal_ts timestamp_ntz, side int, size int, price double, "
        "deal_price string, day_trade int, time_in_force int, code int",
    )
    path = f"{scratch}/ledger"
    first = ledger.append_orders(spark, batch, path, at(15, 0), f"{scratch}/s1")
    assert first.count() == 1
    again = ledger.append_orders(spark, batch, path, at(15, 0), f"{scratch}/s2")
    assert again.count() == 0
    from barwise.sources import sinks

    assert sinks.read(spark, path, schemas.ORDER_LEDGER).count() == 1


def test_code_classes(spark):
    df = spark.createDataFrame([(c,) for c in (86, 9999, 10000, 10009, 10010)], "code int")
    assert [r.k for r in df.select(code_class("code").alias("k")).collect()] == [
        "exit", "exit", "long_open", "long_open", "short_open"]


def test_align_completed_and_stamped(spark):
    monday, tuesday = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    daily = spark.createDataFrame(
        [("A", dt.datetime(2026, 1, 5), 100.0), ("A", dt.datetime(2026, 1, 6), 110.0)], "symbol string, ts timestamp_ntz, close double"
    )
    intraday = spark.createDataFrame([("A", at(9, 0, day=tuesday))], "symbol string, ts timestamp_ntz")
    done = align.attach_daily(intraday, daily, ["close"], align.COMPLETED).first()
    stamped = align.attach_daily(intraday, daily, ["close"], align.STAMPED).first()
    assert (done.daily.close, stamped.daily.close, done.same_day) == (100.0, 110.0, True)
    assert done.daily.daily_date == monday


def test_settlement_calendar_february(spark):
    from barwise.operators import calendar

    holidays = spark.createDataFrame(
        [(dt.date(2026, 2, d), "XFE", "closure", True) for d in (16, 17, 18, 19)] + [(dt.date(2026, 3, 18), "XFE", "notice", False)],
        "holiday_date date, market string, name string, full_day boolean",
    )
    cal = {r.month: r.settlement_date for r in calendar.settlement_calendar(spark, holidays, "2026-01", "2026-03").collect()}
    assert cal == {dt.date(2026, 1, 1): dt.date(2026, 1, 21), dt.date(2026, 2, 1): dt.date(2026, 2, 20),
                   dt.date(2026, 3, 1): dt.date(2026, 3, 18)}
