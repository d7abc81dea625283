"""Laws that hold for any input: alternation, counts, idempotence, no look-ahead."""

import datetime as dt

from pyspark.sql import functions as F

from barwise import constants as C
from barwise.operators import indicators, ledger, ticks
from barwise.plans import backtest, records, strategy
from barwise.sources import tables


def test_positions_alternate_starting_with_entry(spark, sf0001):
    changes = backtest.Backtest(spark, sf0001, "prop_alternate", C.TEST_PROFILE).changes()
    for symbol in [r.symbol for r in changes.select("symbol").distinct().collect()]:
        actions = [r.action for r in changes.where(F.col("symbol") == symbol).orderBy("ts").collect()]
        assert actions == ["entry", "exit"] * (len(actions) // 2) + (["entry"] if len(actions) % 2 else [])


def test_wins_plus_losses_equal_trades(spark, sf0001):
    perf = backtest.short_crossover_backtest(spark, sf0001, C.TEST_PROFILE)
    for r in perf.collect():
        assert r.wins + r.losses == r.n_trades
    for r in records.performance(spark, sf0001).collect():
        assert r.wins + r.losses == r.n_trades


def test_ingest_partitions_ids(spark, sf0001, scratch):
    prints = ticks.first_prints(tables.ticks(spark, sf0001))
    clean, quarantine = ticks.split_valid(prints)
    records_ids = tables.ticks(spark, sf0001).select("tick_id").distinct()
    assert clean.select("tick_id").distinct().count() == clean.count()
    assert clean.join(quarantine, "tick_id").count() == 0
    assert clean.select("tick_id").unionByName(quarantine.select("tick_id")).distinct().count() == records_ids.count()


def test_compaction_is_idempotent(spark, sf0001):
    once = ledger.compact(tables.order_ledger(spark, sf0001))
    twice = ledger.compact(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ema_does_not_depend_on_partitioning(spark, sf0001):
    bars = backtest.Backtest(spark, sf0001, "prop_parts", C.TEST_PROFILE).data["bars"].select("symbol", "ts", "close")
    a = indicators.ema(bars, ["symbol"], "close", 20, "e").select("symbol", "ts", "e")
    b = indicators.ema(bars.repartition(3, "ts"), ["symbol"], "close", 20, "e").select("symbol", "ts", "e")
    joined = a.join(b.withColumnRenamed("e", "e2"), ["symbol", "ts"])
    assert joined.count() == bars.count()
    assert joined.where(~F.col("e").eqNullSafe(F.col("e2")) & (F.abs(F.col("e") - F.col("e2")) > 1e-9)).count() == 0


def test_later_bars_never_change_earlier_signals(spark, sf0001):
    bt = backtest.Backtest(spark, sf0001, "prop_prefix", C.TEST_PROFILE)
    d = bt.data
    cut = d["bars"].agg(F.min("ts") + F.expr("INTERVAL 10 DAYS")).first()[0]
    full = strategy.run(d["bars"], d["daily"], d["calendar"], C.TEST_PROFILE).where(F.col("ts") < cut)
    short = strategy.run(d["bars"].where(F.col("ts") < cut), d["daily"], d["calendar"], C.TEST_PROFILE)
    cols = ["symbol", "ts", "action", "code", "position"]
    assert full.select(cols).exceptAll(short.select(cols)).count() == 0
    assert short.select(cols).exceptAll(full.select(cols)).count() == 0


def test_live_recording_appends_nothing_on_rerun(spark, sf0001, scratch):
    path = f"{scratch}/ledger"
    from barwise.sources import sinks

    sinks.replace(tables.order_ledger(spark, sf0001), path)
    kwargs = dict(now=dt.datetime(2026, 3, 27, 14), run_ts=dt.datetime(2026, 3, 27, 14), profile=C.TEST_PROFILE, ledger_path=path)
    first = backtest.live_order_recording(spark, sf0001, **kwargs).count()
    second = backtest.live_order_recording(spark, sf0001, **kwargs).count()
    assert second == 0
    assert first >= 0


def test_analysis_mode_records_every_backtest_order(spark, sf0001, scratch):
    from barwise.sources import sinks

    path = f"{scratch}/ledger"
    sinks.replace(tables.order_ledger(spark, sf0001), path)
    appended = backtest.live_order_recording(spark, sf0001, mode=C.ANALYSIS_MODE, profile=C.TEST_PROFILE, ledger_path=path)
    orders = backtest.to_orders(spark, sf0001, C.TEST_PROFILE)
    fresh = ledger.new_orders(orders, tables.order_ledger(spark, sf0001))
    key = ["strategy", "symbol", "signal_ts", "side", "code"]
    assert appended.select(key).exceptAll(fresh.select(key)).count() == 0
    assert fresh.select(key).exceptAll(appended.select(key)).count() == 0


def test_bar_build_rerun_replaces(spark, sf0001, scratch):
    from barwise.plans import market

    first = market.tick_bar_build(spark, sf0001, f"{scratch}/build").count()
    again = market.tick_bar_build(spark, sf0001, f"{scratch}/build")
    assert again.count() == first
    assert again.select("symbol", "session", "interval_min", "ts").distinct().count() == first


def test_reset_empties_only_named_tables(spark, sf0001, scratch):
    import pytest

    from barwise import schemas
    from barwise.plans import logs
    from barwise.sources import sinks

    sinks.replace(tables.order_ledger(spark, sf0001), f"{scratch}/orders")
    sinks.append(spark.createDataFrame([("a line",)], schemas.TRACE), f"{scratch}/trace")
    out = {r.table_name: r.rows_after for r in logs.reset_tables(spark, scratch, ["orders"]).collect()}
    assert out == {"orders": 0}
    assert sinks.read(spark, f"{scratch}/trace", schemas.TRACE).count() == 1
    assert sinks.read(spark, f"{scratch}/orders", schemas.ORDER_LEDGER).columns == schemas.ORDER_LEDGER.fieldNames()
    with pytest.raises(ValueError):
        logs.reset_tables(spark, scratch, ["trace", "nope"])
    assert sinks.read(spark, f"{scratch}/trace", schemas.TRACE).count() == 1


def test_sweep_rows_equal_single_profile_backtests(spark, sf0001):
    """Grid mode (parameters as columns) and profile mode (literals) give the same results."""
    from barwise.plans import sweep

    results = sweep.parameter_sweep(spark, sf0001)
    cols = ["symbol", "n_trades", "sum_profit", "wins", "losses"]
    for param_id, profile in ((1, C.DEFAULT_PROFILE), (2, C.TEST_PROFILE)):
        grid_rows = sorted(tuple(r) for r in results.where(F.col("param_id") == param_id).select(cols).collect())
        single = sorted(tuple(r) for r in backtest.short_crossover_backtest(spark, sf0001, profile).select(cols).collect())
        assert [(s, n, round(p, 6), w, lo) for s, n, p, w, lo in grid_rows] == [
            (s, n, round(p, 6), w, lo) for s, n, p, w, lo in single]


def test_ingest_job_writes_clean_and_quarantine_once(spark, sf0001, scratch):
    from barwise.plans import market

    clean = market.tick_ingest(spark, sf0001, f"{scratch}/ingest")
    quarantine = market.tick_quarantine(spark, f"{scratch}/ingest")
    ids = tables.ticks(spark, sf0001).select("tick_id").distinct().count()
    assert clean.count() + quarantine.count() == ids
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"null_price", "bad_price", "bad_volume"}
    again = market.tick_ingest(spark, sf0001, f"{scratch}/ingest")
    assert again.count() == clean.count()


def test_bar_store_scan_prunes_and_pushes_down(spark, sf0001, scratch):
    import pytest

    from barwise.plans import market

    market.tick_bar_build(spark, sf0001, f"{scratch}/build")
    scanned = market.scan_store(spark, f"{scratch}/build/bars", f"{scratch}/none", ["qx00 "], "2026-01-01", "2026-01-31", 5, 0)
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(interval_min" in plan and "EqualTo(symbol,QX00)" in plan
    assert "IsNotNull(ts)" in plan
    assert scanned.where((F.col("interval_min") != 5) | (F.col("symbol") != "QX00")).count() == 0
    with pytest.raises(ValueError):
        market.scan_store(spark, f"{scratch}/build/bars", f"{scratch}/none", ["QX00"], "2026-01-01", "2026-01-31", 7, 0)
