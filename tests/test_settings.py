"""Session settings, clock zones, lasting tables, scans and user rules on small cases."""

import datetime as dt

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.functions.codes import clean_symbol
from barwise.operators import bars, ticks
from barwise.plans import backtest, custom, logs, market
from barwise.session import build_session
from barwise.sources import sinks


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_session_keeps_the_partition_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == "13"
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert isinstance(spark, SparkSession)


PRINTS = [(1, "a\t", "2026-03-08 02:30:00.5", 10.0), (2, " A", "2026-03-08 02:45:00", 12.0), (3, "A\n", "2026-03-08 03:15:00", 11.0),
          (3, "A", "2026-03-08 03:15:00", 11.0)]


def prints(spark):
    rows = spark.createDataFrame([(*p, 1) for p in PRINTS], "tick_id long, symbol string, t string, price double, volume long")
    return rows.select("tick_id", "symbol", F.col("t").cast("timestamp_ntz").alias("ts"), "price", "volume",
                       F.col("t").cast("timestamp_ntz").alias("recv_ts"))


def test_clock_in_the_hour_that_the_zone_skips(new_york):
    rows = ticks.trading_date_parts(ticks.valid_ticks(prints(new_york))).orderBy("tick_id").collect()
    assert [(r.trading_date, r.tod) for r in rows] == [(dt.date(2026, 3, 7), s) for s in (9000, 9900, 11700)]
    hours = bars.minute_bars(ticks.valid_ticks(prints(new_york)), 60, None).orderBy("ts").collect()
    assert [(r.symbol, r.ts, r.open, r.close, r.volume) for r in hours] == [
        ("A", dt.datetime(2026, 3, 8, 2), 10.0, 12.0, 2), ("A", dt.datetime(2026, 3, 8, 3), 11.0, 11.0, 1)]
    back = prints(new_york).select("ts", clock.wall_clock(clock.event_time("ts")).alias("b")).collect()
    assert all(r.ts == r.b for r in back)


def test_symbols_lose_all_white_space_around(spark):
    rows = spark.createDataFrame([(" \ta b\r\n",), (None,)], "s string").select(clean_symbol("s").alias("s")).collect()
    assert [r.s for r in rows] == ["A B", None]


def test_ticks_are_read_and_shuffled_once(spark, sf0001):
    from barwise.sources import tables

    plan = ticks.first_prints(tables.ticks(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "SortAggregate" not in plan


def test_scan_has_no_bounds_by_default(spark, sf0001, scratch):
    market.build_store(spark, sf0001, scratch)
    days = market.scan_bars(spark, sf0001, interval=C.DAILY_INTERVAL, session=None, store=scratch)
    first, last = days.agg(F.min("ts"), F.max("ts")).first()
    assert first < dt.datetime(2025, 2, 1) and last > dt.datetime(2026, 3, 1)
    early = market.scan_bars(spark, sf0001, end="2025-01-31", interval=C.DAILY_INTERVAL, session=None, store=scratch)
    assert 0 < early.count() < days.count()


def test_second_run_on_a_lasting_ledger_appends_nothing(spark, sf0001, scratch):
    from barwise.sources import tables

    path = f"{scratch}/ledger"
    sinks.replace(tables.order_ledger(spark, sf0001), path)
    runs = [backtest.append_orders(spark, sf0001, profile=C.TEST_PROFILE, ledger_path=path).count() for _ in range(2)]
    assert runs[0] > 0 and runs[1] == 0


def test_runs_add_to_a_lasting_log(spark, sf0001, scratch):
    first = logs.run_log(spark, sf0001, log_path=f"{scratch}/log").count()
    assert logs.run_log(spark, sf0001, log_path=f"{scratch}/log").count() == 2 * first > 0
    assert sinks.read(spark, f"{scratch}/log", schemas.RUN_LOG).count() == 2 * first


def test_user_rules_by_hand(spark):
    """Entry at 1, exit by the first rule at 3; the entry at 4 stays open, that at 5 finds a position."""
    rows = [("A", dt.datetime(2026, 1, 5, 9, k), float(k), k in (1, 2, 4, 5), k in (0, 3), k == 3) for k in range(6)]
    feats = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, go boolean, stop boolean, late boolean")
    rules = [(F.col("go"), 10012)], [(F.col("stop"), 88), (F.col("late"), 86)]
    found = custom.apply_rule_set(feats, *rules, C.SHORT, 2).orderBy("ts").collect()
    assert [(r.close, r.action, r.code, r.size, r.position) for r in found] == [
        (1.0, "entry", 10012, 2, 1), (3.0, "exit", 88, 2, 0), (4.0, "entry", 10012, 2, 1)]
    with pytest.raises(ValueError):
        custom.apply_rule_set(feats, *rules, C.LONG, 2)
