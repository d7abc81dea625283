"""Streams over a few made-up tick files equal the batch jobs, across a restart."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.operators import bars, rules, ticks
from barwise.plans import strategy
from barwise.sources import sinks
from barwise.streaming import signals as SS
from barwise.streaming import ticks as ST


def at(h, m, s=0, ms=0):
    return dt.datetime(2026, 1, 6, h, m, s, ms * 1000)


def made_up_files(spark, folder):
    # Made-up prints for the test: a late repeat of tick 2 in a later file and an earlier copy of tick 1 with another
    # price in the same one, a bad price,
    # a lower-case padded symbol and a print that arrives after its bucket closed.
    files = [
        [(1, "ab ", at(9, 0), 10.0, 1, at(9, 0, 1)), (2, "AB", at(9, 1), 11.0, 2, at(9, 1, 1)), (3, "AB", at(9, 2), None, 1, at(9, 2, 1)),
         (1, "AB", at(9, 0), 10.5, 4, at(9, 0, 0, 900))],
        [(4, "ab", at(9, 6), 12.0, 1, at(9, 6, 1)), (2, "AB", at(9, 1), 11.0, 2, at(9, 7)), (5, "AB", at(9, 31), 9.0, 3, at(9, 31, 1))],
        [(6, "AB", at(9, 3), 13.0, 1, at(10, 0)), (7, "AB", at(9, 32), 8.0, 1, at(10, 0, 1))],
    ]
    paths = []
    for i, rows in enumerate(files):
        path = f"{folder}/f{i}"
        spark.createDataFrame(rows, schemas.TICKS).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths, [r for rows in files for r in rows]


def feed(paths, source, lo, hi):
    os.makedirs(source, exist_ok=True)
    for i in range(lo, hi):
        for name in sorted(os.listdir(paths[i])):
            if name.endswith(".parquet"):
                os.link(f"{paths[i]}/{name}", f"{source}/{i}-{name}")


def test_stream_ingest_equals_batch_across_restart(spark, scratch):
    paths, rows = made_up_files(spark, f"{scratch}/files")
    source, clean, quarantine = f"{scratch}/source", f"{scratch}/clean", f"{scratch}/quarantine"
    feed(paths, source, 0, 2)
    ST.start_tick_ingest(spark, source, clean, quarantine, f"{scratch}/ckpt", 1).awaitTermination()
    feed(paths, source, 2, 3)
    ST.start_tick_ingest(spark, source, clean, quarantine, f"{scratch}/ckpt", 1).awaitTermination()
    ST.start_tick_ingest(spark, source, clean, quarantine, f"{scratch}/ckpt", 1).awaitTermination()
    got = sinks.read(spark, clean, schemas.CLEAN_TICKS)
    want, want_q = ticks.ingest(spark.createDataFrame(rows, schemas.TICKS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got_q = sinks.read(spark, quarantine, schemas.QUARANTINE)
    assert sorted(r.tick_id for r in got_q.collect()) == sorted(r.tick_id for r in want_q.collect()) == [3]
    assert got.where(F.col("tick_id") == 2).first().recv_ts == at(9, 1, 1)


def test_late_repeat_reads_only_its_own_ids(spark, scratch, monkeypatch):
    """With four ids a partition, a batch does not open the partitions of other ids."""
    monkeypatch.setattr(ST, "ID_BITS", 2)
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    rows = [(k, "AB", at(9, k), 10.0 + k, 1, at(9, k, 1)) for k in range(20)]
    take = lambda rows, k: ST.ingest_batch(spark.createDataFrame(rows, schemas.TICKS), k, clean, quarantine, f"{scratch}/staging")
    take(rows[:19], 0)
    folder = sinks.current(spark, clean)
    # Made-up damage for the test: these files cannot be read any more.
    for name in os.listdir(f"{folder}/id_block=2"):
        with open(f"{folder}/id_block=2/{name}", "wb") as file:
            file.write(b"damaged")
    take([rows[1], rows[19]], 1)
    got = spark.read.parquet(f"{folder}/id_block=0", f"{folder}/id_block=4")
    assert sorted(r.tick_id for r in got.collect()) == [0, 1, 2, 3, 16, 17, 18, 19]


def test_stream_bars_count_every_print_not_late(spark, scratch):
    paths, rows = made_up_files(spark, f"{scratch}/files")
    # Made-up end-of-input markers: invalid, far in the future. The first advances the
    # watermark; the batch of the second runs under it and closes the open buckets.
    for i in (1, 2):
        marker = [(-i, "END", dt.datetime(2100, 1, 1), None, None, dt.datetime(2100, 1, 1))]
        spark.createDataFrame(marker, schemas.TICKS).coalesce(1).write.parquet(f"{scratch}/files/marker{i}")
        paths.append(f"{scratch}/files/marker{i}")
    source, sink = f"{scratch}/source", f"{scratch}/bars"
    feed(paths, source, 0, 2)
    ST.start_minute_bars(spark, source, sink, f"{scratch}/ckpt", 5, C.MORNING, 10, 1).awaitTermination()
    feed(paths, source, 2, 5)
    ST.start_minute_bars(spark, source, sink, f"{scratch}/ckpt", 5, C.MORNING, 10, 1).awaitTermination()
    got = {r.ts: (r.open, r.high, r.low, r.close, r.volume) for r in spark.read.schema(schemas.BARS).parquet(sink).collect()}
    # Tick 6 (09:03) arrives after 09:32 was seen: its bucket ended at 09:05 <= 09:32 - 10 min, so it may be dropped.
    kept = [r for r in rows if r[0] != 6]
    valid = ticks.valid_ticks(spark.createDataFrame(kept, schemas.TICKS))
    want = {r.ts: (r.open, r.high, r.low, r.close, r.volume) for r in bars.minute_bars(valid, 5, C.MORNING).collect()}
    assert got == want


def test_a_repeated_batch_of_bars_adds_none_and_loses_none(spark, scratch):
    """A batch that stopped after its bars were written, or after all was, runs again."""
    held, sink = f"{scratch}/open", f"{scratch}/bars"
    rows = [(k, "AB", at(9 + k // 60, k % 60), 10.0 + k, 1, at(9 + k // 60, k % 60, 1)) for k in range(90)]  # made-up prints for the test
    batches = [rows[:40], rows[30:70], rows[70:], [(-1, "END", dt.datetime(2100, 1, 1), None, None, dt.datetime(2100, 1, 1))]]
    spark.createDataFrame([], schemas.BARS).write.parquet(sink)
    for k, batch in enumerate(spark.createDataFrame(b, schemas.TICKS) for b in batches):
        before = sinks.read(spark, held, schemas.TICKS).collect()
        ST.close_bars(batch, held, sink)
        if k % 2:
            ST.close_bars(batch, held, sink)
        else:
            sinks.replace(spark.createDataFrame(before, schemas.TICKS), held)
            ST.close_bars(batch, held, sink)
        assert sinks.read(spark, held, schemas.TICKS).count() < 80  # no more than the latest half hour, twice
    got = spark.read.schema(schemas.BARS).parquet(sink)
    want = bars.minute_bars(ticks.valid_ticks(spark.createDataFrame(rows, schemas.TICKS)), 5, C.MORNING)
    assert sorted(got.collect()) == sorted(want.collect())


def made_up_run(spark):
    """Random bars of two contracts over five days, and rules both ways on fast averages."""
    pick, rows = random.Random(6), []
    for symbol in "AB":
        price = 100.0
        for day in range(5, 10):
            for k in range(40):
                price += pick.choice([-1.0, 0.0, 0.5, 1.0])
                rows.append((symbol, dt.datetime(2026, 1, day, 9) + dt.timedelta(minutes=5 * k), price))
    series = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    daily = series.groupBy("symbol", F.date_trunc("day", "ts").cast("timestamp_ntz").alias("ts")).agg(F.max("close").alias("close"))
    settled = spark.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 1, 7))], "month date, settlement_date date")
    instruments = spark.createDataFrame([("A", "MA")], "symbol string, order_symbol string")
    ledger = spark.createDataFrame([], schemas.ORDER_LEDGER)
    profile = C.Profile(fast_period=2, slow_period=5, lookback=3, sma_period=2)
    chosen = [rules.Rule(10001, F.col("net_cross") == 1, 2), rules.Rule(10011, (F.col("net_cross") == -1) & (F.col("close") < F.col("daily_sma"))),
              rules.Rule(88, F.col("is_settlement") & (F.col("tod") > C.hms("12:00:00"))), rules.Rule(91, F.col("cross") != 0)]
    return series, SS.LiveRun(chosen, profile, daily, settled, instruments, ledger, "Made up")


def test_a_run_that_starts_from_history_goes_on_with_the_same_orders(spark, scratch):
    series, run = made_up_run(spark)
    feats = strategy.features(series, run.daily, run.settlement, run.profile)
    want = {(r.symbol, r.ts, r.code, r.size) for r in rules.follow(feats, run.rules).collect()}
    start = dt.datetime(2026, 1, 7, 10, 2)
    later = [series.where(F.col("ts") >= start) for _ in range(2)]  # the second time nothing is new
    orders = f"{scratch}/orders"
    SS.take_in(series.where(F.col("ts") < start), run, f"{scratch}/state", f"{scratch}/history")
    for k, part in enumerate([later[0].where("symbol = 'A' OR ts < '2026-01-08'"), *later]):
        SS.take_in(part, run, f"{scratch}/state", f"{scratch}/{k}", lambda found: SS.add_signals(found, orders))
    rows = sinks.read(spark, orders, SS.ORDER_SCHEMA).collect()
    got = {({"MA": "A"}.get(r.symbol, r.symbol), r.signal_ts, r.code, r.size) for r in rows}
    assert len(got) == len(rows) > 10 and got == {w for w in want if w[1] >= start}


def test_orders_the_gate_rejects_move_no_position(spark, scratch):
    series, run = made_up_run(spark)
    now = dt.datetime(2026, 1, 8, 14)
    live = SS.LiveRun(**{**run.__dict__, "mode": C.EXECUTION_MODE, "now": now})
    SS.take_in(series, live, f"{scratch}/state", f"{scratch}/0", lambda found: SS.add_signals(found, f"{scratch}/orders"))
    rows = sinks.read(spark, f"{scratch}/orders", SS.ORDER_SCHEMA).orderBy("symbol", "signal_ts").collect()
    assert rows and min(r.signal_ts for r in rows) >= now - dt.timedelta(minutes=C.GATE_GRACE_MINUTES)
    assert {r.code >= 10000 for r in rows if r == next(x for x in rows if x.symbol == r.symbol)} == {True}
