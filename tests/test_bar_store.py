"""A bar store filled load by load equals one built at once, and leaves untouched days alone."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import bars, ticks
from barwise.plans import bar_store, market
from barwise.sources import sinks


def same(a, b):
    columns = schemas.BARS.fieldNames()
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def made_up_ticks():
    """Prints of three trading days with both sessions, in order of arrival; some late, bad or sent twice."""
    pick, rows = random.Random(4), []
    for k in range(600):
        ts = dt.datetime(2026, 1, 6, 8, 45) + dt.timedelta(minutes=pick.randrange(3 * 1440))
        row = (k, pick.choice(["AB", "cd "]), ts, pick.choice([None, -1.0, *range(10, 30)]), pick.choice([None, 1, 2, 5]), ts + dt.timedelta(seconds=1))
        rows.append((*row[:3], None if row[3] is None else float(row[3]), *row[4:]))
        if k % 9 == 0:
            rows.append((*rows[-1][:5], ts + dt.timedelta(hours=2)))
    return sorted(rows, key=lambda r: r[5])


def test_loads_add_up_to_a_full_build(spark, scratch):
    rows = made_up_ticks()
    raw = spark.createDataFrame(rows, schemas.TICKS)
    assert bar_store.read_bars(spark, scratch).isEmpty()
    start = dt.datetime(2026, 1, 8, 14)
    bar_store.take_in(raw.where(F.col("recv_ts") < start), scratch)
    bar_store.take_in(raw.where(F.col("recv_ts") >= start), scratch)
    full = bars.all_bars(ticks.valid_ticks(raw))
    assert same(bar_store.read_bars(spark, scratch), full)
    builds = sinks.read(spark, f"{scratch}/builds", bar_store.BUILDS).groupBy("day").count().collect()
    assert {b["day"].day: b["count"] for b in builds if b["day"] and b["day"].day < 9} == {6: 1, 7: 1, 8: 2}
    bar_store.take_in(raw.limit(0), scratch)
    bar_store.take_in(raw.limit(50), scratch)  # taken in again after a failure
    assert same(bar_store.read_bars(spark, scratch), full)


def test_two_loads_of_the_tick_table_equal_the_bar_build(spark, sf0001):
    assert same(bar_store.incremental_bar_build(spark, sf0001), market.tick_bar_build(spark, sf0001))


def test_nightly_update_reports_the_bars_it_added_or_altered(spark, scratch):
    rows = made_up_ticks()
    raw = spark.createDataFrame(rows, schemas.TICKS)
    raw.write.parquet(f"{scratch}/ticks.parquet")
    store, columns = f"{scratch}/store", schemas.BARS.fieldNames()
    up_to = lambda day: bars.all_bars(ticks.valid_ticks(raw.where(F.col("recv_ts") < dt.datetime(2026, 1, day + 1)))).select(columns)
    for day in (7, 8):
        got = bar_store.bar_store_update(spark, scratch, dt.date(2026, 1, day), store)
        added = up_to(day).exceptAll(up_to(day - 1))
        assert same(got, added)
        old = {tuple(r)[:4] for r in up_to(day - 1).collect()}
        assert all((tuple(r)[:4] in old) == (r["change"] == "revised") for r in got.collect())
        assert {r["change"] for r in got.collect()} == {"new", "revised"}
        assert same(bar_store.read_bars(spark, store), up_to(day))
        assert bar_store.bar_store_update(spark, scratch, dt.date(2026, 1, day), store).isEmpty()
    bad = ticks.ingest(raw.where(F.col("recv_ts") < dt.datetime(2026, 1, 9)))[1]
    assert sorted(r[0] for r in bar_store.quarantined(spark, store).select("tick_id").collect()) == sorted(r["tick_id"] for r in bad.collect())


def test_a_stopped_load_is_not_read_and_can_be_repeated(spark, scratch, monkeypatch):
    raw = spark.createDataFrame(made_up_ticks(), schemas.TICKS)
    early, late = (raw.where(c) for c in (F.col("recv_ts") < dt.datetime(2026, 1, 8), F.col("recv_ts") >= dt.datetime(2026, 1, 8)))
    bar_store.take_in(early, scratch)
    before = bar_store.read_bars(spark, scratch)
    append = sinks.append

    def stop(rows, path, parts=None):
        if path.endswith("/builds"):
            raise OSError("stopped")
        append(rows, path, parts)

    with monkeypatch.context() as m:
        m.setattr(sinks, "append", stop)
        try:
            bar_store.take_in(late, scratch)
        except OSError:
            pass
    assert same(bar_store.read_bars(spark, scratch), before)
    bar_store.take_in(late, scratch)
    assert same(bar_store.read_bars(spark, scratch), bars.all_bars(ticks.valid_ticks(raw)))


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_all_bars_come_from_one_shuffle_of_the_ticks(spark, scratch):
    valid = sinks.write_and_read(ticks.valid_ticks(spark.createDataFrame(made_up_ticks(), schemas.TICKS)), scratch)
    assert shuffles(bars.all_bars(valid)) == 1


def test_new_prints_are_found_in_one_shuffle_that_keeps_neighbouring_ids_together(spark):
    at = lambda second: dt.datetime(2026, 1, 6, 9, 0, second)
    rows = [(1, "AB", at(0), 10.0, 1, at(5)), (2, "AB", at(1), 12.0, 1, at(4)), (2, "AB", at(1), 11.0, 1, at(2)), (None, "AB", at(1), 9.0, 1, at(2))]
    raw, known = spark.createDataFrame(rows, schemas.TICKS), spark.createDataFrame([(1,), (None,)], "tick_id long")
    fresh = ticks.new_prints(raw, known)
    assert shuffles(fresh) == 1
    assert [(r["tick_id"], r["price"]) for r in fresh.collect()] == [(2, 11.0)]
