"""Exchange clock rules as Column expressions.

Times are wall-clock ``timestamp_ntz`` values, so none of these depend on the
session time zone. The night session runs past midnight and belongs to the
trading day on which it started.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise import constants as C

EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock datetime, whatever the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight, 0 to 86399; a fraction of a second does not count."""
    t = _c(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def trading_date(ts: Column | str) -> Column:
    """Calendar date, minus one day at or before 05:00:00 (night prints after midnight)."""
    t = _c(ts)
    d = F.to_date(t)
    return F.when(time_of_day(t) <= C.NIGHT_END, F.date_sub(d, 1)).otherwise(d)


def session_of(ts: Column | str) -> Column:
    """0 for [08:45, 13:45), 1 for [15:00, 24:00) and [00:00, 05:00], else null."""
    tod = time_of_day(ts)
    return (
        F.when((tod >= C.MORNING_OPEN) & (tod < C.MORNING_CLOSE), F.lit(C.MORNING))
        .when((tod >= C.NIGHT_OPEN) | (tod <= C.NIGHT_END), F.lit(C.NIGHT))
        .otherwise(F.lit(None).cast("int"))
    )


def seconds_since_open(ts: Column | str) -> Column:
    """Seconds from 08:45:00 of the trading day's calendar date; negative before the open."""
    tod = time_of_day(ts)
    return (tod - C.MORNING_OPEN + F.when(tod <= C.NIGHT_END, C.DAY_SECONDS).otherwise(0)).cast("long")


def at_time_of_day(day: Column | str, seconds: Column | int) -> Column:
    """The ``timestamp_ntz`` at ``seconds`` after midnight of date ``day``."""
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", secs, _c(day).cast("timestamp_ntz"))


def micros_since_epoch(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00:00, independent of the session zone."""
    return F.call_function("div", _c(ts).cast("timestamp_ntz") - ntz(EPOCH), F.expr("INTERVAL '0.000001' SECOND"))


_KEY_STEP = "20000000000000000000"  # more than the span of a long, so ids never overlap
_ID_OFFSET = "9223372036854775808"  # 2**63: shifts every long id to zero or above


def order_key(ts: Column | str = "ts", tick_id: Column | str = "tick_id") -> Column:
    """(ts, tick_id) as one ``decimal(38,0)`` that sorts the same way.

    ``min_by``/``max_by`` over it keep fixed-width buffers, so bar aggregates stay in
    hash aggregation with map-side combine instead of falling back to a sort.
    """
    dec = "decimal(38,0)"
    micros = micros_since_epoch(ts).cast(dec)
    return (micros * F.lit(_KEY_STEP).cast(dec) + (_c(tick_id).cast(dec) + F.lit(_ID_OFFSET).cast(dec))).cast(dec)


def event_time(ts: Column | str) -> Column:
    """A ``timestamp`` whose UTC instant equals the wall-clock value, for watermarks."""
    return F.timestamp_micros(micros_since_epoch(ts))


def wall_clock(event: Column | str) -> Column:
    """Back from :func:`event_time` to a wall-clock ``timestamp_ntz``."""
    micros = F.unix_micros(_c(event))
    return ntz(EPOCH) + F.make_dt_interval(secs=(micros.cast("decimal(24,6)") / 1_000_000).cast("decimal(18,6)"))
