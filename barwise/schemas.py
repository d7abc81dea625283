"""Explicit schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_DEC = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKS = _struct(("tick_id", _L), ("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _L), ("recv_ts", _TS))
DAILY_QUOTES = _struct(
    ("symbol", _S), ("session", _I), ("trade_date", _DATE), ("open", _DEC), ("high", _DEC), ("low", _DEC),
    ("close", _DEC), ("volume", _L), ("open_interest", _L), ("downloaded_at", _TS),
)
INSTRUMENTS = _struct(
    ("symbol", _S), ("order_symbol", _S), ("root", _S), ("exchange", _S), ("currency", _S),
    ("point_value", _D), ("fee_per_trade", _D), ("tick_size", _D), ("listed_date", _DATE),
    ("expiry_date", _DATE), ("description", _S), ("updated_at", _TS),
)
HOLIDAYS = _struct(("holiday_date", _DATE), ("market", _S), ("name", _S), ("full_day", _B))
ORDER_LEDGER = _struct(
    ("order_id", _L), ("strategy", _S), ("symbol", _S), ("signal_ts", _TS), ("side", _I), ("size", _I),
    ("price", _D), ("deal_price", _S), ("day_trade", _I), ("time_in_force", _I), ("code", _I),
    ("inserted_at", _TS),
)
NOTIFICATIONS = _struct(
    ("notify_id", _L), ("order_id", _L), ("result", _I), ("notify_ts", _TS), ("message", _S), ("created_ts", _TS),
)
RECEIPTS = _struct(("receipt_id", _L), ("order_id", _L), ("status", _S), ("received_ts", _TS))
SETTLEMENT_NOTICES = _struct(
    ("notice_id", _L), ("contract_month", _DATE), ("settlement_date", _DATE), ("published_at", _TS), ("note", _S),
)
PARAM_SETS = _struct(
    ("param_id", _L), ("strategy", _S), ("fast_period", _I), ("slow_period", _I), ("lookback", _I),
    ("sma_period", _I), ("short_size", _I), ("long_size", _I), ("settle_exit_tod", _I),
    ("close_exit_tod", _I), ("exact_exit_time", _B), ("session", _I),
)

INPUTS: dict[str, T.StructType] = {
    "ticks": TICKS,
    "daily_quotes": DAILY_QUOTES,
    "instruments": INSTRUMENTS,
    "holidays": HOLIDAYS,
    "settlement_notices": SETTLEMENT_NOTICES,
    "order_ledger": ORDER_LEDGER,
    "notifications": NOTIFICATIONS,
    "receipts": RECEIPTS,
    "param_sets": PARAM_SETS,
}

CLEAN_TICKS = _struct(("tick_id", _L), ("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _L), ("recv_ts", _TS))
QUARANTINE = _struct(
    ("tick_id", _L), ("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _L), ("recv_ts", _TS), ("reason", _S),
)
BARS = _struct(
    ("symbol", _S), ("session", _I), ("interval_min", _I), ("ts", _TS), ("open", _D), ("high", _D),
    ("low", _D), ("close", _D), ("volume", _L), ("open_interest", _L),
)
BAR_COLUMNS = [f.name for f in BARS.fields]
ORDER_COLUMNS = [
    "strategy", "symbol", "signal_ts", "side", "size", "price", "deal_price", "day_trade", "time_in_force", "code",
]
LEDGER_COLUMNS = [f.name for f in ORDER_LEDGER.fields]
ORDER_KEY = ["strategy", "symbol", "signal_ts", "side", "code"]
TRADES = _struct(
    ("strategy", _S), ("symbol", _S), ("buy_ts", _TS), ("sell_ts", _TS), ("buy_price", _D), ("sell_price", _D),
    ("direction", _I), ("size", _I), ("open_code", _I), ("exit_code", _I), ("pnl", _D),
)
TRACE = _struct(("message", _S))
RUN_LOG = _struct(("exec_ts", _TS), ("service", _S), ("msg_type", _S), ("message", _S))

# What a contract carries from its last bar to the next in a live run: that bar's time and number, the sums before
# and values of both averages, the last sign of their difference and the latest crosses.
CARRIED = _struct(
    ("last_ts", _TS), ("n", _L), ("fast_sum", _D), ("fast", _D), ("slow_sum", _D), ("slow", _D), ("sign", _I),
    ("crosses", T.ArrayType(_I)),
)
# The same per contract, with the place of the rule that opened its position (0: none).
LIVE_STATE = _struct(("symbol", _S), *((f.name, f.dataType) for f in CARRIED.fields), ("held", _I))
AVERAGED_BARS = _struct(
    ("symbol", _S), ("ts", _TS), ("close", _D), ("ema_fast", _D), ("ema_slow", _D), ("cross", _I), ("net_cross", _I),
    ("carried", CARRIED),
)
