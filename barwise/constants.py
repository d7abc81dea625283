"""Enumerations, clock times and default strategy parameters.

The numeric codes are the ones the order ledger stores, so they must stay as listed.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

# Time in force stored on orders: rest of day, immediate or cancel, fill or kill.
TIF_ROD, TIF_IOC, TIF_FOK = 0, 1, 2
# Day-trade flag stored on orders.
NO_DAY_TRADE, DAY_TRADE = 0, 1
# Running mode: analysis replays history, execution records live orders.
ANALYSIS_MODE, EXECUTION_MODE = 0, 1
# Trading sessions.
MORNING, NIGHT = 0, 1
# Order side and trade direction.
BUY, SELL = 0, 1
LONG, SHORT = 0, 1
# Strategy codes: 10000-10009 open a long, 10010 and above open a short, others exit.
LONG_OPEN_CODE = 10000
LONG_OPEN_LAST = 10009
SHORT_OPEN_CODE = 10010
SETTLEMENT_EXIT = 88
DAY_CLOSE_EXIT = 86
# Deal price written on market orders.
MARKET_DEAL_PRICE = "M"

# Session clock, seconds since midnight.
MORNING_OPEN = 8 * 3600 + 45 * 60  # 08:45:00, start of the morning session
MORNING_CLOSE = 13 * 3600 + 45 * 60  # 13:45:00, end of the morning session (exclusive)
NIGHT_OPEN = 15 * 3600  # 15:00:00, start of the night session
NIGHT_END = 5 * 3600  # 05:00:00, end of the night session (inclusive)
DAY_SECONDS = 24 * 3600

# Valid bar intervals in minutes; 0 denotes a daily bar.
MINUTE_INTERVALS = (1, 5, 15, 30, 60)
DAILY_INTERVAL = 0

# Signals older than this many minutes are not acted on in execution mode.
GATE_GRACE_MINUTES = 300
# Currency conversion used when a contract has no instrument row.
DEFAULT_POINT_VALUE = 50.0
DEFAULT_FEE = 50.0
# Service name written to the execution log.
RUN_LOG_SERVICE = "PyStartegy"
# Time of day at which a daily bar counts as complete (session close).
DAILY_COMPLETE_TOD = MORNING_CLOSE


def hms(text: str) -> int:
    """Seconds since midnight of an 'HH:MM:SS' clock time."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class Profile:
    """One set of strategy parameters; the defaults are the classic short crossover."""

    fast_period: int = 80
    slow_period: int = 200
    lookback: int = 80
    sma_period: int | None = 6
    short_size: int = 2
    long_size: int = 0
    settle_exit_tod: int = hms("13:25:00")
    close_exit_tod: int = hms("13:40:00")
    exact_exit_time: bool = True
    session: int | None = MORNING
    interval_min: int = 5

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_PROFILE = Profile()
# Short, fast profile that closes trades even on a few weeks of bars.
TEST_PROFILE = Profile(fast_period=8, slow_period=20, lookback=8, exact_exit_time=False, session=None)

# Parameter names in the order the optimisation log stores them.
SWEEP_PARAM_NAMES = (
    "fast_period",
    "slow_period",
    "lookback",
    "sma_period",
    "short_size",
    "long_size",
    "settle_exit_tod",
    "close_exit_tod",
    "exact_exit_time",
    "session",
)
