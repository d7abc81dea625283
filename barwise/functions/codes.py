"""Strategy code and symbol rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise import constants as C


def code_class(code: Column | str) -> Column:
    """'long_open' for 10000-10009, 'short_open' for 10010 and above, else 'exit'."""
    c = F.col(code) if isinstance(code, str) else code
    return (
        F.when(c.between(C.LONG_OPEN_CODE, C.LONG_OPEN_LAST), F.lit("long_open"))
        .when(c >= C.SHORT_OPEN_CODE, F.lit("short_open"))
        .otherwise(F.lit("exit"))
    )


def is_entry_code(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return c >= C.LONG_OPEN_CODE


def direction_of_code(code: Column | str) -> Column:
    """0 (long) for 10000-10009, 1 (short) for 10010 and above."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c >= C.SHORT_OPEN_CODE, F.lit(C.SHORT)).otherwise(F.lit(C.LONG))


def clean_symbol(symbol: Column | str) -> Column:
    """Contract code trimmed of surrounding white space and upper-cased."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(trimmed(s))


def trimmed(text: Column | str) -> Column:
    """``text`` without spaces, tabs and line breaks around it."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t, F.lit(" \t\n\r\v\f"))
