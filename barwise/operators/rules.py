"""User rules that open and close long and short positions.

What a bar does depends on the position before it, so each bar is a map from the position before to
the one after. Maps combine in any grouping: each contract's months are scanned side by side, for every
position they may start with, and the few results are then chained in time order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise import constants as C

FLAT = 0
#: Per month of a contract and position at its start: the position at its end and the changes on the way.
SCANNED = ("symbol string, month date, ends array<int>, "
           "changes array<array<struct<ts: timestamp_ntz, close: double, rule: int, held: int>>>")


@dataclass(frozen=True)
class Rule:
    """A condition with its code, which tells what it does: 10000 to 10009 open a long position,
    10010 and above a short one, and others close. ``closes`` limits a closing rule to one direction."""

    code: int
    condition: Column
    size: int = 1
    closes: int | None = None

    @property
    def opens(self) -> int | None:
        if self.code < C.LONG_OPEN_CODE:
            return None
        return C.LONG if self.code <= C.LONG_OPEN_LAST else C.SHORT


def _first(rules: dict[int, Rule]) -> Column:
    """Place of the first rule that holds, else null."""
    return F.coalesce(*(F.when(rule.condition, F.lit(k)) for k, rule in rules.items()), F.lit(None).cast("int"))


def position_changes(features: DataFrame, rules: list[Rule], may_buy: Column | None = None, may_sell: Column | None = None,
                     start: DataFrame | None = None) -> DataFrame:
    """symbol, ts, close, ``rule`` that acts and ``held``, the place of the rule that opened the position, counted from 1.

    ``may_buy`` and ``may_sell`` tell whether an order on that side passes; one that does not changes
    nothing. ``start`` (symbol, held) gives positions held before; other symbols start flat.
    """
    opening = {k: r for k, r in enumerate(rules) if r.opens is not None}
    closing = {side: _first({k: r for k, r in enumerate(rules) if r.opens is None and r.closes in (None, side)}) for side in (C.LONG, C.SHORT)}
    may_buy, may_sell = (F.lit(True) if may is None else may for may in (may_buy, may_sell))
    entry = _first(opening)
    longs = [k for k, r in opening.items() if r.opens == C.LONG]
    rows = features.select("symbol", "ts", "close", F.when(F.when(entry.isin(longs), may_buy).otherwise(may_sell), entry).alias("entry"),
                           F.when(may_sell, closing[C.LONG]).alias("exit_long"), F.when(may_buy, closing[C.SHORT]).alias("exit_short"))
    rows = rows.where(F.coalesce("entry", "exit_long", "exit_short").isNotNull()).withColumn("month", F.trunc("ts", "month"))
    is_long = np.array([False, *(r.opens == C.LONG for r in rules)])
    positions = len(is_long)

    def scan(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("ts")
        entry, exit_long, exit_short = (bars[c].fillna(-1).to_numpy().astype(int) for c in ("entry", "exit_long", "exit_short"))
        leave = np.where(is_long, exit_long[:, None], exit_short[:, None])
        after = np.where(leave >= 0, 0, np.arange(positions))
        after[:, 0] = entry + 1
        step = 1
        while step < len(after):
            after[step:] = np.take_along_axis(after[step:], after[:-step], axis=1)
            step *= 2
        before, changes = np.vstack([np.arange(positions), after[:-1]]), []
        for s in range(positions):
            at = np.flatnonzero(before[:, s] != after[:, s])
            held = np.maximum(before[at, s], after[at, s])
            rule = np.where(before[at, s] == 0, entry[at], leave[at, held])
            found = bars.iloc[at]
            changes.append([{"ts": t, "close": c, "rule": r, "held": h} for t, c, r, h in zip(found["ts"], found["close"], rule.tolist(), held.tolist())])
        return pd.DataFrame({"symbol": bars["symbol"].iloc[:1], "month": bars["month"].iloc[:1], "ends": [after[-1].tolist()], "changes": [changes]})

    months = rows.groupBy("symbol", "month").applyInPandas(scan, SCANNED)
    held = F.lit(FLAT)
    if start is not None:
        months = months.join(start.select("symbol", F.col("held").alias("_held")), "symbol", "left")
        held = F.coalesce("_held", held)
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("_earlier", F.collect_list("ends").over(earlier))
    at_start = F.aggregate("_earlier", held.cast("int"), lambda at, ends: ends[at])
    return months.withColumn("_start", at_start).select("symbol", F.inline(F.col("changes")[F.col("_start")]))


def described(changes: DataFrame, rules: list[Rule]) -> DataFrame:
    """symbol, ts, close, action, code, size and direction of :func:`position_changes`; an exit has the size that was open."""
    look_up = lambda values, at: F.array(*(F.lit(v).cast("int") for v in values))[at]
    opened = F.col("held") - 1
    return changes.select(
        "symbol", "ts", "close", F.when(F.col("rule") == opened, F.lit("entry")).otherwise(F.lit("exit")).alias("action"),
        look_up([r.code for r in rules], F.col("rule")).alias("code"), look_up([r.size for r in rules], opened).alias("size"),
        look_up([r.opens for r in rules], opened).alias("direction"))


def follow(features: DataFrame, rules: list[Rule]) -> DataFrame:
    """Position changes (see :func:`described`) of each symbol, which starts flat.

    On a flat bar the first opening rule that holds opens a position, otherwise the first closing
    rule that holds closes it; a null condition does not hold.
    """
    return described(position_changes(features, rules), rules)
