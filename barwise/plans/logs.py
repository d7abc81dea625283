"""Execution log, bar trace and table resets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.operators import ledger as L
from barwise.sources import sinks, tables
from barwise.session import run_dir

EVENT_MESSAGES = {"start": "3.1 {} Starting", "finish": "3.3 {} Finished"}


def log_rows(names: DataFrame, now: dt.datetime, service: str = C.RUN_LOG_SERVICE, events=("start", "finish")) -> DataFrame:
    """Start and finish rows for each strategy name in ``names.strategy``."""
    messages = F.array(*[F.format_string(EVENT_MESSAGES[e].replace("{}", "%s"), F.col("strategy")) for e in events])
    return names.select(
        clock.ntz(now).alias("exec_ts"),
        F.lit(service).alias("service"),
        F.lit("INFO").alias("msg_type"),
        F.explode(messages).alias("message"),
    )


def log_event(spark: SparkSession, path: str, strategy_name: str, event: str, now: dt.datetime,
              service: str = C.RUN_LOG_SERVICE) -> None:
    """Append one start or finish row to the execution log at ``path``."""
    row = spark.createDataFrame([(strategy_name,)], "strategy string")
    sinks.append(log_rows(row, now, service, (event,)), path)


def run_log(spark: SparkSession, base_dir: str, now: dt.datetime = dt.datetime(2026, 3, 27, 14, 0, 0),
            service: str = C.RUN_LOG_SERVICE, log_path: str | None = None) -> DataFrame:
    """Start and finish rows for every strategy of the parameter grid, appended to the log.

    ``log_path`` names a lasting log table; without it the log is the run's own.
    """
    path = log_path or f"{run_dir(spark, 'run_log')}/run_log"
    names = tables.param_sets(spark, base_dir).select("strategy").distinct()
    sinks.append(log_rows(names, now, service), path)
    return sinks.read(spark, path, schemas.RUN_LOG)


def _two(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit("null")).otherwise(F.format_string("%.2f", F.round(F.col(col), 2)))


def trace_lines(features: DataFrame) -> DataFrame:
    """'Symbol S Time T Close C Fast F Slow W Net N' per bar."""
    msg = F.concat_ws(
        " ",
        F.lit("Symbol"), F.col("symbol"),
        F.lit("Time"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss"),
        F.lit("Close"), _two("close"),
        F.lit("Fast"), _two("ema_fast"),
        F.lit("Slow"), _two("ema_slow"),
        F.lit("Net"), F.coalesce(F.col("net_cross").cast("string"), F.lit("null")),
    )
    return features.select(msg.alias("message"))


RESETTABLE = {"trace": schemas.TRACE, "trades": schemas.TRADES, "orders": schemas.ORDER_LEDGER}


def reset_tables(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Empty each named table under ``root``, keeping its schema; unknown names reset nothing."""
    unknown = [n for n in names if n not in RESETTABLE]
    if unknown:
        raise ValueError(f"unknown tables {unknown}; expected some of {sorted(RESETTABLE)}")
    for name in names:
        sinks.truncate(spark, f"{root}/{name}", RESETTABLE[name])
    counts = [
        sinks.read(spark, f"{root}/{n}", RESETTABLE[n]).agg(F.count(F.lit(1)).alias("rows_after"))
        .select(F.lit(n).alias("table_name"), "rows_after")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reset_table(spark: SparkSession, base_dir: str, names=("trace", "trades", "orders")) -> DataFrame:
    """Set up the three tables from the recorded ledger, then empty the named ones."""
    root = run_dir(spark, "reset_table")
    recorded = tables.order_ledger(spark, base_dir)
    sinks.replace(recorded, f"{root}/orders")
    sinks.replace(L.closed_trades(L.pair_recorded(L.compact(recorded))), f"{root}/trades")
    sinks.replace(recorded.select(F.concat_ws(" ", "strategy", "symbol", "code").alias("message")), f"{root}/trace")
    return reset_tables(spark, root, list(names))
