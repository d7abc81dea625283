"""Notification queue: pending orders and delivery acknowledgements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import clock
from barwise.functions.codes import trimmed


def pending(ledger: DataFrame, queue: DataFrame) -> DataFrame:
    """Ledger orders with no queue row of result 0, with attempts and the latest attempt time."""
    per_order = queue.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("created_ts").alias("last_created_ts"),
        F.max((F.col("result") == 0).cast("int")).alias("_sent"),
    )
    joined = ledger.select("order_id", "strategy", "symbol", "signal_ts").join(per_order, "order_id", "left")
    return joined.where(F.coalesce(F.col("_sent"), F.lit(0)) == 0).select(
        "order_id", "strategy", "symbol", "signal_ts",
        F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        "last_created_ts",
    )


def confirmed_orders(receipts: DataFrame) -> DataFrame:
    """Order ids with at least one receipt whose status, trimmed and upper-cased, is OK."""
    return receipts.where(F.upper(trimmed("status")) == "OK").select("order_id").distinct()


def acknowledge(queue: DataFrame, receipts: DataFrame, now: dt.datetime) -> DataFrame:
    """Every queue row; rows of confirmed orders get result 0 and notify_ts = now."""
    ok = confirmed_orders(receipts).withColumn("_ok", F.lit(True))
    joined = queue.join(ok, "order_id", "left")
    acked = F.coalesce(F.col("_ok"), F.lit(False))
    return joined.select(
        "notify_id",
        "order_id",
        F.when(acked, F.lit(0)).otherwise(F.col("result")).cast("int").alias("result"),
        F.when(acked, clock.ntz(now)).otherwise(F.col("notify_ts")).alias("notify_ts"),
        "message",
        "created_ts",
    )
