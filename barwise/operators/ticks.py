"""Tick validation, de-duplication and quality counts.

Rows with one tick id are copies of one print, whatever else differs. The copy received first is the
first row of a window per tick id. In :func:`first_prints` Spark keeps only that row of each task before the
shuffle, so even a print with a huge number of copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import clock
from barwise.functions.codes import clean_symbol

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "volume", "recv_ts"]
ARRIVAL = ["recv_ts", "ts", "price", "volume", "symbol"]  # the order of the copies of a print


def invalid_reason(price: str = "price", volume: str = "volume"):
    """null_price, bad_price or bad_volume, the first that applies; null for a valid print."""
    p, v = F.col(price), F.col(volume)
    return (
        F.when(p.isNull(), F.lit("null_price"))
        .when(p <= 0, F.lit("bad_price"))
        .when(v.isNull() | (v < 1), F.lit("bad_volume"))
        .otherwise(F.lit(None).cast("string"))
    )


def first_prints(ticks: DataFrame) -> DataFrame:
    """One row per print: the copy received first, symbol normalised, with its reason."""
    arrival = Window.partitionBy("tick_id").orderBy(*ARRIVAL)
    return _with_reason(ticks.withColumn("_copy", F.row_number().over(arrival)).where(F.col("_copy") == 1))


def _with_reason(prints: DataFrame) -> DataFrame:
    return prints.withColumn("symbol", clean_symbol("symbol")).select(*TICK_COLUMNS).withColumn("reason", invalid_reason())


def new_prints(ticks: DataFrame, known: DataFrame) -> DataFrame:
    """:func:`first_prints` of those ``ticks`` whose id is not in ``known`` (tick_id), in ranges of tick ids.

    Neighbouring ids, and so mostly neighbouring times, stay together: a table with a folder per day or per
    block of ids can be written from here without another shuffle. Rows are read twice, first for the ranges.
    """
    rows = ticks.select(*TICK_COLUMNS, F.lit(False).alias("_known"))
    rows = rows.unionByName(known.select("tick_id", F.lit(True).alias("_known")), allowMissingColumns=True)
    arrival = Window.partitionBy("tick_id").orderBy(F.desc("_known"), *ARRIVAL)
    first = rows.repartitionByRange("tick_id").withColumn("_copy", F.row_number().over(arrival)).where("_copy = 1 AND NOT _known")
    return _with_reason(first)


def split_valid(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid prints, quarantined prints with their reason)."""
    valid = prints.where(F.col("reason").isNull()).select(*TICK_COLUMNS)
    quarantine = prints.where(F.col("reason").isNotNull()).select(*TICK_COLUMNS, "reason")
    return valid, quarantine


def ingest(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ticks and quarantine from raw prints."""
    return split_valid(first_prints(ticks))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    return ingest(ticks)[0]


def with_session(valid: DataFrame, session: int | None) -> DataFrame:
    """Valid ticks labelled with their session; a given session keeps only its own ticks."""
    labelled = valid.withColumn("session", clock.session_of("ts"))
    if session is None:
        return labelled
    return labelled.where(F.col("session") == F.lit(session))


def trading_date_parts(valid: DataFrame) -> DataFrame:
    return valid.select("tick_id", clock.trading_date("ts").alias("trading_date"), clock.time_of_day("ts").alias("tod"))


def time_since_open(valid: DataFrame) -> DataFrame:
    return valid.select("tick_id", clock.seconds_since_open("ts").alias("seconds"))


def quality_report(ticks: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Raw rows and defects per contract and trading date.

    Two aggregation passes, both combined map-side: the first collapses copies
    per tick id, the second counts per (symbol, trading_date).
    """
    copy = F.struct("recv_ts", "ts", "price", "volume", clean_symbol("symbol").alias("symbol"))
    per_tick = ticks.groupBy("tick_id").agg(F.min(copy).alias("first"), F.count(F.lit(1)).alias("copies"))
    per_tick = per_tick.select("first.*", "copies").withColumnRenamed("recv_ts", "first_recv")
    flagged = per_tick.select(
        "symbol",
        clock.trading_date("ts").alias("trading_date"),
        F.col("copies"),
        F.col("price").isNull().alias("null_price"),
        (F.col("price").isNotNull() & (F.col("price") <= 0)).alias("bad_price"),
        (F.col("volume").isNull() | (F.col("volume") < 1)).alias("bad_volume"),
        (clock.micros_since_epoch("first_recv") - clock.micros_since_epoch("ts") > F.lit(late_seconds * 1_000_000)).alias(
            "late"
        ),
        clock.session_of("ts").isNull().alias("outside"),
    )
    return flagged.groupBy("symbol", "trading_date").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.count_if("null_price").alias("n_null_price"),
        F.count_if("bad_price").alias("n_bad_price"),
        F.count_if("bad_volume").alias("n_bad_volume"),
        F.count_if("late").alias("n_late"),
        F.count_if("outside").alias("n_outside"),
    )
