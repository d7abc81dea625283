"""Streaming tick ingest and streaming minute bars.

Ingest runs ``foreachBatch``: each micro-batch keeps the first arrival per tick
id, drops ids already written, stages the batch under its id and appends it. The
written tables are partitioned by blocks of tick ids, and only the blocks that the
batch holds are read, so a late repeat costs one block and not the time since.
A replayed batch finds its ids written and appends nothing.

Bars use event time: a bucket closes once a print was seen whose own bucket ends ``delay + m``
minutes later, so a print is dropped only when its bucket ended at or before (largest earlier
ts − delay). Each micro-batch is one batch plan over its prints and the few that earlier ones left in
open buckets. It appends the bars of the buckets that close, each once, and leaves the prints that the
next one needs. A bounded input closes its last buckets with an end-of-input marker print (invalid,
far-future ``ts``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from barwise import constants as C
from barwise import schemas
from barwise.functions import clock
from barwise.operators import bars as B
from barwise.operators import ticks as T
from barwise.sources import sinks

ID_BITS = 26  # a partition of the written ticks holds 2 ** 26 ids, about 1.5 GB
EVER = dt.datetime(2, 1, 1)  # before all prints


def read_tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def id_block():
    """The partition of a tick id in the written tables."""
    return F.shiftright("tick_id", ID_BITS).cast("long")


def ingest_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str, staging_root: str) -> None:
    """One micro-batch of tick ingest; safe to run again for the same batch."""
    spark = batch.sparkSession
    blocks = [r[0] for r in batch.select(id_block()).distinct().collect()]  # no more than the tables have partitions
    seen = [
        sinks.read(spark, p, StructType([*s.fields, StructField("id_block", LongType())])).where(F.col("id_block").isin(blocks))
        for p, s in ((clean_path, schemas.CLEAN_TICKS), (quarantine_path, schemas.QUARANTINE))
    ]
    fresh = T.new_prints(batch, seen[0].select("tick_id").union(seen[1].select("tick_id")))
    staged = sinks.write_and_read(fresh, f"{staging_root}/batch={batch_id}")
    for part, path in zip(T.split_valid(staged), (clean_path, quarantine_path)):
        sinks.append(part.withColumn("id_block", id_block()), path, ["id_block"])


def start_tick_ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    staging = f"{checkpoint.rstrip('/')}-staging"
    stream = read_tick_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, clean_path, quarantine_path, staging)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def close_bars(batch: DataFrame, open_path: str, bars_path: str, minutes: int = 5, session: int | None = C.MORNING,
               delay_minutes: int = 10) -> None:
    """One micro-batch of minute bars; safe to run again for the same batch.

    The table at ``open_path`` holds the latest prints: those of open buckets, and those of closed ones as long as
    copies of them may count elsewhere. Of the copies of a print the first to arrive counts. Every print moves the
    time on, also those that are not valid or outside the session. Bars are appended before the prints are replaced.
    """
    spark = batch.sparkSession
    length, wait = dt.timedelta(minutes=minutes), dt.timedelta(minutes=delay_minutes + minutes)
    end = F.timestamp_add("MINUTE", F.lit(minutes), B.bucket_start("ts", minutes, session))
    held = sinks.read(spark, open_path, schemas.TICKS)
    ends = [rows.agg(F.max("ts").alias("ts")).select(end).first()[0] for rows in (held, batch)]
    if ends == [None, None]:
        return
    closed = ends[0] - wait if ends[0] else EVER  # buckets up to this end were closed before
    closing = max(e for e in ends if e) - wait

    def ends_after(moment: dt.datetime):
        """Whether a print's bucket does; the bucket is only worked out for prints near ``moment``."""
        return (F.col("ts") > clock.ntz(moment - length)) & ((F.col("ts") >= clock.ntz(moment)) | (end > clock.ntz(moment)))

    prints = held.unionByName(batch.select(*T.TICK_COLUMNS).where(ends_after(closed)))
    new = F.col("ts") > clock.ntz(closed - length)
    bars = B.minute_bars(T.valid_ticks(prints), minutes, session).where(new & (F.col("ts") <= clock.ntz(closing - length)))
    known = spark.read.schema(schemas.BARS).parquet(bars_path).where(new)
    bars.join(known, ["symbol", "ts"], "left_anti").select(*schemas.BAR_COLUMNS).write.mode("append").parquet(bars_path)
    sinks.replace(prints.where(ends_after(closing - wait)), open_path)


def start_minute_bars(spark: SparkSession, source: str, bars_path: str, checkpoint: str, minutes: int = 5,
                      session: int | None = C.MORNING, delay_minutes: int = 10, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append each closed bar once to the parquet bar table at ``bars_path``."""
    B.check_interval(minutes)
    spark.createDataFrame([], schemas.BARS).write.mode("ignore").parquet(bars_path)
    open_path = f"{checkpoint.rstrip('/')}-open"
    writer = read_tick_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, number: close_bars(batch, open_path, bars_path, minutes, session, delay_minutes)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
