"""Exact de-duplication of an incoming batch against an immutable snapshot.

Texts are known by their SHA-256. A snapshot keeps one binary-fuse filter per shard of its
digests. Copies inside the batch are grouped on their own first; of what remains, only digests
that pass the filters are joined with the snapshot's digests, and there the texts themselves
are compared. Filters only screen: the groups are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm import fuse
from barwise.llm.words import fresh_name
from barwise.session import run_dir
from barwise.sources import sinks

SHARD_KEYS = 500_000


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One filter (shard, filter) per shard of the distinct binary ``digest`` values."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "filter": [fuse.build(_keys(group["digest"]))]})

    return digests.select("shard", "digest").groupBy("shard").applyInPandas(build, "shard long, filter binary")


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows (shard, digest) of ``incoming`` that the snapshot may hold."""

    def test(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if group.empty or known.empty:
            return group[["digest"]].iloc[:0]
        return group.loc[fuse.contains(known["filter"].iloc[0], _keys(group["digest"])), ["digest"]]

    left = incoming.select("shard", "digest").groupBy("shard")
    return left.cogroup(filters.groupBy("shard")).applyInPandas(test, "digest binary")


def same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``digest`` of each pair (digest, old_id, new_id) whose two texts are equal byte by byte."""
    ids = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    # other texts may share an id, and ids may be null
    texts = ids.join(texts, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")


def copy_groups(docs: DataFrame, in_snapshot: Column, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, digest.

    Equal texts form a group and its largest doc_id stays. ``in_snapshot`` tells the rows of the
    snapshot from the incoming ones (null: incoming); the result does not depend on it. Null
    counts as the empty text, so all null and empty texts are one group. Rows that repeat a
    doc_id all count and share a verdict. Only doc_id and text are read.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", F.coalesce(in_snapshot, F.lit(False)).alias("old"),
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marked = sinks.write_and_read(marked, run_dir(spark, "digests"))
    groups = marked.groupBy("old", "digest").agg(F.max("doc_id").alias("top"), F.count("*").alias("size"))
    groups = sinks.write_and_read(groups, run_dir(spark, "digest-groups"))
    shards = groups.count() // shard_keys + 1
    groups = groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    known, fresh = groups.where("old"), groups.where("NOT old")

    maybe = screen(fresh, snapshot_filters(known))
    pairs = fresh.join(maybe, "digest", "left_semi").select("digest", F.col("top").alias("new_id"))
    pairs = pairs.join(known.select("digest", F.col("top").alias("old_id")), "digest")
    equal = same_bytes(docs, pairs).withColumn("equal", F.lit(True))

    bucket = groups.join(equal, "digest", "left").withColumn("part", F.when(F.col("equal"), F.lit(True)).otherwise(F.col("old")))
    merged = bucket.groupBy("digest", "part").agg(F.max("top").alias("keep_id"), F.sum("size").alias("group_size"),
                                                  F.collect_set("old").alias("sides"))
    merged = merged.select("digest", "keep_id", "group_size", F.explode("sides").alias("old"))
    out = marked.join(merged, ["digest", "old"])
    return out.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def row_key() -> Column:
    """doc_id and text digest as one value: texts that share an id stay apart, and null ids can be joined; they come first."""
    return F.struct("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def drop_copies(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """``docs`` with one row per text, all columns kept; ids may repeat or be null."""
    key = fresh_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, row_key())
    rows = docs.select(row_key().alias("doc_id"), "text", in_snapshot.alias("old"))
    kept = copy_groups(rows, F.col("old")).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
