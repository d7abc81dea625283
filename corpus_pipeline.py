"""Corpus pipeline: from raw documents to token ids for training.

Each stage takes what the one before kept, written as Parquet. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import copies, jobs, mixing, near, pieces, rules
from barwise.session import run_dir
from barwise.sources import sinks


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the learned decision list."""
    return rules.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.drop_copies(docs, jobs.older_half(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens are spread more evenly over sources, languages and topics."""
    return mixing.keep_sampled(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (doc_id, token_ids) of every document left."""
    coded = pieces.encode(docs, pieces.read_model())
    return coded.select("doc_id", coded["ids"].alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = sinks.write_and_read(stage(spark, docs, sf_dir), run_dir(spark, "pipeline"))
    return docs
