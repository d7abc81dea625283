"""Bounded labelled samples that models are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm import statistics, words

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None,
                    most: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and 0/1 labels of at most ``most`` labelled documents, in a fixed order.

    The sample takes the labelled ids with the smallest hashes, so a rerun fits the same model.
    Its ids are few enough to broadcast, and only their texts are measured. ``docs`` needs
    doc_id and text, ``labels`` doc_id and ``label``; ``allowed`` filters the labelled ids.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if allowed is not None:
        chosen = chosen.where(allowed)
    chosen = chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    found = words.append_column(found, ["text"], "stats", statistics.SCHEMA, statistics.compute, keep=False)
    rows = found.select("doc_id", "label", *(f"stats.{c}" for c in statistics.FEATURES)).toPandas().sort_values("doc_id")
    return rows[statistics.FEATURES].to_numpy(np.float64), rows["label"].to_numpy(np.int64)


def quantile_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 thresholds between neighbouring different values of one feature."""
    known = np.unique(values)
    if len(known) < 2:
        return np.zeros(0)
    middle = (known[1:] + known[:-1]) / 2
    if len(middle) < bins:
        return middle
    return np.unique(np.quantile(middle, np.linspace(0, 1, bins - 1)))
