"""Histogram gradient-boosted trees in numpy, flattened into arrays.

Fitting bins every feature once and finds splits from per-bin sums of gradients. The fitted
trees are complete binary trees of one depth in two arrays, so scoring a batch is ``depth``
steps of array indexing for all rows and trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import learning, statistics, words


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold``: (tree, inner node); ``value``: (tree, leaf)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        out = np.full(len(x), self.base)
        if len(self.feature):
            depth, tree, row = int(np.log2(self.value.shape[1])), np.arange(len(self.feature)), np.arange(len(x))[:, None]
            node = np.zeros((len(x), len(tree)), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
            out += self.value[tree, node - (2**depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
        ridge: float = 5.0) -> Trees:
    """Trees for the logistic loss. With one kind of label, or no rows, the score is constant."""
    inner, leaves, n = 2**depth - 1, 2**depth, len(x)
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    if n == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    cuts = [learning.quantile_cuts(column, bins) for column in x.T]
    slots = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            best = np.zeros(wide)
            for k, cut in enumerate(cuts):
                if not len(cut):
                    continue
                at = (node - first) * bins + slots[:, k]
                g = np.bincount(at, gradient, wide * bins).reshape(wide, bins).cumsum(axis=1)
                h = np.bincount(at, weight, wide * bins).reshape(wide, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                top = gain[:, : len(cut)].argmax(axis=1)
                better = gain[np.arange(wide), top] > best + 1e-9
                best[better] = gain[np.arange(wide), top][better]
                feature[t, first : first + wide][better] = k
                threshold[t, first : first + wide][better] = cut[top[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        margin += value[t][leaf]
    return Trees(feature, threshold, value, base)


def quality_scores(docs: DataFrame, labels: DataFrame, allowed: Column | None = None,
                   most: int = learning.SAMPLE_ROWS) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    The model sees only statistics of the text. It is fitted on at most ``most`` labelled
    documents; ``allowed`` (over the columns of ``labels``) keeps others out. Null and empty
    texts get the score of a text without words. Repeated rows are scored alike.
    """
    model = fit(*learning.labelled_sample(docs, labels, "quality", allowed, most))
    at = [statistics.SCHEMA.fieldNames().index(c) for c in statistics.FEATURES]

    def score(texts: pa.Array) -> pa.Array:
        columns = statistics.compute(texts).flatten()
        x = np.stack([columns[i].to_numpy(zero_copy_only=False) for i in at], axis=1)
        parts = [model.score(x[k : k + 2000]) for k in range(0, len(x), 2000)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return words.append_column(docs.select("doc_id", "text"), ["text"], "score", T.DoubleType(), score, keep=False)
