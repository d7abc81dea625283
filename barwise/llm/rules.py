"""Quality rules: a decision list learned from labelled document statistics.

Sequential covering finds one conjunction of thresholds after another that singles out
low-quality documents. Each rule is grown on two thirds of the labelled rows that no earlier
rule covers and pruned on the rest; a rule that is not precise there is not used. The list
becomes one Spark conditional expression, so applying it stays in the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm import learning, statistics, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        value = x[:, names.index(self.feature)]
        return value > self.threshold if self.above else value <= self.threshold

    def column(self, stats: str) -> Column:
        value = F.col(f"{stats}.{self.feature}")
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for condition in rule:
        out &= condition.holds(x, names)
    return out


def _best_condition(x: np.ndarray, bad: np.ndarray, names: list[str], bins: int) -> Condition | None:
    """The threshold with the largest gain in information about the bad rows it keeps."""
    before, best, found = np.log2(max(bad.mean(), 1e-9)), 1e-9, None
    for k, name in enumerate(names):
        cuts = learning.quantile_cuts(x[:, k], bins)
        if not len(cuts):
            continue
        slot = np.searchsorted(cuts, x[:, k], "left")
        hit = np.cumsum(np.bincount(slot[bad], minlength=len(cuts) + 1))[:-1]
        every = np.cumsum(np.bincount(slot, minlength=len(cuts) + 1))[:-1]
        for above, p, n in ((False, hit, every), (True, bad.sum() - hit, len(x) - every)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before)
            at = int(np.argmax(gain))
            if gain[at] > best:
                best, found = gain[at], Condition(name, above, float(cuts[at]))
    return found


def learn(x: np.ndarray, quality: np.ndarray, names: list[str], max_rules: int = 12, max_conditions: int = 4,
          min_precision: float = 0.95, min_rows: int = 5, bins: int = 64) -> list[Rule]:
    """Ordered rules that reject; empty without labelled rows of both kinds.

    A rule must be at least ``min_precision`` right on rows that it was not grown on, and cover
    ``min_rows`` bad ones over all, so that clean documents pass when nothing clear is learned.
    """
    rules: list[Rule] = []
    bad, left = quality == 0, np.ones(len(x), bool)
    held = np.random.default_rng(7).random(len(x)) < 1 / 3
    while len(rules) < max_rules and (bad & left & ~held).any():
        grow, rule = left & ~held, ()
        while len(rule) < max_conditions and (~bad & grow).any():
            condition = _best_condition(x[grow], bad[grow], names, bins)
            if condition is None:
                break
            rule = (*rule, condition)
            grow &= condition.holds(x, names)

        def worth(candidate: Rule) -> tuple[float, float]:
            """On the rows kept for pruning, then on all, so that a tie keeps what spares good documents."""
            rows = (covers(candidate, x, names) & left & part for part in (held, True))
            return tuple((2 * (bad & got).sum() - got.sum()) / max(got.sum(), 1) for got in rows)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        got = covers(rule, x, names) & left
        tested = got & held
        if not rule or (bad & got).sum() < min_rows or (bad & tested).sum() < min_precision * max(tested.sum(), 1):
            break
        rules.append(rule)
        left &= ~got
    return rules


def rejection(rules: list[Rule], stats: str) -> Column:
    """Number (from 1) of the first rule that rejects a document, else null."""
    out = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        test = rules[k][0].column(stats)
        for condition in rules[k][1:]:
            test = test & condition.column(stats)
        out = F.when(test, F.lit(k + 1)).otherwise(out)
    return out


def base_failed(stats: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    n = F.col(f"{stats}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def judge(docs: DataFrame, labels: DataFrame, most: int = learning.SAMPLE_ROWS) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of statistics and verdict, and that column's name.

    The struct holds the counts and features of ``statistics``, ``base_failed``, ``rule`` (the
    first learned rule that rejects, else null) and ``kept``. A null text counts as empty and
    fails the base rules. Rows, repeated ones included, are judged one by one; other columns
    pass through whatever their names. Without usable labels only the base rules apply.
    """
    x, quality = learning.labelled_sample(docs, labels, "quality", most=most)
    rules = learn(x, quality, statistics.FEATURES)
    raw = words.fresh_name(docs.columns, "statistics")
    name = words.fresh_name(docs.columns, "verdict")
    measured = words.append_column(docs, ["text"], raw, statistics.SCHEMA, statistics.compute)
    failed, rule = base_failed(raw), rejection(rules, raw)
    verdict = F.struct(f"{raw}.*", failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept"))
    return measured.withColumn(name, verdict).drop(raw), name


def keep_good(docs: DataFrame, labels: DataFrame, most: int = learning.SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    judged, name = judge(docs, labels, most)
    return judged.where(F.col(f"{name}.kept")).drop(name)
