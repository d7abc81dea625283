"""Exact copies and near copies against brute force, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import components, copies, fuse, near

SCHEMA = "doc_id long, text string"
ODD = [None, "", " \n\t", "one", "one two", "One  two", "a b c d e", "a b c d e f", "ÉCOLE é è ê ë", "x " * 30_000]


def varied_texts(seed: int, groups: int = 12, size: int = 9) -> list[str]:
    """Groups of texts that differ from their first one in a few words, with some exact copies."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = [pick.choice(vocabulary) for _ in range(25)]
    out = []
    for _ in range(groups):
        base = [pick.choice(vocabulary) for _ in range(pick.randint(3, 90))]
        if pick.random() < 0.5:
            base = passage + base
        for _ in range(pick.randint(1, size)):
            words = list(base)
            for _ in range(pick.randint(0, 4)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            out.append(" ".join(words))
    return out


def shingle_set(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def linked_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("ways,crowd", [(near.ORDERS, near.BLOCK_SHINGLES), (1, 300)])
def test_near_groups_equal_brute_force(spark, monkeypatch, ways, crowd):
    """Also with one order and tiny blocks, where most links come from the exact remainder."""
    monkeypatch.setattr(near, "ORDERS", ways)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", crowd)
    texts = dict(enumerate(ODD + varied_texts(ways)))
    rows = near.near_groups(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked_groups(texts)
    assert len(rows) == len(texts)


def test_near_groups_of_nothing(spark):
    assert near.near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_keep_one_keeps_columns_and_first_of_group(spark):
    text = " ".join(f"v{k}" for k in range(60))
    rows = [(3, text, "x", 1), (2, text + " end", "y", 2), (2, text + " end", "y", 2), (9, None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, component long")
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, text + " end", "y", 2), (9, None, None, 3)]


def test_components_of_chain_star_and_loop(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (2, 1), (300, 300)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def copy_groups_by_hand(rows: list[tuple]) -> dict[int, tuple]:
    same: dict[str, list[int]] = {}
    for doc_id, text in rows:
        same.setdefault(text or "", []).append(doc_id)
    return {i: (max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""])) for i, t in rows}


@pytest.mark.parametrize("split", [0, 20, 10_000])
def test_copies_do_not_depend_on_the_snapshot(spark, split):
    rows = list(enumerate([*ODD, *ODD[:6], *varied_texts(5), *["hot copy"] * 40]))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = copies.copy_groups(docs, F.col("doc_id") < split, shard_keys=7).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == copy_groups_by_hand(rows)


def test_drop_copies_keeps_one_row(spark):
    rows = [(1, "a", "p"), (1, "a", "p"), (2, "b", "q"), (3, "a", "r"), (4, None, None), (5, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = copies.drop_copies(docs, F.lit(None).cast("boolean"))
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "b", "q"), (3, "a", "r"), (5, "", "s")]
    assert copies.drop_copies(docs.limit(0), F.lit(True)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(1, a), (1, b), (1, b), (None, "c"), (None, "d"), (None, "d"), (2, a), (None, b)]
    docs = spark.createDataFrame(rows, SCHEMA)
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert order(copies.drop_copies(docs, F.col("doc_id") < 2)) == sorted([(2, a), (1, b), (None, "c"), (None, "d")], key=str)
    kept = order(near.keep_one(docs.where("doc_id IS NOT NULL OR text IN ('c', 'd')").union(spark.createDataFrame([(1, a + " end")], SCHEMA))))
    assert len(kept) == 4 and {(1, b), (None, "c"), (None, "d")} < set(kept)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100, 20_000])
def test_filters_hold_all_their_keys(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 2**63, n).astype(np.uint64), rng.integers(0, 2**63, 50_000).astype(np.uint64)
    data = fuse.build(keys)
    assert fuse.contains(data, keys).all()
    assert fuse.contains(data, others).mean() < 0.006


def test_texts_that_share_an_id_keep_their_groups(spark):
    rows = [(1, "a"), (1, "b"), (100, "a"), (100, "c"), (None, "d"), (None, "d"), (None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for old in (F.col("doc_id") < 50, F.lit(False), F.col("doc_id").isNull()):
        found = sorted(((r.doc_id, r.keep_id, r.group_size) for r in copies.copy_groups(docs, old).collect()), key=str)
        assert found == sorted([(1, 100, 3), (1, 1, 1), (100, 100, 3), (100, 100, 1), (None, None, 2), (None, None, 2), (None, 100, 3)], key=str)
