"""Exact top-k search by inner product over sorted lists, read from the top without random access.

Each component of the vectors gives two lists, sorted from the largest value down and from the
smallest up; a query reads the one that its own component's sign favours. After some entries of every
list, a vector's score is at most what has been read of it plus, for each list that has not named it
yet, the last value read there, and at least the same with the least values of the lists. Once few
vectors can still reach the k best, reading stops and their scores are computed exactly.

Queries wait in blocks while the candidates stream by in blocks of their own, so a task holds one of
each, and what a query's best have reached so far lets later blocks stop sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.vectors import common_length, whole_numbers
from barwise.session import run_dir
from barwise.sources import sinks

#: Queries of one task, candidates whose lists are read together, and queries that read together.
QUERIES, BLOCK, TOGETHER = 4096, 8192, 256
#: Entries of each list that are read first, as a share of the block.
FIRST = 1 / 8
#: Candidates left for a query when reading on costs more than their scores.
FEW = 64
NO_ID = 2**63 - 1  # a null id while candidates are ranked: it comes last


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond a long count as the nearest long."""
    if int(np.abs(vectors).max(initial=0)) * int(np.abs(query).max(initial=0)) * max(1, len(query)) < 2**63:
        return vectors @ query
    return (vectors.astype(object) @ query.astype(object)).clip(-(2**63), 2**63 - 1).astype(np.int64)


def read_lists(vectors: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query, the rows of ``vectors`` that can be among its ``k`` best and reach its floor."""
    values = np.hstack([vectors, -vectors]).astype(np.float64)
    weights = np.hstack([queries.clip(0), (-queries).clip(0)]).astype(np.float64)
    places = np.argsort(-values, axis=0)
    lists = np.take_along_axis(values, places, axis=0)
    size, out, waiting = len(values), [np.zeros(0, np.int64)] * len(queries), np.arange(len(queries))
    # what rounding can do to a bound where products exceed 2 ** 53
    slack = weights @ np.abs(lists[[0, -1]]).max(axis=0) * 2.0**-40 * (np.abs(values).max() * weights.max() * len(values.T) >= 2**53)
    most, least, at = np.empty_like(values), np.tile(lists[-1], (size, 1)), 0
    unread = np.ones(values.shape, bool)
    while len(waiting):
        to = min(size, max(2 * at, int(size * FIRST), 1))
        for bound in (most, least):
            np.put_along_axis(bound, places[at:to], lists[at:to], axis=0)
        np.put_along_axis(unread, places[at:to], False, axis=0)
        np.copyto(most, lists[to - 1], where=unread)
        at, still = to, []
        for part in (waiting[j : j + TOGETHER] for j in range(0, len(waiting), TOGETHER)):
            floor = floors[part]
            if size > k:
                lower = weights[part] @ least.T
                floor = np.maximum(floor, np.partition(lower, size - k, axis=1)[:, size - k])
            able = weights[part] @ most.T >= (floor - 2 * slack[part])[:, None]
            ready = (able.sum(axis=1) <= FEW) | (at == size)
            for j in np.flatnonzero(ready):
                out[part[j]] = np.flatnonzero(able[j])
            still.append(part[~ready])
        waiting = np.concatenate(still)
    return out


class Search:
    """The ``k`` best candidates so far of each query of one cell."""

    def __init__(self, k: int) -> None:
        self.k, self.queries, self.waiting = k, [], []
        self.best: list[np.ndarray] = []

    def add(self, candidate: bool, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in queries, then candidates, which are compared once they fill a block."""
        if not candidate:
            self.queries.append((rows, ids, vectors))
            self.best += [np.zeros((3, 0), np.int64) for _ in rows]  # score, id, row
        elif self.queries:
            self.waiting.append((rows, ids, vectors))
            if sum(len(w[0]) for w in self.waiting) >= BLOCK:
                self.compare()

    def compare(self) -> None:
        if not self.waiting:
            return
        asking, _, queries = map(np.concatenate, zip(*self.queries))
        rows, ids, vectors = map(np.concatenate, zip(*self.waiting))
        self.waiting = []
        floors = np.array([b[0, -1] if b.shape[1] == self.k else -np.inf for b in self.best])
        # one more than k, since the query itself can be among them
        for j, able in enumerate(read_lists(vectors, queries, floors, self.k + 1)):
            able = able[rows[able] != asking[j]]
            both = np.hstack([self.best[j], np.stack([exact_scores(vectors[able], queries[j]), ids[able], rows[able]])])
            self.best[j] = both[:, np.lexsort([both[2], both[1], -both[0]])[: self.k]]

    def result(self) -> pa.RecordBatch:
        self.compare()
        asking, names, _ = map(np.concatenate, zip(*self.queries))
        many = [b.shape[1] for b in self.best]
        score, ids, _ = np.hstack(self.best)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(asking, many)), pa.array(np.repeat(names, many)), pa.array(ids, mask=ids == NO_ID), pa.array(score)],
            names=["query", "query_id", "vec_id", "score"])


def search_cells(batches: Iterator[pa.RecordBatch], size: int, k: int) -> Iterator[pa.RecordBatch]:
    """Best candidates per query of each cell, from rows (cell, candidate, row, vec_id, embedding) in that order."""
    cell, state = None, Search(k)
    for batch in batches:
        cells, candidate = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((cells[1:] != cells[:-1]) | (candidate[1:] != candidate[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(cells)]):
            if cells[a] != cell:
                if state.queries:
                    yield state.result()
                cell, state = cells[a], Search(k)
            part = batch.slice(a, b - a)
            ids = pc.fill_null(part.column(3), NO_ID).to_numpy()
            state.add(candidate[a], part.column(2).to_numpy(), ids, whole_numbers(part.column(4), size)[1])
    if state.queries:
        yield state.result()


def usable_rows(vectors: DataFrame, size: int, is_query: Column) -> DataFrame:
    """row, vec_id, embedding and asks (whether the row is a query) of vectors with ``size`` finite components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(whole_numbers(batch.column(1), size)[0]))

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    return rows.mapInArrow(run, rows.schema).withColumn("row", F.monotonically_increasing_id())


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` with the largest inner product for each query.

    ``is_query`` tells which rows (vec_id, embedding) ask; all others and the other queries are
    candidates. Scores are integers, of components times 1024 rounded down. Equal scores go to the
    smaller vec_id, null ids last. Vectors that are null, hold null or non-finite components or have
    an uncommon length take no part. Rows that repeat an id count each. With fewer than ``k`` other
    rows all are returned; other columns are not read.
    """
    spark, size = vectors.sparkSession, common_length(vectors)
    rows = sinks.write_and_read(usable_rows(vectors, size, is_query), run_dir(spark, "vectors"))
    # ranges grow with the root of the table: so do the rows of a task and the results per query
    ranges = isqrt(rows.count() // 256) + 1
    blocks = rows.where("asks").count() // QUERIES + 1
    place = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("asks").withColumn("range", every(ranges)).withColumn("block", place(blocks, 1))
    others = rows.withColumn("block", every(blocks)).withColumn("range", place(ranges, 2))
    both = [part.select((F.col("block") * ranges + F.col("range")).cast("long").alias("cell"), F.lit(candidate).alias("candidate"),
                        "row", "vec_id", "embedding") for part, candidate in ((asking, False), (others, True))]
    cells = both[0].union(both[1]).repartition("cell").sortWithinPartitions("cell", "candidate")
    found = cells.mapInArrow(lambda batches: search_cells(batches, size, k), "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
