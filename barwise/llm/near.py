"""Exact n-gram Jaccard join: links between texts whose word shingles agree by 80 % or more.

Shingles are put in several global orders that all documents share. Two texts that agree so much
must have one of the first fifth of their shingles in common, under every order, so a pair that
fails under one of them needs no comparison. The orders put shingles that many documents share
last, so a popular passage brings no candidates together.

1. A sketch of fixed size counts shingles over the corpus and marks the popular ones.
2. Each document gives its first shingles under the orders. Equal sets collapse to one document.
3. Documents with the same first shingle under an order meet in blocks. A pair that meets is a
   candidate only if its first fifths share a shingle under several other orders as well, and only
   candidates are compared in full. Documents that are connected already are not compared again,
   within a block or between the blocks of a large crowd.
4. Pairs that met under no order but share one of their first fifth pass the same filters. This
   makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import components
from barwise.llm.copies import row_key
from barwise.llm.words import append_column, flat, fresh_name, mix, shingles, slices
from barwise.session import run_dir
from barwise.sources import sinks

SIZE = 5
PERCENT = 80
ORDERS = 6
FILTERS = 3
SKETCH_BITS = 22
WANTED_BITS = 24
SLICE = 1 << 14
POPULAR = 24
BLOCK_SHINGLES = 400_000
CROWDED = 0.6
LAST = np.uint64(62)


def linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles with ``common`` shared ones are similar enough."""
    return 100 * common >= PERCENT * (a + b - common)


def prefix_length(n: np.ndarray) -> np.ndarray:
    """How many first shingles of a set of ``n`` must meet those of any set that links with it."""
    return np.where(n > 0, n - -(-PERCENT * n // 100) + 1, 0)


def popular_slots(texts: DataFrame) -> np.ndarray:
    """Marks of the popular slots of a sketch with 2 ** SKETCH_BITS counters, one bit each.

    Tasks send their counts by slice of the sketch, and a slice's counts are added as they stream
    by. Popular is what stands out from the usual count of a slot.
    """
    slots = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        for batch in batches:
            for _, found, _ in _sets(batch.column(0)):
                np.add.at(counts, (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
        parts = [c.astype(np.uint16).tobytes() for c in np.split(np.minimum(counts, 65535), slots // SLICE)] if counts.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, total = None, np.zeros(SLICE, np.int64)
        result = lambda: pd.DataFrame({"slice": [at], "counts": [total.tobytes()], "total": [total.sum()]})
        for k, counts in ((k, c) for f in frames for k, c in zip(f["slice"], f["counts"])):
            if k != at:
                if at is not None:
                    yield result()
                at, total = k, np.zeros(SLICE, np.int64)
            total += np.frombuffer(counts, np.uint16)
        if at is not None:
            yield result()

    sent = texts.select("text").mapInArrow(count, "slice int, counts binary")
    added = sent.repartition("slice").sortWithinPartitions("slice").mapInPandas(add, "slice int, counts binary, total long")
    added = sinks.write_and_read(added, run_dir(texts.sparkSession, "shingle-counts"))
    usual = (added.agg(F.sum("total")).first()[0] or 0) / slots
    most = usual + 6 * np.sqrt(usual) + POPULAR

    def mark(counts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(np.frombuffer(c, np.int64) > most).tobytes() for c in counts.to_pylist()], pa.binary())

    marks = np.zeros((slots // SLICE, SLICE // 8), np.uint8)
    for row in append_column(added, ["counts"], "marks", T.BinaryType(), mark).select("slice", "marks").collect():
        marks[row["slice"]] = np.frombuffer(row["marks"], np.uint8)
    return marks.ravel()


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle sets of a batch, part by part: rows in the part, hashes, offsets."""
    data, offsets = flat(texts)
    for a, b in slices(offsets):
        yield (b - a, *shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], SIZE))


def _nodes(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each different set."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros(len(offsets) - 1, np.uint64)
    if len(full):
        out[full] = mix(np.add.reduceat(mix(found), offsets[full]) + np.bitwise_xor.reduceat(found, offsets[full]))
    return out.view(np.int64)


def _ranked(found: np.ndarray, popular: np.ndarray, order: int) -> np.ndarray:
    """Place of each shingle in a global order: popular ones last, else by a hash."""
    slot = found >> np.uint64(64 - SKETCH_BITS)
    last = (popular[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8))) & 1
    return (mix(found + np.uint64((order + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(2)) | (last.astype(np.uint64) << LAST)


def describe(docs: DataFrame, popular: np.ndarray) -> DataFrame:
    """doc_id, node, n, and the first shingle under each order (``firsts``, empty without shingles).

    A text that is popular shingles for the most part has many near copies. What sets it apart from
    them would come first, so for such a text popular shingles go before the others.
    """
    kind = T.StructType([T.StructField("node", T.LongType()), T.StructField("n", T.LongType()), T.StructField("firsts", T.ArrayType(T.LongType()))])
    marks = docs.sparkSession.sparkContext.broadcast(popular)

    def compute(texts: pa.Array) -> pa.Array:
        nodes, sizes, firsts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, ORDERS), np.uint64)]
        for _, found, offsets in _sets(texts):
            nodes.append(_nodes(found, offsets))
            sizes.append(np.diff(offsets))
            full = np.flatnonzero(sizes[-1])
            if len(full):
                ranked, n = _ranked(found, marks.value, 0), sizes[-1][full]
                crowded = np.add.reduceat(ranked >> LAST, offsets[full]) >= CROWDED * n
                turned = np.repeat(crowded, n).astype(np.uint64) << LAST
                firsts.append(np.stack([np.minimum.reduceat(_ranked(found, marks.value, k) ^ turned, offsets[full]) for k in range(ORDERS)], axis=1))
        n, values = np.concatenate(sizes), np.concatenate(firsts).ravel().astype(np.int64)
        ends = np.cumsum(np.where(n > 0, ORDERS, 0))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(nodes)), pa.array(n), lists], names=kind.fieldNames())

    return append_column(docs.select("doc_id", "text"), ["text"], "s", kind, compute, keep=False).select("doc_id", "s.*")


def _prefix(found: np.ndarray, popular: np.ndarray, order: int) -> np.ndarray:
    """The first fifth of one set under an order."""
    size = int(prefix_length(np.array(len(found))))
    return np.sort(_ranked(found, popular, order))[:size]


def first_fifths(docs: DataFrame, popular: np.ndarray) -> DataFrame:
    """(node, token) for the first fifth of each set under the first order; copies may repeat rows."""
    marks = docs.sparkSession.sparkContext.broadcast(popular)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, found, offsets in _sets(batch.column(0)):
                nodes = _nodes(found, offsets)
                rows = [k for k in np.flatnonzero(np.diff(offsets)) if not (nodes[k] in seen or seen.add(nodes[k]))]
                tops = [_prefix(found[offsets[k] : offsets[k + 1]], marks.value, 0) for k in rows]
                owner = np.repeat(nodes[rows], [len(t) for t in tops])
                tokens = np.concatenate([np.zeros(0, np.uint64), *tops]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(tokens)], names=["node", "token"])

    return docs.select("text").mapInArrow(run, "node long, token long")


def fetch_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes) of the sets of ``nodes`` and of a few others, from the texts.

    A bitmap of fixed size tells the tasks which texts are wanted, so the rest never leave them.
    """
    slot = F.shiftrightunsigned("node", 64 - WANTED_BITS)
    bits = nodes.groupBy(F.shiftright(slot, 15).cast("int").alias("k")).agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits"))
    wanted = np.zeros((1 << (WANTED_BITS - 15), 4096), np.uint8)
    for row in bits.collect():
        wanted[row["k"]] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, found, offsets in _sets(batch.column(0)):
                nodes = _nodes(found, offsets)
                at = nodes.view(np.uint64) >> np.uint64(64 - WANTED_BITS)
                hit = (wanted.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                rows = [k for k in np.flatnonzero(hit & (np.diff(offsets) > 0)) if not (nodes[k] in seen or seen.add(nodes[k]))]
                sets = [found[offsets[k] : offsets[k + 1]].view(np.int64) for k in rows]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[rows], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "hashes"])

    found = docs.select("text").mapInArrow(run, "node long, hashes array<long>")
    return sinks.write_and_read(found.dropDuplicates(["node"]), run_dir(docs.sparkSession, "shingle-sets"))


def block_fifths(found: np.ndarray, starts: np.ndarray, popular: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``found`` of the first fifth of each set under an order, set by set, and where each set's begin."""
    size = np.diff(starts)
    owner = np.repeat(np.arange(len(size)), size)
    length = prefix_length(size)
    early = np.arange(len(found)) - starts[owner] < length[owner]
    return np.lexsort((_ranked(found, popular, order), owner))[early], np.concatenate([[0], np.cumsum(length)])


def shared_counts(tokens: np.ndarray, starts: np.ndarray, one: int, others: np.ndarray, member: np.ndarray) -> np.ndarray:
    """How many tokens of set ``one`` each of the sets ``others`` holds; ``member`` is all False before and after."""
    own = tokens[starts[one] : starts[one + 1]]
    length = starts[others + 1] - starts[others]
    begin = np.cumsum(length) - length
    places = np.arange(length.sum()) + np.repeat(starts[others] - begin, length)
    member[own] = True
    common = np.add.reduceat(member[tokens[places]], begin, dtype=np.int64)
    member[own] = False
    return common


def compare_block(nodes: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], popular: np.ndarray) -> list[tuple[int, int]]:
    """Links between the sets of one block, as many as connect what is linked there and not yet of one part."""
    root, links = np.unique(parts, return_inverse=True)[1], []
    if (root == root[0]).all():
        return links
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    found = np.concatenate(sets)
    ids = np.unique(found, return_inverse=True)[1]
    member = np.zeros(ids.max() + 1, bool)
    fifths = [(ids[places], begin) for places, begin in (block_fifths(found.view(np.uint64), starts, popular, k) for k in range(FILTERS))]
    for i in range(len(nodes) - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        others = others[linked(np.minimum(size[i], size[others]), size[i], size[others])]
        for tokens, begin in fifths:
            if len(others):
                others = others[shared_counts(tokens, begin, i, others, member) > 0]
        if len(others):
            for j in others[linked(shared_counts(ids, starts, i, others, member), size[i], size[others])]:
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    links.append((nodes[i], nodes[j]))
            if (root == root[0]).all():
                break
    return links


def compare_blocks(dealt: DataFrame, popular: np.ndarray) -> DataFrame:
    """Links (a, b) within the blocks of ``dealt`` (block, node, part, hashes); a task holds one block at a time."""
    marks = dealt.sparkSession.sparkContext.broadcast(popular)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []

        def finish() -> pa.RecordBatch:
            nodes, parts, sets = zip(*rows)
            links = np.array(compare_block(np.array(nodes), np.array(parts), list(sets), marks.value), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            block, node, part, hashes = (batch.column(k) for k in range(4))
            offsets, values = hashes.offsets.to_numpy(), hashes.values.to_numpy()
            for k, (name, *row) in enumerate(zip(block.to_pylist(), node.to_pylist(), part.to_pylist())):
                if name != at:
                    if len(rows) > 1:
                        yield finish()
                    at, rows = name, []
                rows.append((*row, values[offsets[k] : offsets[k + 1]]))
        if len(rows) > 1:
            yield finish()

    dealt = dealt.select("block", "node", "part", "hashes").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, "a long, b long")


def deal_across(each: DataFrame, parts: DataFrame) -> DataFrame:
    """(block, node, part) by which the parts of each crowd in ``each`` (node, n, way, first) meet.

    The part with most shingles is dealt into blocks that each meet the rest of the crowd. So what
    is sent grows with what is not connected yet, and a crowd of one part sends nothing.
    """
    crowd = ["way", "first"]
    each = each.join(parts.toDF("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    sums = each.groupBy(*crowd, "part").agg(F.sum("n").alias("n"))
    sums = sums.groupBy(*crowd).agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("total")).where("total > main.n")
    blocks = lambda n: F.ceil(2 * n / BLOCK_SHINGLES).cast("int")
    sums = sums.select(*crowd, F.col("main.part").alias("main"), blocks(F.col("main.n")).alias("mains"), blocks(F.col("total") - F.col("main.n")).alias("rests"))
    each = each.join(sums, crowd).withColumn("in_main", F.col("part") == F.col("main"))
    each = each.withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("rests"))).cast("int"))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    name = lambda kind, a, b: F.concat_ws(" ", "way", "first", F.lit(kind), a, b)
    own = F.col("own")
    met_by_main = F.transform(upto("rests"), lambda k: name("main", own, k))
    met_by_rest = F.concat(F.transform(upto("mains"), lambda k: name("main", k, own)),
                           F.transform(F.filter(upto("rests"), lambda k: k != own), lambda k: name("rest", F.least(own, k), F.greatest(own, k))))
    return each.select(F.explode(F.when(F.col("in_main"), met_by_main).otherwise(met_by_rest)).alias("block"), "node", "part")


def meet(docs: DataFrame, nodes: DataFrame, popular: np.ndarray) -> DataFrame:
    """Links (a, b) between nodes that have the same first shingle under some order.

    Crowds of the same nodes meet once. A crowd of more shingles than fit a block is dealt into
    several blocks; what these leave unconnected meets across them.
    """
    spark = docs.sparkSession
    each = nodes.select("node", "n", F.posexplode("firsts").alias("way", "first"))
    crowds = each.groupBy("way", "first").agg(F.count("*").alias("m"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("node")).alias("who"))
    crowds = crowds.where("m > 1").dropDuplicates(["m", "total", "who"])
    crowds = crowds.select("way", "first", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    each = sinks.write_and_read(each.join(crowds, ["way", "first"]), run_dir(spark, "meetings"))
    sets = fetch_sets(docs, each.select("node").distinct())
    block = F.concat_ws(" ", "way", "first", F.pmod(F.xxhash64("node"), F.col("blocks")))
    within = each.select(block.alias("block"), "node", F.col("node").alias("part"))
    links = sinks.write_and_read(compare_blocks(within.join(sets, "node"), popular), run_dir(spark, "links"))
    wide = each.where("blocks > 1")
    if wide.isEmpty():
        return links
    return links.union(compare_blocks(deal_across(wide, components.connected(links)).join(sets, "node"), popular))


def remaining_pairs(tokens: DataFrame, nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) that share enough of ``tokens``, have met under no order, and are not connected in ``parts``.

    Of the sets with a token, those outside its commonest component look for partners among all, so
    a token whose sets are all connected brings no work. The set whose first fifth ends sooner has
    all its tokens there that the other set shares among the common ones, so the rest of it must
    make up for what is missing to a link.
    """
    same = Window.partitionBy("token")
    shared = tokens.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)}).where("low < high")
    shared = sinks.write_and_read(shared.select("token", "node").distinct(), run_dir(nodes.sparkSession, "shared-shingles"))
    component = F.coalesce("component", "node").alias("component")
    held = shared.join(parts, "node", "left").groupBy("token", component).agg(F.count("*").alias("m"))
    held = held.groupBy("token").agg(F.max(F.struct("m", "component")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    known = nodes.join(parts, "node", "left").select("node", "n", "firsts", component)
    shared = shared.join(known, "node")
    a, b = (shared.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ["node", "n", "firsts", "component"])) for x in "ab")
    a = a.join(held.select("token", F.col("most.component").alias("main")), "token").where("component_a <> main")
    met = F.lit(False)
    for way in range(ORDERS):
        met = met | (F.col("firsts_a")[way] == F.col("firsts_b")[way])
    similar = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    once = (F.col("component_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    pairs = a.join(b, "token").where(once & (F.col("component_a") != F.col("component_b")) & similar & ~met)
    need = F.ceil(PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT))
    rest = F.greatest(*(F.ceil(PERCENT * F.col(c) / 100) - 1 for c in ("n_a", "n_b")))
    pairs = pairs.groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"), (need - rest).alias("least"))
    return pairs.agg(F.count("*").alias("common")).where("common >= least").select("a", "b")


def verify(docs: DataFrame, pairs: DataFrame, popular: np.ndarray) -> DataFrame:
    """The ``pairs`` (a, b) whose sets link; those whose first fifths share nothing under one of the other orders are out before."""
    pairs = sinks.write_and_read(pairs, run_dir(docs.sparkSession, "pairs"))
    sets = fetch_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    marks = docs.sparkSession.sparkContext.broadcast(popular)

    def link(x: np.ndarray, y: np.ndarray) -> bool:
        for order in range(1, FILTERS):
            fifths = (_prefix(s.view(np.uint64), marks.value, order) for s in (x, y))
            if not len(np.intersect1d(*fifths, assume_unique=True)):
                return False
        return bool(linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))

    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([link(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.bool_())

    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return append_column(both, ["set_a", "set_b"], "linked", T.BooleanType(), test, keep=False).where("linked").select("a", "b")


def near_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents link when their sets of lower-cased five-word shingles have a Jaccard similarity
    of 0.8 or more; component_id is the smallest doc_id reachable by links. A text of fewer words is
    one shingle. Null, empty and blank texts have none and are linked with nothing. Rows that
    repeat a doc_id count as documents of their own. Only doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    popular = popular_slots(docs)
    described = sinks.write_and_read(describe(docs, popular), run_dir(spark, "shingle-orders"))
    nodes = described.where("n > 0").select("node", "n", "firsts").dropDuplicates(["node"])
    links = sinks.write_and_read(meet(docs, nodes, popular), run_dir(spark, "links"))
    more = verify(docs, remaining_pairs(first_fifths(docs, popular), nodes, components.connected(links)), popular)
    more = sinks.write_and_read(more, run_dir(spark, "links"))
    parts = components.connected(links.union(more))
    rows = described.select("doc_id", "n", "node").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    rows = rows.join(names, "component", "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per group of near copies, that with the smallest doc_id; all columns kept.

    Ids may repeat or be null. Of rows with the same id and text one stays.
    """
    key = fresh_name(docs.columns, "row_key")
    ranked = F.struct(F.isnull("doc_id").alias("without_id"), row_key().alias("row"))
    keyed = docs.withColumn(key, ranked)
    kept = near_groups(docs.select(ranked.alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
