"""SentencePiece encoding and decoding, with giant texts encoded in parallel chunks.

The ids are those of the SentencePiece library for the same model file. A text longer than a
chunk is cut at fixed positions, and each chunk tells, for every place where its first token may
start, where the first token of the next chunk starts: a max-plus matrix over boundary states
(0 where the model cuts, minus infinity elsewhere). The matrices of a text combine associatively
into its true boundary states, from which each chunk is encoded on its own.

What makes a chunk independent is that the model never joins two characters that stand side by
side in none of its pieces, so every such place is a cut.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from barwise.llm.words import append_column, flat, slices
from barwise.session import run_dir
from barwise.sources import sinks

CHUNK = 32_768
MARGIN = 2_048
SPACE = "▁"
IDS = T.ArrayType(T.IntegerType())


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Coder:
    """The library's encoder without its leading space, which only the start of a text gets."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.lead = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        self.inner = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [p.piece for p in spec.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        self.joined = {pair for p in pieces for pair in zip(p, p[1:])}
        self.reach = max(map(len, pieces))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text, without a leading space of its own."""
        coded = [np.array(ids, np.int32) for ids in self.inner.encode(texts, num_threads=1)]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *coded])))

    def is_cut(self, text: str, at: int) -> bool:
        """Whether the model always cuts before character ``at``."""
        a, b = text[at - 1].replace(" ", SPACE), text[at].replace(" ", SPACE)
        return (a, b) not in self.joined

    def cuts(self, text: str) -> np.ndarray:
        """Positions in characters where tokens of ``text`` end."""
        return np.cumsum([len(p.surface) for p in self.inner.encode(text, return_type="proto").pieces])

    def transfer(self, text: str, size: int, last: bool) -> np.ndarray | None:
        """Matrix (entry, exit) of a chunk of ``size`` characters followed by a margin of ``text``.

        States are how far past a border the first token there starts. None: the margin holds no
        place that is always a cut, so this text cannot be cut here.
        """
        out = np.full((self.reach, self.reach), -np.inf, np.float32)
        if last:
            out[: size + 1, 0] = 0
            return out
        end = next((k for k in range(size, len(text)) if self.is_cut(text, k)), None)
        if end is None:
            return None
        start = next((k for k in range(size, self.reach, -1) if self.is_cut(text, k)), None)
        for entry in range(self.reach):
            if start is None or entry == 0:
                low = entry if start is None else start
                found = low + self.cuts(text[low:end]) if low < end else np.array([end])
                leave = found[found >= size][0] - size
            if leave < self.reach:
                out[entry, leave] = 0
        return out


@lru_cache(maxsize=2)
def coder(model: bytes) -> Coder:
    return Coder(model)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product; associative."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """State at each border of a text, from its start (state 0) to its end."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0, -np.inf)[None, :]]
    for matrix in matrices:
        reached.append(combine(reached[-1], matrix))
    states = [int(reached[-1][0].argmax())]
    for before, matrix in zip(reached[-2::-1], matrices[::-1]):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _encode_whole(model: bytes, texts: pa.Array) -> pa.Array:
    lead = coder(model).lead
    parts = [coder(model).encode([text and lead + text for text in texts[a:b].fill_null("").to_pylist()])
             for a, b in slices(flat(texts)[1], 1 << 20)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _cut(giants: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """The chunks (row, doc_id, text_hash, k, size, last, part) of each text, each with a margin of the next one.

    ``row`` is new for every input row, so repeated and null ids stay apart.
    """
    schema = T.StructType([T.StructField("row", T.StringType()), *giants.schema.fields[:2],
                           *(T.StructField(c, t) for c, t in (("k", T.LongType()), ("size", T.LongType()), ("last", T.BooleanType()),
                                                              ("part", T.StringType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row, text = uuid.uuid4().hex, coder(model).lead + batch.column(2)[at].as_py()
                n = max(1, -(-len(text) // chunk))
                for part in (range(k, min(n, k + 16)) for k in range(0, n, 16)):
                    own = batch.slice(at, 1).take(pa.array([0] * len(part)))
                    columns = [pa.array([row] * len(part)), own.column(0), own.column(1), pa.array(part, pa.int64()),
                               pa.array([min(chunk, len(text) - k * chunk) for k in part], pa.int64()), pa.array([k == n - 1 for k in part]),
                               pa.array([text[k * chunk : (k + 1) * chunk + MARGIN] for k in part], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    # written once: a second run of the same rows would name them anew
    return sinks.write_and_read(giants.mapInArrow(run, schema), run_dir(giants.sparkSession, "text-chunks"))


def _encode_giants(giants: DataFrame, model: bytes, chunk: int) -> DataFrame:
    def matrix(part: pa.Array, size: pa.Array, last: pa.Array) -> pa.Array:
        found = (coder(model).transfer(*row) for row in zip(part.to_pylist(), size.to_pylist(), last.to_pylist()))
        return pa.array([None if m is None else m.tobytes() for m in found], pa.binary())

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("k")
        reach = coder(model).reach
        if group["matrix"].isna().any():
            return group[["row", "k"]].assign(entry=-1, leave=-1)
        states = boundary_states([np.frombuffer(m, np.float32).reshape(reach, reach) for m in group["matrix"]])
        return group[["row", "k"]].assign(entry=states[:-1], leave=states[1:])

    def encode(part: pa.Array, size: pa.Array, entry: pa.Array, leave: pa.Array) -> pa.Array:
        rows = zip(part.to_pylist(), size.to_pylist(), entry.to_pylist(), leave.to_pylist())
        return coder(model).encode([text[i : n + j] for text, n, i, j in rows])

    def in_order(value: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("k", value))), lambda x: x[value])

    chunks = _cut(giants, model, chunk)
    moves = append_column(chunks.select("row", "k", "part", "size", "last"), ["part", "size", "last"], "matrix", T.BinaryType(), matrix, keep=False)
    known = chunks.join(moves.groupBy("row").applyInPandas(scan, "row string, k long, entry long, leave long"), ["row", "k"])
    owner = [F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash")]
    coded = append_column(known.where("entry >= 0"), ["part", "size", "entry", "leave"], "ids", IDS, encode, keep=False)
    joined = coded.groupBy("row").agg(*owner, F.flatten(in_order("ids")).alias("ids")).drop("row")
    uncut = known.where("entry < 0").withColumn("part", F.substring("part", F.lit(1), F.col("size")))
    uncut = uncut.groupBy("row").agg(*owner, F.array_join(in_order("part"), "").alias("text")).drop("row")
    whole = append_column(uncut, ["text"], "ids", IDS, lambda texts: coder(model).encode(texts.to_pylist()), keep=False)
    return joined.unionByName(whole)


def encode(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, text_hash, ids), one row for each row of ``docs``, whatever its length.

    Null counts as empty, which has no ids. Ids may repeat or be null. A text with a run of over
    ``MARGIN`` characters that the model might join is encoded whole.
    """
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    short = append_column(texts.where(F.length("text") <= chunk), ["text"], "ids", IDS, lambda t: _encode_whole(model, t), keep=False)
    return short.unionByName(_encode_giants(texts.where(F.length("text") > chunk), model, chunk))


def decode(coded: DataFrame, model: bytes) -> DataFrame:
    """``coded`` with the ``text`` of its ``ids``."""
    def texts(ids: pa.Array) -> pa.Array:
        parts = []
        for k in range(0, len(ids), 256):
            part = ids[k : k + 256].fill_null([])
            offsets, values = part.offsets.to_pylist(), part.values.to_numpy()
            rows = [values[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
            parts.append(pa.array(coder(model).whole.decode(rows), pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return append_column(coded, ["ids"], "text", T.StringType(), texts)
