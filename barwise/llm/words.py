"""Vectorised word spans and hashes over Arrow string columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions work on the UTF-8 bytes of a whole batch at once; a word,
line or window is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK = 1 << 20
PART = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n at least."""
    known = _powers.get(base)
    if known is not None and len(known) >= n:
        return known
    out = np.full(max(n, BLOCK + 1), base, np.uint64)
    out[0] = 1
    out = np.multiply.accumulate(out)
    if n <= 4 * BLOCK:
        _powers[base] = out
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or one longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def row_sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``mask`` over each row."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(mask, offsets[full], dtype=np.int64)
    return out


def spans(kept: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of true bytes; a run ends with its row."""
    n = len(kept)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = kept[:-1], kept[1:]
    starts = np.flatnonzero(kept & (~before | edge[:-1]))
    ends = np.flatnonzero(kept & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each span (in order, not overlapping); ``fold`` lower-cases A to Z."""
    table, out, at = _FOLDED if fold else _BYTE, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[to - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * powers(_BASE, size)[:size], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * powers(_INVERSE, size)[s] + (e - s).astype(np.uint64))
        at = to
    return out


def windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words within one row, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(out[first]), first


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, sorted by row and hash: (hashes, offsets of rows).

    Words are folded to lower case. A row with fewer words than ``size`` has its whole
    sequence as one shingle; a row without words has none.
    """
    starts, ends, rows = spans(~SPACE[data], offsets)
    words, n = hashes(data, starts, ends, fold=True), len(offsets) - 1
    found, first = windows(words, rows, size)
    owner = rows[first]
    count = np.bincount(rows, minlength=n)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        at = np.concatenate([[0], np.cumsum(count)])[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            whole[more] = mix(whole[more] * np.uint64(31) + words[at[more] + k])
        found, owner = np.concatenate([found, mix(whole + count[short].astype(np.uint64))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    at = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(at[:-1], at[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=n))]).astype(np.int64)


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front while a column has that name in any case."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def append_column(df: DataFrame, inputs: list[str], name: str, kind: T.DataType, compute: Callable[..., pa.Array],
                  keep: bool = True) -> DataFrame:
    """``df`` with one more column, computed from the Arrow arrays of ``inputs``, at most a few MB at a time.

    Without ``keep`` the input columns do not come back.
    """
    at = [df.columns.index(c) for c in inputs]
    stay = [i for i in range(len(df.columns)) if keep or i not in at]
    schema = T.StructType([*(df.schema.fields[i] for i in stay), T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * PART // max(batch.nbytes, 1))
            for part in (batch.slice(k, step) for k in range(0, len(batch), step)):
                columns = [*(part.column(i) for i in stay), compute(*(part.column(i) for i in at))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return df.mapInArrow(run, schema)
