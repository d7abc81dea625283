"""Statistics of whole documents for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from barwise.llm import words as W

REPEAT_WINDOW = 8

#: Counts that are exact by definition; the ratios that models learn from derive from them.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Ratios and shapes of a text, each defined for any text (0 where there is nothing to divide).
FEATURES = [
    "log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "upper_share",
    "digit_share", "punctuation_share", "bang_share", "letter_share", "accent_share", "log_lines", "words_per_line",
    "longest_word", "short_word_share", "long_word_share", "top_word_share", "sentence_words", "control_share",
]

SCHEMA = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), *(T.StructField(c, T.DoubleType()) for c in FEATURES)])


def _table(codes: bytes | list[int]) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(codes)] = True
    return out


SYMBOLS = _table(b"#*$%&|<>")
UPPER, LOWER, DIGIT = _table(range(65, 91)), _table(range(97, 123)), _table(range(48, 58))
PUNCTUATION, BANG, STOP = _table(b".,;:!?'\"()-"), _table(b"!?"), _table(b".!?")
CONTINUATION, LEAD, CONTROL = _table(range(0x80, 0xC0)), _table(range(0xC0, 0x100)), _table([*range(9), *range(14, 32), 127])


def repeated(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each hash occurs more than once in its row."""
    keys = found + W.mix(rows.astype(np.uint64) + np.uint64(1))
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def count_different(found: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, the number of different hashes, told apart by all their bits."""
    keys = found + W.mix(rows.astype(np.uint64) + np.uint64(1))
    return np.bincount(rows[np.unique(keys, return_index=True)[1]], minlength=n)


def distinct(found: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the number of different hashes and the count of the most frequent one, by 40 bits: for ratios only."""
    keys = np.sort((found >> np.uint64(24)) | (rows.astype(np.uint64) << np.uint64(40)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[first] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, np.diff(np.append(first, len(keys))))
    return np.bincount(owner, minlength=n), top


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All statistics of the texts in ``data``, one value per text."""
    n = len(offsets) - 1
    space = W.SPACE[data]
    starts, ends, rows = W.spans(~space, offsets)
    words = W.hashes(data, starts, ends)
    n_words = np.bincount(rows, minlength=n)
    total = lambda table: W.row_sums(table[data], offsets)
    word_chars = W.row_sums(~(space | CONTINUATION[data]), offsets)

    line_start, line_end, line_row = W.spans(data != 10, offsets)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, line_row = line_start[worded], line_end[worded], line_row[worded]
    lines = np.bincount(line_row, minlength=n)
    dup_lines = lines - count_different(W.hashes(data, line_start, line_end), line_row, n)

    found, first = W.windows(words, rows, REPEAT_WINDOW)
    again = first[repeated(found, rows[first])]
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(words) + 1)
    repeat_words = np.bincount(rows[np.cumsum(edges)[: len(words)] > 0], minlength=n)

    size = ends - starts
    different, top = distinct(words, rows, n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, rows, size)
    share = lambda part, whole: part / np.maximum(whole, 1)
    symbols = total(SYMBOLS)
    letters = total(UPPER) + total(LOWER) + total(LEAD)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "log_words": np.log1p(n_words), "word_length": share(word_chars, n_words), "symbol_share": share(symbols, word_chars),
        "dup_line_share": share(dup_lines, lines), "repeat_share": share(repeat_words, n_words),
        "distinct_share": share(different, n_words), "upper_share": share(total(UPPER), letters),
        "digit_share": share(total(DIGIT), word_chars), "punctuation_share": share(total(PUNCTUATION), word_chars),
        "bang_share": share(total(BANG), n_words), "letter_share": share(letters, word_chars),
        "accent_share": share(total(LEAD), word_chars), "log_lines": np.log1p(lines), "words_per_line": share(n_words, lines),
        "longest_word": np.minimum(longest, 1000), "short_word_share": share(np.bincount(rows[size <= 2], minlength=n), n_words),
        "long_word_share": share(np.bincount(rows[size > 12], minlength=n), n_words), "top_word_share": share(top, n_words),
        "sentence_words": share(n_words, total(STOP)), "control_share": share(total(CONTROL), word_chars),
    }


def compute(texts: pa.Array) -> pa.StructArray:
    """The statistics of each text as a struct (``SCHEMA``); null counts as empty."""
    data, offsets = W.flat(texts)
    parts = [measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.slices(offsets)]
    columns = []
    for field in SCHEMA.fields:
        kind = np.int64 if isinstance(field.dataType, T.LongType) else np.float64
        values = [p[field.name].astype(kind) for p in parts]
        columns.append(pa.array(np.concatenate(values) if values else np.zeros(0, kind)))
    return pa.StructArray.from_arrays(columns, names=SCHEMA.fieldNames())
