"""License scan: find license notices inside documents.

Texts and templates are read as words of letters and digits in lower case. Overlapping windows of
a text get MinHash values, and a window that agrees with a template in some band retrieves it.
The template's word shingles are then looked up in the window: a match needs 80 % of them.

Templates have very different lengths, so windows come in tiers, each twice as long as the
longest template of its tier and moved by half of that. A full template then makes up at least a
quarter of the shingles of some window, and ``BANDS`` one-row bands miss it with a chance of
0.75 ** BANDS, below one in a thousand.

Templates of three or four words are one shingle of their own length, which is looked up at every
word of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.words import append_column, flat, fresh_name, hashes, mix, slices, spans, windows

SIZE = 5
LEAST = 3
PERCENT = 80
BANDS = 26

#: Notices as their licenses word them; versions and names of owners are left out.
TEMPLATES = {
    "mit": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-long": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use
copy modify merge publish distribute sublicense and or sell copies of the software""",
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0-long": """unless required by applicable law or agreed to in writing software distributed under the license is
distributed on an as is basis without warranties or conditions of any kind either express or implied""",
    "gpl": "this work is licensed under the gnu general public license version",
    "gpl-long": """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met""",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies""",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "all-rights-reserved": "all rights reserved",
}

WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and rows of all words, and their byte spans."""
    starts, ends, rows = spans(WORD[data], offsets)
    return hashes(data, starts, ends, fold=True), rows, starts, ends


def _minima(found: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """(band, cut) smallest value of each band's hash between neighbouring ``cuts``."""
    return np.stack([np.minimum.reduceat(mix(found ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64)), cuts) for k in range(BANDS)])


def _merged(matches: list[tuple]) -> list[tuple]:
    """Matches in text order; of those of one template that overlap, as neighbouring windows do, the best."""
    best: list[tuple] = []
    for match in sorted(matches, key=lambda m: (m[0], m[2], -m[1])):
        if best and best[-1][0] == match[0] and match[2] < best[-1][3]:
            best[-1] = max(best[-1], match, key=lambda m: m[1])
        else:
            best.append(match)
    return sorted(best, key=lambda m: (m[2], m[0]))


class Templates:
    """Shingles, tier and MinHash values of each template; of short ones the size and hash."""

    def __init__(self, texts: dict[str, str]) -> None:
        words, rows, *_ = _words(*flat(pa.array(list(texts.values()), pa.string())))
        counts = dict(zip(texts, np.bincount(rows, minlength=len(texts)).tolist()))
        few = [name for name, count in counts.items() if count < LEAST]
        if few:
            raise ValueError(f"templates of fewer than {LEAST} words: {few}")
        sets = {name: np.unique(windows(words[rows == k], rows[rows == k], min(SIZE, counts[name]))[0]) for k, name in enumerate(texts)}
        self.short = [(name, count, sets[name][0]) for name, count in counts.items() if count < SIZE]
        self.names = [name for name, count in counts.items() if count >= SIZE]
        self.sets = [sets[name] for name in self.names]
        self.tier = np.array([1 << int(len(s) - 1).bit_length() for s in self.sets], np.int64)
        self.minima = [_minima(s, np.zeros(1, np.int64)) for s in self.sets]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Per row, the matches (template, shingles found, start and end byte) in text order."""
        out: list[list[tuple]] = [[] for _ in range(len(offsets) - 1)]
        words, owners, starts, ends = _words(data, offsets)
        for size in {size for _, size, _ in self.short}:
            found, first = windows(words, owners, size)
            for name, _, known in (t for t in self.short if t[1] == size):
                for at in first[found == known]:
                    row = owners[at]
                    out[row].append((name, 1.0, int(starts[at] - offsets[row]), int(ends[at + size - 1] - offsets[row])))
        found, first = windows(words, owners, SIZE)
        if not len(found):
            return [_merged(row) for row in out]
        rows = owners[first]
        edges = np.flatnonzero(np.diff(rows, prepend=-1))
        for tier in np.unique(self.tier):
            # pieces of one tier's length; a window is two pieces of one row
            place = np.arange(len(found)) - np.repeat(edges, np.diff(np.append(edges, len(found))))
            cuts = np.flatnonzero(place % tier == 0)
            minima, owner = _minima(found, cuts), rows[cuts]
            same = np.append(owner[1:] == owner[:-1], False)
            minima[:, same] = np.minimum(minima[:, same], np.roll(minima, -1, axis=1)[:, same])
            stops = np.append(cuts, len(found))
            for k in np.flatnonzero(self.tier == tier):
                for at in np.flatnonzero((minima == self.minima[k]).any(axis=0)):
                    low, high = stops[at], stops[at + 1 + same[at]]
                    self._verify(k, found, first, low, high, out[owner[at]], starts, ends, offsets[owner[at]])
        return [_merged(row) for row in out]

    def _verify(self, k: int, found: np.ndarray, first: np.ndarray, low: int, high: int, matches: list, starts: np.ndarray,
                ends: np.ndarray, row_start: int) -> None:
        hit = low + np.flatnonzero(np.isin(found[low:high], self.sets[k]))
        count = len(np.unique(found[hit]))
        if 100 * count >= PERCENT * len(self.sets[k]):
            matches.append((self.names[k], count / len(self.sets[k]), int(starts[first[hit[0]]] - row_start),
                            int(ends[first[hit[-1]] + SIZE - 1] - row_start)))


MATCHES = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("containment", T.DoubleType()),
    T.StructField("start_byte", T.LongType()), T.StructField("end_byte", T.LongType())]))


def scan(docs: DataFrame, templates: dict[str, str] | None = None) -> tuple[DataFrame, str]:
    """``docs`` with an array column of the license notices in ``text``, and that column's name.

    Each match has the template's name, the share of its shingles found, and the span in UTF-8 bytes.
    The array is empty for null and empty texts and texts without a notice. Repeated rows are
    scanned alike; other columns pass through. ``templates`` maps names to texts of three words or
    more and is a short list that every task holds.
    """
    known, name = Templates(templates or TEMPLATES), fresh_name(docs.columns, "licenses")
    kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())]))

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = flat(texts)
        rows = [row for a, b in slices(offsets) for row in known.find(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])]
        return pa.array([[dict(zip(["license", "containment", "start_byte", "end_byte"], m)) for m in row] for row in rows], kind)

    return append_column(docs, ["text"], name, MATCHES, compute), name


def report(docs: DataFrame) -> DataFrame:
    """One row per document and license: doc_id, license, how often it was found, and the best containment."""
    found, name = scan(docs)
    each = found.select("doc_id", F.explode(name).alias("m"))
    return each.groupBy("doc_id", "m.license").agg(F.count("*").alias("n_matches"), F.max("m.containment").alias("containment"))
