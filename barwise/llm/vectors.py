"""Embedding columns as whole numbers, so that sums over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Larger components count as this much; a double holds all whole numbers up to it.
LARGEST = 2.0**53


def common_length(vectors: DataFrame) -> int:
    """The length that most vectors of ``embedding`` have, the greater one on a tie; 0 without vectors."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().where("size > 0")
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold ``size`` finite numbers, and those numbers times ``SCALE``, rounded down."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy() == size)
    values = pc.cast(column.take(pa.array(rows)).flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(values[finite] * SCALE).clip(-LARGEST, LARGEST).astype(np.int64)
