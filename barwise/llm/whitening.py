"""Whitening of embeddings with components from the exact characteristic polynomial.

Vectors become whole numbers, so one pass over them gives the covariance without rounding, as an
integer matrix. Its characteristic polynomial is found modulo many primes by reduction to Hessenberg
form, one prime a task, and put together by the Chinese remainder theorem. All its roots are real,
so the sign changes of its shifted coefficients count the roots above a point exactly; bisection
isolates the largest ones to many more digits than a double holds. Inverse iteration in equally
long decimals then gives the null space of the matrix less each root, repeated roots included.

Work beyond the two passes over the vectors depends on their length alone: it suits lengths up to a
few hundred.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.vectors import common_length, whole_numbers
from barwise.session import run_dir
from barwise.sources import sinks

#: Bits to which the largest roots are found, and decimal digits that inverse iteration works with.
ROOT_BITS, DIGITS = 192, 120
RESULT = "vec_id {id}, n long, deviation long, whitened array<double>"


@dataclass(frozen=True)
class Basis:
    """Vectors that were fitted, their sums, and per component its direction, eigenvalue and share of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in Python integers, without rounding."""
    out = np.zeros((x.shape[1], x.shape[1]), object)
    step = 2**53 // int(np.abs(x).max(initial=1)) ** 2
    if step == 0:
        return out + x.T.astype(object) @ x.astype(object)
    for part in (x[k : k + step].astype(np.float64) for k in range(0, len(x), step)):
        out += (part.T @ part).astype(np.int64)
    return out


def moments(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of usable vectors, their sums, and the sums of products of each two components."""
    upper = np.triu_indices(size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = whole_numbers(batch.column(0), size)[1]
            # products with a leading one are the count and the sums
            total += products(np.column_stack([np.ones(len(x), np.int64), x]))
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper].tolist(), pa.decimal128(38, 0))],
                                             names=["cell", "total"])

    cells = vectors.select("embedding").mapInArrow(run, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros((size + 1, size + 1), object)
    for row in cells.collect():
        i, j = upper[0][row["cell"]], upper[1][row["cell"]]
        out[i, j] = out[j, i] = int(row["total"])
    return out[0, 0], list(out[0, 1:]), out[1:, 1:]


def large_primes(bits: int) -> list[int]:
    """Primes below 2 ** 31, largest first, whose product has more than ``bits`` bits."""
    small = np.arange(2, 46_341)
    for k in range(2, 216):
        small = small[(small % k != 0) | (small == k)]
    found, at = [], 2**31 - 1
    while 30 * len(found) <= bits:
        if (at % small).all():
            found.append(at)
        at -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime``, constant first."""
    h, n = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, n - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        swap = [k + filled[0], k]
        h[[k, swap[0]]] = h[swap]
        h[:, [k, swap[0]]] = h[:, swap]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % prime).sum(axis=1)) % prime
    # the polynomial of each leading block follows from those of the smaller blocks
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        weights, below = [int(h[k, k])], 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            weights.append(below * int(h[i, k]) % prime)
        rest = (blocks[: k + 1] * np.array(weights[::-1])[:, None] % prime).sum(axis=0)
        blocks[k + 1] = (np.roll(blocks[k], 1) - rest) % prime
    return blocks[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of a positive semidefinite integer matrix's polynomial, constant first."""
    n, trace = len(matrix), int(matrix.trace())
    # a coefficient is at most (1 + trace / n) ** n, and has a sign
    primes = large_primes(n * (trace // n + 2).bit_length() + 1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "rest": [polynomial_modulo(matrix, primes[k]) for k in frame["id"]]})

    tasks = spark.range(0, len(primes), 1, min(len(primes), spark.sparkContext.defaultParallelism))
    rests = {row["id"]: row["rest"] for row in tasks.mapInPandas(run, "id long, rest array<long>").collect()}
    modulus = 1
    for prime in primes:
        modulus *= prime
    out = [0] * (n + 1)
    for k, prime in enumerate(primes):
        weight = modulus // prime * pow(modulus // prime, -1, prime)
        out = [total + weight * rest for total, rest in zip(out, rests[k])]
    return [(c + modulus // 2) % modulus - modulus // 2 for c in out]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial whose roots are all real are greater than ``at``, repeated ones included."""
    c = list(polynomial)
    for low in range(len(c) - 1):
        for k in range(len(c) - 2, low - 1, -1):
            c[k] += at * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, most: int) -> list[int]:
    """The ``count`` largest positive roots in falling order, each rounded up; none exceeds ``most``."""

    def value(at: int) -> int:
        out = 0
        for c in reversed(polynomial):
            out = out * at + c
        return out

    def single(low: int, high: int) -> int:
        sign = value(high)
        while sign and high - low > 1:
            middle = (low + high) // 2
            here = value(middle)
            if here == 0:
                return middle
            low, high = (middle, high) if (here > 0) != (sign > 0) else (low, middle)
        return high

    def within(low: int, high: int, over_low: int, over_high: int) -> list[int]:
        if over_high >= count or over_low == over_high:
            return []
        if over_low - over_high == 1:
            return [single(low, high)]
        if high - low == 1:
            return [high] * (over_low - over_high)
        middle = (low + high) // 2
        over = roots_above(polynomial, middle)
        return within(middle, high, over, over_high) + within(low, middle, over_low, over)

    return within(0, most, roots_above(polynomial, 0), 0)[:count]


def null_space(matrix: np.ndarray, size: int) -> np.ndarray:
    """``size`` orthonormal columns that an almost singular integer matrix takes to almost nothing."""
    n = len(matrix)
    with decimal.localcontext(prec=DIGITS, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX):
        as_decimals = np.vectorize(lambda x: decimal.Decimal(int(x)), otypes=[object])
        found = as_decimals(np.random.default_rng(1).integers(-99, 100, (n, size)))
        for _ in range(2):
            a = np.hstack([as_decimals(matrix), found])
            for k in range(n):
                best = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
                a[[k, best]] = a[[best, k]]
                a[k, k] = a[k, k] or decimal.Decimal(10) ** -DIGITS
                a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
            found = a[:, n:]
            for k in range(n - 1, -1, -1):
                found[k] = (found[k] - a[k, k + 1 : n] @ found[k + 1 :]) / a[k, k] if k < n - 1 else found[k] / a[k, k]
            for k in range(size):
                for _ in range(2):
                    found[:, k] -= found[:, :k] @ (found[:, k] @ found[:, :k]) if k else 0
                    found[:, k] /= (found[:, k] @ found[:, k]).sqrt()
        return found.astype(np.float64)


def fit(vectors: DataFrame, size: int, components: int) -> Basis:
    """The directions of most variance of the usable vectors, as many as ``components`` and the rank allow."""
    n, sums, squares = moments(vectors, size)
    matrix = n * squares - np.outer(np.array(sums, object), np.array(sums, object))  # n * n times the covariance
    trace = int(matrix.trace()) if size else 0
    if trace == 0:
        return Basis(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    spark = vectors.sparkSession
    shift = max(0, ROOT_BITS - trace.bit_length())
    exact = characteristic_polynomial(spark, matrix)
    roots = largest_roots([c << shift * (size - k) for k, c in enumerate(exact)], components, trace << shift)
    different = [(root, len(list(same))) for root, same in groupby(roots)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for k in (k for frame in frames for k in frame["id"]):
            root, many = different[k]
            found = null_space((matrix << shift) - root * np.eye(size, dtype=int).astype(object), many)
            yield pd.DataFrame({"id": [k], "directions": [found.T.ravel()]})

    tasks = spark.range(0, len(different), 1, len(different)).mapInPandas(run, "id long, directions array<double>")
    found = np.concatenate([row["directions"] for row in sorted(tasks.collect())]).reshape(-1, size)
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    share = lambda whole: np.array([root / whole for root in roots])
    return Basis(n, sums, found.T, share(n * n << shift), share(trace << shift))


def project(vectors: DataFrame, size: int, basis: Basis) -> DataFrame:
    """vec_id, n, deviation and whitened components of every usable vector."""
    n, sums = basis.n, np.array(basis.sums, object)
    scaled = basis.directions / np.sqrt(basis.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(1), size)
            most = n * int(np.abs(x).max(initial=0)) + max(map(abs, basis.sums))
            kind = np.int64 if size * most**2 < 2**63 else object
            away = n * x.astype(kind) - sums.astype(kind)
            squares = [s if s < 2**63 else None for s in (away * away).sum(axis=1).tolist()]
            white = (away / n).astype(np.float64) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([n] * len(x), pa.int64()),
                                              pa.array(squares, pa.int64()), lists], names=["vec_id", "n", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, RESULT.format(id=vectors.schema["vec_id"].dataType.simpleString()))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, embedding): vec_id, n, deviation, whitened, explained, identity_error.

    A row is usable if its vector has finite components only and the most common length. ``n`` rows
    are, and all of them are fitted. ``deviation`` is the sum over components of the squared
    difference between n times the component and the sum of all rows, null beyond a long. ``whitened``
    and ``explained`` list the components by falling variance; there are fewer than ``components`` if
    the vectors span less, and no rows at all if they do not differ. ``identity_error`` is the largest
    difference between the covariance of the whitened rows, as written, and the identity. Repeated and
    null ids give a row each; other columns are not read.
    """
    size = common_length(vectors)
    basis = fit(vectors, size, components)
    found = len(basis.eigenvalues)
    if not found:
        schema = RESULT.format(id=vectors.schema["vec_id"].dataType.simpleString()) + ", explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    rows = sinks.write_and_read(project(vectors, size, basis), run_dir(vectors.sparkSession, "whitened"))
    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = max(rows.agg(*errors).first())
    return rows.withColumns({"explained": F.array(*map(F.lit, basis.explained.tolist())), "identity_error": F.lit(error)})
