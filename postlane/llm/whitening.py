"""Whitening of embeddings along the leading components of their covariance.

The spectrum of the covariance is sliced: the factorisation L D Lᵀ of the matrix shifted by s
has as many positive pivots as there are eigenvalues above s.  Halving an interval by such
counts isolates the eigenvalue with a given number; Rayleigh quotient iteration then
converges to it cubically, and two more counts, just below and just above the result,
certify that it has that number.

Spark does all work on the vectors.  The driver holds one matrix of dimension by dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import written

#: Entries are rounded down to multiples of 1 / SCALE, so that sums over all vectors are exact.
SCALE = 256
#: A diagonal pivot is taken when it is at least this share of the largest entry beside the diagonal.
PIVOT = (1 + 17 ** 0.5) / 8
EPS = np.finfo(float).eps


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of L D Lᵀ.

    A pivot is one diagonal entry, or a block of two rows that has one eigenvalue of each sign.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        i, (r, s) = int(diagonal.argmax()), divmod(int(size.argmax()), len(rest))
        if diagonal[i] >= PIVOT * size[r, s]:
            if diagonal[i] == 0:
                break
            pivot, positive = [i], rest[i, i] > 0
        else:
            pivot, positive = [r, s], True
        left = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        count += int(positive)
    return count


def nearest_pair(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue near `shift` and its unit vector, by Rayleigh quotient iteration at right angles to `found`."""
    def step(vector: np.ndarray, at: float) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (at + EPS * np.abs(matrix).max()) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(0).standard_normal(len(matrix))
    for _ in range(3):
        vector = step(vector, shift)
    value, off = vector @ matrix @ vector, np.inf
    while (now := np.linalg.norm(matrix @ vector - value * vector)) < off:
        best, off = (value, vector), now
        vector = step(vector, value)
        value = vector @ matrix @ vector
    return best


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest positive eigenvalues, falling, and their unit vectors as columns.

    Fewer are returned where the matrix has fewer that differ from zero by more than rounding.
    Of equal eigenvalues any vectors at right angles are taken.
    """
    bound = np.abs(matrix).sum(axis=1).max(initial=0.0)
    slack = 16 * EPS * max(len(matrix), 4) * bound
    values, vectors = [], np.empty((len(matrix), 0))
    for number in range(1, min(wanted, above(matrix, slack)) + 1):
        low, high = slack, bound * (1 + 4 * EPS) + slack
        at_low, at_high = above(matrix, low), 0
        while True:
            if (at_low, at_high) == (number, number - 1) or high - low <= slack:
                value, vector = nearest_pair(matrix, (low + high) / 2, vectors)
                if above(matrix, value - slack) >= number > above(matrix, value + slack):
                    break
            middle = (low + high) / 2
            if not low < middle < high:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            if (count := above(matrix, middle)) >= number:
                low, at_low = middle, count
            else:
                high, at_high = middle, count
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length that occurs, as a matrix, and the rows that hold them."""
    lengths = np.asarray(column.value_lengths())
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        yield np.asarray(column.take(pa.array(rows)).flatten()).reshape(-1, size), rows


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum of `measure` over all matrices of vectors of one length, for each length.

    Every task adds up its own vectors; Spark sums the entries of the tasks.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for matrix, _ in _by_length(batch.column(0)):
                size = matrix.shape[1]
                sums[size] = sums.get(size, 0) + measure(matrix)
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size, np.int32)), pa.array(
                np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["size", "at", "amount"])

    parts = vectors.select("x").mapInArrow(add_up, f"size int, at int, amount {kind}")
    rows = parts.groupBy("size", "at").agg(F.sum("amount").alias("amount")).collect()
    found: dict[int, dict[int, float]] = {}
    for r in rows:
        found.setdefault(r["size"], {})[r["at"]] = r["amount"]
    return {size: np.array([entries[i] for i in range(len(entries))]) for size, entries in found.items()}


def whitened(rows: DataFrame, id_col: str, vector_col: str, components: int = 4) -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to unit variance.

    Entries are first rounded down to multiples of 1 / SCALE and counted in that unit.  Mean and
    covariance are those of the distinct rounded vectors, so copies have no weight of their own.

    Returns a row for each vector and component (numbered from 1 by falling variance): the id,
    component, n (distinct vectors), deviation (squared distance from the mean times n², exact;
    null beyond 64 bits), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so
    are vectors of another length than most have.  Repeated rows each give their own result.
    Components without variance are left out; an empty table or one distinct vector gives
    no rows.  Other columns are not read.
    """
    finite = ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c) == F.lit(float("inf"))))
    exact = written(rows.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).filter(finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE)).alias("x")),
        "rounded-vectors")
    fit = written(exact.select("x").distinct(), "distinct-vectors")

    sums = _totals(fit, lambda m: np.append(m.sum(axis=0), len(m)), "long")
    size = max(sums, key=lambda s: (sums[s][-1], s), default=0)
    total, n = (sums[size][:-1], int(sums[size][-1])) if size else (np.empty(0, np.int64), 1)
    near, mean = np.round(total / n), total / n

    def second_moments(matrix: np.ndarray) -> np.ndarray:
        """Around the rounded mean: whole numbers, which doubles add exactly."""
        if matrix.shape[1] != size:
            return np.zeros((0, 0))
        centred = matrix - near
        return centred.T @ centred

    moments = _totals(fit, second_moments, "double").get(size, np.empty(0)).reshape(size, size)
    covariance = moments / n - np.outer(mean - near, mean - near)
    values, vectors = leading_pairs(covariance, components)
    directions = vectors / np.sqrt(values)

    def products(matrix: np.ndarray) -> np.ndarray:
        if matrix.shape[1] != size:
            return np.zeros((0, 0))
        white = (matrix - mean) @ directions
        return white.T @ white

    k = len(values)
    white_covariance = _totals(fit, products, "double").get(size, np.empty(0)).reshape(k, k) / n if k else np.empty((0, 0))
    error = float(np.abs(white_covariance - np.eye(k)).max(initial=0.0))
    explained = values / np.trace(covariance) if k else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix, at in _by_length(batch.column(1)):
                if matrix.shape[1] == size and k:
                    off = n * matrix - total
                    fits = ((n * matrix.astype(float) - total) ** 2).sum(axis=1) < 2.0 ** 63
                    deviation = pa.array((off * off).sum(axis=1), mask=~fits)
                    each = np.repeat(np.arange(len(at)), k)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(at[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(len(each), n)), deviation.take(pa.array(each)),
                        pa.array(((matrix - mean) @ directions).ravel()), pa.array(np.tile(explained, len(at))),
                        pa.array(np.full(len(each), error))],
                        [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return exact.mapInArrow(project, f"`{id_col}` {exact.schema['id'].dataType.simpleString()}, component int, n long, "
                                     "deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
