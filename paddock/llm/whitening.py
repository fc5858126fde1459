"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays spread over the executors.  Starting
from one direction v, the products Xv and X'u are formed in turn; each new direction is made
orthogonal to all earlier ones.  In these directions X is a small matrix with two diagonals,
whose singular values and vectors give the principal components of X and their deviations.

The driver holds a few vectors with one number per dimension.  The left directions have one
number per row of X and are never stored: each is X times a short vector, which is kept instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.stage import staged
from paddock.sources.tables import read_table

#: An entry c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those
    whose length is not the most frequent one (the greater of equally frequent ones).
    """
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall(entry, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = vectors.filter(F.coalesce(F.size("embedding") > 0, F.lit(False)) & finite)
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(F.size("embedding") == (length[0] if length else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(entry, lambda e: F.floor(e * SCALE) + OFFSET).alias("x"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many vectors to a row, so that each later pass reads plain numbers."""
    for batch in batches:
        if batch.num_rows:
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("vec_id"))
            x = batch.column("x").flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.large_binary()).cast(pa.binary())], ["ids", "x"])


def _matrices(batch: pa.RecordBatch, dimensions: int) -> Iterator[np.ndarray]:
    for value in batch.column("x"):
        yield np.frombuffer(value.as_buffer(), np.int64).reshape(-1, dimensions)


def _total(blocks: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the vectors ``measure(x)`` over all blocks, added up in Spark."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _matrices(batch, dimensions):
                part = measure(x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total), dtype=np.int32)), "value": pa.array(total)})

    sums = blocks.select("x").mapInArrow(task, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))])


@dataclass
class Directions:
    """Principal directions as columns, by falling variance, and the share of all variance that each explains."""

    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], dimensions: int, squares: float,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors (as columns).

    ``product(w)`` returns the squared length of Xw and the vector X'(Xw); ``squares`` is the sum of
    all squared entries of X.  Ends when the values have settled and what is left of ``squares``
    is too small to hold another value of their size; at the latest after one step per dimension.
    """
    start = np.random.default_rng(7)
    right, left, images = [], [], []  # unit vectors v; w with u = Xw; X'u
    diagonal, above = [], []
    tiny = 1e-13 * np.sqrt(squares)
    v, beta = np.zeros(dimensions), 0.0
    while True:
        if beta <= tiny:  # nothing new follows from the last direction: go on with any other
            beta, v = 0.0, start.standard_normal(dimensions)
            for _ in range(3):
                v -= sum((r * (r @ v) for r in right), np.zeros(dimensions))
                v /= np.linalg.norm(v)
        right.append(v)
        if diagonal:
            above.append(beta)
        w = v.copy()
        for _ in range(2):  # u = Xw made orthogonal to all earlier u
            for other, image in zip(left, images):
                w -= other * (image @ w)
        square, image = product(w)
        alpha = float(np.sqrt(square))
        rest = np.zeros(dimensions)
        if alpha > tiny:
            left.append(w / alpha)
            images.append(image / alpha)
            rest = images[-1].copy()
            for _ in range(2):
                for r in right:
                    rest -= r * (r @ rest)
        else:
            alpha = 0.0
        diagonal.append(alpha)
        beta = float(np.linalg.norm(rest))
        u, values, v_small = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        top = slice(0, min(wanted, len(values)))
        settled = len(values) >= wanted and (beta * np.abs(u[-1, top]) <= 1e-13 * values[0]).all()
        left_over = squares - float(np.square(diagonal).sum() + np.square(above).sum())
        if len(right) == dimensions or (settled and left_over < values[top][-1] ** 2 * (1 - 1e-6)):
            return values[top], np.column_stack(right) @ v_small[top].T
        if beta > tiny:
            v = rest / beta


def principal_directions(blocks: DataFrame, n: int, sums: np.ndarray, wanted: int) -> Directions:
    """The directions of greatest variance of the vectors in ``blocks``; those without any variance are left out."""
    mean, dimensions = sums / n, len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        return np.array([np.square(x - mean).sum()])

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(centred.T @ u, u @ u)

        total = _total(blocks, dimensions, both, "double")
        return total[-1], total[:-1]

    everything = float(_total(blocks, dimensions, squares, "double")[0])
    if everything == 0:
        return Directions(np.zeros((dimensions, 0)), np.zeros(0), np.zeros(0))
    values, vectors = bidiagonalise(product, dimensions, everything, min(wanted, dimensions))
    some = values > 1e-9 * values[0]
    variances = np.square(values[some]) / n
    return Directions(vectors[:, some], variances, variances * n / everything)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector (see :func:`whole_vectors`) on the first principal components, scaled to variance 1.

    Returns, per vector and component (from 1, by falling variance): vec_id, component, n (vectors
    used), deviation (sum of the squares of n * x - S, where S are the sums of all vectors; null if
    it exceeds a long), whitened, explained (share of all variance) and identity_error (the
    largest entry of the whitened covariance minus the identity).  Repeated rows and ids count as often
    as they occur; null ids stay null.  Without two different vectors the result is empty.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    whole = whole_vectors(vectors)
    blocks = staged(whole.mapInArrow(_packed, "ids array<long>, x binary"), "vector-blocks")
    n, size = blocks.agg(F.sum(F.size("ids")), F.sum(F.octet_length("x"))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = size // n // 8
    sums = _total(blocks, dimensions, lambda x: x.sum(0), "long")
    found = principal_directions(blocks, n, sums, components)
    mean, wanted = sums / n, len(found.variances)
    if not wanted:
        return vectors.sparkSession.createDataFrame([], schema)
    projection = found.vectors / np.sqrt(found.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ projection
        return np.concatenate([(y.T @ y).ravel(), y.sum(0)])

    total = _total(blocks, dimensions, moments, "double") / n
    covariance = total[:-wanted].reshape(wanted, wanted) - np.outer(total[-wanted:], total[-wanted:])
    error = float(np.abs(covariance - np.eye(wanted)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), _matrices(batch, dimensions)):
                rows = len(x)
                apart = n * x - sums
                too_large = np.square(apart.astype(float)).sum(1) > 9.2e18
                deviation = pa.array(np.square(apart).sum(1), mask=too_large)
                each = np.repeat(np.arange(rows), wanted)
                yield pa.record_batch({
                    "vec_id": ids.values.take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(len(each), n, np.int64)), "deviation": deviation.take(pa.array(each)),
                    "whitened": pa.array(((x - mean) @ projection).ravel()), "explained": pa.array(np.tile(found.explained, rows)),
                    "identity_error": pa.array(np.full(len(each), error))})

    return blocks.mapInArrow(project, schema)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))
