"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. Each pass over them sums up
their Gram matrix, whose Cholesky factor R orthogonalises the rows by a
triangular solve. A small shift keeps the first factor sound even where
columns nearly depend on each other; two further passes remove what the shift
and rounding left. The product of the factors is the R of the whole matrix, and
its singular values and vectors are the deviations and directions that
whitening needs. Unlike a decomposition of the covariance itself, this doesn't
square the condition of the data.

Only sums of the size of the dimension squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import table

PASSES = 3
# Directions whose variance is below this share of the largest hold rounding only.
NO_VARIANCE = 1e-20
_LARGEST = 2.0**33


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """The vector as long integers, ``floor(scale * c) + offset``.

    Null if the vector is null or holds a null, an infinite or no number, or
    one beyond 2**33 either way.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up the matrix that ``part`` makes of each batch of vectors ``x``."""

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch.column("x")))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "cells": list(total)})

    def added(group: pa.Table) -> pa.Table:
        cells = _matrix(group["cells"].combine_chunks()).sum(0)
        return pa.table({"line": group["line"][:1], "cells": pa.array([cells])})

    schema = f"line int, cells array<{kind}>"
    found = rows.select("x").mapInArrow(parts, schema).groupBy("line").applyInArrow(added, schema)
    return np.array([r.cells for r in found.orderBy("line").collect()])


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` found: ``n`` vectors, their sums, and the directions by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    # The whole part of the mean is taken off exactly, before anything is rounded.
    whole = sums // n
    return (x - whole) - (sums - n * whole) / n


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all vectors ``x`` of long integers, which have one length; None if there is no row.

    Directions without variance are left out, so there may be fewer than
    ``components``.
    """
    sums = _total(rows, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "long")
    if not len(sums) or not sums.shape[1]:
        return None
    sums, n = sums[0], int(sums[1][0])
    width, factors = len(sums), []

    def gram(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums)
        for r in factors:
            q = np.linalg.solve(r.T, q.T).T
        return q.T @ q

    whole = np.eye(width)
    for k in range(PASSES):
        g = _total(rows, gram)
        size = np.linalg.norm(g, 2)
        if not size:
            return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
        terms = 11 * (n * width + width * (width + 1)) if k == 0 else width
        factors.append(np.linalg.cholesky(g + np.eye(width) * terms * np.finfo(float).eps / 2 * size).T)
        whole = factors[-1] @ whole
    _, deviations, directions = np.linalg.svd(whole)
    variances = deviations**2 / n
    kept = min(components, int((variances > NO_VARIANCE * variances[0]).sum()))
    return Whitening(n, sums, directions[:kept], variances[:kept], float(variances.sum()))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Per row ``(vec_id, x)``: ``deviation``, the exact sum of squares of n times the centred vector, and ``whitened``.

    ``deviation`` is null where it exceeds a long integer.
    """
    whole = model.sums // model.n
    rest = model.sums - model.n * whole

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            about = ((model.n * (x - whole).astype(float) - rest) ** 2).sum(1)
            exact = ((model.n * (x - whole) - rest) ** 2).sum(1)
            columns = [batch.column("vec_id"), pa.array(exact, mask=about > 9.2e18), pa.array(list(model.whitened(x)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector as long integers ``x``; without vectors that :func:`whole_numbers` can't take.

    Vectors of another length than most have no place in the matrix and are left out too.
    """
    rows = embeddings.select("vec_id", whole_numbers(F.col(vector)).alias("x")).where("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    return rows.where(F.size("x") == (lengths.collect() or [[0]])[0][0])


def embedding_whitening(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding's whitened components, with how well the whitening came out.

    ``explained`` is a component's share of all variance. ``identity_error``
    is the largest difference between the covariance of the whitened vectors
    and the identity. A table without usable vectors gives no rows, and
    components without variance have none.
    """
    rows = usable_vectors(table(spark, folder, "embeddings"))
    model = fit_whitening(rows, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)

    def covariance(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return w.T @ w / model.n

    error = float(np.abs(_total(rows, covariance) - np.eye(len(model.variances))).max())
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
