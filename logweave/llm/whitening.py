"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Spark sums the covariance matrix; its leading eigenvalues are found by slicing the spectrum. The signs in
an LDL' factorization of V - s*I count the eigenvalues above s, so bisection closes in on the k-th one alone,
Rayleigh quotient iteration finishes it, and two more counts certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import ROWS_AT_ONCE
from logweave.session import materialize

PIVOT = (1 + 17**0.5) / 8  # bounds the growth of the factors for either size of pivot


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive part of the inertia of D in LDL'."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        column = np.abs(a[1:, 0])
        r = 1 + int(column.argmax()) if len(column) else 0
        most, size = (column[r - 1] if r else 0.0), 1
        if abs(a[0, 0]) < PIVOT * most:
            beside = float(np.abs(np.delete(a[r], r)).max())
            if abs(a[0, 0]) * beside < PIVOT * most**2:
                size = 1 if abs(a[r, r]) >= PIVOT * beside else 2
                place = size - 1
                a[[place, r]] = a[[r, place]]
                a[:, [place, r]] = a[:, [r, place]]
        if size == 2:  # such a block has one eigenvalue on either side
            above += 1
            a[2:, 2:] -= a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            above += int(a[0, 0] > 0)
            if a[0, 0]:
                a[1:, 1:] -= np.outer(a[1:, 0], a[0, 1:] / a[0, 0])
        a = a[size:, size:]
    return above


def refined(matrix: np.ndarray, shift: float, found: np.ndarray, steps: int) -> tuple[float, np.ndarray]:
    """An eigenpair near `shift`, orthogonal to the columns of `found`, by Rayleigh quotient iteration."""
    n = len(matrix)
    x = np.random.default_rng(found.shape[1]).standard_normal(n)
    value = shift
    scale = max(float(np.abs(matrix).max()), np.finfo(float).tiny)
    for step in range(steps):
        x = x - found @ (found.T @ x)
        x = x / np.linalg.norm(x)
        if step > 2:  # the first steps keep the shift, so that the nearest eigenvalue prevails
            value = float(x @ matrix @ x)
            if np.linalg.norm(matrix @ x - value * x) <= 4 * n * np.finfo(float).eps * scale:
                break
        off = np.finfo(float).eps * scale
        try:
            x = np.linalg.solve(matrix - (value + off) * np.eye(n), x)
        except np.linalg.LinAlgError:  # this shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (value + 3 * off) * np.eye(n), x)
    x = x - found @ (found.T @ x)
    x = x / np.linalg.norm(x)
    return float(x @ matrix @ x), x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance (to rounding) are left out, so there may be fewer. Of equal eigenvalues any
    orthogonal eigenvectors are taken.
    """
    n = len(matrix)
    values, vectors = [], np.zeros((n, 0))
    top = float(np.abs(matrix).sum(1).max()) if n else 0.0  # no eigenvalue is larger
    rounding = 16 * max(n, 1) * np.finfo(float).eps * top
    for number in range(1, min(k, n) + 1):
        if eigenvalues_above(matrix, rounding) < number:
            break
        low, high = 0.0, top + rounding
        above_low, above_high = n, 0
        while True:
            if above_low - above_high == 1 or high - low <= rounding:
                value, vector = refined(matrix, (low + high) / 2, vectors, steps=40)
                if eigenvalues_above(matrix, value + rounding) < number <= eigenvalues_above(matrix, value - rounding):
                    break
                if high - low <= rounding:
                    raise ArithmeticError(f"eigenvalue {number} could not be separated")
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def rows_of(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors, which have equal lengths, as rows of a matrix."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(start, ROWS_AT_ONCE)
        yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the integer vectors `x`, centred before they are multiplied; of their projections `onto` axes if given."""
    size = len(mean) if onto is None else onto.shape[1]

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in rows_of(batch, 0):
                centred = x - mean
                projected = centred if onto is None else centred @ onto
                total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    parts = vectors.select("x").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    made = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        made[r["i"], r["j"]] = r["v"]
    return (made + made.T) / 2 / n


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, x): vectors as whole numbers floor(scale * component), without those that hold no finite number somewhere."""
    vector = rows[vector_col].cast("array<double>")
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(vector.isNotNull() & ~bad & (F.size(vector) > 0)).select(
        rows[id_col].alias("id"), F.transform(vector, lambda c: F.floor(c * scale)).alias("x"))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per usable row of `embeddings` and leading component: its `whitened` coordinate, with variance 1.

    Vectors are taken as whole numbers floor(scale * component). Mean and covariance come from each
    distinct vector once, so copies don't pull the axes. `n` is their number, `deviation` the exact
    squared distance from the mean, times n squared (null if beyond 64 bits); `explained` is the component's
    share of the variance and `identity_error` how far the measured covariance of all whitened
    coordinates is from the identity. Rows whose vector is null, empty, or holds null or non-finite
    components are left out, and so are those of another length than most have. Without variance there are no
    components and no rows.
    """
    stored = materialize(usable_vectors(embeddings, id_col, vector_col, scale), "whole-vectors")
    lengths = stored.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    d = lengths["d"] if lengths else 0
    stored = stored.where(F.size("x") == d)
    fitted = materialize(stored.select("x").distinct(), "distinct-vectors")

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(d, np.int64), 0
        for batch in batches:
            for _, x in rows_of(batch, 0):
                total, rows = total + x.sum(0), rows + len(x)
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["n", "s"])

    parts = fitted.mapInArrow(sums, "n long, s array<long>")
    n = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    by_dimension = parts.select(F.posexplode("s").alias("j", "s")).groupBy("j").agg(F.sum("s").alias("s")).orderBy("j").collect()
    total = np.array([r["s"] for r in by_dimension], np.int64)
    mean = total / max(n, 1)
    matrix = covariance(fitted, n, mean) if n else np.zeros((0, 0))
    values, axes = leading_components(matrix, components)
    scaled = axes / np.sqrt(values)
    k = len(values)
    error = float(np.abs(covariance(fitted, n, mean, scaled) - np.eye(k)).max()) if k else 0.0
    explained = values / np.trace(matrix) if k else values

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in rows_of(batch, 1):
                off = n * x - total
                fits = (off.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                rows = len(x)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)), pa.array(np.repeat((off * off).sum(1), k), mask=np.repeat(~fits, k)),
                    pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
                ], names)

    kind = stored.schema["id"].dataType.simpleString()
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return stored.mapInArrow(project, schema).withColumnRenamed("id", id_col)
