"""Whiten embeddings with a covariance made of variances only.

The covariance of two dimensions is half of what the variance of their sum
exceeds their own variances by.  So the table is asked for nothing but exact
sums of squares, one for each dimension and each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelfwatch.llm.sides import stored
from shelfwatch.llm.workers import prepare_workers

# Below this magnitude, squared sums of two values of 1000 rows fit 64 bits with room to spare.
SAFE = 1 << 24
LOW = (1 << 64) - 1


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """A float vector as whole numbers; null if it is null or holds a null, NaN or infinite entry."""
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array, centre: list[int]) -> np.ndarray:
    """Rows of exact integers less ``centre``: 64-bit ones, or Python's where those could overflow."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(centre))
    if np.abs(rows.astype(float)).max(initial=0) >= 1 << 62 or max(map(abs, centre)) >= 1 << 62:
        return rows.astype(object) - np.array(centre, dtype=object)
    rows = rows - np.array(centre, dtype=np.int64)
    return rows if np.abs(rows).max(initial=0) < SAFE else rows.astype(object)


def _squares(rows: np.ndarray) -> list:
    """Sums of squares of every dimension and, after each, of its sum with every later one."""
    found = []
    for k in range(rows.shape[1]):
        found += [(rows[:, k] ** 2).sum(), *((rows[:, k + 1:] + rows[:, k:k + 1]) ** 2).sum(axis=0)]
    return found


def _totals(vectors: DataFrame, measure: Callable[[pa.Array], list], exact: bool) -> list:
    """Add up the numbers that ``measure`` finds in each batch, in tasks first and then by position."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list = []
        for batch in batches:
            if batch.num_rows:
                found = [int(x) if exact else float(x) for x in measure(batch.column(0))]
                sums = [a + b for a, b in zip(sums, found)] if sums else found
        if sums:
            # Exact numbers travel in two halves, as squares of large values outgrow any decimal type.
            values = [Decimal(half) for x in sums for half in (x >> 64, x & LOW)] if exact else sums
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, kind)], ["at", "total"])

    parts = vectors.mapInArrow(tasks, f"at int, total {'decimal(38,0)' if exact else 'double'}")
    totals = [row["total"] for row in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]
    return [(int(high) << 64) + int(low) for high, low in zip(totals[::2], totals[1::2])] if exact else totals


def covariance(sums: list[int], squares: list[int], n: int) -> np.ndarray:
    """The covariance matrix, divisor ``n``, of whole numbers with these sums and ``_squares``; each entry rounded once."""
    size, values = len(sums), iter(squares)
    spread, result = {}, np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):  # n times n times the variance of dimension i, or of the sum of i and j
            spread[i, j] = n * next(values) - (sums[i] if i == j else sums[i] + sums[j]) ** 2
    for (i, j), both in spread.items():
        cross = Fraction(both, n * n) if i == j else Fraction(both - spread[i, i] - spread[j, j], 2 * n * n)
        result[i, j] = result[j, i] = float(cross)
    return result


def whiten(vectors: DataFrame, column: str, most: int = 32) -> DataFrame:
    """Project integer vectors on up to ``most`` principal components, each scaled to variance 1.

    Returns ``row`` (a struct of all input columns), ``whitened`` (an array,
    the component of the largest variance first), ``explained`` (each one's
    share of the total variance), ``n`` (vectors used), ``deviation`` (n times n
    times the vector's squared distance from the mean, exact; null beyond 64
    bits) and ``identity_error``, by how much the covariance of ``whitened``
    misses the identity matrix at most, measured on the result.

    Only sums reach the driver: as many as there are pairs of dimensions.
    Null vectors, and those holding a null, are left out, as are those whose
    length is not the most frequent one (ties: the longer).  Components without
    variance are left out; if none has any, as with one vector or equal ones,
    ``whitened`` is empty.  Repeated rows count as often as they occur.  An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    given = vectors.select(F.col(column).cast("array<bigint>").alias("vector"), F.struct(*vectors.columns).alias("row"))
    given = given.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull()) & (F.size("vector") > 0))
    lengths = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = lengths or (1, 0)
    given = given.where(F.size("vector") == size)

    nowhere = [0] * size
    sums = _totals(given.select("vector"), lambda v: _matrix(v, nowhere).sum(axis=0), exact=True) or nowhere
    # Whole numbers near the mean keep the squares small; what is left of the mean is taken off exactly.
    centre = [round(Fraction(total, max(n, 1))) for total in sums]
    left = [total - n * middle for total, middle in zip(sums, centre)]
    squares = _totals(given.select("vector"), lambda v: _squares(_matrix(v, centre)), exact=True)
    matrix = covariance(left, squares, n) if n else np.zeros((size, size))
    variances, directions = np.linalg.eigh(matrix)
    falling = [k for k in np.argsort(-variances) if variances[k] > variances.max() * size * np.finfo(float).eps][:most]
    scaled = directions[:, falling] / np.sqrt(variances[falling])
    rest = np.array(left, dtype=float) / max(n, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0), centre)
            near = (rows.astype(float) - rest) @ scaled
            far = [sum((n * x - y) ** 2 for x, y in zip(row, left)) for row in rows.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(near), pa.list_(pa.float64())), pa.array([x if x < 1 << 63 else None for x in far], pa.int64())],
                ["row", "whitened", "deviation"])

    schema = StructType([given.schema["row"], StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])
    result = stored(given.mapInArrow(project, schema), "whitened")
    kept = len(falling)

    def products(column: pa.Array) -> list:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), kept)
        return [*rows.sum(axis=0), *(rows.T @ rows).ravel()]

    found = np.array(_totals(result.select("whitened"), products, exact=False) if kept else []) / max(n, 1)
    error = np.abs(found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept]) - np.eye(kept)).max() if kept else 0.0
    shares = [float(x) for x in variances[falling] / np.trace(matrix)] if kept else []
    return result.select("row", "whitened", F.lit(shares).cast("array<double>").alias("explained"), F.lit(int(n)).cast("bigint").alias("n"),
                         "deviation", F.lit(float(error)).alias("identity_error"))
