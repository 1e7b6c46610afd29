"""Whitening of embeddings with distributed block matrices.

Vectors are packed into blocks of rows, which Spark's BlockMatrix multiplies:
transposed with themselves they give the scatter matrix, whose eigenvectors are
found locally, and multiplied by the whitening matrix they give the projected
rows.  Only matrices of the size of one vector squared reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import stored

#: Vectors in a block.
ROWS = 1024
#: Blocks that a task holds at a time.
TOGETHER = 32
#: Vectors are rounded down to multiples of this.
STEP = 1 / 256


@dataclass
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with their ``sums`` (in steps),
    the whitening ``matrix`` (a column per component), each component's share
    of the variance, and how far the whitened covariance is from the identity."""

    n: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float


def in_steps(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) with a usable vector: vec_id and
    ``x``, its entries in whole steps.

    Vectors that are null or empty, hold a null or a non-finite entry, lack a
    vec_id or differ in length from most are left out.
    """
    entry = lambda c: F.floor(c.cast("double") / STEP)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select("vec_id", F.transform("embedding", entry).alias("x"))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("x") == (width["width"] if width else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def blocks(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (vec_id, x) packed into numbered blocks of up to ROWS: block,
    ids and x, as the bytes of 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)]
            ids = [part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes() for part in parts]
            yield pa.record_batch(
                {"ids": pa.array(ids, pa.binary()), "x": pa.array([_matrix(part.column(1)).tobytes() for part in parts], pa.binary())}
            )

    packed = stored(rows.select("vec_id", "x").mapInArrow(pack, "ids binary, x binary"), name)
    numbered = packed.rdd.zipWithIndex().map(lambda row: (row[1], row[0].ids, row[0].x))
    return stored(rows.sparkSession.createDataFrame(numbered, "block long, ids binary, x binary"), name)


def _centred(table: DataFrame, n: int, sums: list[int]) -> RDD:
    """(block, matrix) of the vectors less their mean, filled up with zeros."""
    mean = np.array(sums, np.float64) / n

    def centre(row) -> tuple[int, np.ndarray]:
        x = np.frombuffer(row.x, np.int64).reshape(-1, len(mean)) - mean
        return row.block, np.vstack([x, np.zeros((ROWS - len(x), len(mean)))])

    return table.select("block", "x").rdd.map(centre)


def _block_matrix(parts: RDD, rows: int, columns: int) -> BlockMatrix:
    """A BlockMatrix of ((row, column), matrix)."""
    return BlockMatrix(parts.mapValues(lambda m: DenseMatrix(*m.shape, m.ravel(order="F"))), rows, columns)


def scatter(parts: RDD, count: int, width: int) -> np.ndarray:
    """The sum over all ``count`` blocks of each one transposed times itself."""
    tall = _block_matrix(parts.map(lambda part: ((part[0], 0), part[1])), ROWS, width)
    # Python's multiply() cannot split the dimension that is summed over, and
    # would bring all blocks together in one task.
    splits = math.ceil(count / TOGETHER)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def project(parts: RDD, count: int, matrix: np.ndarray) -> RDD:
    """Every block times ``matrix``, as (block, matrix).

    The blocks lie in a square grid, with ``matrix`` once per column on the
    diagonal of the other factor: BlockMatrix would leave one tall column of
    blocks to few tasks.
    """
    side = math.ceil(math.sqrt(count))
    grid = _block_matrix(parts.map(lambda part: (divmod(part[0], side), part[1])), ROWS, matrix.shape[0])
    tasks = math.ceil(count / TOGETHER)
    diagonal = parts.context.parallelize(range(side), tasks).map(lambda i: ((i, i), matrix))
    product = grid.multiply(_block_matrix(diagonal, *matrix.shape))
    return product.blocks.map(lambda part: (part[0][0] * side + part[0][1], part[1].toArray()))


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """Learn to whiten from the distinct vectors of ``rows`` (column x), with
    the ``components`` of largest variance; None without any variance."""
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    first = distinct.first()
    if first is None:
        return None
    n, *sums = distinct.agg(F.count("x"), *[F.sum(F.get("x", F.lit(i))) for i in range(len(first.x))]).first()
    table = blocks(distinct.select(F.lit(0).alias("vec_id"), "x"), "distinct_blocks")
    parts, count = _centred(table, n, sums), table.count()
    covariance = scatter(parts, count, len(sums)) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    kept = values > values[0] * 1e-12
    if values[0] <= 0:
        return None
    matrix = vectors[:, kept] / np.sqrt(values[kept])
    whitened = scatter(project(parts, count, matrix), count, matrix.shape[1]) / n
    error = float(np.abs(whitened - np.eye(matrix.shape[1])).max())
    return Whitening(n, sums, matrix, (values[kept] / np.trace(covariance)).tolist(), error)


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Sum over dimensions of (n * x - sums) ** 2, exact while it fits 64 bits."""
    apart = n * x - sums
    if (apart.astype(np.float64) ** 2).sum(axis=1).max(initial=0) >= 2.0**63:
        raise OverflowError("a deviation exceeds 64 bits")
    return (apart * apart).sum(axis=1)


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each usable vector of ``vectors`` (vec_id, embedding; other columns are
    ignored) on the ``components`` of largest variance: a row per vector and
    component, as named in the returned schema.

    Mean and variance are those of the distinct vectors, so copies do not count.
    Repeated rows give rows each.  Components without variance are left out;
    without any there are no rows.  ``deviation`` is the squared distance from
    the mean in units of STEP / n.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    rows = stored(in_steps(vectors), "vectors_in_steps")
    fitted = fit(rows, components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    table = blocks(rows, "vector_blocks")
    projected = project(_centred(table, fitted.n, fitted.sums), table.count(), fitted.matrix)
    values = spark.createDataFrame(projected.map(lambda part: (part[0], part[1].tobytes())), "block long, whitened binary")
    sums, width = np.array(fitted.sums, np.int64), fitted.matrix.shape[1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, whitened in zip(*[batch.column(name).to_pylist() for name in ("ids", "x", "whitened")]):
                ids = np.frombuffer(ids, np.int64)
                deviation = _deviation(np.frombuffer(x, np.int64).reshape(len(ids), -1), fitted.n, sums)
                y = np.frombuffer(whitened).reshape(-1, width)[: len(ids)]
                size = len(ids) * width
                yield pa.record_batch(
                    {
                        "vec_id": np.repeat(ids, width),
                        "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(ids)),
                        "n": np.full(size, fitted.n),
                        "deviation": np.repeat(deviation, width),
                        "whitened": y.ravel(),
                        "explained": np.tile(fitted.explained, len(ids)),
                        "identity_error": np.full(size, fitted.identity_error),
                    }
                )

    return table.join(values, "block").mapInArrow(unpack, schema)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four components of largest variance."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components=4)
