"""Nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes: signs after rotations that are learned so that
little is lost.  Codes are cut into short substrings, each with its own index.
A code within Hamming distance r of a query's has a substring within r divided
by their number, so probing every index that far finds all of them.  What is
found is ranked by the original vectors.

Vectors without clear clusters have their neighbours in a large part of all
buckets, so queries go to the vectors in blocks, each with its own index.  They
do so in rounds: the first one searches few vectors, each further one GROWTH
times as many.  By then a query has a bound, the score of the last neighbour it
would keep, and a block returns only what reaches it.  That is a fixed number
per query and round, however many vectors there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import stored

#: Most vectors that the codes are learned from.
SAMPLE = 10_000
#: Rotations, each of which gives a bit per dimension.
ROTATIONS = 2
#: Share of true neighbours in the sample that the search radius must reach.
REACH = 0.97
#: Vectors and queries that meet in one task.
BLOCK = 2048
QUERY_BLOCK = 4096
#: Vectors of the first round, about, and how much larger each further one is.
FIRST = 8192
GROWTH = 4

_BITS = np.array([[(a ^ b).bit_count() for b in range(256)] for a in range(256)], np.uint8)


@dataclass
class Codes:
    """Learned rotations, and the Hamming radius to search."""

    rotations: list[np.ndarray]
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([np.packbits(vectors @ r > 0, axis=1) for r in self.rotations])


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Rotations that bring ``sample`` close to its signs, and the radius that
    holds nearly all of the ``k`` nearest within the sample."""
    random = np.random.default_rng(0)
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    codes = Codes(rotations)
    coded, reached = codes.of(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        nearest = np.argsort(-(sample @ sample[i]))[: k + 1]
        reached.append(_distances(coded[nearest], coded[i]))
    codes.radius = int(np.quantile(np.concatenate(reached), REACH))
    return codes


class SubstringIndex:
    """Rows by the value of each byte of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.sizes = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code is at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self.codes), bool)
        share = radius // len(code)
        for value, rows, sizes in zip(code, self.rows, self.sizes):
            found[rows[np.repeat(_BITS[value] <= share, sizes)]] = True
        rows = np.flatnonzero(found)
        return rows[_distances(self.codes[rows], code) <= radius]


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other
    columns are ignored.  Every vector but the query's own is searched.
    ``score`` is the inner product in double precision; ties go to the smaller
    vec_id.  Vectors that are null, zero or empty, hold a null or a non-finite
    number or differ in length from most take no part; repeated rows count
    once.  With fewer than ``k`` others all are returned.
    """
    rows = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    )
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("embedding") == (width["width"] if width else 0)).distinct()
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["embedding"]
    codes = learn_codes(_matrix(sample), k) if len(sample) else Codes([])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            order = np.argsort(left["vec_id"].to_numpy())
            ids, base = left["vec_id"].to_numpy()[order], _matrix(left["embedding"])[order]
            queries = _matrix(right["embedding"])
            index = SubstringIndex(codes.of(base))
            bounds = right["bound"].to_pylist()
            for query_id, query, code, bound in zip(right["vec_id"].to_pylist(), queries, codes.of(queries), bounds):
                radius = codes.radius
                found = index.within(code, radius)
                while bound is None and len(found) <= min(k, len(ids) - 1):
                    radius += len(code)
                    found = index.within(code, radius)
                found = found[ids[found] != query_id]
                # Summed row by row, so that equal vectors score exactly alike.
                scores = (base[found] * query).sum(axis=1)
                if bound is not None:
                    found, scores = found[scores >= bound], scores[scores >= bound]
                best = np.argsort(-scores, kind="stable")[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[found[best]].tolist()
                out["score"] += scores[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    n, n_queries = rows.agg(F.count("vec_id"), F.count_if("is_query")).first()
    query_blocks = -(-n_queries // QUERY_BLOCK) or 1
    # Both sides' block numbers have one type, or they would hash apart.
    dealt = lambda count: F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(count)).cast("long")
    facing = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # A row's place among all, from 0 to 1, in an order of its own.
    place = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    rows = stored(rows.withColumn("place", place), "searched_vectors")
    queries = stored(rows.where("is_query").select("vec_id", "embedding"), "queries")
    best = None
    start, end = 0.0, min(1.0, FIRST / max(n, 1))
    while start < 1:
        blocks = math.ceil(n * (end - start) / BLOCK) or 1
        if best is None:
            asked = queries.withColumn("bound", F.lit(None).cast("double"))
        else:
            bound = F.when(F.count("score") == k, F.min("score")).alias("bound")
            asked = queries.join(best.groupBy(F.col("query_id").alias("vec_id")).agg(bound), "vec_id", "left")
        base = rows.where((F.col("place") >= start) & (F.col("place") < end))
        base = base.select("vec_id", "embedding", dealt(blocks).alias("block"), facing(query_blocks).alias("queries"))
        asked = asked.select("*", facing(blocks).alias("block"), dealt(query_blocks).alias("queries"))
        found = (
            base.groupBy("block", "queries")
            .cogroup(asked.groupBy("block", "queries"))
            .applyInArrow(search, "query_id long, vec_id long, score double")
        )
        if best is not None:
            found = found.unionAll(best.select(found.columns))
        best = stored(found.withColumn("rank", rank).where(F.col("rank") <= k), "nearest_so_far")
        start, end = end, min(1.0, end * GROWTH)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
