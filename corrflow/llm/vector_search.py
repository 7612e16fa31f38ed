"""Nearest neighbours by inner product, with one-bit codes of randomly rotated vectors.

A vector is turned by a random rotation and kept as the signs of its
components, one bit each, with two correction scalars. From these follows an
estimate of its inner product with any query, and a bound of the error. A
vector is compared exactly only if its upper bound reaches the k-th best lower
bound.

Queries and rows are both cut into blocks, and each pair of blocks is one
task's work, so nothing is broadcast and no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
# Standard errors within which an estimate is taken to be.
ERROR_WIDTH = 3.0

_INDEX = "vec_id long, vector array<float>, code binary, norm float, agreement float"


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0].astype(np.float32)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def usable_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of rows that can be compared: with an id, and a vector that isn't null, zero or holds null or non-finite numbers."""
    return (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                .filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
                .filter(F.exists("vector", lambda x: x != 0)))


def encode_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The index: every vector with its packed signs after rotation, its length, and how well the signs agree with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimensions)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _matrix(batch.column(1), dimensions)
            norm = np.linalg.norm(own.astype(np.float64), axis=1)
            turned = (own / norm[:, None]).astype(np.float32) @ turn
            codes = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm.astype(np.float32)),
                 pa.array(np.abs(turned).sum(axis=1) / np.sqrt(np.float32(dimensions)))], [c.split()[0] for c in _INDEX.split(", ")])

    return vectors.mapInArrow(run, _INDEX)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, signs: np.ndarray,
                 norm: np.ndarray, agreement: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` nearest of a block: query id, ids and exact inner products, best first, ties to smaller ids."""
    dimensions = queries.shape[1]
    per_unit = norm / (agreement * np.sqrt(np.float32(dimensions)))
    spread = norm * np.sqrt(np.maximum(1 - agreement ** 2, 0)) / agreement / np.sqrt(max(dimensions - 1, 1)) * ERROR_WIDTH
    turned = queries @ rotation(dimensions)
    lengths = np.linalg.norm(queries, axis=1)
    exact = vectors.astype(np.float64)
    for at in range(0, len(queries), 256):
        estimates = turned[at:at + 256] @ signs.T * per_unit
        for estimate, query_id, query, length in zip(estimates, query_ids[at:at + 256], queries[at:at + 256], lengths[at:at + 256]):
            own = ids != query_id
            error = spread * length + 1e-5 * norm * length
            lower = np.where(own, estimate - error, -np.inf)
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            chosen = np.flatnonzero(own & (estimate + error >= least))
            score = (exact[chosen] * query.astype(np.float64)).sum(axis=1)
            best = np.lexsort((ids[chosen], -score))[:k]
            yield query_id, ids[chosen[best]], score[best]


def _distinct(table: pa.Table) -> pa.Table:
    """One row for each id: that of the least vector."""
    order = np.lexsort((*_matrix(table["vector"].combine_chunks(), len(table["vector"][0])).T[::-1], table["vec_id"].to_numpy()))
    ids = table["vec_id"].to_numpy()[order]
    return table.take(pa.array(order[np.concatenate([[True], ids[1:] != ids[:-1]])]))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows nearest to each row that ``is_query`` selects by ``vec_id``.

    ``score`` is the inner product of the original vectors in double
    precision; equal scores rank by id. A query isn't its own neighbour. Rows
    without an id or with a vector that can't be compared take no part, nor do
    vectors of another length than most. Rows repeated under one id count once.
    Other columns are ignored.
    """
    vectors = usable_vectors(rows, vec_id, vector)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions, n = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    row_blocks, query_blocks = n // ROWS_PER_BLOCK + 1, n // QUERIES_PER_BLOCK // 8 + 1
    index = encode_vectors(vectors.filter(F.size("vector") == dimensions), dimensions)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = index.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    queries = (vectors.filter((F.size("vector") == dimensions) & is_query)
                      .withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks)))

    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and there.num_rows:
            asked, there = _distinct(asked), _distinct(there)
            codes = np.frombuffer(b"".join(there["code"].to_pylist()), np.uint8).reshape(there.num_rows, -1)
            signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
            found = list(search_block(asked["vec_id"].to_numpy(), _matrix(asked["vector"].combine_chunks(), dimensions), there["vec_id"].to_numpy(),
                                      _matrix(there["vector"].combine_chunks(), dimensions), signs, there["norm"].to_numpy(), there["agreement"].to_numpy(), k))

        def join(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
            return pa.array(np.concatenate(parts) if parts else [], kind)

        return pa.table({"query_id": join([np.full(len(i), q) for q, i, _ in found], pa.int64()), "vec_id": join([i for _, i, _ in found], pa.int64()),
                         "score": join([s for _, _, s in found], pa.float64())})

    near = (queries.groupBy("row_block", "query_block").cogroup(candidates.groupBy("row_block", "query_block"))
                   .applyInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
