"""Exact top-k search by inner product with multi-resolution bounds.

Vectors are cut into segments, first few and then more.  The means and
deviations of two vectors' segments bound their inner product from above, so
most candidates are ruled out from a few numbers each, coarse to fine, and
exact products are computed for the survivors alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments per vector at each resolution, and candidates compared at a time.
RESOLUTIONS, BATCH = (4, 16), 4096
#: Queries that a task holds at a time; more queries take several passes.
QUERY_BLOCK = 8192
#: Components are scaled to integers by this factor.
SCALE = 256


def integers(column: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Usable rows by length: length to (rows, integer vectors)."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten()
    numbers = values.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.append(0, np.where(column.is_valid().to_numpy(zero_copy_only=False), lengths, 0)))
    out = {}
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero((np.diff(starts) == length))
        vectors = np.floor(SCALE * numbers[starts[rows][:, None] + np.arange(length)])
        fine = np.isfinite(vectors).all(axis=1)
        if fine.any():
            out[int(length)] = rows[fine], vectors[fine]
    return out


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Root-weighted mean and deviation of each segment, side by side: the
    inner product of two vectors is at most that of their statistics."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    sizes = np.diff(edges)
    total = np.add.reduceat(vectors, edges[:-1], axis=1)
    square = np.add.reduceat(vectors**2, edges[:-1], axis=1)
    return np.concatenate([total / np.sqrt(sizes), np.sqrt(np.maximum(square - total**2 / sizes, 0))], axis=1)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows."""
    largest = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[-1]
    if largest < 2**53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    return np.array([sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries, vectors)], dtype=object).clip(-(2**63), 2**63 - 1).astype(np.int64)


class Best:
    """The k best candidates so far of each query: higher score first, then smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [statistics(vectors, n) for n in RESOLUTIONS]
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.floor = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the candidates that can still be among a query's best."""
        bound = self.statistics[0] @ statistics(vectors, RESOLUTIONS[0]).T
        slack = 1e-9 * np.abs(bound).max(initial=0) + 1
        query, at = np.nonzero(bound + slack >= self.floor[:, None])
        for own, segments in zip(self.statistics[1:], RESOLUTIONS[1:]):
            other = statistics(vectors, segments)
            near = np.concatenate([np.einsum("ij,ij->i", own[query[i:i + 65536]], other[at[i:i + 65536]]) for i in range(0, len(query), 65536)] or [np.zeros(0)])
            kept = near + slack >= self.floor[query]
            query, at = query[kept], at[kept]
        apart = self.ids[query] != ids[at]
        query, at = query[apart], at[apart]
        score = [products(self.vectors[query[i:i + 65536]], vectors[at[i:i + 65536]]) for i in range(0, len(query), 65536)]
        query, found, score = np.append(self.query, query), np.append(self.id, ids[at]), np.concatenate([self.score, *score])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], found[kept], score[kept]
        full = rank[kept] == self.k - 1
        self.floor[self.query[full]] = self.score[full]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates of highest inner product for each query, both tables
    with vec_id and embedding (a list of numbers, taken as floor(256 x)).

    Returns query_id, rank (from 1), vec_id and score; a query is never its
    own result, ties go to the smaller vec_id, and all candidates are returned
    if there are fewer than k.  Null ids and vectors that are null, empty or
    hold null or non-finite components take no part; vectors are compared with
    those of their own length.  Queries are broadcast in blocks of bounded size."""
    queries = queries.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        part = best_of_tasks(vectors, table, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of_tasks(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The best candidates that each task found for the given queries."""
    ids = queries.column("vec_id").to_numpy()
    rows = integers(pa.chunked_array(queries.column("embedding")).combine_chunks()) if len(ids) else {}
    shared = vectors.sparkSession.sparkContext.broadcast({length: (ids[at], values) for length, (at, values) in rows.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: Best(*query, k) for length, query in shared.value.items()}
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                names = part.column("vec_id").to_numpy()
                for length, (at, values) in integers(part.column("embedding")).items():
                    if length in best:
                        best[length].offer(names[at], values)
        for b in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(b.ids[b.query]), pa.array(b.id), pa.array(b.score)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")
