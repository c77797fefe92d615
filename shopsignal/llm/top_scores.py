"""Exact top-k search by inner product over vector approximations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells into which each dimension of a block is divided.
CELLS = 64

#: Vector components of one block.
BLOCK_VALUES = 1 << 24

#: Scores that are bounded at a time.
STEP_SCORES = 1 << 24

#: Largest scaled component: inner products of up to 2,048 of them fit a 64-bit integer.
LARGEST = 1 << 26


class Approximations:
    """Integer vectors of one length with the cell of every component.

    The cells alone bound every score from above and below. Exact vectors are read by falling upper
    bound, until the k-th best score found exceeds all bounds that are left.
    """

    def __init__(self, rows: np.ndarray, ids: pa.Array, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.low = vectors.min(axis=0).astype(np.int64)
        self.width = (vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)
        self.place = np.argsort(pc.sort_indices(ids).to_numpy())

    def best(self, rows: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, the positions of its k best vectors (its own row left out) and their scores."""
        step = max(1, STEP_SCORES // len(self.rows))
        for start in range(0, len(rows), step):
            asked = queries[start : start + step].astype(np.int64)
            weights = asked * self.width
            small = np.abs(weights).sum(axis=1).max() * CELLS < 1 << 24
            kind = np.float32 if small else np.float64  # whole numbers stay exact in either
            scores = weights.astype(kind) @ self.cells.T.astype(kind)
            own = np.searchsorted(self.rows, rows[start : start + step])
            mine = np.flatnonzero(self.rows[np.minimum(own, len(self.rows) - 1)] == rows[start : start + step])
            scores[mine, own[mine]] = -np.inf
            base = asked @ self.low
            slack = np.maximum(asked, 0) @ (self.width - 1), np.minimum(asked, 0) @ (self.width - 1)
            for at in range(len(asked)):
                yield start + at, *self.read(asked[at], scores[at], base[at], slack[0][at], slack[1][at], k)

    def read(self, query: np.ndarray, scores: np.ndarray, base: int, above: int, below: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors of one query; equal scores go to the smaller id."""
        count = len(scores)
        least = np.partition(scores, count - k)[count - k] if count > k else -np.inf
        likely = np.flatnonzero((scores >= least + below - above) & (scores > -np.inf))
        likely = likely[np.argsort(-scores[likely], kind="stable")]
        found, exact = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(likely), 4 * k):
            if len(found) == k and exact[-1] > scores[likely[at]] + above + base:
                break
            following = likely[at : at + 4 * k]
            found = np.concatenate([found, following])
            exact = np.concatenate([exact, self.vectors[following].astype(np.int64) @ query])
            order = np.lexsort((self.place[found], -exact))[:k]
            found, exact = found[order], exact[order]
        return found, exact


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` best rows for every row that ``is_query`` selects: ``query_id``, ``rank``, the id column and ``score``.

    Components are multiplied by ``scale`` and rounded down; the score is the inner product of these
    whole numbers. All rows but the query's own are candidates, repeated ones too; equal scores are
    ordered by id. A query with fewer candidates gets them all. Vectors that are null or empty, hold a
    null, NaN or infinite component, or a scaled one beyond LARGEST, take no part. Vectors of different
    lengths are not compared. ``vectors`` is read twice and must give its rows in the same order both
    times, as a stored table does.

    Rows are dealt to blocks; each task holds one block and reads all queries past it, a batch at a time.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector_column).alias("raw"), scaled.alias("vector")
    )
    finite = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.forall("vector", lambda x: F.abs(x) <= LARGEST) & (F.size("vector") > 0))
    rows = rows.select("row", "id", "asks", F.col("vector").cast("array<int>").alias("vector"))
    values = vectors.agg(F.sum(F.size(vector_column).cast("long"))).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-values // BLOCK_VALUES))
    data = rows.select((F.col("row") % blocks).alias("block"), F.lit(False).alias("asks"), "row", "id", "vector")
    queries = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "asks", "row", "id", "vector")
    id_type = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], {}
        for batch in batches:
            numbers, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                if start == end:
                    continue
                if numbers[start] != block:
                    block, held, ready = numbers[start], [], {}
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(part)
                    continue
                if held:
                    ready = {size: Approximations(*columns) for size, columns in by_length(pa.Table.from_batches(held))}
                    held = []
                for size, (own, ids, asked) in by_length(pa.Table.from_batches([part])):
                    if size in ready:
                        yield from results(ready[size], own, ids, asked)

    def results(candidates: Approximations, rows: np.ndarray, ids: pa.Array, asked: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers, places, scores = zip(*candidates.best(rows, asked, k), strict=True)
        repeated = np.repeat(numbers, [len(found) for found in places])
        found = pa.array(np.concatenate(places))
        columns = [pa.array(rows[repeated]), ids.take(pa.array(repeated)), candidates.ids.take(found), pa.array(np.concatenate(scores))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "query_id", "id", "score"])

    dealt = data.union(queries).repartition("block").sortWithinPartitions("block", "asks", "row")
    found = dealt.mapInArrow(search, f"row long, query_id {id_type}, id {id_type}, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def by_length(rows: pa.Table) -> Iterator[tuple[int, tuple[np.ndarray, pa.Array, np.ndarray]]]:
    """Row numbers, ids and vectors of the rows, for each length of vector."""
    rows = rows.combine_chunks()
    vectors = rows.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        some = rows.take(pa.array(own))
        flat = some.column("vector").combine_chunks().flatten().to_numpy()
        yield int(size), (some.column("row").to_numpy(), some.column("id").combine_chunks(), flat.reshape(len(own), size))
