"""Exact top-k search by inner product over an impact-ordered index.

Vectors are split into blocks. For every dimension, a block's index lists its
vectors by descending value, cut into segments of similar value. A query visits
the segments of all dimensions by descending impact, which is the most that
the segment can add to a score, and adds up partial scores. The sum of what
each dimension can still add bounds every score from above. The search stops
when that bound rules out all but a few vectors, or nothing can be added any
more, and scores the vectors not ruled out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.session import read_table

SEGMENTS = 16
VISITS, MOST_TASKS = 512, 20_000
INDEX_SCHEMA = "block int, size int, rows binary, vec_ids binary, vectors binary, order binary, cuts binary"


class ImpactIndex:
    """The index of one block: `vectors` (vectors x dimensions), their row
    numbers and ids."""

    def __init__(self, rows, vec_ids, vectors, order=None, cuts=None):
        self.rows, self.vec_ids, self.vectors = rows, vec_ids, vectors
        if order is None:
            order = np.argsort(-vectors.T, axis=1, kind="stable").astype(np.int32)
        values = np.take_along_axis(vectors.T, order, axis=1)
        if cuts is None:
            steps = np.linspace(0, 1, SEGMENTS + 1)[1:-1]
            cuts = np.array([[0, *np.searchsorted(-v, -(v[0] - (v[0] - v[-1]) * steps)), len(v)] for v in values],
                            np.int32).reshape(-1, SEGMENTS + 1)
        self.order, self.values, self.cuts = order, values, cuts

    def search(self, query: np.ndarray, own_row: int, k: int, stride: int = 48) -> list[tuple[int, int]]:
        """(score, vec_id) of the k best vectors but `own_row`; ties go to the
        smaller vec_id."""
        dims = min(len(query), self.vectors.shape[1])
        query, count = query[:dims], len(self.rows)
        allowed = self.rows != own_row
        first, last = self.cuts[:dims, :-1], self.cuts[:dims, 1:]
        dim, _ = np.nonzero(first < last)
        begin, end = first[first < last], last[first < last]
        impact = np.where(query[dim] > 0, self.values[dim, begin], self.values[dim, end - 1]) * query[dim]
        visits = np.argsort(-impact, kind="stable")
        visits = visits[impact[visits] > 0]  # the others only lower scores, which the exact scoring sees to
        partial = np.zeros(count, np.int64)
        # What a dimension can still add is the impact of its next segment.
        next_impact = np.zeros((len(visits) + 1,), np.int64)
        upcoming = np.zeros(dims, np.int64)
        for at in range(len(visits) - 1, -1, -1):
            d, now = dim[visits[at]], impact[visits[at]]
            next_impact[at] = next_impact[at + 1] + now - upcoming[d]
            upcoming[d] = now
        possible = np.nonzero(allowed)[0]
        for at, visit in enumerate(visits.tolist()):
            if at % stride == 0 and at:
                possible = self._possible(partial, int(next_impact[at]), query, allowed, k)
                if len(possible) <= max(4 * k, count // 64):
                    break
            d, a, b = dim[visit], begin[visit], end[visit]
            partial[self.order[d, a:b]] += self.values[d, a:b] * query[d]
        else:
            possible = self._possible(partial, 0, query, allowed, k)
        scores = self.vectors[possible, :dims] @ query
        best = np.lexsort((self.vec_ids[possible], -scores))[:k]
        return list(zip(scores[best].tolist(), self.vec_ids[possible[best]].tolist()))

    def _possible(self, partial, rest, query, allowed, k):
        """Vectors that may still be among the k best: those whose bound
        reaches the k-th exact score of the present leaders."""
        rank = np.where(allowed, partial, np.iinfo(np.int64).min)
        if allowed.sum() <= k:
            return np.nonzero(allowed)[0]
        leaders = np.argpartition(rank, -k)[-k:]
        least = (self.vectors[leaders, :len(query)] @ query).min()
        return np.nonzero(allowed & (partial + rest >= least))[0]


def _matrix(lists: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.array([len(v) for v in lists], np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
    return matrix


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block of `vectors` (row, vec_id, vector array<long>)."""

    def index(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block = ImpactIndex(table["row"].to_numpy(), table["vec_id"].to_numpy(),
                            _matrix(table["vector"].combine_chunks()))
        parts = [block.rows, block.vec_ids, block.vectors, block.order, block.cuts]
        return pa.table([pa.array([table["block"][0].as_py()], pa.int32()), pa.array([len(block.rows)], pa.int32()),
                         *[pa.array([np.ascontiguousarray(part).tobytes()], pa.binary()) for part in parts]],
                        names=["block", "size", "rows", "vec_ids", "vectors", "order", "cuts"])

    return (vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInArrow(index, INDEX_SCHEMA))


def query_batches(queries: int, blocks: int, least: int, most: int) -> int:
    """The number of batches that `queries` are dealt into.

    Each visit of a batch to a block carries a copy of the block. So batches of
    `least` queries grow once there are about `VISITS` visits, up to `most`."""
    return max(min(-(-queries // least), -(-VISITS // blocks)), -(-queries // max(least, most)), 1)


def top_matches(spark: SparkSession, vectors: DataFrame, is_query, k: int = 5,
                block_rows: int = 16384, query_rows: int = 256) -> DataFrame:
    """The k best other rows for each row of `vectors` that meets `is_query`.

    `vectors` has vec_id (long) and vector (array<long>); null vectors take no
    part, and shorter vectors count as ending in zeros. Returns query_id, rank
    (from 1), vec_id and score. Rows that repeat a vec_id are rows of their own.
    """
    work = Workspace(spark, "impact_search")
    vectors = work.store(vectors.where("vector is not null and vec_id is not null")
                         .withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = vectors.where(is_query)
    blocks = -(-vectors.count() // block_rows) or 1
    batches = query_batches(queries.count(), blocks, query_rows, block_rows)
    index = work.store(build_index(vectors, blocks), "index")
    batched = (queries.groupBy(F.pmod(F.xxhash64("row"), F.lit(batches)).alias("batch"))
               .agg(F.collect_list(F.struct("row", "vec_id", "vector")).alias("queries")))
    # Every batch of queries visits every block of the index. The queries are few, but not once repeated for each
    # block, so they must not be broadcast.
    visits = index.join(batched.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).hint("merge"), "block")
    # A visit is small in bytes but long in work, so each gets a task; the number is fixed lest they be merged.
    visits = visits.repartition(min(blocks * batches, MOST_TASKS), "block", "batch")

    def search(found):
        for batch in found:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                size = row["size"].as_py()
                part = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                block = ImpactIndex(part("rows", "<i8"), part("vec_ids", "<i8"), part("vectors", "<i8").reshape(size, -1),
                                    part("order", "<i4").reshape(-1, size), part("cuts", "<i4").reshape(-1, SEGMENTS + 1))
                out = []
                for query in row["queries"].as_py():
                    out += [(query["row"], query["vec_id"], vec_id, score) for score, vec_id in
                            block.search(np.array(query["vector"], np.int64), query["row"], k)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                     names=["row", "query_id", "vec_id", "score"])

    best = visits.mapInArrow(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other embeddings, by inner product of components in
    steps of 1/256, for every fiftieth vec_id."""
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, base, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
    return top_matches(spark, vectors, "vec_id % 50 = 0")
