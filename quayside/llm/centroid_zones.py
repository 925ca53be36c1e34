"""Centroid clustering over zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve, which keeps near vectors together, and
cut into blocks that know the smallest and largest value of every component. The
distance from a centroid to that box bounds its distance to every vector inside.
So a block compares its vectors exactly, and all at once, with only those
centroids that can be the nearest of any of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.session import read_table

CURVE_BITS = 4
BLOCK_ROWS = 256
LARGEST = 1 << 24  # components up to this size have exact distances in up to 4096 dimensions
BLOCK_SCHEMA = "vec_ids array<long>, vectors binary, low array<long>, high array<long>"
CLUSTER_SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions of `cells` (points x dimensions, each below 2^bits) on a Hilbert
    curve through all dimensions, as rows of big-endian bytes.

    From the coarsest bit down, each subcube is turned and mirrored into the place
    where the curve enters it; a Gray code then orders the subcubes."""
    axes = cells.astype(np.uint8).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = np.uint8((1 << level) - 1)
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer).astype(np.uint8)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    mirrored = np.zeros(axes.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        mirrored ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    axes ^= mirrored
    planes = [axes >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def build_zones(work: Workspace, vectors: DataFrame) -> DataFrame:
    """Stores `vectors` (vec_id, vector) as blocks along the Hilbert curve."""
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, most = ends[0] or 0, ends[1] or 0
    if max(-least, most) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST} of 0")

    @F.arrow_udf("binary")
    def keys(values: pa.Array) -> pa.Array:
        if not len(values):
            return pa.array([], pa.binary())
        cells = (matrix(values) - least) * (1 << CURVE_BITS) // (most - least + 1)
        return pa.array([key.tobytes() for key in hilbert_keys(cells)], pa.binary())

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = matrix(part["vector"])
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "vectors": pa.array([block.tobytes()], pa.binary()),
                    "low": pa.array([block.min(axis=0)], pa.list_(pa.int64())),
                    "high": pa.array([block.max(axis=0)], pa.list_(pa.int64()))})

    # The row number splits a vector that very many rows share over several ranges.
    ordered = (vectors.withColumn("key", keys("vector")).withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("key", "row").sortWithinPartitions("key", "row"))
    return work.store(ordered.select("vec_id", "vector").mapInArrow(cut, BLOCK_SCHEMA), "zones")


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector in the box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside ** 2).sum(axis=1) <= (across ** 2).sum(axis=1).min())


def nearest(block: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to every vector's nearest centroid; ties
    go to the smaller number."""
    numbers = possible_centroids(low, high, centroids)
    distances = np.stack([((block - centroids[number]) ** 2).sum(axis=1) for number in numbers])
    best = distances.argmin(axis=0)
    return numbers[best], distances[best, np.arange(len(block))]


def zones_of(batches, centroids: np.ndarray):
    """vec_ids, vectors, cluster numbers and distances of each stored block."""
    for batch in batches:
        for vec_ids, vectors, low, high in zip(*(batch[name] for name in ("vec_ids", "vectors", "low", "high"))):
            block = np.frombuffer(vectors.as_buffer(), np.int64).reshape(-1, centroids.shape[1])
            yield vec_ids.values, block, *nearest(block, np.array(low.as_py()), np.array(high.as_py()), centroids)


def moved_centroids(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; those without stay."""

    def add_up(batches):
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, block, clusters, _ in zones_of(batches, centroids):
            for cluster in np.unique(clusters).tolist():
                mine = block[clusters == cluster]
                totals[cluster] += np.append(mine.sum(axis=0), len(mine))
        cluster, part = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(totals[cluster, part])],
                                         names=["cluster", "part", "total"])

    sums = (zones.mapInArrow(add_up, "cluster long, part long, total long").groupBy("cluster", "part")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    totals = [[0] * (centroids.shape[1] + 1) for _ in centroids]
    for cluster, part, total in sums.collect():  # one number per centroid and dimension
        totals[cluster][part] = int(total)
    return np.array([[value // count for value in values] if count else old
                     for (*values, count), old in zip(totals, centroids.tolist())], np.int64)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Nearest of `clusters` centroids for each row of `vectors` (vec_id, vector
    array<long>) after `rounds` moves of the centroids.

    The first centroids are the vectors whose sha256 of `seed:vec_id` is smallest.
    All vectors must have one length; other columns are ignored. Repeated rows
    count as often as they occur, and with fewer rows than `clusters` there are as
    many centroids as rows. An empty table has an empty result."""
    work = Workspace(spark, "centroid_zones")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(mark, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    centroids = np.array([row["vector"] for row in first], np.int64)
    zones = build_zones(work, vectors)
    for _ in range(rounds):
        centroids = moved_centroids(zones, centroids)

    def assign(batches):
        for vec_ids, _, numbers, distances in zones_of(batches, centroids):
            yield pa.RecordBatch.from_arrays([vec_ids, pa.array(numbers, pa.int32()), pa.array(distances)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = work.store(zones.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [(number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for number, centroid in enumerate(centroids.tolist()) if number in inertia]
    described = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(described), "cluster")  # at most one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of all embeddings with 64 finite components, in steps of 1/64."""
    embedding = F.col("embedding")
    finite = (F.size(embedding) == 64) & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, base, "embeddings").where(finite).select(
        "vec_id", F.transform(embedding, lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return cluster_vectors(spark, vectors)
