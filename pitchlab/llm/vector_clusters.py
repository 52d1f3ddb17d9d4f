"""Centroid clustering of 64-component vectors with exact integer distances from bit planes.

A component becomes a whole number of n bits. Bit b of all 64 components forms one 64-bit word,
the vector's plane b, so a vector is n words. The product of two components is a sum over pairs
of their bits, and so the dot product of two vectors is the number of ones that plane a of the
first and plane b of the second share, weighted by 2^(a + b), summed over all pairs of planes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import read_table
from pitchlab.session import scratch_path

COMPONENTS = 64
#: Whole numbers below 2^26 keep a squared distance within 64 bits.
MOST_PLANES = 27


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Vectors of 64 whole numbers as ``planes`` words each; the last plane holds the signs."""
    bits = [np.packbits(((numbers >> b) & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(planes)]
    return np.stack(bits, axis=1).view("<u8").reshape(len(numbers), planes)


def plane_weights(planes: int) -> np.ndarray:
    """What a one in each plane is worth: powers of two, the sign plane's negative."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of all vectors on the left with all on the right, both given as planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for a, high in enumerate(weights):
        for b, low in enumerate(weights):
            total += high * low * np.bitwise_count(left[:, a, None] & right[None, :, b]).astype(np.int64)
    return total


def squared_lengths(planes: np.ndarray) -> np.ndarray:
    """Exact squared length of each vector."""
    weights = plane_weights(planes.shape[1])
    shared = np.bitwise_count(planes[:, :, None] & planes[:, None, :])
    return (shared * np.outer(weights, weights)).sum(axis=(1, 2))


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals), and the squared distance to it."""
    apart = squared_lengths(planes)[:, None] + squared_lengths(centroids) - 2 * dot_products(planes, centroids)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(planes)), nearest]


def _words(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, planes)


def _packed(scale: int, planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            words = bit_planes(np.floor(scale * values).astype(np.int64), planes)
            yield pa.record_batch({"id": batch.column("id"), "planes": pa.array([w.tobytes() for w in words], pa.binary())})

    return pack


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each partition's vectors per cluster, counted in component 64 and summed in the others."""
    count, planes = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, COMPONENTS + 1), np.int64)
        for batch in batches:
            words = _words(batch.column("planes"), planes)
            nearest, _ = nearest_centroids(words, centroids)
            for cluster in np.unique(nearest):
                members = words[nearest == cluster]
                ones = np.unpackbits(members.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                totals[cluster, :COMPONENTS] += plane_weights(planes) @ ones.reshape(planes, COMPONENTS)
                totals[cluster, COMPONENTS] += len(members)
        cluster, component = np.indices(totals.shape, np.int32)
        yield pa.record_batch({"cluster": cluster.ravel(), "component": component.ravel(), "total": totals.ravel()})

    return sums


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, apart = nearest_centroids(_words(batch.column("planes"), centroids.shape[1]), centroids)
            yield pa.record_batch({"id": batch.column("id"), "cluster": nearest.astype(np.int32), "distance": apart})

    return assign


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> DataFrame:
    """Cluster of every vector with exactly 64 components, all of them finite; others take no part.

    A component x counts as floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<id>``. In each round every vector joins the nearest centroid
    (of equally near ones the smaller number), which then moves to the floor of its members'
    mean; one without members stays. Fewer vectors than ``clusters`` give as many clusters.

    Repeated rows count as often as they occur, a null id reads as an empty one in the hash, and
    an empty table gives an empty result. A component of 2^26 or more after scaling raises a
    ValueError, since exact distances would not fit a long. The planes are written once to the
    shared storage folder; a round sends only sums per cluster. Returns id, cluster, distance
    (squared), cluster_inertia, inertia (sums of distance) and centroid (an array of long).
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        (F.size("vector") == COMPONENTS) & finite
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = np.array([row.vector for row in kept.orderBy(order, "vector").limit(clusters).collect()]).reshape(-1, COMPONENTS)
    widest = kept.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0.0
    planes = int(np.ceil(scale * widest)).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components up to {widest} are too large for exact distances at scale {scale}")

    stored = scratch_path(spark, f"bit-planes-{uuid.uuid4().hex}")
    id_type = kept.schema["id"].dataType.simpleString()
    kept.mapInArrow(_packed(scale, planes), f"id {id_type}, planes binary").write.parquet(stored)
    packed = spark.read.parquet(stored)

    centroids = np.floor(scale * first).astype(np.int64)
    for _ in range(rounds if len(centroids) else 0):
        sums = packed.select("planes").mapInArrow(_cluster_sums(bit_planes(centroids, planes)), "cluster int, component int, total long")
        totals = np.zeros((len(centroids), COMPONENTS + 1), object)
        for row in sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).collect():
            totals[row.cluster, row.component] = int(row.total)
        for cluster, (*total, members) in enumerate(totals):
            if members:
                centroids[cluster] = [t // members for t in total]

    assigned = packed.mapInArrow(_assigned(bit_planes(centroids, planes)), f"id {id_type}, cluster int, distance long")
    places = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    # One row for each cluster, so both tables are as small as the number of clusters.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(F.broadcast(places), "cluster")
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    return assigned.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored embedding's cluster, with a checksum of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
