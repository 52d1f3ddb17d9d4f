"""Vector clusters against plain whole-number arithmetic."""

import hashlib
import math
import os

import numpy as np
import pytest

from pitchlab.llm.vector_clusters import bit_planes, cluster_vectors, dot_products, embedding_clusters


def plain_clusters(rows, clusters=8, rounds=10):
    """Cluster, distance and centroids of (id, vector) rows, in Python's own whole numbers."""
    usable = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    numbers = [[math.floor(1024 * x) for x in v] for _, v in usable]
    order = sorted(range(len(usable)), key=lambda k: (hashlib.sha256(f"3:{usable[k][0]}".encode()).hexdigest(), usable[k][1]))
    centroids = [numbers[k] for k in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in numbers:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)[::-1]) for (i, _), v in zip(usable, numbers, strict=True)]
    return found, centroids


def test_planes_give_exact_dot_products():
    numbers = np.random.default_rng(2).integers(-(2**25), 2**25, (30, 64))
    planes = bit_planes(numbers, 26)
    assert (dot_products(planes[:20], planes[20:]) == numbers[:20] @ numbers[20:].T).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    rows = [(k, (rng.standard_normal(64) + 3 * (k % 5)).tolist()) for k in range(150)]
    rows += [(200 + k, rows[7][1]) for k in range(20)] + [(7, rows[7][1]), (300, [-0.0001] * 64), (301, [1000.0] * 64)]
    odd = [(400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 65), (404, [None] * 64), (405, [float("nan")] * 64), (406, [float("inf")] * 64)]
    schema = "vec_id long, embedding array<double>, cluster string, distance string, id string, vector int"
    table = spark.createDataFrame([(*r, "x", "y", "z", 1) for r in rows + odd], schema).repartition(3)
    want, centroids = plain_clusters(rows)
    found = cluster_vectors(table).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(want)
    for row in found:
        assert row.centroid == centroids[row.cluster]
        assert row.cluster_inertia == sum(d for _, c, d in want if c == row.cluster) and row.inertia == sum(d for *_, d in want)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64), (None, [9.0] * 64)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(table).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert cluster_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e300] * 64)], table.schema.simpleString()[7:-1].replace(":", " ").replace("float", "double")))


def test_stored_embeddings(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).collect()]
    want, centroids = plain_clusters(rows)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = embedding_clusters(spark, sf_small).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == sorted((i, c, d, digests[c]) for i, c, d in want)
