"""Approximate nearest neighbours by inner product over learned, balanced partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import read_table

#: Most vectors that the partitions are learned from.
SAMPLE = 8192
GRAPH_NEIGHBOURS = 12
ROWS_PER_PARTITION = 2000
SAMPLE_PER_PARTITION = 64
#: Vectors and queries that meet in one task at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000
#: Queries whose true neighbours tell how far a search has to go.
TRIAL_QUERIES = 256


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest other vectors of each vector by inner product."""
    near = []
    for start in range(0, len(vectors), 1024):
        scores = vectors[start : start + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        near.append(np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours])
    return np.concatenate(near)


def balanced_parts(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size that separate few neighbours.

    Halves the nodes again and again along the slowest-varying signal on the graph, found by
    repeated averaging over neighbours.
    """
    part = np.zeros(len(near), np.int64)
    work = [(np.arange(len(near)), 0, parts)]
    while work:
        nodes, first, count = work.pop()
        if count == 1:
            part[nodes] = first
            continue
        inside = np.full(len(near), -1)
        inside[nodes] = np.arange(len(nodes))
        to = inside[near[nodes]]
        source, target = np.nonzero(to >= 0)[0], to[to >= 0]
        source, target = np.r_[source, target], np.r_[target, source]
        degree = np.bincount(source, minlength=len(nodes)) + 1.0
        signal = rng.standard_normal(len(nodes))
        for _ in range(60):
            signal -= np.average(signal, weights=degree)
            signal = (signal + np.bincount(source, signal[target], len(nodes))) / degree
            signal /= np.abs(signal).max() + 1e-300
        order = np.argsort(signal, kind="stable")
        half = count // 2
        cut = len(nodes) * half // count
        work += [(nodes[order[:cut]], first, half), (nodes[order[cut:]], first + half, count - half)]
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier that names the partitions where a vector's neighbours most probably lie."""

    weights: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scores = np.c_[unit, np.ones(len(unit))] @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's partitions, most probable first, and the probability of all those before each."""
        chance = self.probabilities(vectors)
        order = np.argsort(-chance, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        return order, np.c_[np.zeros(len(sums)), sums[:, :-1]]


def learn_router(vectors: np.ndarray, parts: int, seed: int = 7) -> Router:
    """Partition the neighbour graph of a sample, and learn from it where each vector's neighbours lie."""
    width = vectors.shape[1] + 1
    if parts == 1:
        return Router(np.zeros((width, 1)))
    near = neighbour_graph(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
    part = balanced_parts(near, parts, np.random.default_rng(seed))
    target = np.eye(parts)[part] + np.eye(parts)[part[near]].sum(axis=1)
    target /= target.sum(axis=1, keepdims=True)
    unit = np.c_[vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))]
    weights, speed = np.zeros((width, parts)), np.zeros((width, parts))
    for _ in range(300):
        guess = Router(weights).probabilities(vectors)
        slope = unit.T @ (guess - target) / len(vectors) + 1e-5 * weights
        speed = 0.9 * speed - 8.0 * slope
        weights = weights + speed
    return Router(weights)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _routes(router: Router, reach: float) -> Callable:
    """Partitions in order of probability, until those before the next one exceed ``reach`` together."""

    @F.arrow_udf("array<int>")
    def routes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            if not len(vectors):
                yield pa.array([], pa.list_(pa.int32()))
                continue
            order, before = router.ranked(_matrix(vectors))
            near = before <= reach
            ends = np.r_[0, np.cumsum(near.sum(axis=1))]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(order[near], pa.int32()))

    return routes


def _nearest_parts(ids: np.ndarray, wanted: np.ndarray, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The partitions of the ``top`` rows nearest to each of a few queries, among the rows of one task."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts = np.full((len(ids), top), -np.inf), np.zeros((len(ids), top), np.int32)
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = wanted @ _matrix(batch["vector"]).T
            scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            scores = np.c_[best, scores]
            own = np.broadcast_to(batch["part"].to_numpy(), (len(ids), batch.num_rows))
            kept = np.argpartition(-scores, top - 1, axis=1)[:, :top]
            best, parts = np.take_along_axis(scores, kept, axis=1), np.take_along_axis(np.c_[parts, own], kept, axis=1)
        query, place = np.nonzero(best > -np.inf)
        yield pa.record_batch({"query": pa.array(query, pa.int32()), "score": best[query, place], "part": parts[query, place]})

    return nearest


def needed_reach(router: Router, filed: DataFrame, trial: pa.Table, top: int, recall: float) -> float:
    """How much probability a search has to cover to find the share ``recall`` of the trial queries' true neighbours.

    The few trial queries are compared with every filed vector.
    """
    if not trial.num_rows:
        return 1.0
    ids, wanted = trial["id"].to_numpy(), _matrix(trial["vector"].combine_chunks())
    near = filed.select("id", "vector", "part").mapInArrow(_nearest_parts(ids, wanted, top), "query int, score double, part int")
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "part")), asc=False), 1, top)
    found = near.groupBy("query").agg(best.alias("best")).select("query", F.explode("best.part").alias("part")).toArrow()
    if not found.num_rows:
        return 1.0
    order, before = router.ranked(wanted)
    missed = np.take_along_axis(before, np.argsort(order, axis=1), axis=1)[found["query"].to_numpy(), found["part"].to_numpy()]
    return float(np.quantile(missed, recall, method="higher")) + 1e-9


FOUND = "query_id long, vec_id long, score double"


def _nearest_in_block(top: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def nearest(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if queries.num_rows and rows.num_rows:
            order = np.argsort(rows["id"].to_numpy(), kind="stable")
            ids, vectors = rows["id"].to_numpy()[order], _matrix(rows["vector"].combine_chunks())[order]
            asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
            for start in range(0, len(asked), 256):
                scores = wanted[start : start + 256] @ vectors.T
                scores[asked[start : start + 256, None] == ids] = -np.inf
                least = np.partition(scores, -min(top, len(ids)), axis=1)[:, -min(top, len(ids))]
                for k, (row, limit) in enumerate(zip(scores, least, strict=True), start):
                    # Matrix products round equal vectors differently, so near ties are scored again one by one.
                    near = np.flatnonzero((row >= limit - 1e-9 * abs(limit)) & (row > -np.inf)) if limit > -np.inf else np.flatnonzero(row > -np.inf)
                    exact = (vectors[near] * wanted[k]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:top]
                    for column, value in zip(found, (np.full(len(best), asked[k]), ids[near[best]], exact[best]), strict=True):
                        column.append(value)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found), strict=True)))

    return nearest


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    top: int = 20,
    recall: float = 0.95,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query, other than the query itself.

    A neighbour graph of at most ``SAMPLE`` vectors is cut into balanced partitions, a small
    classifier learns them, and every vector is filed under its most probable one. A query is
    compared with all vectors of its most probable partitions; a crowded partition is searched
    in blocks. How many partitions are probable enough is measured: ``TRIAL_QUERIES`` queries
    that the classifier has not seen are compared with all vectors, and the search goes as far
    as it must to find the share ``recall`` of their neighbours. Equal scores are ordered by the smaller id. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those of another length
    than most. Ids are integers, one per vector. Returns query_id, rank (from 1), vec_id, score.
    """

    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            finite & F.exists(vector, lambda x: x != 0)
        )

    rows, asked = usable(vectors), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (frame.where(F.size("vector") == lengths["length"]) for frame in (rows, asked))
    total = lengths["count"]
    share = min(1.0, 0.9 * SAMPLE / total)
    hashed = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share)
    sample = rows.where(hashed).limit(SAMPLE).toArrow() if share < 1 else rows.toArrow()
    known = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.ones((1, lengths["length"]))
    parts = max(1, min(total // rows_per_partition, len(known) // SAMPLE_PER_PARTITION))
    router = learn_router(known, parts)

    filed = rows.withColumn("part", F.element_at(_routes(router, 0.0)("vector"), 1))
    reach = 0.0
    if parts > 1:
        unseen = asked.where(~hashed) if share < 1 else asked
        trial = unseen.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(TRIAL_QUERIES).toArrow()
        reach = needed_reach(router, filed, trial, top, recall)
    sent = asked.withColumn("part", F.explode(_routes(router, reach)("vector")))
    # One row for each partition, of which there are at most SAMPLE / SAMPLE_PER_PARTITION.
    blocks = F.broadcast(
        filed.groupBy("part")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
        .join(F.broadcast(sent.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks"))), "part")
    )
    number = F.pmod(F.xxhash64("id", F.lit(1)), F.col("row_blocks")).cast("int")
    filed = filed.join(blocks, "part").select(
        "id", "vector", "part", number.alias("row_block"), F.explode(F.sequence(F.lit(1), "query_blocks")).alias("query_block")
    )
    number = (F.pmod(F.xxhash64("id", F.lit(2)), F.col("query_blocks")) + 1).cast("int")
    sent = sent.join(blocks, "part").select(
        "id", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("row_block"), number.alias("query_block")
    )
    key = "part", "row_block", "query_block"
    found = sent.groupBy(*key).cogroup(filed.groupBy(*key)).applyInArrow(_nearest_in_block(top), FOUND)
    nearest = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, top)
    return (
        found.groupBy("query_id")
        .agg(nearest.alias("nearest"))
        .select("query_id", F.posexplode("nearest"))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors for one stored vector in twenty."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
