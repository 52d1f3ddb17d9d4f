"""Classes of documents whose word shingles overlap by four fifths or more."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.bag_minhash import band_keys, numbered, shingles, signatures
from pitchlab.llm.batches import text_slices
from pitchlab.llm.components import components
from pitchlab.llm.id_marks import with_marks
from pitchlab.llm.tables import read_table
from pitchlab.session import storage_dir

#: 64 bands of 8 places: texts at a similarity of 0.8 share a band but for 1 in 100,000 pairs.
SIGNATURE, BAND_ROWS = 512, 8
#: Texts of a band that meet in one task: those to compare, and those to compare them with.
BLOCK_ASKED, BLOCK_OTHERS = 500, 2000
#: Text whose runs of words are hashed at once; these take some forty times its size.
SLICE_BYTES = 500_000


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = batch.column("text").fill_null("").to_pylist()
        keys = band_keys(signatures(*shingles(texts), len(texts), SIGNATURE), BAND_ROWS)
        digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
        ends = pa.array(np.arange(len(texts) + 1) * keys.shape[1], pa.int32())
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "digest": pa.array(digests, pa.binary()),
                "bands": pa.ListArray.from_arrays(ends, pa.array(keys.ravel())),
            }
        )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = batch.column("text").fill_null("").to_pylist()
        owner, value, count = shingles(texts)
        sizes = np.bincount(owner, weights=count, minlength=len(texts)).astype(np.int64)
        ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "shingles": pa.ListArray.from_arrays(ends, pa.array(numbered(value, count).view(np.int64))),
            }
        )


def _stars(members: DataFrame) -> DataFrame:
    """Each bucket's members with its centre: the member that shares most buckets with most texts."""
    support = members.groupBy("id").agg(F.sum("size").alias("support"))
    known = members.join(support, "id")
    centres = known.groupBy("key").agg(F.max_by("id", F.struct("support", -F.col("id"))).alias("centre"))
    return known.join(centres, "key").where("id != centre").select("key", "id", "centre", "size")


def _similar_in_block(threshold: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Links between two blocks of texts, where they join different groups."""

    def similar(key: tuple, asked: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if asked.num_rows and others.num_rows:
            runs = others["shingles"].combine_chunks()
            sizes = pc.list_value_length(runs).to_numpy()
            owner, value = np.repeat(np.arange(len(runs)), sizes), runs.flatten().to_numpy()
            order = np.argsort(value, kind="stable")
            owner, value = owner[order], value[order]
            ids, groups = others["id"].to_numpy(), others["node"].to_numpy()
            for node, group, own in zip(asked["id"].to_pylist(), asked["node"].to_pylist(), asked["shingles"], strict=True):
                own = np.sort(own.values.to_numpy())
                low, high = np.searchsorted(value, own), np.searchsorted(value, own, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owner[at], minlength=len(ids))
                close = (common >= threshold * (len(own) + sizes - common)) & (groups != group)
                found += [(node, int(other)) for other in ids[close][np.unique(groups[close], return_index=True)[1]]]
        return pa.table({"id": pa.array([a for a, _ in found], pa.int64()), "centre": pa.array([b for _, b in found], pa.int64())})

    return similar


def _links_between_groups(members: DataFrame, stars: DataFrame, groups: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links of all texts that are not in the group of their band's centre with the band's other members.

    ``groups`` has the group (``component``) of every linked text (``node``). Large bands are
    cut into blocks, and each pair of blocks is one task's work.
    """
    group = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    centres = stars.groupBy("key").agg(F.first("centre").alias("centre"))
    of_centre = groups.select(F.col("node").alias("centre"), F.col("component").alias("centre_group"))
    known = (
        members.join(centres, "key")
        .where("id != centre")  # the centre has been compared with all
        .join(group, "id", "left")
        .join(of_centre, "centre", "left")
        .select("key", "id", F.coalesce("group", "id").alias("node"), F.coalesce("centre_group", "centre").alias("centre_group"))
        .withColumn("apart", F.col("node") != F.col("centre_group"))
        .checkpoint()
    )
    # Bands with the same members are compared once.
    bands = known.groupBy("key").agg(
        F.count("*").alias("size"), F.count_if("apart").alias("asked"), F.bit_xor(F.xxhash64("id")).alias("same"), F.min("node").alias("a"), F.max("node").alias("b")
    )
    bands = bands.where("asked > 0 and a < b").groupBy("size", "asked", "same").agg(F.min("key").alias("key"))
    bands = bands.select(
        "key", F.ceil(F.col("asked") / BLOCK_ASKED).cast("int").alias("asked_blocks"), F.ceil(F.col("size") / BLOCK_OTHERS).cast("int").alias("other_blocks")
    )
    open_bands = known.join(bands, "key").checkpoint()

    def block(seed: int, blocks: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asked = open_bands.where("apart").select("key", "id", "node", block(1, "asked_blocks").alias("asked_block"), every("other_blocks").alias("other_block"))
    others = open_bands.select("key", "id", "node", block(2, "other_blocks").alias("other_block"), every("asked_blocks").alias("asked_block"))
    meet = ["key", "asked_block", "other_block"]

    def with_runs(texts: DataFrame) -> DataFrame:
        """The texts with their runs, in columns that both sides do not share."""
        columns = [*meet, "id", "node", "shingles"]
        return texts.join(runs, "id").select(columns).toDF(*columns)

    both = with_runs(asked).groupBy(*meet).cogroup(with_runs(others).groupBy(*meet))
    return both.applyInArrow(_similar_in_block(threshold), "id long, centre long")


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Every document's id with ``class_id``, the smallest id of its near-duplicate class.

    Two texts are linked if the multisets of their runs of five words have a weighted Jaccard
    similarity of ``threshold`` or more, and a class holds all that links connect. Copies of a
    text are one node. Texts that share a signature band are compared with the band's most
    central text; those that this does not bring into its class are compared with all others
    of the band. Every link is verified on the whole multisets. Texts of fewer than five words
    are one run; null and empty texts form one class. Ids are integers, one per document.
    """
    storage_dir(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = source.mapInArrow(_banded, "id long, digest binary, bands array<long>").checkpoint()
    copies = marked.groupBy("digest").agg(F.min("id").alias("first"))
    of_text = marked.select("id", "digest").join(copies, "digest").select("id", "first").checkpoint()
    distinct = marked.select("id", "bands").join(of_text.where("id = first").select("id"), "id")
    bands = distinct.select("id", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = bands.join(shared, "key").checkpoint()

    candidates = members.select("id").distinct().checkpoint()
    likely = with_marks(source, candidates, "id").where("marked").drop("marked")
    runs = likely.join(candidates, "id").mapInArrow(_shingled, "id long, shingles array<long>").checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        both = pairs.join(runs, "id").join(runs.select(F.col("id").alias("centre"), F.col("shingles").alias("others")), "centre")
        common = F.size(F.array_intersect("shingles", "others"))
        total = F.size("shingles") + F.size("others") - common
        return both.select("id", "centre", common.alias("common"), total.alias("total")).where(
            F.col("common") >= threshold * F.col("total")
        ).select("id", "centre")

    stars = _stars(members).checkpoint()
    links = verified(stars.select("id", "centre").distinct()).checkpoint()
    as_edges = F.col("id").alias("a"), F.col("centre").alias("b")
    groups = components(links.select(*as_edges))
    more = _links_between_groups(members, stars, groups, runs, threshold).checkpoint()
    found = components(links.unionByName(more).select(*as_edges)) if more.take(1) else groups
    return of_text.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "first").alias("class_id")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
