"""How far the sources of each language differ in their words, and by which words.

Every count is exact. The words that set a source apart are found by dominance: a word that is no
rarer in the source, no more common in the language and earlier in UTF-8 order than another one
always ranks before it. A word that k others dominate so cannot be among the first k. Partitions
keep only the words dominated by fewer than k others, their remainders are merged, and just those
few words are scored and ranked.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.llm.batches import text_slices
from pitchlab.llm.tables import read_table
from pitchlab.session import scratch_path

#: A term: ASCII letters and every character beyond ASCII, over the bytes of UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Different terms that a task counts before it sends them on.
COUNTED_AT_ONCE = 500_000
#: Sources that one task compares with all others of a language at a time.
SOURCES_AT_ONCE = 256
#: Tasks that share the first merge of one source's remaining terms.
MERGE_PARTS = 64


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, summed within a partition."""
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            held = documents[lang, source]
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(terms), pa.string()),
                    "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                    "occurrences": pa.array(terms.values(), pa.int64()),
                    "documents": pa.array([held[term] for term in terms], pa.int64()),
                }
            )
        occurrences.clear()
        documents.clear()

    for batch in text_slices(batches, "text"):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            terms = TERM.findall(text.lower())
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > COUNTED_AT_ONCE:
            yield from counted()
    yield from counted()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / total) by long division, three digits at a time, exact below 9 * 10^15."""
    rest = count + 5
    digits = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = digits * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + digits


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The same for columns, in decimals."""
    return 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)"), total + 5 * terms)


def _apart(sources: dict[str, tuple[list[str], np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Summed differences of the shares of all pairs of sources, over a partition's terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                names, totals = sources[lang]
                for start in range(0, rows.num_rows, max(1, 1_000_000 // len(names))):
                    part = rows.slice(start, max(1, 1_000_000 // len(names)))
                    groups = part.column("groups")
                    held, term = groups.flatten(), pc.list_parent_indices(groups).to_numpy()
                    number = pc.index_in(held.field("source"), pa.array(names)).to_numpy()
                    shares = np.tile(share(np.zeros_like(totals), totals), (part.num_rows, 1))
                    shares[term, number] = share(held.field("count").to_numpy(), totals[number])
                    for block in part.column("block").unique().to_pylist():
                        mine = shares[pc.equal(part.column("block"), block).to_numpy(zero_copy_only=False)]
                        first = block * SOURCES_AT_ONCE
                        last = min(first + SOURCES_AT_ONCE, len(names))
                        total = sums.setdefault((lang, block), np.zeros((last - first, len(names)), np.int64))
                        for k in range(first, last):
                            total[k - first, k + 1 :] += np.abs(mine[:, k + 1 :] - mine[:, k, None]).sum(axis=0)
        for (lang, block), total in sums.items():
            names = pa.array(sources[lang][0])
            for k, row in enumerate(total, block * SOURCES_AT_ONCE):
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * (len(names) - k - 1), pa.string()),
                        "source": pa.array([names[k].as_py()] * (len(names) - k - 1), pa.string()),
                        "item": names[k + 1 :],
                        "value": row[k + 1 :],
                    }
                )

    return compare


def undominated(counts: np.ndarray, totals: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    Another term dominates one if its count is at least as high, its total at most as high and it
    comes earlier. Dominators of a dominator dominate too, so comparing with the kept ones is enough.
    """
    place = np.empty(len(terms), np.int64)
    place[np.argsort(terms, kind="stable")] = np.arange(len(terms))
    order = np.lexsort((place, totals, -counts))  # dominators come first

    def above(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        better = (counts[left, None] >= counts[right]) & (totals[left, None] <= totals[right]) & (place[left, None] < place[right])
        return better.sum(axis=0)

    kept = order[:0]
    for start in range(0, len(order), 512):
        block = order[start : start + 512]
        known = above(kept, block)
        block, known = block[known < k], known[known < k]
        kept = np.r_[kept, block[known + above(block, block) < k]]
    return kept


def _skyband(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms of each language and source that fewer than ``k`` others of the partition dominate."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[np.ndarray]] = {}
        kept_before: Counter[tuple[str, str]] = Counter()

        def shorten(group: tuple[str, str]) -> None:
            terms, counts, totals = held[group]
            kept = undominated(counts.astype(np.int64), totals.astype(np.int64), terms, k)
            held[group] = [column[kept] for column in held[group]]
            kept_before[group] = len(kept)

        for batch in batches:
            frame = batch.to_pandas()
            for group, rows in frame.groupby(["lang", "source"], sort=False):
                new = [rows[c].to_numpy(object) for c in ("term", "count", "total")]
                held[group] = [np.r_[a, b] for a, b in zip(held[group], new, strict=True)] if group in held else new
                if len(held[group][0]) > 2 * kept_before[group] + 4096:
                    shorten(group)
        for group in held:
            shorten(group)
            terms, counts, totals = held[group]
            yield pa.record_batch(
                {
                    "lang": pa.array([group[0]] * len(terms), pa.string()),
                    "source": pa.array([group[1]] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.string()),
                    "count": pa.array(counts, pa.int64()),
                    "total": pa.array(totals, pa.int64()),
                }
            )

    return keep


def source_divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """For each language and source: its distance from every other source, and its most typical terms.

    A language keeps the terms that occur in ``least_documents`` of its documents. A term's share in
    a source is 1 + floor(10^9 * (count + 5) / (all counts + 5 * terms)). Rows of part ``pair`` give
    the summed difference of all shares from each other source's, those of part ``term`` the ``top``
    terms whose share exceeds the language's by most; equal values are ranked in UTF-8 order.

    Null texts, languages and sources read as empty. Repeated rows count as often as they occur, a
    source without terms is compared like any other, and an empty table gives an empty result.
    Columns other than text, lang and source are ignored. A table of the sources is held by every
    task: the result has a row for each pair of them, so it is far smaller than the result.
    Returns lang, source, part, item, value and rank.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, occurrences long, documents long")
    # One shuffle serves both sums: by source, and then by language.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("count"), F.sum("documents").alias("documents")
    )
    kept = by_source.groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("groups")
    )
    stored = scratch_path(spark, f"kept-terms-{uuid.uuid4().hex}")
    kept.where(F.col("documents") >= least_documents).drop("documents").write.parquet(stored)
    kept = spark.read.parquet(stored)

    held = kept.select("lang", "term", "total", F.inline("groups"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(held.groupBy("lang", "source").agg(F.sum("count").alias("size")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")), "lang", "left")
        .na.fill(0)
    )
    rows = groups.orderBy("lang", "source").collect()
    groups = spark.createDataFrame(rows, groups.schema)
    by_lang: dict[str, list] = defaultdict(list)
    for row in rows:
        by_lang[row.lang].append(row)
    sources = {lang: ([r.source for r in own], np.array([max(1, r["size"] + 5 * r.terms) for r in own])) for lang, own in by_lang.items()}

    blocks = -(-max(map(len, by_lang.values()), default=1) // SOURCES_AT_ONCE)
    spread = kept.select("lang", "groups", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    differences = spread.mapInArrow(_apart(sources), "lang string, source string, item string, value long")
    # Every pair counts, also in a language that keeps no term.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(F.broadcast(others), "lang").where("source < item").withColumn("value", F.lit(0).cast("long"))
    pairs = differences.union(pairs.select("lang", "source", "item", "value")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.union(pairs.select("lang", "item", "source", "value")).withColumn("part", F.lit("pair"))

    few = held.select("lang", "source", "term", "count", "total").mapInArrow(_skyband(top), held.select("lang", "source", "term", "count", "total").schema)
    # Merged in two steps, so that no task takes in what all partitions kept of one source.
    few = few.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGE_PARTS))).mapInArrow(_skyband(top), few.schema)
    few = few.repartition("lang", "source").mapInArrow(_skyband(top), few.schema)
    here = _share(F.col("count"), F.col("size"), F.col("terms"))
    usual = _share(F.col("total"), F.col("lang_size"), F.col("terms"))
    typical = few.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (here - usual).alias("value"), F.lit("term").alias("part")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(typical.where("value > 0")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document source's distance from the others of its language, and its 50 most typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
