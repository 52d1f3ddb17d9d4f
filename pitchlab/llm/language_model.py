"""Score documents by how probable their text is, after what other documents say."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.context_mixing import CONTEXTS, SLOTS, START, WEIGHTS, MixingModel, better_weights, count_bits, fit_sums
from pitchlab.llm.tables import read_table
from pitchlab.llm.text_blocks import END, joined_texts, lower_case_words, pieces
from pitchlab.session import storage_dir

BLOCK_BYTES = 12_000_000
#: Newton steps that fit the mixing weights.
STEPS = 2
#: Kinds of text with contexts of their own, at most.
KINDS = 8
#: Bytes that can close a word.
CLOSERS = np.array([9, 10, 11, 12, 13, 32, END])
WORDS = "bucket int, kind int, hashes binary, times binary, letters binary, sizes binary, closers binary"
CELLS_PER_ROW = 1 << 18


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).astype(np.int64)


def _split(order: np.ndarray, bucket: np.ndarray) -> list[np.ndarray]:
    """The ordered places, one array for each bucket that occurs."""
    return np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema.split(", ")]
    return pa.table({f.split()[0]: pa.array(c, kinds[f.split()[1]]) for f, c in zip(schema.split(", "), columns, strict=True)})


def _count_words(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of each run of texts with their counts, for each kind of text and bucket of their hash."""

    def counted(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(batches)
        for kind in pc.unique(texts["kind"]).to_pylist():
            yield from of_kind(texts.filter(pc.equal(texts["kind"], kind)), kind)

    def of_kind(texts: pa.Table, kind: int) -> Iterator[pa.RecordBatch]:
        data, start, close, hashes = lower_case_words(*joined_texts(texts, "text"))
        closers = np.array([(data[close] == c).sum() for c in CLOSERS], np.int64)
        found, at, times = np.unique(hashes, return_index=True, return_counts=True)
        bucket = _bucket(found, buckets)
        rows = []
        for part in _split(np.argsort(bucket, kind="stable"), bucket):
            a, b = start[at[part]], close[at[part]]
            rows.append(
                (
                    int(bucket[part[0]]),
                    kind,
                    found[part].tobytes(),
                    times[part].astype(np.int64).tobytes(),
                    pieces(data, a, b).tobytes(),
                    (b - a).astype(np.int32).tobytes(),
                    closers.tobytes() if not rows else b"",
                )
            )
        yield from _table(WORDS, rows).to_batches()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                held.append(batch.slice(at, 500))
                size += held[-1].get_total_buffer_size() if batch.num_rows <= 500 else held[-1].nbytes
                if size >= BLOCK_BYTES:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    return count_words


MERGED = WORDS + ", n_words long, n_times long"
EMPTY = lower_case_words(np.empty(0, np.uint8), np.array([0]))[3][0]


def _merge_words(key: tuple, table: pa.Table) -> pa.Table:
    """A row for each kind with every word of the bucket once.

    The first row also has the numbers of different words and of all words of the bucket; an
    empty word is none.
    """
    merged = []
    by_kind: dict[int, list[dict]] = {}
    for row in table.to_pylist():
        by_kind.setdefault(row["kind"], []).append(row)
    for kind, rows in by_kind.items():
        hashes, times, sizes = (
            np.concatenate([np.frombuffer(r[name], dtype) for r in rows])
            for name, dtype in (("hashes", np.uint64), ("times", np.int64), ("sizes", np.int32))
        )
        letters = np.frombuffer(b"".join(r["letters"] for r in rows), np.uint8)
        found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ends = np.cumsum(sizes, dtype=np.int64)
        closers = [np.frombuffer(r["closers"], np.int64) for r in rows if r["closers"]]
        merged.append(
            (
                key[0].as_py(),
                kind,
                found.tobytes(),
                np.bincount(which, times).astype(np.int64).tobytes(),
                pieces(letters, ends[first] - sizes[first], ends[first]).tobytes(),
                sizes[first].tobytes(),
                np.sum([np.zeros(len(CLOSERS), np.int64), *closers], axis=0).tobytes(),
            )
        )
    hashes, times = _known_words([{"hashes": m[2], "times": m[3]} for m in merged])
    words = hashes != EMPTY
    numbers = int(words.sum()), int(times[words].sum())
    return _table(MERGED, [(*m, *(numbers if k == 0 else (0, 0))) for k, m in enumerate(merged)])


def _known_words(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words of several rows, and their counts."""
    hashes = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(r["hashes"], np.uint64) for r in rows)])
    times = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(r["times"], np.int64) for r in rows)])
    found, which = np.unique(hashes, return_inverse=True)
    return found, np.bincount(which, times, len(found)).astype(np.int64)


EVIDENCE = "part int, numbers binary"


def _evidence(key: tuple, table: pa.Table) -> pa.Table:
    """Bit counts of the words of some buckets, in parts."""
    counts = np.zeros((len(CONTEXTS), 2, SLOTS), np.float32)
    for row in table.to_pylist():
        counts += count_bits(*_words_of(row), row["kind"])
    flat = counts.ravel()
    return _table(EVIDENCE, [(k, flat[a : a + CELLS_PER_ROW].tobytes()) for k, a in enumerate(range(0, len(flat), CELLS_PER_ROW))])


def _words_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters, sizes and counts of a row's words."""
    sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
    return np.frombuffer(row["letters"], np.uint8), sizes, np.frombuffer(row["times"], np.int64)


def _sum_evidence(key: tuple, table: pa.Table) -> pa.Table:
    numbers = sum(np.frombuffer(n.as_py(), np.float32) for n in table["numbers"])
    return _table(EVIDENCE, [(key[0].as_py(), np.asarray(numbers, np.float32).tobytes())])


def _fit(vocabulary: DataFrame, counts: np.ndarray) -> MixingModel:
    """The model whose weights and refinement fit every word of the vocabulary, as often as it occurs."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(counts)

    def summed(weights: np.ndarray, refine: bool) -> np.ndarray:
        def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = 0.0
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    sums = sums + fit_sums(shared.value, weights, *_words_of(row), row["kind"], refine)
            yield pa.record_batch({"sums": pa.array([np.asarray(sums, float).tobytes()], pa.binary())})

        # One short row for each partition, whatever the number of words.
        found = vocabulary.select("kind", "letters", "sizes", "times").mapInArrow(sums_of, "sums binary").toArrow()
        nothing = fit_sums(counts, weights, *_words_of({"letters": b"", "sizes": b"", "times": b""}), 0, refine)
        return sum((np.frombuffer(s.as_py(), float) for s in found["sums"]), nothing)

    weights = np.full(WEIGHTS, START)
    for _ in range(STEPS):
        weights = better_weights(weights, summed(weights, refine=False))
    model = MixingModel.of(counts, weights, summed(weights, refine=True))
    shared.unpersist()
    return model


LISTED = "bucket int, block int, hashes binary"


def _list_words(buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def list_words(key: tuple, table: pa.Table) -> pa.Table:
        found = np.unique(lower_case_words(*joined_texts(table, "text"))[3])
        bucket = _bucket(found, buckets)
        parts = _split(np.argsort(bucket, kind="stable"), bucket)
        return _table(LISTED, [(int(bucket[p[0]]), key[0].as_py(), found[p].tobytes()) for p in parts])

    return list_words


def _look_up(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
    """The counts of the words that each block lists."""
    hashes, times = _known_words([*known.to_pylist(), {"hashes": b"\xff" * 8, "times": bytes(8)}])
    answers = []
    for row in asked.to_pylist():
        wanted = np.frombuffer(row["hashes"], np.uint64)
        at = np.searchsorted(hashes, wanted)
        answers.append((row["block"], row["bucket"], np.where(hashes[at] == wanted, times[at], 0).tobytes()))
    return _table("block int, bucket int, times binary", answers)


SCORES = "id long, n_tokens long, n_known long, known_score double, score double"


def _score_documents(
    buckets: int, model: Broadcast, closer_scores: np.ndarray, kind_scores: np.ndarray
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def score_documents(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        text, ends = joined_texts(table, "text")
        data, start, close, hashes = lower_case_words(text, ends)
        found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        bucket = _bucket(found, buckets)
        counts = np.zeros(len(found), np.int64)
        known = dict(zip(answers["bucket"].to_pylist(), answers["times"].to_pylist(), strict=True))
        for part in _split(np.argsort(bucket, kind="stable"), bucket):
            counts[part] = np.frombuffer(known[int(bucket[part[0]])], np.int64)
        a, b = start[first], close[first]
        letters = pieces(data, a, b)
        last = data[close] == END
        owner = np.cumsum(last) - last
        real = hashes != EMPTY
        size = table.num_rows
        closers = np.bincount(owner, closer_scores[np.searchsorted(CLOSERS, data[close])], size)
        # The text is of some kind; its probability is the sum over all kinds.
        scores = model.value.score(letters, b - a, len(kind_scores))
        by_kind = np.stack([np.bincount(owner, s[which], size) for s in scores]) + kind_scores[:, None]
        best = by_kind.max(axis=0)
        return pa.table(
            {
                "id": table["id"],
                "n_tokens": pa.array(np.bincount(owner[real], minlength=size)),
                "n_known": pa.array(np.bincount(owner[real], counts[which][real] > 0, size).astype(np.int64)),
                "known_score": pa.array(np.bincount(owner[real], np.log10(counts + 1.0)[which][real], size).astype(float)),
                "score": pa.array(closers + best + np.log10((10 ** (by_kind - best)).sum(axis=0))),
            }
        )

    return score_documents


def score_texts(
    docs: DataFrame, learns: Column, kind_column: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How probable each text is to a model of the texts that ``learns`` marks, and to plain word counts.

    Texts are lower-cased (A to Z) and read as words and the spaces that close them. A word's
    bits are predicted from hashed contexts within the word, mixed with gated weights and
    refined. Contexts are learned for the most frequent values of ``kind_column``, such as the
    language, and ``score`` is the log10 probability of the whole text, whatever its kind. ``base_score`` adds up the
    log10 of (count + 1) / (words + different words + 1) over the words and one end per text.
    Word counts, contexts and mixing weights come from all learning texts. Null texts count as empty. Ids are integers, one per text. Returns
    the id, n_tokens, n_known, train_tokens, base_score and score.
    """
    storage_dir(docs.sparkSession)
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), learns.alias("learns"), F.col(kind_column).cast("string").alias("kind"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks, buckets = max(parts, size // BLOCK_BYTES), max(parts, size // BLOCK_BYTES)

    learning = source.where("learns").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS).collect()
    names = [row["kind"] for row in learning if row["kind"] is not None]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("kind")), F.lit(0))
    source = source.withColumn("kind", F.greatest(number - 1, F.lit(0)).cast("int"))  # others count as the first
    in_kind = np.array([row["count"] for row in learning if row["kind"] is not None] or [1])

    words = source.where("learns").select("kind", "text").mapInArrow(_count_words(buckets), WORDS)
    vocabulary = words.groupBy("bucket").applyInArrow(_merge_words, MERGED).checkpoint()
    sums = vocabulary.agg(F.sum("n_words"), F.sum("n_times")).first()
    n_texts = source.where("learns").count()
    different, total = (sums[0] or 0) + (n_texts > 0), (sums[1] or 0) + n_texts

    # About a twelfth of the buckets' rows per task, so that few tables of counts are summed.
    groups = max(1, buckets // 12)
    evidence = (
        vocabulary.withColumn("part", F.col("bucket") % groups)
        .groupBy("part")
        .applyInArrow(_evidence, EVIDENCE)
        .groupBy("part")
        .applyInArrow(_sum_evidence, EVIDENCE)
        .orderBy("part")
        .toArrow()
    )
    closers = vocabulary.select("closers").toArrow()["closers"]
    closers = sum((np.frombuffer(c.as_py(), np.int64) for c in closers), np.zeros(len(CLOSERS), np.int64)) + 1
    counts = np.frombuffer(b"".join(evidence["numbers"].to_pylist()), np.float32)
    counts = counts.reshape(len(CONTEXTS), 2, SLOTS) if len(counts) else np.zeros((len(CONTEXTS), 2, SLOTS), np.float32)
    model = spark.sparkContext.broadcast(_fit(vocabulary, counts))

    by_block = source.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")
    answers = (
        by_block.applyInArrow(_list_words(buckets), LISTED)
        .groupBy("bucket")
        .cogroup(vocabulary.select("bucket", "hashes", "times").groupBy("bucket"))
        .applyInArrow(_look_up, "block int, bucket int, times binary")
    )
    scored = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _score_documents(buckets, model, np.log10(closers / closers.sum()), np.log10(in_kind / in_kind.sum())), SCORES
    )
    end_score = float(np.log10(n_texts + 1))
    return scored.select(
        F.col("id").alias(id_column),
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_score") + end_score - (F.col("n_tokens") + 1) * float(np.log10(total + different + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of six sevenths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out, "lang").withColumn("held_out", held_out)
