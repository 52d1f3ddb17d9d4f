"""Pack tokenised documents into fixed-size training windows with little padding."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import text_slices
from pitchlab.llm.byte_tokens import byte_tokenizer
from pitchlab.llm.tables import read_table, tokenizer_file

END_OF_DOCUMENT = 0
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def balanced_windows(sizes: list[int], windows: int) -> np.ndarray:
    """Deal sizes into windows of near-equal sums by largest differencing.

    Every size starts as a partial partition with one filled window. The two partitions with
    the largest imbalance are merged again and again, the fullest windows of one with the
    emptiest of the other; only differences within a partition are kept. Returns the window
    of each size.
    """
    count = len(sizes)
    left, right = np.full(2 * count, -1), np.full(2 * count, -1)
    nodes, heap = count, []
    for item, size in enumerate(sizes):
        sums, slots = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], slots[0] = size, item
        heap.append((-size, item, sums, slots))
    heapq.heapify(heap)
    turn = count
    while len(heap) > 1:
        _, _, sums, slots = heapq.heappop(heap)
        _, _, other_sums, other_slots = heapq.heappop(heap)
        sums, other_slots = sums + other_sums[::-1], other_slots[::-1]
        both = np.flatnonzero((slots >= 0) & (other_slots >= 0))
        new = np.arange(nodes, nodes + len(both))
        left[new], right[new] = slots[both], other_slots[both]
        nodes += len(both)
        slots = np.maximum(slots, other_slots)
        slots[both] = new
        order = np.argsort(-sums, kind="stable")
        sums, slots = sums[order] - sums[order[-1]], slots[order]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, slots))
        turn += 1
    window = np.full(2 * count, -1)
    for place, node in enumerate(heap[0][3]):
        if node >= 0:
            window[node] = place
    for node in range(nodes - 1, count - 1, -1):  # a merged node is made after its parts
        window[left[node]] = window[right[node]] = window[node]
    return window[:count]


def fitting_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The fewest balanced windows, from the least possible upwards, that all fit the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        window = balanced_windows(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += max(1, windows // 100)


def _packer(path: str, capacity: int, block_pieces: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []

        def place_waiting() -> None:
            nonlocal sequence
            window = fitting_windows([piece[2] for piece in waiting], capacity)
            filled = np.zeros(window.max() + 1, np.int64)
            for place, (doc, start, length, total, ids) in zip(window.tolist(), waiting, strict=True):
                rows.append((doc, start, length, total, sequence + place, int(filled[place]), ids))
                filled[place] += length
            sequence += len(filled)
            waiting.clear()

        for batch in text_slices(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = tokenizer.encode(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, total, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                    sequence += 1
                for start in range(whole, total, capacity // 2):
                    length = min(capacity // 2, total - start)
                    waiting.append((doc, start, length, total, ids[4 * start : 4 * (start + length)]))
                if len(waiting) >= block_pieces:
                    place_waiting()
                if len(rows) >= block_pieces:
                    yield _table(rows)
                    rows.clear()
        if waiting:
            place_waiting()
        yield _table(rows)

    return pack


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in PIECES]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    block_pieces: int = 1024,
) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a window of at most ``capacity`` ids.

    A document is its ids and the end id 0; a null or empty text is the end id alone. Whole
    windows of a long document stand alone; what remains is cut at half a window at most and
    dealt, ``block_pieces`` at a time, into near-equal windows by multiway differencing. The
    number of windows rises until none exceeds the capacity. Works within each partition, so
    nothing is shuffled; repeated rows are packed as often as they occur, and other columns
    are ignored. Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit integers).
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(_packer(tokenizer_path, capacity, block_pieces), schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 ids, one row per piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
