"""Remove passages that already occur in an earlier document, byte for byte.

Documents are dealt into blocks. Every window of ``WINDOW`` bytes is represented by the
smallest hash among the shorter strings in it, so equal windows meet under the same key and
neighbouring windows mostly share one. First only keys travel, to find those that occur more
than once; then the stretches of text around them, which are suffix-sorted together. Adjacent
common prefixes show which windows are equal and which document had them first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlab.llm.suffix_array import shares_prefix, suffix_order
from pitchlab.llm.tables import read_table
from pitchlab.llm.text_blocks import joined_texts

WINDOW = 50
GRAM = 20
SLICE = 1 << 20
BLOCK_BYTES = 4_000_000
#: A key found in more blocks sends each of its windows under a key of its own, so that the
#: contexts of a very common phrase spread over all tasks. Fewer, at up to about 30 kB of
#: contexts a block, fit in one task, and whole stretches are much less to send.
WIDESPREAD = 2000
LAST = np.iinfo(np.int64).max


def _mixed(value: np.ndarray) -> np.ndarray:
    value = value * np.uint64(0x9E3779B97F4A7C15)
    return value ^ value >> np.uint64(32)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on."""
    words = data.astype(np.uint64)
    for half in (1, 2, 4):
        words = words[:-half] << np.uint64(8 * half) | words[half:]
    size = len(data) - GRAM + 1
    value = _mixed(words[:size])
    value = _mixed(value + words[8 : 8 + size])
    return _mixed(value + words[GRAM - 8 : GRAM - 8 + size])


def _stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and last window of every run of windows with the same smallest gram hash."""
    keys, firsts, lasts = [], [], []
    for start in range(0, len(data) - WINDOW + 1, SLICE):
        part = data[start : start + SLICE + WINDOW - 1]
        least, width, grams = _gram_hashes(part), 1, WINDOW - GRAM + 1
        while width < grams:
            step = min(width, grams - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        window = np.arange(start, start + len(least))
        inside = ends[np.searchsorted(ends, window, side="right")] - window >= WINDOW
        window, least = window[inside], least[inside]
        if len(window):
            new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (window[1:] != window[:-1] + 1)])
            keys.append(least[new])
            firsts.append(window[new])
            lasts.append(window[np.r_[new[1:], len(window)] - 1])
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)


def _in_order(table: pa.Table, text: str) -> pa.Table:
    """The rows of a block in an order of their own: a shuffle may deliver them in another one each time it is read."""
    return table.sort_by([("id", "ascending"), (text, "ascending")])


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _tag(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _keys_of_block(text: str, buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def keys_of_block(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(_stretches(*joined_texts(table, text))[0])
        bucket, tag = _bucket(keys, buckets), _tag(keys)
        order = np.argsort(bucket, kind="stable")
        held, starts = np.unique(bucket[order], return_index=True)
        return pa.table(
            {
                "bucket": pa.array(held, pa.int32()),
                "block": pa.array([key[0].as_py()] * len(held), pa.int32()),
                "tags": pa.array([t.tobytes() for t in np.split(tag[order], starts[1:])][: len(held)], pa.binary()),
            }
        )

    return keys_of_block


def _shared_tags(key: tuple, table: pa.Table) -> pa.Table:
    """For each block, its tags that another block has too, and the widespread ones among them."""
    tags = [np.unique(np.frombuffer(t, np.uint32)) for t in table["tags"].to_pylist()]
    found, counts = np.unique(np.concatenate(tags), return_counts=True)
    shared, wide = found[counts > 1], found[counts > WIDESPREAD]
    return pa.table(
        {
            "block": table["block"],
            "bucket": table["bucket"],
            "shared": pa.array([np.intersect1d(t, shared, assume_unique=True).tobytes() for t in tags], pa.binary()),
            "wide": pa.array([np.intersect1d(t, wide, assume_unique=True).tobytes() for t in tags], pa.binary()),
        }
    )


def _known(table: pa.Table, column: str) -> np.ndarray:
    """Bucket and tag of the listed keys as one sorted number each."""
    parts = [
        np.frombuffer(t, np.uint32).astype(np.int64) | b << 32
        for b, t in zip(table["bucket"].to_pylist(), table[column].to_pylist(), strict=True)
    ]
    return np.sort(np.concatenate([np.empty(0, np.int64), *parts]))


def _candidates_of_block(identity: str, text: str, buckets: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def candidates_of_block(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        table = _in_order(table, text)
        data, ends = joined_texts(table, text)
        ids = table[identity].fill_null(LAST).to_numpy()
        keys, first, last = _stretches(data, ends)
        owner = np.searchsorted(ends, first, side="right")
        # Keys that several documents of this block have count as shared too.
        order = np.lexsort((owner, keys))
        twice = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] != owner[order][:-1])
        within = np.unique(keys[order][1:][twice])
        place = _bucket(keys, buckets) << 32 | _tag(keys).astype(np.int64)
        keep = np.isin(place, _known(found, "shared")) | np.isin(keys, within)
        keys, first, last, owner, place = keys[keep], first[keep], last[keep], owner[keep], place[keep]
        wide = np.isin(place, _known(found, "wide"))
        if wide.any():
            counts = (last - first + 1)[wide]
            start = np.repeat(first[wide] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            value = np.zeros(len(start), np.uint64)
            for at in range(0, WINDOW, 5):
                value = _mixed(value + sum(data[start + at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(5)))
            keys, owner = np.r_[keys[~wide], value], np.r_[owner[~wide], np.repeat(owner[wide], counts)]
            first, last = np.r_[first[~wide], start], np.r_[last[~wide], start]
        return _by_bucket(key[0].as_py(), data.tobytes(), keys, first, last, ids[owner], buckets)

    return candidates_of_block


CANDIDATES = "bucket int, block int, texts binary, lengths binary, tags binary, stretch binary, place binary, docs binary"


def _by_bucket(
    block: int, data: bytes, keys: np.ndarray, first: np.ndarray, last: np.ndarray, docs: np.ndarray, buckets: int
) -> pa.Table:
    """Rows for each bucket: its distinct stretches of text, and where and in which documents they stand."""
    bucket = _bucket(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    rows: dict[str, list] = {name.split()[0]: [] for name in CANDIDATES.split(", ")}
    for of_bucket in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        distinct: dict[bytes, int] = {}
        tags = []
        stretch = np.empty(len(of_bucket), np.int32)
        for k, (a, b, tag) in enumerate(
            zip(first[of_bucket].tolist(), last[of_bucket].tolist(), _tag(keys[of_bucket]).tolist(), strict=True)
        ):
            piece = data[a : b + WINDOW]
            if (at := distinct.get(piece)) is None:
                at = distinct[piece] = len(distinct)
                tags.append(tag)
            stretch[k] = at
        values = (
            int(bucket[of_bucket[0]]),
            block,
            b"".join(distinct),
            np.array([len(p) for p in distinct], np.int32).tobytes(),
            np.array(tags, np.uint32).tobytes(),
            stretch.tobytes(),
            first[of_bucket].tobytes(),
            docs[of_bucket].tobytes(),
        )
        for column, value in zip(rows.values(), values, strict=True):
            column.append(value)
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    return pa.table({name: pa.array(column, kind) for (name, column), kind in zip(rows.items(), kinds, strict=True)})


def _first_documents(pieces: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For every window of the distinct pieces, in order, the smallest document that holds it in any of them."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    holder = np.where(left >= WINDOW, np.repeat(docs, lengths), LAST)
    order = suffix_order(text, WINDOW)
    run = np.cumsum(~shares_prefix(text, order, WINDOW)) - 1
    smallest = np.minimum.reduceat(holder[order], np.flatnonzero(np.diff(run, prepend=-1)))
    result = np.empty(len(text), np.int64)
    result[order] = smallest[run]
    return result[left >= WINDOW]


def _repeats_of_bucket(key: tuple, table: pa.Table) -> pa.Table:
    """Runs of windows, by block, that a smaller document holds."""
    rows = table.to_pylist()
    number: dict[bytes, int] = {}
    tags: list[int] = []
    firsts: list[int] = []
    for row in rows:
        ends = np.cumsum(np.frombuffer(row["lengths"], np.int32))
        least = np.full(len(ends), LAST)
        np.minimum.at(least, np.frombuffer(row["stretch"], np.int32), np.frombuffer(row["docs"], np.int64))
        which, start = np.empty(len(ends), np.int64), 0
        for k, (end, tag, doc) in enumerate(
            zip(ends.tolist(), np.frombuffer(row["tags"], np.uint32).tolist(), least.tolist(), strict=True)
        ):
            piece = row["texts"][start:end]
            start = end
            at = number.setdefault(piece, len(tags))
            if at == len(tags):
                tags.append(tag)
                firsts.append(doc)
            elif doc < firsts[at]:
                firsts[at] = doc
            which[k] = at
        row["which"] = which
        del row["texts"]
    pieces, docs, tag = list(number), np.array(firsts), np.array(tags)
    windows = np.array([len(p) - WINDOW + 1 for p in pieces])
    earliest = np.empty(windows.sum(), np.int64)
    starts = np.cumsum(windows) - windows
    # Pieces of one tag are sorted together; several tags share a run of bounded size.
    order = np.argsort(tag, kind="stable")
    size = np.cumsum(windows[order] + WINDOW - 1)
    new_tag = np.flatnonzero(np.diff(tag[order])) + 1
    cuts = [0]
    for at in new_tag.tolist():
        if size[at - 1] - (size[cuts[-1] - 1] if cuts[-1] else 0) >= SLICE:
            cuts.append(at)
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        part = order[a:b]
        counts = windows[part]
        to = np.repeat(starts[part] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        earliest[to] = _first_documents([pieces[k] for k in part], docs[part])
    runs = []
    for row in rows:
        which = row["which"][np.frombuffer(row["stretch"], np.int32)]
        counts = windows[which]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        later = earliest[np.repeat(starts[which], counts) + step] < np.repeat(np.frombuffer(row["docs"], np.int64), counts)
        place = np.sort((np.repeat(np.frombuffer(row["place"], np.int64), counts) + step)[later])
        first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        last = np.r_[first[1:], len(place)][: len(first)] - 1
        runs.append(np.stack([place[first], place[last]]).astype(np.int64).tobytes())
    return pa.table({"block": table["block"], "runs": pa.array(runs, pa.binary())})


def _without_repeats(text: str, schema: pa.Schema) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def without_repeats(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        table = _in_order(table, text)
        data, ends = joined_texts(table, text)
        change = np.zeros(len(data) + 1, np.int32)
        for runs in found["runs"].to_pylist():
            first, last = np.frombuffer(runs, np.int64).reshape(2, -1)
            np.add.at(change, first, 1)
            np.add.at(change, last + WINDOW, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        start = 0
        for end in ends.tolist():
            part = gone[start:end]
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False)).reshape(-1, 2)
            kept.append(data[start:end][~part].tobytes())
            removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
            start = end
        out = table.drop_columns(["block", "id"])
        out = out.append_column("kept", pa.array(kept, pa.binary()))
        return out.append_column("removed", pa.array(removed, schema.field("removed").type)).cast(schema)

    return without_repeats


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the bytes that a 50-byte string of a document with a smaller id covers.

    Texts are compared as UTF-8 bytes, as they were before any removal, and no match crosses
    documents. Adds ``kept`` (the remaining bytes, which may cut a character) and ``removed``
    (byte spans, with the end exclusive) to the columns of ``docs``, in place of any of these names. A null text counts as
    empty, a null id as the largest, and rows with the same id never remove from each other.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks, buckets = max(parts, size // BLOCK_BYTES), max(parts, size // (4 * BLOCK_BYTES))
    others = [c for c in docs.columns if c != text_column]
    dealt = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.struct(*others).alias("row"),
        F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int").alias("block"),
    )
    by_block = dealt.groupBy("block")
    shared = (
        by_block.applyInArrow(_keys_of_block("text", buckets), "bucket int, block int, tags binary")
        .groupBy("bucket")
        .applyInArrow(_shared_tags, "block int, bucket int, shared binary, wide binary")
    )
    repeats = (
        by_block.cogroup(shared.groupBy("block"))
        .applyInArrow(_candidates_of_block("id", "text", buckets), CANDIDATES)
        .groupBy("bucket")
        .applyInArrow(_repeats_of_bucket, "block int, runs binary")
    )
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    kept = [T.StructField("kept", T.BinaryType()), T.StructField("removed", spans)]
    schema = T.StructType([*dealt.select("text", "row").schema.fields, *kept])
    found = by_block.cogroup(repeats.groupBy("block")).applyInArrow(_without_repeats("text", to_arrow_schema(schema)), schema)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c not in ("kept", "removed")]
    return found.select(*columns, "kept", "removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.octet_length("text") - F.octet_length("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
