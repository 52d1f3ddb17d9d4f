"""SentencePiece BPE encoding and decoding with vectorised merges over many words at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import text_slices
from pitchlab.llm.tables import read_table, tokenizer_file

SPACE = "▁"
# No piece holds a space after another character, so merges never cross such a place.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 300_000
LONG_WORD = 32
NO_RANK = np.iinfo(np.int64).max


class PieceCodec:
    """Encodes and decodes as the model's own library does, without sampling or added ids.

    Supports BPE models with byte fallback, an identity normaliser and a space put before the
    text, and says so if a model is of another kind.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = SentencePieceProcessor(model_file=path)
        spec = ModelProto.FromString(model.serialized_model_proto())
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.name != "identity" or not rules.add_dummy_prefix or rules.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are, after one added space, are supported")
        self.pieces = [p.piece for p in spec.pieces]
        kinds = np.array([p.type for p in spec.pieces])
        normal = np.flatnonzero(np.isin(kinds, (1, 4, 5)))  # normal, user-defined, unused
        if any(re.search(f"[^{SPACE}]{SPACE}", self.pieces[i]) for i in normal):
            raise ValueError("pieces that hold a space after another character are not supported")
        self.bytes_from = int(np.flatnonzero(kinds == 6)[0])
        ids = {self.pieces[i]: int(i) for i in normal}
        self._symbol_of = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = i
        self._first_unknown = len(self.pieces)
        self._rank_merges(ids, [p.score for p in spec.pieces])
        self._words: dict[str, bytes] = {}
        self._shown = [
            "" if k == 3 else " ⁇ " if k == 2 else p.replace(SPACE, " ")
            for p, k in zip(self.pieces, kinds.tolist(), strict=True)
        ]

    def _rank_merges(self, ids: dict[str, int], scores: list[float]) -> None:
        """Table of pair -> (rank, merged piece), and which pieces may merge at many places at once.

        A piece is safe when nothing that starts or ends with it outranks it: then no pair that
        its merge creates can come before the other places of the same pair.
        """
        order = np.argsort([-scores[i] for i in ids.values()], kind="stable")
        rank = np.full(len(self.pieces), NO_RANK)
        rank[np.array(list(ids.values()))[order]] = np.arange(len(order))
        keys, merged = [], []
        self._safe = np.ones(len(self.pieces), bool)
        adjacent = set()
        for piece, i in ids.items():
            adjacent.update(ord(a) << 32 | ord(b) for a, b in pairwise(piece))
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                for part in (left, right):
                    if part is not None and rank[part] > rank[i]:
                        self._safe[part] = False
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(i)
        order = np.argsort(keys)
        self._keys, self._merged = np.array(keys)[order], np.array(merged)[order]
        self._adjacent = np.array(sorted(adjacent))
        self._rank = rank

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged piece (unique, as it names the piece), or NO_RANK."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank[self._merged[at]], NO_RANK)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the best merge of every word per round until no pair is left; words are segments of the flat array."""
        piece_of_rank = np.argsort(self._rank, kind="stable")
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        place = np.arange(len(symbols))
        pair = np.full(len(symbols), NO_RANK)
        same = word[1:] == word[:-1]
        pair[:-1][same] = self._pair_ranks(symbols[:-1][same], symbols[1:][same])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(pair, starts)
            lengths = np.diff(np.r_[starts, len(word)])
            open_words = best < NO_RANK
            if not open_words.all():
                keep = np.repeat(open_words, lengths)
                done.append((place[~keep], symbols[~keep], word[~keep]))
                place, symbols, word, pair = place[keep], symbols[keep], word[keep], pair[keep]
                best, lengths = best[open_words], lengths[open_words]
                starts = np.r_[0, np.cumsum(lengths)[:-1]] if len(lengths) else starts[:0]
                if not len(symbols):
                    break
            hits = np.flatnonzero(pair == np.repeat(best, lengths))
            piece = piece_of_rank[pair[hits]]
            first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            # Among neighbouring places of a pair of equal symbols every other one merges, from the left.
            run = np.r_[True, (hits[1:] != hits[:-1] + 1) | first[1:]]
            odd = (np.arange(len(hits)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 1
            taken = first | (self._safe[piece] & ~odd)
            hits, piece = hits[taken], piece[taken]
            symbols[hits] = piece
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            moved = np.cumsum(left) - 1
            place, symbols, word, pair = place[left], symbols[left], word[left], pair[left]
            hits = moved[hits]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[hits] = touched[hits - 1] = True  # the spare last place takes what precedes the first
            changed = np.flatnonzero(touched[:-1])
            pair[changed] = NO_RANK
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        place, symbols, word = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(place)
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        symbols = self._symbol_of[letters]
        unknown, which = np.unique(letters[symbols < 0], return_inverse=True)
        symbols[symbols < 0] = self._first_unknown + which
        lengths = np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        # In long words, characters that stand side by side in no piece end a segment as well.
        ends = np.zeros(len(letters) - 1, bool)
        long = np.flatnonzero((lengths > LONG_WORD)[owner[:-1]])
        pairs = letters[long] << 32 | letters[long + 1]
        ends[long] = self._adjacent[np.minimum(np.searchsorted(self._adjacent, pairs), len(self._adjacent) - 1)] != pairs
        segment = np.r_[0, np.cumsum(ends | (owner[1:] != owner[:-1]))]
        first = np.r_[0, np.flatnonzero(np.diff(segment)) + 1]
        symbols, segment = self._merge(symbols, segment)
        word = owner[first][segment]
        if len(unknown):
            spelled = [np.frombuffer(chr(c).encode("utf-8", "surrogatepass"), np.uint8) + np.int64(self.bytes_from) for c in unknown.tolist()]
            sizes = np.ones(len(symbols), np.int64)
            strange = np.flatnonzero(symbols >= self._first_unknown)
            which = symbols[strange] - self._first_unknown
            sizes[strange] = np.array([len(s) for s in spelled])[which]
            to = np.cumsum(sizes) - sizes
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            for at, k in zip(to[strange].tolist(), which.tolist(), strict=True):
                symbols[at : at + len(spelled[k])] = spelled[k]
        flat = symbols.astype("<i4").tobytes()
        bounds = 4 * np.searchsorted(word, np.arange(len(words) + 1))
        for w, a, b in zip(words, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            self._words[w] = flat[a:b]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        parts = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        if new := list({w for words in parts for w in words} - self._words.keys()):
            self._learn(new)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4") for words in parts]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no valid text become replacement characters."""
        shown = self._shown
        is_byte = (ids >= self.bytes_from) & (ids < self.bytes_from + 256)
        if not is_byte.any():
            text = "".join([shown[i] for i in ids.tolist()])
        else:
            out = []
            runs = np.flatnonzero(np.r_[True, is_byte[1:] != is_byte[:-1]])
            for a, b in zip(runs, np.r_[runs[1:], len(ids)], strict=True):
                if is_byte[a]:
                    out.append(_decoded(bytes((ids[a:b] - self.bytes_from).tolist())))
                else:
                    out += [shown[i] for i in ids[a:b].tolist()]
            text = "".join(out)
        starts_with_space = len(ids) > 0 and not is_byte[0] and text.startswith(" ") and self.pieces[ids[0]].startswith(SPACE)
        return text[1:] if starts_with_space else text


def _decoded(data: bytes) -> str:
    """Text of UTF-8 bytes, with one replacement character for every byte that belongs to no character."""
    try:
        return data.decode()
    except UnicodeDecodeError as fault:
        return data[: fault.start].decode() + "�" + _decoded(data[fault.start + 1 :])


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return PieceCodec(path)


def piece_ids(text: Column | str, model_path: str) -> Column:
    """Ids of each text as an array of integers; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model_path)
        for texts in batches:
            found = codec.encode(texts.fill_null("").to_pylist())
            ends = np.cumsum([0, *(len(f) for f in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]).astype(np.int32))

    return encode(text)


def piece_text(ids: Column | str, model_path: str) -> Column:
    """Text of each array of ids; null for a null array."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model_path)
        for arrays in batches:
            values, ends = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
            yield pa.array(
                [codec.decode(values[a:b]) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], arrays.is_valid().to_pylist(), strict=True)],
                pa.string(),
            )

    return decode(ids)


def round_trip(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of each whole text and the text that they decode to, in one pass over the documents.

    Returns doc_id, ids (array of integers) and decoded. A null or empty text has no ids and
    decodes to an empty text; repeated rows stay, and other columns are ignored. A worker
    holds a few megabytes of text at a time, or one document.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in text_slices(batches, "text", most_bytes=2_000_000):
            found = codec.encode(batch.column("text").fill_null("").to_pylist())
            ends = np.cumsum([0, *(len(f) for f in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
            decoded = pa.array([codec.decode(f) for f in found], pa.string())
            yield pa.record_batch([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(code, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces, and digests of the ids and of the decoded text, for every document."""
    coded = round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
