"""Count tokens without encoding every word: lengths of frequent pieces are looked up.

White space cuts a text into pieces whose tokens do not depend on each other. A sample names the
frequent ones, and their lengths go to every worker as one small hash table. Other pieces are
encoded where they occur and remembered by that worker, so no piece is ever shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import text_slices
from pitchlab.llm.byte_tokens import byte_tokenizer
from pitchlab.llm.tables import read_table, tokenizer_file

_SPACE = r"\t-\r \x85\xa0  -     　"
#: A word with the space before it, or white space up to the last character before a word.
PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Longer pieces are encoded each time they occur, which keeps tables and caches small.
LONGEST_KNOWN = 64


class PieceEncoder:
    """Token numbers as the ``tokenizers`` library gives them, with a bounded memory of the pieces met so far.

    Short pieces of a plain byte-level vocabulary are encoded by ``tiktoken``, which starts faster.
    """

    def __init__(self, path: str, remembered: int = 262_144):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.encoded = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        split = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split["use_regex"]
        self._remembered = lru_cache(remembered)(byte_tokenizer(path).length if plain else self.encoded)

    def length(self, piece: str) -> int:
        return self._remembered(piece) if len(piece) <= LONGEST_KNOWN else self.encoded(piece)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return PieceEncoder(path)


class PieceLengths(dict):
    """Lengths of frequent pieces; a missing one is asked of the worker's encoder."""

    def __init__(self, frequent: dict[str, int], encoder: PieceEncoder):
        super().__init__(frequent)
        self.encoder = encoder

    def __missing__(self, piece: str) -> int:
        return self.encoder.length(piece)

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; one that holds a special string is left to the library."""
        if any(token in text for token in self.encoder.special):
            return self.encoder.encoded(text)
        return sum(map(self.__getitem__, PIECE.findall(text)))


def _most_frequent(path: str, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                seen.update(piece for piece in PIECE.findall(text or "") if len(piece) <= LONGEST_KNOWN)
            if len(seen) > 16 * most:
                seen = Counter(dict(seen.most_common(4 * most)))
        pieces = [piece for piece, _ in seen.most_common(most)]
        yield pa.record_batch({"piece": pa.array(pieces, pa.string()), "length": pa.array(map(piece_encoder(path).length, pieces), pa.int32())})

    return count


def frequent_lengths(texts: DataFrame, tokenizer_path: str, sample: int = 4000, most: int = 32_768) -> dict[str, int]:
    """Token numbers of the ``most`` frequent pieces in about ``sample`` rows of the column ``text``.

    The sample decides only how often a worker has to encode a piece, never a result.
    """
    rows = texts.count()
    drawn = texts.sample(min(1.0, sample / max(rows, 1)), seed=1).repartition(1)
    found = drawn.mapInArrow(_most_frequent(tokenizer_path, most), "piece string, length int").toArrow()
    return dict(zip(found["piece"].to_pylist(), found["length"].to_pylist(), strict=True))


def token_numbers(text: Column | str, tokenizer_path: str, frequent) -> Column:
    """Tokens of each text, given a broadcast table of frequent pieces' lengths; a null text has none."""

    @F.arrow_udf("long")
    def numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = PieceLengths(frequent.value, piece_encoder(tokenizer_path))
        for texts in batches:
            yield pa.array([lengths.of_text(value.as_py() or "") for value in texts], pa.int64())

    return numbers(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """The documents with ``n_tokens``: the token number of each whole text, without added tokens.

    Equal to the ``tokenizers`` library's count for vocabularies whose pre-tokens end at white
    space. A null or empty text has 0 tokens; repeated rows are counted each; an existing column
    ``n_tokens`` is replaced, and all others stay as they are.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(texts, tokenizer_path))
    return docs.withColumn("n_tokens", token_numbers(F.col(text_column), tokenizer_path, frequent))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
