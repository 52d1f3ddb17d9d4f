"""Token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from pitchlab.llm.tables import tokenizer_file
from pitchlab.llm.token_counts import PieceLengths, count_tokens, document_token_counts, piece_encoder

PARTS = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "23", "!", "é", "漢", "😀", "́", "\r\n", "<|endoftext|>", "<|", "İ", "​", "\x00"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_add_up_to_the_whole_text(name):
    plain, lengths = Tokenizer.from_file(tokenizer_file(name)), PieceLengths({}, piece_encoder(tokenizer_file(name)))
    draw = random.Random(6)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 15))) for _ in range(5000)]
    texts += [" " * 1_500_000, "\n" * 1_500_000, "b" * 100_000]
    for text in texts:
        assert lengths.of_text(text) == len(plain.encode(text, add_special_tokens=False)), text[:50]


def test_odd_tables(spark):
    texts = [None, "", " ", "same words here", "same words here", "long " * 300_000, "one <|endoftext|> two"]
    rows = [(k, t, "old", None) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, piece string")
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = count_tokens(table, tokenizer_file("byte_bpe_50k.json"))
    assert found.columns == table.columns
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {k: len(plain.encode(t or "").ids) for k, t in enumerate(texts)}
    assert count_tokens(table.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_stored_documents(spark, sf_small):
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, sf_small).collect()}
    counts = {k: len(plain.encode(t, add_special_tokens=False)) for k, t in texts.items()}
    assert found == {k: (len(t.encode()), counts[k], counts[k] > 512) for k, t in texts.items()}
