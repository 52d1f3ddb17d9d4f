"""Byte-level BPE ids of whole texts, from the vocabulary file of a public tokenizer."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# Split pattern of the vocabulary's pre-tokenizer: contractions, letters, numbers, other signs, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Byte that each character stands for in a byte-level vocabulary: printable ones are themselves, the rest follow 255."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """Ids as the ``tokenizers`` library gives them for the same file without added special tokens.

    The file's vocabulary is run by ``tiktoken``, which is several times faster on whole texts. It
    gives up on white space of about a million characters; such texts are left to ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {
            bytes(map(letters.__getitem__, token)): rank
            for token, rank in content["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids, np.uint32)

    def length(self, text: str) -> int:
        """The number of ids of a text without special strings."""
        return len(self._encoding.encode_ordinary(text))


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    return ByteTokenizer(path)
