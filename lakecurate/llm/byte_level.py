"""Byte-level tokenizer files: their vocabulary as bytes, and exact encoding.

A byte-level vocabulary writes every byte as one printable character.  The
printable Latin-1 characters stand for themselves and the other 68 bytes, in
order, for the characters from U+0100 on.
"""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How byte-level tokenizers cut a text before they merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_characters() -> dict[str, int]:
    """The character that stands for each byte -> the byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids of a byte-level BPE file whose ids follow its merge order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        of = byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in told["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a file, loaded once per process."""
    return ByteLevelEncoder(path)
