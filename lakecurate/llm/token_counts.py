"""Token counts of whole texts, for planning training runs before anything is packed.

Spark deals out the texts by file size, and each task encodes them in batches of
about equal bytes, of which only the lengths leave the Python worker.  A long
text is cut into pieces first, so it takes no more memory than many short ones.
It is cut only where no token can reach across: at a single space between two
words.  A text without such places stays whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.byte_level import byte_level_encoder
from lakecurate.llm.storage import text_or_empty

PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")


class TokenCounter:
    """Counts tokens by a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece).

    Begin, end and other added tokens are left out; the strings of special tokens
    inside a text count as the file's library takes them by default.
    """

    def __init__(self, path: str):
        self.lengths: Callable[[list[str]], list[int]]
        self.cuts, self.space = True, 0  # whether texts may be cut, and how much of the space is left out
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            # Every piece of text starts a new word, and no token holds the end of one word and the start of another.
            self.space = 1
            self.cuts = not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size()))
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            return
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        splitter = told["pre_tokenizer"] or {}
        if told["normalizer"] is None and splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"]:
            encoder = byte_level_encoder(path)
            self.lengths = lambda texts: [len(encoder.encode(text)) // 4 for text in texts]
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.cuts = False
            self.lengths = lambda texts: [len(found) for found in model.encode_batch(texts, add_special_tokens=False)]

    def pieces(self, text: str, size: int) -> Iterator[str]:
        """``text`` in pieces of at least ``size`` characters whose token counts add up to its own."""
        start = 0
        while self.cuts and len(text) - start > size:
            for space in BETWEEN_WORDS.finditer(text, start + size):
                # A letter that a normalizer takes apart may turn into a space and more.
                if unicodedata.is_normalized("NFKC", text[space.start() - 1 : space.end() + 1]):
                    break
            else:
                break
            yield text[start : space.start()]
            start = space.start() + self.space
        yield text[start:]

    def count(self, texts: Iterable[str], piece: int = PIECE_CHARS, batch: int = BATCH_CHARS) -> np.ndarray:
        """The number of tokens of each text."""
        totals: list[int] = []
        waiting: list[str] = []
        owners: list[int] = []
        held = 0

        def encode() -> None:
            for row, length in zip(owners, self.lengths(waiting)):
                totals[row] += length

        for row, text in enumerate(texts):
            totals.append(0)
            for part in self.pieces(text, piece):
                waiting.append(part)
                owners.append(row)
                held += len(part)
                if held >= batch:
                    encode()
                    waiting, owners, held = [], [], 0
        encode()
        return np.array(totals, np.int64)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a file, loaded once per process."""
    return TokenCounter(path)


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    Null and empty texts have no bytes and no tokens; texts of any length are
    counted whole.  Repeated rows and rows without a ``doc_id`` give a row each, and
    an empty table none.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer).count(text.as_py() for text in texts))

    text = text_or_empty()
    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
