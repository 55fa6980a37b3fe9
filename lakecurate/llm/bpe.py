"""A streaming byte-pair encoder and decoder with constant memory.

Byte-pair encoding applies its merges by priority, so a token can only be given
out once no later text may change it.  How far that influence reaches follows
from the merge list: a merge is undone from the right only by an earlier merge
of its last part, which in turn depends on still earlier ones.  The longest such
chain is the *lookahead*.  The encoder holds a window somewhat longer than it,
gives out the tokens that end before the lookahead and goes on behind them, so a
word of any length takes the same memory.  Ids leave in blocks, and the decoder
turns each block into bytes and these into text, holding back only the bytes of an
unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.byte_level import byte_characters
from lakecurate.llm.storage import text_or_empty

CACHED_WORDS = 300_000
CACHED_LENGTH = 64  # longer words hardly repeat
BLOCK = 65_536  # ids
# ASCII separators that str.split() takes for whitespace and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def sufficient_lookahead(merges: Iterable[tuple[str, str]], size: dict[str, int]) -> int:
    """Symbols behind a token that can decide whether it forms, at most, over all tokens.

    ``size`` tells how many symbols a token has.  Merges come in order of priority.
    """
    stolen: dict[str, int] = {}  # token -> reach of the merges so far that take it as their left part
    reach: dict[str, int] = {}
    for left, right in merges:
        far = max(
            stolen.get(right, 0),
            reach.get(right, 0),
            max(stolen.get(left, 0), reach.get(left, 0)) - size[right],
        )
        reach[left + right] = max(reach.get(left + right, 0), far)
        stolen[left] = max(stolen.get(left, 0), size[right] + far)
    return max(reach.values(), default=0)


class StreamingEncoder:
    """Encodes with a tokenizer file of lower-cased words that end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model = told["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        size = {t: max(1, len(t) - len(self.suffix) * t.endswith(self.suffix)) if self.suffix else len(t) for t in self.vocabulary}
        self.lookahead = sufficient_lookahead(merges, size) + max(size.values())
        self.window = 4 * self.lookahead
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._characters = {b: c for c, b in byte_characters().items()}
        # Words repeat: ids of short ones, with their punctuation and without.
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _merged(self, parts: list[str]) -> list[str]:
        """The tokens of a list of symbols: always the merge of highest priority, leftmost first."""
        get, none = self.ranks.get, len(self.ranks)
        order = [get(pair, none) for pair in zip(parts, parts[1:])]
        while order and (best := min(order)) < none:
            at = order.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del order[at]
            if at:
                order[at - 1] = get((parts[at - 1], parts[at]), none)
            if at < len(order):
                order[at] = get((parts[at], parts[at + 1]), none)
        return parts

    def tokens(self, symbols: Iterator[str]) -> Iterator[str]:
        """The tokens of one word, given out as soon as later symbols cannot change them."""
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= self.window:
                stable, at = len(held) - self.lookahead, 0
                for token in self._merged(held.copy()):
                    if at + len(token) > stable:
                        break
                    yield token
                    at += len(token)
                held = held[at:]
        yield from self._merged(held)

    def _symbols(self, piece: str) -> Iterator[str]:
        *first, last = piece.encode()
        for byte in first:
            yield self._characters[byte]
        yield self._characters[last] + self.suffix

    def _word(self, word: str) -> bytes:
        """Ids of a run without whitespace, as little-endian unsigned 32-bit integers."""
        # Lower-casing character by character: a final sigma has no form of its own.
        shown = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return b"".join([self._piece(piece) for piece in self._pieces.findall(shown)])

    def _piece(self, piece: str) -> bytes:
        ids = self._parts.get(piece)
        if ids is None:
            ids = np.fromiter((self.vocabulary[t] for t in self.tokens(self._symbols(piece)) if t in self.vocabulary), "<u4").tobytes()
            if len(piece) < CACHED_LENGTH:
                self._parts[piece] = ids
        return ids

    def _plain(self, text: str) -> Iterator[bytes]:
        known = self._words
        for word in regex.split(r"\p{White_Space}+", text) if SEPARATORS.search(text) else text.split():
            ids = known.get(word)
            if ids is None:
                if len(known) > CACHED_WORDS:
                    known.clear()
                if len(self._parts) > CACHED_WORDS:
                    self._parts.clear()
                ids = self._word(word)
                if len(word) < CACHED_LENGTH:
                    known[word] = ids
            yield ids

    def _parts_of(self, text: str) -> Iterator[bytes]:
        if self._specials is None or not self._specials.search(text):
            yield from self._plain(text)
            return
        for part in self._specials.split(text):
            if part in self.special:
                yield np.array([self.special[part]], "<u4").tobytes()
            else:
                yield from self._plain(part)

    def encode(self, text: str, block: int = BLOCK) -> Iterator[bytes]:
        """Ids of ``text``, as little-endian unsigned 32-bit integers, in blocks of about ``block``."""
        held, size = [], 0
        for ids in self._parts_of(text):
            held.append(ids)
            size += len(ids)
            if size >= 4 * block:
                yield b"".join(held)
                held, size = [], 0
        yield b"".join(held)


class StreamingDecoder:
    """Turns ids back into text, a block at a time.

    A file with a byte-level decoder joins its tokens' bytes, which may part a
    character; one without a decoder sets its tokens apart by spaces.  The state is
    the bytes of an unfinished character and whether a token came before.
    """

    def __init__(self, tokens: list[bytes], between: bytes = b" "):
        self._tokens = tokens
        self._between = between
        self._begun = False
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: np.ndarray) -> str:
        """The text that ``ids`` complete."""
        shown = self._between.join([self._tokens[i] for i in ids.tolist()])
        added = self._between + shown if self._begun and len(ids) else shown
        self._begun = self._begun or len(ids) > 0
        return self._characters.decode(added)

    def finish(self) -> str:
        """What is left of a character that the last id did not complete."""
        return self._characters.decode(b"", final=True)


def decoder_of(path: str) -> tuple[list[bytes], bytes]:
    """What a tokenizer file's decoder needs: the bytes of its tokens by id, and what stands between two."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    by_bytes = (told["decoder"] or {}).get("type") == "ByteLevel"
    byte = byte_characters()
    every = told["model"]["vocab"] | special
    tokens = [b""] * (max(every.values()) + 1)
    for token, i in every.items():
        tokens[i] = bytes(byte[c] for c in token) if by_bytes and token not in special else token.encode()
    return tokens, b"" if by_bytes else b" "


@lru_cache(maxsize=2)
def load(path: str) -> tuple[StreamingEncoder, tuple[list[bytes], bytes]]:
    """The encoder of a file and what its decoder needs, loaded once per process."""
    return StreamingEncoder(path), decoder_of(path)


def encode_and_decode(documents: DataFrame, tokenizer: str, block: int = BLOCK) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` and SHA-256 digests of its ids and of their decoded text.

    ``ids_sha256`` is of the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` of the text in UTF-8.  Null and empty texts have no ids, and
    texts of any length are read whole.  Repeated rows give repeated results, and an
    empty table none.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, told = load(tokenizer)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1).to_pylist():
                decoder, seen, shown, count = StreamingDecoder(*told), hashlib.sha256(), hashlib.sha256(), 0
                for ids in encoder.encode(text, block):
                    seen.update(ids)
                    shown.update(decoder.push(np.frombuffer(ids, "<u4")).encode())
                    count += len(ids) // 4
                shown.update(decoder.finish().encode())
                counts.append(count)
                ids_digests.append(seen.hexdigest())
                text_digests.append(shown.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names,
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
