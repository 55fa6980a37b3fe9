"""Documents packed into fixed-length token sequences with next to no padding.

Documents are tokenized and cut into pieces of at most one sequence.  How the
pieces share sequences is decided on the histogram of their lengths alone, which
has one entry per possible length whatever the corpus holds.  Lengths are placed
longest first, each into the emptiest packs that still have room; a *pattern*
stands for any number of packs filled alike.  The pieces of packs that stay
notably short are laid end to end and cut where a sequence ends.  The patterns are then
joined back to the documents by the rank of each piece among those of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.llm.byte_level import byte_level_encoder
from lakecurate.llm.storage import text_or_empty
from lakecurate.sources.parquet import stored

SEQUENCE_TOKENS = 1024
PADDING_SHARE = 128  # a sequence may lack one token in so many
END_OF_DOCUMENT = 0
RANK_GROUPS = 1024


@dataclass(frozen=True)
class Slot:
    """Pieces of one length, from ``rank`` on, that take the same place in the packs of a pattern."""

    length: int
    rank: int


@dataclass
class Pattern:
    """``count`` packs with the same slots; the i-th pack takes the i-th piece of every slot."""

    slots: list[Slot]
    count: int

    @property
    def used(self) -> int:
        return sum(slot.length for slot in self.slots)

    def split(self, n: int) -> tuple[Pattern, Pattern]:
        later = [Slot(slot.length, slot.rank + n) for slot in self.slots]
        return Pattern(self.slots, n), Pattern(later, self.count - n)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece of a length histogram, longest lengths first."""
    packs: dict[int, list[Pattern]] = defaultdict(list)  # by tokens used
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]

        def place(pattern: Pattern, used: int) -> None:
            """Puts as many pieces side by side into each pack as fit, while there are enough for all of them."""
            nonlocal rank, left
            fit = min((capacity - used) // length, left // pattern.count)
            slots = [Slot(length, rank + i * pattern.count) for i in range(fit)]
            packs[used + fit * length].append(Pattern(pattern.slots + slots, pattern.count))
            rank, left = rank + fit * pattern.count, left - fit * pattern.count

        for used in sorted(u for u in packs if packs[u] and u + length <= capacity):
            waiting, packs[used] = packs[used], []
            while waiting and left:
                pattern = waiting.pop()
                if pattern.count > left:
                    pattern, rest = pattern.split(left)
                    waiting.append(rest)
                place(pattern, used)
            packs[used] += waiting
        while left:
            place(Pattern([], max(1, left // (capacity // length))), 0)
    return [pattern for found in packs.values() for pattern in found]


def layout(patterns: list[Pattern], capacity: int, padding: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where the pieces go on one line of tokens that is cut into sequences, and the line's length.

    Each row (length, first, past, at, step) puts the piece of that length and rank
    ``first`` <= r < ``past`` at token ``at + (r - first) * step``.  Packs that lack at
    most ``padding`` tokens come first, one per sequence.  The pieces of all other
    packs follow end to end, so that a cut piece closes each gap.
    """
    rows, line = [], 0
    closed = [p for p in patterns if p.used >= capacity - padding]
    for pattern in closed:
        at = line
        for slot in pattern.slots:
            rows.append((slot.length, slot.rank, slot.rank + pattern.count, at, capacity))
            at += slot.length
        line += capacity * pattern.count
    for pattern in patterns:
        if pattern.used < capacity - padding:
            for slot in pattern.slots:
                rows.append((slot.length, slot.rank, slot.rank + pattern.count, line, slot.length))
                line += slot.length * pattern.count
    return rows, line


def last_cuts(tokens: int, capacity: int) -> list[int]:
    """Where the rest of the line after its last full sequence is cut: into powers of two, which need no padding."""
    at, cuts = tokens - tokens % capacity, []
    while at < tokens:
        cuts.append(at)
        at += 1 << ((tokens - at).bit_length() - 1)
    return cuts


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document's pieces: all but the last fill a sequence, and only the last carries its ids."""
    stop = END_OF_DOCUMENT.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows, starts, lengths, checks, totals, last = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + stop
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    checks.append(zlib.crc32(piece))
                    totals.append(total)
                    last.append(piece if len(piece) < 4 * capacity else None)
            columns = [pa.array(x, pa.int64()) for x in (starts, lengths, checks, totals)]
            owner = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([owner, *columns, pa.array(last, pa.binary())], names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: 0, 1, 2 ... among the pieces of each length.

    A length may hold a third of all pieces, so they are counted in groups by
    hash first, and each group's ranks start where the groups before it end.
    """
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)))
    sizes = pieces.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__group").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")) - 1
    return (
        pieces.withColumn("__within", within)
        .join(offsets, ["length", "__group"])
        .withColumn("rank", F.col("__before") + F.col("__within"))
        .drop("__group", "__within", "__before")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents with their place in the sequences.

    A document is its token ids under the byte-level ``tokenizer`` file, then id 0;
    a null or empty text has that id alone.  Each piece has ``doc_id``, ``start``
    (its document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence, without gaps).  A sequence lacks at most one token in
    128, or its length is a power of two.  Repeated rows are packed as often as they occur, rows without
    a ``doc_id`` too; no documents give no pieces.
    """
    spark = documents.sparkSession
    pieces = stored(tokenized_pieces(documents, tokenizer, capacity), "pieces")
    # One row per length: at most `capacity` of them.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows, tokens = layout(shortest_pack_first(histogram, capacity), capacity, capacity // PADDING_SHARE)
    plan = spark.createDataFrame(rows, "length long, first long, past long, at long, step long")
    placed = (
        ranked(pieces)
        .join(F.broadcast(plan), "length")
        .where("rank >= first AND rank < past")
        .withColumn("at", F.expr("at + (rank - first) * step"))
        .withColumn("end", F.expr("at + length"))
    )
    # The cuts of the line inside a piece: one at most where sequences are full, a few at the line's end.
    ends = F.array(*(F.lit(cut) for cut in last_cuts(tokens, capacity))).cast("array<bigint>")
    full = F.expr(f"(at div {capacity} + 1) * {capacity}")
    inside = F.filter(F.array_union(F.array(full), ends), lambda cut: (cut > F.col("at")) & (cut < F.col("end")) & (cut <= tokens))
    bounds = placed.withColumn("from", F.array_sort(F.concat(F.array("at"), inside)))
    parts = F.transform("from", lambda x, i: F.struct(x.alias("at"), F.coalesce(F.get("from", i + 1), F.col("end")).alias("end")))
    cut = bounds.withColumn("part", F.explode(parts)).selectExpr("*", "part.at - at AS cut", "part.end - part.at AS size")
    ids = F.substr("ids", (F.col("cut") * 4 + 1).cast("int"), (F.col("size") * 4).cast("int"))
    begun = F.array_max(F.filter(ends, lambda x: x <= F.col("part.at")))
    sequence = F.expr(f"part.at div {capacity}") + F.greatest(F.size(F.filter(ends, lambda x: x <= F.col("part.at"))) - 1, F.lit(0))
    return cut.select(
        "doc_id",
        (F.col("start") + F.col("cut")).alias("start"),
        F.col("size").alias("length"),
        F.when(F.col("size") == F.col("length"), F.col("ids_crc32")).otherwise(F.crc32(ids)).alias("ids_crc32"),
        "doc_tokens",
        sequence.alias("sequence_id"),
        (F.col("part.at") - F.coalesce(begun, F.expr(f"part.at div {capacity} * {capacity}"))).alias("offset"),
    )
