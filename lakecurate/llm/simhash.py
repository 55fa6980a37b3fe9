"""Near-duplicate documents by SimHash, found through Golay-code fuzzy keys.

A 64-bit fingerprint is cut into three segments.  Two fingerprints that differ
in at most four bits differ in at most two of them over some pair of segments
(the pigeonhole principle), and then some word lies within one bit of both
pairs.  The binary Golay code decodes every 23-bit word to one codeword, so
giving each fingerprint the codeword indices of its own segment pairs and of
all their one-bit neighbours makes such two share a key.  Rows that share a key
are compared bit by bit, so the keys never decide a link on their own.

Only distinct fingerprints take part.  Within a key, links are followed from
one fingerprint to the next and everything reached leaves the search, so a
dense group of near copies costs little more than its size and yields one row
per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import free_name, text_or_empty
from lakecurate.sources.parquet import stored
from lakecurate.operators.clusters import connected_components

MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, of the binary Golay code


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included; no words give 0."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest, last = xxhash.xxh64_intdigest, shingle_words - 1
    if len(starts) <= last:
        return digest(joined, SEED)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "simhash"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


@lru_cache(maxsize=1)
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every single bit, and for every remainder the error pattern of at most three bits."""
    remainders = []
    for bit in range(23):
        value = 1 << bit
        for shift in range(bit, 10, -1):
            if value >> shift & 1:
                value ^= GENERATOR << (shift - 11)
        remainders.append(value)
    errors = np.zeros(1 << 11, np.uint32)
    for a in range(23):
        for b in range(a, 23):
            for c in range(b, 23):
                bits = {a, b, c}
                if len(bits) == 3 or a == b:
                    pattern = sum(1 << x for x in bits)
                    rest = 0
                    for x in bits:
                        rest ^= remainders[x]
                    errors[rest] = pattern
    return np.array(remainders, np.uint32), errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit word."""
    remainders, errors = _syndromes()
    rest = np.zeros(words.shape, np.uint32)
    for bit, remainder in enumerate(remainders):
        rest ^= ((words >> np.uint32(bit)) & np.uint32(1)) * remainder
    return (words ^ errors[rest]) >> np.uint32(11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for the distinct keys of every fingerprint."""
    near = []
    for start, width in SEGMENTS:
        segment = ((prints >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.uint32)
        flips = np.array([0, *(1 << bit for bit in range(width))], np.uint32)
        near.append(codeword_index(segment[:, None] ^ flips).astype(np.int64))
    keys = []
    for pair, (i, j) in enumerate(SEGMENT_PAIRS):
        a, b = near[i], near[j]
        tag = pair << 24
        keys += [tag | a << 12 | b[:, :1], tag | a[:, :1] << 12 | b[:, 1:]]
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.ones(table.shape, bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(fresh)[0], table[fresh]


def linked_groups(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """(member, root) of the groups that links of at most ``bits`` differing bits make of distinct fingerprints."""
    links, left = [], prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached, first = [root], True
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                if first:
                    links.append((root, root))
                    first = False
                links += [(x, root) for x in found]
    return links


def fingerprint_links(distinct: DataFrame, bits: int) -> DataFrame:
    """(``simhash``, ``root``) rows that connect all linked fingerprints of a table of distinct ones."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(prints), 4096):
                block = prints[at : at + 4096]
                rows, keys = fuzzy_keys(block)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(block[rows].view(np.int64))], ["key", "simhash"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def ready(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
            sizes = np.diff(np.r_[starts, len(keys)])
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= bits] if len(pairs) else pairs
            a, b = prints[pairs], prints[pairs + 1] if len(pairs) else prints[pairs]
            more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in linked_groups(prints[s : s + n], bits)]
            members = np.r_[a, b, np.array([x for x, _ in more], np.uint64)].astype(np.uint64)
            roots = np.r_[a, a, np.array([x for _, x in more], np.uint64)].astype(np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(members.view(np.int64)), pa.array(roots.view(np.int64))], ["simhash", "root"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(keys):
                continue
            # The last key may go on in the next batch: hold its rows back.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:cut], prints[:cut]))
                yield ready(np.concatenate([k for k, _ in held]), np.concatenate([p for _, p in held]))
                held = []
            held.append((keys[cut:], prints[cut:]))
        if held:
            yield ready(np.concatenate([k for k, _ in held]), np.concatenate([p for _, p in held]))

    keys = distinct.select("simhash").mapInArrow(keyed, "key long, simhash long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "simhash long, root long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints that differ in at most ``bits`` (0 to 4) bits are linked, and a
    component's id is the smallest ``doc_id`` reachable over links.  Null and
    blank texts have fingerprint zero and are linked like any other.  Repeated
    rows share a component; a row without ``doc_id`` joins the component of its
    fingerprint, which is null if no row of it has an id.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find links of at most {MAX_BITS} bits")
    prints = stored(fingerprints(documents, shingle_words), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(distinct, bits), node="simhash", group="root")
    groups = distinct.join(labels, "simhash", "left").withColumn("group", F.coalesce("cluster_id", "simhash"))
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "group").select("simhash", "component_id")
    return prints.join(found, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(documents: DataFrame, shingle_words: int = 4, bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without the near copies of a document with a smaller id.

    Of rows that repeat an id and a text one stays.  Different texts under one id
    stay or go each by itself, and rows without an id stay as they are.
    """
    extra = near_duplicates(documents, shingle_words, bits).where("doc_id <> component_id").select("doc_id", "fingerprint").distinct()
    counts = documents.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    # Usually none, so their size is settled before anything is shuffled for them.
    again = stored(counts.where("n > 1").select("doc_id"), "repeated-ids")
    once = documents.join(extra.select("doc_id").unionByName(again).distinct(), "doc_id", "left_anti")

    @F.arrow_udf("string")
    def printed(texts: pa.Array) -> pa.Array:
        return pa.array([f"{fingerprint(text, shingle_words):016x}" for text in texts.to_pylist()], pa.string())

    mark = free_name("fingerprint", documents.columns)
    several = documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(mark, printed(text_or_empty()))
    kept = several.join(extra.withColumnRenamed("fingerprint", mark), ["doc_id", mark], "left_anti").drop(mark)
    return once.select(documents.columns).unionByName(kept.select(documents.columns))
