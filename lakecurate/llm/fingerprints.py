"""Order MinHash fingerprints, whose likeness follows edit distance.

Plain MinHash sees a text as a set and cannot tell a text from its shuffled
parts.  Here every k-mer carries its occurrence number, each slot selects the
smallest few under its own order, and hashes them in the order in which they
stand in the text.  Two texts agree on a slot only if they share these k-mers
and their order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecurate.llm.storage import text_or_empty

SLOTS = 64
KMER = 8
SELECTED = 2
BLOCK = 8192
DIGITS = 4  # hex digits per slot

_odd = np.random.default_rng(7).integers(0, 1 << 31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def numbered_kmers(text: str) -> np.ndarray:
    """A hash of each k-mer together with the number of equal ones before it."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    if len(points) < KMER:
        points = np.r_[points, np.zeros(KMER - len(points), np.uint64)]
    n = len(points) - KMER + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(KMER):
        hashes = hashes * np.uint64(0x100000001B3) + points[i : i + n]
    hashes = _mixed(hashes)
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    new = np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]]
    starts = np.flatnonzero(new)
    place = np.arange(n)
    number = np.empty(n, np.uint64)
    number[order] = place - starts[np.cumsum(new) - 1]
    return _mixed(hashes + number * np.uint64(0xD6E8FEB86659FD93))


def fingerprint(text: str) -> str:
    """The fingerprint of a text: ``DIGITS`` hex digits for each of ``SLOTS`` slots."""
    kmers = numbered_kmers(text)
    values, places = [], []
    for at in range(0, len(kmers), BLOCK):
        # Multiplying by an odd number orders the k-mers anew for every slot.
        ranks = (kmers[at : at + BLOCK] >> np.uint64(32)).astype(np.uint32)[None, :] * _odd[:, None]
        for _ in range(min(SELECTED, ranks.shape[1])):
            least = ranks.argmin(axis=1)[:, None]
            values.append(np.take_along_axis(ranks, least, 1))
            places.append(least + at)
            np.put_along_axis(ranks, least, np.uint32(0xFFFFFFFF), 1)
    value, place = np.concatenate(values, axis=1), np.concatenate(places, axis=1)
    chosen = np.argsort(value, axis=1, kind="stable")[:, :SELECTED]
    in_text_order = np.sort(np.take_along_axis(place, chosen, 1), axis=1)
    slots = np.zeros(SLOTS, np.uint64)
    for column in in_text_order.T:
        slots = _mixed(slots * np.uint64(31) + kmers[column])
    return (slots >> np.uint64(64 - 4 * DIGITS)).astype(f">u{DIGITS // 2}").tobytes().hex()


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.string())


def with_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``documents`` with a fingerprint column for each text column (text -> new name).

    A null text has the fingerprint of an empty one; equal texts have equal ones.
    """
    return documents.withColumns({new: _fingerprints(text_or_empty(text)) for text, new in columns.items()})


def likeness(a: str, b: str) -> Column:
    """The share of slots on which two fingerprint columns agree, from 0 to 1."""
    slot = lambda column, i: F.substr(F.col(column), i * DIGITS + 1, F.lit(DIGITS))
    equal = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: slot(a, i) == slot(b, i))
    return F.size(equal) / F.lit(float(SLOTS))
