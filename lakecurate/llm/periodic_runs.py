"""Stretches of text that repeat the same words over and over, found at any period.

A *run* is a longest stretch of words in which words ``period`` apart are equal,
with the smallest such period and at least ``MIN_TURNS`` turns of it.  Comparing a
text with itself at every distance would take quadratic time.  Instead, each
scale (8, 16, 32 ... words) has a *synchronising set*: places that a hash of
their surroundings picks, so that equal surroundings are picked alike, and every
stretch of the scale's length holds one.  Two successive places with equal
surroundings propose their distance as a period, and comparing words settles it.
Places inside a region of much smaller period would all be picked; they are left
out, as that region is a run already found at a lower scale.  Periods under
eight words are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import text_or_empty

MIN_TURNS = 4
MIN_WORDS = 6
FIRST_SCALE = 8
BLOCK_WORDS = 500_000
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    found = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x632BE59BD9B4E019) + (left >> np.uint64(29)))
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :])


def matching(words: np.ndarray, start: int, end: int, step: int) -> int:
    """How many words from ``start`` towards ``end`` (exclusive) equal the one ``step`` further."""
    done, reach, way = 0, 64, 1 if end > start else -1
    left = abs(end - start)
    while done < left:
        size = min(reach, left - done)
        low = start + done if way > 0 else start - done - size + 1
        differs = (words[low : low + size] != words[low + step : low + step + size])[::way]
        if differs.any():
            return done + int(differs.argmax())
        done, reach = done + size, reach * 4
    return done


def short_periods(words: np.ndarray) -> dict[tuple[int, int], int]:
    """(start, end) -> period of the runs whose period is below the first scale."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(FIRST_SCALE, len(words) // MIN_TURNS + 1)):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for start, stop in edges[edges[:, 1] - edges[:, 0] >= (MIN_TURNS - 1) * period].tolist():
            runs.setdefault((start, stop + period), period)
    return runs


def synchronising_set(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The places i whose smallest hash among ``names[i : i + scale + 1]`` stands at either end.

    ``names`` holds a hash of the ``scale`` words from each place on; ``periodic`` places count as absent.
    """
    names = np.where(periodic, NONE, names)
    if len(names) <= scale:
        return np.empty(0, np.int64)
    low = smallest(names, scale + 1)
    return np.flatnonzero((low != NONE) & ((names[: len(low)] == low) | (names[scale:] == low)))


def runs_in(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in texts laid end to end, by start and period.

    ``words`` are numbers, equal for equal words.  ``lengths`` are those of the texts,
    longest first; each text ends with a number of its own, which keeps runs apart.
    """
    runs = short_periods(words)
    ends = np.cumsum(lengths)
    names = mixed(words.astype(np.uint64), np.uint64(1))
    scale = 1
    while True:
        # Texts too short for this scale are done; they stand last.
        several = int(np.searchsorted(-lengths, -MIN_TURNS * max(scale, FIRST_SCALE), side="right"))
        if not several:
            break
        names = names[: ends[several - 1]]
        wider = mixed(names[:-scale], names[scale:])  # of 2 * scale words
        if scale >= FIRST_SCALE:
            periodic = np.zeros(len(names) + 1, np.int32)
            for (start, end), period in runs.items():
                if MIN_TURNS * period <= scale <= end - start and start < len(names):
                    periodic[start] += 1
                    periodic[min(end - scale + 1, len(names))] -= 1
            places = synchronising_set(names, scale, np.cumsum(periodic[:-1]) > 0)
            places = places[places < len(wider)]
            order = np.argsort(wider[places], kind="stable")
            near, far = places[order[:-1]], places[order[1:]]
            told = (wider[near] == wider[far]) & (far - near >= scale) & (far - near < 2 * scale)
            reached: dict[int, int] = defaultdict(int)
            for start, period in sorted(zip(near[told].tolist(), (far - near)[told].tolist())):
                if start < reached[period]:
                    continue  # inside a stretch that this period has given already
                begin = start - matching(words, start - 1, -1, period) if start else 0
                end = start + matching(words, start, len(words) - period, period) + period
                reached[period] = end - period
                if end - begin >= MIN_TURNS * period:
                    runs.setdefault((begin, end), period)
        names, scale = wider, 2 * scale
    found = [(start, end - start, period) for (start, end), period in runs.items() if end - start >= MIN_WORDS]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of every text, given as its words."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) + 1 for i in order], np.int64)
    words = np.empty(lengths.sum(), np.int64)
    at = 0
    for place, i in enumerate(order):
        size = len(texts[i])
        words[at : at + size] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, size)
        words[at + size] = -1 - place
        at += size + 1
    runs = runs_in(words, lengths)
    starts = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    found: list[np.ndarray] = [runs[:0]] * len(texts)
    for place, i in enumerate(order):
        found[i] = runs[bounds[place] : bounds[place + 1]] - [starts[place], 0, 0]
    return found


def first_turns(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run repeats after its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [word for word, stays in zip(words, keep.tolist()) if stays]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` of every document.

    ``runs`` lists (start, length, period) in words, by start and period: all runs of
    at least six words and four turns.  ``text`` keeps the first turn of each, its
    words joined by single spaces.  Words are parted by ASCII whitespace.  Null and
    blank texts have no runs and an empty text; texts of any length are read whole.
    Repeated rows and rows without a ``doc_id`` give a row each, an empty table none.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def finished(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts)
        offsets = np.cumsum([0, *map(len, found)])
        columns = np.concatenate(found).T
        runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(run_type)))
        kept = pa.array([first_turns(words, runs) for words, runs in zip(texts, found)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), runs, kept], ["doc_id", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py().encode().split())
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    yield finished(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield finished(ids, texts)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per result of :func:`periodic_runs`, short enough to compare two versions of a corpus by.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a turn) of the run with
    the most turns, null without runs; and SHA-256 digests of the list of runs and of the remaining text.
    """
    # Fractions compared exactly; ties go to the smallest start, then period, which the order of `runs` gives.
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(more(x, best), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
