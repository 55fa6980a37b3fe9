"""Passages that stand in more than one place, removed wherever they come later.

A passage is any run of at least ``MIN_WORDS`` words, wherever it starts and ends.
Each run of that length has a mark: the smallest digest among the shorter runs
inside it, so equal runs have equal marks, and neighbours mostly share one.  Only
runs whose mark stands in several places are then compared as a whole, by digest
over the corpus.  The earliest occurrence of each, by document and position,
stays; overlapping later ones join to one passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.llm.storage import text_or_empty
from lakecurate.sources.parquet import stored

MIN_WORDS = 50
WORD = re.compile(r"\S+")
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def run_digests(words: np.ndarray, size: int) -> np.ndarray:
    """A digest of every ``size`` neighbours in ``words``, from differences of one running sum."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    found = (sums[size:] - sums[:-size]) * np.cumprod(np.full(len(words) - size + 1, INVERSE, np.uint64))
    for shift in (32, 29):
        found = (found ^ (found >> np.uint64(shift))) * np.uint64(FACTOR)
    return found ^ (found >> np.uint64(32))


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours in ``values``."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :])


def runs_and_marks(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Digest and mark of every run of ``min_words`` words, without regard to case and spacing."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    runs = run_digests(words, min_words)
    short = _short(min_words)
    marks = smallest(run_digests(words, short), min_words - short + 1) if len(runs) else runs
    return runs.view(np.int64), marks.view(np.int64)


def _short(min_words: int) -> int:
    return max(1, 2 * min_words // 5)


def texts_with_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``text`` of all documents that may share a passage, with the ``marks`` that stand in several places."""
    reach = min_words - _short(min_words) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found, places = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                marks = runs_and_marks(text, min_words)[1]
                if len(marks):
                    first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
                    found.append(marks[first])
                    # One place reaches no further, so a longer stretch has the mark twice.
                    places.append(1 + (np.diff(first, append=len(marks)) > reach))
                    owners.append(np.full(len(first), row))
            if found:
                ids = batch.column(0).take(pa.array(np.concatenate(owners)))
                columns = [pa.array(np.concatenate(found)), ids, pa.array(np.concatenate(places).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "doc_id", "places"])

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    marks = texts.mapInArrow(run, "mark long, doc_id long, places int")
    # Stored, so that the join below has a plain shuffle on both sides: only then
    # does adaptive execution split a mark that very many documents share.
    several = stored(marks.groupBy("mark").agg(F.sum("places").alias("n")).where("n > 1").select("mark"), "repeated-marks")
    shared = marks.join(several, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    return stored(texts.join(shared, "doc_id"), "texts-with-repeats")


def passages_in(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove from the result of ``texts_with_repeats``, as ``repeated_passages`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, shared) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                runs, marks = runs_and_marks(text, min_words)
                at = np.flatnonzero(np.isin(marks, shared.values.to_numpy(zero_copy_only=False)))
                spans = np.array([m.span() for m in WORD.finditer(text)], np.int32).reshape(-1, 2)
                ids = batch.column(0).take(pa.array(np.full(len(at), row)))
                places = [pa.array(x) for x in (at.astype(np.int32), spans[at, 0], spans[at + min_words - 1, 1])]
                yield pa.RecordBatch.from_arrays([pa.array(runs[at]), ids, *places], ["digest", "doc_id", "word", "start", "end"])

    runs = texts.select("doc_id", "text", "marks").mapInArrow(run, "digest long, doc_id long, word int, start int, end int")
    place = F.struct("doc_id", "word")
    firsts = runs.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Stored for the same reason as the marks.
    firsts = stored(firsts.select("digest", "first"), "repeated-runs")
    # Within one document, a run that overlaps its first occurrence is no copy of it.
    later = runs.join(firsts, "digest").where(f"doc_id > first.doc_id OR word >= first.word + {min_words}")
    order = Window.partitionBy("doc_id").orderBy("word")
    apart = F.col("word") > F.lag("word", 1, -min_words - 1).over(order) + min_words
    return (
        later.withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(order))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("word") - F.min("word") + min_words).cast("long").alias("n_words"),
            F.min("first.doc_id").alias("first_doc_id"),
        )
        .drop("passage")
    )


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``start``, ``end``, ``n_words`` and ``first_doc_id``.

    Documents rank by ``doc_id``; ``first_doc_id`` is the earliest one with words
    of the passage, of which others may hold the rest.  Texts are compared
    without regard to case and spacing.  Rows without an id or without words have
    no passages; rows that repeat an id count as one document.
    """
    return passages_in(texts_with_repeats(documents, min_words), min_words)


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that lose passages: ``doc_id``, the remaining ``text``, ``removed`` and ``kept``.

    ``removed`` lists the passages; ``kept`` the (start, end) of each remaining
    part in the original text, so offsets in it can still be told.
    """
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "n_words", "first_doc_id"))).alias("removed"))
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    part = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    before = F.transform(
        "removed", lambda x, i: part(F.when(i == 0, F.lit(0)).otherwise(F.get("removed", i - 1)["end"]), x["start"])
    )
    rest = F.array(part(F.element_at("removed", -1)["end"], F.length("text")))
    kept = F.filter(F.concat(before, rest), lambda x: x["end"] > x["start"])
    parts = F.transform("kept", lambda x: F.substr(F.col("text"), x["start"] + 1, x["end"] - x["start"]))
    return (
        source.join(spans, "doc_id")
        .withColumn("kept", kept)
        .select("doc_id", F.array_join(parts, "").alias("text"), "removed", "kept")
    )
