"""Lines that many documents share, removed from all documents but one.

Every long line is reduced to a 128-bit digest of its normalised text.  The
digests are range-partitioned together with their document, so that a line of a
third of all documents spreads over many tasks, and sorted by document and
position.  One pass over the sorted rows then keeps a line's first occurrence
and marks the others.  Only runs that touch the edge of a batch need a second
look: their document counts are added up over batches.  The result is a small
compressed bitmap per document instead of its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecurate.llm.storage import free_name, text_or_empty
from lakecurate.sources.parquet import stored


def line_key(line: bytes) -> bytes:
    """The line without ASCII whitespace at its ends, A-Z lower-cased."""
    return line.strip().lower()


def line_digests(documents: DataFrame, min_chars: int) -> DataFrame:
    """(``h1``, ``h2``, ``doc_id``, ``line``) of every line whose key has ``min_chars`` code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, digests = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for place, line in enumerate(text.encode().split(b"\n")):
                    if len(line) >= min_chars:
                        key = line_key(line)
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            owners.append(row)
                            places.append(place)
                            digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            ids = batch.column(0).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids, pa.array(places, pa.int32())],
                ["h1", "h2", "doc_id", "line"],
            )

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "h1 long, h2 long, doc_id long, line int")


def _mark(min_documents: int):
    """Over rows sorted by digest and descending document: the lines to drop, and those to look at again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2, doc, line = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            if not len(doc):
                continue
            new_line = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            new_doc = new_line | np.r_[True, doc[1:] != doc[:-1]]
            run_of = np.cumsum(new_line) - 1
            documents = np.bincount(run_of, weights=new_doc).astype(np.int64)
            first = doc[np.flatnonzero(new_line)]
            edge = (run_of == 0) | (run_of == run_of[-1])
            drop = ~edge & (documents[run_of] >= min_documents) & (doc != first[run_of])
            keep = edge | drop
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (h1, h2, doc, line, edge)], ["h1", "h2", "doc_id", "line", "open"]
            )

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for dropped in batch.column(1).to_pylist():
            keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)  # whole bytes
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(packed, pa.binary())], ["doc_id", "n_dropped", "keep"])


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``doc_id``, ``n_dropped`` and ``keep`` for each document that loses lines.

    A line is dropped if its key has at least ``min_chars`` code points and stands
    in at least ``min_documents`` documents, unless this is the one with the
    greatest ``doc_id``.  ``keep`` is a compressed bitmap with a bit per line up to
    the last dropped one; later lines stay.  Rows without a ``doc_id`` are left
    out.  ``doc_id`` names a text: repeated rows count once and get one bitmap.
    """
    spread = line_digests(documents, min_chars).repartitionByRange("h1", "h2", F.desc("doc_id"))
    marked = stored(
        spread.sortWithinPartitions("h1", "h2", F.desc("doc_id"), "line").mapInArrow(
            _mark(min_documents), "h1 long, h2 long, doc_id long, line int, open boolean"
        ),
        "line-marks",
    )
    unsure = marked.where("open")
    # Stored, so that a line of very many documents stays spread over many tasks in the join below.
    shared = stored(
        unsure.groupBy("h1", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("one").alias("documents"), F.max("doc_id").alias("holder"))
        .where(F.col("documents") >= min_documents),
        "shared-lines",
    )
    late = unsure.join(shared, ["h1", "h2"]).where("doc_id <> holder")
    dropped = marked.where("NOT open").select("doc_id", "line").unionByName(late.select("doc_id", "line"))
    lists = dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return lists.select("doc_id", "lines", F.size("lines").cast("long").alias("n_dropped")).mapInArrow(
        _bitmaps, "doc_id long, n_dropped long, keep binary"
    )


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """``text`` without the lines whose bit is 0; null where there is no bitmap."""

    def one(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return None
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        return "\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i])

    return pd.Series([one(t, k) for t, k in zip(text, keep)], dtype=object)


def without_shared_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with ``text`` rewritten, and ``n_lines`` (before) and ``n_dropped`` added.

    A null or empty text has one empty line and stays as it is.  Where ``documents`` has
    a column of such a name, the new one gets underscores behind its name.
    """
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).select(
        F.col("doc_id").alias("__id"), F.col("n_dropped").alias("__dropped"), F.col("keep").alias("__keep")
    )
    text = text_or_empty()
    joined = documents.join(bitmaps, documents["doc_id"] == F.col("__id"), "left")
    return joined.withColumns(
        {
            free_name("n_lines", documents.columns): (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
            free_name("n_dropped", documents.columns): F.coalesce("__dropped", F.lit(0)).cast("long"),
            "text": F.coalesce(kept_text(F.when(F.col("__keep").isNotNull(), F.col("text")), "__keep"), "text"),
        }
    ).drop("__id", "__dropped", "__keep")
