"""Structured Streaming jobs over change files landing in a folder.

Each job reads the landing folder as a file stream (new files only; the
checkpoint records which files were consumed, so a restart resumes where the
last committed batch ended) and is run with ``availableNow`` triggers by a
scheduler, or continuously.

* :func:`run_current_state` keeps the current source tables.  Every batch adds
  its winning events, which readers merge like the batch operators do --
  greatest (commit_ts, change_seq) per key, deletes kept as tombstones -- so
  late, re-delivered and out-of-order events settle correctly, a batch writes
  no more than it brought, and a replayed one changes nothing.  Optionally it also counts
  each key's distinct events, keeping a ledger of applied ``change_seq`` so a
  re-delivery is never counted twice, and calls a hook after each update
  (e.g. a Gold refresh).
* :func:`run_dedupe` passes every event on once: the first-landed copy.
* :func:`run_hourly_counts` counts distinct events per commit hour and table;
  re-deliveries count once and late events still update their window.
* :func:`run_file_quality` reports on each landed file; a file is always read
  whole within one batch, so per-batch aggregation is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.functions.columns import PHONE_PATTERN, has_shape, utc_hour_start
from lakecurate.operators.cdc import EVENT_COLUMNS, LANDING_COLUMNS, dedupe_events
from lakecurate.streaming.batches import BATCH, read_batches, write_batch
from lakecurate.streaming.ledger import EventLedger, read_if_present
from lakecurate.streaming.state import read_state, start_state, winning_events


def change_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of change rows (declared schema, new files only)."""
    reader = spark.readStream.schema(S.CDC_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def _start(stream: DataFrame, handler, checkpoint: str, mode: str = "append", once: bool = True):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def first_copies(batch: DataFrame) -> DataFrame:
    """Each event of a batch once: the copy that landed first, all columns unchanged.

    The rows stay dealt out by ``change_seq``, so that looking them up in the
    event ledger moves only the ledger's numbers.
    """
    first = Window.partitionBy(S.CHANGE_SEQ).orderBy(*LANDING_COLUMNS, *S.IMAGE_COLUMNS)
    return batch.withColumn("__r", F.row_number().over(first)).where(F.col("__r") == 1).drop("__r")


# Current state ---------------------------------------------------------------


class StateUpdater:
    """``foreachBatch`` handler adding each batch's winning events to the stored state."""

    def __init__(
        self,
        state_path: str,
        ledger: EventLedger | None = None,
        after_update: Callable[[DataFrame, int], None] | None = None,
    ):
        self.state_path = state_path
        self.ledger = ledger
        self.after_update = after_update

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = F.col(S.INGEST_TS).alias("first_ingest_ts")
        events = first_copies(batch).select(*EVENT_COLUMNS, *S.IMAGE_COLUMNS, first)
        if self.ledger is None:
            write_batch(winning_events(events.withColumn("num_eventos", F.lit(0).cast("bigint"))), self.state_path, batch_id)
            return
        # Only events that no earlier batch applied count; a replay
        # overwrites its own entry in the ledger.
        fresh = self.ledger.unseen(events, batch_id, landed=batch).persist()
        try:
            write_batch(winning_events(fresh.withColumn("num_eventos", F.lit(1).cast("bigint"))), self.state_path, batch_id)
            if self.after_update is not None:
                self.after_update(fresh, batch_id)
            # Last, as writing to the ledger makes Spark drop what it keeps of `fresh`, which was read from it.
            self.ledger.record(fresh, batch_id)
        finally:
            fresh.unpersist()


def run_current_state(
    spark: SparkSession,
    landing: str,
    state_path: str,
    checkpoint: str,
    snapshot: DataFrame | None = None,
    files_per_batch: int | None = None,
    ledger_root: str | None = None,
    after_update: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Fold every newly landed change file into the state, then stop.

    With a ``snapshot`` the state holds its rows from the start, also while no
    change file has landed.  With a ledger each key's distinct events are counted,
    and ``after_update`` gets the events that are new in a batch once they are stored.
    """
    if snapshot is not None:
        start_state(snapshot, state_path)
    ledger = EventLedger(spark, ledger_root) if ledger_root else None
    updater = StateUpdater(state_path, ledger, after_update)
    query = _start(change_stream(spark, landing, files_per_batch), updater, checkpoint)
    query.awaitTermination()


def latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state after the newest batch (tombstones included)."""
    return read_state(spark, state_path)


def live_from_state(state: DataFrame) -> DataFrame:
    """Current rows of a state: tombstoned keys removed."""
    return state.where(F.col(S.OP) != S.OP_DELETE).select(
        *S.CDC_KEY, *S.IMAGE_COLUMNS, F.col(S.COMMIT_TS).alias("last_commit_ts")
    )


# De-duplication ----------------------------------------------------------------


class DedupeWriter:
    """Emit each event once: the copy with the earliest ``ingest_ts``.

    Within a batch the earliest copy per ``change_seq`` is kept; events an
    earlier batch already emitted are removed with the event ledger.  Batch
    ``n`` writes ``<out>/lote=n`` and its ledger entry (a replay replaces
    both), so restarts neither lose nor duplicate events.
    """

    def __init__(self, spark: SparkSession, out_root: str, ledger_root: str):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.ledger = EventLedger(spark, ledger_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.ledger.unseen(first_copies(batch), batch_id, landed=batch), self.out_root, batch_id)
        emitted = self.spark.read.schema(S.CDC_SCHEMA).parquet(f"{self.out_root}/{BATCH}={batch_id}")
        self.ledger.record(emitted, batch_id)


DEDUPE_SCHEMA = T.StructType(list(S.CDC_SCHEMA.fields) + [T.StructField("lote", T.LongType())])


def read_dedupe_output(spark: SparkSession, out_root: str) -> DataFrame:
    """Every event emitted so far, with the batch (``lote``) that emitted it."""
    return read_if_present(spark, out_root, DEDUPE_SCHEMA)


def run_dedupe(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    ledger_root: str | None = None,
):
    """Emit every newly landed event once; the ledger defaults to ``<out_root>_ledger``."""
    writer = DedupeWriter(spark, out_root, ledger_root or f"{out_root.rstrip('/')}_ledger")
    query = _start(change_stream(spark, landing, files_per_batch), writer, checkpoint)
    query.awaitTermination()


# Hourly counts -------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField(S.SOURCE_TABLE, T.StringType()),
        T.StructField("num_eventos", T.LongType()),
        T.StructField("num_delecoes", T.LongType()),
    ]
)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and deletes per one-hour commit window (UTC, aligned to the hour) and table."""
    start = utc_hour_start(S.COMMIT_TS)
    return events.groupBy(start.alias("window_start"), S.SOURCE_TABLE).agg(
        F.count(F.lit(1)).alias("num_eventos"),
        F.count_if(F.col(S.OP) == S.OP_DELETE).alias("num_delecoes"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        S.SOURCE_TABLE,
        "num_eventos",
        "num_delecoes",
    )


class HourlyCounter:
    """``foreachBatch`` handler adding each batch's new events to the hourly table.

    Copies are folded inside the batch by a hash aggregation with a map-side
    step (so even a very often re-delivered event never sits in one task), and
    events counted by an earlier batch are dropped through the ledger.  The
    batch's own counts are stored; :func:`hourly_table` adds them up, so late
    events update their own window.
    """

    def __init__(self, spark: SparkSession, out_root: str, ledger_root: str):
        self.out_root = out_root
        self.ledger = EventLedger(spark, ledger_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = dedupe_events(batch, with_image=False)
        fresh = self.ledger.unseen(events, batch_id, landed=batch).persist()
        try:
            write_batch(hourly_counts(fresh), self.out_root, batch_id)
            # Last, as writing to the ledger makes Spark drop what it keeps of `fresh`, which was read from it.
            self.ledger.record(fresh, batch_id)
        finally:
            fresh.unpersist()


def run_hourly_counts(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    ledger_root: str | None = None,
) -> None:
    """Keep the hourly table; the ledger defaults to ``<out_root>_ledger``."""
    counter = HourlyCounter(spark, out_root, ledger_root or f"{out_root.rstrip('/')}_ledger")
    query = _start(change_stream(spark, landing, files_per_batch), counter, checkpoint)
    query.awaitTermination()


def hourly_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The hourly counts over all batches."""
    counts = read_batches(spark, out_root, HOURLY_SCHEMA)
    return counts.groupBy("window_start", "window_end", S.SOURCE_TABLE).agg(
        F.sum("num_eventos").alias("num_eventos"), F.sum("num_delecoes").alias("num_delecoes")
    )


# Per-file quality ------------------------------------------------------------------


def file_quality(batch: DataFrame) -> DataFrame:
    """Volume, deletes and rule breaks per landing file."""
    image = F.col(S.OP).isin(S.OP_INSERT, S.OP_UPDATE)
    phone = F.col(S.PHONE_RAW)
    bad_phone = image & phone.isNotNull() & ~F.coalesce(has_shape(phone, PHONE_PATTERN), F.lit(False))
    bad_type = image & ~F.coalesce(F.col(S.PERSON_TYPE).isin("PF", "PJ"), F.lit(False))
    return batch.groupBy(S.LANDING_FILE).agg(
        F.count(F.lit(1)).alias("num_linhas"),
        F.countDistinct(S.CHANGE_SEQ).alias("num_eventos"),
        F.count_if(F.col(S.OP) == S.OP_DELETE).alias("num_delecoes"),
        F.count_if(bad_phone).alias("num_telefone_invalido"),
        F.count_if(bad_type).alias("num_tipo_invalido"),
    )


def run_file_quality(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append one report row per landed file; batch ``n`` owns ``<out>/lote=n``."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        (
            file_quality(batch)
            .withColumn("lote", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("lote")
            .parquet(out_root)
        )

    query = _start(change_stream(spark, landing, files_per_batch), handler, checkpoint)
    query.awaitTermination()
