"""Current rows of the source tables: each batch adds its winning events, readers keep the greatest.

The full load is the first batch.  As the greatest event of a key doesn't depend
on how its events were dealt into batches, nothing stored is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.operators.cdc import snapshot_events
from lakecurate.streaming.batches import BATCH, complete_batches, read_batches, write_batch

STATE_SCHEMA = T.StructType(
    [
        T.StructField(S.SOURCE_TABLE, T.StringType()),
        T.StructField(S.KEY, T.LongType()),
        T.StructField(S.OP, T.StringType()),
        T.StructField(S.COMMIT_TS, T.TimestampType()),
        T.StructField(S.CHANGE_SEQ, T.LongType()),
    ]
    + [f for f in S.CUSTOMER_SCHEMA.fields if f.name in S.IMAGE_COLUMNS]
    + [T.StructField("first_ingest_ts", T.TimestampType()), T.StructField("num_eventos", T.LongType())]
)
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]
FULL_LOAD = -1  # the batch of the full load


def winning_events(events: DataFrame) -> DataFrame:
    """One row per key: its greatest (commit_ts, change_seq), and the sum of ``num_eventos``.

    One grouped aggregation, whose map-side step keeps a hot key cheap.
    """
    # Among copies of one event the earlier landing ranks higher.
    earlier = F.negative(F.unix_micros("first_ingest_ts")).alias("__earlier")
    winner = F.max(
        F.struct(S.COMMIT_TS, S.CHANGE_SEQ, earlier, S.OP, *S.IMAGE_COLUMNS, "first_ingest_ts")
    ).alias("__w")
    merged = events.groupBy(*S.CDC_KEY).agg(F.sum("num_eventos").cast("bigint").alias("num_eventos"), winner)
    told = [F.col(c) if c in (*S.CDC_KEY, "num_eventos") else F.col(f"__w.{c}").alias(c) for c in STATE_COLUMNS]
    return merged.select(*told)


def full_load_events(snapshot: DataFrame) -> DataFrame:
    """The full load as the events before any change file: every row an insert."""
    events = snapshot_events(snapshot).withColumns(
        {"first_ingest_ts": F.col(S.COMMIT_TS), "num_eventos": F.lit(1).cast("bigint")}
    )
    return events.select(*STATE_COLUMNS)


def start_state(snapshot: DataFrame, path: str) -> bool:
    """Store the full load as the first batch; False if there is a state already."""
    if complete_batches(snapshot.sparkSession, path):
        return False
    write_batch(full_load_events(snapshot), path, FULL_LOAD)
    return True


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """One row per key after all batches, deleted keys included."""
    return winning_events(read_batches(spark, path, STATE_SCHEMA))


def rewrite_state(spark: SparkSession, path: str, new_path: str) -> None:
    """Store the state anew as a single batch, once reading many of them takes long.

    The stream goes on from ``new_path`` with its checkpoint; the old folder stays as it is.
    """
    batches = complete_batches(spark, path)
    if batches:
        write_batch(read_state(spark, path), new_path, batches[-1])


def state_after_batches(spark: SparkSession, path: str) -> DataFrame:
    """Keys, live keys, deleted keys and newest commit after each stored batch (``lote``).

    One pass: per key, each batch's winner is set against the greatest before it,
    and the differences are summed up over the batches.
    """
    rows = read_batches(spark, path, STATE_SCHEMA).select(*S.CDC_KEY, BATCH, F.struct(S.COMMIT_TS, S.CHANGE_SEQ, S.OP).alias("event"))
    order = Window.partitionBy(*S.CDC_KEY).orderBy(BATCH)
    so_far = rows.withColumn("after", F.max("event").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = so_far.withColumn("before", F.lag("after").over(order))
    alive = lambda event: F.coalesce(F.col(f"{event}.{S.OP}") != S.OP_DELETE, F.lit(False)).cast("long")
    moved = steps.groupBy(BATCH).agg(
        F.count_if(F.col("before").isNull()).alias("chaves"),
        F.sum(alive("after") - alive("before")).alias("vivas"),
        F.max(f"after.{S.COMMIT_TS}").alias("ultimo"),
    )
    # One row per batch is left.
    total = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    keys, live = F.sum("chaves").over(total), F.sum("vivas").over(total)
    return moved.select(
        BATCH,
        keys.alias("num_chaves"),
        live.alias("num_vivas"),
        (keys - live).alias("num_removidas"),
        F.max("ultimo").over(total).alias("ultimo_commit_ts"),
    )
