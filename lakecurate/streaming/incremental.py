"""Incremental Silver: keep the current customer state from newly landed change
files only, then bring Gold up to date after every successful update.

The state starts from the database full load (each row an insert at the load
time).  Each micro-batch reads only files the checkpoint has not consumed and
stores their winning events as a partition of its own (tombstones and per-key
event counts kept, re-deliveries counted once through the applied-event
ledger).  The batch's new events then update the Gold rows of the customers they
touch and the figures of those customers' groups.  A stop, restart or replayed
batch leaves the same Silver and Gold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.operators.gold import curate_state
from lakecurate.session import resolve_as_of
from lakecurate.streaming.changes import latest_state, run_current_state
from lakecurate.streaming.gold_upkeep import start_gold, update_gold

SILVER_COLUMNS = (
    [S.SOURCE_TABLE, S.KEY, S.NAME, S.COUNTRY, S.CITY, S.STREET, S.HOUSE_NUMBER, S.PHONE]
    + [S.BIRTH, S.UPDATED, S.PERSON_TYPE, S.INCOME, "last_commit_ts"]
)


def silver_rows(state: DataFrame) -> DataFrame:
    """Curated live rows of a state: upper-cased name, validated phone."""
    live = state.where(F.col(S.OP) != S.OP_DELETE).withColumnRenamed(S.COMMIT_TS, "last_commit_ts")
    return curate_state(live).select(*SILVER_COLUMNS)


def incremental_silver_job(
    spark: SparkSession,
    landing: str,
    silver_root: str,
    checkpoint: str,
    snapshot: DataFrame,
    gold_root: str | None = None,
    as_of: dt.date | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Apply every newly landed change file to Silver, and its events to Gold after each batch."""
    day = resolve_as_of(as_of)
    if gold_root is not None:
        start_gold(snapshot, gold_root, day)
    run_current_state(
        spark,
        landing,
        f"{silver_root}/state",
        checkpoint,
        snapshot=snapshot,
        files_per_batch=files_per_batch,
        ledger_root=f"{silver_root}/ledger",
        after_update=None if gold_root is None else lambda events, batch_id: update_gold(events, gold_root, batch_id, day),
    )


def current_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver after the newest complete batch."""
    return silver_rows(latest_state(spark, f"{silver_root}/state"))
