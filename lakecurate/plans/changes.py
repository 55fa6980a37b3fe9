"""Queries over the database full load (``cliente_snapshot``) and its change
log (``cliente_cdc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakecurate import schema as S
from lakecurate.operators import cdc, sketches
from lakecurate.plans import jobs
from lakecurate.plans.tables import changes, silver_runs, snapshot
from lakecurate.session import fresh_path
from lakecurate.sources.parquet import read_partitioned

# Past instant (UTC) the source tables are rebuilt at.
POINT_IN_TIME = dt.datetime(2024, 7, 1)


def cdc_dedupe_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change event once, with its first landing and delivery count."""
    return cdc.replay_free(changes(spark, tables_dir))


def cdc_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last event of every key, deletes kept as tombstones."""
    return cdc.consolidate(changes(spark, tables_dir))


def cdc_live_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows from the change log alone, deleted keys removed."""
    return cdc.live_state(changes(spark, tables_dir))


def cdc_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full load with every logged change applied: the current source tables."""
    return cdc.merge(snapshot(spark, tables_dir), changes(spark, tables_dir))


def cdc_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source tables as they stood at the past instant."""
    return cdc.merge(snapshot(spark, tables_dir), changes(spark, tables_dir), at=POINT_IN_TIME)


def cdc_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that landed after a later event of their key had landed."""
    return cdc.late_arrivals(changes(spark, tables_dir))


def cdc_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, keys and deliveries per commit day, table and op."""
    return cdc.daily_stats(changes(spark, tables_dir))


def cdc_deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys currently deleted, with the delete time and their event count."""
    return cdc.deleted_keys(changes(spark, tables_dir))


def cdc_resurrected_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted again after a delete."""
    return cdc.resurrected_keys(changes(spark, tables_dir))


def cdc_most_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most distinct events."""
    return cdc.most_changed(changes(spark, tables_dir), 10)


def cdc_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture latency per source table."""
    return cdc.lag_stats(changes(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys changed per commit month."""
    return sketches.approx_distinct_by_month(changes(spark, tables_dir))


def approx_top_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter keys by events; re-deliveries are folded before sketching."""
    events = cdc.dedupe_events(changes(spark, tables_dir), with_image=False)
    return sketches.approx_top_keys(events, k=10)


def snapshot_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of both source tables into Bronze, run twice (replaces, never duplicates)."""
    path = fresh_path(spark, "bronze_snapshot")
    for _ in range(2):
        jobs.snapshot_load_job(snapshot(spark, tables_dir), path)
    written = jobs.snapshot_bronze_rows(snapshot(spark, tables_dir)).schema
    return spark.read.schema(written).parquet(path).select(
        "op", "commit_ts", "change_seq", "source_table", "cod_cliente", *S.IMAGE_COLUMNS, "dt_particao"
    )


def cdc_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change event appended to the Bronze change area and read back."""
    path = fresh_path(spark, "bronze_changes")
    jobs.land_changes(changes(spark, tables_dir), path)
    return spark.read.schema(jobs.LANDED_SCHEMA).parquet(path).select(*S.CDC_COLUMNS, "dt_particao")


def cdc_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture health: events per table, op and the key's prior state."""
    return cdc.transition_counts(snapshot(spark, tables_dir), changes(spark, tables_dir))


def cdc_audit_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every captured change altered, column by column, from which value to which."""
    return cdc.audit_trail(snapshot(spark, tables_dir), changes(spark, tables_dir))


def customer_base_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers per source table and month: at the start, gained, lost and at the end."""
    return cdc.monthly_movement(snapshot(spark, tables_dir), changes(spark, tables_dir))


def silver_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that are missing, left over or out of date in stored Silver."""
    return cdc.reconcile(silver_runs(spark, tables_dir), snapshot(spark, tables_dir), changes(spark, tables_dir))


def silver_delete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver without the customers deleted at the source."""
    root = fresh_path(spark, "silver_deletes")
    silver_runs(spark, tables_dir).write.partitionBy(S.RUN_DATE).parquet(f"{root}/silver")
    jobs.remove_deleted(snapshot(spark, tables_dir), changes(spark, tables_dir), f"{root}/silver", f"{root}/log")
    return read_partitioned(spark, f"{root}/silver")
