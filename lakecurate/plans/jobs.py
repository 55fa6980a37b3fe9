"""Runnable lake jobs.  Each takes input DataFrames or paths and output paths;
the clock (``as_of``) is resolved once per job so all of its writes agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.functions.columns import age_in_years, utc_date, utc_instant, yyyymmdd
from lakecurate.operators import access, cleanse, gold, history, quality, standard
from lakecurate.operators.cdc import deleted_customers, snapshot_events
from lakecurate.session import fresh_path, resolve_as_of, resolve_instant
from lakecurate.sources.catalog import register_partitions
from lakecurate.sources.compaction import compact_partitions
from lakecurate.sources.parquet import append_partitioned, overwrite_partitions, overwrite_table, read_partitioned, stored
from lakecurate.streaming.ledger import exists

LANDING_PARTITIONS = ["dt_particao", S.SOURCE_TABLE]
# The Bronze change area: the change log plus its landing-date partition.
LANDED_SCHEMA = T.StructType(list(S.CDC_SCHEMA.fields) + [T.StructField("dt_particao", T.StringType())])


# Bronze / Silver -------------------------------------------------------------


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Silver transform: the newest version per customer, then phone validation.

    Validation comes after the choice, so a bad newest phone gives NULL even
    if an older version had a good one.
    """
    return history.latest_per_key(bronze_rows).transform(cleanse.null_unless_matches, S.PHONE)


def etl_job(
    raw: DataFrame,
    bronze_path: str,
    silver_path: str,
    as_of: dt.date | None = None,
    bronze_table: str | None = None,
    silver_table: str | None = None,
) -> None:
    """Raw versions -> Bronze (every row) and Silver (current row per customer).

    Both layers are appended under the same run date.  With the layers' catalog
    tables given, the run's partition is registered in them, so their readers see
    the new run at once.
    """
    day = resolve_as_of(as_of)
    bronze_rows = cleanse.bronze(raw, day)
    append_partitioned(bronze_rows, bronze_path)
    append_partitioned(silver(bronze_rows), silver_path)
    for table in filter(None, (bronze_table, silver_table)):
        register_partitions(raw.sparkSession, table, [{S.RUN_DATE: f"{day:%Y%m%d}"}])


def analysis_report(raw: DataFrame, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """The ``n`` most updated customers, each row carrying the mean current age.

    Raw versions are read once, into a stored row per customer that both
    results come from.
    """
    day = resolve_as_of(as_of)
    summary = history.customer_summary(raw)
    path = fresh_path(raw.sparkSession, "customer_summary")
    summary.write.parquet(path)
    customers = raw.sparkSession.read.schema(summary.schema).parquet(path)
    top = history.top_n(customers, n, "num_atualizacoes", [S.KEY])
    ages = customers.where(F.col(S.BIRTH).isNotNull()).select(age_in_years(S.BIRTH, day).alias(S.AGE))
    return top.withColumn("idade_media", ages.agg(F.avg(S.AGE).cast("double")).scalar())


def quality_job(
    spark: SparkSession,
    silver_path: str,
    as_of: dt.date | None = None,
    evaluated_at: dt.datetime | None = None,
    run_dates: list[str] | None = None,
) -> DataFrame:
    """Score stored Silver rows and reduce them to the one-row summary.

    By default every run is scored; ``run_dates`` (``yyyyMMdd`` values)
    restricts the job to those runs, which Spark applies as a partition
    filter so other runs' files are never read.
    """
    day = resolve_as_of(as_of)
    stamp = utc_instant(resolve_instant(evaluated_at))
    rows = read_partitioned(spark, silver_path)
    if run_dates is not None:
        rows = rows.where(F.col(S.RUN_DATE).isin(*run_dates))
    return quality.quality_summary(quality.quality_report(rows, quality.customer_rules(day)), stamp)


def dq_metrics_sink(metrics: DataFrame, path: str) -> None:
    """Keep only the latest quality summary at ``path`` (overwrite)."""
    overwrite_table(metrics, path)


def split_quarantine(
    report: DataFrame, rules: list, good_path: str, quarantine_path: str, keep: list[str]
) -> None:
    """Write good records and quarantined ones (with their failing rules) apart."""
    report.where(quality.is_good()).select(*keep).write.mode("append").parquet(good_path)
    quality.quarantine(report, rules, keep).write.mode("append").parquet(quarantine_path)


def remove_deleted(snapshot: DataFrame, changes: DataFrame, silver_path: str, log_path: str) -> None:
    """Take customers deleted at the source out of every stored Silver run.

    Only runs that hold such customers are rewritten.  Their remaining rows are
    stored aside first, so a run that stops midway can be repeated.  The removed
    rows are counted per run and customer in the log at ``log_path`` before.
    """
    spark = snapshot.sparkSession
    silver_rows = read_partitioned(spark, silver_path)
    gone_path = fresh_path(spark, "deleted_customers")
    deleted_customers(snapshot, changes).write.parquet(gone_path)
    gone = spark.read.parquet(gone_path)
    removed = silver_rows.join(gone, S.KEY, "left_semi").groupBy(S.RUN_DATE, S.KEY).agg(F.count(F.lit(1)).alias("num_linhas"))
    removed_path = fresh_path(spark, "removed_rows")
    removed.write.parquet(removed_path)
    removed = spark.read.parquet(removed_path)
    removed.write.mode("append").parquet(log_path)
    # One value per run date.
    runs = [r[0] for r in removed.select(S.RUN_DATE).distinct().collect()]
    if not runs:
        return
    kept_path = fresh_path(spark, "silver_kept")
    silver_rows.where(F.col(S.RUN_DATE).isin(runs)).join(gone, S.KEY, "left_anti").select(*S.LAYER_COLUMNS).write.parquet(kept_path)
    kept = spark.read.schema(S.CURATED_SCHEMA).parquet(kept_path)
    overwrite_partitions(kept, silver_path, cluster_by=[S.KEY])
    # A run that lost all its rows is not among those just written.
    for run in set(runs) - {r[0] for r in kept.select(S.RUN_DATE).distinct().collect()}:
        overwrite_table(kept.where(F.lit(False)).drop(S.RUN_DATE), f"{silver_path}/{S.RUN_DATE}={run}")


def standardise_silver(policy_rows: DataFrame, silver_path: str, review_path: str) -> None:
    """Bring every stored Silver run up to one standard.

    Runs that meet it already are not rewritten.  The new rows are stored aside
    first, so a run that stops midway can be repeated, and repeating a finished one
    changes nothing.  Rows whose country no role scope names replace the contents of
    ``review_path``.
    """
    rows = stored(standard.standardised(read_partitioned(policy_rows.sparkSession, silver_path), policy_rows), "silver_standard")
    overwrite_table(rows.where(standard.UNKNOWN_COUNTRY).select(*S.LAYER_COLUMNS), review_path)
    # One value per run date.
    runs = [r[0] for r in rows.where(standard.REWRITTEN).select(S.RUN_DATE).distinct().collect()]
    if runs:
        kept = rows.where(F.col(S.RUN_DATE).isin(runs)).select(*S.LAYER_COLUMNS)
        overwrite_partitions(kept, silver_path, cluster_by=[S.KEY])


# Full load and change landing --------------------------------------------------


def snapshot_bronze_rows(sources: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """Full-load rows tagged as inserts at the load time, with their landing partition.

    ``sources`` is one DataFrame per source table (named by key) or a single
    DataFrame that already carries ``source_table``; each needs
    ``snapshot_ts``, ``cod_cliente`` and the row image.
    """
    if not isinstance(sources, DataFrame):
        frames = [df.withColumn(S.SOURCE_TABLE, F.lit(name)) for name, df in sources.items()]
        combined = frames[0]
        for frame in frames[1:]:
            combined = combined.unionByName(frame)
        sources = combined
    events = snapshot_events(sources)
    return events.withColumn("dt_particao", yyyymmdd(utc_date(S.COMMIT_TS)))


def snapshot_load_job(sources: Mapping[str, DataFrame] | DataFrame, bronze_path: str) -> None:
    """Write the full load to Bronze by (load date, source table).

    ``bronze_path`` belongs to the full load: a repeated load replaces the earlier
    one, whatever its date.  A folder that also holds landed changes is refused.
    """
    rows = snapshot_bronze_rows(sources)
    if exists(rows.sparkSession, bronze_path):
        held = rows.sparkSession.read.schema(LANDED_SCHEMA).parquet(bronze_path)
        if not held.where(F.col(S.CHANGE_SEQ) > 0).isEmpty():
            raise ValueError(f"{bronze_path} holds landed changes; give the full load its own folder")
    by_table = rows.repartitionByRange(*LANDING_PARTITIONS, S.KEY)
    by_table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*LANDING_PARTITIONS).parquet(bronze_path)


def land_changes(changes: DataFrame, bronze_path: str) -> None:
    """Append change events to Bronze by (UTC landing date, source table).

    Nothing is merged or dropped: re-deliveries are kept, so Bronze holds the
    full change history.  Appending never rewrites an earlier partition.
    """
    landed = changes.withColumn("dt_particao", yyyymmdd(utc_date(S.INGEST_TS)))
    append_partitioned(landed, bronze_path, LANDING_PARTITIONS, cluster_by=[S.CHANGE_SEQ])


def compact_changes(spark: SparkSession, bronze_path: str) -> None:
    """Merge the small files of the Bronze change area, partition by partition; its rows stay the same."""
    compact_partitions(spark, bronze_path, LANDED_SCHEMA, LANDING_PARTITIONS)


# Gold and role views -----------------------------------------------------------


def gold_refresh(
    silver_state: DataFrame, gold_view_path: str, gold_metrics_path: str, as_of: dt.date | None = None
) -> None:
    """Rebuild Gold from current Silver: the customer view, then its metrics.

    ``silver_state`` is curated current rows carrying ``num_atualizacoes``.
    Each table is replaced as a whole; the metrics are computed from the view
    as stored, so the two published tables agree.
    """
    day = resolve_as_of(as_of)
    overwrite_table(gold.gold_view_from_silver(silver_state, day), gold_view_path)
    spark = silver_state.sparkSession
    overwrite_table(gold.gold_metrics(spark.read.parquet(gold_view_path)), gold_metrics_path)


def gold_from_silver(silver_runs: DataFrame, customers_path: str, metrics_path: str, as_of: dt.date | None = None) -> None:
    """Rebuild both Gold tables from the stored Silver runs, replacing the previous ones.

    The metrics are computed from the customer table as stored.
    """
    overwrite_table(gold.customers_from_runs(silver_runs, resolve_as_of(as_of)), customers_path)
    overwrite_table(gold.gold_metrics(silver_runs.sparkSession.read.parquet(customers_path)), metrics_path)


def publish_role_views(
    spark: SparkSession, table_paths: Mapping[str, str], policy_columns: DataFrame, policy_rows_path: str
) -> list[tuple[str, str, str]]:
    """Publish every role's restricted view of every stored table it is granted.

    Views are named ``<role>_<table>`` in the catalog's current database and read
    the stored tables, which are never copied.  Returns (role, table, view).  A
    role whose grants name none of a table's columns gets no view of it.
    """
    published = []
    for table, path in table_paths.items():
        grants = access.granted_columns(policy_columns, table, spark.read.parquet(path).columns)
        for role, columns in grants.items():
            access.publish_view(spark, f"{role}_{table}", path, columns, policy_rows_path, role)
            published.append((role, table, f"{role}_{table}"))
    return published
