"""Gold queries and role views over the current source state."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators import access, cdc, cleanse, clusters, gold, matching, sketches
from lakecurate.plans import jobs
from lakecurate.session import fresh_path
from lakecurate.sources.parquet import overwrite_table, stored
from lakecurate.streaming import gold_upkeep
from lakecurate.plans.tables import REFERENCE_DATE, changes, policy_columns, policy_rows, silver_runs, snapshot, store_registrations, versions

GOLD_VIEW = "gold_clientes"
GOLD_METRICS = "gold_clientes_metricas"


def gold_customer_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold customer view over the current source state."""
    return gold.gold_customer_view(snapshot(spark, tables_dir), changes(spark, tables_dir), REFERENCE_DATE)


def gold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics per country and person type."""
    return gold.gold_metrics(gold_customer_view(spark, tables_dir))


def gold_metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics with per-country and overall subtotals."""
    return gold.gold_metrics_rollup(gold_customer_view(spark, tables_dir))


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers per ten-year age band."""
    return gold.age_band_distribution(gold_customer_view(spark, tables_dir))


def role_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The southern operations role's view of the Gold customer table."""
    return access.role_view(
        gold_customer_view(spark, tables_dir),
        GOLD_VIEW,
        policy_columns(spark, tables_dir),
        policy_rows(spark, tables_dir),
        "operacoes_sul",
    )


def marketing_metrics_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing's view: the Gold metrics table only, without personal fields."""
    return access.role_view(
        gold_metrics(spark, tables_dir),
        GOLD_METRICS,
        policy_columns(spark, tables_dir),
        policy_rows(spark, tables_dir),
        "marketing",
    )


def approx_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate income quantiles over the history."""
    return sketches.approx_quantiles(versions(spark, tables_dir))


def duplicate_customer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-load customers grouped into probable-duplicate clusters."""
    return clusters.duplicate_customer_clusters(snapshot(spark, tables_dir))


def gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold view and metrics rebuilt from the current Silver state, replacing the
    previous Gold; returns the metrics table as stored."""
    state = gold.curate_state(gold.current_state_with_versions(snapshot(spark, tables_dir), changes(spark, tables_dir)))
    root = fresh_path(spark, "gold")
    jobs.gold_refresh(state, f"{root}/{GOLD_VIEW}", f"{root}/{GOLD_METRICS}", REFERENCE_DATE)
    return spark.read.parquet(f"{root}/{GOLD_METRICS}")


def gold_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold kept current from each day's landed changes; returns the metrics that moved, per day.

    The year's landing days are taken in three runs, each going on where the last one ended.
    """
    root = fresh_path(spark, "gold_incremental")
    for until in (dt.date(2024, 4, 30), dt.date(2024, 8, 31), None):
        gold_upkeep.gold_incremental_job(snapshot(spark, tables_dir), changes(spark, tables_dir), root, REFERENCE_DATE, until)
    return gold_upkeep.metrics_history(spark, root)


def gold_from_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt from the stored Silver runs alone; returns the customer table as stored."""
    root = fresh_path(spark, "gold_from_silver")
    jobs.gold_from_silver(silver_runs(spark, tables_dir), f"{root}/{GOLD_VIEW}", f"{root}/{GOLD_METRICS}", REFERENCE_DATE)
    return spark.read.parquet(f"{root}/{GOLD_VIEW}")


def customer_golden_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per person or company over the central registry and the stores.

    The crosswalk from every id to its master id is stored beside it.
    """
    registry, stores = snapshot(spark, tables_dir), store_registrations(spark, tables_dir)
    path = f"{fresh_path(spark, 'golden_records')}/crosswalk"
    clusters.master_ids(clusters.registration_rows(registry, stores)).write.parquet(path)
    return clusters.golden_records(registry, stores, spark.read.parquet(path))


def store_registration_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry customers behind each store registration, also where a name was mistyped."""
    registry = cdc.merge(snapshot(spark, tables_dir), changes(spark, tables_dir))
    return matching.match_registrations(store_registrations(spark, tables_dir), registry)


def role_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every role's views of Bronze, Silver and Gold; returns one row per
    published view with its row count and columns."""
    root = fresh_path(spark, "role_views")
    bronze_rows = cleanse.bronze(versions(spark, tables_dir), REFERENCE_DATE)
    # Each layer is stored once; every role's view reads it with its own filter and projection.
    layers = {
        "bronze_clientes": bronze_rows,
        "silver_clientes": jobs.silver(bronze_rows),
        GOLD_VIEW: gold_customer_view(spark, tables_dir),
    }
    paths = {name: f"{root}/{name}" for name in (*layers, GOLD_METRICS)}
    for name, df in layers.items():
        df.write.parquet(paths[name])
    gold.gold_metrics(spark.read.parquet(paths[GOLD_VIEW])).write.parquet(paths[GOLD_METRICS])
    countries = f"{tables_dir.rstrip('/')}/perfil_paises.parquet"
    published = jobs.publish_role_views(spark, paths, policy_columns(spark, tables_dir), countries)
    parts = []
    for role, table, name in published:
        view = spark.table(f"`{name}`")
        parts.append(
            view.agg(F.count(F.lit(1)).alias("num_linhas")).select(
                F.lit(role).alias("perfil"),
                F.lit(table).alias("tabela"),
                "num_linhas",
                F.lit(len(view.columns)).alias("num_colunas"),
                F.array(*[F.lit(c) for c in view.columns]).alias("colunas"),
            )
        )
    # The counts above hold on to what the views show; the views of this run are not left behind.
    for _, _, name in published:
        spark.sql(f"DROP VIEW IF EXISTS `{name}`")
    return reduce(DataFrame.unionByName, parts)


def access_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers each role can see through every column granted to it."""
    layers = {
        "bronze_clientes": cleanse.bronze(versions(spark, tables_dir), REFERENCE_DATE),
        "silver_clientes": silver_runs(spark, tables_dir),
        GOLD_VIEW: stored(gold_customer_view(spark, tables_dir), "gold_customers"),
    }
    return access.access_review(layers, policy_columns(spark, tables_dir), policy_rows(spark, tables_dir))


def marketing_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer figures for marketing without a group small enough to expose a person, as stored in Gold."""
    path = f"{fresh_path(spark, 'marketing')}/extract"
    overwrite_table(gold.publishable_groups(gold_customer_view(spark, tables_dir)), path)
    return spark.read.parquet(path)
