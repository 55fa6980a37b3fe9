"""Loading the registry's input tables from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The registry's reference "today" for the published tables: ages, validity
# and timeliness rules and run-date stamps are evaluated at this date.
REFERENCE_DATE = dt.date(2025, 1, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cadastro_versions")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cadastro_csv")


def silver_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cliente_silver")


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cliente_snapshot")


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cliente_cdc")


def store_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "cliente_lojas")


def policy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "perfil_colunas")


def policy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "perfil_paises")
