"""Queries over the lake layers: CSV landing, Bronze, Silver and quality jobs.

Jobs that write do so into a fresh folder below the cluster's shared
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.operators import cleanse, drift, history, profile, quality
from lakecurate.plans import jobs
from lakecurate.plans.tables import REFERENCE_DATE, csv_lines, policy_rows, silver_runs, versions
from lakecurate.session import fresh_path
from lakecurate.sources import catalog, csv
from lakecurate.sources.parquet import append_partitioned, overwrite_partitions, read_partitioned

# The day after the reference date, used as a second run in the layout queries.
NEXT_RUN_DATE = REFERENCE_DATE + dt.timedelta(days=1)


# CSV landing -------------------------------------------------------------------


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the raw exports, typed by the declared schema."""
    return csv.parse_csv_lines(csv_lines(spark, tables_dir))


def csv_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a wrong field count or a field failing its type, kept in a
    quarantine folder (the typed load still keeps these rows)."""
    path = fresh_path(spark, "csv_rejects")
    csv.csv_reject_report(csv_lines(spark, tables_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exports -> Bronze and Silver appended by run date; returns Silver."""
    root = fresh_path(spark, "etl")
    raw = csv.parse_csv_lines(csv_lines(spark, tables_dir))
    jobs.etl_job(raw, f"{root}/bronze", f"{root}/silver", REFERENCE_DATE)
    return read_partitioned(spark, f"{root}/silver")


def analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most updated customers of the raw exports and the mean current age."""
    raw = csv.parse_csv_lines(csv_lines(spark, tables_dir))
    return jobs.analysis_report(raw, REFERENCE_DATE, 5)


# Parquet layout ------------------------------------------------------------------


def parquet_scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written by run date and read back from the folder root."""
    path = fresh_path(spark, "silver_scan")
    silver_runs(spark, tables_dir).write.partitionBy(S.RUN_DATE).parquet(path)
    return read_partitioned(spark, path)


def _two_bronze_runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = versions(spark, tables_dir)
    return cleanse.bronze(raw, REFERENCE_DATE), cleanse.bronze(raw, NEXT_RUN_DATE)


def parquet_append_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily Bronze runs appended, the second one twice: nothing is replaced."""
    path = fresh_path(spark, "bronze_append")
    first, second = _two_bronze_runs(spark, tables_dir)
    append_partitioned(first, path)
    append_partitioned(second, path)
    append_partitioned(second, path)
    return read_partitioned(spark, path)


def partition_overwrite_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily Bronze runs, then the second re-run replacing only its own day."""
    path = fresh_path(spark, "bronze_rerun")
    first, second = _two_bronze_runs(spark, tables_dir)
    append_partitioned(first, path)
    append_partitioned(second, path)
    overwrite_partitions(second, path)
    return read_partitioned(spark, path)


def _catalog_table(spark: SparkSession, name: str, path: str) -> str:
    """A catalog table of its own name over the layer at ``path``."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    catalog.create_partitioned_table(spark, table, path, S.CURATED_SCHEMA, [S.RUN_DATE])
    return table


def _seen_through(spark: SparkSession, result: DataFrame, tables: list[str]) -> DataFrame:
    """``result`` as stored, after which the catalog tables that it reads are dropped; their files stay."""
    path = fresh_path(spark, "catalog_report")
    result.write.parquet(path)
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return spark.read.schema(result.schema).parquet(path)


def register_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written by run date, exposed through a catalog table whose
    partitions are registered (twice: registering again adds nothing)."""
    path = fresh_path(spark, "silver_catalog")
    silver_runs(spark, tables_dir).write.partitionBy(S.RUN_DATE).parquet(path)
    table = _catalog_table(spark, "silver_clientes", path)
    catalog.register_partitions(spark, table)
    catalog.register_partitions(spark, table)
    rows = spark.table(table).groupBy(S.RUN_DATE).agg(F.count(F.lit(1)).alias("num_linhas"))
    return _seen_through(spark, rows, [table])


def etl_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ETL into catalog tables that already hold Silver: rows and customers per table and run."""
    root = fresh_path(spark, "etl_catalog")
    paths = {"tabela_cliente_landing": f"{root}/bronze", "tb_cliente": f"{root}/silver"}
    silver_runs(spark, tables_dir).write.partitionBy(S.RUN_DATE).parquet(paths["tb_cliente"])
    tables = {name: _catalog_table(spark, name, path) for name, path in paths.items()}
    catalog.register_partitions(spark, tables["tb_cliente"])
    raw = csv.parse_csv_lines(csv_lines(spark, tables_dir))
    jobs.etl_job(raw, *paths.values(), REFERENCE_DATE, *tables.values())
    runs = [
        spark.table(table)
        .groupBy(F.lit(name).alias("tabela"), S.RUN_DATE)
        .agg(F.count(F.lit(1)).alias("num_linhas"), F.countDistinct(S.KEY).alias("num_clientes"))
        for name, table in tables.items()
    ]
    return _seen_through(spark, runs[0].unionByName(runs[1]), list(tables.values()))


# Silver audits and quality -------------------------------------------------------


def silver_cross_run_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer across all Silver runs (latest run breaks date ties)."""
    return history.latest_per_key(silver_runs(spark, tables_dir), [S.KEY], [S.UPDATED, S.RUN_DATE])


def registry_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and commonest value of every column of the history and of Silver."""
    sources = {"cadastro_versions": versions(spark, tables_dir), "cliente_silver": silver_runs(spark, tables_dir)}
    history_profile, silver_profile = (
        profile.column_profile(rows).select(F.lit(name).alias("tabela"), "*") for name, rows in sources.items()
    )
    return history_profile.unionByName(silver_profile)


def silver_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run, customer) pairs written more than once into one Silver run."""
    rows = silver_runs(spark, tables_dir)
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        distinct_rows.groupBy(S.RUN_DATE, S.KEY)
        .agg(F.sum("__n").cast("bigint").alias("num_linhas"), F.count(F.lit(1)).alias("num_distintas"))
        .where(F.col("num_linhas") > 1)
    )


def _silver_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    rules = quality.customer_rules(REFERENCE_DATE)
    return quality.quality_report(silver_runs(spark, tables_dir), rules), rules


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver row with its eight rule flags, score and verdict."""
    return _silver_report(spark, tables_dir)[0]


def dq_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality summary per Silver run date."""
    return quality.quality_summary_by(_silver_report(spark, tables_dir)[0], [S.RUN_DATE])


def dq_rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and undecided rows per quality rule over Silver."""
    report, rules = _silver_report(spark, tables_dir)
    return quality.rule_failures(report, rules)


def dq_rule_failures_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and undecided rows per rule and Silver run date, to follow each rule over time."""
    report, rules = _silver_report(spark, tables_dir)
    return quality.rule_failures(report, rules, by=[S.RUN_DATE])


def dq_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that are not good records, written apart from the good ones."""
    report, rules = _silver_report(spark, tables_dir)
    root = fresh_path(spark, "dq_quarantine")
    jobs.split_quarantine(report, rules, f"{root}/good", f"{root}/quarantine", S.LAYER_COLUMNS)
    return spark.read.parquet(f"{root}/quarantine")


def _stored_silver(spark: SparkSession, tables_dir: str) -> str:
    path = fresh_path(spark, "silver")
    silver_runs(spark, tables_dir).write.partitionBy(S.RUN_DATE).parquet(path)
    return path


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored Silver run scored and reduced to the one-row summary."""
    return jobs.quality_job(spark, _stored_silver(spark, tables_dir), REFERENCE_DATE)


def dq_metrics_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality summary kept in Gold, replaced on every run (run twice here)."""
    silver_path = _stored_silver(spark, tables_dir)
    gold_path = fresh_path(spark, "gold_dq_metrics")
    for _ in range(2):
        jobs.dq_metrics_sink(jobs.quality_job(spark, silver_path, REFERENCE_DATE), gold_path)
    return spark.read.parquet(gold_path)


def silver_standardise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver after all its runs were brought up to one standard."""
    silver_path = _stored_silver(spark, tables_dir)
    jobs.standardise_silver(policy_rows(spark, tables_dir), silver_path, fresh_path(spark, "unknown_countries"))
    return read_partitioned(spark, silver_path)


def silver_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the content of each Silver run is from that of the run before."""
    return drift.run_drift(silver_runs(spark, tables_dir))
