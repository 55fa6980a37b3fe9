"""Catalog registration of partitioned folders.

Writing files under ``anomesdia=...`` does not make a catalog table see them:
its partition list has to be updated.  Registration only records partition
locations; no data is rewritten, and re-registering is harmless.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    partition_by: Iterable[str],
) -> None:
    """An external Parquet table over ``path`` (no data is moved or copied)."""
    parts = list(partition_by)
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(p) for p in parts)}) LOCATION '{path}'"
    )


def register_partitions(spark: SparkSession, table: str, partitions: Iterable[dict] | None = None) -> None:
    """Make written partitions visible through ``table``.

    With ``partitions`` (dicts of partition column -> value) only those are
    added (``ADD IF NOT EXISTS``); without, the table's folder is scanned for
    every partition (``recoverPartitions``).  Both are idempotent.
    """
    if partitions is None:
        spark.catalog.recoverPartitions(table)
        return
    specs = [
        "PARTITION (" + ", ".join(f"{_quote(k)} = '{str(v)}'" for k, v in p.items()) + ")" for p in partitions
    ]
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs))
