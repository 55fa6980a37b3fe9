"""Partitioned Parquet layers: append, per-partition overwrite, scan.

Layers are folders partitioned by a run-date column (``anomesdia=yyyyMMdd``)
or by landing date and source table.  Partition values are written as text
and read back with a declared schema, so ``20241203`` stays a string instead
of being inferred as a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakecurate.schema import CURATED_SCHEMA, RUN_DATE
from lakecurate.session import fresh_path


def _clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Range-partition rows on (partition columns, ``cluster_by``) before a write.

    Each task then holds a contiguous, evenly sized slice: it writes few
    partition folders, and a partition value with very many rows is still
    spread over several tasks.
    """
    if not cluster_by:
        return df
    return df.repartitionByRange(*partition_by, *cluster_by)


def append_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (RUN_DATE,),
    cluster_by: Sequence[str] = (),
) -> None:
    """Append ``df`` under its partition folders; earlier data is never replaced.

    Without ``cluster_by`` no shuffle is added: each task writes one file per
    partition value it holds, which suits a run-date column that is constant
    within a run.  With many partition values per run, ``cluster_by`` bounds
    the number of files by range-partitioning first.
    """
    _clustered(df, partition_by, cluster_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (RUN_DATE,),
    cluster_by: Sequence[str] = (),
) -> None:
    """Replace only the partitions present in ``df``; other partitions stay intact.

    Uses dynamic partition overwrite, so a re-run of one day replaces that
    day and nothing else (a static overwrite would wipe the whole folder).
    """
    (
        _clustered(df, partition_by, cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CURATED_SCHEMA,
) -> DataFrame:
    """Every partition under ``path`` with partition columns typed as declared."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace everything at ``path`` with ``df`` (a published table's new version)."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    Later steps never recompute it and know its size, so a join broadcasts it only if
    it is small, and adaptive execution can split a key that very many rows share.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
