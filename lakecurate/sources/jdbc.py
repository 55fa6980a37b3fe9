"""Full load of database tables over JDBC, read in parallel key ranges.

Each source table is split on a numeric key column into ``partitions``
ranges between its minimum and maximum key; every range is read by its own
task, so a large table is never pulled through one connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import utc_instant
from lakecurate.session import resolve_instant


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple:
    """Smallest and largest ``column`` value of ``table`` (one pushed-down query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return row[0], row[1]


def read_in_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int,
    properties: Mapping[str, str] | None = None,
    bounds: tuple | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range scans on ``split_column``."""
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, split_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, int(partitions)),
        properties=props,
    )


def tag_full_load(frames: Mapping[str, DataFrame], loaded_at) -> DataFrame:
    """One full-load frame from per-table reads: ``source_table`` names the
    table and ``snapshot_ts`` is the single load time of the run."""
    stamp = utc_instant(resolve_instant(loaded_at))
    tagged = [
        df.select(S.KEY, F.lit(name).alias(S.SOURCE_TABLE), *S.IMAGE_COLUMNS, stamp.alias(S.SNAPSHOT_TS))
        for name, df in frames.items()
    ]
    combined = tagged[0]
    for frame in tagged[1:]:
        combined = combined.unionByName(frame)
    return combined


def read_full_load(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    partitions: int,
    properties: Mapping[str, str] | None = None,
    loaded_at=None,
) -> DataFrame:
    """Full load of several source tables, each read in parallel key ranges.

    ``tables`` maps a table name to its numeric split column (usually the
    primary key).  The result has the registry's full-load layout and feeds
    :func:`lakecurate.plans.jobs.snapshot_load_job`.
    """
    frames = {
        name: read_in_key_ranges(spark, url, name, column, partitions, properties)
        for name, column in tables.items()
    }
    return tag_full_load(frames, loaded_at)
