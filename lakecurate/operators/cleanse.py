"""Row-level cleansing: projections and filters that never shuffle.

Each function is ``DataFrame -> DataFrame`` and composes with
``DataFrame.transform``; Catalyst collapses consecutive projections into one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import PHONE_PATTERN, age_in_years, keep_if_shaped


def uppercase_columns(df: DataFrame, columns: Iterable[str] = (S.NAME,)) -> DataFrame:
    """Upper-case text columns in place (full Unicode case mapping, no trimming).

    NULL stays NULL and an empty string stays empty; applying it twice equals
    applying it once.
    """
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns keeping their position (phone -> curated phone by default)."""
    return df.withColumnsRenamed(dict(mapping or {S.PHONE_RAW: S.PHONE}))


def stamp_processing_date(df: DataFrame, as_of: dt.date, column: str = S.RUN_DATE) -> DataFrame:
    """Add the run date as a ``yyyyMMdd`` string, the same in every row.

    It is the processing date of the run, never a date taken from the row, and
    becomes the partition value of the layer it is written to.
    """
    return df.withColumn(column, F.lit(as_of.strftime("%Y%m%d")))


def null_unless_matches(df: DataFrame, column: str = S.PHONE, pattern: str = PHONE_PATTERN) -> DataFrame:
    """Keep ``column`` only where the whole value matches ``pattern``, else NULL.

    Drops no row and repairs nothing; idempotent.
    """
    return df.withColumn(column, keep_if_shaped(column, pattern))


def filter_not_null(df: DataFrame, column: str = S.BIRTH) -> DataFrame:
    """Rows whose ``column`` is present (pushed down to the Parquet scan)."""
    return df.where(F.col(column).isNotNull())


def add_age(df: DataFrame, as_of: dt.date, birth: str = S.BIRTH, out: str = S.AGE) -> DataFrame:
    """Append ``out`` = floor(days from ``birth`` to ``as_of`` / 365.25)."""
    return df.withColumn(out, age_in_years(birth, as_of))


def bronze(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Bronze transform of raw versions: upper-case the name, rename the phone,
    stamp the run date.  One row out per row in; no shuffle."""
    return df.transform(uppercase_columns).transform(rename_columns).transform(stamp_processing_date, as_of)


__all__ = [
    "uppercase_columns",
    "rename_columns",
    "stamp_processing_date",
    "null_unless_matches",
    "filter_not_null",
    "add_age",
    "bronze",
]
