"""Operators over the version history of the registry.

The history holds one row per version of a customer; a key repeats and one
key (the generic "final consumer" record) can hold a large share of all rows.
Every operator here is therefore written so that no task ever has to hold all
rows of one key:

* "current row per key" is ``row_number() == 1``, which Spark plans as a
  partial ``WindowGroupLimit`` before the shuffle (each map task forwards at
  most one row per key) and a final one after it;
* counts use partial + final hash aggregation;
* per-key windows run over pre-aggregated (key, date) pairs, whose number per
  key is bounded by the calendar, and are joined back on (key, date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.functions.columns import age_in_years, date_lit, name_key, phone_from_digits, trimmed_upper

_ORDERABLE = (
    T.StringType,
    T.NumericType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BooleanType,
    T.BinaryType,
)


def _tiebreak_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, _ORDERABLE)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (S.KEY,),
    newest_first: Sequence[str | Column] = (S.UPDATED,),
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the whole row with the greatest ``newest_first`` values per key.

    NULL order values rank below every value; a NULL key is a key of its own.
    Rows tied on the order are resolved by ``tiebreak`` (default: every other
    orderable column, ascending), so the result is deterministic and does not
    depend on input order; applying it again changes nothing.
    """
    order_names = [c for c in newest_first if isinstance(c, str)]
    if tiebreak is None:
        tiebreak = _tiebreak_columns(df, list(keys) + order_names)
    order = [
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in newest_first
    ] + [F.col(c).asc_nulls_first() for c in tiebreak]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(window)).where(F.col("__rank") == 1).drop("__rank")


def count_versions(df: DataFrame, keys: Sequence[str] = (S.KEY,), out: str = "num_atualizacoes") -> DataFrame:
    """Rows per key (first versions and exact repeats included)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_n(
    counts: DataFrame,
    n: int,
    measure: str,
    keys: Sequence[str],
    position: str = "posicao",
) -> DataFrame:
    """The ``n`` rows with the greatest ``measure``, numbered 1..n in ``position``.

    Ties go to the lower key (NULL keys last).  ``orderBy().limit()`` plans as
    ``TakeOrderedAndProject``: each task keeps its own top ``n`` and only those
    rows reach the final merge, so no full sort happens.
    """
    order = [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    top = counts.orderBy(*order).limit(n)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *keys, measure)


def top_n_most_updated(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most stored versions, most first."""
    return top_n(count_versions(df), n, "num_atualizacoes", [S.KEY])


def current_ages(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Age of every customer by its current row; customers whose current row has
    no birth date are left out (no fall-back to older rows)."""
    current = latest_per_key(df.select(S.KEY, S.UPDATED, S.BIRTH), tiebreak=[S.BIRTH])
    return current.where(F.col(S.BIRTH).isNotNull()).select(S.KEY, age_in_years(S.BIRTH, as_of).alias(S.AGE))


def average_current_age(df: DataFrame, as_of: dt.date) -> DataFrame:
    """One row, ``idade_media``: the mean integer age over current rows (NULL if none).

    Companies and negative (future-birth) ages take part.  The birth-date
    filter stays above the window: moving it below would change the answer.
    """
    return current_ages(df, as_of).agg(F.avg(S.AGE).cast("double").alias("idade_media"))


def customer_summary(df: DataFrame) -> DataFrame:
    """Per customer the number of stored versions and the birth date of the current row, in one pass.

    The current row is the one that :func:`current_ages` takes.
    """
    born = F.col(S.BIRTH)
    # Among rows of the newest date a missing birth date comes first, then the earliest.
    ranked = F.struct(S.UPDATED, born.isNull().alias("missing"), F.negative(F.unix_date(born)).alias("earlier"), S.BIRTH)
    counted = df.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("num_atualizacoes"), F.max(ranked).alias("__current"))
    return counted.select(S.KEY, "num_atualizacoes", F.col(f"__current.{S.BIRTH}").alias(S.BIRTH))


def version_count_distribution(df: DataFrame) -> DataFrame:
    """Customers per number of stored versions."""
    return (
        count_versions(df)
        .groupBy("num_atualizacoes")
        .agg(F.count(F.lit(1)).alias("num_clientes"))
    )


def monthly_update_activity(df: DataFrame) -> DataFrame:
    """Versions written and distinct customers touched per update month."""
    return (
        df.select(F.date_format(S.UPDATED, "yyyy-MM").alias("mes"), S.KEY)
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("num_linhas"), F.countDistinct(S.KEY).alias("num_clientes"))
    )


def scd2_history(df: DataFrame, key: str = S.KEY, version_date: str = S.UPDATED) -> DataFrame:
    """Validity intervals per distinct version (slowly changing dimension, type 2).

    Exact repeated rows and rows without a version date are dropped.  For each
    remaining row: ``valid_from`` = its date, ``valid_to`` = the key's next
    greater date (NULL if none) and ``is_current`` when it holds the key's
    greatest date.  Rows of one key sharing a date share the interval.

    The "next date" window runs over distinct (key, date) pairs only and is
    joined back on (key, date), so a key with very many versions never lands
    in a single task.
    """
    columns = df.columns
    versions = df.where(F.col(version_date).isNotNull()).dropDuplicates(columns)
    dates = versions.select(key, version_date).distinct()
    nxt = Window.partitionBy(key).orderBy(version_date)
    intervals = dates.select(
        F.col(key).alias("__key"),
        F.col(version_date).alias("valid_from"),
        F.lead(version_date).over(nxt).alias("valid_to"),
    )
    joined = versions.join(
        intervals,
        F.col(key).eqNullSafe(F.col("__key")) & (F.col(version_date) == F.col("valid_from")),
        "inner",
    )
    return joined.select(
        *columns,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def state_as_of(df: DataFrame, at: dt.date, key: str = S.KEY, version_date: str = S.UPDATED) -> DataFrame:
    """Each key's version in force at ``at``: the newest dated version on or before it.

    Keys with no such version are absent.  The date filter is pushed down to
    the scan.
    """
    dated = df.where(F.col(version_date).isNotNull() & (F.col(version_date) <= date_lit(at)))
    return latest_per_key(dated, [key], [version_date])


def distinct_values_per_customer(df: DataFrame) -> DataFrame:
    """How much each customer's record changes across its versions.

    Spark rewrites the distinct counts into one ``Expand`` + two-level
    aggregation whose first level groups by (key, value), so a key with very
    many versions is reduced map-side before any shuffle.
    """
    address = F.when(F.col(S.STREET).isNotNull(), F.struct(S.STREET, S.HOUSE_NUMBER))
    return df.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("num_versoes"),
        F.countDistinct(S.PHONE_RAW).alias("num_telefones"),
        F.countDistinct(address).alias("num_enderecos"),
        F.countDistinct(S.INCOME).alias("num_rendas"),
        F.countDistinct(name_key(S.NAME)).alias("num_nomes"),
    )


def exact_duplicate_versions(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows stored at least twice, identical in every column (NULLs equal)."""
    columns = list(columns or df.columns)
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
        .where(F.col("ocorrencias") >= 2)
    )


def customers_tied_on_latest(df: DataFrame, key: str = S.KEY, version_date: str = S.UPDATED) -> DataFrame:
    """Customers whose newest version date holds two or more distinct rows.

    Rows are first folded into (distinct row, multiplicity); the newest date
    per key comes from that smaller table and is joined back on (key, date).
    """
    columns = df.columns
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    newest = (
        distinct_rows.where(F.col(version_date).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.max(version_date).alias("__newest"))
    )
    on_newest = distinct_rows.join(
        newest,
        (F.col(key) == F.col("__key")) & (F.col(version_date) == F.col("__newest")),
        "inner",
    )
    return (
        on_newest.groupBy(key, version_date)
        .agg(
            F.sum("__n").cast("bigint").alias("num_linhas"),
            F.count(F.lit(1)).alias("num_distintas"),
        )
        .where(F.col("num_distintas") >= 2)
    )


def country_name_variants(df: DataFrame, country: str = S.COUNTRY, key: str = S.KEY) -> DataFrame:
    """Each raw spelling of a country, its trimmed upper-case key, rows and customers."""
    return (
        df.groupBy(country)
        .agg(F.count(F.lit(1)).alias("num_linhas"), F.countDistinct(key).alias("num_clientes"))
        .select(country, trimmed_upper(country).alias("chave"), "num_linhas", "num_clientes")
    )


def income_by_person_type(df: DataFrame, person_type: str = S.PERSON_TYPE, income: str = S.INCOME) -> DataFrame:
    """Income statistics per raw person-type value (NULL is a group)."""
    return df.groupBy(person_type).agg(
        F.count(F.lit(1)).alias("num_clientes"),
        F.count_if(F.col(income).isNull()).alias("num_sem_renda"),
        F.min(income).alias("renda_min"),
        F.max(income).alias("renda_max"),
        F.avg(income).alias("renda_media"),
    )


def contact_list(versions: DataFrame) -> DataFrame:
    """Every usable phone of a customer, whatever spelling and version gave it.

    ``atual`` marks the phones with the customer's newest date; several can share
    it, and phones without any date are current only if no phone has one.  The
    newest date is joined back, not taken over a window, so that the phones of a
    customer with very many of them stay spread over tasks.
    """
    phones = (
        versions.select(S.KEY, phone_from_digits(S.PHONE_RAW).alias(S.PHONE), S.UPDATED)
        .where(F.col(S.PHONE).isNotNull())
        .groupBy(S.KEY, S.PHONE)
        .agg(F.count(F.lit(1)).alias("num_versoes"), F.min(S.UPDATED).alias("dt_primeira"), F.max(S.UPDATED).alias("dt_ultima"))
    )
    newest = phones.groupBy(F.col(S.KEY).alias("__key")).agg(F.max("dt_ultima").alias("__newest"))
    return phones.join(newest, F.col(S.KEY).eqNullSafe(F.col("__key"))).select(
        *phones.columns, F.col("dt_ultima").eqNullSafe(F.col("__newest")).alias("atual")
    )
