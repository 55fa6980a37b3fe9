"""One standard for stored Silver rows, whichever rules were in force when they were written."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import keep_if_shaped, name_key, trimmed_upper, without_accents
from lakecurate.operators.access import ALL_COUNTRIES

REWRITTEN = "__rewritten"
UNKNOWN_COUNTRY = "__unknown_country"


def country_key(c: str | Column) -> Column:
    """Country names that differ only in case, accents or spaces share this key."""
    return name_key(without_accents(c))


def known_countries(policy_rows: DataFrame) -> DataFrame:
    """The countries that role scopes name, by key; a key of several names settles nothing and is left out."""
    names = policy_rows.select(F.col(S.COUNTRY).alias("__known")).where(F.col("__known") != ALL_COUNTRIES).distinct()
    return (
        names.groupBy(country_key("__known").alias("__country_key"))
        .agg(F.min("__known").alias("__known"), F.count(F.lit(1)).alias("__names"))
        .where("__names = 1")
        .drop("__names")
    )


def standardised(silver_runs: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """Silver rows brought to the standard, rows that are then equal kept once.

    ``__rewritten`` tells rows that differ from what is stored (a value changed or
    repeats were merged), ``__unknown_country`` those whose country no scope names.
    """
    rows = silver_runs.join(known_countries(policy_rows), country_key(S.COUNTRY) == F.col("__country_key"), "left")
    person_type = trimmed_upper(S.PERSON_TYPE)
    standard = {
        S.NAME: F.upper(S.NAME),
        S.COUNTRY: F.coalesce("__known", S.COUNTRY),
        S.PHONE: keep_if_shaped(S.PHONE),
        S.PERSON_TYPE: F.when(person_type.isin("PF", "PJ"), person_type).otherwise(F.col(S.PERSON_TYPE)),
    }
    changed = reduce(or_, [~value.eqNullSafe(F.col(name)) for name, value in standard.items()])
    unknown = F.col(S.COUNTRY).isNotNull() & F.col("__known").isNull()
    values = [standard.get(c, F.col(c)).alias(c) for c in S.LAYER_COLUMNS]
    return (
        rows.select(*values, changed.alias("__changed"), unknown.alias("__unknown"))
        .groupBy(*S.LAYER_COLUMNS)
        .agg((F.max("__changed") | (F.count(F.lit(1)) > 1)).alias(REWRITTEN), F.max("__unknown").alias(UNKNOWN_COUNTRY))
    )
