"""Gold tables: the consolidated customer view and its business aggregates.

The view is built from the current source state (full load + change log):
one row per live key with its number of versions, age and quality score.
Only the winning event of a key needs its row image, so the image-carrying
side is ``row_number() == 1`` per key (each map task forwards at most one row
per key), while versions are counted from the narrow event columns (hash
aggregation on ``change_seq``, then per key).  Both results are partitioned
by the key, so their join needs no further shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import age_in_years, keep_if_shaped
from lakecurate.operators.cdc import dedupe_events, greatest_event_per_key, live_rows, merge_events
from lakecurate.operators.history import latest_per_key
from lakecurate.operators.quality import SCORE, customer_rules, score_of, add_flags
from lakecurate.sources.parquet import stored

VIEW_COLUMNS = [
    S.SOURCE_TABLE,
    S.KEY,
    S.NAME,
    S.COUNTRY,
    S.CITY,
    S.PHONE,
    S.BIRTH,
    S.PERSON_TYPE,
    S.INCOME,
    "num_atualizacoes",
    S.AGE,
    SCORE,
]

METRIC_COLUMNS = ["num_clientes", "idade_media", "renda_media", "pct_bons"]


def current_state_with_versions(snapshot: DataFrame | None, cdc: DataFrame) -> DataFrame:
    """Live keys with the winning event's image, ``last_commit_ts`` and ``num_atualizacoes``.

    ``num_atualizacoes`` counts the key's distinct log events plus one for its
    full-load row.  The winner is the greatest (commit_ts, change_seq).
    """
    winners = live_rows(greatest_event_per_key(merge_events(snapshot, cdc)))
    keys = dedupe_events(cdc, with_image=False).select(*S.CDC_KEY)
    if snapshot is not None:
        keys = keys.unionByName(snapshot.select(*S.CDC_KEY))
    versions = keys.groupBy(*S.CDC_KEY).agg(F.count(F.lit(1)).alias("num_atualizacoes"))
    return winners.join(versions, S.CDC_KEY, "inner").select(
        *S.CDC_KEY, *S.IMAGE_COLUMNS, "last_commit_ts", "num_atualizacoes"
    )


def curate_state(state: DataFrame) -> DataFrame:
    """Silver shaping of source rows: upper-cased name, phone validated and renamed."""
    return state.withColumn(S.NAME, F.upper(S.NAME)).withColumn(
        S.PHONE_RAW, keep_if_shaped(S.PHONE_RAW)
    ).withColumnRenamed(S.PHONE_RAW, S.PHONE)


def gold_customer_view(snapshot: DataFrame | None, cdc: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per live key: curated current row, versions, age and quality score."""
    return gold_view_from_silver(curate_state(current_state_with_versions(snapshot, cdc)), as_of)


def with_age_and_score(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Curated rows with their age and the eight-rule score of the quality report (and its flags)."""
    rules = customer_rules(as_of)
    scored = add_flags(rows, rules).withColumn(SCORE, score_of([r.name for r in rules]))
    return scored.withColumn(S.AGE, age_in_years(S.BIRTH, as_of))


def gold_view_from_silver(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Gold view of curated current rows that carry ``num_atualizacoes``."""
    return with_age_and_score(silver, as_of).select(*VIEW_COLUMNS)


def customers_from_runs(silver_runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Gold customers of stored Silver alone: the current row over all runs, updates, age and score.

    ``num_atualizacoes`` counts distinct update dates, so a run that was stored
    again changes nothing.
    """
    current = latest_per_key(silver_runs, [S.KEY], [S.UPDATED, S.RUN_DATE])
    updates = silver_runs.groupBy(F.col(S.KEY).alias("__key")).agg(F.countDistinct(S.UPDATED).alias("num_atualizacoes"))
    aged = with_age_and_score(current, as_of)
    kept = [c for c in S.LAYER_COLUMNS if c not in (S.STREET, S.HOUSE_NUMBER)]
    return aged.join(updates, F.col(S.KEY).eqNullSafe(F.col("__key"))).select(*kept, "num_atualizacoes", S.AGE, SCORE)


def _metric_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("num_clientes"),
        F.avg(S.AGE).cast("double").alias("idade_media"),
        F.avg(S.INCOME).alias("renda_media"),
        # An undecided (NULL) score counts as not good.
        F.avg(F.when(F.col(SCORE) == 8, 1.0).otherwise(0.0)).alias("pct_bons"),
    ]


def gold_metrics(view: DataFrame, by: Sequence[str] = (S.COUNTRY, S.PERSON_TYPE)) -> DataFrame:
    """Customers, mean age, mean income and share of good records per group."""
    return view.groupBy(*by).agg(*_metric_aggs())


def gold_metrics_rollup(view: DataFrame) -> DataFrame:
    """The metrics per (country, type), per country and overall, in one ``Expand``
    + aggregation; ``nivel`` tells a subtotal from a group whose value is NULL."""
    level = F.grouping_id()
    rolled = view.rollup(S.COUNTRY, S.PERSON_TYPE).agg(*_metric_aggs(), level.alias("__level"))
    nivel = (
        F.when(F.col("__level") == 0, "pais_tipo").when(F.col("__level") == 1, "pais").otherwise("total")
    )
    return rolled.select(nivel.alias("nivel"), S.COUNTRY, S.PERSON_TYPE, *METRIC_COLUMNS)


def age_band_distribution(view: DataFrame, width: int = 10) -> DataFrame:
    """Customers per ``width``-year age band (negative ages give negative bands)."""
    band = (F.floor(F.col(S.AGE) / width) * width).cast("bigint")
    return view.groupBy(band.alias("faixa")).agg(F.count(F.lit(1)).alias("num_clientes"))


def publishable_groups(view: DataFrame, smallest: int = 10) -> DataFrame:
    """Customer figures in as much detail as groups of ``smallest`` customers or more allow.

    Customers are grouped by country, city, person type and ten-year age band.  Those
    of smaller groups are grouped again with one value less, down to one group of all
    that are left (``nivel`` 1 to 5), which is withheld if it is still too small.  No
    customer counts twice.  Later levels add up the figures of the groups before
    them, so customers are read once.
    """
    band = (F.floor(F.col(S.AGE) / 10) * 10).cast("bigint").alias("faixa_idade")
    by = [S.COUNTRY, S.CITY, S.PERSON_TYPE, "faixa_idade"]
    figures = ["num_clientes", "com_renda", "soma_renda"]
    finest = view.select("*", band).groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_clientes"), F.count(S.INCOME).alias("com_renda"), F.sum(S.INCOME).alias("soma_renda")
    )
    left = stored(finest, "marketing_groups")
    types = dict(left.dtypes)
    levels = []
    for level, dropped in enumerate([None, S.CITY, "faixa_idade", S.PERSON_TYPE, S.COUNTRY], start=1):
        if dropped:
            by = [c for c in by if c != dropped]
            left = left.groupBy(*by).agg(*[F.sum(c).alias(c) for c in figures])
        shown = [F.col(c) if c in by else F.lit(None).cast(types[c]).alias(c) for c in (S.COUNTRY, S.CITY, S.PERSON_TYPE, "faixa_idade")]
        mean = F.when(F.col("com_renda") >= smallest, F.col("soma_renda") / F.col("com_renda")).alias("renda_media")
        levels.append(left.where(F.col("num_clientes") >= smallest).select(F.lit(level).alias("nivel"), *shown, "num_clientes", mean))
        left = left.where(F.col("num_clientes") < smallest)
    return reduce(DataFrame.unionByName, levels)
