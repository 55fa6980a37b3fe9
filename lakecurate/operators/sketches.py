"""Approximate aggregates for cheap dashboards.

All three are mergeable sketches computed by Spark's aggregate framework:
each task builds a small sketch of its rows, only sketches are shuffled and
merged, and no exact per-key table is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import utc_date

# HyperLogLog++ relative standard deviation: 1% makes a 5% error a 5-sigma event.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 100_000
# Frequent-items sketch size: estimate error about 3.5 * N / tracked.
TOP_K_TRACKED = 10_000


def approx_distinct_by_month(cdc: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct keys with an event committed in each UTC month.

    Re-delivered copies hash to the same key, so they change nothing.
    """
    month = F.date_format(utc_date(S.COMMIT_TS), "yyyy-MM").alias("mes")
    key = F.xxhash64(S.SOURCE_TABLE, S.KEY)
    return cdc.groupBy(month).agg(F.approx_count_distinct(key, rsd).alias("clientes_aprox"))


def approx_quantiles(
    df: DataFrame,
    column: str = S.INCOME,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per probability: a value of the column whose rank is within
    ``N / accuracy`` of ``p * N`` (non-NULL values, repeats included)."""
    values = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("quantil"), values.alias("valor"))
    return df.where(F.col(column).isNotNull()).agg(pairs.alias("__q")).select(F.inline("__q"))


def approx_top_keys(
    events: DataFrame,
    keys: Sequence[str] = tuple(S.CDC_KEY),
    k: int = 10,
    tracked: int = TOP_K_TRACKED,
    out: str = "num_eventos_aprox",
) -> DataFrame:
    """Heavy hitters: up to ``k`` keys with the largest estimated row counts.

    Uses Spark's ``approx_top_k`` frequent-items sketch: per-task sketches of
    ``tracked`` counters are merged, so only sketches travel, never one row per
    key.  Estimates are within about ``3.5 N / tracked`` of the exact counts.
    """
    item = F.to_json(F.struct(*keys)).alias("__item")
    top = events.select(item).agg(
        F.expr(f"approx_top_k(__item, {int(k)}, {int(tracked)})").alias("__top")
    )
    exploded = top.select(F.inline("__top"))
    parsed = exploded.select(
        F.from_json("item", ", ".join(f"{c} {t}" for c, t in _key_types(events, keys))).alias("__k"),
        F.col("count").cast("bigint").alias(out),
    )
    return parsed.select(*[F.col(f"__k.{c}").alias(c) for c in keys], out)


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in keys]
