"""How the content of a Silver run differs from the run before it.

A broken load can pass every rule on single rows and still hold the wrong mix of
countries or dates.  Per column, the report compares shares of NULLs and the
distribution of the other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.sources.parquet import stored

TEXT_COLUMNS = [S.COUNTRY, S.CITY, S.PERSON_TYPE]
ORDERED_COLUMNS = [S.BIRTH, S.UPDATED, S.INCOME]


def _value_counts(silver_runs: DataFrame) -> DataFrame:
    """Rows per run, column and value; dates count as days.  Equal values meet before the shuffle."""
    number = lambda c: F.col(c).cast("double") if c == S.INCOME else F.unix_date(c).cast("double")
    cells = [F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto"), F.lit(None).cast("double").alias("numero")) for c in TEXT_COLUMNS]
    cells += [F.struct(F.lit(c).alias("coluna"), F.lit(None).cast("string").alias("texto"), number(c).alias("numero")) for c in ORDERED_COLUMNS]
    values = silver_runs.select(S.RUN_DATE, F.explode(F.array(*cells)).alias("celula")).select(S.RUN_DATE, "celula.*")
    return values.groupBy(S.RUN_DATE, "coluna", "texto", "numero").agg(F.count(F.lit(1)).alias("n"))


def _greatest_gap(differences: DataFrame) -> DataFrame:
    """Per run and column, the largest absolute running sum of ``diferenca`` in value order.

    Values are dealt to slices by range.  Each slice starts from the sum of those
    before it, so no task needs all values of a run.
    """
    group = ["coluna", S.RUN_DATE]
    sliced = stored(differences.repartitionByRange(*group, "numero").withColumn("fatia", F.spark_partition_id()), "drift_slices")
    before = Window.partitionBy(*group).orderBy("fatia").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*group, "fatia").agg(F.sum("diferenca").alias("soma"))
    starts = starts.select(*group, "fatia", F.coalesce(F.sum("soma").over(before), F.lit(0.0)).alias("inicio"))
    within = Window.partitionBy(*group, "fatia").orderBy("numero").rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.withColumn("soma", F.sum("diferenca").over(within)).join(starts, [*group, "fatia"])
    return running.groupBy(*group).agg(F.max(F.abs(F.col("inicio") + F.col("soma"))).alias("distancia"))


def run_drift(silver_runs: DataFrame) -> DataFrame:
    """One row per run but the first and column: shares of NULLs and ``distancia`` from the run before.

    ``distancia`` goes from 0 (same distribution) to 1: half the summed differences
    of the values' shares for texts, the largest difference of the cumulative shares
    for dates and incomes (NaN ranks last).  It is NULL if either run has no value.
    """
    counts = stored(_value_counts(silver_runs), "drift_counts")
    has_value = F.col("texto").isNotNull() | F.col("numero").isNotNull()
    totals = counts.groupBy(S.RUN_DATE, "coluna").agg(
        F.sum("n").alias("linhas"), F.coalesce(F.sum(F.when(has_value, F.col("n"))), F.lit(0)).alias("valores")
    )
    # One row per run date in each window.
    runs = Window.partitionBy("coluna").orderBy(S.RUN_DATE)
    nulls = 1 - F.col("valores") / F.col("linhas")
    totals = totals.select(
        S.RUN_DATE,
        F.lag(S.RUN_DATE).over(runs).alias("anomesdia_anterior"),
        F.lead(S.RUN_DATE).over(runs).alias("seguinte"),
        "coluna",
        nulls.alias("pct_nulos"),
        F.lag(nulls).over(runs).alias("pct_nulos_anterior"),
        "valores",
        F.least("valores", F.lag("valores").over(runs)).alias("menos_valores"),
    )
    # A value's share counts for its own run and against the next one.
    share = F.col("n") / F.col("valores")
    sides = F.array(
        F.struct(F.col(S.RUN_DATE).alias("run"), share.alias("parte")), F.struct(F.col("seguinte").alias("run"), (-share).alias("parte"))
    )
    differences = (
        counts.where(has_value)
        .join(totals.select(S.RUN_DATE, "coluna", "seguinte", "valores"), [S.RUN_DATE, "coluna"])
        .select("coluna", "texto", "numero", F.explode(sides).alias("lado"))
        .where("lado.run IS NOT NULL")
        .groupBy("coluna", F.col("lado.run").alias(S.RUN_DATE), "texto", "numero")
        .agg(F.sum("lado.parte").alias("diferenca"))
    )
    texts = differences.where(F.col("coluna").isin(*TEXT_COLUMNS)).groupBy("coluna", S.RUN_DATE)
    ordered = _greatest_gap(differences.where(F.col("coluna").isin(*ORDERED_COLUMNS)).drop("texto"))
    distances = texts.agg((F.sum(F.abs("diferenca")) / 2).alias("distancia")).unionByName(ordered)
    return (
        totals.where(F.col("anomesdia_anterior").isNotNull())
        .join(distances, [S.RUN_DATE, "coluna"], "left")
        .select(
            S.RUN_DATE,
            "anomesdia_anterior",
            "coluna",
            "pct_nulos",
            "pct_nulos_anterior",
            F.when(F.col("menos_valores") > 0, F.col("distancia")).alias("distancia"),
        )
    )
