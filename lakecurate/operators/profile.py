"""Column profiles: how full, how varied and how concentrated every column is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, blank texts, distinct values and the rows of the commonest value.

    All columns are counted in one pass: rows become (column, value) pairs that
    are counted before the shuffle, so a common value costs one row per task.
    Counts are exact.  ``num_vazios`` is NULL for columns that hold no text; an
    empty table has a row of zeros per column.
    """
    is_text = dict(df.dtypes)

    def value(name: str):
        column = F.col(f"`{name}`")
        # Adding zero makes -0.0 and 0.0 one value.
        return (column + F.lit(0.0) if is_text[name] in ("double", "float") else column).cast("string")

    pairs = lambda texts: F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), t.alias("valor")) for c, t in texts]))
    nothing = F.lit(None).cast("string")
    values = df.select(pairs([(c, value(c)) for c in df.columns]).alias("par")).select("par.*", F.lit(1).alias("n"))
    every = df.sparkSession.range(1).select(pairs([(c, nothing) for c in df.columns]).alias("par")).select("par.*", F.lit(0).alias("n"))
    counted = values.unionByName(every).groupBy("coluna", "valor").agg(F.sum("n").alias("n"))
    total = lambda found: F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0)).cast("bigint")
    texts = F.col("coluna").isin(*[c for c, kind in df.dtypes if kind == "string"])
    return counted.groupBy("coluna").agg(
        F.sum("n").cast("bigint").alias("num_linhas"),
        total(F.col("valor").isNull()).alias("num_nulos"),
        F.when(texts, total(F.trim("valor") == "")).alias("num_vazios"),
        F.count("valor").alias("num_distintos"),
        F.coalesce(F.max(F.when(F.col("valor").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("maior_frequencia"),
    )
