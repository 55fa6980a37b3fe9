"""Tables that grow by one partition per batch.

A stream writes what a batch brought as the partition ``lote=<batch id>`` and
never touches earlier ones, so a batch costs what it brings, and one that is
run again after a failure replaces its own partition from the same input.
Readers fold the partitions with a plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "lote"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the partition of ``batch_id``, replacing an earlier try of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Every stored row with its ``lote``; only those of batches ``before`` the given one, if any is given."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not complete_batches(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    return rows if before is None else rows.where(F.col(BATCH) < before)


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """The batches whose partition was written to its end, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{BATCH}=*/_SUCCESS")) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in done)
