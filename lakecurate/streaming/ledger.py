"""Ledger of change events already applied by a streaming job.

Re-delivered events must count once however late they land, so a job has to
remember every ``change_seq`` it applied.  The ledger keeps them as Parquet
partitioned by ``change_seq`` range (``faixa``) and by the batch that applied
them (``lote``).  A batch looks up only the ranges its own events fall into
-- partition pruning keeps the lookup proportional to the batch, not to the
whole history -- and records its new events under its own batch id, which a
replay of the same batch simply overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(S.CHANGE_SEQ, T.LongType()),
        T.StructField("faixa", T.LongType()),
        T.StructField("lote", T.LongType()),
    ]
)


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder at ``path``, or an empty frame when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class EventLedger:
    def __init__(self, spark: SparkSession, root: str, range_width: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_width = range_width

    def _range(self) -> F.Column:
        return F.floor(F.col(S.CHANGE_SEQ) / self.range_width).cast("bigint")

    def unseen(self, events: DataFrame, batch_id: int, landed: DataFrame | None = None) -> DataFrame:
        """``events`` whose ``change_seq`` no earlier batch recorded.

        ``landed`` may give the rows that ``events`` were made from, so that their
        ranges are read from there and ``events`` aren't computed for it.
        """
        numbers = events if landed is None else landed
        ranges = [r[0] for r in numbers.select(self._range().alias("faixa")).distinct().collect()]
        folders = [f for f in (f"{self.root}/faixa={r}" for r in ranges) if exists(self.spark, f)]
        if not folders:
            return events
        ledger = self.spark.read.schema(LEDGER_SCHEMA).option("basePath", self.root).parquet(*folders)
        seen = ledger.where(F.col("lote") < batch_id)
        return events.join(seen.select(S.CHANGE_SEQ), S.CHANGE_SEQ, "left_anti")

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Record ``events`` as applied by ``batch_id`` (replacing a replay's entry).

        Each range gets one file, however many tasks ``events`` are spread over.
        """
        (
            events.select(S.CHANGE_SEQ, self._range().alias("faixa"), F.lit(batch_id).cast("bigint").alias("lote"))
            .repartition("faixa")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("faixa", "lote")
            .parquet(self.root)
        )
