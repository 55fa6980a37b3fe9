"""Many small files of a partitioned Parquet folder merged into few large ones.

The merged files are first written to a hidden folder beside the partitions,
with a list of the files they stand for.  Only when all are complete do the
partitions change: each one's small files move to a second hidden folder, and
its merged files take their place.  No row is deleted, and a run that stops
midway is finished by the next one from the same list, so no row is lost or
doubled.  Files that land meanwhile are left alone.  Spark's readers skip both
hidden folders; a retention job may remove ``_replaced``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED, REPLACED = "_merged", "_replaced"
SMALL_PARTITION = 128 << 20  # always becomes one file
FILE_BYTES = 512 << 20


class _Files:
    """The file system of a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """What lies in ``folder``, but for hidden files."""
        if not self.exists(folder):
            return []
        found = (status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))
        return sorted(name for name in found if name[0] not in "._")

    def move(self, path: str, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))
        if not self._fs.rename(self._path(path), self._path(f"{folder}/{path.rsplit('/', 1)[1]}")):
            raise OSError(f"could not move {path} to {folder}")


def partition_files(spark: SparkSession, root: str, partition_by: Sequence[str]) -> DataFrame:
    """``particao`` (its folder below ``root``), ``arquivo`` and ``bytes`` of every data file; no content is read."""
    pattern = "(" + "/".join(f"{c}=[^/]+" for c in partition_by) + ")/([^/]+)$"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(root)
    hidden = F.col("path").contains(f"/{MERGED}/") | F.col("path").contains(f"/{REPLACED}/")
    part = lambda i: F.regexp_extract("path", pattern, i)
    return files.where(~hidden).select(part(1).alias("particao"), part(2).alias("arquivo"), F.col("length").alias("bytes"))


def files_per_partition(files: DataFrame) -> DataFrame:
    """Per partition: its number of files, their bytes and the number of files to merge them into."""
    sizes = files.groupBy("particao").agg(F.count(F.lit(1)).alias("arquivos"), F.sum("bytes").alias("bytes"))
    return sizes.withColumn("alvo", F.floor(F.col("bytes") / FILE_BYTES).cast("int") + 1)


def compact_partitions(spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Merge the files of every partition that has many small ones.

    A partition below 128 MB ends with one file, others with about one per 512 MB.
    They are rewritten only if that at least halves their number, so running the job
    again changes nothing, and single files are never touched.
    """
    root = root.rstrip("/")
    finish_compactions(spark, root, len(partition_by))
    files = partition_files(spark, root, partition_by)
    sizes = files_per_partition(files)
    few = (F.col("bytes") < SMALL_PARTITION) & (F.col("arquivos") > 1)
    due = sizes.where(few | (F.col("arquivos") > 2 * F.col("alvo"))).select("particao", "alvo")
    run = f"{root}/{MERGED}/{uuid.uuid4().hex}"
    files.join(due, "particao").write.parquet(f"{run}/_sources")
    sources = spark.read.schema("particao string, arquivo string, bytes long, alvo int").parquet(f"{run}/_sources")
    if sources.isEmpty():
        return
    rows = spark.read.schema(schema).parquet(root)
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    folder = F.regexp_extract("_metadata.file_path", "(" + "/".join(f"{c}=[^/]+" for c in partition_by) + ")/[^/]+$", 1)
    chosen = rows.select("*", folder.alias("particao"), name.alias("arquivo_lido")).join(
        sources.select("particao", F.col("arquivo").alias("arquivo_lido"), "alvo"), ["particao", "arquivo_lido"]
    )
    # Rows of one partition and share meet in one task, which writes one file of them.
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in partition_by]), F.col("alvo"))
    chosen.repartition("particao", share).select(*rows.columns).write.partitionBy(*partition_by).parquet(f"{run}/data")
    finish_compactions(spark, root, len(partition_by))


def finish_compactions(spark: SparkSession, root: str, depth: int) -> None:
    """Put the merged files of every completely written run in place, also of runs that stopped on the way."""
    files = _Files(spark, root)
    for run in files.names(f"{root}/{MERGED}"):
        merged = f"{root}/{MERGED}/{run}"
        waiting = {p for p in _partitions(files, f"{merged}/data", depth) if files.names(f"{merged}/data/{p}")}
        if not waiting or not files.exists(f"{merged}/data/_SUCCESS"):
            continue
        told = spark.read.schema("particao string, arquivo string").parquet(f"{merged}/_sources").orderBy("particao")

        def swap(partition: str, small: list[str]) -> None:
            # The merged files come last: while one waits, this partition isn't done.
            for name in set(small) & set(files.names(f"{root}/{partition}")):
                files.move(f"{root}/{partition}/{name}", f"{root}/{REPLACED}/{run}/{partition}")
            for name in files.names(f"{merged}/data/{partition}"):
                files.move(f"{merged}/data/{partition}/{name}", f"{root}/{partition}")

        with ThreadPoolExecutor(16) as pool:
            by_partition = groupby(told.toLocalIterator(), lambda row: row["particao"])
            done = [pool.submit(swap, p, [row["arquivo"] for row in rows]) for p, rows in by_partition if p in waiting]
        for result in done:
            result.result()


def _partitions(files: _Files, folder: str, depth: int) -> Iterator[str]:
    for name in files.names(folder):
        if depth == 1:
            yield name
        else:
            yield from (f"{name}/{rest}" for rest in _partitions(files, f"{folder}/{name}", depth - 1))
