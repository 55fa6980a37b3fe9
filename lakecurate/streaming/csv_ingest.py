"""Continuous ingestion of customer CSV exports into Bronze.

New files dropped into a landing folder are parsed against the declared
schema (the same parser and options as the batch load), turned into Bronze
rows and appended under their run-date partition by Spark's Parquet file
sink.  The sink commits each batch's files in its metadata log together with
the checkpoint, so each file is ingested exactly once: a stop and restart at
any point neither loses nor duplicates rows, and readers of the Bronze folder
see committed files only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakecurate import schema as S
from lakecurate.operators.cleanse import bronze
from lakecurate.session import resolve_as_of
from lakecurate.sources.csv import CSV_OPTIONS, as_text, typed_fields


def csv_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.options(**{**CSV_OPTIONS, "header": "true"})
        .option("recursiveFileLookup", "true")
        .schema(as_text(S.CUSTOMER_SCHEMA))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return typed_fields(reader.csv(landing))


def run_csv_bronze_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Ingest the files not yet consumed; with ``once`` stop when caught up."""
    rows = bronze(csv_stream(spark, landing, files_per_batch), resolve_as_of(as_of))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(S.RUN_DATE)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query
