"""lakecurate: curation of versioned customer records on Spark.

A customer registry arrives as versioned rows (raw CSV exports, a database
full load and its change log).  The package lands it in a Bronze/Silver/Gold
lake, keeps the current version of each customer, scores rows against
declarative data-quality rules, merges change events incrementally and serves
per-role views.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own DataFrame and Structured Streaming primitives, so Catalyst
plans, prunes and pushes down the whole job.

Sub-packages:

* ``functions``  column expressions (phone shape, age, name keys, UTC dates)
* ``operators``  DataFrame transforms: cleansing, history, quality, CDC, Gold,
  access, sketches, duplicate clusters
* ``sources``    CSV and Parquet sources and sinks, catalog registration,
  database full load
* ``streaming``  Structured Streaming jobs over landed change and CSV files
* ``plans``      runnable jobs, and one query function per report over a
  folder of input tables
* ``cli``        command-line entry points (``python -m lakecurate``)
"""

from lakecurate.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

__all__ = ["CUSTOMER_COLUMNS", "CUSTOMER_SCHEMA"]
