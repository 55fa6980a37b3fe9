"""Spark session settings and shared-storage locations.

Jobs write intermediate and published tables below the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of any of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting), no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakecurate", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example "
            "an object-store or HDFS folder) so jobs can write their tables there"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below :func:`shared_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/lakecurate/{name}/{uuid.uuid4().hex}"


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The run date, resolved once per job so every step sees the same day."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def resolve_instant(at: dt.datetime | str | None) -> dt.datetime:
    """A UTC instant, resolved once per job (now when not given)."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at
