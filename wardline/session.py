"""Session settings the pipeline relies on, and where it may write.

Timestamps are parsed, compared and rendered in UTC, so the admission key never shifts with
the reader's zone.  ANSI mode stays on so that a malformed length of stay stops the job
instead of silently becoming NULL.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start with many small parts, which are merged as far as the data allows: a task's
    # memory then depends on the size of a part, not on the size of the tables.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    # Stored admissions are many times larger in memory than in their files, and are sorted there.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Rows of a few tenants go to their files as they come, without a sort of all rows of a task.
    "spark.sql.maxConcurrentOutputFileWriters": "50",
    # The months of one tenant are listed at once, not by a job for each tenant.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "500",
    # Tenant ids are text even when they look like numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

# Temporary checkpoint folders of local sessions, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job of the pipeline depends on."""
    for key, value in PIPELINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def reading_small_parts(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Files are read in parts of at most ``size`` for as long as this lasts.

    For steps that sort whole rows as they read them: a task's memory is many times the size of its part.
    """
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in zip(settings, (size, "256k")):
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _local_root(application: str) -> str:
    if application not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[application] = tempfile.mkdtemp(prefix="wardline-")
    return _LOCAL_ROOTS[application]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    The folder must be one that every executor can reach, so on a cluster the setting is
    required.  In a local session all tasks run on this machine; there an unset folder is
    replaced by a fresh temporary one, kept for the life of the session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _local_root(context.applicationId)
    context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), "wardline", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, stored under the shared checkpoint root and read back.

    For rows that later steps pass over several times: each pass reads the stored columns it needs.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
