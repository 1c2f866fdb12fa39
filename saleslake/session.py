"""Session settings and the shared working folder.

Jobs that materialise intermediate tables or publish outputs need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and only sets a
local one when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Settings a production session should carry; tests and the bench apply them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "saleslake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and outputs.

    Uses the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh local folder;
    a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share")
    local = tempfile.mkdtemp(prefix="saleslake-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/saleslake-work/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Lets each task keep ``files`` output files open, one per partition value of what it writes.

    Otherwise Spark sorts all rows by those values first, which takes memory and disk.  The
    session's own setting comes back afterwards.
    """
    before = spark.conf.get(_WRITERS_KEY, None)
    spark.conf.set(_WRITERS_KEY, files)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_WRITERS_KEY)
        else:
            spark.conf.set(_WRITERS_KEY, before)
