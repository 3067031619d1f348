"""Session-level helpers: shared scratch folders, run ids and small results.

Intermediate tables and checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A folder of our own
is only chosen when that setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarkflow/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_run_id(now: _dt.datetime | None = None) -> str:
    """Run id of the form yyyyMMdd_HHmmss, from the current UTC time by default."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def persist_result(df: DataFrame) -> DataFrame:
    """Cut a small result's lineage to the shared checkpoint folder.

    Used before releasing cached inputs, so the returned DataFrame no longer
    depends on them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
