"""Run-wide settings: the shared work folder and the run's start time.

Jobs that write intermediate tables or stream checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be on storage every
executor can reach (HDFS, object store), because tasks on any executor may write
there and any executor may be lost.  Only a local-mode session without that setting
gets a private folder of its own, which is what tests run on.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage; "
            "jobs keep checkpoints and intermediate tables there"
        )
    root = tempfile.mkdtemp(prefix="pitwall-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into the shared work folder."""
    root = workspace(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder for one run of one job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog name no earlier run used, for databases and views made by one run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def run_started_at() -> datetime:
    """The start time of a run, taken once so every table of the run shares it."""
    return datetime.now(timezone.utc)


def audit_time(at: datetime | Column | None = None) -> Column:
    """The audit timestamp column: a given run time, or the query's start time.

    ``current_timestamp()`` is folded to one constant per query, so all rows of one
    write agree; pass ``at`` to make several writes agree.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")
