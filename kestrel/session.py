"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder that every executor can reach, used for checkpoints and job output.

    The session's checkpoint folder wins; next the ``spark.checkpoint.dir`` setting. A local
    session with neither gets a fresh temporary folder, since all its tasks share one machine.
    A cluster session with neither is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors, or pass out_dir"
    )


def checkpoint_folder_if_any(spark: SparkSession) -> str | None:
    """Like :func:`shared_folder`, but returns None on a cluster with no folder configured."""
    try:
        return shared_folder(spark)
    except RuntimeError:
        return None


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/kestrel-{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet file or folder in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
