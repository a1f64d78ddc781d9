"""Spark session settings and the shared scratch folder jobs write to.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it must be shared storage that every
executor and the driver can reach (HDFS, an object store, a network mount), so
that a lost executor never loses written data.  Only a local-mode session with
no such setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for.  Adaptive execution coalesces small
# shuffles and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing pages can be large; keep Arrow batches to the HTML parser small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starforge", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private temporary folder is created and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS or object store) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="starforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` under ``root`` (one Parquet folder or file each)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
