"""Session conventions shared by every job.

Calendar dates, hours and ISO-8601 texts are all meant in UTC, so jobs pin
the session time zone.  Jobs that need durable scratch space (stream
checkpoints, sink tables, lineage cuts) take it from the cluster's
``spark.checkpoint.dir``; only when that is unset (a laptop or a test) a
private temporary folder is created and registered as the checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone all dates are defined in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint dir).  When neither is set, creates a private folder and
    registers it on a local master; on a cluster it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="offerline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_CONF, root)
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), job, run_id)
