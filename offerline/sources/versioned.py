"""Versioned Parquet tables: each write is a new complete folder.

A write goes to a fresh ``version=<utc stamp>-<id>`` folder; Spark's commit
protocol drops a ``_SUCCESS`` marker when the folder is complete.  Readers
take the newest committed version, so they always see a whole table and a
failed write leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_version_path(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of committed versions under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None."""
    versions = committed_versions(spark, root)
    return spark.read.parquet(versions[-1]) if versions else None
