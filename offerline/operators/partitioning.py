"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` round-robin over all cores.

    Parsing HTML costs far more CPU per byte than moving the bytes.  How many
    partitions a scan has does not tell how its rows are spread: a large
    Parquet file is split by bytes, but each of its row groups is read by one
    task, and the other tasks have nothing to do.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(target, df.rdd.getNumPartitions()))
