"""Numbering rows within a key of any size.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  Here rows are range-partitioned on ``(key, order...)``, so a large key
spans several tasks.  Each task numbers its slice, and a small summary per
key and slice gives every slice its starting number and the value carried
over from the slice before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline.session import job_folder


def number_within_key(df: DataFrame, key: str, order: list[str], carry: str, slices: int | None = None) -> DataFrame:
    """Add ``_seq`` (1-based), ``_prev`` (``carry`` of the row before) and ``_last``.

    ``order`` must make rows unique within a key.  The sliced rows are written
    once to the checkpoint folder and both the numbering and the summary read
    that copy, so they always agree on which slice a row is in.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(slices, key, *order) if slices else df.repartitionByRange(key, *order)
    path = job_folder(spark, "numbered_slices")
    ranged.withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    local = sliced.select("*", F.row_number().over(within).alias("_n"), F.lag(carry).over(within).alias("_before"))
    sizes = sliced.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("_size"), F.max_by(F.col(carry), F.struct(*order)).alias("_carried")
    )
    along = Window.partitionBy(key).orderBy("_slice")
    summary = sizes.select(
        key,
        "_slice",
        F.coalesce(F.sum("_size").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
        F.lag("_carried").over(along).alias("_carry_in"),
        F.sum("_size").over(Window.partitionBy(key)).alias("_total"),
    )
    seq = F.col("_base") + F.col("_n")
    return local.join(summary, [key, "_slice"]).select(
        *df.columns,
        seq.cast("int").alias("_seq"),
        F.when(F.col("_n") == 1, F.col("_carry_in")).otherwise(F.col("_before")).alias("_prev"),
        (seq == F.col("_total")).alias("_last"),
    )
