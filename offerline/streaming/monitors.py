"""Streaming monitors over the deal topic: hot-deal forwarding and intake counts.

All sinks write one slice per micro-batch, keyed by batch id and written
with overwrite, so replays after a failure are idempotent and the
checkpoint guarantees nothing is lost or repeated.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.text import discount_value
from offerline.functions.times import parse_event_time
from offerline.operators import messages as M
from offerline.streaming.source import TopicSource, read_topic_stream, stream_trigger

# Columns of the hot-deal sink; with the topic they name an envelope.
HOT_COLUMNS = ["partition", "offset", "deal_id", "user_id", "item", "retailer", "price", "discount", "original_timestamp"]


class SliceSink:
    """``foreachBatch`` handler writing ``transform(batch)`` to ``<root>/batch_id=<id>``."""

    def __init__(self, root: str, transform):
        self.root = root
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch)
        out.write.mode("overwrite").parquet(os.path.join(self.root, f"batch_id={batch_id}"))


def hot_messages(batch: DataFrame, min_discount: float = 20.0) -> DataFrame:
    """Keyed messages of a batch with a discount of at least ``min_discount``."""
    msgs = M.keyed_messages(batch, M.MESSAGE_COLUMNS)
    return msgs.filter(discount_value("discount") >= min_discount).select("topic", *HOT_COLUMNS)


def flow_messages(batch: DataFrame) -> DataFrame:
    """Per batch: position, retailer, broker hour, deal id and price of its keyed messages."""
    msgs = M.keyed_messages(batch, ["deal_id", "retailer", "price"])
    return msgs.select(
        *M.POSITION, "retailer", F.date_trunc("hour", "broker_time").alias("window_start"), "deal_id", "price"
    )


def flow_rollup(messages: DataFrame) -> DataFrame:
    """Final hourly table; an envelope captured in several batches counts once."""
    return messages.dropDuplicates(M.POSITION).groupBy("retailer", "window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("deal_id").alias("deals"),
        F.avg("price").alias("avg_price"),
    ).select(
        "retailer",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "messages",
        "deals",
        "avg_price",
    )


def read_slices(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """All slices under ``root``; ``empty`` when no batch ever arrived."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    arrived = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(root) if arrived else empty


def start_sink(spark: SparkSession, source: TopicSource, sink, name: str, checkpoint: str):
    """Start passing all that ``source`` holds now to ``sink``; returns the running query."""
    writer = read_topic_stream(spark, source).writeStream.foreachBatch(sink).queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(**stream_trigger(source, True, None)).start()


def event_time_counts(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Deals per retailer per event-time hour, with a watermark on event time.

    Messages whose event time does not parse are left out.  Copies of an
    envelope are dropped with state that the watermark expires, and rows
    older than the watermark are dropped as too late.
    """
    msgs = (
        M.keyed(M.decode_envelopes(stream))
        .withColumn("event_time", parse_event_time("original_timestamp"))
        .filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .dropDuplicates(["topic", "partition", "offset", "event_time"])
    )
    return msgs.groupBy(F.window("event_time", "1 hour"), "retailer").agg(F.count(F.lit(1)).alias("deals"))


def window_updates(batch: DataFrame) -> DataFrame:
    return batch.select(
        "retailer",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "deals",
    )


def latest_window_counts(updates: DataFrame) -> DataFrame:
    """Final counts from update-mode slices: the last update per retailer and window."""
    return M.latest_by_key(
        updates.withColumn("_key", F.struct("retailer", "window_start")),
        "_key",
        ["batch_id"],
        ["_key", "retailer", "window_start", "window_end", "deals"],
    ).drop("_key")


def start_event_time_counts(
    spark: SparkSession,
    source: TopicSource,
    root: str,
    delay: str = "2 hours",
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the event-time window counts; returns the running query.

    The number of state-store partitions is fixed by the session's shuffle
    partitions when a stateful query first runs and is then kept in its
    checkpoint.  ``state_partitions`` is applied for that first batch only,
    then the session setting is put back.  The state is small - one counter
    per open hour window and retailer, expired by the watermark - so the
    default is a quarter of the cluster's parallelism (at least 2).
    """
    counts = event_time_counts(read_topic_stream(spark, source), delay)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(SliceSink(os.path.join(root, "updates"), window_updates))
        .queryName("late_deal_window_counts")
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    )
    writer = writer.trigger(**stream_trigger(source, available_now, "30 seconds"))
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or max(2, spark.sparkContext.defaultParallelism // 4)))
    try:
        query = writer.start()
        while query.isActive and query.lastProgress is None:
            time.sleep(0.05)
    finally:
        spark.conf.set(key, previous)
    return query
