"""Publishing deal messages to the topic, or to a folder of envelopes.

A broker target uses Spark's Kafka sink with no key column, so messages
are keyless.  Without a broker, messages are appended as envelope rows
(``key, value, topic, partition, offset, timestamp``) to a Parquet folder
that the batch and streaming readers consume like the topic.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerline.functions.json_codec import encode_message
from offerline.schemas import ENVELOPE, MESSAGE_FIELDS
from offerline.sources.versioned import path_exists

log = logging.getLogger(__name__)

TOPIC = "deals"
MAX_MESSAGE_BYTES = 10 * 1024 * 1024


def append_messages(
    messages: DataFrame,
    target: str,
    topic: str = TOPIC,
    partitions: int = 3,
    max_bytes: int = MAX_MESSAGE_BYTES,
    kafka_options: dict | None = None,
) -> dict:
    """Append one keyless JSON message per row; skip and log oversized ones.

    Offsets in a folder go on after the highest one already there, so no two
    messages share a position; one publisher writes to a folder at a time.
    Returns the observed counts ``{"sent": n, "skipped": m}``.
    """
    value = encode_message(*[F.col(c) for c in MESSAGE_FIELDS])
    sized = messages.select(value.alias("_json")).withColumn("_bytes", F.octet_length("_json"))
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    sized = sized.observe(
        obs,
        F.count_if(F.col("_bytes") <= max_bytes).alias("sent"),
        F.count_if(F.col("_bytes") > max_bytes).alias("skipped"),
    )
    ok = sized.filter(F.col("_bytes") <= max_bytes)
    if kafka_options is not None:
        ok.select(F.col("_json").alias("value")).write.format("kafka").options(**kafka_options).option(
            "topic", topic
        ).save()
    else:
        batch = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        spark = messages.sparkSession
        used = read_envelope_folder(spark, target).agg(F.max("offset")).first()[0] if path_exists(spark, target) else None
        env = ok.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("_json").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.pmod(F.xxhash64("_json"), F.lit(partitions)).cast("int").alias("partition"),
            (F.monotonically_increasing_id() + F.lit(0 if used is None else used + 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        env.write.mode("append").parquet(f"{target.rstrip('/')}/batch={batch}")
    counts = obs.get
    if counts.get("skipped"):
        log.warning("skipped %s oversized messages (limit %s bytes)", counts["skipped"], max_bytes)
    log.info("published %s messages to %s", counts.get("sent"), target)
    return counts


def read_envelope_folder(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes appended by :func:`append_messages`, as the topic yields them."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*[f.name for f in ENVELOPE.fields])
