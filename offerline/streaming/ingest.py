"""Structured Streaming ingest of the deal topic into the keyed deal table.

Plan per micro-batch: decode the JSON values once and write every message to
that batch's slice of the table log, keyed ones as deal rows and all others
unchanged with the reason why they are set aside (narrow work only, no shuffle
per batch).  The slice is written by batch id with overwrite, so a batch that Spark replays after a crash leaves the table
exactly as one application would; offsets are checkpointed per query at an
explicit location, so a restart resumes where the last committed batch
ended.  Readers resolve the table as "stored rows, replaced by the latest
logged message per deal id", ordering messages by broker time, partition
and offset, so the number and size of batches never change the result.

The quarantine table shows the messages set aside: values that are no JSON
object, messages without a deal id and, when a batch's write fails, the whole
batch; then the stream goes on.  A failed batch replaces its own slice, so a
message is either a deal row or set aside.  If that write also fails, the error
is raised.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerline.operators import messages as M
from offerline.schemas import DEAL_COLUMNS
from offerline.sources.versioned import write_version
from offerline.streaming.source import TopicSource, read_topic_stream, run_until_drained, stream_trigger

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "30 seconds"
DATABASE = "deals_ks"
EMPTY_ON_START = "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"
LOG_COLUMNS = DEAL_COLUMNS + ["broker_time", "partition", "offset"]
LOGGED = (
    "deal_id string, user_id string, item string, retailer string, price double, discount string, url string, "
    "original_timestamp string, processed_timestamp timestamp, broker_time timestamp, partition int, offset long, "
    "topic string, reason string, key binary, value binary"
)


@dataclass
class DealTable:
    """Folder layout of one keyed deal table."""

    root: str

    @property
    def base(self) -> str:
        return os.path.join(self.root, "base")

    @property
    def log(self) -> str:
        return os.path.join(self.root, "log")

    @property
    def repaired(self) -> str:
        return os.path.join(self.root, "repaired")

    @property
    def current(self) -> str:
        return os.path.join(self.root, "current")

    @property
    def compacted(self) -> str:
        return os.path.join(self.root, "compacted")

    @property
    def checkpoints(self) -> str:
        return os.path.join(self.root, "_checkpoints")

    @property
    def recommendations(self) -> str:
        return os.path.join(self.root, "recommended_deals")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def show_in_catalog(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> None:
    """Point the catalogue table ``name`` at the complete Parquet table stored at ``path``."""
    spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{name}")


def publish_deals(spark: SparkSession, table: DealTable) -> DataFrame:
    """Store the deal table as it stands now, show it as the catalogue's ``deals`` and return it."""
    path = write_version(read_deal_table(spark, table), table.current)
    show_in_catalog(spark, "deals", path)
    return spark.read.parquet(path)


def logged_messages(spark: SparkSession, table: DealTable) -> DataFrame:
    """Every message of every batch so far, with ``batch_id`` and the ``reason`` of those set aside."""
    columns = f"{LOGGED}, batch_id long"
    return spark.read.schema(columns).parquet(table.log) if _exists(spark, table.log) else spark.createDataFrame([], columns)


def repaired_messages(spark: SparkSession, table: DealTable) -> DataFrame:
    """Messages that were set aside and repaired since, with their ``outcome``."""
    columns = f"{LOGGED}, outcome string"
    return spark.read.schema(columns).parquet(table.repaired) if _exists(spark, table.repaired) else spark.createDataFrame([], columns)


def written_messages(spark: SparkSession, table: DealTable) -> DataFrame:
    """The messages that are rows of the deal table's log, ingested or repaired; repaired ones belong to no batch."""
    repaired = repaired_messages(spark, table).where("outcome = 'applied'").withColumn("batch_id", F.lit(None).cast("long"))
    columns = [*LOG_COLUMNS, "topic", "batch_id"]
    return logged_messages(spark, table).where("reason is null").select(*columns).union(repaired.select(*columns))


def quarantined_messages(spark: SparkSession, table: DealTable) -> DataFrame:
    """Messages set aside and not repaired, one row per topic position, with batch id and reason."""
    logged = logged_messages(spark, table)
    # A copy of a message whose batch failed may have been written with another batch.
    failed = logged.where("reason = 'write_failed'").join(logged.where("reason is null").select(*M.POSITION), M.POSITION, "left_anti")
    aside = logged.where("reason <> 'write_failed'").unionByName(failed).withColumnRenamed("broker_time", "timestamp")
    aside = aside.dropDuplicates(M.POSITION).select(*M.POSITION, "batch_id", "reason", "key", "value", "timestamp")
    mended = repaired_messages(spark, table).where("outcome <> 'unrepairable'").select(*M.POSITION)
    return aside.join(mended, M.POSITION, "left_anti")


def ensure_tables(spark: SparkSession, table: DealTable, initial: DataFrame | None = None, database: str = DATABASE):
    """Create the namespace, ``deals`` and ``recommended_deals`` if absent.

    ``initial`` (the deal table as it stood before the stream) becomes the
    table's base the first time only; an existing base is never replaced.
    """
    if initial is not None and not _exists(spark, table.base):
        initial.select(*DEAL_COLUMNS).write.mode("errorifexists").parquet(table.base)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(table.root, '_catalog')}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.deals ("
        "deal_id STRING, user_id STRING, item STRING, retailer STRING, price DOUBLE, discount STRING, "
        "url STRING, original_timestamp STRING, processed_timestamp TIMESTAMP) "
        f"USING parquet LOCATION '{table.base}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.recommended_deals ("
        "recommendation_id STRING, user_id STRING, deal_id STRING, recommendation_score DOUBLE, "
        f"recommendation_timestamp TIMESTAMP) USING parquet LOCATION '{table.recommendations}'"
    )


def batch_rows(batch: DataFrame, write_failed: bool = False) -> DataFrame:
    """One micro-batch of envelopes -> one log row per message.

    A keyed message becomes a deal row; any other keeps its key and value and
    gets a ``reason``, as do all with ``write_failed``.  Narrow only (decode,
    project): which message wins for a deal id is decided when the table is read, by
    broker time, partition and offset, so the batch needs no shuffle of its own
    and copies are harmless.
    """
    reason = F.when(F.col("unparseable"), "unparseable").when(F.col("deal_id").isNull(), "no_id")
    if write_failed:
        reason = reason.otherwise("write_failed")
    msgs = M.decode_envelopes(batch, keep=("key", "value")).withColumn("reason", reason)
    aside = F.col("reason").isNotNull()
    return msgs.withColumn("processed_timestamp", F.current_timestamp()).select(
        *LOG_COLUMNS, "topic", "reason", *[F.when(aside, F.col(c)).alias(c) for c in ("key", "value")]
    )


def stopped_by_user(error: Exception) -> bool:
    """Whether a write ended because its query was stopped: such a batch has not failed and runs again at a restart."""
    return any(sign in str(error) for sign in ("InterruptedException", "ClosedByInterrupt", "SPARK_JOB_CANCELLED", "cancelled job group"))


CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


class DealTableSink:
    """``foreachBatch`` handler that upserts a micro-batch into a :class:`DealTable`.

    Each batch owns the slice ``log/batch_id=<id>``; a replay of the same
    batch after a failure rewrites only that slice, which this sink made.

    With ``cassandra_options`` (keyspace and table of a table keyed on
    deal_id) each batch's latest row per deal id is also appended through
    the Cassandra connector, whose writes are upserts by primary key; that
    path needs the connector on the classpath.
    """

    def __init__(self, table: DealTable, transform=batch_rows, cassandra_options: dict | None = None):
        self.table = table
        self.transform = transform
        self.cassandra_options = cassandra_options

    def slice_path(self, batch_id: int) -> str:
        return os.path.join(self.table.log, f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Spark plans no micro-batch when no new data arrived, so empty
        # batches never reach the sink; the counts ride along as an
        # observation of the write.
        path, obs = self.slice_path(batch_id), Observation(f"deal_ingest_{batch_id}")
        try:
            rows = self.transform(batch).observe(obs, F.count(F.lit(1)).alias("read"), F.count("reason").alias("aside"))
            rows.write.mode("overwrite").parquet(path)
            if self.cassandra_options:
                written = batch.sparkSession.read.parquet(path).where("reason is null").select(*LOG_COLUMNS)
                latest = M.latest_by_key(written, "deal_id", M.LATEST_ORDER, LOG_COLUMNS).select(*DEAL_COLUMNS)
                latest.write.format(CASSANDRA_FORMAT).options(**self.cassandra_options).mode("append").save()
            log.info("deal ingest batch %s: %s messages, %s set aside", batch_id, obs.get["read"], obs.get["aside"])
        except Exception as error:
            if stopped_by_user(error):
                raise InterruptedError(f"deal ingest stopped within batch {batch_id}") from None
            log.exception("deal ingest batch %s failed; setting it aside", batch_id)
            batch_rows(batch, write_failed=True).write.mode("overwrite").parquet(path)


def streamed_messages(spark: SparkSession, table: DealTable) -> DataFrame:
    """The latest message per deal id among those streamed so far, stored rows left out."""
    return M.latest_by_key(written_messages(spark, table), "deal_id", M.LATEST_ORDER, DEAL_COLUMNS)


def _resolve(candidates: DataFrame) -> DataFrame:
    """Latest row per deal id by (from a message, broker time, partition, offset)."""
    order = ["_from_message", "broker_time", "partition", "offset"]
    return M.latest_by_key(candidates, "deal_id", order, LOG_COLUMNS + ["_from_message"])


def _batch_ids(spark: SparkSession, table: DealTable) -> list[int]:
    if not _exists(spark, table.log):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table.log)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_compaction(spark: SparkSession, table: DealTable) -> tuple[str, int] | None:
    if not _exists(spark, table.compacted):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table.compacted)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("through=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append((int(name.split("=", 1)[1]), st.getPath().toString()))
    if not done:
        return None
    through, path = max(done)
    return path, through


def _candidates(spark: SparkSession, table: DealTable, upto: int | None = None) -> DataFrame:
    """Every row that may be current: the newest compaction (or the base) and later log slices."""
    compaction = _latest_compaction(spark, table)
    if compaction is not None:
        path, through = compaction
        start = spark.read.parquet(path).select(*LOG_COLUMNS, "_from_message")
    else:
        through = 0
        start = spark.read.parquet(table.base).select(
            *DEAL_COLUMNS,
            F.lit(None).cast("timestamp").alias("broker_time"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.lit(0).alias("_from_message"),
        )
    # Repaired messages may be older than a compaction; merging them again changes nothing.
    since = F.col("batch_id").isNull() | (F.col("batch_id") >= through)
    if upto is not None:
        since &= F.col("batch_id").isNull() | (F.col("batch_id") < upto)
    logged = written_messages(spark, table).where(since)
    return start.unionByName(logged.select(*LOG_COLUMNS, F.lit(1).alias("_from_message")))


def read_deal_table(spark: SparkSession, table: DealTable) -> DataFrame:
    """The keyed deal table: base rows replaced by the latest logged message per id.

    Reads the newest compaction (or the base) plus the log slices written
    after it.  The latest message per id wins by broker time, partition and
    offset (a ``max_by`` that combines map-side); ids never logged keep
    their base row.
    """
    return _resolve(_candidates(spark, table)).select(*DEAL_COLUMNS)


def compact_deal_table(spark: SparkSession, table: DealTable) -> str | None:
    """Fold the log slices written so far into a new compacted version.

    The version ``compacted/through=<n>`` holds one resolved row per deal id
    with the position of the message it came from, so slices written later
    (ids ``>= n``) still merge exactly.  Readers switch to it only once it is
    committed; nothing is deleted.  Returns its path, or None when there is
    nothing new to fold.
    """
    ids = _batch_ids(spark, table)
    compaction = _latest_compaction(spark, table)
    done = compaction[1] if compaction else 0
    if not ids or ids[-1] + 1 <= done:
        return None
    through = ids[-1] + 1
    path = os.path.join(table.compacted, f"through={through:012d}")
    _resolve(_candidates(spark, table, upto=through)).write.mode("errorifexists").parquet(path)
    return path


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    table: DealTable,
    query_name: str = "deal_ingest",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    sink=None,
):
    """Start the ingest stream; returns the running ``StreamingQuery``.

    The checkpoint is ``<table>/_checkpoints/<query_name>``, explicit and per
    query, so a restart with the same name resumes from committed offsets.
    """
    writer = (
        read_topic_stream(spark, source).writeStream.foreachBatch(sink or DealTableSink(table))
        .queryName(query_name)
        .option("checkpointLocation", os.path.join(table.checkpoints, query_name))
    )
    # A stop within the first batch can leave files of a log entry that was never finished; there is nothing to go
    # on from then, and the stream starts anew.  The query looks at the session's setting after it has started.
    spark.conf.set(EMPTY_ON_START, "false")
    return writer.trigger(**stream_trigger(source, available_now, trigger)).start()


def drain(spark: SparkSession, source: TopicSource, table: DealTable, query_name: str = "deal_ingest"):
    """Ingest all that ``source`` holds now; returns the ended query."""
    query = start_ingest(spark, source, table, query_name, available_now=True)
    run_until_drained(query, source)
    return query


def batch_stats(spark: SparkSession, table: DealTable, query) -> DataFrame:
    """Every micro-batch so far: id, messages read, deal rows written, and whether ``query`` is alive now.

    Read from what each batch wrote, since a query itself remembers only its
    latest batches.
    """
    counted = logged_messages(spark, table).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("reason").isNull()).alias("rows_written")
    )
    return counted.withColumn("query_active", F.lit(bool(query.isActive)))
