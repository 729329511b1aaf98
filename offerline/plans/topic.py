"""Batch jobs over the deal topic and the keyed deal table.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
topic is read as stored envelopes; the same operators serve the streaming
ingest in ``offerline.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline.functions.json_codec import value_text
from offerline.functions.text import discount_value, is_blank
from offerline.functions.times import parse_event_time, utc_literal
from offerline.operators import messages as M
from offerline.operators.sequence import number_within_key
from offerline.schemas import DEAL_COLUMNS
from offerline.session import job_folder
from offerline.sources.tables import read_table, table_path
from offerline.sources.versioned import write_version

FIELDS = M.MESSAGE_COLUMNS


def _envelopes(spark, data_dir):
    return read_table(spark, data_dir, "deal_envelopes")


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the topic from its earliest offset as a batch; each value as text."""
    env = M.distinct_envelopes(_envelopes(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value"))
    return env.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), value_text("value").alias("value_text")
    )


def decode_deal_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every distinct message with the eight-field schema, flagging misfits."""
    dec = M.decoded_messages(_envelopes(spark, data_dir))
    return dec.select("partition", "offset", *FIELDS, "corrupt")


def drop_keyless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that carry a deal id; repeated ids all stay."""
    return M.keyed_messages(_envelopes(spark, data_dir), FIELDS).select("partition", "offset", *FIELDS)


def latest_deal_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per deal id over the topic alone, with its version count."""
    return M.latest_messages(_envelopes(spark, data_dir), count_versions=True)


def hot_deal_totals_by_retailer(spark: SparkSession, data_dir: str, min_discount: float = 20.0) -> DataFrame:
    """Current deals of at least ``min_discount``% per retailer, and their total in cents.

    Resolves the topic to the latest message per deal id, keeps hot deals
    and sums prices in whole cents (half up on the price's decimal text).
    """
    latest = M.latest_by_key(
        M.keyed_messages(_envelopes(spark, data_dir), ["deal_id", "retailer", "price", "discount"], distinct=False),
        "deal_id",
        M.LATEST_ORDER,
        ["deal_id", "retailer", "price", "discount"],
    )
    hot = latest.filter(discount_value("discount") >= min_discount)
    cents = F.round(F.col("price").try_cast("decimal(38,18)") * 100, 0)
    return hot.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(cents).cast("long").alias("total_cents"),
    )


def approx_distinct_users_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages per retailer and an HLL estimate of the users they reach."""
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["retailer", "user_id"])
    return msgs.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("users_est"),
    )


def deal_version_history(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Every version of each deal id, numbered by broker time, with the previous price.

    A deal id with very many versions (the empty id, say) is numbered across
    several tasks.
    """
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["deal_id", "price"])
    numbered = number_within_key(
        msgs.select("deal_id", "broker_time", "partition", "offset", "price"),
        "deal_id",
        ["broker_time", "partition", "offset"],
        "price",
        slices,
    )
    return numbered.select(
        "deal_id",
        F.col("_seq").alias("version"),
        "partition",
        "offset",
        "price",
        F.col("_prev").alias("prev_price"),
        F.col("_last").alias("is_latest"),
    )


def late_message_report(spark: SparkSession, data_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Keyed messages that reached the broker more than an hour after their event time."""
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["deal_id", "original_timestamp"])
    event = parse_event_time("original_timestamp")
    delay = F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))
    return (
        msgs.select("partition", "offset", "deal_id", event.alias("event_time"), "broker_time")
        .filter(F.col("event_time").isNotNull())
        .withColumn("_delay", delay)
        .filter(F.col("_delay") > max_delay_seconds * 1_000_000)
        .select(
            "partition",
            "offset",
            "deal_id",
            "event_time",
            "broker_time",
            F.floor(F.col("_delay") / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
        )
    )


DEFAULT_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def normalize_event_times(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Event-time text to timestamp; missing or malformed values get ``now``, flagged."""
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["deal_id", "original_timestamp"])
    parsed = parse_event_time("original_timestamp")
    return msgs.select(
        "partition",
        "offset",
        "deal_id",
        "original_timestamp",
        F.coalesce(parsed, utc_literal(now)).alias("event_time"),
        parsed.isNull().alias("imputed"),
    )


def preview_deals(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of distinct keyed messages for a quick look; the whole topic is read only if the first ones are copies."""
    cols = ["deal_id", "user_id", "item", "retailer", "price"]
    some = M.keyed(M.decode_envelopes(_envelopes(spark, data_dir))).select(*M.POSITION, *cols).limit(20 * n).distinct()
    first = some.limit(n).collect()
    if len(first) == n:
        return spark.createDataFrame(first, some.schema).select(*cols)
    return M.keyed_messages(_envelopes(spark, data_dir), cols).select(*cols).limit(n)


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC broker date: distinct, unparseable, keyless, keyed, bad-price and duplicate envelopes."""
    dec = M.decode_envelopes(_envelopes(spark, data_dir))
    per_env = dec.groupBy(*M.POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("broker_time").alias("broker_time"),
        F.first("unparseable").alias("unparseable"),
        F.first(F.col("deal_id").isNotNull()).alias("has_id"),
        F.first(F.col("price").isNull() | ~(F.col("price") > 0)).alias("bad_price"),
    )
    return per_env.groupBy(F.to_date("broker_time").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("unparseable")).alias("unparseable"),
        F.count_if(~F.col("unparseable") & ~F.col("has_id")).alias("keyless"),
        F.count_if(F.col("has_id")).alias("keyed"),
        F.count_if(F.col("has_id") & F.col("bad_price")).alias("bad_price"),
        F.sum(F.col("copies") - 1).cast("long").alias("duplicates"),
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages that cannot become valid deal rows, with the first failing check.

    The rejected messages are written to a quarantine table (Parquet under
    ``target``, by default a fresh folder under the checkpoint root) and the
    job returns that table as written.
    """
    env = M.distinct_envelopes(_envelopes(spark, data_dir).select(*M.POSITION, "timestamp", "value"))
    dec = M.decode_envelopes(env, keep=("value",))
    bad = (
        dec.withColumn("reason", M.rejection_reason(dec))
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", value_text("value").alias("value_text"))
    )
    target = target or job_folder(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _current(spark, data_dir, write_time=None, columns=DEAL_COLUMNS):
    stored = read_table(spark, data_dir, "stored_deals")
    return M.current_deals(stored, _envelopes(spark, data_dir), write_time, columns)


def user_deal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals and distinct retailers per user of the keyed table."""
    return (
        _current(spark, data_dir, columns=["deal_id", "user_id", "retailer"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("deals"), F.countDistinct("retailer").alias("retailers"))
    )


def lookup_deals_by_user(spark: SparkSession, data_dir: str, user: str = "default_user") -> DataFrame:
    """Current deal rows of one user, filtered after the topic is applied."""
    cur = _current(spark, data_dir)
    return cur.filter(F.col("user_id") == F.lit(user)).drop("processed_timestamp")


def upsert_deals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Batch backfill: merge the whole topic into the deal table as a new version.

    The merged table is written as a new complete version under ``target``;
    readers keep seeing the previous version until the new one is committed.
    Files are range-clustered and sorted by (user_id, deal_id), so lookups
    of one user's deals skip most row groups by their min/max statistics;
    the deal id in the range key lets a hot user span several files.
    """
    merged = _current(spark, data_dir, F.current_timestamp())
    clustered = merged.repartitionByRange("user_id", "deal_id").sortWithinPartitions("user_id", "deal_id")
    target = target or job_folder(spark, "deals")
    path = write_version(clustered, target)
    return spark.read.parquet(path)


def share_deal_topic(spark: SparkSession, data_dir: str, salt: str = "s3cr3t", target: str | None = None) -> DataFrame:
    """Write a copy of the topic with pseudonymous users, which can be replayed and ingested like the original.

    The copy is the table ``deal_envelopes`` of the folder ``target``; its
    ``user_key`` joins the one of ``pseudonymize_users`` with the same salt.
    """
    path = table_path(target or job_folder(spark, "shared_topic"), "deal_envelopes")
    M.share_messages(_envelopes(spark, data_dir), salt).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose newest price is below the version before it.

    Versions: the stored row first, then keyed messages by broker time,
    partition and offset.  Only the last two versions of a deal matter, and
    ``row_number() <= 2`` lets Spark cut each key to two rows per task before
    the shuffle, so a hot deal id stays cheap.
    """
    stored = read_table(spark, data_dir, "stored_deals").select(
        "deal_id",
        "price",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["deal_id", "price"]).select(
        "deal_id", "price", F.lit(1).alias("_src"), "broker_time", "partition", "offset"
    )
    versions = stored.unionByName(msgs)
    w = Window.partitionBy("deal_id").orderBy(
        F.desc("_src"), F.desc_nulls_last("broker_time"), F.desc_nulls_last("partition"), F.desc_nulls_last("offset")
    )
    last_two = versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    pairs = last_two.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_rn") == 2, F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("_rn") == 1, F.col("price"))).alias("new_price"),
    )
    return pairs.filter(
        (F.col("_n") == 2) & (F.col("old_price") > 0) & (F.col("new_price") > 0) & (F.col("new_price") < F.col("old_price"))
    ).select(
        "deal_id",
        "old_price",
        "new_price",
        ((F.col("old_price") - F.col("new_price")) / F.col("old_price") * 100).alias("drop_pct"),
    )


def clean_deals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Deal rows with defaults filled and a reject reason; rejected rows stored apart.

    Null fields get the collector's defaults.  A blank id, a missing price
    or a price not above 0 rejects the row.  Kept and rejected rows are
    to the ``status=kept`` and ``status=rejected`` folders of ``target``; the
    job returns both, as written.
    """
    s = read_table(spark, data_dir, "stored_deals")
    cleaned = s.select(
        "deal_id",
        F.coalesce("user_id", F.lit("default_user")).alias("user_id"),
        F.coalesce("item", F.lit("Unknown Product")).alias("item"),
        F.coalesce("retailer", F.lit("Unknown")).alias("retailer"),
        "price",
        F.coalesce("discount", F.lit("N/A")).alias("discount"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.when(is_blank("deal_id"), F.lit("blank_id"))
        .when(F.col("price").isNull(), F.lit("no_price"))
        .when(~(F.col("price") > 0), F.lit("bad_price"))
        .alias("reject_reason"),
    )
    target = target or job_folder(spark, "clean_deals")
    status = F.when(F.col("reject_reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    cleaned.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(target)
    cols = ["deal_id", "user_id", "item", "retailer", "price", "discount", "url", "reject_reason"]
    return spark.read.parquet(target).select(*cols)


def delivery_delay_by_retailer(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """How long each retailer's deal messages take from event time to the broker.

    Over distinct keyed messages whose event time parses: message count,
    approximate median and 90th-percentile delay in seconds, the maximum, and
    the share more than ``late_seconds`` late.  Percentiles are sketches
    (``percentile_approx``), so a retailer with a third of all messages costs
    no more memory than any other.
    """
    msgs = M.keyed_messages(_envelopes(spark, data_dir), ["retailer", "original_timestamp"])
    delay = (F.unix_micros("broker_time") - F.unix_micros(parse_event_time("original_timestamp"))) / F.lit(1e6)
    d = msgs.select("retailer", delay.alias("delay")).filter(F.col("delay").isNotNull())
    return d.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay", 0.5, 10000).alias("median_delay_s"),
        F.percentile_approx("delay", 0.9, 10000).alias("p90_delay_s"),
        F.max("delay").alias("max_delay_s"),
        (F.count_if(F.col("delay") > late_seconds) / F.count(F.lit(1))).alias("late_share"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the tests compare each job with its statement.
# ---------------------------------------------------------------------------

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

# Distinct envelopes, decoded: one JSON object or NULL fields, price only if numeric.
DECODED_MESSAGES_CTE = f"""
env AS (
  SELECT topic, "partition", "offset", min("timestamp") AS broker_time, min(value) AS value, count(*) AS copies
  FROM deal_envelopes GROUP BY topic, "partition", "offset"
),
obj AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN CAST(decode(value) AS JSON) END AS j
  FROM env
),
msg AS (
  SELECT topic, "partition", "offset", broker_time, copies, j IS NULL AS unparseable,
         json_extract_string(j, '$.deal_id') AS deal_id,
         json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.item') AS item,
         json_extract_string(j, '$.retailer') AS retailer,
         CASE WHEN json_type(j, '$.price') IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
         json_extract_string(j, '$.discount') AS discount,
         json_extract_string(j, '$.timestamp') AS original_timestamp,
         json_extract_string(j, '$.url') AS url,
         j IS NULL OR (json_type(j, '$.price') IS NOT NULL
                       AND json_type(j, '$.price') NOT IN {_NUMBER_TYPES}
                       AND json_type(j, '$.price') <> 'NULL') AS corrupt
  FROM obj
),
keyed AS (SELECT * FROM msg WHERE deal_id IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS _rn,
           count(*) OVER (PARTITION BY deal_id) AS versions
    FROM keyed) WHERE _rn = 1
)"""

# Event-time text -> instant: strict ISO-8601, no zone read as UTC.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(original_timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') "
    "THEN try_cast(CASE WHEN regexp_matches(original_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') "
    "THEN original_timestamp ELSE original_timestamp || 'Z' END AS TIMESTAMPTZ) END"
)
DISCOUNT_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(discount, '\\s*[0-9]+(\\.[0-9]+)?%?\\s*') "
    "THEN CAST(regexp_extract(discount, '[0-9]+(\\.[0-9]+)?') AS DOUBLE) END"
)

DECODE_DEAL_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", deal_id, user_id, item, retailer, price, discount, original_timestamp, url, corrupt FROM msg
"""

DROP_KEYLESS_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", deal_id, user_id, item, retailer, price, discount, original_timestamp, url FROM keyed
"""

LATEST_DEAL_BY_KEY_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT deal_id, user_id, item, retailer, price, discount, original_timestamp, url, "partition", "offset", versions
FROM latest
"""

HOT_DEAL_TOTALS_BY_RETAILER_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT retailer, count(*) AS deals,
       CAST(sum(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) * 100, 0)) AS BIGINT) AS total_cents
FROM latest WHERE {DISCOUNT_NUMBER_SQL} >= 20 GROUP BY retailer
"""

DEAL_VERSION_HISTORY_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT deal_id, CAST(row_number() OVER w AS INTEGER) AS version, "partition", "offset", price,
       lag(price) OVER w AS prev_price, lead(1) OVER w IS NULL AS is_latest
FROM keyed WINDOW w AS (PARTITION BY deal_id ORDER BY broker_time, "partition", "offset")
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", deal_id, event_time, broker_time,
       CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM keyed)
WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > 3600000000
"""

NORMALIZE_EVENT_TIMES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", deal_id, original_timestamp,
       coalesce(t, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS event_time, t IS NULL AS imputed
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM keyed)
"""

MESSAGE_QUALITY_DAILY_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT CAST(broker_time AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS envelopes,
       count(*) FILTER (WHERE unparseable) AS unparseable,
       count(*) FILTER (WHERE NOT unparseable AND deal_id IS NULL) AS keyless,
       count(*) FILTER (WHERE deal_id IS NOT NULL) AS keyed,
       count(*) FILTER (WHERE deal_id IS NOT NULL AND (price IS NULL OR NOT price > 0)) AS bad_price,
       sum(copies - 1) AS duplicates
FROM msg GROUP BY 1
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT m."partition", m."offset", reason, CASE WHEN e.value IS NOT NULL THEN decode(e.value) END AS value_text
FROM (SELECT *, CASE WHEN unparseable THEN 'unparseable' WHEN deal_id IS NULL THEN 'no_id'
                     WHEN regexp_full_match(deal_id, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{0B}}]*') THEN 'blank_id'
                     WHEN price IS NULL OR NOT price > 0 THEN 'bad_price' END AS reason FROM msg) m
JOIN env e USING (topic, "partition", "offset")
WHERE reason IS NOT NULL
"""

# The keyed table after the topic: stored rows replaced by each id's latest message.
CURRENT_DEALS_CTE = f"""{DECODED_MESSAGES_CTE},
cur AS (
  SELECT deal_id, user_id, item, retailer, price, discount, url, original_timestamp FROM latest
  UNION ALL
  SELECT s.deal_id, s.user_id, s.item, s.retailer, s.price, s.discount, s.url, s.original_timestamp
  FROM stored_deals s WHERE s.deal_id NOT IN (SELECT deal_id FROM latest)
)"""

USER_DEAL_COUNTS_SQL = f"""
WITH {CURRENT_DEALS_CTE}
SELECT user_id, count(*) AS deals, count(DISTINCT retailer) AS retailers FROM cur GROUP BY user_id
"""

LOOKUP_DEALS_BY_USER_SQL = f"""
WITH {CURRENT_DEALS_CTE}
SELECT deal_id, user_id, item, retailer, price, discount, url, original_timestamp FROM cur WHERE user_id = 'default_user'
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
versions AS (
  SELECT deal_id, price, 0 AS src, NULL::TIMESTAMPTZ AS broker_time, NULL::INTEGER AS p, NULL::BIGINT AS o FROM stored_deals
  UNION ALL
  SELECT deal_id, price, 1, broker_time, "partition", "offset" FROM keyed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY src DESC, broker_time DESC NULLS LAST,
                                                             p DESC NULLS LAST, o DESC NULLS LAST) AS rn
  FROM versions
),
pairs AS (
  SELECT deal_id, count(*) AS n, max(price) FILTER (WHERE rn = 2) AS old_price, max(price) FILTER (WHERE rn = 1) AS new_price
  FROM ranked WHERE rn <= 2 GROUP BY deal_id
)
SELECT deal_id, old_price, new_price, (old_price - new_price) / old_price * 100 AS drop_pct
FROM pairs WHERE n = 2 AND old_price > 0 AND new_price > 0 AND new_price < old_price
"""

CLEAN_DEALS_SQL = """
SELECT deal_id, coalesce(user_id, 'default_user') AS user_id, coalesce(item, 'Unknown Product') AS item,
       coalesce(retailer, 'Unknown') AS retailer, price, coalesce(discount, 'N/A') AS discount, coalesce(url, '') AS url,
       CASE WHEN regexp_full_match(deal_id, '[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0B}]*') THEN 'blank_id'
            WHEN price IS NULL THEN 'no_price' WHEN NOT price > 0 THEN 'bad_price' END AS reject_reason
FROM stored_deals
"""

REPLAY_TOPIC_SQL = """
SELECT topic, "partition", "offset", min("timestamp") AS broker_time,
       CASE WHEN min(value) IS NOT NULL THEN decode(min(value)) END AS value_text
FROM deal_envelopes GROUP BY topic, "partition", "offset"
"""
