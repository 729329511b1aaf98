"""Operators over the deal topic: decode, filter, resolve, merge.

The topic arrives as envelopes ``(key, value, topic, partition, offset,
timestamp)``.  An envelope captured twice is an identical row, so
``(topic, partition, offset)`` identifies a message.  Resolution to "the
latest message per deal id" is done with ``max_by`` aggregations rather than
a window: the aggregate combines map-side, so a hot deal id (the empty id,
say) never gathers all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from offerline.functions.json_codec import CORRUPT, STRICT, decode_message, is_json_object, is_one_value, value_text
from offerline.functions.text import is_blank
from offerline.schemas import DEAL_COLUMNS, MESSAGE_FIELDS

MESSAGE_COLUMNS = ["deal_id", "user_id", "item", "retailer", "price", "discount", "original_timestamp", "url"]
POSITION = ["topic", "partition", "offset"]
# Order of "latest": broker timestamp, then partition, then offset.
LATEST_ORDER = ["broker_time", "partition", "offset"]


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical rows.

    Because copies are identical, a plain ``distinct`` (every column a
    grouping key) removes them with a hash aggregation that combines
    map-side, instead of keeping "first" values in a sort-based one.
    """
    return envelopes.distinct()


def decode_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each envelope's JSON value into the eight message fields.

    Output: topic, partition, offset, broker_time, the eight fields (the
    message's ``timestamp`` as ``original_timestamp``), ``corrupt`` and
    ``unparseable``.  An undecodable value gives NULL fields.  With
    ``keep`` the named raw columns (``key``, ``value``) are kept as well.

    The parsed struct comes out of a one-element ``inline`` generator, so
    the optimizer can neither copy the JSON parse into later filters nor
    inline it into every field: each value is parsed exactly once.
    """
    raw_key = [c for c in keep if c != "value"]
    parsed = envelopes.select(
        *raw_key,
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        "value",
        F.inline(F.array(F.struct(decode_message(F.col("value").cast("string")).alias("_d")))),
    )
    d = F.col("_d")
    # An empty or blank value decodes to a NULL struct: not a JSON object either.
    bad_text = (
        F.col("value").isNull()
        | d.isNull()
        | ~is_one_value(value_text("value"))
        | (d[CORRUPT].isNotNull() & ~is_json_object(value_text("value")))
    )
    fields = [
        F.when(~F.col("unparseable"), d[f]).alias("original_timestamp" if f == "timestamp" else f)
        for f in ["deal_id", "user_id", "item", "retailer", "price", "discount", "timestamp", "url"]
    ]
    flagged = parsed.select(
        *raw_key,
        "topic", "partition", "offset", "broker_time", "value", "_d", bad_text.alias("unparseable")
    )
    return flagged.select(
        "topic",
        "partition",
        "offset",
        "broker_time",
        *fields,
        (F.col("unparseable") | d[CORRUPT].isNotNull()).alias("corrupt"),
        "unparseable",
        *keep,
    )


def keyed(decoded: DataFrame) -> DataFrame:
    """Messages that carry a deal id (an empty id is still a key)."""
    return decoded.filter(F.col("deal_id").isNotNull())


def decoded_messages(envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct envelopes, decoded."""
    env = distinct_envelopes(envelopes) if distinct else envelopes
    return decode_envelopes(env)


def keyed_messages(envelopes: DataFrame, columns: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct decoded messages with a non-null deal id.

    Decoding is narrow, so it runs before the de-duplicating shuffle; only
    ``columns`` (plus the position) travel through the shuffle.
    """
    dec = keyed(decode_envelopes(envelopes))
    if columns is not None:
        keep = list(dict.fromkeys(POSITION + ["broker_time"] + columns))
        dec = dec.select(*keep)
    return dec.distinct() if distinct else dec


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple wins.

    ``max_by`` over a struct is an algebraic aggregate, so partial results
    combine before the shuffle and a skewed key costs no more than any other.
    """
    aggs = [F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("_latest." + c).alias(c) for c in columns if c != key]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_messages(envelopes: DataFrame, count_versions: bool = False) -> DataFrame:
    """The latest keyed message per deal id, with its partition and offset."""
    msgs = keyed_messages(envelopes, MESSAGE_COLUMNS, distinct=count_versions)
    cols = MESSAGE_COLUMNS + ["partition", "offset"]
    return latest_by_key(
        msgs.select(*cols, "broker_time"),
        "deal_id",
        LATEST_ORDER,
        cols,
        count_as="versions" if count_versions else None,
    )


def merge_into_deals(
    stored: DataFrame, messages: DataFrame, write_time: Column, columns: list[str] = DEAL_COLUMNS
) -> DataFrame:
    """The keyed deal table after applying messages.

    ``stored`` has the deal-table columns; ``messages`` the decoded message
    columns plus position.  Per deal id the latest message (broker time,
    partition, offset) replaces the stored row; ids without messages keep the
    stored row.  Only the messages are aggregated (``max_by`` combines
    map-side, so hot ids are cheap and copies change nothing); the result,
    one row per id and already partitioned by deal id, meets the stored rows
    in one full outer join, so the topic is decoded once.  Applying the same
    messages twice gives the same table.
    """
    cols = [c for c in MESSAGE_COLUMNS if c == "deal_id" or c in columns]
    latest = latest_by_key(messages.select(*cols, *LATEST_ORDER), "deal_id", LATEST_ORDER, cols)
    return prefer_latest(stored, latest.withColumn("processed_timestamp", write_time), columns)


def prefer_latest(stored: DataFrame, latest: DataFrame, columns: list[str] = DEAL_COLUMNS) -> DataFrame:
    """Per deal id the ``latest`` row if there is one, else the ``stored`` row.

    Both sides hold at most one row per deal id, so the full outer join has
    no skewed key.
    """
    s = stored.select("deal_id", F.struct(*columns).alias("_s"))
    n = latest.select("deal_id", F.struct(*columns).alias("_n"))
    joined = s.join(n, "deal_id", "full_outer")
    row = F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("_s"))
    return joined.select(row.alias("_r")).select(*[F.col("_r." + c).alias(c) for c in columns])


def current_deals(
    stored: DataFrame,
    envelopes: DataFrame,
    write_time: Column | None = None,
    columns: list[str] = DEAL_COLUMNS,
) -> DataFrame:
    """The keyed deal table as it stands after the whole topic is applied.

    With ``columns`` only those are read from the stored table and shuffled.
    """
    msgs = keyed_messages(envelopes, MESSAGE_COLUMNS, distinct=False)
    wt = write_time if write_time is not None else F.current_timestamp()
    return merge_into_deals(stored, msgs, wt, columns)


def rejection_reason(decoded: DataFrame) -> Column:
    """First failing check of a decoded message, or NULL if it passes all.

    unparseable, then no_id, then blank_id, then bad_price.
    """
    return (
        F.when(F.col("unparseable"), F.lit("unparseable"))
        .when(F.col("deal_id").isNull(), F.lit("no_id"))
        .when(is_blank("deal_id"), F.lit("blank_id"))
        .when(F.col("price").isNull() | ~(F.col("price") > 0), F.lit("bad_price"))
    )


def share_messages(envelopes: DataFrame, salt: str) -> DataFrame:
    """Distinct envelopes with pseudonymous users: position, timestamp, key, ``user_key`` and the new value.

    A value that is one JSON object keeps the eight message fields that it has,
    their JSON values unchanged, but for a user id, which becomes its salted hash;
    unknown fields could name the user and go.  Any other value becomes null.
    """
    decoded = decode_envelopes(distinct_envelopes(envelopes), keep=("key", "value"))
    text = value_text("value")
    user_key = F.sha2(F.concat(F.lit(salt), F.col("user_id")), 256)
    parsed = F.from_json(text, StructType([StructField(f, StringType()) for f in MESSAGE_FIELDS]), STRICT)
    shared = decoded.select(*POSITION, F.col("broker_time").alias("timestamp"), "key", user_key.alias("user_key"),
                            "unparseable", "price", parsed.alias("_f"), F.try_parse_json(text).alias("_json"))

    def field(name: str) -> Column:
        """``"name":value``, or null where the field is absent."""
        raw = F.col("user_key" if name == "user_id" else f"_f.{name}")
        kind = F.schema_of_variant(F.variant_get("_json", f"$.{name}", "variant"))
        # A text with a repeated field has no variant; its fields count as text, its price as decoded.
        is_text = F.coalesce(kind == "STRING", F.col("price").isNull() if name == "price" else F.lit(True))
        quoted = F.to_json(F.struct(raw.alias(name)))
        return (
            F.when(kind == "VOID", f'"{name}":null')
            .when(raw.isNotNull() & (is_text | F.lit(name == "user_id")), F.substring(quoted, F.lit(2), F.length(quoted) - 2))
            .when(raw.isNotNull(), F.concat(F.lit(f'"{name}":'), raw))
        )

    value = F.concat(F.lit("{"), F.concat_ws(",", *[field(f) for f in MESSAGE_FIELDS]), F.lit("}"))
    return shared.select(
        *POSITION, "timestamp", "key", "user_key", F.when(~F.col("unparseable"), F.encode(value, "UTF-8")).alias("value")
    )
