"""Operators over collected offers: validity, links, ids, messages, snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.json_codec import encode_message
from offerline.functions.prices import discount_percent, parse_price
from offerline.functions.text import limit_title, limit_url, normalized_key
from offerline.functions.times import iso_text
from offerline.operators.catalog import profile_names
from offerline.operators.joins import bounded_broadcast

DEFAULT_USER = "default_user"
DEFAULT_CATEGORY = "air_fryer"
DEFAULT_CURRENCY = "EGP"
# The topic's message size limit in bytes (10 MiB).
MAX_MESSAGE_BYTES = 10 * 1024 * 1024


def is_valid_offer() -> Column:
    """A title that is neither null nor empty, and a price text that is not 'N/A'.

    White space alone counts as a title; a missing price passes; the check
    is case-sensitive and trims nothing.
    """
    return (F.col("item").isNotNull() & (F.col("item") != "")) & (
        F.col("price").isNull() | (F.col("price") != "N/A")
    )


def valid_offers(offers: DataFrame) -> DataFrame:
    return offers.filter(is_valid_offer())


def uuid_text(*parts: Column) -> Column:
    """A UUID-shaped text id from the SHA-256 of the parts (nulls kept apart)."""
    h = F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def run_user() -> Column:
    """The user a run was made for, ``default_user`` when unknown."""
    return F.coalesce(F.col("run_user"), F.lit(DEFAULT_USER))


def with_runs(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the run's user, category and start time to each offer.

    Runs grow with the data, so this is a plain equi-join; AQE turns it into
    a broadcast when the run table is small enough at run time.
    """
    r = runs.select(
        "run_id",
        F.col("user_id").alias("run_user"),
        F.col("category").alias("run_category"),
        F.col("started_at").alias("run_started_at"),
    )
    return offers.join(r, "run_id", "left")


def offer_key_id() -> Column:
    """Stable id of an offer slot: run user, run, retailer as written, position."""
    return uuid_text(run_user(), F.col("run_id"), F.col("retailer"), F.col("position"))


def offer_id() -> Column:
    """Stable id of one collected offer, shared by its message and snapshot record.

    Adds the offer's own sequence number to the slot, because a run can
    fetch the same retailer page twice and so fill one slot twice.
    """
    return uuid_text(run_user(), F.col("run_id"), F.col("retailer"), F.col("position"), F.col("offer_seq"))


def with_profiles(offers: DataFrame, profiles: DataFrame, active_only: bool = False) -> DataFrame:
    """Attach ``profile_retailer`` (and currency, base_url) by name or alias.

    Matching trims white space and ignores case.  The name table is as small
    as the profile table and is broadcast after a size check.
    """
    names = profile_names(profiles, active_only)
    details = profiles.select(
        F.col("retailer").alias("profile_retailer"), F.col("currency").alias("profile_currency"), "base_url"
    )
    lookup = bounded_broadcast(names.join(details, "profile_retailer"))
    return offers.join(lookup, normalized_key(offers["retailer"]) == lookup["name_key"], "left").drop("name_key")


def resolve_link(url: Column, base: Column, compat: bool = False) -> Column:
    """Absolute link from an offer link and its retailer's base URL.

    Null or empty links, links starting with 'http' and links without a base
    stay; '//' links take the base's scheme; '/x' is appended to the base;
    other relative links get a '/' between.  The result is cut to 500.
    ``compat`` reproduces the collector, which simply put the base in front
    of any link not starting with 'http' ('p/1' -> 'https://a.examplep/1').
    """
    if compat:
        keep = url.isNull() | (url == "") | url.startswith("http") | base.isNull()
        return limit_url(F.when(keep, url).otherwise(F.concat(base, url)))
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    resolved = (
        F.when(url.isNull() | (url == "") | url.startswith("http") | base.isNull(), url)
        .when(url.startswith("//"), F.concat(scheme, F.lit(":"), url))
        .when(url.startswith("/"), F.concat(base, url))
        .otherwise(F.concat(base, F.lit("/"), url))
    )
    return limit_url(resolved)


def collection_time(now: Column | None) -> Column:
    """When an offer was collected: its run's start, else ``now``."""
    return F.coalesce(F.col("run_started_at"), now if now is not None else F.current_timestamp())


def deal_messages(offers_with_runs: DataFrame, now: Column | None = None) -> DataFrame:
    """Valid offers as the eight-field deal message (plus offer_seq)."""
    return message_rows(offers_with_runs.filter(is_valid_offer()), now)


def message_rows(offers_with_runs: DataFrame, now: Column | None = None, *extra: str) -> DataFrame:
    """Offers shaped as deal messages, without the validity filter."""
    return offers_with_runs.select(
        *extra,
        "offer_seq",
        offer_id().alias("deal_id"),
        run_user().alias("user_id"),
        limit_title("item").alias("item"),
        "retailer",
        parse_price("price").alias("price"),
        F.coalesce(F.col("discount"), F.lit("N/A")).alias("discount"),
        iso_text(collection_time(now)).alias("timestamp"),
        limit_url("url").alias("url"),
    )


def snapshot_records(offers_runs_profiles: DataFrame, now: Column | None = None) -> DataFrame:
    """Valid offers as the ten-field snapshot record (plus offer_seq, run_id)."""
    v = offers_runs_profiles.filter(is_valid_offer())
    pct = discount_percent("original_price", "price")
    return v.select(
        "offer_seq",
        "run_id",
        offer_id().alias("id"),
        F.coalesce(F.col("retailer"), F.lit("Unknown")).alias("retailer"),
        limit_title("item").alias("product_name"),
        parse_price("price").alias("price"),
        parse_price("original_price").alias("original_price"),
        F.coalesce(pct.cast("string"), F.lit("N/A")).alias("discount_percentage"),
        limit_url("url").alias("product_url"),
        iso_text(collection_time(now), "+00:00").alias("scraped_at"),
        F.coalesce(F.col("profile_currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        F.coalesce(F.col("run_category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        "run_started_at",
    )


def message_json() -> Column:
    """The eight-field JSON text of a message row (timestamp field named as is)."""
    return encode_message(
        *[F.col(c) for c in ["deal_id", "user_id", "item", "retailer", "price", "discount", "timestamp", "url"]]
    )


def guard_message_size(messages: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Keep messages within ``max_bytes`` of UTF-8 JSON.

    An oversized message gets its title cut to 200 characters plus '...' and
    its link to 500, is measured again, and is dropped if still too big.
    """
    size = F.octet_length(message_json())
    m = messages.withColumn("_over", size > max_bytes)
    shortened = m.withColumn(
        "item", F.when(F.col("_over"), F.concat(F.substring("item", 1, 200), F.lit("..."))).otherwise(F.col("item"))
    ).withColumn("url", F.when(F.col("_over"), F.substring("url", 1, 500)).otherwise(F.col("url")))
    again = F.octet_length(message_json())
    return shortened.filter(~F.col("_over") | (again <= max_bytes)).drop("_over")
