"""Collector jobs over extracted offers: cleaning, ids, messages, snapshots, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline.functions.json_codec import encode_message
from offerline.functions.prices import (
    clean_price_text as clean_price_col,
    discount_percent as discount_percent_col,
    discount_percent_compat as discount_percent_compat_col,
    parse_price as parse_price_col,
    parse_price_compat as parse_price_compat_col,
)
from offerline.functions.text import limit_title, limit_url, normalized_key
from offerline.functions.times import iso_text, utc_literal
from offerline.operators import offers as O
from offerline.operators.catalog import profile_names
from offerline.operators.joins import bounded_broadcast
from offerline.session import job_folder
from offerline.sources.snapshot import write_snapshot_files
from offerline.sources.tables import profiles, read_table
from offerline.sources.topic_sink import append_messages, read_envelope_folder
from offerline.operators.messages import decoded_messages

DEFAULT_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _offers(spark, data_dir):
    return read_table(spark, data_dir, "raw_offers")


def clean_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's price text stripped to digits, separators and spaces."""
    return _offers(spark, data_dir).select("offer_seq", clean_price_col("price").alias("price_clean"))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's price as a number, separators read the way shoppers mean them."""
    return _offers(spark, data_dir).select("offer_seq", parse_price_col("price").alias("price_value"))


def parse_price_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's original price reading, kept for comparison with stored messages."""
    return _offers(spark, data_dir).select("offer_seq", parse_price_compat_col("price").alias("price_value"))


def discount_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent discount from old and current price texts, exact."""
    return _offers(spark, data_dir).select(
        "offer_seq", discount_percent_col("original_price", "price").alias("discount_pct")
    )


def discount_percent_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's original discount text, float truncation included."""
    return _offers(spark, data_dir).select(
        "offer_seq", discount_percent_compat_col("original_price", "price").alias("discount_text")
    )


def valid_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with a title and a usable price text, all columns unchanged."""
    return O.valid_offers(_offers(spark, data_dir))


def limit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles cut to 200 code points and links to 500."""
    o = _offers(spark, data_dir)
    return o.select("offer_seq", limit_title("item").alias("item_cut"), limit_url("url").alias("url_cut"))


def resolve_offer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's link made absolute with its retailer's base address."""
    o = O.with_profiles(_offers(spark, data_dir).select("offer_seq", "retailer", "url"), profiles(spark, data_dir))
    return o.select("offer_seq", O.resolve_link(F.col("url"), F.col("base_url")).alias("url_abs"))


def union_retailer_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All retailers' offers as one list tagged with the active profile; duplicates kept."""
    o = O.with_profiles(_offers(spark, data_dir), profiles(spark, data_dir), active_only=True)
    return o.filter(F.col("profile_retailer").isNotNull()).select(
        "offer_seq", "run_id", "profile_retailer", "position", "item", "price", "url"
    )


def retailer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid offers per retailer text, with the first sequence number for display order."""
    v = O.valid_offers(_offers(spark, data_dir))
    return v.groupBy("retailer").agg(F.count(F.lit(1)).alias("deals"), F.min("offer_seq").alias("first_seq"))


def retailer_summary(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid offers of each retailer as the run summary prints them.

    ``row_number() <= n`` becomes a group limit applied before the shuffle,
    so even the largest retailer sends only ``n`` rows per task.
    """
    v = O.valid_offers(_offers(spark, data_dir))
    w = Window.partitionBy("retailer").orderBy("offer_seq")
    top = v.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)

    def shown(c):
        return F.coalesce(F.col(c), F.lit("None"))

    price_line = F.concat(
        F.lit("Price: "),
        shown("price"),
        F.when(
            F.col("discount").isNull() | (F.col("discount") != "N/A"),
            F.concat(F.lit(" (Discount: "), shown("discount"), F.lit(")")),
        ).otherwise(F.lit("")),
    )
    return top.select(
        "retailer",
        "rank",
        "offer_seq",
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.substring(shown("item"), 1, 60), F.lit("...")).alias(
            "title_line"
        ),
        price_line.alias("price_line"),
        F.concat(F.lit("URL: "), F.substring(shown("url"), 1, 80), F.lit("...")).alias("url_line"),
    )


def assign_deal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable deal id per offer from its run user, run, retailer and position."""
    o = O.with_runs(_offers(spark, data_dir), read_table(spark, data_dir, "collect_runs"))
    return o.select("offer_seq", O.offer_key_id().alias("deal_id"))


def stamp_times(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Collection time as ISO-8601 UTC text and ingest time as a timestamp, from one clock."""
    clock = utc_literal(now)
    return _offers(spark, data_dir).select(
        "offer_seq", iso_text(clock).alias("collected_at"), clock.alias("ingested_at")
    )


def _offers_with_runs(spark, data_dir):
    return O.with_runs(_offers(spark, data_dir), read_table(spark, data_dir, "collect_runs"))


def to_deal_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid collected offers as eight-field deal messages."""
    return O.deal_messages(_offers_with_runs(spark, data_dir))


def to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid collected offers as ten-field snapshot records."""
    o = O.with_profiles(_offers_with_runs(spark, data_dir), profiles(spark, data_dir))
    return O.snapshot_records(o).drop("run_id", "run_started_at")


def write_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One UTF-8 JSON array file per run with valid offers, named after the run's start.

    Files go to ``<target>/run_id=<run>/all_deals_<yyyyMMdd_HHmmss>.json``;
    runs without valid offers write nothing.  Returns one row per file.
    """
    o = O.with_profiles(_offers_with_runs(spark, data_dir), profiles(spark, data_dir))
    records = O.snapshot_records(o)
    target = target or job_folder(spark, "snapshots")
    return write_snapshot_files(records, target)


def publish_deal_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish one keyless JSON message per valid offer, then read the topic back.

    Oversized messages are skipped and counted in the log.  The default
    target is an envelope folder; pass a Kafka target to publish to a broker.
    """
    msgs = O.deal_messages(_offers_with_runs(spark, data_dir)).drop("offer_seq")
    target = target or job_folder(spark, "topic")
    append_messages(msgs, target)
    env = read_envelope_folder(spark, target)
    return decoded_messages(env).select(
        "deal_id", "user_id", "item", "retailer", "price", "discount",
        F.col("original_timestamp").alias("timestamp"), "url",
    )


def collect_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and retailer: offers extracted, valid, and messages within the size limit."""
    o = _offers_with_runs(spark, data_dir).withColumn("_valid", O.is_valid_offer())
    msgs = O.message_rows(o, None, "run_id", "_valid")
    fits = F.octet_length(O.message_json()) <= O.MAX_MESSAGE_BYTES
    return msgs.groupBy("run_id", "retailer").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_if(F.col("_valid") & fits).alias("sent"),
    )


def encode_deal_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deal rows as the topic's JSON messages, nulls written as JSON null."""
    s = read_table(spark, data_dir, "stored_deals")
    return s.select(
        "deal_id",
        encode_message(
            "deal_id", "user_id", "item", "retailer", "price", "discount",
            F.col("original_timestamp").alias("timestamp"), "url",
        ).alias("json_text"),
    )


def guard_message_size(spark: SparkSession, data_dir: str, max_bytes: int = O.MAX_MESSAGE_BYTES) -> DataFrame:
    """Stored deals as messages within the size limit, shortened once if needed."""
    s = read_table(spark, data_dir, "stored_deals").select(
        "deal_id", "user_id", "item", "retailer", "price", "discount",
        F.col("original_timestamp").alias("timestamp"), "url",
    )
    return O.guard_message_size(s, max_bytes)


def retailer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retailer spelling in deals, snapshots and offers, mapped to its profile."""
    names = (
        read_table(spark, data_dir, "stored_deals").select("retailer")
        .unionAll(read_table(spark, data_dir, "deal_snapshots").select("retailer"))
        .unionAll(read_table(spark, data_dir, "raw_offers").select("retailer"))
        .filter(F.col("retailer").isNotNull())
        .groupBy("retailer")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    lookup = bounded_broadcast(profile_names(profiles(spark, data_dir)))
    return names.join(lookup, normalized_key(names["retailer"]) == lookup["name_key"], "left").select(
        F.col("retailer").alias("raw_retailer"), "profile_retailer", "rows"
    )


def search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-result URL of every run at every active retailer.

    The output is by definition runs x active retailers; the retailer side
    is the profile table, broadcast after a size check.
    """
    runs = read_table(spark, data_dir, "collect_runs").select("run_id", "search_query")
    act = bounded_broadcast(
        profiles(spark, data_dir).filter(F.col("active")).select("retailer", "search_url_template", "space_code")
    )
    q = F.replace(F.col("search_query"), F.lit(" "), F.col("space_code"))
    return runs.crossJoin(act).select(
        "run_id", "retailer", F.replace(F.col("search_url_template"), F.lit("{query}"), q).alias("search_url")
    )


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fetch health per retailer: pages, failures, error statuses, good pages, bytes."""
    p = read_table(spark, data_dir, "listing_pages")
    return p.groupBy("retailer", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("http_status").isNull() | F.col("html").isNull()).alias("failed"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).alias("error_status"),
        F.count_if((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("bytes"),
    )


def price_parse_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer, how many offer prices the collector's original parse read wrongly.

    Compares the compat parse (what older messages carry) with the default
    parse (0.0 standing in for "no number" on both sides) for offers with a
    price text.  ``example_price`` is the first disagreeing text by offer
    sequence, to show what the retailer's markup looks like.
    """
    o = _offers(spark, data_dir).filter(F.col("price").isNotNull())
    differs = parse_price_compat_col("price") != F.coalesce(parse_price_col("price"), F.lit(0.0))
    g = o.withColumn("_d", differs).groupBy("retailer").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if("_d").alias("disagreements"),
        F.min_by(F.when(F.col("_d"), F.col("price")), F.when(F.col("_d"), F.col("offer_seq"))).alias("example_price"),
    )
    return g.withColumn("share", F.col("disagreements") / F.col("offers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the tests compare each job with its statement.
# ---------------------------------------------------------------------------

# Unicode white space, as a regular-expression class body.
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
ASCII_DIGITS_SQL = "translate({c}, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"


def _number_sql(c: str) -> str:
    return f"regexp_extract({ASCII_DIGITS_SQL.format(c=c)}, '[0-9]+(?:[.,][0-9]+|[ \\x{{00A0}}][0-9]{{3}})*', 0)"


def _parse_sql(c: str) -> str:
    m = _number_sql(c)
    frac = f"regexp_extract({m}, '[.,]([0-9]{{1,2}})$', 1)"
    digits = f"regexp_replace(regexp_replace({m}, '[.,][0-9]{{1,2}}$', ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN {m} <> '' THEN try_cast({digits} || CASE WHEN {frac} <> '' THEN '.' || {frac} ELSE '' END AS DOUBLE) END)"


def _cents_sql(c: str) -> str:
    m = _number_sql(c)
    frac = f"regexp_extract({m}, '[.,]([0-9]{{1,2}})$', 1)"
    digits = f"regexp_replace(regexp_replace({m}, '[.,][0-9]{{1,2}}$', ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN {m} <> '' THEN try_cast({digits} || rpad({frac}, 2, '0') AS HUGEINT) END)"


def _compat_sql(c: str) -> str:
    kept = f"replace(regexp_replace({ASCII_DIGITS_SQL.format(c=c)}, '[^0-9.,]', '', 'g'), ',', '.')"
    single = (
        f"(CASE WHEN contains({kept}, '.') THEN replace(regexp_extract({kept}, '^(.*)\\.[^.]*$', 1), '.', '') "
        f"|| '.' || regexp_extract({kept}, '\\.([^.]*)$', 1) ELSE {kept} END)"
    )
    return f"coalesce(try_cast({single} AS DOUBLE), 0.0)"


VALID_SQL = "item IS NOT NULL AND item <> '' AND (price IS NULL OR price <> 'N/A')"
PROFILE_NAMES_SQL = """
SELECT DISTINCT ON (name_key) name_key, profile_retailer, base_url, currency, active FROM (
  SELECT lower(regexp_replace(n, '^[{ws}]+|[{ws}]+$', '', 'g')) AS name_key, retailer AS profile_retailer,
         base_url, currency, active
  FROM retailer_profiles, unnest(list_concat([retailer], aliases)) AS t(n))
""".format(ws=WHITE_SPACE_CLASS)
TRIMMED_LOWER_RETAILER_SQL = "lower(regexp_replace(retailer, '^[{ws}]+|[{ws}]+$', '', 'g'))".format(ws=WHITE_SPACE_CLASS)

CLEAN_PRICE_TEXT_SQL = f"""
SELECT offer_seq, CASE WHEN c IS NULL OR c = '' THEN 'N/A' ELSE c END AS price_clean FROM (
  SELECT offer_seq, regexp_replace(regexp_replace(price, '[^\\p{{Nd}}.,{WHITE_SPACE_CLASS}]', '', 'g'),
         '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g') AS c
  FROM raw_offers)
"""

PARSE_PRICE_SQL = f"SELECT offer_seq, {_parse_sql('price')} AS price_value FROM raw_offers"

PARSE_PRICE_COMPAT_SQL = f"SELECT offer_seq, {_compat_sql('price')} AS price_value FROM raw_offers"

DISCOUNT_PERCENT_SQL = f"""
SELECT offer_seq, CASE WHEN o IS NOT NULL AND c IS NOT NULL AND o > 0 AND o > c
                       THEN CAST(((o - c) * 100) // o AS INTEGER) END AS discount_pct
FROM (SELECT offer_seq, {_cents_sql('original_price')} AS o, {_cents_sql('price')} AS c FROM raw_offers)
"""

DISCOUNT_PERCENT_COMPAT_SQL = f"""
SELECT offer_seq, CASE WHEN o > c AND o > 0 THEN CAST(CAST(trunc((o - c) / o * 100) AS BIGINT) AS VARCHAR) || '%'
                       ELSE 'N/A' END AS discount_text
FROM (SELECT offer_seq, {_compat_sql('original_price')} AS o, {_compat_sql('price')} AS c FROM raw_offers)
"""

VALID_OFFERS_SQL = f"SELECT * FROM raw_offers WHERE {VALID_SQL}"

LIMIT_FIELDS_SQL = "SELECT offer_seq, substring(item, 1, 200) AS item_cut, substring(url, 1, 500) AS url_cut FROM raw_offers"

RESOLVE_OFFER_LINKS_SQL = f"""
SELECT offer_seq, substring(CASE
    WHEN url IS NULL OR url = '' OR starts_with(url, 'http') OR base_url IS NULL THEN url
    WHEN starts_with(url, '//') THEN regexp_extract(base_url, '^([A-Za-z][A-Za-z0-9+.-]*):', 1) || ':' || url
    WHEN starts_with(url, '/') THEN base_url || url
    ELSE base_url || '/' || url END, 1, 500) AS url_abs
FROM raw_offers o LEFT JOIN ({PROFILE_NAMES_SQL}) p ON {TRIMMED_LOWER_RETAILER_SQL} = p.name_key
"""

UNION_RETAILER_OFFERS_SQL = f"""
SELECT offer_seq, run_id, p.profile_retailer, position, item, price, url
FROM raw_offers o JOIN (
  SELECT DISTINCT ON (name_key) name_key, profile_retailer FROM (
    SELECT lower(regexp_replace(n, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g')) AS name_key,
           retailer AS profile_retailer
    FROM retailer_profiles, unnest(list_concat([retailer], aliases)) AS t(n) WHERE active)) p
  ON {TRIMMED_LOWER_RETAILER_SQL} = p.name_key
"""

RETAILER_COUNTS_SQL = f"""
SELECT retailer, count(*) AS deals, min(offer_seq) AS first_seq FROM raw_offers WHERE {VALID_SQL} GROUP BY retailer
"""

RETAILER_SUMMARY_SQL = f"""
SELECT retailer, rank, offer_seq,
       CAST(rank AS VARCHAR) || '. ' || substring(coalesce(item, 'None'), 1, 60) || '...' AS title_line,
       'Price: ' || coalesce(price, 'None')
         || CASE WHEN discount IS NOT NULL AND discount = 'N/A' THEN ''
                 ELSE ' (Discount: ' || coalesce(discount, 'None') || ')' END AS price_line,
       'URL: ' || substring(coalesce(url, 'None'), 1, 80) || '...' AS url_line
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY retailer ORDER BY offer_seq) AS INTEGER) AS rank
      FROM raw_offers WHERE {VALID_SQL})
WHERE rank <= 5
"""

STAMP_TIMES_SQL = """
SELECT offer_seq, '2026-07-01T00:00:00' AS collected_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at
FROM raw_offers
"""

COLLECT_RUN_COUNTS_SQL = f"""
SELECT run_id, retailer, count(*) AS extracted, count(*) FILTER (WHERE {VALID_SQL}) AS valid,
       count(*) FILTER (WHERE {VALID_SQL}) AS sent
FROM raw_offers GROUP BY run_id, retailer
"""

GUARD_MESSAGE_SIZE_SQL = """
SELECT deal_id, user_id, item, retailer, price, discount, original_timestamp AS timestamp, url
FROM stored_deals
WHERE strlen(CAST(json_object('deal_id', deal_id, 'user_id', user_id, 'item', item, 'retailer', retailer,
        'price', price, 'discount', discount, 'timestamp', original_timestamp, 'url', url) AS VARCHAR)) <= 10485760
"""

RETAILER_NAME_RESOLUTION_SQL = f"""
WITH names AS (
  SELECT retailer FROM stored_deals UNION ALL SELECT retailer FROM deal_snapshots
  UNION ALL SELECT retailer FROM raw_offers)
SELECT n.retailer AS raw_retailer, p.profile_retailer, n.rows
FROM (SELECT retailer, count(*) AS rows FROM names WHERE retailer IS NOT NULL GROUP BY retailer) n
LEFT JOIN ({PROFILE_NAMES_SQL}) p ON {TRIMMED_LOWER_RETAILER_SQL.replace('retailer', 'n.retailer')} = p.name_key
"""

SEARCH_URLS_SQL = """
SELECT r.run_id, p.retailer, replace(p.search_url_template, '{query}', replace(r.search_query, ' ', p.space_code)) AS search_url
FROM collect_runs r, retailer_profiles p WHERE p.active
"""

PAGE_FETCH_HEALTH_SQL = """
SELECT retailer, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, count(*) AS pages,
       count(*) FILTER (WHERE http_status IS NULL OR html IS NULL) AS failed,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS error_status,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok,
       coalesce(sum(octet_length(encode(html))), 0) AS bytes
FROM listing_pages GROUP BY 1, 2
"""

PRICE_PARSE_DISAGREEMENTS_SQL = f"""
SELECT retailer, count(*) AS offers, count(*) FILTER (WHERE d) AS disagreements,
       arg_min(price, offer_seq) FILTER (WHERE d) AS example_price,
       count(*) FILTER (WHERE d) / count(*) AS share
FROM (SELECT retailer, price, offer_seq, {_compat_sql('price')} <> coalesce({_parse_sql('price')}, 0.0) AS d
      FROM raw_offers WHERE price IS NOT NULL)
GROUP BY retailer
"""
