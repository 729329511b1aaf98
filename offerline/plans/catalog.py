"""Catalogue jobs over snapshot records: cards, hot deals, search, reports.

These are the browsing pages' computations (recommended list, retailer
buttons, search box, facets, card rendering) plus the reports a catalogue
team reads over the same snapshot records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline.functions.text import (
    category_label,
    deal_description,
    discount_value,
    normalized_key,
    price_label,
)
from offerline.functions.times import parse_event_time, week_start
from offerline.operators.catalog import deal_cards_of, resolve_retailer_name
from offerline.operators.categories import learned_categories
from offerline.operators.messages import current_deals
from offerline.sources.tables import profiles, read_table


def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "deal_snapshots")


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records with a numeric ``discount_value`` for both discount forms."""
    s = _snapshots(spark, data_dir)
    return s.select(
        "id",
        "retailer",
        "product_name",
        "price",
        "original_price",
        "discount_percentage",
        discount_value("discount_percentage").alias("discount_value"),
        "product_url",
        "scraped_at",
        "currency",
        "category",
        "source_file",
    )


def hot_deals(spark: SparkSession, data_dir: str, min_discount: float = 20.0) -> DataFrame:
    """Snapshot deals with a discount of at least ``min_discount`` (the home page list)."""
    s = _snapshots(spark, data_dir).withColumn("discount_value", discount_value("discount_percentage"))
    return s.filter(F.col("discount_value") >= min_discount).select(
        "id", "retailer", "product_name", "price", "discount_value", "category", "product_url", "currency"
    )


def deals_by_retailer(spark: SparkSession, data_dir: str, name: str = "ezone", min_discount: float = 20.0) -> DataFrame:
    """Hot deals of one retailer chosen by name or alias, ignoring case and edge spaces."""
    target = resolve_retailer_name(profiles(spark, data_dir), name)
    s = _snapshots(spark, data_dir).withColumn("discount_value", discount_value("discount_percentage"))
    hot = s.filter(F.col("discount_value") >= min_discount)
    return hot.join(F.broadcast(target), normalized_key("retailer") == F.col("_target")).select(
        "id", "retailer", "product_name", "price", "discount_value"
    )


def deal_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot record as the display card both browsing pages show."""
    return deal_cards_of(_snapshots(spark, data_dir)).select(
        "id", "name", "description", "price", "site", "category", "link"
    )


def home_recommended_cards(spark: SparkSession, data_dir: str, min_discount: float = 20.0) -> DataFrame:
    """Home page: deals of at least ``min_discount``% as cards, with a retailer key for the buttons."""
    s = _snapshots(spark, data_dir)
    hot = s.filter(discount_value("discount_percentage") >= min_discount)
    return deal_cards_of(hot).select(
        "id", "name", "description", "price", "site", "link", F.lower("retailer").alias("retailer_key")
    )


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every distinct stored category code."""
    cats = _snapshots(spark, data_dir).select("category").distinct()
    return cats.select("category", category_label("category").alias("label"))


def deal_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's one-line description, e.g. 'air fryer • 20% off'."""
    s = _snapshots(spark, data_dir)
    return s.select("id", deal_description("category", "discount_percentage").alias("description"))


def price_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot price with two decimals and its currency."""
    s = _snapshots(spark, data_dir)
    return s.select("id", price_label("price", "currency").alias("price_label"))


def search_deals(
    spark: SparkSession, data_dir: str, q: str = "Fryer", retailer: str = "Nilemart", category: str = ""
) -> DataFrame:
    """Free-text search in name or description with exact retailer and category filters.

    The text is a literal, case-insensitive substring ('%' and '_' are plain
    characters); an empty parameter matches everything.
    """
    s = _snapshots(spark, data_dir).select(
        "id",
        F.col("product_name").alias("name"),
        deal_description("category", "discount_percentage").alias("description"),
        "retailer",
        "category",
    )
    cond = F.lit(True)
    if retailer:
        cond = cond & (F.col("retailer") == F.lit(retailer))
    if category:
        cond = cond & (F.col("category") == F.lit(category))
    if q:
        needle = F.lower(F.lit(q))
        cond = cond & (F.lower("name").contains(needle) | F.lower("description").contains(needle))
    return s.filter(cond)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct retailers and categories of the unfiltered snapshot, for the search filters."""
    s = _snapshots(spark, data_dir).select("retailer", "category", "scraped_at")
    facets = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("retailer").alias("facet"), F.col("retailer").alias("value")),
                F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
            )
        ).alias("f"),
        "scraped_at",
    ).select("f.facet", "f.value", "scraped_at")
    agg = facets.groupBy("facet", "value").agg(
        F.min("scraped_at").alias("first_seen"), F.count(F.lit(1)).alias("rows")
    )
    label = F.when(F.col("facet") == "category", category_label("value")).otherwise(F.col("value"))
    return agg.select("facet", "value", label.alias("label"), "first_seen", "rows")


def retailer_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per retailer and category, skipping the 0.0 'no price' sentinel."""
    s = _snapshots(spark, data_dir).filter(F.col("price") > 0)
    return s.groupBy("retailer", "category").agg(
        F.count(F.lit(1)).alias("deals"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.avg(discount_value("discount_percentage")).alias("avg_discount"),
    )


def best_deals_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` biggest discounts per (lower-cased) category, ties by smaller id.

    ``row_number() <= k`` is planned as a group limit that trims each task to
    ``k`` rows per category before the shuffle.
    """
    s = _snapshots(spark, data_dir).select(
        F.lower("category").alias("category"),
        "id",
        "retailer",
        "product_name",
        "price",
        discount_value("discount_percentage").alias("discount_value"),
    ).filter(F.col("discount_value").isNotNull())
    w = Window.partitionBy("category").orderBy(F.desc("discount_value"), F.asc("id"))
    return (
        s.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "id", "retailer", "product_name", "price", "discount_value")
    )


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per category (exact counts)."""
    s = _snapshots(spark, data_dir).filter(F.col("price") > 0).select(F.lower("category").alias("category"), "price")
    return s.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, 10000).alias("median_price"),
        F.percentile_approx("price", 0.9, 10000).alias("p90_price"),
    )


def snapshot_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: records, retailers, hot deals, zero prices and scrape span."""
    s = _snapshots(spark, data_dir)
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("retailer").alias("retailers"),
        F.count_if(discount_value("discount_percentage") >= 20).alias("hot"),
        F.count_if(F.col("price") == 0.0).alias("zero_price"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )


def categorize_deals(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """A category for every deal of the deal table, learned from the names of snapshots before ``cutoff``.

    Later snapshots are judged too, beside their actual category, to show how
    far the categories can be trusted.
    """
    moment, scraped = F.lit(cutoff).cast("timestamp"), parse_event_time("scraped_at")
    snaps = _snapshots(spark, data_dir).select("id", F.col("product_name").alias("name"), "category", scraped.alias("at"))
    deals = current_deals(
        read_table(spark, data_dir, "stored_deals"), read_table(spark, data_dir, "deal_envelopes"), columns=["deal_id", "item"]
    )
    names = snaps.where(F.col("at") >= moment).select(
        F.lit("snapshot").alias("source"), "id", F.lower("category").alias("actual"), "name"
    ).union(deals.select(F.lit("deal"), "deal_id", F.lit(None).cast("string"), "item"))
    return learned_categories(snaps.where(F.col("at") < moment), names).drop("name")


def category_discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average discount and hot-deal share per (lower-cased) category."""
    s = _snapshots(spark, data_dir).select(
        F.lower("category").alias("category"),
        F.col("scraped_at").try_cast("timestamp").alias("_ts"),
        discount_value("discount_percentage").alias("dv"),
    ).filter(F.col("_ts").isNotNull())
    return s.groupBy("category", week_start("_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("dv").alias("avg_discount"),
        (F.count_if(F.col("dv") >= 20) / F.count(F.lit(1))).alias("hot_share"),
    )


def cross_retailer_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same product across retailers, and where it is cheapest.

    Products are matched on a normalised title (lower case, letters and
    digits only, single spaces) across snapshot records and the keyed deal
    table; prices of 0 or below are ignored.  One row per product offered by
    at least two retailers: how many offer it, the cheapest retailer and
    price, the dearest price and the saving in percent.
    """
    def norm(c):
        return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", " "))

    snap = _snapshots(spark, data_dir).select(
        norm("product_name").alias("product_key"), normalized_key("retailer").alias("retailer"), "price"
    )
    stored = read_table(spark, data_dir, "stored_deals").select(
        norm("item").alias("product_key"), normalized_key("retailer").alias("retailer"), "price"
    )
    offers = snap.unionByName(stored).filter(
        (F.col("price") > 0) & (F.col("product_key") != "") & F.col("retailer").isNotNull() & (F.col("retailer") != "unknown")
    )
    per_retailer = offers.groupBy("product_key", "retailer").agg(F.min("price").alias("price"))
    return (
        per_retailer.groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("retailers"),
            F.min_by("retailer", F.struct("price", "retailer")).alias("cheapest_retailer"),
            F.min("price").alias("best_price"),
            F.max("price").alias("highest_price"),
        )
        .filter(F.col("retailers") >= 2)
        .withColumn("saving_pct", (F.col("highest_price") - F.col("best_price")) / F.col("highest_price") * 100)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the tests compare each job with its statement.
# ---------------------------------------------------------------------------

# Numeric discount of a snapshot discount text ('20%', '20', '20.0'), else NULL.
DISCOUNT_VALUE_SQL = (
    "CASE WHEN regexp_full_match(discount_percentage, '\\s*[0-9]+(\\.[0-9]+)?%?\\s*') "
    "THEN CAST(regexp_extract(discount_percentage, '[0-9]+(\\.[0-9]+)?') AS DOUBLE) END"
)
DESCRIPTION_SQL = (
    "CASE WHEN regexp_full_match(discount_percentage, '\\s*[0-9]+(\\.[0-9]+)?%?\\s*') "
    "THEN replace(category, '_', ' ') || ' • ' "
    "|| CAST(CAST(regexp_extract(discount_percentage, '([0-9]+)', 1) AS HUGEINT) AS VARCHAR) || '% off' "
    "ELSE replace(category, '_', ' ') END"
)
PRICE_LABEL_SQL = (
    "CASE WHEN price IS NOT NULL "
    "THEN CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) || ' ' || currency END"
)
CATEGORY_LABEL_SQL = (
    "array_to_string(list_transform(string_split(category, '_'), "
    "lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), ' ')"
)

READ_SNAPSHOT_SQL = f"""
SELECT id, retailer, product_name, price, original_price, discount_percentage,
       {DISCOUNT_VALUE_SQL} AS discount_value, product_url, scraped_at, currency, category, source_file
FROM deal_snapshots
"""

HOT_DEALS_SQL = f"""
SELECT id, retailer, product_name, price, discount_value, category, product_url, currency
FROM (SELECT *, {DISCOUNT_VALUE_SQL} AS discount_value FROM deal_snapshots)
WHERE discount_value >= 20
"""

DEALS_BY_RETAILER_SQL = f"""
WITH names AS (
  SELECT retailer AS profile_retailer, lower(trim(n)) AS name_key
  FROM retailer_profiles, unnest(list_concat([retailer], aliases)) AS t(n)
), target AS (
  SELECT lower(coalesce((SELECT min(profile_retailer) FROM names WHERE name_key = 'ezone'), 'ezone')) AS t
)
SELECT id, retailer, product_name, price, discount_value
FROM (SELECT *, {DISCOUNT_VALUE_SQL} AS discount_value FROM deal_snapshots), target
WHERE discount_value >= 20 AND lower(trim(retailer)) = target.t
"""

DEAL_CARDS_SQL = f"""
SELECT id, product_name AS name, {DESCRIPTION_SQL} AS description, {PRICE_LABEL_SQL} AS price,
       retailer AS site, category, product_url AS link
FROM deal_snapshots
"""

HOME_RECOMMENDED_CARDS_SQL = f"""
SELECT id, product_name AS name, {DESCRIPTION_SQL} AS description, {PRICE_LABEL_SQL} AS price,
       retailer AS site, product_url AS link, lower(retailer) AS retailer_key
FROM deal_snapshots
WHERE {DISCOUNT_VALUE_SQL} >= 20
"""

CATEGORY_LABELS_SQL = f"""
SELECT category, {CATEGORY_LABEL_SQL} AS label FROM (SELECT DISTINCT category FROM deal_snapshots)
"""

DEAL_DESCRIPTION_SQL = f"SELECT id, {DESCRIPTION_SQL} AS description FROM deal_snapshots"

PRICE_LABEL_JOB_SQL = f"SELECT id, {PRICE_LABEL_SQL} AS price_label FROM deal_snapshots"

SEARCH_DEALS_SQL = f"""
SELECT id, name, description, retailer, category FROM (
  SELECT id, product_name AS name, {DESCRIPTION_SQL} AS description, retailer, category FROM deal_snapshots)
WHERE retailer = 'Nilemart'
  AND (contains(lower(name), lower('Fryer')) OR contains(lower(description), lower('Fryer')))
"""

SEARCH_FACETS_SQL = """
SELECT 'retailer' AS facet, retailer AS value, retailer AS label, min(scraped_at) AS first_seen, count(*) AS rows
FROM deal_snapshots GROUP BY retailer
UNION ALL
SELECT 'category', category,
       array_to_string(list_transform(string_split(category, '_'), lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), ' '),
       min(scraped_at), count(*)
FROM deal_snapshots GROUP BY category
"""

RETAILER_PRICE_STATS_SQL = f"""
SELECT retailer, category, count(*) AS deals, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, avg({DISCOUNT_VALUE_SQL}) AS avg_discount
FROM deal_snapshots WHERE price > 0 GROUP BY retailer, category
"""

BEST_DEALS_PER_CATEGORY_SQL = f"""
SELECT category, rank, id, retailer, product_name, price, discount_value FROM (
  SELECT lower(category) AS category, id, retailer, product_name, price, discount_value,
         CAST(row_number() OVER (PARTITION BY lower(category) ORDER BY discount_value DESC, id) AS INTEGER) AS rank
  FROM (SELECT *, {DISCOUNT_VALUE_SQL} AS discount_value FROM deal_snapshots)
  WHERE discount_value IS NOT NULL)
WHERE rank <= 3
"""

SNAPSHOT_FILE_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS records, count(DISTINCT retailer) AS retailers,
       count(*) FILTER (WHERE {DISCOUNT_VALUE_SQL} >= 20) AS hot,
       count(*) FILTER (WHERE price = 0.0) AS zero_price,
       min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM deal_snapshots GROUP BY source_file
"""

CATEGORY_DISCOUNT_TREND_SQL = f"""
SELECT category, week_start, count(*) AS records, avg(dv) AS avg_discount,
       count(*) FILTER (WHERE dv >= 20) / count(*) AS hot_share
FROM (
  SELECT lower(category) AS category,
         CAST(date_trunc('week', try_cast(scraped_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE) AS week_start,
         {DISCOUNT_VALUE_SQL} AS dv
  FROM deal_snapshots WHERE try_cast(scraped_at AS TIMESTAMPTZ) IS NOT NULL)
GROUP BY category, week_start
"""
