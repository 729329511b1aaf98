"""App jobs: interactions, funnels, user privacy and deal recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.text import discount_value, normalized_key
from offerline.functions.times import parse_event_time
from offerline.operators import messages as M
from offerline.operators import recommend as R
from offerline.operators.offers import uuid_text
from offerline.operators.searches import best_new_deals, latest_searches
from offerline.session import job_folder
from offerline.sources.tables import read_table
from offerline.plans.streams import ingest_deal_stream
from offerline.plans.topic import DECODED_MESSAGES_CTE, DISCOUNT_NUMBER_SQL
from offerline.sources.versioned import write_version
from offerline.streaming.ingest import DATABASE, DealTable, ensure_tables, show_in_catalog


def _events(spark, data_dir):
    return R.distinct_events(read_table(spark, data_dir, "deal_interactions"))


def dedupe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interaction id; the app's repeated sends are identical copies."""
    return _events(spark, data_dir).select("interaction_id", "user_id", "offer_id", "event_type", "ts")


def interaction_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views, clicks, add-to-carts and purchases, and distinct buyers."""
    e = _events(spark, data_dir).withColumn("_t", R.event_kind())
    purchase = F.col("_t") == "purchase"
    return e.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_t") == "view").alias("views"),
        F.count_if(F.col("_t") == "click").alias("clicks"),
        F.count_if(F.col("_t") == "add_to_cart").alias("carts"),
        F.count_if(purchase).alias("purchases"),
        F.countDistinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
    )


def users_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-up users who never interacted: the cold-start audience."""
    cold = R.cold_users(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "deal_interactions"))
    return cold.select("user_id", normalized_key("preferred_category").alias("preferred_category"))


def pseudonymize_users(spark: SparkSession, data_dir: str, salt: str = "s3cr3t") -> DataFrame:
    """User rows with a salted SHA-256 user key and no direct personal data."""
    u = read_table(spark, data_dir, "app_users")
    return u.select(
        F.sha2(F.concat(F.lit(salt), F.col("user_id")), 256).alias("user_key"),
        "gender",
        "signed_up_at",
        "preferred_category",
    )


def user_category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of interactions per deal category."""
    return R.category_preferences(_events(spark, data_dir), read_table(spark, data_dir, "deal_snapshots"))


def recommend_deals(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` snapshot deals per user by category interest times discount."""
    snaps = read_table(spark, data_dir, "deal_snapshots")
    prefs = R.category_preferences(_events(spark, data_dir), snaps)
    return R.personal_recommendations(prefs, snaps, k)


def cold_start_deals(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Best-discount hot deals for users without history, within their stated category."""
    cold = R.cold_users(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "deal_interactions"))
    return R.cold_start(cold, read_table(spark, data_dir, "deal_snapshots"), k)


def write_recommendations(spark: SparkSession, data_dir: str, k: int = 5, target: str | None = None) -> DataFrame:
    """Fill the recommendation table with personal and cold-start picks for every user.

    Each run writes a complete new version under ``target`` (by default a fresh
    folder under the checkpoint root) and the catalogue table
    ``recommended_deals`` shows it in place of all earlier ones.
    """
    personal = recommend_deals(spark, data_dir, k)
    cold = cold_start_deals(spark, data_dir, k)
    rows = personal.unionByName(cold).select(
        uuid_text(F.col("user_id"), F.col("deal_id")).alias("recommendation_id"),
        "user_id",
        "deal_id",
        F.col("score").alias("recommendation_score"),
        F.current_timestamp().alias("recommendation_timestamp"),
    )
    ensure_tables(spark, DealTable(job_folder(spark, "app_tables")))
    path = write_version(rows.sortWithinPartitions("user_id"), target or job_folder(spark, "recommended_deals"))
    show_in_catalog(spark, "recommended_deals", path)
    return spark.read.parquet(path)


def lookup_recommendations_by_user(
    spark: SparkSession, data_dir: str, user: str = "usr_d21e85de704a0e1a"
) -> DataFrame:
    """One user's current recommendations with what the app shows of each deal."""
    write_recommendations(spark, data_dir)
    mine = spark.table(f"{DATABASE}.recommended_deals").filter(F.col("user_id") == user)
    shown = read_table(spark, data_dir, "deal_snapshots").withColumnRenamed("id", "deal_id")
    return mine.join(shown, "deal_id").select(
        "deal_id", "recommendation_score", "product_name", "retailer", "price", "currency", "product_url"
    )


def refresh_app_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the catalogue's deals and recommendations up to date; what each user finds in them."""
    ingest_deal_stream(spark, data_dir)
    write_recommendations(spark, data_dir)
    deals = spark.table(f"{DATABASE}.deals").select(
        "user_id", F.lit(1).alias("deal"), F.lit(0).alias("recommendation"), F.lit(None).cast("double").alias("score")
    )
    recommended = spark.table(f"{DATABASE}.recommended_deals").select(
        "user_id", F.lit(0), F.lit(1), "recommendation_score"
    )
    return deals.union(recommended).groupBy("user_id").agg(
        F.sum("deal").alias("deals"),
        F.sum("recommendation").alias("recommendations"),
        F.max("score").alias("top_score"),
    )


def backtest_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-06-01T00:00:00Z", k: int = 5
) -> DataFrame:
    """Recommend from what was known at ``cutoff``, then count what users turned to afterwards."""
    moment = F.lit(cutoff).cast("timestamp")
    events = _events(spark, data_dir)
    snapshots = read_table(spark, data_dir, "deal_snapshots")
    known = snapshots.filter(parse_event_time("scraped_at") < moment)
    prefs = R.category_preferences(events.filter(F.col("ts") < moment), known)
    recommended = R.personal_recommendations(prefs, known, k)
    return R.recommendation_hits(recommended, events.filter(F.col("ts") >= moment), snapshots)


def new_deals_for_searches(spark: SparkSession, data_dir: str, min_discount: float = 20.0, k: int = 5) -> DataFrame:
    """For each search of each user the ``k`` biggest discounts that arrived since they last ran it."""
    columns = ["deal_id", "item", "discount"]
    messages = M.keyed_messages(read_table(spark, data_dir, "deal_envelopes"), columns, distinct=False)
    latest = M.latest_by_key(messages, "deal_id", M.LATEST_ORDER, [*columns, "broker_time"])
    deals = latest.select("deal_id", "item", discount_value("discount").alias("discount_value"), F.col("broker_time").alias("arrived"))
    asked = latest_searches(read_table(spark, data_dir, "collect_runs"))
    return best_new_deals(asked, deals.where(F.col("discount_value") >= min_discount), k)


def retailer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot retailer: views, clicks, purchases and purchase-per-view rate."""
    kinds = {"views": "view", "clicks": "click", "purchases": "purchase"}
    e = _events(spark, data_dir).withColumn("_t", R.event_kind())
    # Counted per offer first, so a popular offer reaches the join as one row.
    per_offer = e.groupBy("offer_id").agg(*[F.count_if(F.col("_t") == t).alias(n) for n, t in kinds.items()])
    snaps = read_table(spark, data_dir, "deal_snapshots").select(F.col("id").alias("offer_id"), "retailer")
    agg = per_offer.join(snaps, "offer_id").groupBy("retailer").agg(*[F.sum(n).alias(n) for n in kinds])
    return agg.withColumn(
        "conversion", F.when(F.col("views") > 0, F.col("purchases") / F.col("views"))
    )


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a user buys an offer they engage with in June, from earlier history."""
    from offerline.operators.models import propensity_scores

    return propensity_scores(
        _events(spark, data_dir),
        read_table(spark, data_dir, "deal_snapshots"),
        read_table(spark, data_dir, "app_users"),
    )


def collaborative_deal_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` deals per user from implicit-feedback matrix factorisation (ALS)."""
    from offerline.operators.models import als_recommendations

    return als_recommendations(_events(spark, data_dir), read_table(spark, data_dir, "deal_snapshots"), k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the tests compare each job with its statement.
# ---------------------------------------------------------------------------

_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _norm_sql(c: str) -> str:
    return f"lower(regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g'))"


EVENTS_CTE = f"""
ev AS (SELECT DISTINCT ON (interaction_id) interaction_id, user_id, offer_id, event_type, ts,
              {_norm_sql('event_type')} AS t
       FROM deal_interactions)"""

PREFS_CTE = f"""{EVENTS_CTE},
cnt AS (
  SELECT ev.user_id, lower(s.category) AS category, count(*) AS events
  FROM ev JOIN deal_snapshots s ON s.id = ev.offer_id
  WHERE ev.user_id IS NOT NULL GROUP BY 1, 2),
prefs AS (SELECT *, events / sum(events) OVER (PARTITION BY user_id) AS share FROM cnt)"""

DISCOUNT_VALUE_SQL = (
    "CASE WHEN regexp_full_match(discount_percentage, '\\s*[0-9]+(\\.[0-9]+)?%?\\s*') "
    "THEN CAST(regexp_extract(discount_percentage, '[0-9]+(\\.[0-9]+)?') AS DOUBLE) END"
)

DEDUPE_INTERACTIONS_SQL = f"WITH {EVENTS_CTE} SELECT interaction_id, user_id, offer_id, event_type, ts FROM ev"

INTERACTION_FUNNEL_DAILY_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE t = 'view') AS views, count(*) FILTER (WHERE t = 'click') AS clicks,
       count(*) FILTER (WHERE t = 'add_to_cart') AS carts, count(*) FILTER (WHERE t = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE t = 'purchase') AS buyers
FROM ev GROUP BY 1
"""

USERS_WITHOUT_HISTORY_SQL = f"""
SELECT user_id, {_norm_sql('preferred_category')} AS preferred_category FROM app_users
WHERE user_id NOT IN (SELECT user_id FROM deal_interactions WHERE user_id IS NOT NULL)
"""

PSEUDONYMIZE_USERS_SQL = """
SELECT sha256('s3cr3t' || user_id) AS user_key, gender, signed_up_at, preferred_category FROM app_users
"""

USER_CATEGORY_PREFERENCES_SQL = f"WITH {PREFS_CTE} SELECT user_id, category, events, share FROM prefs"

RECOMMEND_DEALS_SQL = f"""
WITH {PREFS_CTE},
cand AS (SELECT id AS deal_id, lower(category) AS category, {DISCOUNT_VALUE_SQL} AS dv FROM deal_snapshots),
scored AS (
  SELECT p.user_id, c.deal_id, p.share * c.dv / 100 AS score
  FROM prefs p JOIN cand c USING (category) WHERE c.dv > 0)
SELECT user_id, rank, deal_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, deal_id) AS INTEGER) AS rank FROM scored)
WHERE rank <= 5
"""

COLD_START_DEALS_SQL = f"""
WITH cold AS (
  SELECT user_id, {_norm_sql('preferred_category')} AS pref FROM app_users
  WHERE user_id NOT IN (SELECT user_id FROM deal_interactions WHERE user_id IS NOT NULL)),
hot AS (
  SELECT id AS deal_id, {_norm_sql('category')} AS category, {DISCOUNT_VALUE_SQL} AS dv FROM deal_snapshots),
cand AS (
  SELECT u.user_id, h.deal_id, h.dv FROM cold u JOIN hot h ON (u.pref IS NULL OR h.category = u.pref)
  WHERE h.dv >= 20)
SELECT user_id, rank, deal_id, dv / 100 AS score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY dv DESC, deal_id) AS INTEGER) AS rank FROM cand)
WHERE rank <= 5
"""

NEW_DEALS_FOR_SEARCHES_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
asked AS (
  SELECT user_id, trim(regexp_replace(lower(search_query), '[{_WS}]+', ' ', 'g')) AS search, max(started_at) AS since
  FROM collect_runs WHERE user_id <> 'default_user' GROUP BY 1, 2),
deal AS (
  SELECT deal_id, trim(regexp_replace(lower(item), '[{_WS}]+', ' ', 'g')) AS item, broker_time, {DISCOUNT_NUMBER_SQL} AS dv FROM latest)
SELECT user_id, search, CAST(row_number() OVER w AS INTEGER) AS rank, deal_id, dv AS discount_value
FROM asked JOIN deal ON contains(item, search) AND broker_time > since WHERE search <> '' AND dv >= 20
WINDOW w AS (PARTITION BY user_id, search ORDER BY dv DESC, deal_id) QUALIFY row_number() OVER w <= 5
"""

RETAILER_CONVERSION_SQL = f"""
WITH {EVENTS_CTE}
SELECT s.retailer, count(*) FILTER (WHERE t = 'view') AS views, count(*) FILTER (WHERE t = 'click') AS clicks,
       count(*) FILTER (WHERE t = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE t = 'view') > 0
            THEN count(*) FILTER (WHERE t = 'purchase') / count(*) FILTER (WHERE t = 'view') END AS conversion
FROM ev JOIN deal_snapshots s ON s.id = ev.offer_id GROUP BY s.retailer
"""

# Recommendations from before the cutoff, against what users turned to from then on.
BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH {EVENTS_CTE},
snap AS (
  SELECT id, lower(category) AS category, CAST(scraped_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS known,
         TRY_CAST(regexp_extract(discount_percentage, '^\\s*([0-9]+(\\.[0-9]+)?)%?\\s*$', 1) AS DECIMAL(18,4)) AS dv
  FROM deal_snapshots),
seen AS (
  SELECT ev.user_id, s.id, s.category, s.known, ev.ts < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS past
  FROM ev JOIN snap s ON s.id = ev.offer_id WHERE ev.user_id IS NOT NULL),
cnt AS (SELECT user_id, category, count(*) AS n FROM seen WHERE past AND known GROUP BY 1, 2),
rec AS (
  SELECT c.user_id, s.id, s.category FROM cnt c JOIN snap s USING (category) WHERE s.known AND s.dv > 0
  QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.n * s.dv DESC, s.id) <= 5)
SELECT user_id, count(*) AS recommended,
       count(*) FILTER (WHERE EXISTS (FROM seen l WHERE NOT l.past AND l.user_id = rec.user_id AND l.id = rec.id)) AS hits,
       count(*) FILTER (WHERE EXISTS (
         FROM seen l WHERE NOT l.past AND l.user_id = rec.user_id AND l.category = rec.category)) AS category_hits
FROM rec WHERE user_id IN (SELECT user_id FROM seen WHERE NOT past) GROUP BY 1
"""
