"""Collector jobs: stored listing pages -> offers -> snapshot files and topic messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.operators import extract as X
from offerline.operators import offers as O
from offerline.session import job_folder
from offerline.sources.snapshot import write_snapshot_files
from offerline.sources.tables import profiles, read_table
from offerline.sources.topic_sink import append_messages
from offerline.streaming import ingest as I
from offerline.streaming.source import TopicSource

# Collected offers are numbered page by page: page_id * OFFER_SEQ_STRIDE + position.
# The stride is far above the cards that markup of a readable size can hold.
OFFER_SEQ_STRIDE = 1 << 20


def _pages(spark, data_dir, exact):
    pages = read_table(spark, data_dir, "listing_pages")
    return X.pages_with_profiles(pages, profiles(spark, data_dir), exact=exact)


def select_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element the winning card selector matches on each page, in document order."""
    return X.matched_cards(_pages(spark, data_dir, exact=True))


def page_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched cards per page, flagging pages where only a backup or no selector matched."""
    s = X.page_card_summary(_pages(spark, data_dir, exact=True))
    return s.select(
        "page_id",
        "retailer",
        "winning_rank",
        "cards",
        F.coalesce(F.col("winning_rank") > 1, F.lit(False)).alias("backup"),
    )


def _extract_style(spark, data_dir, style):
    joined = _pages(spark, data_dir, exact=False).filter(F.col("style") == style)
    offers = X.validated_offers(X.card_fields(joined, examine=False))
    return offers.filter(F.col("valid")).drop("valid", "keep_cap")


def extract_ranked_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers read from every ranked-style card (no caps), fields tried in priority order."""
    return _extract_style(spark, data_dir, "ranked")


def extract_grouped_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers read from every grouped-style card (no caps), fields in document order."""
    return _extract_style(spark, data_dir, "grouped")


def cap_offers_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: examine the first ``examine_cap`` cards, keep the first ``keep_cap`` valid."""
    joined = _pages(spark, data_dir, exact=True)
    return X.cap_per_page(X.validated_offers(X.card_fields(joined)))


def collected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers collected from all stored pages, with their run's user and category."""
    offers = cap_offers_per_page(spark, data_dir)
    runs = read_table(spark, data_dir, "collect_runs")
    return O.with_runs(offers, runs).withColumn(
        "offer_seq", F.col("page_id") * OFFER_SEQ_STRIDE + F.col("position")
    )


def collect_offers_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers extracted from stored pages with each retailer's selectors, caps and rules."""
    o = collected_offers(spark, data_dir)
    return o.select(
        "offer_seq",
        "page_id",
        "run_id",
        O.run_user().alias("user_id"),
        "retailer",
        "position",
        "item",
        "price",
        "original_price",
        "url",
        "discount",
    )


def _audit(spark, data_dir):
    return X.page_audit(read_table(spark, data_dir, "listing_pages"), profiles(spark, data_dir))


def skipped_pages_and_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page without cards (position 0) and every examined card that is no offer, with the reason."""
    skipped = _audit(spark, data_dir).filter(F.col("reason").isNotNull())
    return skipped.select("page_id", "position", "run_id", "retailer", "reason")


def collector_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and retailer: pages, cards found, offers taken, cards rejected and messages sent.

    Offers carry titles and links already cut to size, so each one's message
    is small enough to be sent.
    """
    card = F.col("position") > 0
    per_page = _audit(spark, data_dir).groupBy("page_id", "run_id", "retailer").agg(
        F.sum("cards").alias("cards"),
        F.least(F.count_if(card & F.col("reason").isNull()), F.coalesce(F.max("keep_cap"), F.lit(0))).alias("offers"),
        F.count_if(card & F.col("reason").isNotNull()).alias("rejected"),
    )
    return per_page.groupBy("run_id", "retailer").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("cards").alias("cards_found"),
        F.sum("offers").alias("offers"),
        F.sum("rejected").alias("rejected"),
        F.sum("offers").alias("messages_sent"),
    )


def _store_offers(spark, data_dir, root):
    """Offers stored once, so that files, messages and reports share one pass over the pages."""
    path = os.path.join(root, "offers")
    collected_offers(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def collect_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages -> offers -> snapshot files and topic messages -> the keyed deal table."""
    root = job_folder(spark, "collect_and_ingest")
    offers = _store_offers(spark, data_dir, root)
    records = O.snapshot_records(O.with_profiles(offers, profiles(spark, data_dir)))
    write_snapshot_files(records, os.path.join(root, "snapshots"))
    topic = os.path.join(root, "topic")
    append_messages(O.message_rows(offers).drop("offer_seq"), topic)

    table = I.DealTable(os.path.join(root, "table"))
    I.ensure_tables(spark, table, read_table(spark, data_dir, "stored_deals"))
    published = TopicSource(path=topic, recursive=True)
    I.drain(spark, published, table)
    return I.publish_deals(spark, table)


def collect_deals_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole collector run: pages -> offers -> snapshot files and topic messages.

    Offers are written once to the run folder (cutting the lineage of the
    HTML pass) and then feed the per-run JSON snapshot files, the topic
    messages and the summary.  Returns one summary row per run and retailer.
    """
    root = target or job_folder(spark, "collect")
    offers = _store_offers(spark, data_dir, root)
    with_profiles = O.with_profiles(offers, profiles(spark, data_dir))

    files = write_snapshot_files(O.snapshot_records(with_profiles), os.path.join(root, "snapshots"))
    messages = O.deal_messages(offers)
    counts = append_messages(messages.drop("offer_seq"), os.path.join(root, "topic"))

    summary = offers.groupBy("run_id", "retailer").agg(
        F.countDistinct("page_id").alias("pages"),
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("discount") != "N/A").alias("discounted"),
    )
    return summary.join(files.select("run_id", "file_name"), "run_id", "left").withColumn(
        "topic_messages_total", F.lit(int(counts.get("sent") or 0))
    )
