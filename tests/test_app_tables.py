"""The catalogue's deal and recommendation tables, the collector's main line and its reports."""

from pyspark.sql import functions as F

from offerline.plans import app, collect
from offerline.sources.tables import read_table
from tests.oracle import assert_same_rows, rows_of_spark


def test_lookup_gives_the_users_rows_of_the_table(spark, sf001):
    user = app.recommend_deals(spark, sf001).first().user_id
    found = app.lookup_recommendations_by_user(spark, sf001, user)
    written = spark.table("deals_ks.recommended_deals").filter(F.col("user_id") == user)
    cols = ["deal_id", "recommendation_score"]
    assert_same_rows(rows_of_spark(found.select(*cols)), rows_of_spark(written.select(*cols)))
    assert app.lookup_recommendations_by_user(spark, sf001, "nobody").count() == 0


def _bytes(rows):
    return [tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in rows]


def test_collected_offers_reach_the_deal_table(spark, sf001):
    offers = collect.collect_offers_from_pages(spark, sf001)
    stored = read_table(spark, sf001, "stored_deals")
    table = collect.collect_and_ingest(spark, sf001)
    added = table.join(stored, "deal_id", "left_anti")
    cols = ["user_id", "item", "retailer", "discount", "url"]
    assert table.count() == stored.count() + offers.count()
    assert_same_rows(rows_of_spark(added.select(*cols)), rows_of_spark(offers.select(*cols)))
    again = collect.collect_and_ingest(spark, sf001)
    assert again.select("deal_id").exceptAll(table.select("deal_id")).count() == 0


def test_run_report_counts_what_the_other_jobs_return(spark, sf001):
    pages = read_table(spark, sf001, "listing_pages").select("page_id", "run_id", "retailer")
    skipped = collect.skipped_pages_and_cards(spark, sf001)
    counted = {
        "cards_found": collect.select_cards(spark, sf001).join(pages, "page_id"),
        "offers": collect.collect_offers_from_pages(spark, sf001).select("page_id").join(pages, "page_id"),
        "rejected": skipped.filter("position > 0"),
        "pages": pages,
    }
    report = collect.collector_run_report(spark, sf001).collect()
    for name, rows in counted.items():
        expected = {(r.run_id, r.retailer): r["count"] for r in rows.groupBy("run_id", "retailer").count().collect()}
        assert {(r.run_id, r.retailer): r[name] for r in report if r[name]} == expected
    offers = collect.collect_offers_from_pages(spark, sf001).select("page_id", "position")
    assert skipped.join(offers, ["page_id", "position"]).count() == 0
