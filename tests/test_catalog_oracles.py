"""Catalogue jobs agree with their reference SQL at sf0.01."""

import pytest

from offerline.plans import catalog as C
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (C.read_snapshot, C.READ_SNAPSHOT_SQL),
    (C.hot_deals, C.HOT_DEALS_SQL),
    (C.deals_by_retailer, C.DEALS_BY_RETAILER_SQL),
    (C.deal_cards, C.DEAL_CARDS_SQL),
    (C.home_recommended_cards, C.HOME_RECOMMENDED_CARDS_SQL),
    (C.category_labels, C.CATEGORY_LABELS_SQL),
    (C.deal_description_job, C.DEAL_DESCRIPTION_SQL),
    (C.price_label_job, C.PRICE_LABEL_JOB_SQL),
    (C.search_deals, C.SEARCH_DEALS_SQL),
    (C.search_facets, C.SEARCH_FACETS_SQL),
    (C.retailer_price_stats, C.RETAILER_PRICE_STATS_SQL),
    (C.best_deals_per_category, C.BEST_DEALS_PER_CATEGORY_SQL),
    (C.snapshot_file_summary, C.SNAPSHOT_FILE_SUMMARY_SQL),
    (C.category_discount_trend, C.CATEGORY_DISCOUNT_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql), df.columns)
