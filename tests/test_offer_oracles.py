"""Collected-offer jobs agree with their reference SQL at sf0.01."""

import pytest

from offerline.plans import offers as O
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (O.clean_price_text, O.CLEAN_PRICE_TEXT_SQL),
    (O.parse_price, O.PARSE_PRICE_SQL),
    (O.parse_price_compat, O.PARSE_PRICE_COMPAT_SQL),
    (O.discount_percent, O.DISCOUNT_PERCENT_SQL),
    (O.discount_percent_compat, O.DISCOUNT_PERCENT_COMPAT_SQL),
    (O.valid_offers, O.VALID_OFFERS_SQL),
    (O.limit_fields, O.LIMIT_FIELDS_SQL),
    (O.resolve_offer_links, O.RESOLVE_OFFER_LINKS_SQL),
    (O.union_retailer_offers, O.UNION_RETAILER_OFFERS_SQL),
    (O.retailer_counts, O.RETAILER_COUNTS_SQL),
    (O.retailer_summary, O.RETAILER_SUMMARY_SQL),
    (O.stamp_times, O.STAMP_TIMES_SQL),
    (O.collect_run_counts, O.COLLECT_RUN_COUNTS_SQL),
    (O.guard_message_size, O.GUARD_MESSAGE_SIZE_SQL),
    (O.retailer_name_resolution, O.RETAILER_NAME_RESOLUTION_SQL),
    (O.search_urls, O.SEARCH_URLS_SQL),
    (O.page_fetch_health, O.PAGE_FETCH_HEALTH_SQL),
    (O.price_parse_disagreements, O.PRICE_PARSE_DISAGREEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql), df.columns)
