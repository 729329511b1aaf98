"""App and recommendation jobs agree with their reference SQL at sf0.01."""

import pytest

from offerline.plans import app as A
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (A.dedupe_interactions, A.DEDUPE_INTERACTIONS_SQL),
    (A.interaction_funnel_daily, A.INTERACTION_FUNNEL_DAILY_SQL),
    (A.users_without_history, A.USERS_WITHOUT_HISTORY_SQL),
    (A.pseudonymize_users, A.PSEUDONYMIZE_USERS_SQL),
    (A.user_category_preferences, A.USER_CATEGORY_PREFERENCES_SQL),
    (A.recommend_deals, A.RECOMMEND_DEALS_SQL),
    (A.cold_start_deals, A.COLD_START_DEALS_SQL),
    (A.retailer_conversion, A.RETAILER_CONVERSION_SQL),
    (A.new_deals_for_searches, A.NEW_DEALS_FOR_SEARCHES_SQL),
    (A.backtest_recommendations, A.BACKTEST_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql), df.columns)
