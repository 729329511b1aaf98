"""Topic and keyed-table jobs agree with their reference SQL at sf0.01."""

import pytest

from offerline.plans import topic as T
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (T.decode_deal_messages, T.DECODE_DEAL_MESSAGES_SQL),
    (T.drop_keyless_messages, T.DROP_KEYLESS_MESSAGES_SQL),
    (T.latest_deal_by_key, T.LATEST_DEAL_BY_KEY_SQL),
    (T.hot_deal_totals_by_retailer, T.HOT_DEAL_TOTALS_BY_RETAILER_SQL),
    (T.deal_version_history, T.DEAL_VERSION_HISTORY_SQL),
    (T.late_message_report, T.LATE_MESSAGE_REPORT_SQL),
    (T.normalize_event_times, T.NORMALIZE_EVENT_TIMES_SQL),
    (T.message_quality_daily, T.MESSAGE_QUALITY_DAILY_SQL),
    (T.quarantine_bad_messages, T.QUARANTINE_BAD_MESSAGES_SQL),
    (T.user_deal_counts, T.USER_DEAL_COUNTS_SQL),
    (T.lookup_deals_by_user, T.LOOKUP_DEALS_BY_USER_SQL),
    (T.price_drop_alerts, T.PRICE_DROP_ALERTS_SQL),
    (T.clean_deals, T.CLEAN_DEALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql), df.columns)


def test_version_history_split_across_tasks_matches_sql(spark, sf001):
    """Many slices: most deal ids with several versions span two."""
    df = T.deal_version_history(spark, sf001, slices=40)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), T.DEAL_VERSION_HISTORY_SQL), df.columns)


def test_version_history_in_few_slices(spark, sf001):
    """Few slices: only ids at their edges are divided."""
    df = T.deal_version_history(spark, sf001, slices=3)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), T.DEAL_VERSION_HISTORY_SQL), df.columns)
