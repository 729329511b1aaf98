"""Physical-plan properties that keep the jobs cheap at scale."""

from offerline.plans import app, catalog, offers, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_topic_value_is_parsed_once(spark, sf001):
    plan = _plan(topic.hot_deal_totals_by_retailer(spark, sf001))
    assert plan.count("from_json(") == 1


def test_keyed_table_decodes_the_topic_once(spark, sf001):
    plan = _plan(topic.user_deal_counts(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_retailer_filter_reaches_the_scan(spark, sf001):
    plan = _plan(catalog.search_deals(spark, sf001))
    assert "EqualTo(retailer,Nilemart)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(catalog.price_label_job(spark, sf001))
    assert "ReadSchema: struct<id:string,price:double,currency:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    for df in (catalog.best_deals_per_category(spark, sf001), offers.retailer_summary(spark, sf001)):
        assert "WindowGroupLimit" in _plan(df)


def test_recommendations_pair_users_with_bounded_lists_only(spark, sf001):
    plan = _plan(app.recommend_deals(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
