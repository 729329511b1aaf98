"""Round trips, stable ids, approximations within their bounds, and learned models."""

import glob
import json
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from offerline.functions.json_codec import decode_message
from offerline.plans import app, catalog, offers, topic
from offerline.sources.tables import read_table
from tests.oracle import assert_same_rows, rows_of_spark


def test_encoded_json_decodes_to_the_same_row(spark, sf001):
    enc = offers.encode_deal_json(spark, sf001)
    dec = enc.select("deal_id", decode_message("json_text").alias("m")).select(
        "m.deal_id", "m.user_id", "m.item", "m.retailer", "m.price", "m.discount", "m.timestamp", "m.url"
    )
    stored = read_table(spark, sf001, "stored_deals").select(
        "deal_id", "user_id", "item", "retailer", "price", "discount", "original_timestamp", "url"
    )
    assert sorted(map(tuple, dec.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)


def test_snapshot_files_are_json_arrays_of_the_run_records(spark, sf001):
    target = tempfile.mkdtemp(prefix="snap-")
    manifest = offers.write_snapshot(spark, sf001, target).collect()
    records = offers.to_snapshot(spark, sf001).toPandas()
    total = 0
    for row in manifest:
        [path] = glob.glob(os.path.join(target, f"run_id={row.run_id}", row.file_name))
        with open(path, encoding="utf-8") as fh:
            arr = json.load(fh)
        assert isinstance(arr, list) and len(arr) == row.records
        total += len(arr)
        assert {r["id"] for r in arr} <= set(records["id"])
        assert row.file_name.startswith("all_deals_") and row.file_name.endswith(".json")
    assert total == len(records)


def test_published_messages_read_back_unchanged(spark, sf001):
    target = tempfile.mkdtemp(prefix="topic-")
    back = offers.publish_deal_messages(spark, sf001, target)
    sent = offers.to_deal_messages(spark, sf001).drop("offer_seq")
    assert_same_rows(rows_of_spark(back), rows_of_spark(sent), back.columns)
    assert spark.read.parquet(target).filter(F.col("key").isNotNull()).count() == 0


def test_deal_ids_are_stable_and_follow_the_slot(spark, sf001):
    a = offers.assign_deal_ids(spark, sf001)
    b = offers.assign_deal_ids(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    runs = read_table(spark, sf001, "collect_runs").select("run_id", F.col("user_id").alias("u"))
    slots = read_table(spark, sf001, "raw_offers").join(runs, "run_id", "left").select(
        F.coalesce("u", F.lit("default_user")).alias("u"), "run_id", "retailer", "position", "offer_seq"
    )
    j = slots.join(a, "offer_seq")
    per_slot = j.groupBy("u", "run_id", "retailer", "position").agg(F.countDistinct("deal_id").alias("ids"))
    assert per_slot.filter("ids != 1").count() == 0
    assert j.select("deal_id").distinct().count() == per_slot.count()
    msgs = offers.to_deal_messages(spark, sf001)
    assert msgs.select("deal_id").distinct().count() == msgs.count()


def test_approx_distinct_users_within_five_percent(spark, sf001):
    est = {r.retailer: r for r in topic.approx_distinct_users_per_retailer(spark, sf001).collect()}
    exact = topic.drop_keyless_messages(spark, sf001).groupBy("retailer").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("user_id").alias("users")
    )
    for r in exact.collect():
        assert est[r.retailer].messages == r.messages
        assert abs(est[r.retailer].users_est - r.users) <= 0.05 * r.users


def test_approx_quantiles_follow_the_rank_rule(spark, sf001):
    got = {r.category: r for r in catalog.approx_price_quantiles_by_category(spark, sf001).collect()}
    s = read_table(spark, sf001, "deal_snapshots").filter("price > 0").select(F.lower("category").alias("c"), "price")
    for c, grp in s.toPandas().groupby("c"):
        prices = sorted(grp["price"])
        n = len(prices)
        assert got[c].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[c].median_price), (0.9, got[c].p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert any(abs(r - target) <= slack for r in ranks), (c, q, value)


def test_preview_shows_five_distinct_keyed_messages(spark, sf001):
    rows = topic.preview_deals(spark, sf001).collect()
    keyed = topic.drop_keyless_messages(spark, sf001).select("deal_id", "user_id", "item", "retailer", "price")
    pool = pd.DataFrame(keyed.collect(), columns=keyed.columns)
    assert len(rows) == 5
    for r in rows:
        assert ((pool["deal_id"] == r.deal_id) & (pool["item"].fillna("") == (r.item or ""))).any()


def test_propensity_model_ranks_buyers_and_is_repeatable(spark, sf001):
    a = app.purchase_propensity_model(spark, sf001).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        a.select("probability", F.col("label").cast("double").alias("label"))
    )
    assert auc >= 0.60
    assert a.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    b = app.purchase_propensity_model(spark, sf001)
    diff = a.join(b.withColumnRenamed("probability", "p2"), ["user_id", "offer_id"]).filter(
        F.abs(F.col("probability") - F.col("p2")) > 1e-12
    )
    assert diff.count() == 0


def test_als_recommendations_are_ranked_lists(spark, sf001):
    recs = app.collaborative_deal_recommendations(spark, sf001).toPandas()
    assert len(recs) > 0
    for _, grp in recs.groupby("user_id"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1)) and len(grp) <= 5
        assert grp["deal_id"].is_unique
        assert list(grp["score"]) == sorted(grp["score"], reverse=True)


def test_recommendation_table_replaces_each_users_rows(spark, sf001):
    target = tempfile.mkdtemp(prefix="recs-")
    first = app.write_recommendations(spark, sf001, target=target)
    second = app.write_recommendations(spark, sf001, target=target)
    assert second.count() == first.count()
    assert second.groupBy("user_id", "deal_id").count().filter("count > 1").count() == 0
    assert sorted(r[0] for r in first.select("recommendation_id").collect()) == sorted(
        r[0] for r in second.select("recommendation_id").collect()
    )


def test_snapshot_files_read_back_with_numeric_discounts(spark, sf001):
    from offerline.sources.snapshot import read_snapshot_files

    target = tempfile.mkdtemp(prefix="snap-read-")
    offers.write_snapshot(spark, sf001, target)
    back = read_snapshot_files(spark, os.path.join(target, "run_id=*", "*.json"))
    cols = ["id", "retailer", "product_name", "price", "original_price", "discount_percentage",
            "product_url", "scraped_at", "currency", "category"]
    expected = offers.to_snapshot(spark, sf001).select(*cols)
    assert_same_rows(rows_of_spark(back.select(*cols)), rows_of_spark(expected), cols)


def test_rejected_deals_are_stored_apart(spark, sf001):
    target = tempfile.mkdtemp(prefix="clean-")
    out = os.path.join(target, "deals")
    rows = topic.clean_deals(spark, sf001, out)
    kept = spark.read.parquet(os.path.join(out, "status=kept"))
    rejected = spark.read.parquet(os.path.join(out, "status=rejected"))
    assert kept.filter("reject_reason IS NOT NULL").count() == 0
    assert rejected.filter("reject_reason IS NULL").count() == 0
    assert kept.count() + rejected.count() == rows.count() == read_table(spark, sf001, "stored_deals").count()


def test_a_second_publish_continues_the_offsets(spark, sf001):
    from offerline.sources.topic_sink import append_messages, read_envelope_folder

    msgs = offers.to_deal_messages(spark, sf001).drop("offer_seq")
    target = tempfile.mkdtemp(prefix="topic-twice-")
    sent = [append_messages(msgs, target)["sent"] for _ in range(2)]
    positions = read_envelope_folder(spark, target).select("topic", "partition", "offset")
    assert positions.distinct().count() == positions.count() == sum(sent)


def test_oversized_messages_are_skipped_and_counted(spark, sf001):
    from offerline.sources.topic_sink import append_messages, read_envelope_folder

    msgs = offers.to_deal_messages(spark, sf001).drop("offer_seq")
    target = tempfile.mkdtemp(prefix="topic-small-")
    sizes = msgs.select(F.octet_length(F.to_json(F.struct(*msgs.columns), {"ignoreNullFields": "false"})).alias("n"))
    limit = int(sizes.approxQuantile("n", [0.5], 0.0)[0])
    counts = append_messages(msgs, target, max_bytes=limit)
    written = read_envelope_folder(spark, target)
    assert counts["skipped"] > 0 and counts["sent"] + counts["skipped"] == msgs.count()
    assert written.count() == counts["sent"]
    assert written.filter(F.octet_length("value") > limit).count() == 0


def test_a_run_in_several_batches_is_one_file(tmp_path):
    import pyarrow as pa

    from offerline.sources.snapshot import _write_runs

    rows = [(1, "a.json", '{"n": 1}'), (1, "a.json", '{"n": 2}'), (1, "a.json", '{"n": 3}'), (2, "b.json", '{"n": 4}')]
    batches = [pa.RecordBatch.from_pylist([dict(zip("inr", r)) for r in part]) for part in (rows[:1], rows[1:2], rows[2:])]
    manifest = [tuple(r.values()) for b in _write_runs(str(tmp_path))(batches) for r in b.to_pylist()]
    assert manifest == [(1, "a.json", 3), (2, "b.json", 1)]
    files = {f.name: json.loads(f.read_text()) for f in tmp_path.glob("run_id=*/*")}
    assert files == {"a.json": [{"n": 1}, {"n": 2}, {"n": 3}], "b.json": [{"n": 4}]}


def test_snapshot_files_keep_the_order_of_offers(spark, sf001):
    target = tempfile.mkdtemp(prefix="snap-")
    offers.write_snapshot(spark, sf001, target)
    seq = {r["id"]: r["offer_seq"] for r in offers.to_snapshot(spark, sf001).collect()}
    for path in glob.glob(os.path.join(target, "run_id=*", "*.json")):
        with open(path, encoding="utf-8") as fh:
            placed = [seq[r["id"]] for r in json.load(fh)]
        assert placed == sorted(placed)
