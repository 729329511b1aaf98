"""Streams over a topic stored as several files, with copies of envelopes in different batches."""

import os

import pytest
from pyspark.sql import functions as F

from offerline.operators import messages as M
from offerline.sources.tables import read_table


@pytest.fixture(scope="module")
def split_topic(spark, sf0001, tmp_path_factory):
    """The small topic as a folder of files, its first rows stored once more in a file of their own."""
    root = str(tmp_path_factory.mktemp("split"))
    topic = read_table(spark, sf0001, "deal_envelopes")
    folder = os.path.join(root, "deal_envelopes.parquet")
    topic.repartition(4).write.parquet(folder)
    topic.where("offset < 30").coalesce(1).write.mode("append").parquet(folder)
    read_table(spark, sf0001, "stored_deals").write.parquet(os.path.join(root, "stored_deals.parquet"))
    return root


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_one_json_object_decodes(spark):
    """Texts made up for the test: each looks like a message but is not one JSON object."""
    bad = ['{"deal_id":"a"} xyz', '{"deal_id":"a"}{"deal_id":"b"}', "{'deal_id':'a'}", '{"deal_id":"a"},{"deal_id":"b"}']
    bad.append('{"deal_id":"a","price":NaN}')
    odd_price = ['{"deal_id":"a","price":"NaN"}']
    df = spark.createDataFrame([(v, i) for i, v in enumerate(bad + odd_price)], "v string, offset long").select(
        F.lit("deals").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
        F.col("v").cast("binary").alias("value"), F.lit(None).cast("binary").alias("key"),
    )
    got = {r["offset"]: r for r in M.decode_envelopes(df).collect()}
    assert all(got[i]["unparseable"] and got[i]["deal_id"] is None for i in range(len(bad)))
    last = got[len(bad)]
    assert last["deal_id"] == "a" and last["price"] is None and last["corrupt"]
