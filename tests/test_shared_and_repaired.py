"""A shared copy of the topic, and repairs of set-aside messages; all messages are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from offerline.operators import messages as M
from offerline.plans import app, topic
from offerline.schemas import ENVELOPE
from offerline.sources.tables import read_table
from offerline.streaming import ingest as I


def envelopes(spark, values):
    """Envelopes (key, value, second of broker time) in the order given."""
    rows = [(k, v, "deals", 0, i, t) for i, (k, v, t) in enumerate(values)]
    made = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, t int")
    return made.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", "partition", "offset",
        F.timestamp_seconds(F.col("t") + 1_770_000_000).alias("timestamp"),
    )


def test_shared_values_keep_their_json(spark):
    values = [
        '{"deal_id":"a","user_id":"ann","price":1299.00,"item":"Café \\u0645 \\"x\\"","extra":"ann","url":null}',
        '{"deal_id":7,"user_id":8,"price":"12","discount":20,"timestamp":true}', '{"Deal_ID":"x","user_id":null}', "{}",
        '[{"user_id":"ann"}]', '{"user_id":"ann"', "", None, '{"deal_id":"a","deal_id":"b","price":3}',
    ]
    shared = M.share_messages(envelopes(spark, [(None, v, 0) for v in values] + [("ann-key", "1", 0)]), "salt")
    got = {r["offset"]: (r["user_key"], r["value"] and bytes(r["value"]).decode()) for r in shared.collect()}
    key = lambda user: __import__("hashlib").sha256(f"salt{user}".encode()).hexdigest()
    assert json.loads(got[0][1]) == {"deal_id": "a", "user_id": key("ann"), "price": 1299.0, "item": 'Café م "x"', "url": None}
    assert json.loads(got[1][1]) == {"deal_id": 7, "user_id": key(8), "price": "12", "discount": 20, "timestamp": True}
    assert [got[i][1] for i in (2, 3)] == ['{"user_id":null}', "{}"] and got[0][0] == key("ann") and got[2][0] is None
    assert all(got[i] == (None, None) for i in (4, 5, 6, 7, 9))
    assert json.loads(got[8][1]) == {"deal_id": "b", "price": 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_shared_topic_gives_the_same_table(spark, data_root, folder, tmp_path):
    data, copy = os.path.join(data_root, folder), str(tmp_path / "copy")
    shared = topic.share_deal_topic(spark, data, target=copy)
    assert shared.count() == read_table(spark, data, "deal_envelopes").select(*M.POSITION).distinct().count()
    stored = read_table(spark, data, "stored_deals")

    def tables(source):
        env = read_table(spark, source, "deal_envelopes").select(*ENVELOPE.fieldNames())
        table = M.current_deals(stored, env).drop("processed_timestamp")
        aside = M.decoded_messages(env).where("deal_id is null").select(*M.POSITION, "unparseable")
        return table, aside

    (was, left_out), (now, still) = tables(data), tables(copy)
    from_topic = M.latest_messages(read_table(spark, data, "deal_envelopes")).select("deal_id", F.lit(True).alias("new"))
    hashed = F.when(F.col("new"), F.sha2(F.concat(F.lit("s3cr3t"), "user_id"), 256)).otherwise(F.col("user_id"))
    was = was.join(from_topic, "deal_id", "left").withColumn("user_id", hashed).select(now.columns)
    assert was.exceptAll(now).count() == now.exceptAll(was).count() == 0
    assert left_out.exceptAll(still).count() == still.exceptAll(left_out).count() == 0
    users = app.pseudonymize_users(spark, data).select("user_key")
    assert shared.join(users, "user_key", "left_semi").count() > 0
