"""Repair messages that the ingest stream set aside and apply them to the deal table.

Two faults can be mended without guessing: a message wrapped in an array of
its own, and a deal id under a field name in another case or in the broker's key.
Repaired messages keep their place in the topic, so they never overwrite
newer rows, however late they are replayed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.json_codec import STRICT, is_json_object, value_text
from offerline.operators import messages as M
from offerline.streaming import ingest as I

UNREPAIRABLE, SUPERSEDED, APPLIED = "unrepairable", "superseded", "applied"


def unwrapped(text: Column) -> Column:
    """The object inside a JSON array of exactly one object; any other text as it is."""
    inner = F.regexp_extract(text, r"(?s)^[\x20\t\r\n]*\[(.*)\][\x20\t\r\n]*$", 1)
    return F.when((F.json_array_length(text) == 1) & is_json_object(inner), inner).otherwise(text)


def misnamed_id(text: Column) -> Column:
    """The value of the one field named like ``deal_id`` but in another case, as text."""
    fields = F.map_entries(F.from_json(text, "map<string,string>", STRICT))
    alike = F.filter(fields, lambda f: (F.lower(f["key"]) == "deal_id") & (f["key"] != "deal_id"))
    return F.when(F.size(alike) == 1, F.get(alike, F.lit(0))["value"])


def repair_messages(aside: DataFrame) -> DataFrame:
    """Set-aside envelopes, decoded after repair; ``deal_id`` is null where no object or no id was found."""
    text = value_text("value")
    mended = aside.withColumn("value", F.encode(unwrapped(text), "UTF-8"))
    decoded = M.decode_envelopes(mended, keep=("key", "value"))
    found = F.coalesce("deal_id", misnamed_id(text), value_text("key"))
    return decoded.withColumn("deal_id", F.when(~F.col("unparseable"), found)).drop("key", "value")


def replay_quarantined(spark: SparkSession, table: I.DealTable) -> DataFrame:
    """Repair what is set aside, apply it and return (topic, partition, offset, outcome, deal_id) per message.

    The latest repaired message of a deal is applied unless a later one was
    ingested; others are superseded.  Both leave the quarantine, unrepairable ones
    stay, so a second replay finds only these.
    """
    repaired = repair_messages(I.quarantined_messages(spark, table))
    place = F.struct(*M.LATEST_ORDER)
    found = repaired.where("deal_id is not null").select("deal_id", *M.LATEST_ORDER)
    known = I.written_messages(spark, table).select("deal_id", *M.LATEST_ORDER).join(found.select("deal_id"), "deal_id", "left_semi")
    latest = found.union(known).groupBy("deal_id").agg(F.max(place).alias("latest"))
    outcome = (
        F.when(F.col("deal_id").isNull(), UNREPAIRABLE).when(F.col("latest") == place, APPLIED).otherwise(SUPERSEDED)
    )
    judged = repaired.join(latest, "deal_id", "left").withColumn("outcome", outcome)
    replay = os.path.join(table.repaired, f"replay={uuid.uuid4().hex[:12]}")
    rows = judged.withColumn("processed_timestamp", F.current_timestamp()).select(*I.LOG_COLUMNS, "topic", "outcome")
    # All outcomes are stored in one write, so the report and the table agree.
    rows.write.parquet(replay)
    return spark.read.schema(rows.schema).parquet(replay).select(*M.POSITION, "outcome", "deal_id")
