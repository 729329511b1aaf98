"""Streaming ingest: stream equals batch, restarts and replays change nothing, caps hold."""

import os
import tempfile
import time

import pytest

from pyspark.sql import functions as F

from offerline.operators import messages as M
from offerline.sources.tables import read_table
from offerline.streaming import ingest as I
from tests.oracle import assert_same_rows, rows_of_spark

COLS = ["deal_id", "user_id", "item", "retailer", "price", "discount", "url", "original_timestamp"]


def _table(spark, data_dir):
    table = I.DealTable(tempfile.mkdtemp(prefix="deals-"))
    I.ensure_tables(spark, table, read_table(spark, data_dir, "stored_deals"))
    return table


def _batch_merge(spark, data_dir):
    stored = read_table(spark, data_dir, "stored_deals")
    return M.current_deals(stored, read_table(spark, data_dir, "deal_envelopes")).select(*COLS)


def each_set_aside_once(spark, table, data_dir):
    """Every message is in the quarantine and none in the table, though the failure may come after the write."""
    positions = read_table(spark, data_dir, "deal_envelopes").select(*M.POSITION).distinct().count()
    assert I.quarantined_messages(spark, table).count() == positions
    assert I.written_messages(spark, table).count() == 0


class CrashOnce:
    """A sink that writes batch ``n`` and then fails once, like a crash before commit."""

    def __init__(self, table, n):
        self.inner = I.DealTableSink(table)
        self.n = n
        self.crashed = False

    def __call__(self, batch, batch_id):
        self.inner(batch, batch_id)
        if batch_id == self.n and not self.crashed:
            self.crashed = True
            raise RuntimeError("simulated crash after the write, before the commit")


def test_upsert_twice_equals_once(spark, sf0001):
    stored = read_table(spark, sf0001, "stored_deals")
    env = read_table(spark, sf0001, "deal_envelopes")
    once = M.current_deals(stored, env).select(*COLS)
    twice = M.merge_into_deals(
        M.current_deals(stored, env), M.keyed_messages(env, M.MESSAGE_COLUMNS), F.current_timestamp()
    ).select(*COLS)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once), COLS)
