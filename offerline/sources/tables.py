"""Readers for the stored tables the jobs work on.

Every table is one Parquet dataset named after it inside a data folder.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan from whatever the job selects later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from offerline.session import use_utc

TABLES = (
    "retailer_profiles",
    "collect_runs",
    "listing_pages",
    "deal_envelopes",
    "stored_deals",
    "deal_snapshots",
    "app_users",
    "deal_interactions",
    "raw_offers",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir`` (UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer profiles: one small row per retailer site (does not grow)."""
    return read_table(spark, data_dir, "retailer_profiles")
