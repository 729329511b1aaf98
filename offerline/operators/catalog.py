"""Card projection and retailer-name resolution shared by catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.functions.text import deal_description, normalized_key, price_label


def deal_cards_of(snapshots: DataFrame) -> DataFrame:
    """Project snapshot records into display cards (keeps ``retailer`` too)."""
    return snapshots.select(
        "id",
        F.col("product_name").alias("name"),
        deal_description("category", "discount_percentage").alias("description"),
        price_label("price", "currency").alias("price"),
        F.col("retailer").alias("site"),
        "category",
        F.col("product_url").alias("link"),
        "retailer",
    )


def profile_names(profiles: DataFrame, active_only: bool = False) -> DataFrame:
    """(name_key, profile_retailer) for every profile name and alias.

    Keys are trimmed and lower-cased.  The table has one row per profile and
    alias, so it stays as small as the profile table.
    """
    p = profiles.filter(F.col("active")) if active_only else profiles
    names = p.select(
        F.col("retailer").alias("profile_retailer"),
        F.explode(F.array_union(F.array(F.col("retailer")), F.coalesce(F.col("aliases"), F.array()))).alias("_name"),
    )
    return names.select(normalized_key("_name").alias("name_key"), "profile_retailer").dropDuplicates(["name_key"])


def resolve_retailer_name(profiles: DataFrame, name: str) -> DataFrame:
    """One-row table ``_target``: the profile retailer a name or alias points to.

    The name itself (trimmed, lower-cased) when no profile matches.
    """
    key = name.strip().lower()
    hit = profile_names(profiles).filter(F.col("name_key") == F.lit(key))
    one = hit.agg(F.min("profile_retailer").alias("_p"))
    return one.select(F.lower(F.coalesce(F.col("_p"), F.lit(key))).alias("_target"))
