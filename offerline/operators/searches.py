"""Match deals to what users have searched for, and keep the best new ones per search.

A search matches a deal whose title contains it.  Titles and searches meet on a
few letters in a row, which every match shares, so they are joined by a key.
A user wants the best deals since their last search; as these moments differ,
the best of each later day are found once per search text, and only the day of
the search itself is looked through deal by deal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.operators.joins import bounded_broadcast

LETTERS = 3


def search_text(c: str) -> Column:
    """A text in lower case, each run of white space one space and none at the edges."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def latest_searches(runs: DataFrame, shared_user: str = "default_user") -> DataFrame:
    """``user_id``, ``search`` and ``since``: every user's searches, with when each was last run."""
    own = runs.where(F.col("user_id").isNotNull() & (F.col("user_id") != shared_user))
    found = own.select("user_id", search_text("search_query").alias("search"), "started_at").where("search <> ''")
    return found.groupBy("user_id", "search").agg(F.max("started_at").alias("since"))


def matching_deals(searches: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals (item and more) joined to every distinct ``search`` that their title contains."""
    keys = searches.select("search").distinct().withColumn("letters", F.substring("search", 1, LETTERS))
    lengths = [r[0] for r in keys.select(F.length("letters")).distinct().collect()]  # at most LETTERS rows

    def runs_of(k: int) -> Column:
        starts = F.when(F.length("title") >= k, F.sequence(F.lit(1), F.length("title") - k + 1))
        return F.transform(starts, lambda at: F.substring("title", at, F.lit(k)))

    runs = [runs_of(k) for k in lengths]
    own = F.array_distinct(F.flatten(F.array_compact(F.array(*runs)))) if runs else F.array().cast("array<string>")
    titled = deals.withColumn("title", search_text("item"))
    spread = titled.withColumn("letters", F.explode(own))
    return spread.join(bounded_broadcast(keys), "letters").where(F.contains("title", "search")).drop("letters", "title")


def best_new_deals(searches: DataFrame, deals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` deals with the biggest ``discount_value`` that arrived after each search was last run.

    ``searches`` has user_id, search and since, ``deals`` deal_id, item,
    discount_value and arrived.  Ties go to the smaller deal id.
    """
    day = lambda c: F.floor(F.unix_micros(c) / 86_400_000_000)
    searches = searches.withColumn("day", day("since"))
    matches = matching_deals(searches, deals).select("search", "deal_id", "discount_value", "arrived", day("arrived").alias("day"))
    order = [F.desc("discount_value"), "deal_id"]
    daily = matches.withColumn("_n", F.row_number().over(Window.partitionBy("search", "day").orderBy(*order))).where(F.col("_n") <= k)
    ranked = F.struct((-F.col("discount_value")).alias("cost"), "deal_id", F.col("day").alias("on"))
    by_search = daily.groupBy("search").agg(F.sort_array(F.collect_list(ranked)).alias("best"))  # k rows a day at most
    later = searches.select("search", "day").distinct().join(by_search, "search").select(
        "search", "day", F.slice(F.filter("best", lambda b: b["on"] > F.col("day")), 1, k).alias("best")
    )
    columns = ["user_id", "search", "deal_id", "discount_value"]
    after = searches.join(later, ["search", "day"]).select("user_id", "search", F.explode("best").alias("b")).select(
        "user_id", "search", "b.deal_id", (-F.col("b.cost")).alias("discount_value")
    )
    same_day = searches.join(matches, ["search", "day"]).where("arrived > since")
    own = Window.partitionBy("user_id", "search").orderBy(*order)
    found = after.select(*columns).union(same_day.select(*columns)).withColumn("rank", F.row_number().over(own))
    return found.where(F.col("rank") <= k).select("user_id", "search", "rank", "deal_id", "discount_value")
