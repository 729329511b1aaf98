"""Document fingerprints whose likeness is the generalised Jaccard similarity of word counts.

Consistent weighted sampling: for each of a fingerprint's samples every
distinct word draws, from a hash of the word and the sample's number, two
gamma variates and a uniform one.  Together with the word's weight (how often
it occurs) they give a level and a key; the word with the smallest key is the
sample.  Two texts pick the same word and level with a probability of
sum(min(weights)) / sum(max(weights)), so the share of equal samples estimates
exactly that.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.llm.common import words

SAMPLES = 32
# Gamma variates are read from a table of so many quantiles.
QUANTILES = 1 << 12
# Rows that are put in order together, and the most such parts.
PART_ROWS = 1_000
MOST_PARTS = 10_000


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 1_000_001)
    return np.interp((np.arange(QUANTILES) + 0.5) / QUANTILES, 1 - (1 + x) * np.exp(-x), x)


def _table(values: np.ndarray) -> Column:
    """A constant array of doubles."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def word_weights(text: Column) -> Column:
    """Sorted hashes of a text's words, repeats included."""
    return F.sort_array(F.transform(words(text), lambda w: F.xxhash64(w)))


def sample_texts(texts: DataFrame, keys: list[str], text_column: str, samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``, an array of integers, for every text.

    ``keys`` identify a row; rows equal in them are one text.  Null, empty and
    wordless texts have samples of zero and are alike.  A table that is
    already partitioned by some of the keys is not shuffled.
    """
    s, starts = F.col("_sorted"), F.col("_starts")
    rows = texts.select(*keys, word_weights(F.col(text_column)).alias("_sorted"))
    rows = rows.withColumn("_starts", F.filter(
        F.transform(s, lambda h, i: F.when((i == 0) | (h != F.get(s, i - 1)), i)), lambda i: i.isNotNull()
    ))
    counted = F.transform(starts, lambda at, i: F.struct(
        F.get(s, at).alias("word"), (F.coalesce(F.get(starts, i + 1), F.size(s)) - at).alias("weight")
    ))
    drawn = (
        rows.select(*keys, F.explode_outer(counted).alias("_t"))
        .select(*keys, F.col("_t.word").alias("_word"), F.log("_t.weight").alias("_log"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("_k"))
        .withColumn("_hash", F.xxhash64("_word", "_k"))
    )
    gamma = _gamma_quantiles()
    digits = lambda k: F.shiftrightunsigned("_hash", 12 * k).bitwiseAND(F.lit(QUANTILES - 1)).cast("int")
    drawn = drawn.select(
        *keys, "_k", "_word", "_log", F.get(_table(gamma), digits(0)).alias("_r"),
        F.get(_table(np.log(gamma)), digits(1)).alias("_c"),
        (F.shiftrightunsigned("_hash", 40) / F.lit(float(1 << 24))).alias("_b"),
    ).withColumn("_level", F.floor(F.col("_log") / F.col("_r") + F.col("_b")))
    key = F.col("_c") - F.col("_r") * (F.col("_level") - F.col("_b") + 1)
    # Key and identity in one number: the least one carries the sampled word and level.
    packed = F.shiftleft(((key + 1024.0) * float(1 << 20)).cast("long"), 31).bitwiseOR(
        F.xxhash64("_word", "_level").bitwiseAND(F.lit((1 << 31) - 1))
    )
    least = drawn.groupBy(*keys, "_k").agg(F.min(F.when(F.col("_word").isNotNull(), packed)).alias("_least"))
    sample = F.coalesce(F.col("_least").bitwiseAND(F.lit((1 << 31) - 1)), F.lit(0)).cast("int")
    return least.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_k", sample.alias("s")))).getField("s").alias("samples")
    )


def fingerprint_text(samples: Column) -> Column:
    """A fingerprint as text, eight hex digits a sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, from 0 to 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.size(a)


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          samples: int = SAMPLES) -> DataFrame:
    """Id and ``fingerprint`` of every document; rows with equal ids and texts are one."""
    rows = docs.select(F.col(f"`{id_column}`").alias("key"), F.col(f"`{text_column}`").alias("_text"))
    rows = rows.withColumn("_crc", F.xxhash64("_text"))
    found = sample_texts(rows, ["key", "_crc"], "_text", samples)
    return found.select(F.col("key").alias(id_column), fingerprint_text(F.col("samples")).alias("fingerprint"))


def in_sequence(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every document beside the text of the next one, by ascending id.

    Columns ``part``, ``place`` (from 0, gapless over all rows), ``key``,
    ``text`` (null: empty) and ``next_text``; after the last document comes
    the first.  Equal ids are ordered by text, null ids come last.  Documents
    are dealt into parts by ranges of ids, so each text is shuffled once and
    no task orders more than its parts.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    )
    parts = min(MOST_PARTS, max(1, math.ceil(rows.count() / PART_ROWS)))
    shares = [i / parts for i in range(1, parts)]
    edges = rows.agg(F.percentile_approx("key", shares, 10 * parts).alias("e")).first()["e"] if shares else []
    splits = [-math.inf, *sorted({float(e) for e in edges or [0]}), math.inf]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="part", handleInvalid="keep").transform(
        rows.withColumn("at", F.col("key").cast("double"))
    ).withColumn("part", F.coalesce(F.col("part").cast("int"), F.lit(len(splits)))).drop("at")
    # The first text of each part follows the last one of the part before.
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n"), F.min("key").alias("first_key"))
    first_keys = F.broadcast(sizes.select("part", F.col("first_key").alias("key")))  # at most MOST_PARTS rows
    heads = (
        dealt.join(first_keys, ["part", "key"])
        .groupBy("part").agg(F.min("text").alias("head"))
    )
    lonely = dealt.where("key is null").groupBy("part").agg(F.min("text").alias("null_head"))
    along = Window.orderBy("part")
    ends = sizes.join(heads, "part", "left").join(lonely, "part", "left").select(
        "part", F.coalesce("head", "null_head").alias("head"), "n"
    )
    ends = ends.select(
        "part", F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.coalesce(
            F.lead("head").over(along), F.first("head").over(along.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("after"),
    )
    order = Window.partitionBy("part").orderBy("key", "text")
    placed = dealt.withColumns({"next": F.lead("text").over(order), "n": F.row_number().over(order)})
    return placed.join(ends, "part").select(
        "part", (F.col("before") + F.col("n") - 1).alias("place"), "key", "text", F.coalesce("next", "after").alias("next_text")
    )
