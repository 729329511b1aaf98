"""Quality rules for documents, judged one by one and host by host.

A document fails by itself when it is too short or repeats itself.  Failures
are then counted per host.  A host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to them, so a small host is not
condemned for one bad page; where nearly everything a host publishes fails,
its remaining documents go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import WORD, stored, whole_row, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.8
WINDOW = 5


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words lying in a five-word window that occurs twice or more.

    Windows are compared by a 64-bit hash.  Sorting puts equal ones side by
    side, so the work stays near linear however often a text repeats itself.
    """
    w, h, s, at = F.col("_words"), F.col("_hashes"), F.col("_sorted"), F.col("_at")
    hashes = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]),
    )
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    entry = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    same = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
    found = F.filter(F.transform(s, lambda e, k: F.when(same(k, k - 1) | same(k, k + 1), e["i"])), lambda i: i.isNotNull())
    covered = F.aggregate(
        F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return (
        df.withColumn("_hashes", hashes)
        .withColumn("_sorted", F.when(repeats, entry))
        .withColumn("_at", F.when(s.isNotNull(), F.sort_array(found)))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_hashes", "_sorted", "_at")
    )


def _metrics(df: DataFrame, text: Column) -> DataFrame:
    """Add the measures of ``text`` and ``base_failed`` to ``df``."""
    w = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = df.withColumn("_words", words(text)).withColumn("_lines", lines)
    df = df.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return _with_repeats(df).withColumn("base_failed", failed).drop("_words", "_lines")


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per host of ``judged`` (host, base_failed): documents, failures, shrunk rate, ``host_failed``.

    The beta prior has the mean and variance of the hosts' own failure rates;
    where these do not vary it weighs as much as one document.
    """
    hosts = (
        judged.where(F.col("host").isNotNull()).groupBy("host")
        .agg(F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failures"))
    )
    rate = F.col("host_failures") / F.col("host_docs")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance")).first()
    mean, variance = moments["mean"] or 0.0, moments["variance"] or 0.0
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance > 0 else 1.0
    shrunk = (F.col("host_failures") + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(weight))
    return hosts.withColumn("host_rate", shrunk).withColumn("host_failed", F.col("host_rate") > max_rate)


def apply_quality_rules(
    docs: DataFrame,
    text_column: str = "text",
    host_column: str = "source",
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
    carry: list[str] | None = None,
) -> DataFrame:
    """Judge every document: its row as struct ``doc``, the measures, ``base_failed`` and ``kept``.

    ``doc`` holds the columns named in ``carry``, by default all.

    One output row per input row, repeated rows included.  A null or empty
    text has no words and fails.  Documents without a host are judged by
    themselves alone.  Columns of ``docs`` stay inside ``doc``, whatever their
    names.  The measured rows are written once, so texts are read once.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(
        whole_row(docs.select(*carry) if carry else docs).alias("doc"),
        F.col(f"`{host_column}`").alias("host"), F.col(f"`{text_column}`").alias("_text")
    )
    judged = stored(_metrics(rows, text).drop("_text"), "quality_rules")
    verdicts = host_verdicts(judged, max_host_rate).select("host", "host_rate", "host_failed")
    failed = F.col("base_failed") | F.coalesce("host_failed", F.lit(False))
    return judged.join(verdicts, "host", "left").withColumn("kept", ~failed)
