"""Draw the documents that look most like a target set.

Importance resampling: every run of words is hashed to a bucket, and a
bucket's gain is the log ratio of its share in the target texts to its share in
the documents.  A document's weight is the sum of its gains; with Gumbel noise
added, the highest scores are a draw without replacement in proportion to the
weights.

Runs of words are found by scanning: separators become single spaces, and an
overlapped search that may only start and end at a space then yields every run
as a span of the same bytes, ready for its checksum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import numbered, stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# ASCII letters and digits and all other scripts make words; the rest parts them.
SEPARATORS = regex.compile(rb"[^0-9a-z\x80-\xFF]+")
BUCKETS = 10_000
# Gains and noise are whole numbers of so many parts of a nat.
SCALE = 1000


def run_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` consecutive words between single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def run_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of words in it."""
    flat = SEPARATORS.sub(b" ", text.translate(LOWER)).strip(b" ")
    sums = (crc32(m[0]) for pattern in patterns for m in pattern.finditer(flat, overlapped=True))
    return (flat.count(b" ") + 1 if flat else 0), np.fromiter(sums, np.uint32) % buckets


def hash_runs(rows: DataFrame, ngrams: tuple[int, int], buckets: int) -> DataFrame:
    """``key``, ``n_words`` and ``runs`` (the bucket numbers as bytes) of every row (key, text)."""
    width = np.min_scalar_type(buckets - 1)
    kind = rows.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(ngrams[0], ngrams[1] + 1)]
        for batch in batches:
            found = [run_buckets(text.as_py(), patterns, buckets) for text in batch.column("text")]
            runs = pa.array([r.astype(width).tobytes() for _, r in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([n for n, _ in found], pa.int64()), runs], names=["key", "n_words", "runs"]
            )

    return rows.mapInArrow(scan, f"key {kind}, n_words long, runs binary")


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket; every task adds up its own rows first."""
    width = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column("runs"):
                total += np.bincount(np.frombuffer(runs.as_buffer(), width), minlength=buckets)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counted = hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in counted.collect():  # one row per bucket
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of a bucket's share in the target to its share in the corpus, each count raised by one."""
    n, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(SCALE * math.log((t + 1.0) * (all_s + n) / ((s + 1.0) * (all_t + n))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Scaled Gumbel noise that depends on the seed and the row's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def draw_like_target(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
    ngrams: tuple[int, int] = (1, 2), buckets: int = BUCKETS, percent: int = 10, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Id, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; the drawn ones have a rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ranked from 1, ties to the smaller
    id, missing ids last.  Features are all runs of ``ngrams[0]`` to ``ngrams[1]``
    words.  A null or empty text has none and a weight of 0; an empty target
    makes rare features weigh more.  Repeated rows are documents of their own with
    equal scores.  Other columns are not read.
    """
    text = lambda column: F.coalesce(F.col(f"`{column}`"), F.lit("")).cast("binary").alias("text")
    hashed = stored(hash_runs(docs.select(F.col(f"`{id_column}`").alias("key"), text(text_column)), ngrams, buckets), "hashed_runs")
    wanted = hash_runs(target.select(F.lit(0).alias("key"), text(target_column)), ngrams, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets))
    width = np.min_scalar_type(buckets - 1)
    kind = hashed.schema["key"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), width) for r in batch.column("runs")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), pa.array([len(r) for r in runs], pa.int64()),
                 pa.array([int(gains[r].sum()) for r in runs], pa.int64())],
                names=["key", "n_words", "n_features", "weight"],
            )

    weighed = hashed.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)), "importance_scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    results = ["key", "n_features", "weight", "score"]
    pool = scored.where(long_enough).select(
        *results, (-F.col("score")).alias("cost"), F.col("key").isNull().alias("no_key")
    )
    ranked = numbered(pool, ["cost", "no_key", "key"], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    rest = scored.where(~long_enough).select(*results, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*results, rank).union(rest).withColumnRenamed("key", id_column)
