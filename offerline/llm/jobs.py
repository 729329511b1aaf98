"""Corpus jobs: each applies one operator to a whole stored table.

Every job is a function ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm import (
    byte_bpe, importance, language_id, license_scan, packing, pii, quality_rules, secret_scan, sharding, simhash, url_filter,
)
from offerline.llm import weighted_fingerprints as wf
from offerline.llm.common import stored
from offerline.sources.tables import read_table

FOLDS = 5
SHARDS = 16


def tokenizer_file(name: str) -> str:
    """Path of a public tokeniser's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, by rule or by vocabulary."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules=url_filter.CRAWL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document stands in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_examples(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = language_id.fit_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    kept = [F.col("doc_id"), held_out.alias("held_out")]
    return language_id.identify_languages(docs, model, carry=kept)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold near equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.kd_shards(docs, shards=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy and to the next document.

    In the edited copy the last quarter is replaced by the start of the next
    document.
    """
    pairs = wf.in_sequence(read_table(spark, data_dir, "documents"), "doc_id", "text")
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    pairs = pairs.withColumn("edited", edited)
    both = F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("text").alias("t")), F.struct(F.lit(1).alias("which"), F.col("edited").alias("t"))
    ))
    texts = pairs.select("part", "place", both.alias("b")).select("part", "place", "b.which", "b.t")
    sampled = wf.sample_texts(texts, ["part", "place", "which"], "t").groupBy("part", "place").agg(
        F.min(F.when(F.col("which") == 0, F.col("samples"))).alias("own"),
        F.min(F.when(F.col("which") == 1, F.col("samples"))).alias("changed"),
    )
    facts = pairs.select(
        "part", "place", F.col("key").alias("doc_id"), n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    found = stored(facts.join(sampled, ["part", "place"]), "fingerprints")
    following = found.select((F.col("place") - 1).alias("place"), F.col("own").alias("next"))
    last = found.count() - 1
    following = following.withColumn("place", F.when(F.col("place") < 0, last).otherwise(F.col("place")))
    return found.join(following, "place").select(
        "doc_id", "n_chars", "edited_sha256", wf.fingerprint_text(F.col("own")).alias("fingerprint"),
        wf.fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        wf.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        wf.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, places and a digest of the known forms' places."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    named = lambda kind, name: F.transform(
        kind, lambda s: F.concat_ws(":", F.lit(name), s["start"].cast("string"), s["end"].cast("string"))
    )
    base = F.flatten(F.array(*[named(k, k) for k in pii.KINDS]))
    return found.select(
        "doc.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, named("terms", "term")), ",").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, places and a digest of the known forms' places."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    named = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(named(base), 256).alias("base_sha256"),
        named(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of what they decode to."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document's words are like the benchmark's, and the tenth drawn by that likeness."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return importance.draw_like_target(docs, target, ngrams=(1, 1))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where the first and last are named."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    named = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    labels = F.concat("phrases.label", "notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").alias("first_word"), F.array_max("phrases.place").alias("last_word"),
        named(F.col("phrases.label")).alias("base_labels"), named(labels).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"),
    )
