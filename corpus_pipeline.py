"""From raw documents to packed training sequences, in five stages.

Every stage reads what its predecessor kept and is written before the next
one starts, so a lost executor costs at most one stage's tasks.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm import language_id, packing, pii, quality_rules, simhash
from offerline.llm.common import stored, whole_row
from offerline.llm.jobs import tokenizer_file
from offerline.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or with their host; null texts fail."""
    return quality_rules.apply_quality_rules(docs).where("kept").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, in none of the labelled languages, or in no single one with any certainty.

    A table without any labelled text gives nothing to tell languages by: then
    every text with a letter stays.
    """
    model = language_id.fit_languages(docs, tokenizer_file("piece_bpe_32k.model"), with_limits=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify_languages(docs, model)
    sure = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(sure).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Rows are told apart by a number of their own, so repeated rows and rows
    without a ``doc_id`` are one or several documents by their texts alone.
    """
    rows = stored(docs.select(whole_row(docs).alias("doc"), F.monotonically_increasing_id().alias("row")), "dedup_rows")
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), id_column="row")
    first = groups.where(F.col("row") == F.col("component_id")).select("row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and the terms that disclose it; ``n_chars`` follows the new text.

    A null text becomes an empty one.
    """
    found = pii.find_personal_data(docs).withColumn("clean", pii.sanitised_text())
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; one row per piece, with its ids.

    A null or empty text is its end id alone.
    """
    return packing.pack_examples(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language id", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences, none for an empty table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
