"""Learn deal categories from the names of categorised products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.text import normalized_key

NAME_FEATURES = 1 << 14


def name_words(name: str) -> Column:
    """Words and numbers of a name in any script, whatever its case and edge white space; none for a null."""
    return F.regexp_extract_all(F.coalesce(normalized_key(name), F.lit("")), F.lit(r"([\p{L}\p{M}]+|\p{N}+)"), F.lit(1))


def likeliest_class(weights: np.ndarray, intercepts: np.ndarray):
    """The class with the largest score for each sparse vector; only the weights of its own words are read."""
    if len(weights) == 1:  # of two classes only the second one's scores are kept
        weights, intercepts = np.vstack([np.zeros_like(weights), weights]), np.append(0.0, intercepts)
    by_word = np.ascontiguousarray(weights.T)

    @F.arrow_udf("int")
    def likeliest(features: pa.Array) -> pa.Array:
        places, counts = features.field("indices"), features.field("values").flatten().to_numpy()
        lengths = places.value_lengths().to_numpy()
        scores = np.tile(intercepts, (len(lengths), 1))
        some = lengths > 0
        if some.any():
            starts = (np.cumsum(lengths) - lengths)[some]
            scores[some] += np.add.reduceat(by_word[places.flatten().to_numpy()] * counts[:, None], starts)
        return pa.array(scores.argmax(axis=1), pa.int32())

    return likeliest


def learned_categories(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """``names`` (name and more) with the ``category`` that its words make likeliest.

    ``labelled`` has name and category, which is lower-cased.  A name without known words
    gets the most frequent category; without labelled names all categories are null.
    """
    labelled = labelled.select("name", F.lower("category").alias("category")).where("category is not null")
    counted = labelled.withColumn("words", F.array_distinct(name_words("name"))).groupBy("words", "category").agg(F.count("*").cast("double").alias("n"))
    categories = sorted(r[0] for r in counted.select("category").distinct().collect())  # the shop's few categories
    if not categories:
        return names.withColumn("category", F.lit(None).cast("string"))
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=NAME_FEATURES)
    place = F.array_position(F.array(*map(F.lit, categories)), F.col("category")) - 1
    examples = hashing.transform(counted).withColumn("label", place.cast("double"))
    model = LogisticRegression(weightCol="n", regParam=1e-3, maxIter=30).fit(examples)
    # The model's own transform goes through the weights of all words for every name.
    likeliest = likeliest_class(model.coefficientMatrix.toArray(), model.interceptVector.toArray())
    hashed = hashing.transform(names.withColumn("words", F.array_distinct(name_words("name"))))
    return hashed.select(*names.columns, F.get(F.array(*map(F.lit, categories)), likeliest("features")).alias("category"))
