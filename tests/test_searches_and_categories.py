"""New deals per search against a plain search, and learned categories; names and searches are made up for the tests."""

import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from offerline.operators.categories import learned_categories, likeliest_class
from offerline.operators.searches import best_new_deals, latest_searches
from offerline.plans import catalog


def test_best_new_deals_match_a_plain_search(spark):
    rng = random.Random(6)
    words = ["Air", "fryer", "TV", "50%", "a", "شاشة", "smartphone", "x_y", "ﬁne", "İzmir"]
    deals = [(f"d{i}", "  ".join(rng.choices(words, k=3)), float(rng.choice([20, 25, 30])), rng.randrange(4 * 86_400)) for i in range(300)]
    deals += [("none", None, 99.0, 10**6), ("", "air fryer", 20.0, 10**6)]
    asked = [(f"u{i % 9}", rng.choice(["air fryer", "TV", " a", "50%", "%", "phone", "x_y", "شاشة", " ", "i̇zmir", "r  t"]), rng.randrange(4 * 86_400)) for i in range(80)]
    table = spark.createDataFrame(deals, "deal_id string, item string, discount_value double, at long")
    runs = spark.createDataFrame([*asked, (None, "tv", 1), ("default_user", "tv", 1)], "user_id string, search_query string, at long")
    at = F.timestamp_seconds("at")
    got = best_new_deals(latest_searches(runs.withColumn("started_at", at)), table.withColumn("arrived", at)).collect()
    since = {}
    for user, text, t in asked:
        text = " ".join(text.lower().split())
        if text:
            since[user, text] = max(t, since.get((user, text), 0))
    want = set()
    for (user, text), t in since.items():
        fits = sorted((-d, i) for i, item, d, when in deals if item and text in " ".join(item.lower().split()) and when > t)
        want |= {(user, text, n + 1, i, -d) for n, (d, i) in enumerate(fits[:5])}
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert best_new_deals(latest_searches(runs.limit(0).withColumn("started_at", at)), table.withColumn("arrived", at)).count() == 0


def test_most_snapshots_get_their_own_category(spark, sf001):
    found = catalog.categorize_deals(spark, sf001)
    assert found.columns == ["source", "id", "actual", "category"]
    right = found.where("source = 'snapshot'").agg(F.avg((F.col("actual") == F.col("category")).cast("int"))).first()[0]
    assert right >= 0.9
    deals = found.where("source = 'deal'")
    assert deals.where("category is null or actual is not null").count() == 0
    assert deals.select("id").distinct().count() == deals.count() > 1000


def test_a_name_counts_without_case_and_edge_space(spark):
    labelled = spark.createDataFrame([("Red Kettle 2 l", "Kettle"), ("blue kettle", "kettle"), ("Big TV", "TV"), (None, "tv"), ("x", None)], "name string, category string")
    names = spark.createDataFrame([(1, "KETTLE"), (2, " kettle "), (3, "tv"), (4, None), (5, ""), (6, "unseen")], "id int, name string")
    got = {r["id"]: r["category"] for r in learned_categories(labelled, names).collect()}
    assert (got[1], got[2], got[3]) == ("kettle", "kettle", "tv") and got[4] == got[5] and None not in got.values()
    one = learned_categories(labelled.where("name like 'Big%'"), names).collect()
    assert {r["category"] for r in one} == {"tv"}
    assert {r["category"] for r in learned_categories(labelled.limit(0), names).collect()} == {None}


def test_names_get_the_class_that_the_model_itself_predicts(spark):
    rng = random.Random(4)
    vectors = [Vectors.sparse(40, {i: 1.0 for i in rng.sample(range(40), rng.randrange(5))}) for _ in range(200)]
    for classes in (2, 5):
        rows = [(v, float(sum(map(int, v.indices)) % classes)) for v in vectors]
        examples = spark.createDataFrame(rows, ["features", "label"])
        model = LogisticRegression(maxIter=20).fit(examples)
        ours = likeliest_class(model.coefficientMatrix.toArray(), model.interceptVector.toArray())
        judged = model.transform(examples).select("prediction", ours("features").alias("ours")).collect()
        assert [r.ours for r in judged] == [r.prediction for r in judged] and len({r.ours for r in judged}) == classes
