"""Hard negatives, draws by likeness and licence scans against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerline.llm import hard_negatives, importance, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [None, "", " \n", "Word", "ÀÉ-ñ, 你好 🙂 ÀÉ", "x" * 50_000, "a b " * 20_000, "The MIT License; the mit  license", "CC-BY cc by cc by!"]


def folded(text):
    return WORD.findall((text or "").translate(LOWER))


def mined_by_hand(rows, anchors):
    """(anchor, positive, rank, negative, scores) by scoring every pair in plain Python."""
    out = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, b) for n, b, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, i + 1, b, -p, -n) for i, (n, b) in enumerate(fitting[:5])}
    return out


@pytest.mark.parametrize("block", [3, 1000])
def test_hard_negatives_match_all_pairs(spark, block):
    """Few distinct vectors make many ties and equal scores; some rows are unusable."""
    rng = random.Random(4)
    rows = [(i, rng.randrange(3), [float(rng.randrange(-1, 4)) for _ in range(3)]) for i in range(150)]
    rows += [(200 + i, 1, [1.0, 2.0, 3.0]) for i in range(40)]
    odd = [(900, None, [1.0]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (940, 1, [float("inf")])]
    odd += [(950, 2, []), (None, 1, [1.0]), rows[0], rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0, block_anchors=block).collect()
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows + [(950, 2, [0, 0, 0])]]
    want = mined_by_hand(whole, {i for i, _, _ in whole if i % 10 == 0})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_vectors_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0


def test_large_products_stay_exact(spark):
    """Scores beyond the whole numbers that doubles hold."""
    rows = [(0, 1, [1e6, 1.0]), (1, 1, [1e6, 3.0]), (2, 2, [1e6, 2.0]), (3, 2, [1e6, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256_000_000**2 + 256 * 768, 256_000_000**2 + 256 * 512)]


@pytest.mark.parametrize("ngrams", [(1, 1), (1, 3)])
def test_draw_matches_plain_counts(spark, ngrams):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    prose = lambda n, words: " ".join(rng.choices(words, k=n))
    texts = TEXTS + [prose(rng.randint(15, 60), vocabulary[:20]) for _ in range(60)] + [prose(40, vocabulary[15:]) for _ in range(8)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(12, texts[12], "x")]
    target = [prose(30, vocabulary[20:]) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    bench = spark.createDataFrame([(t,) for t in target], "text string")

    def features(text):
        w = folded(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in range(ngrams[0], ngrams[1] + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for x in texts for b in features(x)) for texts in ([r[1] for r in rows], target))
    total = lambda c: sum(c.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    want = []
    for i, text, _ in rows:
        weight = sum(map(gain, features(text)))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    pool = sorted((-r[3], r[0]) for r, (_, text, _) in zip(want, rows) if len(folded(text)) >= 20)
    ranks = Counter((i, k + 1) for k, (_, i) in enumerate(pool[:len(pool) * 10 // 100]))
    got = importance.draw_like_target(docs, bench, ngrams=ngrams).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(map(tuple, want))
    assert Counter((r["doc_id"], r["rank"]) for r in got if r["rank"]) == ranks and ranks


def test_draw_from_nothing_and_towards_nothing(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (None, None)], "doc_id long, text string")
    assert importance.draw_like_target(docs.limit(0), docs).count() == 0
    drawn = importance.draw_like_target(docs, docs.limit(0), percent=100).collect()
    assert {r["doc_id"]: r["rank"] for r in drawn} == {1: 1, None: None}


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    rng = random.Random(2)
    pieces = "gnu general public license apache cc by mit License GENERAL licenses x".split()
    texts = TEXTS + [rng.choice([" ", "-", ". "]).join(rng.choices(pieces, k=300)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("notices", F.lit(1))
    for r in license_scan.scan_licenses(docs).collect():
        w = folded(texts[r["doc_id"]])
        want = [(i, label) for i in range(len(w)) for p, label in license_scan.PHRASES.items() if w[i:i + p.count(" ") + 1] == p.split()]
        assert r["n_words"] == len(w) and [(p["place"], p["label"]) for p in r["phrases"]] == want
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_every_notice_is_found_even_if_reworded(spark):
    """Each notice amid prose: whole, with a word swapped and one put in; then with its key phrase broken."""
    prose = "one of the many texts that may use this software or a copy of it without a license " * 5
    rows = []
    for k, notice in enumerate(license_scan.NOTICES):
        words = notice.text.split()
        required = " ".join(notice.required)
        free = [i for i, w in enumerate(words) if i and not set(folded(w)) & set(required.split())]
        changed = words.copy()
        if len(words) > 15:
            changed[free[0]] = "any"
            changed.insert(free[-1], "other")
        rows.append((k, f"{prose}\n{notice.text}. {prose}"))
        rows.append((100 + k, f"{prose}\n{' '.join(changed)} {prose}"))
        last = notice.required[0].split()[-1]
        rows.append((200 + k, f"{prose}\n{re.sub(last, 'else', notice.text, flags=re.I)} {prose}"))
    rows.append((300, prose * 50))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in found}
    for k, notice in enumerate(license_scan.NOTICES):
        assert notice.label in labels[k] and notice.label in labels[100 + k]
        assert notice.label not in labels[200 + k]
    assert labels[300] == set()
