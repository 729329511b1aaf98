"""Corpus operators against brute force, on small rows made up for the tests.

All personal data and credentials below are invented.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerline.llm import byte_bpe, language_id, packing, pii, quality_rules, secret_scan, sharding, simhash, url_filter
from offerline.llm import weighted_fingerprints as wf

WORDS = [a + b for a in ("ka", "mi", "to", "re", "su", "lo") for b in ("n", "ra", "ti", "be", "shi", "mo", "gle")]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", "  \n\t ", "word", "ÀÉ ñ 你好 🙂", "x" * 30_000, "same words here " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies, repeated rows, null ids and metadata, and columns with clashing names."""
    base = prose(1, 300)
    near = [base.replace(" ", "  ", k) + (" end" if k > 3 else "") for k in range(6)]
    texts = ODD + near + [prose(i) for i in range(2, 40)]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8], (None, prose(99), None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fingerprint string, kept int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_simhash_groups_match_all_pairs(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found if r["doc_id"] is not None}
    for r in docs.collect():
        if r["doc_id"] is not None:
            assert prints[r["doc_id"]] == simhash.fingerprint(r["text"] or "")
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert all(r["component_id"] == group[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_self_join_finds_every_close_pair(spark):
    """Dense clusters and chains: fingerprints a few random bits from a few centres."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, (1 << 64) - 1}
    for c in centres:
        for _ in range(60):
            prints.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "fp long, node long")
    links = simhash._trie_links(nodes, 4, 4, 2, False).union(simhash._trie_links(nodes, 4, 4, 1, True))
    found = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_quality_measures_match_plain_counts(docs, empty):
    judged = quality_rules.apply_quality_rules(docs).collect()
    assert len(judged) == docs.count()
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["doc"]["text"] or "")
        seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r["doc"]["kept"] == 1 or r["doc"]["doc_id"] is None
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_a_host_of_failures_is_dropped_whole_but_a_small_one_is_not(spark):
    judged = [("bad", i > 0) for i in range(60)] + [("good", False)] * 60 + [("fine", i < 2) for i in range(50)] + [("tiny", True)]
    verdicts = quality_rules.host_verdicts(spark.createDataFrame(judged, "host string, base_failed boolean"))
    assert {r["host"]: r["host_failed"] for r in verdicts.collect()} == {"bad": True, "good": False, "fine": False, "tiny": False}


def test_url_rules_and_vocabulary(spark):
    urls = {
        "https://a.example.net/en/1": "allow", "https://example.net/de/1": "block", "http://x.org/fr/casino-win": "allow",
        "http://casino-win.org/": "block", "http://casino.org/": "allow", "http://essex.org/": "allow",
        "http://porn.org/": "block", "http://WWW.Example.COM/de/": "block", "http://b.net": "allow", "nothing": "allow", None: "allow",
        "http://casino.org/casino?win=free": "block", "http://casino.org/casino?utm_source=free&ref=win#top": "allow",
        "http://a.org/search?q=porn": "block", "http://a.org/search?q=old%20porn": "block", "http://a.org/?ref=porn": "block",
        "http://a.org/#xxx": "block", "a.org/porn": "block", "a.org/casino": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, rules=url_filter.CRAWL_RULES).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer("word_bpe_49k.json")
    unique = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_examples(unique, path).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    sequences, examples = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        examples[p["doc_id"]].append(p)
    for r in unique.collect():
        want = plain.encode(r["text"] or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted(examples[r["doc_id"]], key=lambda p: p["start"])
        data = b"".join(bytes(p["ids"]) for p in own)
        assert [int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)] == want
    for s in sequences.values():
        s.sort(key=lambda p: p["offset"])
        ends = [0]
        for p in s:
            assert p["offset"] == ends[-1]
            ends.append(p["offset"] + p["length"])
        assert ends[-1] <= 2048 and len(s) <= packing.Limits().segments
    assert packing.pack_examples(empty, path).count() == 0


def test_packing_keeps_all_limits_with_prompts():
    packer = packing.Packer(packing.Limits(tokens=64, segments=3, loss_tokens=20))
    rng = random.Random(2)
    total = 0
    for i in range(400):
        n = rng.randint(1, 150)
        total += n
        packer.add(packing.Piece(i, b"", 0, n, n, rng.randint(0, n)))
    packer.pack(0)
    assert sum(p.length for s in packer.done for p in s) == total
    for s in packer.done:
        assert sum(p.length for p in s) <= 64 and len(s) <= 3 and sum(p.loss() for p in s) <= 20


def test_languages_of_held_out_texts(spark):
    """Two made-up languages that differ in their syllables."""
    def text(seed, syllables):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))

    langs = {"aa": ["the", "ing", "and", "er"], "bb": ["que", "os", "ción", "ar"]}
    rows = [(i, text(i, langs[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 80"), tokenizer("piece_bpe_32k.model"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 34 !", "aa"), (-3, "", "aa")], table.schema)
    got = {r["doc"]["doc_id"]: r for r in language_id.identify_languages(table.union(odd), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (-1, -2, -3))


def test_texts_in_no_labelled_language_are_dropped(spark):
    """Labelled texts are made up from two sets of syllables; the others are foreign sentences and random letters."""
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "and", "er"], "bb": ["que", "os", "ción", "ar"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100, text("aa"), None), (101, text("bb") + " " + "9f3b" * 8, None)]
    rows += [(200, "Poika juoksi pitkin katua kun sade putosi pienen kylän taloille", None)]
    rows += [(201, "Chłopiec biegł ulicą kiedy deszcz padał na domy małej wioski", None)]
    rows += [(300 + i, noise(), None) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(80), 100, 101]


def test_forward_pass_sums_all_segmentations():
    pieces = language_id.Pieces(["▁a", "ab", "b", "▁ab", "c", "bc"])
    weights = language_id.np.array([[0.1], [0.2], [0.3], [0.05], [0.15], [0.12], [0.01]])
    word, scale = "▁abc", language_id.SCALE
    names = {"▁a": 0.1, "ab": 0.2, "b": 0.3, "▁ab": 0.05, "c": 0.15, "bc": 0.12}

    def total(rest):
        if not rest:
            return 1.0
        return sum((names.get(rest[:k], 0.01 if k == 1 else 0)) * total(rest[k:]) for k in range(1, len(rest) + 1))

    got = language_id.word_scores(pieces, [word], weights)[word][0]
    assert got == pytest.approx(language_id.math.log(total(word) * scale ** len(word)))


def test_shards_are_even_and_slots_gapless(docs, empty, spark):
    hot = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copied text").otherwise(F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int"))).alias("text"),
        F.lit("en").alias("lang"), F.lit("one").alias("source"),
    )
    placed = sharding.kd_shards(hot, shards=7).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    mean = sum(size.values()) / 7
    assert set(size) == set(range(7)) and all(abs(v - mean) < 0.03 * mean for v in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(docs, shards=16).count() == docs.count()
    assert sharding.kd_shards(empty, shards=16).count() == 0


def test_fingerprint_likeness_estimates_jaccard(spark):
    a = collections.Counter(prose(1, 200).split())
    texts = [(i, " ".join(prose(1, 200).split()[:200 - 10 * i] + prose(7, 10 * i).split())) for i in range(10)]
    table = spark.createDataFrame(texts + [(50, None), (51, "")], "id long, t string")
    got = {r["id"]: r["samples"] for r in wf.sample_texts(table, ["id"], "t", samples=512).collect()}
    for i, text in texts:
        b = collections.Counter(text.split())
        want = sum((a & b).values()) / sum((a | b).values())
        assert sum(x == y for x, y in zip(got[0], got[i])) / 512 == pytest.approx(want, abs=0.09)
    assert got[50] == got[51] == [0] * 512


def test_documents_are_paired_with_the_next(docs):
    rows = wf.in_sequence(docs, "doc_id", "text").collect()
    order = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    got = sorted(rows, key=lambda r: r["place"])
    assert [r["place"] for r in got] == list(range(len(order)))
    assert [r["next_text"] for r in got] == [t for _, _, t in order[1:] + order[:1]]


def test_known_personal_data_and_its_removal(spark, empty):
    text = "Ann: ann.b@mail.example, b@c.d_e@f.gh +1 (456) 555-2186 from 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111."
    table = spark.createDataFrame([(1, text), (2, None), (3, "a" * 50_000)], "doc_id long, text string")
    found = by_id(pii.find_personal_data(table).withColumn("clean", pii.sanitised_text()).withColumn("doc_id", F.col("doc.doc_id")))
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s["start"], s["end"]) for s in found[1]["email"]] == email
    assert [s["value"] for s in found[1]["ip"]] == ["10.0.0.1"]
    assert [s["value"] for s in found[1]["card"]] == ["4111 1111 1111 1111"]
    assert found[1]["clean"] == "Ann: [EMAIL], [EMAIL][EMAIL] [PHONE] from [IP] or 10.0.0.999, card [CARD]."
    assert found[2]["clean"] == "" and found[3]["clean"] == "a" * 50_000
    assert pii.find_personal_data(empty).count() == 0


def test_terms_that_reveal_a_person_are_removed(spark):
    """The nickname stands only beside one address; common words stand everywhere."""
    rows = [(i, f"{prose(i, 5)} Zorblax wrote from zx@mail.example {prose(i + 50, 3)}") for i in range(6)]
    rows += [(10 + i, f"{prose(i, 20)} wrote from home") for i in range(30)] + [(99, "so says Zorblax today")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(pii.find_personal_data(table).withColumn("clean", pii.sanitised_text()).withColumn("doc_id", F.col("doc.doc_id")))
    assert found[99]["clean"] == "so says [NAME] today"
    assert "wrote from" in found[0]["clean"] and "Zorblax" not in found[0]["clean"]


def test_repeated_signatures_reveal_the_name_in_them(spark):
    """The same made-up signature ends several letters: a name beside its address, and one two lines above a number."""
    signature = "Quibnar qn@mail.example\n{}\nVostrel\n\n+1 (456) 555-2186"
    rows = [(i, f"{prose(i, 20)}\n{signature.format(prose(i + 50, 9))}") for i in range(5)]
    rows += [(10 + i, prose(i, 60)) for i in range(30)] + [(99, "so say Quibnar and Vostrel today")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(pii.find_personal_data(table).withColumn("clean", pii.sanitised_text()).withColumn("doc_id", F.col("doc.doc_id")))
    assert found[99]["clean"] == "so say [NAME] and [NAME] today"
    assert found[0]["clean"].startswith(prose(0, 20))


def test_secrets_by_form_and_by_format(spark, empty):
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    code = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(i, f"{prose(i)} {key()} and {code()} {prose(i + 1)}") for i in range(80)]
    alike = key().replace("AKIA", "ASIA")
    rows += [(100, f"{prose(5)} {alike} {prose(6)}"), (101, "call 4041894974608795123 now"), (102, None), (103, 'API_key: "abc"')]
    got = by_id(secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all([s["kind"] for s in got[i]["secrets"]] == ["access", "hex"] for i in range(80))
    assert [(s["kind"], s["value"]) for s in got[100]["secrets"]] == [("format", alike)]
    assert got[101]["secrets"] == got[102]["secrets"] == got[103]["secrets"] == []
    assert secret_scan.scan_secrets(empty).count() == 0


def test_bpe_round_trip_matches_the_library(docs, empty):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        codec = byte_bpe.ByteBpe(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["ids"] == library.encode_ordinary(texts[r["doc_id"]]) for r in encoded.collect())
    assert all(bytes(r["data"]).decode() == texts[r["doc_id"]] for r in byte_bpe.decode_ids(encoded, path).collect())
    digests = by_id(byte_bpe.token_digests(docs, path))
    assert all(digests[i]["decoded_sha256"] == hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items())
    assert byte_bpe.token_digests(empty, path).count() == 0
