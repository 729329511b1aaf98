"""The corpus jobs and the pipeline over small stored tables, against plain Python.

All texts, addresses, numbers and credentials are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from offerline.llm import jobs, pii

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string"
TOKENS = ["the", "harbour", "was", "quiet", "When", "letters", "arrived", "añejo", "и", "今日", "🙂", "a#b", "<x>", "one.", "sea", "of", "grass"]
PRIVATE = ["ann@mail.example", "a.b@c-d.example.org.", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
           "+1 (456) 555-2186", "+12", "x@y", "@", "+", "378282246310005", "token=ab12cd34", "AKIA" + "Q7" * 8, "deadbeef" * 4]


def prose(rng, n, more=()):
    return rng.choice([" ", " ", "  "]).join(rng.choice([*TOKENS * 4, *more]) + rng.choice([""] * 9 + ["\n", "\n \n"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Odd texts, copies, near copies, personal data and secrets; the columns have a clashing name too."""
    rng = random.Random(7)
    long_text = prose(rng, 400)
    texts = [None, "", " \n ", "word", "same line\n" * 30, long_text, long_text, long_text.replace("\n", " "), "x" * 5000]
    texts += [prose(rng, rng.randint(5, 90), PRIVATE) for _ in range(120)] + [" ".join(rng.choices(PRIVATE, k=60)) for _ in range(20)]
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{folder}/unlabelled/documents.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_follow_their_definition(spark, tables):
    folder, texts = tables
    got = by_id(jobs.near_duplicate_groups(spark, folder))
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
        want[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == want
    group = {i: i for i in want}
    for _ in range(5):
        for a in want:
            group[a] = min(group[b] for b in want if (want[a] ^ want[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_quality_counts(spark, tables):
    folder, texts = tables
    for i, r in by_id(jobs.document_quality(spark, folder)).items():
        words, seen, repeated = WORD.findall(texts[i]), set(), 0
        for line in texts[i].split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), repeated)
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", texts[i]))
        assert not (r["base_failed"] and r["kept"])


def test_packed_ids_match_the_library(spark, tables):
    from tokenizers import Tokenizer

    folder, texts = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = collections.defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
    for i, text in texts.items():
        ids, at = library.encode(text, add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)


def test_edited_texts_are_made_of_the_next_document(spark, tables):
    folder, texts = tables
    got, order = by_id(jobs.fingerprint_robustness(spark, folder)), sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        n = len(texts[i])
        edited = texts[i][:n - n // 4] + texts[following][:n // 4]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (n, hashlib.sha256(edited.encode()).hexdigest())
        alike = lambda a, b: sum(a[k:k + 8] == b[k:k + 8] for k in range(0, len(a), 8)) / (len(a) // 8)
        assert r["near_edited"] == alike(r["fingerprint"], r["edited_fingerprint"])
        assert r["near_next"] == alike(r["fingerprint"], got[following]["fingerprint"])


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_matches_plain_searches(spark, tables):
    folder, texts = tables
    found = collections.Counter()
    for i, r in by_id(jobs.personal_data_spans(spark, folder)).items():
        spans = []
        for kind, (pattern, valid) in PERSONAL.items():
            own = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[i]) if valid(m[0])]
            assert r[f"n_{kind}"] == len(own)
            found[kind] += len(own)
            spans += own
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r["spans"].split(",")[:len(spans)] == spans or not spans
    assert min(found[k] for k in PERSONAL) > 20


def test_odd_terms_and_long_logs(spark):
    """Revealing words full of pattern characters, and a log whose every line names a person."""
    odd = [r"C:\E(home", r"[a-", r"\Q$1*", "+?{2", "née|Zoé"]
    rows = [(i, f"{w} wrote from {k}x@mail.example today") for k, w in enumerate(odd) for i in range(4)]
    rows += [(50, "today wrote from " + "  ".join(odd) + ".")] + [(60 + i, "today I wrote from home") for i in range(30)]
    log = "\n".join(f"10:00:{i % 60:02} user{i} came from 10.1.{i // 250}.{i % 250}" for i in range(6000))
    rows += [(100 + i, log) for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(table).withColumn("clean", pii.sanitised_text()).select("doc.doc_id", "text", "clean", "terms", "ip").collect()
    for r in found:
        assert all(r["text"][s["start"]:s["end"]] == s["value"] for s in r["terms"] + r["ip"])
    got = {r["doc_id"]: r for r in found}
    assert {s["value"] for s in got[50]["terms"]} == set(odd[:4])
    assert len(got[100]["ip"]) == 6000 and len(got[100]["terms"]) > 6000
    assert got[100]["clean"].count("[IP]") == 6000 and "user" not in got[100]["clean"] and got[60]["clean"] == "today I wrote from home"


def test_secret_digests(spark, tables):
    folder, texts = tables
    for i, r in by_id(jobs.secret_spans(spark, folder)).items():
        spans = [s.split(":") for s in r["spans"].split(",") if s]
        base = [s for s in spans if s[0] != "format"]
        assert r["base_sha256"] == hashlib.sha256(",".join(map(":".join, base)).encode()).hexdigest()
        assert [sum(s[0] == k for s in base) for k in ("assign", "access", "hex")] == [r["n_assign"], r["n_access"], r["n_hex"]]
        assert r["n_hex"] == sum(len(m) >= 24 for m in re.findall("[0-9a-f]+", texts[i]))


def test_shards_languages_and_tokens_cover_every_document(spark, tables):
    folder, texts = tables
    shards = by_id(jobs.document_shards(spark, folder))
    for i, text in texts.items():
        assert (shards[i]["size"], shards[i]["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    languages = by_id(jobs.document_languages(spark, folder))
    assert {i for i, r in languages.items() if r["held_out"]} == {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", texts[i])) for i, r in languages.items())
    tokens = by_id(jobs.token_round_trip(spark, folder))
    assert {i: r["decoded_sha256"] for i, r in tokens.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_licence_digest(spark, tables):
    folder, texts = tables
    got = by_id(jobs.document_licenses(spark, folder))
    assert set(got) == set(texts) and all((r["n_base"], r["first_word"], r["labels"], r["score"]) == (0, None, "", 0) for r in got.values())


@pytest.mark.parametrize("name", ["near_duplicate_groups", "document_quality", "packed_sequences", "document_languages", "document_shards",
                                  "fingerprint_robustness", "personal_data_spans", "secret_spans", "token_round_trip", "document_licenses"])
def test_jobs_take_an_empty_table(spark, tables, name):
    assert getattr(jobs, name)(spark, f"{tables[0]}/none").count() == 0


def test_pipeline_stages_keep_the_columns_and_do_their_work(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, folder), "stage_test")
        assert left.columns == docs.columns, name
    kept = {r["doc_id"]: r for r in left.collect()}
    copies = [i for i, t in texts.items() if " ".join(t.split()) == " ".join(texts[15].split())]
    assert len(copies) == 3 and sum(i in kept for i in copies) == 1
    assert 50 < len(kept) < len(texts) and not any("ann@mail" in r["text"] or len(r["text"]) != r["n_chars"] for r in kept.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_pipeline_without_labels_and_without_documents(spark, tables):
    unlabelled = f"{tables[0]}/unlabelled"
    assert corpus_pipeline.run(spark, unlabelled).select("doc_id").distinct().count() > 50
    assert corpus_pipeline.run(spark, f"{tables[0]}/none").count() == 0
