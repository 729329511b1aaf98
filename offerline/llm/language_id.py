"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, found by a forward pass.  Pieces never cross words,
so each distinct word is summed once and a text adds up its words.  The piece
probabilities are fitted with expectation maximisation on labelled texts.

The most probable of the known languages can still be a poor one.  A text is
in none of them if its letters are less likely than halfway between the
language's labelled texts and the same letters in random order.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from offerline.llm.common import stored, whole_row

UNKNOWN = "und"
# Labelled texts the probabilities are fitted on, about; more are not needed.
FIT_TEXTS = 8_000
ROUNDS = 3
# Letters are weighed by this to keep products of probabilities near one.
SCALE = 16.0
# Longer runs of letters are scored in stretches of this length.
LONGEST_WORD = 48
REMEMBERED_WORDS = 500_000
# Words of random letters by which a language's limit is set.
RANDOM_WORDS = 2_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def letter_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces made of lower-case letters, ``▁`` standing for the start of a word."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()))
    return sorted({p for p in pieces if p.removeprefix("▁").isalpha() and p == p.lower()})


class Pieces:
    """Finds the vocabulary's pieces inside many words at once."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        lengths = np.array([len(p) for p in pieces], np.int64)
        hashes = self._hash_ends(self._codes(pieces, self.longest))[np.arange(len(pieces)), lengths]
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self.count = len(pieces)

    @staticmethod
    def _codes(words: list[str], width: int) -> np.ndarray:
        text = "".join(w.ljust(width, "\0") for w in words)
        return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def _hash_ends(codes: np.ndarray) -> np.ndarray:
        """Polynomial hash of each word up to every position (first column: nothing)."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * MULTIPLIER + codes[:, i] + np.uint64(1)
        return out

    def ending_at(self, words: list[str], width: int) -> Iterator[tuple[int, list[tuple[int, np.ndarray]]]]:
        """Per end position: (length, piece index per word or ``count`` where there is none)."""
        ends = self._hash_ends(self._codes(words, width))
        powers = [np.uint64(1)]
        with np.errstate(over="ignore"):
            for _ in range(self.longest):
                powers.append(powers[-1] * MULTIPLIER)
        for end in range(1, width + 1):
            found = []
            for length in range(1, min(end, self.longest) + 1):
                wanted = ends[:, end] - ends[:, end - length] * powers[length]
                at = np.minimum(np.searchsorted(self._hashes, wanted), self.count - 1)
                hit = self._hashes[at] == wanted
                if length == 1 or hit.any():
                    found.append((length, np.where(hit, self._order[at], self.count)))
            yield end, found


def _forward(pieces: Pieces, words: list[str], weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Scaled probability of each prefix of each word, per language, and the pieces found.

    ``weights`` has a row per piece and a last row for a letter that is no piece.
    """
    width = max(map(len, words))
    alpha = np.zeros((width + 1, len(words), weights.shape[1]))
    alpha[0] = 1
    none = np.vstack([weights[:-1], np.zeros(weights.shape[1])])
    steps = []
    for end, found in pieces.ending_at(words, width):
        for length, index in found:
            alpha[end] += alpha[end - length] * (weights if length == 1 else none)[index] * SCALE**length
        steps.append(found)
    return alpha, steps


def _by_width(words: list[str], step: int = 20_000) -> Iterator[list[str]]:
    """Words in groups of similar length."""
    ordered = sorted(words, key=len)
    start = 0
    for at in range(1, len(ordered) + 1):
        if at == len(ordered) or at - start == step or len(ordered[at]) > len(ordered[start]) + 3:
            yield ordered[start:at]
            start = at


def word_scores(pieces: Pieces, words: list[str], weights: np.ndarray) -> dict[str, np.ndarray]:
    """Log-probability of each word per language, up to a constant for its length."""
    out = {}
    for group in _by_width(words):
        alpha, _ = _forward(pieces, group, weights)
        lengths = np.array([len(w) for w in group])
        out.update(zip(group, np.log(alpha[lengths, np.arange(len(group))])))
    return out


def expected_counts(pieces: Pieces, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, ``counts`` having a column per language."""
    total = np.zeros_like(weights)
    order = {w: i for i, w in enumerate(words)}
    none = np.vstack([weights[:-1], np.zeros(weights.shape[1])])
    for group in _by_width(words):
        alpha, steps = _forward(pieces, group, weights)
        lengths, seen = np.array([len(w) for w in group]), counts[[order[w] for w in group]]
        beta = np.zeros_like(alpha)
        beta[lengths, np.arange(len(group))] = 1
        share = seen / alpha[lengths, np.arange(len(group))]
        for end in range(len(steps), 0, -1):
            for length, index in steps[end - 1]:
                weight = (weights if length == 1 else none)[index] * SCALE**length
                np.add.at(total, index, alpha[end - length] * weight * beta[end] * share)
                beta[end - length] += weight * beta[end]
    return total


def letter_words(text: str) -> list[str]:
    """Runs of letters, lower-cased, each with the mark of a word's start."""
    runs = _letters()(text.lower())
    return [
        "▁" + run[at:at + LONGEST_WORD] for run in runs for at in range(0, len(run), LONGEST_WORD)
    ] if any(len(r) > LONGEST_WORD for r in runs) else ["▁" + r for r in runs]


@cache
def _letters():
    import regex

    return regex.compile(r"\p{L}+").findall


@cache
def _pieces(model_path: str) -> Pieces:
    return Pieces(letter_pieces(model_path))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language and how common each language is.

    ``limits``, if given, has the least mean log-probability of a letter with
    which a text still counts as written in the language.
    """

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    model_path: str
    limits: np.ndarray | None = None


def _letter_limits(counted: DataFrame, languages: list[str], weights: np.ndarray, model_path: str) -> np.ndarray:
    """Per language, halfway between the mean log-probability of a letter in its words and in random ones.

    Random words have the language's word lengths and letter frequencies.
    """
    known = counted.sparkSession.sparkContext.broadcast(weights)
    place = {lang: i for i, lang in enumerate(languages)}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pieces(model_path)
        for batch in batches:
            words, langs = batch.column("word").to_pylist(), batch.column("lang").to_pylist()
            scores = word_scores(own, list(set(words)), known.value)
            total = np.zeros(len(languages))
            for word, lang, n in zip(words, langs, batch.column("count").to_pylist()):
                total[place[lang]] += n * scores[word][place[lang]]
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(total)], names=["lang", "total"])

    summed = counted.mapInArrow(add_up, "lang string, total double").groupBy("lang").agg(F.sum("total").alias("total"))
    totals = {r["lang"]: r["total"] for r in summed.collect()}
    known.unpersist()
    lengths, letters = [([], []) for _ in languages], [([], []) for _ in languages]
    for r in counted.groupBy("lang", F.length("word").alias("n")).agg(F.sum("count").alias("seen")).orderBy("lang", "n").collect():
        lengths[place[r["lang"]]][0].append(r["n"])
        lengths[place[r["lang"]]][1].append(r["seen"])
    single = counted.select("lang", "count", F.explode(F.split(F.expr("substring(word, 2)"), "")).alias("letter"))
    for r in single.groupBy("lang", "letter").agg(F.sum("count").alias("seen")).orderBy("lang", "letter").collect():
        letters[place[r["lang"]]][0].append(r["letter"])
        letters[place[r["lang"]]][1].append(r["seen"])
    limits, rng = np.zeros(len(languages)), random.Random(0)
    for lang, i in place.items():
        drawn = ["▁" + "".join(rng.choices(*letters[i], k=n - 1)) for n in rng.choices(*lengths[i], k=RANDOM_WORDS)]
        scores = word_scores(_pieces(model_path), drawn, weights)
        disorder = sum(scores[w][i] for w in drawn) / sum(map(len, drawn))
        limits[i] = (totals[lang] / sum(n * seen for n, seen in zip(*lengths[i])) + disorder) / 2
    return limits


def fit_languages(
    labelled: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    fit_texts: int = FIT_TEXTS,
    with_limits: bool = False,
) -> LanguageModel:
    """Fit piece probabilities on about ``fit_texts`` labelled texts, chosen by a hash of their id.

    Word counts per language are gathered by Spark, and each round of
    expectation maximisation sums expected piece counts in Spark too; what
    reaches the driver is one row per piece and language.  ``with_limits`` also
    sets the limits below which a text is in none of the languages.
    """
    rows = labelled.select(
        F.col(f"`{id_column}`").alias("key"), F.col(f"`{text_column}`").alias("text"),
        F.col(f"`{lang_column}`").alias("lang"),
    ).where("lang is not null and text is not null")
    share = min(1.0, fit_texts / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found = letter_words(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array([lang] * len(found), pa.string())], names=["word", "lang"]
                )

    counted = stored(
        chosen.select("text", "lang").mapInArrow(split, "word string, lang string").groupBy("word", "lang").count(),
        "language_words",
    )
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    languages = sorted(totals)
    pieces = _pieces(model_path)
    weights = np.full((pieces.count + 1, max(1, len(languages))), 1.0 / (pieces.count + 1))
    place = {lang: i for i, lang in enumerate(languages)}
    for _ in range(ROUNDS if languages else 0):
        known = counted.sparkSession.sparkContext.broadcast(weights)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = _pieces(model_path)
            for batch in batches:
                words = batch.column("word").to_pylist()
                distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
                counts = np.zeros((len(distinct), len(languages)))
                for word, lang, n in zip(words, batch.column("lang").to_pylist(), batch.column("count").to_pylist()):
                    counts[distinct[word], place[lang]] += n
                total = expected_counts(own, list(distinct), counts, known.value)
                piece, lang = np.nonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])],
                    names=["piece", "lang", "n"],
                )

        expected = counted.mapInArrow(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        found = np.full_like(weights, 0.01)
        for row in expected.toLocalIterator():
            found[row["piece"], row["lang"]] += row["n"]
        weights = found / found.sum(axis=0)
        known.unpersist()
    prior = np.array([totals[x] for x in languages], float)
    limits = _letter_limits(counted, languages, weights, model_path) if with_limits and languages else None
    return LanguageModel(languages, weights, np.log(prior / prior.sum()) if languages else prior, model_path, limits)


class Scorer:
    """Scores texts with a model, remembering the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self._pieces = model, _pieces(model.model_path)
        self._forget()

    def _forget(self) -> None:
        self._at: dict[str, int] = {}
        self._table = np.zeros((0, len(self.model.languages)))

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability for each text."""
        split = [letter_words(t) if t else [] for t in texts]
        if not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        new = set(chain.from_iterable(split)).difference(self._at)
        if len(self._at) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = set(chain.from_iterable(split))
        if new:
            scores = word_scores(self._pieces, list(new), self.model.weights)
            self._at.update(zip(scores, range(len(self._at), len(self._at) + len(scores))))
            self._table = np.concatenate([self._table, np.array(list(scores.values()))])
        out = []
        for words in split:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            at = np.fromiter(map(self._at.__getitem__, words), np.int64, len(words))
            likelihood = self._table[at].sum(axis=0)
            total = likelihood + self.model.prior
            best = int(total.argmax())
            if self.model.limits is not None and likelihood[best] < self.model.limits[best] * sum(map(len, words)):
                out.append((UNKNOWN, 0.0))
                continue
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


_SCORERS: list[Scorer] = []


def _scorer(model: LanguageModel) -> Scorer:
    """The task's scorer for ``model``; a reused worker keeps what it has learned of the words."""
    if not _SCORERS or _SCORERS[0].model is not model:
        _SCORERS[:] = [Scorer(model)]
    return _SCORERS[0]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", carry: list[Column] | None = None
) -> DataFrame:
    """Columns ``carry`` (default: the whole row as ``doc``), ``lang_pred`` and ``score`` for every text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has seen no labelled one, and a text below the limits of
    a model that has them.  Repeated rows score alike.
    """
    kept = carry or [whole_row(docs).alias("doc")]
    rows = docs.select(*kept, F.col(f"`{text_column}`").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = rows.columns[:-1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(shared.value)
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 1024):
                found += scorer.score(batch.column("_text").slice(at, 1024).to_pylist())
            columns = [batch.column(n) for n in names]
            columns += [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    schema = StructType([*rows.schema.fields[:-1], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(judge, schema)
