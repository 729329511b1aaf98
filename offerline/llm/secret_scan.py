"""Scan texts for secrets: known forms, and whatever is built like a known credential.

The known forms are found by patterns.  Their values are labelled examples
from which a probabilistic automaton is inferred: the examples make a prefix
tree, and states whose continuations do not differ statistically are merged
until none can be.  A second automaton is inferred from ordinary tokens.  A
token that the first one finds far more likely than the second is reported
too, whatever stands around it.  All tokens are scored, with and without digits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE, SHORTEST_ACCESS = 6, 20
# Whatever may be a credential: tokens from the shortest labelled value up.
TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST_VALUE},}}")
# Labelled credentials and ordinary tokens an automaton is inferred from, at most.  Ordinary tokens are of many more
# kinds, and a kind that is not among them looks odd.
FIT_TOKENS, FIT_ORDINARY = 3_000, 20_000
# How sure a merge must be that two states differ, as an error probability.
MERGE_ALPHA = 0.05
# Bits per character by which a credential must be likelier than an ordinary token, and bits in all: the fewer
# characters, the clearer each must speak.
MIN_BITS, MIN_TOTAL_BITS = 0.5, 12
# Share of every step's probability that does not depend on the state.
ANYWHERE = 0.1
# Verdicts that a task remembers by the tokens' classes of characters.
REMEMBERED = 1_000_000


def known_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the known forms, leftmost and non-overlapping within a kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= SHORTEST_VALUE:
                found.append((m.start(), m.end(), "assign", m[2]))
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def tokens_apart(text: str, secrets: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str]]:
    """(start, end, token) of every token that touches none of the known secrets."""
    found, known = [], 0
    by_end = sorted((s[1], s[0]) for s in secrets)
    for m in TOKEN.finditer(text):
        while known < len(by_end) and by_end[known][0] <= m.start():
            known += 1
        if not any(start < m.end() for _, start in by_end[known:]):
            found.append((m.start(), m.end(), m[0]))
    return found


def char_class(char: str) -> str:
    """Digits, hex letters and other letters by case; any other character is its own class."""
    if "0" <= char <= "9":
        return "0"
    if "a" <= char <= "z":
        return "a" if char <= "f" else "g"
    if "A" <= char <= "Z":
        return "A" if char <= "F" else "G"
    return char


CLASS_SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}
CLASSES = str.maketrans({chr(i): char_class(chr(i)) for i in range(128)})


class Automaton:
    """A probabilistic automaton over character classes, inferred by state merging.

    ``passes[q]`` counts the examples that reach state ``q``, ``ends[q]`` those
    that stop there, ``next[q]`` maps a class to (target state, count).
    """

    def __init__(self, examples: list[str], alpha: float = MERGE_ALPHA):
        self.passes, self.ends, self.next = [0], [0], [{}]
        steps = Counter()
        for example in examples:
            self._insert(example.translate(CLASSES))
            steps.update([*example.translate(CLASSES), ""])
        # How often each class, or the end (""), is the next step anywhere.
        self.rarest = 1 / (steps.total() + 1)
        self.shares = {c: n / steps.total() for c, n in steps.items()}
        self._alpha = math.sqrt(0.5 * math.log(2 / alpha))
        self._infer()

    def _insert(self, classes: str) -> None:
        state = 0
        self.passes[0] += 1
        for c in classes:
            if c not in self.next[state]:
                self.next[state][c] = [len(self.next), 0]
                self.passes.append(0)
                self.ends.append(0)
                self.next.append({})
            edge = self.next[state][c]
            edge[1] += 1
            state = edge[0]
            self.passes[state] += 1
        self.ends[state] += 1

    def _differ(self, k1: int, n1: int, k2: int, n2: int) -> bool:
        """Hoeffding's bound: are two observed shares too far apart to be equal?"""
        return abs(k1 / n1 - k2 / n2) > self._alpha * (n1**-0.5 + n2**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        """Do the continuations of two states agree all the way down?"""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passes[a], self.passes[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                left, right = self.next[a].get(c), self.next[b].get(c)
                if self._differ(left[1] if left else 0, n, right[1] if right else 0, m):
                    return False
                if left and right and left[0] != right[0]:
                    todo.append((left[0], right[0]))
        return True

    def _fold(self, target: int, source: int) -> None:
        """Add the tree below ``source`` to the states reached from ``target``."""
        todo = [(target, source)]
        while todo:
            target, source = todo.pop()
            self.passes[target] += self.passes[source]
            self.ends[target] += self.ends[source]
            for c, (state, count) in self.next[source].items():
                if c in self.next[target]:
                    self.next[target][c][1] += count
                    todo.append((self.next[target][c][0], state))
                else:
                    self.next[target][c] = [state, count]

    def _infer(self) -> None:
        """Take states breadth first; merge each into a settled one it is compatible with, else settle it."""
        settled = [0]
        while True:
            fringe = sorted({edge[0] for q in settled for edge in self.next[q].values()} - set(settled))
            if not fringe:
                return
            blue = max(fringe, key=lambda q: self.passes[q])
            red = next((q for q in settled if self._compatible(q, blue)), None)
            if red is None:
                settled.append(blue)
                continue
            for q in settled:
                for edge in self.next[q].values():
                    if edge[0] == blue:
                        edge[0] = red
            self._fold(red, blue)

    def bits(self, token: str) -> float:
        """Log2 probability of ``token``.

        A small share of every step goes to how often its class occurs anywhere,
        so a token with one unusual turn is judged by its other characters.
        """
        state, total = 0, 0.0
        for c in token.translate(CLASSES):
            edge = self.next[state].get(c)
            seen = edge[1] / self.passes[state] if edge else 0.0
            total += math.log2((1 - ANYWHERE) * seen + ANYWHERE * self.shares.get(c, self.rarest)) - math.log2(CLASS_SIZES.get(c, 1))
            state = edge[0] if edge else 0
        ending = self.ends[state] / max(1, self.passes[state])
        return total + math.log2((1 - ANYWHERE) * ending + ANYWHERE * self.shares.get("", self.rarest))


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())])
SPAN_DDL = "array<struct<start:int,end:int,kind:string,value:string>>"


class FewestHashes:
    """Keeps the ``n`` distinct values with the smallest checksums of all that are added."""

    def __init__(self, n: int):
        self.n, self.limit, self.kept = n, 1 << 32, {}

    def add(self, values: Iterable[str]) -> None:
        for value in values:
            mark = crc32(value.encode())
            if mark < self.limit:
                self.kept[value] = mark
        if len(self.kept) > 4 * self.n:
            self.trim()

    def trim(self) -> dict[str, int]:
        if len(self.kept) > self.n:
            self.kept = dict(sorted(self.kept.items(), key=lambda kept: (kept[1], kept[0]))[:self.n])
            self.limit = max(self.kept.values(), default=0) + 1
        return self.kept


def sample_tokens(rows: DataFrame, n_known: int, n_ordinary: int) -> tuple[list[str], list[str]]:
    """Distinct values of known secrets and other tokens, at most so many, drawn by hash from all whole texts."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled, ordinary = FewestHashes(n_known), FewestHashes(n_ordinary)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                secrets = known_secrets(text)
                labelled.add({s[3] for s in secrets})
                ordinary.add({t[2] for t in tokens_apart(text, secrets)} if secrets else set(TOKEN.findall(text)))
        for sample, known in ((labelled, True), (ordinary, False)):
            kept = sample.trim()
            yield pa.RecordBatch.from_arrays(
                [pa.array([known] * len(kept), pa.bool_()), pa.array(list(kept), pa.string()), pa.array(kept.values(), pa.int64())],
                names=["known", "value", "mark"],
            )

    drawn = stored(rows.select("text").mapInArrow(draw, "known boolean, value string, mark long").distinct(), "secret_samples")

    def chosen(known: bool, n: int) -> list:
        rows = drawn.where(F.col("known") == known)
        share = 1.5 * n / max(1, rows.count())
        if share < 1:  # leave out what cannot be among the first, so that no task sends many rows to the driver
            rows = rows.where(F.col("mark") <= rows.agg(F.percentile_approx("mark", share)).first()[0])
        return rows.orderBy("mark", "value").limit(n).collect()

    labelled = {r["value"]: None for r in chosen(True, n_known)}
    return list(labelled), [r["value"] for r in chosen(False, n_ordinary) if r["value"] not in labelled]


class FormatJudge:
    """Tells tokens that are built like credentials from ordinary ones."""

    def __init__(self, labelled: list[str], ordinary: list[str], min_bits: float):
        self.credentials, self.background = Automaton(labelled), Automaton(ordinary)
        self.min_bits, self.verdicts = min_bits, {}

    def is_credential(self, token: str) -> bool:
        built = token.translate(CLASSES)
        if built not in self.verdicts:
            if len(self.verdicts) >= REMEMBERED:
                self.verdicts.clear()
            gain = self.credentials.bits(token) - self.background.bits(token)
            self.verdicts[built] = gain >= max(self.min_bits * len(token), MIN_TOTAL_BITS)
        return self.verdicts[built]

    def find(self, text: str, secrets: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
        """(start, end, kind, value) of the tokens apart from ``secrets`` that are built like credentials."""
        if not any(map(self.is_credential, set(TOKEN.findall(text)))):
            return []
        return [(start, end, "format", t) for start, end, t in tokens_apart(text, secrets) if self.is_credential(t)]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 fit_tokens: int = FIT_TOKENS, fit_ordinary: int = FIT_ORDINARY, min_bits: float = MIN_BITS) -> DataFrame:
    """Id and ``secrets`` (start, end, kind, value; ends exclusive, in characters) of every text.

    Kinds: ``assign``, ``access`` and ``hex`` are the known forms, ``format``
    is a token built like them; every token of ``SHORTEST_VALUE`` characters or
    more is scored.  Sorted by start, then kind.  A null or empty text has none;
    repeated rows get the same spans; other columns are not read.  The automata
    are inferred from at most ``fit_tokens`` distinct credentials and
    ``fit_ordinary`` other tokens, drawn from all texts; without a credential no
    ``format`` is reported.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    )
    kind = rows.schema["key"].dataType.simpleString()
    labelled, ordinary = sample_tokens(rows, fit_tokens, fit_ordinary)
    judge = FormatJudge(labelled, ordinary, min_bits) if labelled else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                found = known_secrets(text)
                found = sorted(found + (judge.find(text, found) if judge else []), key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([dict(start=s, end=e, kind=k, value=v) for s, e, k, v in found])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(out, pa.list_(SPAN))], names=["key", "secrets"])

    return rows.mapInArrow(scan, f"key {kind}, secrets {SPAN_DDL}").withColumnRenamed("key", id_column)
