"""Pack tokenised examples into training sequences of a fixed length.

Vector bin packing: a sequence has limits on tokens, on segments (pieces of
examples) and on loss-bearing tokens.  An open sequence takes, among the
waiting pieces that fit all limits, the one whose needs have the largest dot
product with the room that is left, so a scarce resource counts for more.
When no whole piece fits, the longest one is cut to close the gap.

Each task tokenises and packs its own rows in one pass: nothing is shuffled
and only a bounded pool of pieces is held at a time.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 1
# Pieces that wait in a task for a place.
POOL_PIECES = 4096
# Gaps shorter than this are padded: fragments of a few tokens teach nothing.
SHORTEST_CUT = 16
# Stands for the needs of a piece that is placed.
PLACED = 1e9
# Distinct words a task's tokeniser remembers.
REMEMBERED_WORDS = 1_000_000
# Words of these letters only are in composed form, and their lower case is the same everywhere.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-þ]+").fullmatch
# Byte-level vocabularies write a byte that is no printable Latin-1 sign as a later one: the first such byte as U+0100.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + n for n, b in enumerate(b for b in range(256) if b not in PRINTED)}
TAIL = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit bytes, for tokenisers that drop white space.

    Such a tokeniser treats words between white space apart, so every distinct
    word is tokenised once and then looked up.
    """

    def __init__(self, path: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Added tokens are found by their exact text; a word that holds one is left to the tokeniser.
        self._added = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids: dict[bytes, bytes] = {}

    def _special(self, lowered: str) -> bool:
        """Whether a text in lower case may hold an added token."""
        return any(token in lowered for token in self._added)

    def _learn(self, words: list[bytes]) -> None:
        # A word of Latin letters needs none of the tokeniser's preparation, only its merges of bytes.
        merge, texts, rest = self._tokenizer.model.tokenize, [], []
        for word in words:
            text = word.decode()
            if word.isalpha():
                found = merge(text.lower())
            elif LATIN(text):
                found = merge(text.lower().encode().decode("latin-1").translate(BYTE_SIGNS))
            else:
                rest.append(word)
                texts.append(text)
                continue
            self._ids[word] = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        for word, found in zip(rest, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self._ids[word] = np.asarray(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        # The tokeniser lower-cases anyway; doing it here first, where that is safe, leaves fewer words.
        lowered = [t.lower() for t in texts]
        special = [self._special(low) for low in lowered]
        careful = any(special)
        split = [(t if odd or not t.isascii() else low).encode().split() for t, low, odd in zip(texts, lowered, special)]
        new = set(chain.from_iterable(split)).difference(self._ids)
        if len(self._ids) + len(new) > REMEMBERED_WORDS:
            self._ids.clear()
            new = set(chain.from_iterable(split))
        # "word," is "word" and ",": most words that end a clause are known without it.
        ends = {}
        for word in new:
            core = word.rstrip(TAIL)
            if core and core != word and core[-1:].isalpha() and not (careful and self._special(word.decode().lower())):
                ends[word] = core
        parts = set(chain.from_iterable((core, word[len(core):]) for word, core in ends.items()))
        self._learn([w for w in (new - ends.keys()) | parts if w not in self._ids])
        for word, core in ends.items():
            self._ids[word] = self._ids[core] + self._ids[word[len(core):]]
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of an example; its first ``prompt`` tokens bear no loss."""

    key: object
    ids: bytes
    start: int
    length: int
    total: int
    prompt: int

    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.key, self.ids, self.start, length, self.total, self.prompt)
        tail = Piece(self.key, self.ids, self.start + length, self.length - length, self.total, self.prompt)
        return head, tail


class Packer:
    """Fills sequences from a pool of pieces; ``done`` holds the filled ones."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pool: list[Piece] = []
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        while piece.length > self.limits.tokens:
            head, piece = piece.cut(self.limits.tokens)
            self._place(head)
        self._place(piece)

    def _place(self, piece: Piece) -> None:
        if piece.length == self.limits.tokens and piece.loss() <= self.limits.loss_tokens:
            self.done.append([piece])
            return
        self.pool.append(piece)

    def pack(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` pieces wait."""
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        needs = np.array([[p.length for p in self.pool], [1] * len(self.pool), [p.loss() for p in self.pool]], float) / room[:, None]
        waiting = len(self.pool)
        while waiting > leave:
            left, sequence = np.ones(3), []
            while True:
                worth = left @ needs
                worth[(needs > left[:, None] + 1e-9).any(axis=0)] = -1
                best = int(worth.argmax()) if len(worth) else 0
                if worth[best] <= 0:
                    break
                sequence.append(self.pool[best])
                left = left - needs[:, best]
                needs[:, best] = PLACED
                waiting -= 1
                if waiting == 0:
                    break
            gap = round(min(left[0] * room[0], left[2] * room[2]))
            longest = int(np.where(needs[0] == PLACED, -1, needs[0]).argmax())
            # Neither part of a piece that is cut to fill a gap may be a mere fragment.
            part = min(gap, self.pool[longest].length - SHORTEST_CUT) if sequence else max(1, gap)
            if waiting and (not sequence or part >= SHORTEST_CUT and left[1] * room[1] > 0.5):
                head, tail = self.pool[longest].cut(part)
                sequence.append(head)
                self.pool[longest] = tail
                needs[:, longest] = np.array([tail.length, 1, tail.loss()]) / room
            self.done.append(sequence)
        self.pool = [p for p, need in zip(self.pool, needs[0]) if need != PLACED]


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    limits: Limits = Limits(),
    with_ids: bool = True,
) -> DataFrame:
    """Place every token of every example in a sequence; one row per piece.

    Columns: the id, ``start`` and ``length`` of the piece in its example,
    ``ids_crc32``, ``doc_tokens`` (tokens of the whole example, with the end
    id), ``sequence_id``, ``offset`` in the sequence, ``loss_tokens`` and,
    with ``with_ids``, the token ``ids``.

    A prompt comes before its text and bears no loss.  Null texts and prompts
    count as empty: such an example is its end id alone.  Repeated rows are
    packed as often as they occur.  Other columns are not read.  A sequence
    is padded up to ``limits.tokens`` by its reader, unless its length is a
    power of two.
    """
    prompt = F.col(f"`{prompt_column}`") if prompt_column else F.lit("")
    rows = examples.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
        F.coalesce(prompt, F.lit("")).alias("prompt"),
    )
    kind = rows.schema["key"].dataType.simpleString()
    end = np.asarray([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _tokenizer(tokenizer_path), Packer(limits)
        sequence_id = TaskContext.get().partitionId() << 33
        key_type = None

        def filled() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            out = []
            for sequence in packer.done:
                offset = 0
                for p in sequence:
                    ids = p.ids[4 * p.start:4 * (p.start + p.length)]
                    out.append((p.key, p.start, p.length, zlib.crc32(ids), p.total, sequence_id, offset, p.loss(),
                                ids if with_ids else None))
                    offset += p.length
                sequence_id += 1
            packer.done.clear()
            if out:
                types = [key_type] + [pa.int64()] * 7 + [pa.binary()]
                names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in batches:
            key_type = batch.schema.field("key").type
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts, prompts = (part.column(c).to_pylist() for c in ("text", "prompt"))
                for key, text, first in zip(part.column("key").to_pylist(), encoder.encode(texts), encoder.encode(prompts)):
                    ids = first + text + end
                    packer.add(Piece(key, ids, 0, len(ids) // 4, len(ids) // 4, len(first) // 4))
                if len(packer.pool) > POOL_PIECES:
                    packer.pack(POOL_PIECES // 2)
                yield from filled()
        packer.pack(0)
        yield from filled()

    packed = rows.mapInArrow(pack, (
        f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "loss_tokens long, ids binary"
    ))
    packed = packed.withColumnRenamed("key", id_column)
    return packed if with_ids else packed.drop("ids")
