"""Byte-level BPE: texts to token ids and back, by a public rank file.

A text is split by a pattern; within each match the pair of neighbouring
tokens with the lowest rank is merged, the leftmost first, until no pair has
a rank.  A segment tree over the byte positions keeps the leftmost lowest
pair at its root, so a merge costs three logarithmic updates and even a very
long match takes near linear time.  Many matches are merged side by side: row
``r`` of each array is the tree of match ``r``.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct matches a task remembers.
REMEMBERED = 1_000_000
NO_PAIR = np.iinfo(np.int64).max
# Positions merged side by side, which bounds a task's memory.
CELLS = 4_000_000


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import regex

        self._split = regex.compile(pattern).findall
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        size = max(self.ranks.values()) + 1
        self.token_bytes = [b""] * size
        for token, rank in self.ranks.items():
            self.token_bytes[rank] = token
        self._names = [str(i) for i in range(size)]
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._known: dict[str, tuple[int, ...]] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; NO_PAIR where they don't merge or one is missing (-1)."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        found = (self._pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self._pair_ranks[at], NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Ids of ``pieces``, each at most ``width`` (a power of two) bytes long."""
        n, shift = len(pieces), width.bit_length()
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        lengths = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # One column more on the right stands for "no neighbour".
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(place < lengths[:, None], self._byte_ids[data], -1)
        after = np.tile(np.minimum(place + 1, width), (n, 1))
        before = np.tile(np.where(place > 0, place - 1, width), (n, 1))
        before = np.concatenate([before, np.full((n, 1), width)], axis=1)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == NO_PAIR, NO_PAIR, (np.minimum(rank, 1 << 40) << shift) | at)

        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = leaf(self._pair_rank(ids[:, :width], ids[:, 1:]), place)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            left = best & ((1 << shift) - 1)
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            ids[rows, left] = best >> shift
            ids[rows, right] = -1
            after[rows, left] = following
            before[rows, following] = left
            tree[rows, width + right] = NO_PAIR
            tree[rows, width + left] = leaf(self._pair_rank(ids[rows, left], ids[rows, following]), left)
            has = np.flatnonzero(previous < width)
            some, first = rows[has], previous[has]
            tree[some, width + first] = leaf(self._pair_rank(ids[some, first], ids[some, left[has]]), first)
            for changed, nodes in ((rows, width + right), (rows, width + left), (some, width + first)):
                while len(nodes) and nodes[0] > 1:
                    nodes = nodes >> 1
                    tree[changed, nodes] = np.minimum(tree[changed, 2 * nodes], tree[changed, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NO_PAIR]
        live = ids[:, :width] >= 0
        ends = np.cumsum(live.sum(axis=1)).tolist()
        flat = ids[:, :width][live].tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self._known[piece] = (rank,)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for width, group in by_width.items():
            step = max(1, CELLS // width)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self._known.update(zip((p for p, _ in part), self._merge([d for _, d in part], width)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, special tokens being ordinary text."""
        split = [self._split(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set(chain.from_iterable(split))
        self._learn(new)
        return [list(chain.from_iterable(map(self._known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def joined(self, ids: list[int]) -> str:
        """The ids in decimal, with one space between."""
        return " ".join(map(self._names.__getitem__, ids))


@cache
def _codec(path: str, pattern: str) -> ByteBpe:
    with open(path, "rb") as file:
        return ByteBpe(file.read(), pattern)


def _per_text(df: DataFrame, column: str, fields: str, types: list[pa.DataType], make) -> DataFrame:
    """Replace ``df`` (key, ``column``) by key and the columns ``make`` gives for a list of values."""
    kind = df.schema["key"].dataType.simpleString()
    names = ["key", *(f.split()[0] for f in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                made = zip(*make(part.column(column).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(values, t) for values, t in zip(made, types))], names=names
                )

    return df.mapInArrow(run, f"key {kind}, {fields}")


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Id and token ``ids`` of every text.

    One output row per input row; a null or empty text has no ids.  Other
    columns are not read.
    """
    texts = docs.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    )
    make = lambda values: [(ids,) for ids in _codec(rank_file, pattern).encode(values)]
    return _per_text(texts, "text", "ids array<int>", [pa.list_(pa.int32())], make).withColumnRenamed("key", id_column)


def decode_ids(encoded: DataFrame, rank_file: str, id_column: str = "doc_id", ids_column: str = "ids",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Id and decoded bytes (``data``) of every list of token ids; null ids give no bytes."""
    lists = encoded.select(F.col(f"`{id_column}`").alias("key"), F.col(f"`{ids_column}`").alias("ids"))
    make = lambda values: [(_codec(rank_file, pattern).decode(ids or []),) for ids in values]
    return _per_text(lists, "ids", "data binary", [pa.binary()], make).withColumnRenamed("key", id_column)


def token_digests(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Id, ``n_tokens``, SHA-256 of the ids in decimal and SHA-256 of the bytes they decode to.

    Encodes and decodes within one task, so token ids never leave it.  Nulls
    as in :func:`encode_texts`.
    """
    texts = docs.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    )

    def make(values: list[str]) -> list[tuple]:
        codec = _codec(rank_file, pattern)
        return [
            (len(ids), hashlib.sha256(codec.joined(ids).encode()).hexdigest(),
             hashlib.sha256(codec.decode(ids)).hexdigest())
            for ids in codec.encode(values)
        ]

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _per_text(texts, "text", fields, [pa.int64(), pa.string(), pa.string()], make).withColumnRenamed("key", id_column)
