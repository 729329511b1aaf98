"""SimHash near-duplicates: fingerprints of word shingles, linked by a trie self-join.

All fingerprints form a binary trie.  Pairs of its nodes are walked down
together, adding up the bits in which they differ; a pair is dropped as soon
as it has used up the error budget.  Of two fingerprints at most ``k`` bits
apart, one half differs in at most ``k / 2`` bits, so two tries, each with
another half first, can be strict in their upper levels.

Spark deals out the pairs of the tries' upper nodes; each task walks the
subtrees below its pair, and reports only which fingerprints hang together,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import stored
from offerline.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints below one upper node of the trie, about, and the least depth of these nodes.
SUBTREE = 1 << 16
LEAST_DEPTH = 4
# Node pairs walked at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes; 0 without words."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    bounds = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in bounds], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Id as ``key`` and fingerprint ``fp`` (signed 64-bit) of every text; a null text has no words."""
    rows = docs.select(F.col(f"`{id_column}`").alias("key"), F.col(f"`{text_column}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")]
            signed = np.array(found, np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(signed)], names=["key", "fp"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fp long")


class Groups:
    """Which of ``n`` items hang together; ``root[i]`` is the smallest item of i's group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up


def walk_trie(prints: np.ndarray, depth: int, max_bits: int, lead_bits: int, across: int | None = None) -> Groups:
    """Link the sorted fingerprints that differ in at most ``max_bits``, and ``lead_bits`` in the upper half.

    All share their first ``depth`` bits, or, with ``across``, those before
    that index share theirs and those from it on share others; then only pairs
    across are asked for.  A node is a range of ``prints``.  Pairs of subtrees
    that already hang together as a whole are dropped as well.
    """
    groups = Groups(len(prints))
    near = np.arange(len(prints) - 1)
    near = near[np.bitwise_count(prints[near] ^ prints[near + 1]) <= max_bits]
    groups.link(near, near + 1)
    n = len(prints)
    if across is None:
        start = np.array([[0, n, 0, n, 0]])
    else:
        upper = (prints[0] ^ prints[-1]) >> np.uint64(64 - depth)
        start = np.array([[0, across, across, n, int(np.bitwise_count(upper))]])
    todo = [(depth, start)]
    while todo:
        level, pairs = todo.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            todo += [(level, part) for part in np.array_split(pairs, 2)]
            continue
        a, b, c, d, errors = pairs.T
        leaf = (b - a == 1) & (d - c == 1)
        i, j = a[leaf], c[leaf]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        groups.link(i[close], j[close])
        a, b, c, d, errors = pairs[~leaf].T
        if not len(a):
            continue
        # A subtree is one group as a whole if no item in it has another root than the first.
        changes = np.concatenate([[0], np.cumsum(groups.root[1:] != groups.root[:-1])])
        joined = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (groups.root[a] == groups.root[c])
        a, b, c, d, errors = (x[~joined] for x in (a, b, c, d, errors))
        if not len(a) or level == 64:
            continue
        bit = np.uint64(1 << (63 - level))
        low = np.uint64((1 << (64 - level)) - 1)
        middle = lambda x, y: np.clip(np.searchsorted(prints, (prints[x] & ~low) | bit), x, y)
        p, q = middle(a, b), middle(c, d)
        same = a == c
        children = np.concatenate([
            np.stack([a, p, c, q, errors], 1), np.stack([p, b, q, d, errors], 1),
            np.stack([a, p, q, d, errors + 1], 1), np.stack([p, b, c, q, errors + 1], 1)[~same],
        ])
        budget = lead_bits if level < 32 else max_bits
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        single = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
        todo.append((level + 1, children[alive & ~single]))
    return groups


def _masks(depth: int, most: int) -> list[int]:
    """All ``depth``-bit numbers with at most ``most`` bits set."""
    return [m for m in range(1 << depth) if m.bit_count() <= most]


def _trie_links(nodes: DataFrame, depth: int, max_bits: int, lead_bits: int, turned: bool) -> DataFrame:
    """Links (a, b) between the nodes (fp, node) whose fingerprints are close, enough to connect them."""
    fp = F.col("fp")
    if turned:
        fp = F.shiftleft(fp, 32).bitwiseOR(F.shiftrightunsigned(fp, 32))
    top = F.shiftrightunsigned("fp", 64 - depth).cast("int")
    dealt = (
        nodes.select(fp.alias("fp"), "node")
        .select("fp", "node", top.alias("top"), F.explode(F.array(*map(F.lit, _masks(depth, lead_bits)))).alias("mask"))
        .withColumn("other", F.col("top").bitwiseXOR(F.col("mask")))
        .select("fp", "node", F.least("top", "other").alias("low"), F.greatest("top", "other").alias("high"))
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["fp"].to_numpy().astype(np.uint64)
        order = np.argsort(prints)
        prints, ids = prints[order], group["node"].to_numpy()[order]
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        across = None
        if low != high:
            across = int(np.searchsorted(prints, np.uint64(high << (64 - depth))))
        if across in (0, len(prints)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = walk_trie(prints, depth, max_bits, lead_bits, across).root
        other = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ids[other], "b": ids[root[other]]})

    return dealt.groupBy("low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Id (an integer), ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints at most ``max_bits`` apart are linked; a component has the
    smallest id that links reach.  A null or wordless text has fingerprint
    zero and is linked like any other.  A row without an id belongs to the
    component of the rows with its fingerprint, if any has an id.  Repeated rows come back as often as they occur.  Other columns are
    not read.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = stored(
        prints.where("key is not null").groupBy("fp").agg(F.min("key").cast("long").alias("node")), "fingerprints"
    )
    depth = min(16, max(LEAST_DEPTH, math.ceil(math.log2(max(1, nodes.count()) / SUBTREE))))
    # With more than half the budget spent in one half, the other half has less than half of it.
    half = max_bits // 2
    links = _trie_links(nodes, depth, max_bits, half, False)
    if max_bits:
        links = links.union(_trie_links(nodes, depth, max_bits, max_bits - half - 1, True))
    named = nodes.join(components(links), "node", "left")
    named = named.select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        F.col("key").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
