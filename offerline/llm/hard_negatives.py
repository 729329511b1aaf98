"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Anchors are scored against all rows in blocks, as products of matrices of whole
numbers.  A first pass finds every anchor's positives, its best rows of the same
label.  A positive opens a window of scores; a second pass keeps, task by task,
the best rows of other labels in each window, since no others can be among the
first.  Positives and these rows then meet by a secondary sort: keyed by
(anchor, falling score, kind, id), they are dealt out by anchor and sorted
within each partition, so that a single pass over a partition opens a window at
each positive and hands out the negatives that follow.  No anchor's rows are
ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.llm.common import stored

# Components become whole numbers of so many parts of one.
PARTS = 256
# Anchors that are scored together; their vectors are sent to every executor.
BLOCK_ANCHORS = 20_000
# Scores that a task holds at a time.
BLOCK_SCORES = 4_000_000
POSITIVE, NEGATIVE = 0, 1
LINK = "anchor_id long, kind int, id long, score long"


class Vectors:
    """Ids, labels and whole-number vectors of some rows; shorter vectors are filled up with zeros."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, lengths: np.ndarray, values: np.ndarray, width: int = 0):
        self.ids, self.labels = ids, labels
        self.matrix = np.zeros((len(ids), max(width, int(lengths.max(initial=0)))))
        self.matrix[np.arange(self.matrix.shape[1]) < lengths[:, None]] = values

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int = 0) -> Vectors:
        lists = batch.column("vector")
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = np.diff(lists.offsets.to_numpy())
        return cls(batch.column("id").to_numpy(), batch.column("label").to_numpy(), lengths, lists.flatten().to_numpy(), width)

    def scores(self, others: Vectors) -> np.ndarray:
        """Inner products with ``others``, exact as long as they fit a long."""
        width = min(self.matrix.shape[1], others.matrix.shape[1])
        a, b = self.matrix[:, :width], others.matrix[:, :width]
        # Sums below 2 ** 53 are exact in doubles, whatever their order.
        largest = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
        if largest < 2.0**53:
            return (a @ b.T).astype(np.int64)
        return a.astype(np.int64) @ b.astype(np.int64).T


def whole_vectors(rows: DataFrame, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of every usable row, one per id; components are whole numbers of parts.

    Rows without an id, label or vector, and vectors with a missing or infinite
    component or one that is no number, are left out.  Of rows with equal ids
    the one with the smallest label and vector counts.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"), vector.alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    taken = taken.select("id", "label", F.transform("vector", lambda x: F.floor(x * PARTS).cast("double")).alias("vector"))
    return taken.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector")


def _links(anchors: Vectors, at: np.ndarray, kind: int, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.ids[at]), pa.array(np.full(len(at), kind, np.int32)), pa.array(ids), pa.array(scores)],
        names=["anchor_id", "kind", "id", "score"],
    )


def _first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[nth < k]


class BestInWindows:
    """The ``k`` best rows in each window of each anchor among the rows seen so far.

    ``highest`` and ``lowest`` bound the scores of a window, one row per anchor;
    ``alike`` says whether rows must share the anchor's label or must not.
    """

    def __init__(self, anchors: Vectors, highest: np.ndarray, lowest: np.ndarray, k: int, alike: bool):
        self.anchors, self.highest, self.k, self.alike = anchors, highest, k, alike
        # Nothing below the k-th best row of a window can still enter it.
        self.lowest = lowest.copy()
        self.windows = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.found = np.empty(0, np.int64)

    def add(self, rows: Vectors) -> None:
        step = max(1, BLOCK_SCORES // max(1, len(self.anchors.ids)))
        for at in range(0, len(rows.ids), step):
            part = Vectors.__new__(Vectors)
            part.ids, part.labels, part.matrix = (x[at:at + step] for x in (rows.ids, rows.labels, rows.matrix))
            self._add(part)

    def _add(self, rows: Vectors) -> None:
        scores = self.anchors.scores(rows)
        fits = (self.anchors.labels[:, None] == rows.labels) == self.alike
        fits &= (scores >= self.lowest.min(1)[:, None]) & (scores <= self.highest.max(1)[:, None])
        fits &= self.anchors.ids[:, None] != rows.ids
        anchor, row = fits.nonzero()
        score = scores[anchor, row]
        for w in range(self.highest.shape[1]):
            inside = (score >= self.lowest[anchor, w]) & (score <= self.highest[anchor, w])
            self.windows = np.concatenate([self.windows, anchor[inside] * self.highest.shape[1] + w])
            self.ids = np.concatenate([self.ids, rows.ids[row[inside]]])
            self.found = np.concatenate([self.found, score[inside]])
        best = _first_of_each(self.windows, self.found, self.ids, self.k)
        self.windows, self.ids, self.found = self.windows[best], self.ids[best], self.found[best]
        full, n = np.unique(self.windows, return_counts=True)
        last = np.cumsum(n)[n == self.k] - 1
        self.lowest.reshape(-1)[full[n == self.k]] = self.found[last]

    def links(self, kind: int) -> pa.RecordBatch:
        """Each (anchor, row) once, in whatever windows it is."""
        anchor = self.windows // self.highest.shape[1]
        order = np.lexsort((self.ids, anchor))
        anchor, ids, found = anchor[order], self.ids[order], self.found[order]
        new = (np.diff(anchor, prepend=-1) != 0) | (np.diff(ids, prepend=0) != 0)
        return _links(self.anchors, anchor[new], kind, ids[new], found[new])


def _best_links(rows: DataFrame, block, k: int, kind: int) -> DataFrame:
    """What every task finds best for the anchors of a broadcast block (anchors, highest, lowest)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, highest, lowest = block.value
        best = BestInWindows(anchors, highest, lowest, k, alike=kind == POSITIVE)
        for batch in batches:
            best.add(Vectors.of(batch))
        yield best.links(kind)

    return rows.mapInArrow(search, LINK)


def open_windows(links: Iterator[tuple], k: int, percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor, positive, rank, negative, both scores) from sorted ((anchor, -score, kind, id), None) pairs.

    A positive opens a window; each negative after it goes to every open window
    that it still scores enough for.  Windows close when they are full or the
    scores have fallen too low, so at most an anchor's positives are held.
    """
    current, windows = None, []
    for (anchor, cost, kind, row), _ in links:
        if anchor != current:
            current, windows = anchor, []
        if kind == POSITIVE:
            windows.append([row, -cost, 0])
            continue
        windows = [w for w in windows if w[2] < k and percent * w[1] <= -100 * cost]
        for w in windows:
            w[2] += 1
            yield anchor, w[0], w[2], row, w[1], -cost


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    positives: int = 5, negatives: int = 5, percent: int = 80, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """For each anchor and positive the hardest negatives, ranked from 1.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  ``is_anchor`` is a condition on the
    column ``id``.  Scores are inner products of the vectors in whole parts; higher ones
    come first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label; a positive's negatives are the
    first ``negatives`` rows of other labels that score at least ``percent``
    in a hundred of it and no more than it.  Rows that :func:`whole_vectors`
    leaves out take no part; repeated ids count once; other columns are not read.
    An empty table gives none.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, id_column, label_column, vector_column), "whole_vectors")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    links, last = [], None
    while True:
        waiting = vectors.where(is_anchor if last is None else is_anchor & (F.col("id") > last))
        block = waiting.orderBy("id").limit(block_anchors).toArrow()
        if not block.num_rows:
            break
        anchors = Vectors.of(block)
        last = int(anchors.ids[-1])
        everything = np.iinfo(np.int64)
        bounds = [np.full((len(anchors.ids), 1), x) for x in (everything.max, everything.min)]
        near = _best_links(vectors, spark.sparkContext.broadcast((anchors, *bounds)), positives, POSITIVE)
        near = near.withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") <= positives)
        near = stored(near, "positives")
        opened = near.select("anchor_id", "nth", "score").toArrow()  # at most ``positives`` per anchor of the block
        # Without a positive a window is empty: nothing is as low as it asks and as high.
        highest, lowest = (np.full((len(anchors.ids), positives), x) for x in (everything.min, everything.max))
        at = np.searchsorted(anchors.ids, opened["anchor_id"].to_numpy()), opened["nth"].to_numpy() - 1
        highest[at] = opened["score"].to_numpy()
        lowest[at] = -(-percent * highest[at] // 100)
        hard = _best_links(vectors, spark.sparkContext.broadcast((anchors, highest, lowest)), negatives, NEGATIVE)
        links += [near.drop("nth"), stored(hard, "hard_rows")]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not links:
        return spark.createDataFrame([], result)
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    keyed = found.rdd.map(lambda r: ((r["anchor_id"], -r["score"], r["kind"], r["id"]), None))
    dealt = keyed.repartitionAndSortWithinPartitions(
        numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")), partitionFunc=lambda key: crc32(str(key[0]).encode())
    )
    return spark.createDataFrame(dealt.mapPartitions(lambda part: open_windows(part, negatives, percent)), result)
