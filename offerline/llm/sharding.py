"""Shards of near equal size that keep similar documents together: a k-d tree.

Every document is a point with a few metadata dimensions and a weight, its
size.  The widest dimension of a node is split at its weighted median, and so
on, until there are as many leaves as shards.  Medians are found by counting:
the documents are summed into bins, and only the bin that holds the median is
looked into further, so the driver sees one row per node and nothing is
sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.llm.common import stored

# A point's place along a dimension is a number of LEVELS digits of DIGIT bits: first its value,
# then, to tell equal values apart, a hash of its text and one of its row.
DIGIT, LEVELS = 14, 4
BINS = 1 << DIGIT
# A bin is not divided further once it holds less than this share of its node.
FINE_ENOUGH = 0.0005
SLOT_ROWS = 50_000


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _by_node(values: dict[int, Column]) -> Column:
    """The value that belongs to a row's node; null for other nodes."""
    node = F.col("node")
    return F.coalesce(*[F.when(node == n, value) for n, value in values.items()], F.lit(None))


def _cuts(placed: DataFrame, share: dict[int, float]) -> dict[int, int]:
    """Per node, the last place up to which about ``share`` of its weight lies.

    ``placed`` has node, size and place.  Each round sums the sizes by one
    more digit, within the bin that was found to hold the cut.
    """
    cuts: dict[int, int] = {}
    inside, below, total = dict.fromkeys(share, 0), dict.fromkeys(share, 0), {}
    for level in range(1, LEVELS + 1):
        rest = DIGIT * (LEVELS - level)
        held = F.shiftright("place", rest + DIGIT) == _by_node({n: F.lit(inside[n]) for n in inside})
        bins = placed.where(held).groupBy("node", F.shiftright("place", rest).alias("bin")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        whole = F.sum("size").over(Window.partitionBy("node"))
        sums = bins.select("node", "bin", "size", running.alias("upto"), whole.alias("whole"))
        goal = _by_node({
            n: F.lit(float(share[n] * total[n] - below[n])) if total else F.col("whole") * share[n] for n in inside
        })
        found = sums.where(F.col("upto") >= goal).groupBy("node").agg(
            F.min(F.struct("bin", "size", "upto", "whole")).alias("b")
        ).collect()
        total = total or {row["node"]: row["b"]["whole"] for row in found}
        open_nodes = {}
        for row in found:
            n, b = row["node"], row["b"]
            wanted, before = share[n] * total[n] - below[n], b["upto"] - b["size"]
            if b["size"] <= FINE_ENOUGH * total[n] or level == LEVELS:
                # Cut on the side of the bin that is nearer to the goal.
                last = b["bin"] if b["upto"] - wanted <= wanted - before else b["bin"] - 1
                cuts[n] = ((last + 1) << rest) - 1
            else:
                open_nodes[n] = b["bin"]
                below[n] += before
        inside = open_nodes
        if not inside:
            break
    return cuts


def kd_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    dimensions: dict[str, Column] | None = None,
) -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless in its shard) of every row.

    Shards have near equal bytes.  Give their number, or the bytes each should
    reach at most on average.  ``dimensions`` are numeric columns; by default
    the text's length, a hash of ``lang`` and one of ``source`` where these
    exist.  Points equal in a dimension are told apart by their text, so equal
    texts stay side by side, and a group is divided only when it weighs too
    much for one side.  Null texts have size 1 and the checksum of an empty
    text; null metadata is a value of its own.  An empty table gives none.
    """
    text = F.col(f"`{text_column}`")
    if dimensions is None:
        dimensions = {"length": F.log2(text_size(text))}
        for name in ("lang", "source"):
            if name in docs.columns:
                dimensions[name] = F.pmod(F.xxhash64(F.col(f"`{name}`")), F.lit(1 << 20)).cast("double")
    names = {name: f"d{i}" for i, name in enumerate(dimensions)}
    key = F.col(f"`{id_column}`")
    points = stored(
        docs.select(
            key.alias("key"), text_size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(BINS * BINS)).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
            *[F.coalesce(dimensions[n].cast("double"), F.lit(-1.0)).alias(c) for n, c in names.items()],
        ),
        "sharding_points",
    )
    tie = F.shiftleft("text_hash", DIGIT) + F.pmod(F.xxhash64("row"), F.lit(BINS))
    spread = points.agg(
        F.sum("size").alias("size"), *[f(c).alias(f"{k}_{c}") for c in names.values() for k, f in (("lo", F.min), ("hi", F.max))]
    ).first()
    if shards is None:
        shards = max(1, math.ceil((spread["size"] or 0) / target_bytes)) if target_bytes else 1
    scaled = {}
    for c in names.values():
        low, width = spread[f"lo_{c}"] or 0.0, (spread[f"hi_{c}"] or 0.0) - (spread[f"lo_{c}"] or 0.0)
        scaled[c] = (F.col(c) - F.lit(low)) / F.lit(width) if width else F.lit(0.0)
    points = points.withColumns(scaled).withColumn("node", F.lit(0))
    # Nodes are numbered by their first shard; leaves holds how many shards each still covers.
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        ranges = points.groupBy("node").agg(*[(F.max(c) - F.min(c)).alias(c) for c in names.values()]).collect()
        widest = {r["node"]: max(names.values(), key=lambda c: r[c]) for r in ranges if leaves[r["node"]] > 1}
        if not widest:
            break
        value = _by_node({n: F.col(c) for n, c in widest.items()})
        placed = points.withColumn(
            "place", F.shiftleft((value * (BINS - 1)).cast("long"), DIGIT * (LEVELS - 1)) + tie
        )
        cuts = _cuts(placed.where("place is not null"), {n: (leaves[n] // 2) / leaves[n] for n in widest})
        right = _by_node({n: F.when(F.col("place") > cut, n + leaves[n] // 2) for n, cut in cuts.items()})
        points = stored(placed.withColumn("node", F.coalesce(right, "node")).drop("place"), "sharding_nodes")
        leaves = {
            m: k for n, size in leaves.items()
            for m, k in (((n, size // 2), (n + size // 2, size - size // 2)) if size > 1 else ((n, size),))
        }
    return _slots(points.withColumnRenamed("node", "shard")).select(
        F.col("key").alias(id_column), "size", "text_crc32", "shard", "slot"
    )


def _slots(points: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in parts that one task can sort."""
    points = stored(points.select("key", "size", "text_crc32", "shard", "row"), "sharding")
    parts = max(1, math.ceil(points.count() / SLOT_ROWS))
    points = points.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    counts = points.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "row"))
    return points.withColumn("n", within).join(first, ["shard", "part"]).withColumn("slot", F.col("first") + F.col("n") - 1)


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents (with unique ids) into one folder per shard, each in files of bounded size."""
    rows = docs.join(placed.select(id_column, "shard"), id_column)
    rows.repartition("shard", F.pmod(F.xxhash64(id_column), F.lit(16))).write.partitionBy("shard").parquet(path)
