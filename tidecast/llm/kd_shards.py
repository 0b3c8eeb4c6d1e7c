"""Size-balanced shards by k-d tree partitioning.

The documents are points in a space of metadata dimensions.  A node of the
tree is split at the byte-weighted median of its widest dimension until its
bytes reach the target; all nodes of a level are split together.  Medians are
found from distributed histograms that zoom in on the median, so the driver only
sees at most ``BINS`` sums per node and pass.

A point's place along a dimension is one 62-bit number: the dimension's value,
then the text's checksum, then a few bits of the row's id.  Equal texts thus
lie side by side and stay together unless their group alone is too large for a
balanced cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import written

BINS = 4096
VALUE_BITS, TEXT_BITS, ROW_BITS = 18, 32, 12
DIMENSIONS = ("by_length", "by_content")
KEY_SPAN = 1 << (VALUE_BITS + TEXT_BITS + ROW_BITS)
# A median is exact enough when the bin that holds it weighs less than this
# part of a shard.  A bin this narrow holds one text and its copies; they are
# only torn apart if they weigh more than TEXT_TOLERANCE of a shard.
TOLERANCE = 1e-3
TEXT_TOLERANCE = 1e-2
TEXT_STEP = 1 << (ROW_BITS + 2)


def _key(value: Column, checksum: Column, row: Column) -> Column:
    """``value`` in 0..1 and its tie-breakers as one long."""
    scaled = F.least(F.floor(value * (1 << VALUE_BITS)), F.lit((1 << VALUE_BITS) - 1)).cast("long")
    return (
        F.shiftleft(scaled, TEXT_BITS + ROW_BITS)
        + F.shiftleft(checksum.cast("long"), ROW_BITS)
        + F.pmod(F.xxhash64(row), F.lit(1 << ROW_BITS))
    )


def _descend(tree: dict, first: int, count: int, at_leaf: Callable[[int], Column]) -> Column:
    """``at_leaf`` of the node that a point falls into, for the tree built so far.

    A node is known by its first leaf and its number of leaves; ``tree`` holds the
    dimension and cut of each split node.
    """
    if (first, count) not in tree:
        return at_leaf(first)
    dimension, cut = tree[first, count]
    left = count // 2
    return F.when(
        F.col(dimension) >= cut, _descend(tree, first + left, count - left, at_leaf)
    ).otherwise(_descend(tree, first, left, at_leaf))


def _cuts(points: DataFrame, node_of: Callable, wanted: dict[int, tuple[str, float]], target: float) -> dict[int, int]:
    """For each node, the key along its dimension below which ``wanted`` bytes lie."""
    lo = dict.fromkeys(wanted, 0)
    width = dict.fromkeys(wanted, KEY_SPAN)
    below = dict.fromkeys(wanted, 0)
    found: dict[int, int] = {}
    nothing = F.lit(None).cast("long")
    while len(found) < len(wanted):
        open_nodes = [n for n in wanted if n not in found]
        step = {n: max(1, width[n] // BINS) for n in open_nodes}
        offset = node_of(lambda n: F.col(wanted[n][0]) - lo[n] if n in step else nothing)
        sums = (
            points.select(node_of(F.lit).alias("node"), offset.alias("offset"),
                          node_of(lambda n: F.lit(step[n]) if n in step else nothing).alias("step"), "size")
            .where("offset >= 0")
            .select("node", F.expr("offset div step").alias("bin"), "size")
            .where(F.col("bin") < BINS)
            .groupBy("node", "bin")
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        for n in open_nodes:
            goal = wanted[n][1]
            for b, weight in sorted((r["bin"], r["bytes"]) for r in sums if r["node"] == n):
                if below[n] + weight >= goal:
                    start = lo[n] + b * step[n]
                    enough = TEXT_TOLERANCE if step[n] <= TEXT_STEP else TOLERANCE
                    if weight <= enough * target or step[n] == 1:
                        nearer_end = below[n] + weight - goal < goal - below[n]
                        found[n] = start + step[n] if nearer_end else start
                    lo[n], width[n] = start, step[n]
                    break
                below[n] += weight
            else:
                found[n] = lo[n] + width[n]
    return found


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Assign every document to a shard of nearly equal bytes.

    Give the number of ``shards``, or ``target_bytes`` for each.  A row's size is
    the UTF-8 length of its text plus one; a null text counts as empty.  Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's
    gapless place in its shard.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    meta = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    # Dimensions: how long a document is (log scale, 2^31 bytes at most), and
    # where its content falls in the checksum's range.
    length = F.log2(F.col("size").cast("double")) / 32
    content = F.col("text_crc32") / F.lit(float(1 << 32))
    points = written(
        meta.withColumns({
            "by_length": _key(length, F.col("text_crc32"), F.col("doc_id")),
            "by_content": _key(content, F.col("text_crc32"), F.col("doc_id")),
        }),
        "shard-points",
    )
    total = points.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    leaves = shards or max(1, math.ceil((total["bytes"] or 0) / target_bytes))
    target = (total["bytes"] or 0) / leaves

    tree: dict[tuple[int, int], tuple[str, int]] = {}
    open_nodes = {0: leaves} if total["rows"] and leaves > 1 else {}

    def node_of(at_leaf: Callable[[int], Column]) -> Column:
        return _descend(tree, 0, leaves, at_leaf)

    while open_nodes:
        extents = (
            points.groupBy(node_of(F.lit).alias("node"))
            .agg(F.sum("size").alias("bytes"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS])
            .collect()
        )
        wanted = {
            r["node"]: (max(DIMENSIONS, key=lambda d: r[d]),
                        r["bytes"] * (open_nodes[r["node"]] // 2) / open_nodes[r["node"]])
            for r in extents if r["node"] in open_nodes
        }
        cuts = _cuts(points, node_of, wanted, target)
        children = {}
        for first, cut in cuts.items():
            count = open_nodes[first]
            tree[first, count] = (wanted[first][0], cut)
            children |= {first: count // 2, first + count // 2: count - count // 2}
        open_nodes = {first: count for first, count in children.items() if count > 1}

    placed = points.select("doc_id", "size", "text_crc32", node_of(F.lit).cast("int").alias("shard"))
    return _with_slots(placed, int(math.sqrt(total["rows"])) + 1)


def _with_slots(placed: DataFrame, buckets: int) -> DataFrame:
    """Number each shard's rows from 0 without gathering a shard in one task.

    Rows are numbered inside (shard, bucket) and shifted by the sizes of the
    shard's earlier buckets.
    """
    bucketed = written(
        placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id()),
                                           F.lit(buckets))),
        "shard-rows",
    )
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (
        bucketed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
