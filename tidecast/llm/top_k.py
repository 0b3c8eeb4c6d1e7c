"""Exact inner-product search with ball trees.

The vectors are dealt into shards, and each shard builds a ball tree: a node knows
the centre and radius of its vectors, so ``q.centre + |q| radius`` bounds every
score below it.  A first round searches each query in one shard only, which gives
it a k-th score to beat; the second round takes that score to all other shards.
There nodes are visited in the order of their bounds and skipped once the bound is
below the query's current k-th score.

All scores are integers and computed exactly.  Queries stream past a shard's tree
in batches, so memory is bounded by the shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import written

LEAF_ROWS = 128
QUERIES_AT_ONCE = 2048
# Inner products below this are exact in double precision.
EXACT = 2.0**53
NONE = -(2**62)


class BallTree:
    """Vectors of one shard, ordered so that every node is a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors.astype(np.float64)
        self.root = self._node(0, len(ids))
        self.ids, self.vectors = ids[self.order], self.vectors[self.order]
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def _node(self, lo: int, hi: int) -> tuple:
        rows = self.vectors[self.order[lo:hi]]
        centre = rows.mean(axis=0)
        radius = float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))
        if hi - lo <= LEAF_ROWS:
            return lo, hi, centre, radius, ()
        widest = np.argmax(np.ptp(rows, axis=0))
        self.order[lo:hi] = self.order[lo:hi][np.argsort(rows[:, widest], kind="stable")]
        mid = (lo + hi) // 2
        return lo, hi, centre, radius, (self._node(lo, mid), self._node(mid, hi))

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids, best first, of up to ``k`` vectors per query that reach its ``floor``."""
        q = queries.astype(np.float64)
        norm = np.sqrt((q * q).sum(axis=1))
        exact = np.abs(q).max(initial=0) * self.largest * q.shape[1] < EXACT
        scores = np.full((len(ids), k), NONE)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)

        def bound(node, at):
            reach = q[at] @ node[2] + norm[at] * node[3]
            return reach + 1e-9 * np.abs(reach) + 1e-3  # never below the true bound by rounding

        def visit(node, at):
            at = at[bound(node, at) >= np.maximum(floor[at], scores[at, -1])]
            if not at.size:
                return
            lo, hi, _, _, children = node
            if children:
                for child in sorted(children, key=lambda c: -bound(c, at).mean()):
                    visit(child, at)
                return
            if exact:
                s = (q[at] @ self.vectors[lo:hi].T).astype(np.int64)
            else:
                s = queries[at] @ self.vectors[lo:hi].T.astype(np.int64)
            s[self.ids[lo:hi][None, :] == ids[at][:, None]] = NONE
            s[s < floor[at][:, None]] = NONE
            better = (s.max(axis=1) >= scores[at, -1]) & (s.max(axis=1) > NONE)
            at, s = at[better], s[better]
            all_s = np.concatenate([scores[at], s], axis=1)
            all_i = np.concatenate([found[at], np.broadcast_to(self.ids[lo:hi], s.shape)], axis=1)
            best = np.lexsort((all_i, -all_s), axis=1)[:, :k]
            scores[at], found[at] = np.take_along_axis(all_s, best, 1), np.take_along_axis(all_i, best, 1)

        visit(self.root, np.arange(len(ids)))
        return scores, found


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search every query (``shard``, ``id``, ``v``, ``floor``) in the shard that it is sent to."""
    rows = vectors.select("shard", F.lit(False).alias("is_query"), "id", "v", F.lit(NONE).alias("floor")).unionByName(
        queries.select("shard", F.lit(True).alias("is_query"), "id", "v", "floor")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, shard, parts = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            shards, asks, ids, _, floors = (
                None if i == 3 else batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)
            )
            change = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *change], [*change, batch.num_rows]):
                v = batch.column(3).slice(lo, hi - lo).flatten().to_numpy(zero_copy_only=False).reshape(hi - lo, -1)
                if shards[lo] != shard:
                    tree, shard, parts = None, shards[lo], []
                if not asks[lo]:
                    parts.append((ids[lo:hi], v))
                    continue
                if tree is None and parts:
                    tree = BallTree(*(np.concatenate(p) for p in zip(*parts)))
                    parts = []
                for at in range(lo, hi if tree else lo, QUERIES_AT_ONCE):
                    to = min(at + QUERIES_AT_ONCE, hi)
                    scores, found = tree.search(ids[at:to], v[at - lo:to - lo], floors[at:to], k)
                    hit = scores > NONE
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[at:to], hit.sum(axis=1))), pa.array(found[hit]), pa.array(scores[hit])],
                        ["query_id", "vec_id", "score"],
                    )

    return rows.repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )


def top_k(embeddings: DataFrame, query_where: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, ties to the smaller id.

    ``embeddings`` has ``vec_id`` and ``embedding``; queries are the rows that meet
    the SQL condition ``query_where``.  A component x counts as the integer
    ``floor(scale * x)``.  Null or empty vectors, vectors with null or non-finite
    components and rows without an id take no part.  Only vectors of equal length
    are compared.  Rows that share a query's id are its own; other repeated rows
    are separate candidates.  Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = written(
        embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
            F.col("vec_id").alias("id"), whole.alias("v"), F.expr(query_where).alias("asks")
        ),
        "search-vectors",
    )
    # Rows per shard and shards both grow with the square root of the table.
    shards = max(1, math.ceil(math.sqrt(rows.count()) / 6))
    lane = F.size("v").cast("long") * shards
    vectors = rows.withColumn("shard", lane + F.pmod(F.xxhash64("id"), F.lit(shards)))
    # A repeated query would bring each neighbour once per copy.
    queries = vectors.where("asks").select("shard", "id", "v").distinct().withColumn("floor", F.lit(NONE))
    first = written(_search_shards(vectors, queries, k), "search-first-round")
    to_beat = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(NONE)).alias("reached")
    )
    others = (
        queries.join(to_beat, queries.id == to_beat.query_id, "left")
        .withColumn("floor", F.coalesce("reached", F.lit(NONE)))
        .withColumn("next", F.explode(F.sequence(lane, lane + shards - 1)))
        .where("next <> shard")
        .select(F.col("next").alias("shard"), "id", "v", "floor")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        first.unionByName(_search_shards(vectors, others, k))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
