"""SimHash near-duplicates, linked by a self-join of the fingerprints' binary trie.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles.
Documents link when their fingerprints differ in few bits.  The links are found
on distinct fingerprints, so copies of a text cost nothing:

* A sorted array of fingerprints is a binary trie: a node is a range of the
  array.  Pairs of nodes are traversed together, level by level; differing bits
  add up, and a pair is dropped once they exceed the limit.
* The upper levels are traversed by a shuffle.  Of three bit blocks, one differs
  in at most a third of the allowed bits, so the trie is joined three times, each
  time with another block on top, and the pair budget on that block is
  ``max_distance // 3``.  A fingerprint is sent to every node whose prefix lies
  within that budget of its own.
* Within a group of near copies a task keeps only a spanning forest of the links.
  Distributed components then join the forests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import written
from tidecast.llm.components import connected_components

HASH_SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
VOTES_AT_ONCE = 1 << 16
BLOCKS = 3
BLOCK_BITS = 64 // BLOCKS
# Node pairs with at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 64
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of ``text``; 0 if it has no words, all words if fewer than a shingle's."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, last, VOTES_AT_ONCE):
        spans = zip(starts[at:min(at + VOTES_AT_ONCE, last)].tolist(), ends[at:at + VOTES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > last).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"))


# ------------------------------------------------------------- trie traversal


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """First index in each sorted range [lo, hi) whose ``bit`` is set (binary search)."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) >> 1
        is_set = open_ & (((values[np.minimum(mid, len(values) - 1)] >> bit) & np.uint64(1)) == 1)
        hi = np.where(is_set, mid, hi)
        lo = np.where(open_ & ~is_set, mid + 1, lo)
    return lo


def _leaf_pairs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs of the node pairs' ranges; nodes has rows alo, ahi, blo, bhi, ..."""
    wide = nodes[3] - nodes[2]
    count = (nodes[1] - nodes[0]) * wide
    which = np.repeat(np.arange(count.size), count)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return nodes[0][which] + inner // wide[which], nodes[2][which] + inner % wide[which]


def trie_links(values: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` within ``max_distance`` bits, found from the given node pairs.

    ``nodes`` has one column per pair: the two ranges (alo, ahi, blo, bhi), the
    bits that already differ above them, and the next bit to look at.  A pair of a
    node with itself has equal ranges.  Every range is sorted by the bits below.
    """
    stack = [nodes]
    while stack:
        nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            stack += [nodes[:, half:], nodes[:, :half]]
            continue
        small = ((nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF_PAIRS) | (nodes[5] < 0)
        if small.any():
            a, b = _leaf_pairs(nodes[:, small])
            near = (a < b) | (values[a] != values[b]) & (a > b)
            near &= np.bitwise_count(values[a] ^ values[b]) <= max_distance
            yield a[near], b[near]
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        alo, ahi, blo, bhi, differ, bit = nodes
        shift = bit.astype(np.uint64)
        amid, bmid = _split(values, alo, ahi, shift), _split(values, blo, bhi, shift)
        itself = alo == blo
        children = [
            np.stack([alo, amid, blo, bmid, differ, bit - 1]),
            np.stack([amid, ahi, bmid, bhi, differ, bit - 1]),
            np.stack([alo, amid, bmid, bhi, differ + 1, bit - 1]),
            np.stack([amid, ahi, blo, bmid, differ + 1, bit - 1])[:, ~itself],
        ]
        nodes = np.concatenate(children, axis=1)
        alive = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[4] <= max_distance)
        if alive.any():
            stack.append(nodes[:, alive])


def join_forest(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the pairs into ``parent``, in which every index points to one not larger."""
    while a.size:
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _task_links(node: np.ndarray, guest: np.ndarray, rotated: np.ndarray, prefix_bits: int,
                max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among one batch of whole trie nodes, as pairs of row numbers."""
    low = 64 - prefix_bits
    mask = np.uint64((1 << low) - 1)
    order = np.lexsort((rotated & mask, guest, node))
    node, guest, values = node[order], guest[order], rotated[order]
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    end = np.r_[first[1:], node.size]
    homes = np.add.reduceat((~guest).astype(np.int64), first) + first
    zero, top = np.zeros_like(first), np.full_like(first, low - 1)
    inside = np.stack([first, homes, first, homes, zero, top])
    # A guest's prefix differs from the node's; those bits count from the start.
    across = np.stack([first, homes, homes, end, zero + 1, top])
    nodes = np.concatenate([inside, across], axis=1)
    nodes = nodes[:, (nodes[1] > nodes[0]) & (nodes[3] > nodes[2])]
    # The same fingerprint may be home in one node and guest in another.
    parent = np.arange(values.size)
    for a, b in trie_links(values, nodes, max_distance):
        join_forest(parent, a, b)
    hung = np.flatnonzero(parent != np.arange(values.size))
    return order[hung], order[parent[hung]]


def _rotate(fp: Column, bits: int) -> Column:
    return fp if not bits else F.shiftleft(fp, bits).bitwiseOR(F.shiftrightunsigned(fp, 64 - bits))


def fingerprint_links(prints: DataFrame, max_distance: int, prefix_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``fp`` that connect all within ``max_distance`` bits."""
    budget = max_distance // BLOCKS
    flips = [sum(1 << b for b in bits) for n in range(1, budget + 1) for bits in combinations(range(prefix_bits), n)]
    passes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), _rotate(F.col("fp"), i * BLOCK_BITS).alias("rotated")) for i in range(BLOCKS)
    ]))
    placed = prints.select(passes.alias("p")).select(
        "p.turn", "p.rotated", F.shiftrightunsigned("p.rotated", 64 - prefix_bits).alias("prefix")
    )
    # Each pair of nodes meets at its larger prefix: guests only go upwards.
    visits = F.filter(F.transform(F.array(*[F.lit(f).cast("long") for f in [0, *flips]]),
                                  lambda f: F.col("prefix").bitwiseXOR(f)), lambda n: n >= F.col("prefix"))
    sent = placed.select(
        "rotated", F.col("prefix"), F.explode(visits).alias("at"), "turn"
    ).select(
        (F.col("at") * BLOCKS + F.col("turn")).alias("node"), (F.col("at") != F.col("prefix")).alias("guest"), "rotated"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def solve(node, guest, rotated):
            a, b = _task_links(node, guest, rotated, prefix_bits, max_distance)
            turn = (node % BLOCKS * BLOCK_BITS).astype(np.uint64)
            back = np.where(turn == 0, rotated, (rotated >> turn) | (rotated << ((np.uint64(64) - turn) % np.uint64(64))))
            out = back.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(out[a]), pa.array(out[b])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held.append((cols[0], cols[1].astype(bool), cols[2].view(np.uint64)))
            if sum(h[0].size for h in held) >= PAIRS_AT_ONCE:
                node, guest, rotated = (np.concatenate(x) for x in zip(*held))
                done = np.searchsorted(node, node[-1])  # the last node may go on in the next batch
                if done:
                    yield solve(node[:done], guest[:done], rotated[:done])
                held = [(node[done:], guest[done:], rotated[done:])]
        if held:
            yield solve(*(np.concatenate(x) for x in zip(*held)))

    return sent.repartition("node").sortWithinPartitions("node").mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints link at ``max_distance`` or fewer differing bits; the component
    id is the smallest ``doc_id`` reachable over links.  Texts without words, null
    texts included, have fingerprint zero and link like any other.  Rows are never
    merged: a repeated row comes out as often as it came in.  A null id gets its
    group's component, which is null only if no member has an id.
    """
    prints = written(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    # Nodes of a few fingerprints each keep the groups small at any size.
    prefix_bits = min(BLOCK_BITS, max(8, nodes.count().bit_length() - 2))
    parts = connected_components(fingerprint_links(nodes.select("fp"), max_distance, prefix_bits))
    labelled = nodes.join(parts, nodes.fp == parts.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = labelled.join(least, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Rows without an id belong to no group and stay.  Of repeated rows with the
    staying id, one stays.
    """
    groups = simhash_groups(docs.where("doc_id is not null"), shingle_words, max_distance)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = rows.join(stay, rows.id == stay.doc_id, "left_semi")
    once = kept.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.col("row.text")))).where("place = 1")
    return once.select("row.*").unionByName(docs.where("doc_id is null"))
