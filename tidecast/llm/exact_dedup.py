"""Exact duplicates, with frequent texts taken out before the shuffle.

A frequent-items sketch (Misra-Gries) over the text digests names at most
``HEAVY_ITEMS`` digests.  An exact aggregation then verifies how often each of
them occurs and which row wins; that small table is broadcast, so rows of a
frequent text never meet in one task.  All other digests are grouped by an
ordinary shuffle.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  Of equal texts the row with the largest ``doc_id`` stays (a
null id counts as smallest); if that row itself is repeated, one of its copies
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import ascii_lower, written

# Digests the sketch reports, and counters it keeps: any text that makes up
# more than about one row in SKETCH_ITEMS is found.
HEAVY_ITEMS = 1000
SKETCH_ITEMS = 16384


def text_digest(text: Column) -> Column:
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def _heavy_winners(digests: DataFrame) -> DataFrame:
    """Exact group size and winning row of each frequent digest; HEAVY_ITEMS rows at most."""
    candidates = digests.agg(
        F.expr(f"approx_top_k(digest, {HEAVY_ITEMS}, {SKETCH_ITEMS})").alias("top")
    ).select(F.explode("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("heavy_size"), F.max("entry").alias("heavy_entry"))
    )


def _digests(docs: DataFrame) -> DataFrame:
    return written(
        docs.select(
            F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("tag")).alias("entry"),
            text_digest(F.col("text")).alias("digest"),
        ),
        "text-digests",
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the row that stays for its text, the group's size, and the digest."""
    digests = _digests(docs)
    heavy = written(_heavy_winners(digests), "frequent-texts")
    split = digests.join(F.broadcast(heavy), "digest", "left")
    same = Window.partitionBy("digest")
    rare = split.where(F.col("heavy_size").isNull()).select(
        "digest",
        "entry",
        F.max("entry").over(same).alias("winner"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    frequent = split.where(F.col("heavy_size").isNotNull()).select(
        "digest", "entry", F.col("heavy_entry").alias("winner"), F.col("heavy_size").alias("group_size")
    )
    return rare.unionByName(frequent).select(
        F.col("entry.doc_id").alias("doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("entry.tag") == F.col("winner.tag")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    Losing rows of frequent texts are removed where they are read; the rest is
    shuffled once, by digest.
    """
    heavy = written(_heavy_winners(_digests(docs)), "frequent-texts").select(
        "digest", F.col("heavy_entry.doc_id").alias("winner_id"), F.lit(True).alias("frequent")
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_digest(F.col("text")).alias("digest"))
    left = rows.join(F.broadcast(heavy), "digest", "left").where(
        F.col("frequent").isNull() | F.col("row.doc_id").eqNullSafe(F.col("winner_id"))
    )
    newest = Window.partitionBy("digest").orderBy(F.col("row.doc_id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(newest)).where("place = 1").select("row.*")
