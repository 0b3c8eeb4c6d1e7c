"""Passages that recur across documents, found with a sparse suffix array.

A suffix array over every position of a large corpus is too big, so only suffixes
at content-selected positions are kept: of every ``min_words - ANCHOR_WORDS + 1``
neighbouring positions, the one whose next ``ANCHOR_WORDS`` words hash lowest.
Equal text selects equal positions, so two copies of a passage of ``min_words``
always share one.

1. Kept suffixes are brought into the order of their leading words by a shuffle, where equal
   neighbours are those of one hash; a minimum and a maximum per hash tell whether
   they come from different documents.  Both combine map-side, so a passage that
   a third of all documents share is no burden.
2. Matches are extended left and right: windows of ``min_words`` that hold the
   matched words are compared the same way.  Inside a long match one window to
   each side is enough; where a match ends in any document, every window is tried.
3. Overlapping repeated windows merge into spans.

Words are compared exactly, white space is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidecast.llm.common import small_frames, written

MIN_WORDS = 50
CACHED_WORDS = 300_000
WORD = re.compile(r"\S+")
ODD_BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Rolling:
    """Hashes of all word runs of one length, from prefix sums of a polynomial modulo 2^64."""

    def __init__(self):
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        base, inverse = np.full(n, ODD_BASE, np.uint64), np.full(n, pow(ODD_BASE, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)

    def sums(self, words: np.ndarray) -> np.ndarray:
        if len(words) >= len(self.up):
            self._grow(2 * len(words))
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.up[:len(words)], dtype=np.uint64)))

    def runs(self, sums: np.ndarray, starts: np.ndarray, length: int, salt: int) -> np.ndarray:
        h = (sums[starts + length] - sums[starts]) * self.down[starts] + np.uint64(salt)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchor_positions(hashes: np.ndarray, among: int) -> np.ndarray:
    """Positions that hold the least hash of some ``among`` neighbours."""
    if len(hashes) < among:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, among).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def _anchors(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rolling = WordHashes(), Rolling()
        for batch in small_frames(batches):
            at, counts, hashes = [], [], []
            for text, salt in zip(batch["text"], batch["scope"]):
                words = text.split()
                if len(words) < min_words:
                    counts.append(0)
                    continue
                sums = rolling.sums(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                runs = rolling.runs(sums, np.arange(len(words) - anchor_words + 1), anchor_words, salt % (1 << 64))
                found = anchor_positions(runs, min_words - anchor_words + 1)
                at.append(found)
                hashes.append(runs[found].view(np.int64))
                counts.append(len(found))
            if at:
                yield pd.DataFrame({
                    "doc": np.repeat(batch["doc"].to_numpy(), counts), "text_key": np.repeat(batch["text_key"].to_numpy(), counts),
                    "pos": np.concatenate(at).astype(np.int32), "hash": np.concatenate(hashes),
                })

    return texts.select("doc", "text_key", "scope", "text").mapInPandas(
        select, "doc long, text_key long, pos int, hash long")


def _repeated(rows: DataFrame) -> DataFrame:
    """``hash`` values that occur in more than one document, and the first of those.

    They are written before they are joined back, so that Spark can split the rows
    of a frequent hash over several tasks of the join.
    """
    found = rows.groupBy("hash").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    return written(found.where("first_doc < last_doc").select("hash", "first_doc"), "repeated-hashes")


def _windows(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Windows of ``min_words`` around the matched anchors of each text."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rolling = WordHashes(), Rolling()
        reach = min_words - anchor_words
        for batch in small_frames(batches):
            names, counts, begins, ends_at, hashes = [], [], [], [], []
            for doc, key, salt, text, inner, ends in zip(*(batch[c] for c in (
                    "doc", "text_key", "scope", "text", "inner_at", "end_at"))):
                spans = [m.span() for m in WORD.finditer(text)]
                words = np.fromiter((known[text[a:b]] for a, b in spans), np.uint64, len(spans))
                inner, ends = np.asarray(inner, np.int64), np.asarray(ends, np.int64)
                starts = np.concatenate([inner, inner - reach, (ends[:, None] - np.arange(reach + 1)).ravel()])
                starts = np.unique(starts[(starts >= 0) & (starts + min_words <= len(words))])
                edges = np.array(spans, np.int32)
                names.append((doc, key))
                counts.append(len(starts))
                begins.append(edges[starts, 0])
                ends_at.append(edges[starts + min_words - 1, 1])
                hashes.append(rolling.runs(rolling.sums(words), starts, min_words, salt % (1 << 64)).view(np.int64))
            rows = np.repeat(np.array(names, np.int64), counts, axis=0)
            yield pd.DataFrame({"doc": rows[:, 0], "text_key": rows[:, 1], "begin": np.concatenate(begins),
                                "end": np.concatenate(ends_at), "hash": np.concatenate(hashes)})

    return texts.mapInPandas(extend, "doc long, text_key long, begin int, end int, hash long")


def _keyed(docs: DataFrame, doc_id: str, text: str, scope: Column | None) -> list[Column]:
    """Identity of a row: its id, or its text where the id is null; and a key of the text itself."""
    key = F.xxhash64(F.col(text))
    return [F.coalesce(F.col(doc_id).cast("long"), key).alias("doc"), key.alias("text_key"),
            (F.xxhash64(scope) if scope is not None else F.lit(0).cast("long")).alias("scope")]


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: Column | None = None,
                   min_words: int = MIN_WORDS, anchor_words: int = 20) -> DataFrame:
    """Spans of at least ``min_words`` words that also occur in another document.

    Returns ``doc``, ``text_key`` (together they name a row), ``begin`` and ``end`` as
    character offsets, and ``first``: whether no smaller id has the passage.  With
    ``scope`` only documents of equal scope are compared.  Null, empty and short
    texts have no spans.  Rows of one id count as one document, so a row that is
    merely repeated has none either.
    """
    texts = docs.where(F.col(text).isNotNull()).select(*_keyed(docs, doc_id, text, scope), F.col(text).alias("text"))
    anchors = written(_anchors(texts, min_words, anchor_words), "anchors")
    matched = written(anchors.join(_repeated(anchors), "hash", "left_semi"), "matched-anchors")
    # A match ends where the next kept position is out of reach.
    along = Window.partitionBy("doc", "text_key").orderBy("pos")
    apart = min_words - anchor_words + 1
    gap = F.greatest(F.coalesce(F.col("pos") - F.lag("pos").over(along), F.lit(apart + 1)),
                     F.coalesce(F.lead("pos").over(along) - F.col("pos"), F.lit(apart + 1)))
    ends = written(matched.withColumn("gap", gap).where(F.col("gap") > apart).select("hash").distinct(), "match-ends")
    ends = ends.withColumn("is_end", F.lit(True))
    places = matched.join(ends, "hash", "left").groupBy("doc", "text_key").agg(
        F.collect_list(F.when(F.col("is_end").isNull(), F.col("pos"))).alias("inner_at"),
        F.collect_list(F.when(F.col("is_end"), F.col("pos"))).alias("end_at"),
    )
    once = texts.join(places, ["doc", "text_key"])
    windows = written(_windows(once, min_words, anchor_words), "passage-windows")
    found = windows.join(_repeated(windows), "hash").select(
        "doc", "text_key", "begin", "end", (F.col("doc") == F.col("first_doc")).alias("first")
    )
    before = Window.partitionBy("doc", "text_key", "first").orderBy("begin", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    islands = found.withColumn("new", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1))).withColumn(
        "island", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc", "text_key", "first", "island").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")).drop("island")


def passage_report(docs: DataFrame) -> DataFrame:
    """Every repeated passage of ``docs``: ``doc_id``, ``begin``, ``end``, and whether this is its ``first`` document."""
    spans = repeated_spans(docs)
    return spans.select(F.col("doc").alias("doc_id"), "begin", "end", (F.col("end") - F.col("begin")).alias("n_chars"), "first")


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    def cut(text, spans):
        if spans is None or not len(spans):
            return text
        out, at = [], 0
        for begin, end in sorted((s["begin"], s["end"]) for s in spans):
            out.append(text[at:max(at, begin)])
            at = max(at, end)
        return "".join([*out, text[at:]])

    return pd.Series([cut(t, c) for t, c in zip(texts, cuts)], dtype=object)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left only in the document with the smallest id.

    All rows stay, in their columns and order of columns; a text that consists of
    repeated passages alone becomes what is left between them.
    """
    cuts = repeated_spans(docs).where("not first").groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("begin", "end")).alias("cuts"))
    rows = docs.select(*_keyed(docs, "doc_id", "text", None)[:2],
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(cuts, ["doc", "text_key"], "left")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(without_spans(F.col("row.text"), F.col("cuts")))
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
