"""Harmonic packing of tokenised documents into fixed-length training sequences.

A sequence holds ``CAPACITY`` tokens.  Every piece of a document belongs to the
class ``k`` of pieces of which ``k`` fill a sequence, and a sequence of class
``k`` takes exactly ``k`` of them.  Documents are cut so that their pieces nearly
fill their class: a full sequence first, then the largest fractions 1/k that fit.
Because a class only counts pieces, workers number theirs independently and a
running sum over the small table of counts gives every piece its sequence.

The last, incomplete sequence of each class is opened again.  Those pieces are at
most ``sum(CLASSES)`` whatever the input size, and one task packs them by
decreasing length.
"""

from __future__ import annotations

import bisect
import json
import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import written

CAPACITY = 4096
END_OF_TEXT = 2
# Pieces per sequence of each class: all small numbers, then steps of about 1/8.
CLASSES = [*range(1, 17), 18, 20, 22, 25, 28, 32, 36, 40, 45, 51, 57, 64, 73, 85, 97, 113, 128,
           146, 170, 195, 227, 256, 292, 341, 409, 512, 682, 1024]
# A piece stays whole if a sequence of its like leaves at most this part empty,
# or if it is so short that cutting it isn't worth while.
SLACK = 1 / 64
SHORT = CAPACITY // 64
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 500

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "share int, part int, nth long")


# Below this letter, lower-casing and normal form work letter by letter.
PLAIN_LETTERS = "\u0130"


class WordIds:
    """Ids of blank-separated words as little-endian 32-bit bytes.

    The vocabulary never joins text across white space, so a text's ids are those
    of its words in turn, and a word's ids are those of its parts: runs of letters
    or signs, and single digits.  Words and parts are remembered, up to
    ``CACHED_WORDS`` each; then they are forgotten and collected afresh.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        # The vocabulary is written in letters that stand for the bytes of UTF-8.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: "".join(part for part, _ in as_bytes.pre_tokenize_str(chr(i)))
                        for i in range(0x21, ord(PLAIN_LETTERS))}
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(part if part.isalpha() and part.isascii()
                                                         else part.translate(self.letters))]
        if len(self.parts) >= CACHED_WORDS:
            self.parts.clear()
        self.parts[part] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def _word(self, word: str) -> bytes:
        if word and (not word.isprintable() or max(word) >= PLAIN_LETTERS):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        known = self.parts
        return b"".join([known.get(p) or self._part(p) for p in self.pattern.findall(word.lower())])

    def texts(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        words = self.words
        words.update({w: self._word(w) for w in set(chain.from_iterable(split)) if w not in words})
        return [b"".join(map(words.__getitem__, ws)) for ws in split]


def share_of(length: int) -> int:
    """The class of a piece: how many pieces of its kind go into one sequence."""
    return CLASSES[bisect.bisect_right(CLASSES, CAPACITY // length) - 1]


def piece_lengths(tokens: int) -> list[int]:
    """Cut a document of ``tokens`` into lengths that nearly fill their class."""
    lengths = [CAPACITY] * (tokens // CAPACITY)
    rest = tokens % CAPACITY
    while rest:
        share = share_of(rest)
        if rest <= SHORT or CAPACITY - share * rest <= SLACK * CAPACITY:
            lengths.append(rest)
            break
        smaller = CAPACITY // CLASSES[bisect.bisect_right(CLASSES, share)]
        lengths.append(smaller)
        rest -= smaller
    return lengths


def document_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise and cut every document; ``nth`` numbers a task's pieces of one class."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    # Each worker reads the vocabulary once and keeps it, with all words it remembers, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, kept = shared.value
        if not kept:
            kept.append(WordIds(vocabulary))
        words, part, seen = kept[0], TaskContext.get().partitionId(), Counter()
        slices = (b.iloc[at:at + ROWS_AT_ONCE] for b in batches for at in range(0, len(b), ROWS_AT_ONCE))
        for docs in slices:
            rows = []
            for doc_id, ids in zip(docs["doc_id"], words.texts([t or "" for t in docs["text"]])):
                ids += end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens):
                    share = share_of(length)
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, start, length, crc, tokens, share, part, seen[share]))
                    seen[share] += 1
                    start += length
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    slim = docs.select("doc_id", "text")
    return written(slim.mapInPandas(cut, PIECES), "pieces")


def _pack_rest(pieces: pd.DataFrame) -> pd.DataFrame:
    """First fit by decreasing length."""
    pieces = pieces.sort_values(["length", "part", "share", "nth"], ascending=[False, True, True, True])
    used: list[int] = []
    bins, offsets = [], []
    open_from = 0
    for length in pieces["length"]:
        b = next((i for i in range(open_from, len(used)) if used[i] + length <= CAPACITY), len(used))
        if b == len(used):
            used.append(0)
        bins.append(b)
        offsets.append(used[b])
        used[b] += length
        while open_from < len(used) and used[open_from] == CAPACITY:
            open_from += 1
    return pieces.assign(bin=bins, offset=offsets)


def pack(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece: where it comes from in its document and where it lies in which sequence.

    ``start`` and ``length`` count the document's ids, its closing id included;
    every id lies in exactly one piece.  ``offset`` is gapless from 0 within
    ``sequence_id``.  A null or empty text is a document of the closing id alone.
    Repeated rows and null ids are packed like any other row; an empty table gives
    no rows.  ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder
    named by ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(docs, path)
    counts = pieces.groupBy("share", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("share").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "share", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    # One row per class: its complete sequences, and the id of the first.
    smaller = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    classes = (
        counts.groupBy("share").agg(F.expr("sum(n) div share").alias("full"))
        .withColumn("first_id", F.coalesce(F.sum("full").over(smaller), F.lit(0)))
    )
    ranked = (
        pieces.join(starts, ["share", "part"])
        .join(F.broadcast(classes), "share")
        .withColumn("rank", F.col("before") + F.col("nth"))
        .withColumn("bin", F.expr("rank div share"))
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    in_order = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    full = (
        ranked.where("bin < full")
        .withColumn("sequence_id", F.col("first_id") + F.col("bin"))
        .withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))
    )
    rest = ranked.where("bin >= full").select(*pieces.columns)
    packed = rest.groupBy().applyInPandas(_pack_rest, PIECES + ", bin long, offset long")
    total = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("full_sequences"))
    last = packed.crossJoin(F.broadcast(total)).withColumn("sequence_id", F.col("full_sequences") + F.col("bin"))
    return full.select(columns).unionByName(last.select(columns))
