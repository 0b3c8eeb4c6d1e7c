"""Best-fit packing of tokenised documents into as few training sequences as possible.

How documents are best packed depends only on how many pieces there are of each length,
at most ``CAPACITY`` numbers however large the corpus.  Bin completion works on those:
it takes the longest piece left, goes through the undominated ways to fill up its
sequence, applies one to as many sequences as the counts allow, and goes on, turning back
where more tokens are wasted than a better solution may waste.  The best-fit solution is
the one to beat.  The result is a list of patterns, such as "300 sequences of 600 + 424".

Workers then number the pieces of each length, and each number has its place in a pattern.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.byte_bpe import BLANK_IN_RUN, PATTERN, WORD_BORDER
from tidecast.llm.common import small_frames, written

CAPACITY = 1024
END_OF_TEXT = 2
CACHED_WORDS = 1_000_000
# Steps of the search for each number of sequences tried before the next larger one.
FILLINGS = 8_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

Pattern = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Longest pieces first, each into the fullest sequence that has room; (pattern, sequences)."""
    open_bins: dict[int, list[tuple[Pattern, int]]] = {}
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=None)
            if room is None:
                pattern, sequences = (), left
            else:
                pattern, sequences = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
            # The same sequence stays the fullest one with room, so it takes all that fit.
            each = min((room or capacity) // length, left)
            filled = min(sequences, left // each)
            if sequences > filled and room is not None:
                open_bins.setdefault(room, []).append((pattern, sequences - filled))
            rest = (room or capacity) - each * length
            target = open_bins.setdefault(rest, []) if rest else done
            target.append((pattern + (length,) * each, filled))
            left -= each * filled
    return done + list(chain.from_iterable(open_bins.values()))


def least_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> int:
    """A bound no packing can beat: pieces over half a sequence never meet, and smaller
    ones can only use the room beside those that leave enough."""
    bound = 0
    for small in {0, *(n for n in counts if 2 * n <= capacity)}:
        alone = sum(c for n, c in counts.items() if n > capacity - small)
        large = {n: c for n, c in counts.items() if capacity - small >= n > capacity / 2}
        tokens = sum(n * c for n, c in counts.items() if capacity / 2 >= n >= small)
        room = sum((capacity - n) * c for n, c in large.items())
        bound = max(bound, alone + sum(large.values()) + max(0, -((room - tokens) // capacity)))
    return bound


def reachable(lengths, capacity: int) -> int:
    """Bit r is set if some pieces of these lengths could add up to r."""
    sums = 1
    for n in lengths:
        step = n
        while step <= capacity:
            sums |= sums << step
            step *= 2
        sums &= (2 << capacity) - 1
    return sums


def fillings(room: int, counts: Counter, waste: int, sums: int) -> Iterator[Pattern | None]:
    """Undominated ways to fill ``room`` with at most ``waste`` tokens left over, long pieces first.

    Gives None for each step on the way, so that the caller can count them; ``sums`` are the
    :func:`reachable` totals.

    A filling is dominated if a piece still fits, or if one piece could stand for several of
    it: those are easier to place elsewhere.
    """
    if counts[room]:
        yield (room,)
        return
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)

    rising = lengths[::-1]

    def one_for(total: int, over: int, chosen: Pattern) -> bool:
        """Whether a piece is left that is as long as ``total``, or longer by what is left over."""
        at = bisect_left(rising, total)
        return at < len(rising) and rising[at] <= total + over and counts[rising[at]] > chosen.count(rising[at])

    def extend(left: int, at: int, chosen: Pattern, over: int) -> Iterator[Pattern | None]:
        if left == over:
            if not any(one_for(sum(some), over, chosen) for k in range(2, min(len(chosen), 4) + 1)
                       for some in combinations(chosen, k)):
                yield chosen
            return
        yield None
        for i in range(at, len(lengths)):
            n = lengths[i]
            if n <= left - over and sums >> (left - over - n) & 1 and chosen.count(n) < counts[n]:
                yield from extend(left - n, i, (*chosen, n), over)

    for over in range(min(room, waste) + 1):
        # Nothing may be left that still fits.
        if sums >> (room - over) & 1 and (over < room or not lengths):
            yield from extend(room, 0, (), over)


def complete_bins(counts: dict[int, int], sequences: int, capacity: int = CAPACITY,
                  looks: int = FILLINGS) -> list[tuple[Pattern, int]] | None:
    """Pack all pieces into ``sequences`` sequences, or None if ``looks`` fillings don't show how."""
    left = Counter({n: c for n, c in counts.items() if c})
    waste = sequences * capacity - sum(n * c for n, c in left.items())
    sums, known = 0, math.inf
    path: list[tuple[Iterator[Pattern | None], int, tuple[Pattern, int] | None, int]] = []
    longest = max(left, default=0)
    while longest:
        lengths = [n for n, c in left.items() if c]
        if not 0.98 * known <= len(lengths) <= known:  # totals of more lengths than are left only cost steps
            sums, known = reachable(lengths, capacity), len(lengths)
        left[longest] -= 1
        path.append((fillings(capacity - longest, left, waste, sums), longest, None, waste))
        left[longest] += 1
        while path:
            options, longest, applied, waste = path.pop()
            if applied:
                left.update({n: c * applied[1] for n, c in Counter(applied[0]).items()})
            left[longest] -= 1
            filling = None
            for filling in options:
                looks -= 1
                if filling is not None or looks < 0:
                    break
            left[longest] += 1
            if looks < 0:
                return None
            if filling is None:
                continue
            pattern = (longest, *filling)
            over, used = capacity - sum(pattern), Counter(pattern)
            times = min(left[n] // c for n, c in used.items())
            times = min(times, waste // over) if over else times
            if times < 1:
                continue
            left.subtract({n: c * times for n, c in used.items()})
            path.append((options, longest, (pattern, times), waste))
            waste -= over * times
            break
        else:
            return None
        longest = max((n for n, c in left.items() if c), default=0)
    return [applied for _options, _longest, applied, _waste in path]


def fewest_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns that hold all pieces: the first number of sequences bin completion can do, else best fit."""
    found = best_fit(counts, capacity)
    most, least = sum(n for _p, n in found), least_sequences(counts, capacity)
    tried, step = least, 1
    while tried < most:
        better = complete_bins(counts, tried, capacity)
        if better is not None:
            return better
        tried, step = tried + step, 2 * step
    return found


class ByteWords(dict):
    """Remembers the ids of words led by a blank, as little-endian 32-bit bytes.

    Holds up to ``CACHED_WORDS`` words, then starts afresh.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_str(tokenizer_json).model
        # The vocabulary is written in letters that stand for bytes, each found in some character's UTF-8.
        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {}
        for sample in map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 4096)]):
            self.letters.update(zip(sample.encode(), as_letters.pre_tokenize_str(sample)[0][0]))
        self.blank = self.letters[ord(" ")]
        self.runs, self.border, self.pattern = re.compile(BLANK_IN_RUN), re.compile(WORD_BORDER), regex.compile(PATTERN)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        if text.isascii() and text[:1] == " " and text[1:].isalpha():
            ids = [token.id for token in self.model.tokenize(self.blank + text[1:])]  # one match, and letters stand for themselves
        else:
            ids = [token.id for match in self.pattern.findall(text)
                   for token in self.model.tokenize(match.encode().decode("latin-1").translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        first, *words = self.border.split(text) if self.runs.search(text) else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def document_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise every document and cut long ones; ``nth`` numbers a task's pieces of one length."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), []))
    end = struct.pack("<I", END_OF_TEXT)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, kept = shared.value
        if not kept:  # a worker keeps its words between tasks
            kept.append(ByteWords(vocabulary))
        part, seen = TaskContext.get().partitionId(), Counter()
        for docs in small_frames(batches):
            rows = []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                ids = kept[0].encode(text or "") + end
                total, start = len(ids) // 4, 0
                bounds = range(total % CAPACITY or CAPACITY, total + 1, CAPACITY)
                for piece, stop in enumerate(bounds):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start = stop
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return written(docs.select("doc_id", "text").mapInPandas(cut, PIECES), "pieces")


def places(patterns: list[tuple[Pattern, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: the first number of each run of pieces, the sequence it goes to, and the place there."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            runs.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(r, np.int64).T) for length, r in runs.items()}


def pack_tightly(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document: where it comes from and where it lies in which sequence.

    Only documents over ``CAPACITY`` ids, the closing id included, are cut; then all pieces
    but the first are whole sequences.  ``offset`` is gapless from 0 within ``sequence_id``.
    A null or empty text is a document of the closing id alone.  Repeated rows and null ids
    are packed like any other row, other columns are ignored, and an empty table gives no
    rows.  ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder named by
    ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = document_pieces(docs, path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(places(fewest_sequences(totals)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            number = (rows.pop("before") + rows.pop("nth")).to_numpy()
            sequence, offset = np.zeros((2, len(rows)), np.int64)
            for length, at in rows.groupby("length").indices.items():
                first, sequences, offsets = shared.value[length]
                run = np.searchsorted(first, number[at], "right") - 1
                sequence[at] = sequences[run] + number[at] - first[run]
                offset[at] = offsets[run]
            yield rows.assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pieces.join(starts, ["length", "part"]).select(*kept, "before", "nth").mapInPandas(place, PLACES)
