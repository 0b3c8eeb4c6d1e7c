"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its BPE
encoding.  Storing that token per prefix gives the encoding of every prefix at
once: appending bytes only extends the table, and after an edit only the part from
the edit to where the old and new tables agree again is computed anew.

Two tokens may stand side by side if BPE, given their joined bytes, leaves just
those two.  Each token grows by merges of rising rank, so it is enough to follow the
last part of the left one and the first part of the right one through time: they must
never offer a merge across their border that comes before the next one on either side.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single blank between two other characters always starts a new match of the
# pattern, so the text between such blanks can be encoded on its own.
WORD_BORDER = r" (?<=\S )(?=\S)"
BLANK_IN_RUN = r"^ | $| \s|\s "
CACHED = 1_000_000
# Longer pieces of text get a table of their own instead of shared prefixes.
SHORT_PIECE = 48
ROWS_AT_ONCE = 500
NEVER = 1 << 40


class Neighbours(dict):
    """Remembers for pairs of tokens whether BPE leaves them side by side."""

    def __init__(self, may_follow):
        self.may_follow = may_follow

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED:
            self.clear()
        self[pair] = answer = self.may_follow(*pair)
        return answer


class Vocabulary:
    """Tokens by rank, and how each grows at its two ends."""

    def __init__(self, tokens: dict[bytes, int]):
        self.rank = tokens
        self.token = {r: t for t, r in tokens.items()}
        self.longest = max(map(len, tokens), default=1)
        self.grown: dict[int, tuple[list, list]] = {}
        self.follows = Neighbours(self.may_follow)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, f)})

    def ends(self, token: int) -> tuple[list, list]:
        """What the first and the last part of ``token`` are as it is merged: (part, rank of the merge that ends it)."""
        if token not in self.grown:
            data = self.token[token]
            parts, firsts, lasts = [data[i:i + 1] for i in range(len(data))], [], []
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if at == 0:
                    firsts.append((parts[0], ranks[at]))
                if at == len(parts) - 2:
                    lasts.append((parts[-1], ranks[at]))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.grown[token] = [*firsts, (data, NEVER)], [*lasts, (data, NEVER)]
        return self.grown[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side."""
        lefts, rights = iter(self.ends(left)[1]), iter(self.ends(right)[0])
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            across = self.rank.get(a + b, NEVER)
            # Of equal merges the leftmost is done first.
            if across < a_until and across <= b_until and across < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                a, a_until = next(lefts)
            else:
                b, b_until = next(rights)


class LastTokens(dict):
    """The last token of every prefix asked for, shared by all short pieces of text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, prefix: bytes) -> int:
        rank, follows = self.vocabulary.rank, self.vocabulary.follows
        for start in range(len(prefix)):
            token = rank.get(prefix[start:])
            if token is not None and (start == 0 or follows[self[prefix[:start]], token]):
                self[prefix] = token
                return token
        raise ValueError(f"no token ends {prefix!r}")

    def ids(self, data: bytes) -> list[int]:
        if len(self) >= CACHED:
            self.clear()
        out, token = [], self.vocabulary.token
        while data:
            last = self[data]
            out.append(last)
            data = data[:-len(token[last])]
        return out[::-1]


class PrefixTable:
    """The last token of each prefix of one piece of text that BPE encodes as a whole."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _extend(self, end: int) -> None:
        """Fill in the entries from the first missing one to ``end``."""
        words, data, last = self.vocabulary, self.data, self.last
        rank, follows, longest = words.rank, words.follows, words.longest
        for stop in range(len(last) + 1, end + 1):
            for start in range(max(0, stop - longest), stop):
                token = rank.get(data[start:stop])
                if token is not None and (start == 0 or follows[last[start - 1], token]):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {stop}")

    def append(self, more: bytes) -> None:
        self.data += more
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace bytes ``start`` to ``stop``; prefixes far from the edit keep their entries."""
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[:start], 0
        for end in range(start + 1, len(self.data) + 1):
            # Once a longest token's worth of entries agrees, so do all later ones.
            if same >= self.vocabulary.longest:
                self.last += old[end - 1 - shift:]
                return
            self._extend(end)
            beyond = end > start + len(new)
            same = same + 1 if beyond and old[end - 1 - shift] == self.last[-1] else 0

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.token[out[-1]])
        return out[::-1]


class TextEncoder(dict):
    """Encodes whole texts; as a dictionary, it remembers the ids of words led by a blank.

    Up to ``CACHED`` words are kept, then it starts afresh.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.prefixes = vocabulary, LastTokens(vocabulary)
        self.runs, self.border = re.compile(BLANK_IN_RUN), re.compile(WORD_BORDER)
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self._ids(" " + word))  # unlike lists, tuples don't slow down garbage collection
        if len(self) >= CACHED:
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, text: str) -> list[int]:
        # A blank and a run of letters are always one match.
        matches = [text] if text[:1] == " " and text[1:].isalpha() else self.pattern.findall(text)
        ids: list[int] = []
        for match in matches:
            data = match.encode()
            if len(data) <= SHORT_PIECE:
                ids += self.prefixes.ids(data)
            else:
                ids += PrefixTable(self.vocabulary, data).ids()
        return ids

    def encode(self, text: str) -> list[int]:
        first, *words = self.border.split(text) if self.runs.search(text) else text.split(" ")
        return [*self._ids(first), *chain.from_iterable(map(self.__getitem__, words))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the bytes that the ids stand for.

    Whole texts are encoded without special tokens; a null text counts as empty
    and has no ids.  Rows come out one for one.  ``ranks_path`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``; the driver
    reads the file, so executors need no copy.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Each worker builds its encoder once and keeps it, with all it remembers, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast((Vocabulary.load(path).rank, []))
    kinds = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, kept = shared.value
        if not kept:
            kept.append(TextEncoder(Vocabulary(rank)))
        coder = kept[0]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids_of, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                encoded = [coder.encode(t or "") for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids_of, pa.int64()), pa.array(encoded, pa.list_(pa.int32())),
                     pa.array(map(coder.decode, encoded), pa.binary())],
                    schema=kinds,
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded binary")
