"""Tight packing: whole documents, the tokenizer's own ids, and as few sequences as possible."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidecast.llm import best_fit

SCHEMA = "doc_id long, text string, length int"


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of bins, by trying every bin for every piece."""
    @cache
    def place(at: int, rooms: tuple[int, ...]) -> int:
        if at == len(lengths):
            return len(rooms)
        n, options = lengths[at], [(*rooms, capacity - lengths[at])]
        options += [rooms[:i] + (r - n,) + rooms[i + 1:] for i, r in enumerate(rooms) if r >= n]
        return min(place(at + 1, tuple(sorted(o))) for o in options)

    return place(0, ())


def test_small_cases_take_the_least_number_of_sequences():
    rng = np.random.default_rng(11)
    for _ in range(60):
        lengths = tuple(sorted(map(int, rng.integers(1, 31, rng.integers(1, 9))), reverse=True))
        patterns = best_fit.fewest_sequences(dict(Counter(lengths)), 30)
        used = sorted((n for p, times in patterns for n in p * times), reverse=True)
        assert tuple(used) == lengths and all(sum(p) <= 30 for p, _ in patterns)
        bound = best_fit.least_sequences(dict(Counter(lengths)), 30)
        assert bound <= sum(t for _, t in patterns) == fewest(lengths, 30)


def test_search_beats_best_fit_and_nearly_reaches_the_bound():
    lengths = np.clip(np.random.default_rng(0).lognormal(5.5, 0.8, 50_000).astype(int), 1, 1024)
    counts = dict(Counter(lengths.tolist()))
    plain = sum(n for _, n in best_fit.best_fit(counts))
    found = sum(n for _, n in best_fit.fewest_sequences(counts))
    assert found < plain and found <= best_fit.least_sequences(counts) + 2


def test_pieces_hold_each_documents_ids_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = np.random.default_rng(2)
    letters = list("abcthe  \n\t's019é漢🙂.,-<|>")
    texts = [None, "", " ", "one", "one", "<|endoftext|> x", "word " * 3000, "a" * 5000, "  two  blanks \n",
             *("".join(rng.choice(letters, rng.integers(1, 400))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in best_fit.pack_tightly(docs, path).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        rows, start = sorted(pieces[i], key=lambda r: r.piece), 0
        assert [r.piece for r in rows] == list(range(-(-len(ids) // 1024))) and {r.length for r in rows[1:]} <= {1024}
        for r in rows:
            assert r.start == start and r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
    for rows in places.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    tokens = sum(r.length for rows in places.values() for r in rows)
    assert len(places) == -(-tokens // 1024)


def test_no_documents_give_no_pieces(spark):
    assert best_fit.pack_tightly(spark.createDataFrame([], SCHEMA)).count() == 0
