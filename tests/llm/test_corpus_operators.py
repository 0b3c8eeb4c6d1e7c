"""Corpus operators on small tables that hold odd rows, against brute force.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import os
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm import (
    byte_bpe, components, exact_dedup, html_text, kd_shards, license_scan, license_texts, packing, passages, simhash, top_k,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, digest string, row string"
WORDS = [f"w{i}" for i in range(400)]


def story(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


SHARED = story(99, 60)
TEXTS = [
    "The cat sat on the mat and slept", "THE CAT sat on the mat and slept", None, "", "   ", "é É ß 漢字 🙂",
    story(1, 300), story(1, 300) + " tail", story(2, 40) + " " + SHARED + " " + story(3, 40),
    story(4, 10) + "\n" + SHARED, story(5, 30_000), "a" * 20_000, "Released under the MIT Licence",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, None, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text):
    return (text or "").encode().translate(simhash.LOWER)


def test_exact_groups_match_a_plain_grouping(docs, nothing):
    rows = docs.collect()
    members = defaultdict(list)
    for r in rows:
        members[lowered(r.text)].append(-1 if r.doc_id is None else r.doc_id)
    got = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (r.doc_id, None if max(m) < 0 else max(m), len(m), hashlib.sha256(lowered(r.text)).hexdigest())
        for r in rows for m in [members[lowered(r.text)]])
    assert sum(r.kept for r in got) == len(members)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(members)
    assert exact_dedup.exact_groups(nothing).isEmpty() and exact_dedup.drop_exact_copies(nothing).isEmpty()


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (501, 500), (500, 501)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100), 500: 500, 501: 500}


@pytest.mark.parametrize("distance", [2, 4])
def test_trie_links_find_every_close_pair(distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, rng.integers(0, 6), False))) for b in base for _ in range(8)]
    values = np.unique(np.array([*base, *near], np.uint64))
    start = np.array([[0], [len(values)], [0], [len(values)], [0], [63]])
    found = {frozenset(p) for a, b in simhash.trie_links(values, start, distance) for p in zip(a.tolist(), b.tolist())}
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    assert found == {frozenset(p) for p in zip(*map(np.ndarray.tolist, np.nonzero(np.triu(close, 1))))}


def test_simhash_groups_match_brute_force(spark, docs, nothing):
    variants = [(100 + i, " ".join([*story(6, 400).split()[:i * 3], *story(6, 400).split()[i * 3 + 1:]]), None, "", "")
                for i in range(40)]
    many = docs.unionByName(spark.createDataFrame(variants, DOCS))
    rows = many.collect()
    prints = [simhash.fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, x in zip(rows, group) if x == g and r.doc_id is not None), default=None) for g in group}
    got = simhash.simhash_groups(many).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.drop_near_copies(many).columns == many.columns
    assert simhash.drop_near_copies(many).count() == len({g for g, r in zip(group, rows) if r.doc_id is not None}) + 1
    assert simhash.simhash_groups(nothing).isEmpty()


def test_packing_places_every_token_once(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    got = packing.pack(docs, path).collect()
    for i, text in enumerate(TEXTS[1:], start=1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
        assert sum(n for _, n in parts) <= packing.CAPACITY
    assert packing.pack(nothing, path).isEmpty()


def test_byte_bpe_equals_tiktoken_and_edits_equal_fresh_tables(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    words = byte_bpe.Vocabulary.load(path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=words.rank, special_tokens={})
    coder, rng = byte_bpe.TextEncoder(words), np.random.default_rng(3)
    letters = list("abcthe  \n\t's019é漢🙂.,-")
    for text in [*filter(None, TEXTS), *("".join(rng.choice(letters, 40)) for _ in range(2000))]:
        ids = coder.encode(text)
        assert ids == reference.encode_ordinary(text) and coder.decode(ids) == text.encode()
    for _ in range(200):
        data = "".join(rng.choice(list("thenigro"), 200)).encode()
        table = byte_bpe.PrefixTable(words, data[:50])
        table.append(data[50:])
        at = int(rng.integers(0, 190))
        table.replace(at, at + 5, b"ing")
        assert table.ids() == byte_bpe.PrefixTable(words, data[:at] + b"ing" + data[at + 5:]).ids()
    rows = byte_bpe.encode_documents(docs, path).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: bytes(r.decoded) for r in rows if r.doc_id} == {i: (t or "").encode() for i, t in enumerate(TEXTS) if i}


def test_repeated_passages_are_found_and_left_once(docs, nothing):
    covered = {(r.doc, r.first): (r.begin, r.end) for r in passages.repeated_spans(docs).collect()}
    assert covered[8, True] == (TEXTS[8].index(SHARED), TEXTS[8].index(SHARED) + len(SHARED))
    assert covered[9, False] == (TEXTS[9].index(SHARED), len(TEXTS[9]))
    assert {d for d, _ in covered} == {6, 7, 8, 9}
    left = passages.remove_repeated_passages(docs)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns and left.count() == docs.count()
    assert texts[8] == TEXTS[8] and SHARED not in texts[9] and texts[7].strip() == "tail" and texts[2] is None
    assert passages.remove_repeated_passages(nothing).isEmpty()


def test_page_text_keeps_the_article_only(spark):
    article = ("<html><head><title>T</title></head><body><nav><ul><li>Home</ul></nav><div class='ad'>Buy</div>"
               "<article><header><h1>Big &amp; small</h1></header><p><b>One\n  two<p>Three<script>x='</p>'</script>"
               "<div class='comments'>first!</div></article><footer>&copy; me</footer></body>")
    plain = [f"<div>Home News Sport About us</div><div>Unique story {i} {story(i, 12)}</div><p>All rights reserved by us"
             for i in range(3)]
    pages = [(0, "http://a.org/1", article), (1, None, None), (2, "x", ""), (3, "http://a.org/2", "<article><p>cut &am<p"),
             *[(10 + i, f"http://b.org/{i}", p) for i, p in enumerate(plain)]]
    got = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].text == "Big & small\nOne two\nThree" and got[0].n_chars == 25
    assert got[1].text == got[2].text == "" and got[3].text == "cut &am"
    for i in range(3):
        assert story(i, 12) in got[10 + i].text and "News" not in got[10 + i].text and "reserved" not in got[10 + i].text


def page_texts(spark, pages):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.main_text(rows).orderBy("page_id").collect()]


def test_unmarked_pages_lose_the_frame_of_their_site_only(spark):
    phrase = "at the end of the day it was"
    own = [f"{story(i, 30)} {phrase} {story(50 + i, 9)}" for i in range(6)]
    own += [own[0]] * 3  # one article at four addresses, each with a date of its own
    pages = [(f"http://c.org/{i}", f"<div>Home News Sport About us</div><p>Seen on day {i}</p><p>{t}</p><p>The end {min(i, 5)}</p>")
             for i, t in enumerate(own)]
    assert page_texts(spark, pages) == [f"Seen on day {i}\n{t}\nThe end {min(i, 5)}" for i, t in enumerate(own)]
    twice = [(f"http://d.org/{i}", f"<p>{own[0]}</p>") for i in range(2)]
    assert page_texts(spark, twice) == [own[0]] * 2


def test_names_drop_what_they_name_and_no_wrapper_or_heading():
    kept = ["<html class='nav-open'><body class='has-sidebar search'>{}</body></html>", "<main class='with-sidebar menu'>{}</main>",
            "<article class='related'>{}</article>", "<div class='has-sidebar'>{}</div>", "<div class='left-sidebar'>{}</div>",
            "<article><h2 id='related-work'>{}</h2></article>", "<article><h2 id='search'>{}</h2></article>",
            "<p id='comments'>{}</p>", "<div data-id='search'>{}</div>", "<section id='search-trees'>{}</section>"]
    for page in kept:
        assert html_text.page_blocks(page.format("Text"))[0] == ["Text"], page
    for name in ("ad", "ad-left", "x sidebar", "page-sidebar", "related-posts", "main-menu", "cookie_notice", "comments-area",
                 "social-share-buttons", "footer-2", "site-header"):
        assert html_text.page_blocks(f"<div class='{name}'>Out</div><div id='{name.split()[-1]}'>Out</div>Text")[0] == ["Text"], name


def test_marked_part_counts_if_it_holds_most_of_the_text():
    cards = "<article>Card one</article><article>Card two</article>"
    assert html_text.page_blocks(f"<div>{SHARED}</div>{cards}") == ([SHARED, "Card one", "Card two"], False)
    assert html_text.page_blocks(f"<article></article><div>{SHARED}</div>") == ([SHARED], False)
    assert html_text.page_blocks(f"<div>Buy</div><article>{SHARED}</article>") == ([SHARED], True)


def test_toxicity_learns_made_up_insults(spark, nothing):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join([*rng.choice(WORDS, 60), *(["blorp"] if i % 4 == 0 else [])]), None, "", "") for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None, "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.row.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= toxicity.REJECT_SCORE) == (i % 4 == 0) for i in range(400, 600))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 451
    untrained = toxicity.train(docs, labels.limit(0))
    assert untrained.isEmpty() and {r.score for r in toxicity.score(docs, untrained).collect()} == {0.5}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.3, (700, 12)), 2)
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, []), (1000, [None] * 12), (1050, [float("nan")] * 12), (1100, [float("inf")] * 12),
           (None, [0.1] * 12), (1150, [0.5, 0.5])]
    got = top_k.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0")
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(best, start=1)}
    assert {tuple(r) for r in got.collect()} == want


def test_top_k_of_a_repeated_query_row(spark):
    vectors = np.round(np.random.default_rng(3).normal(0, 0.3, (300, 8)), 2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = top_k.top_k(spark.createDataFrame(rows + [rows[7]] * 2, "vec_id long, embedding array<double>"), "vec_id = 7")
    whole = np.floor(vectors * 256).astype(int)
    scores = whole @ whole[7]
    best = [i for i in np.lexsort((np.arange(300), -scores)) if i != 7][:5]
    assert sorted(map(tuple, got.collect())) == [(7, r, int(i), int(scores[i])) for r, i in enumerate(best, start=1)]


def test_shards_are_even_and_keep_copies_together(spark, docs, nothing):
    rows = [(i, story(i % 900, 20 + i % 37), None, "", "") for i in range(3000)]
    placed = kd_shards.kd_shards(spark.createDataFrame(rows, DOCS), shards=6).collect()
    sizes, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards_of[r.text_crc32, r["size"]].add(r.shard)
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 5
    assert kd_shards.kd_shards(docs, target_bytes=50_000).count() == docs.count()
    assert kd_shards.kd_shards(nothing, shards=4).isEmpty()


def test_licences_match_whole_units_only(spark, docs, nothing):
    full = "Copyright (c) 2020 Somebody\n" + license_scan.LICENSE_TEXTS["ISC"].upper().replace(",", "")
    more = spark.createDataFrame([
        (50, full, None, "", ""), (51, "Intro\nLICENSED under the Apache License, version 2.0\nmore", None, "", ""),
        (52, "It is said to be Released under the MIT License, they say", None, "", "")], DOCS)
    got = {(r.doc_id, r.license_id, r.whole_text, r.lines) for r in license_scan.license_scan(docs.unionByName(more)).collect()}
    assert got == {(12, "MIT", True, 0), (50, "ISC", True, 0), (51, "Apache-2.0", False, 1)}
    assert license_scan.license_scan(nothing).isEmpty()


def licenses_of(spark, texts):
    found = license_scan.license_scan(spark.createDataFrame([(i, t, None, "", "") for i, t in enumerate(texts)], DOCS))
    whole = {r.doc_id: r.license_id for r in found.where("whole_text").collect()}
    return [whole.get(i) for i in range(len(texts))]


def test_full_texts_of_common_licences_are_found(spark):
    texts = license_texts.long_texts()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    bsd = license_texts.LICENSE_TEXTS["BSD-3-Clause"]
    terms = texts["Apache-2.0"].split("   APPENDIX:")[0]
    moved = texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                     "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    newer = texts["GPL-3.0"].replace("http://", "https://")
    assert licenses_of(spark, [*texts.values(), bsd, terms, moved, newer, terms[:-900]]) == [
        *texts, "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", None]


def test_copyright_notices_do_not_hide_a_licence(spark):
    known = license_texts.LICENSE_TEXTS
    mit, bsd = (known[k].split("\n", 1)[1].strip() for k in ("MIT", "BSD-2-Clause"))
    # The notices are made up for this test.
    texts = [
        "MIT License\n\nCopyright (c) Microsoft Corporation.\n\n" + mit,
        "Copyright Some Company, Inc. and others\n" + mit,
        "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + bsd,
        " ".join(f"Copyright (c) 2020 Somebody {mit}".split()),
        " ".join(f"BSD 2-Clause License Copyright (c) 2020, Somebody. All rights reserved. {bsd}".split()),
        " ".join(f"Copyright Some Company, Inc. {mit}".split()),
        " ".join(f"Copyright (c) 2020 Somebody {license_texts.long_texts()['Apache-2.0']}".split()),
        "Copyright 2020 Somebody. Licensed under the MIT License.",
        "Copyright (c) 2020 Somebody",
    ]
    assert licenses_of(spark, texts) == ["MIT", "MIT", "BSD-2-Clause", "MIT", "BSD-2-Clause", "MIT", "Apache-2.0", "MIT", None]
    # Wherever lines break, no sentence about copyright is taken for a notice.
    every = {**known, **license_texts.long_texts()}
    assert licenses_of(spark, [" ".join(t.split()) for t in every.values()]) == list(every)
    for width in (40, 66, 90):
        assert licenses_of(spark, [textwrap.fill(t, width) for t in known.values()]) == list(known)


def test_toxicity_scoring_remembers_a_bounded_number_of_words():
    hashes = toxicity.WordHashes()
    found = toxicity.features(" ".join(f"w{i}" for i in range(150_000)), hashes)
    assert len(found) == 3 * 150_000 - 3 and len(hashes) <= 100_000
