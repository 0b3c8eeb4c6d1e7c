"""Main text of web pages, with boilerplate found by markup and by repetition.

Where a page says what is what - navigation, adverts, footers, forms, an article
that holds most of the text - its markup decides.  Text that no markup accounts for,
as on pages without such an article, is compared across the pages of its host: a
block that recurs, whole, on a good share of them is part of the site's frame and
goes.  Phrases inside a block never go, nor does text that merely has a copy: pages
with the same longest block are copies of one story and count as one page.
Repetition never removes text inside an article, since articles may quote or copy
one another.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import written

# A block is boilerplate if it is on this share of a host's distinct pages, and on this many at least.
BOILERPLATE_SHARE = 0.3
BOILERPLATE_PAGES = 3

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
DROPPED = RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "svg", "canvas",
                 "object", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
         "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr",
         "ul"} | DROPPED
# Names of things outside the article, and words that only say where one is or what holds it.
OUTSIDE_NAME = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter"
    r"|subscribe|menu\w*|nav|navbar|navigation|breadcrumbs?|sidebar\w*|widget|footer|masthead|site-header"
    r"|comments?|disqus|respond|replies|share|social|related|recommended|complementary|contentinfo|search)"
)
PLACE = (
    r"(?:site|page|main|header|top|bottom|left|right|primary|secondary|global|mobile|sticky|post|entry|article|container"
    r"|wrapper|wrap|outer|inner|area|bar|box|block|section|list|items?|links?|icons?|buttons?|form|posts|articles"
    r"|stories|content|media|text|slot|unit|\d+)"
)
# A whole class, id or role made of such words; a side bar's side alone may be the layout of all the page.
OUTSIDE = re.compile(
    rf"(?:^|\s)(?!(?:left|right)[_-]+sidebar(?:\s|$)|sidebar[_-]+(?:left|right)(?:\s|$))"
    rf"(?:{PLACE}[_-]+)*{OUTSIDE_NAME}(?:[_-]+(?:{OUTSIDE_NAME}|{PLACE}))*(?:\s|$)",
    re.I,
)
# Their ids are made from their words.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "a", "span"}
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|main|post-content|entry-content|article-body)(?:$|[\s_-])", re.I)


def _role(tag: str, attributes: str, in_article: bool) -> str:
    """``drop``, ``article`` or nothing for an opening tag."""
    if tag in DROPPED or tag == "header" and not in_article:
        return "drop"
    if tag in ("html", "body"):
        return ""  # their names, and being hidden until a script has run, say nothing about the text
    if attributes:
        names = " ".join(a or b or c for kind, a, b, c in NAMES.findall(attributes)
                         if tag not in TITLED or kind.lower() != "id")
        if HIDDEN.search(attributes) or tag not in ("main", "article") and OUTSIDE.search(names):
            return "drop"
        if ARTICLE.search(names):
            return "article"
    return "article" if tag in ("article", "main") else ""


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether they are from a marked article.

    The marked part counts as the article only if it holds most of the text, since
    pages also mark teasers of other stories; otherwise all blocks are returned.
    White space inside a block is one space.  Unclosed elements end with the
    element around them; a tag cut off by the end of the page is ignored.
    """
    blocks: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, str]] = []
    dropped = inside = 0
    text: list[str] = []
    at = 0

    def flush():
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append((words, inside > 0))

    while True:
        found = MARKUP.search(page, at)
        if not dropped:
            text.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK and not dropped:
            flush()
        elif tag == "br":
            text.append(" ")
        if found["close"]:
            names = [t for t, _ in open_tags]
            if tag in names:
                while open_tags:
                    name, role = open_tags.pop()
                    dropped -= role == "drop"
                    inside -= role == "article"
                    if name == tag:
                        break
            continue
        if tag in VOID:
            continue
        role = _role(tag, found["attributes"], inside > 0)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
            _, last = open_tags.pop()  # a new one closes the one before
            dropped -= last == "drop"
            inside -= last == "article"
        open_tags.append((tag, role))
        dropped += role == "drop"
        inside += role == "article"
    flush()
    article = [words for words, marked in blocks if marked]
    if 2 * sum(map(len, article)) > sum(len(words) for words, _ in blocks):
        return article, True
    return [words for words, _ in blocks], False


def _blocks(pages: DataFrame) -> DataFrame:
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(h or "") for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"],
                                "text": ["\n".join(b) for b, _ in found], "marked": [m for _, m in found]})

    return written(pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, marked boolean"), "page-blocks")


def _boilerplate(pages: DataFrame) -> DataFrame:
    """``host`` and ``common``, the hashes of the blocks that recur across its ``pages``.

    A host has few of them, since each takes up its share of the pages.
    """
    sized = F.transform(F.split("text", "\n"), lambda b: F.struct(F.char_length(b).alias("size"), F.xxhash64(b).alias("block")))
    stories = pages.select("host", F.array_max(sized)["block"].alias("story"), sized["block"].alias("blocks"))
    totals = stories.select("host", "story").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of"))
    seen = stories.select("host", "story", F.explode("blocks").alias("block")).distinct()
    often = seen.groupBy("host", "block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= BOILERPLATE_PAGES)
    return often.join(totals, "host").where(F.col("n") >= BOILERPLATE_SHARE * F.col("of")).groupBy("host").agg(
        F.collect_list("block").alias("common"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks of the main text are joined by line breaks in page order, with white space
    inside a block reduced to single blanks.  Null and empty pages have an empty text.
    Rows come out one for one.
    """
    blocks = _blocks(pages)
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    unmarked = blocks.where("not marked and text <> ''").withColumn("host", F.lower(host))
    own = F.filter(F.split("text", "\n"), lambda b: ~F.array_contains("common", F.xxhash64(b)))
    kept = unmarked.join(_boilerplate(unmarked), "host", "left").select(
        "page_id", "url", F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(own, "\n")).alias("text"))
    return blocks.where("marked or text = ''").select("page_id", "url", "text").unionByName(kept).withColumn(
        "n_chars", F.char_length("text").cast("long"))
