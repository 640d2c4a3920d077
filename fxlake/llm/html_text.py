"""Main text of web pages, freed of what repeats across the pages of a host.

The markup settles most blocks: what stands in an article is its text, and what stands in menus,
footers, adverts, forms and the like is not.  Any other block is judged by the host's pages
together.  The words outside articles make one stream for each page.  In the suffix array of all
streams of a host, suffixes that begin with the same words stand together; where a long run of words
comes from enough of the host's pages, it is boilerplate.  Only the first words of each suffix decide,
so Spark groups suffixes by them, which splits even the largest host over many tasks.
A block is kept unless repeated runs cover most of its words.

A host's pages also tell which blocks of an article are no part of it, such as adverts and notices
whose names say nothing: those of some length that most of its pages hold word for word.

Pages count by their text: a text under several urls of a host is one page, and no copy loses it.

Defined results: a page that is null or has no text of its own gives an empty string; a null
url counts as a host of its own; rows with the same page_id are extracted separately.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

RUN_WORDS = 8
"""Words that pages must share for a run to count as repeated."""

LEAST_PAGES = 3
LEAST_SHARE = 0.01
"""Pages that must hold a repeated run: so many, and so large a part of the host's."""

NOTICE_PAGES = 10
NOTICE_SHARE = 0.5
"""Pages that must hold a block of an article before it counts as a notice: so many, and more than this part of the host's.

Articles quote each other and are published in several versions, so fewer pages prove nothing."""

_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
"""What stands in a tag after its name; a quote opens a value only after an equals sign."""

_SILENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES}(?:(?<=/)>|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)",
    re.DOTALL | re.IGNORECASE)
_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*>|</[^>]*>")
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ANCHORS = frozenset("section h1 h2 h3 h4 h5 h6".split())
"""Elements whose id is made from their heading, and says nothing of their part in the page."""
_FRAME = frozenset("nav footer aside form menu button dialog".split())
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice alert sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer comment comments reply replies respond share sharing social related "
    "newsletter subscribe signup popup modal complementary contentinfo "
    "ad-banner ad-container ad-slot ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice comment-form comment-list "
    "comments-area comments-section main-nav nav-menu site-nav post-navigation site-footer page-footer related-articles related-posts "
    "share-buttons social-links social-share newsletter-signup".split())


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the page's own text, by its tag or a whole name it has."""
    if tag in _FRAME or (tag == "header" and not in_article):
        return True
    # an inline element is part of a sentence, whatever its name
    if tag in ("html", "body", "main") or tag in _INLINE or "=" not in attributes:
        return False
    naming = ("class", "role") if tag in _ANCHORS else ("class", "role", "id")
    return any(
        not _FRAME_NAMES.isdisjoint("".join(value).lower().split())
        for name, *value in _ATTRIBUTE.findall(attributes) if name.lower() in naming)


def _around_text(tags: list[re.Match]) -> set[int]:
    """Where the elements start that are or hold the page's `main`, or the first `article` in it or of a page without one.

    Later articles can be comments or teasers, so elements around those are judged like any other.
    """
    starts = {"main": [], "article": []}
    for m in tags:
        if not m[1] and (m[2] or "").lower() in starts:
            starts[m[2].lower()].append(m.start())
    inner = starts["main"][:1]
    inner += [at for at in starts["article"] if not inner or at > inner[0]][:1]
    if not inner:
        return set()
    around, opened = set(), {}
    for m in tags:
        tag = (m[2] or "").lower()
        if not tag or tag in _VOID or m[3].endswith("/"):
            continue
        if not m[1]:
            opened.setdefault(tag, []).append(m.start())
        elif opened.get(tag):
            start = opened[tag].pop()
            if any(start <= at < m.start() for at in inner):
                around.add(start)
    # an element that is never closed reaches to the end of the page
    return around | {start for left in opened.values() for start in left if start <= inner[-1]}


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(kind, text) of each block: text of an `article`, part of the page's `frame`, or `loose`."""
    page = _SILENT.sub(" ", page)
    blocks, parts, article, frame, at = [], [], 0, None, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(("frame" if frame else "article" if article else "loose", text))
        parts.clear()

    tags = list(_TAG.finditer(page))
    around = _around_text(tags)
    for m in tags:
        parts.append(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        ends, plain = m[1] == "/", tag in _VOID or (m[3] or "").endswith("/")
        if frame and tag == frame[0] and not plain:
            if ends and frame[1] == 1:
                close()
                frame = None
                continue
            frame = (tag, frame[1] + (-1 if ends else 1))
        elif tag and not frame and not ends and not plain and m.start() not in around and _is_frame(tag, m[3], article > 0):
            close()
            frame = (tag, 1)
            continue
        if tag in _INLINE:
            parts.append(" " if tag == "br" else "")
        elif tag:
            close()
            if tag in ("article", "main") and not frame:
                article = max(0, article + (-1 if ends else 1))
    parts.append(page[at:])
    close()
    return blocks


def parse_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the blocks of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))
        for batch in batches:
            blocks = [[{"kind": k, "text": t} for k, t in page_blocks(p.as_py() or "")] for p in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(blocks, kind)], ["page_id", "url", "blocks"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, blocks array<struct<kind: string, text: string>>")


def _host() -> Column:
    """Hash of the host that a url names."""
    return F.xxhash64(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit("")))


def _content() -> Column:
    """Hash of all blocks that may be the page's own text."""
    return F.xxhash64(F.filter("blocks", lambda b: b["kind"] != "frame"))


def without_notices(parsed: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """`parsed` without the blocks of `least` words or more in articles that most pages of their host hold."""
    long = lambda b: (b["kind"] == "article") & (F.size(F.split(b["text"], " ")) >= least)
    pages = parsed.select(_host().alias("host"), _content().alias("content"), "blocks")
    counts = pages.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= NOTICE_PAGES)
    held = (
        pages.select("host", "content", F.explode(F.transform(F.filter("blocks", long), lambda b: F.xxhash64(b["text"]))).alias("block"))
        .distinct().groupBy("host", "block").agg(F.count("*").alias("n")).where(F.col("n") >= NOTICE_PAGES))
    # more than half of the pages hold each, so a host has at most twice as many as a page has blocks
    notices = materialise(
        held.join(counts, "host").where(F.col("n") > NOTICE_SHARE * F.col("pages")).groupBy("host").agg(F.collect_set("block").alias("notices")),
        "notices")
    own = F.filter("blocks", lambda b: ~(long(b) & F.array_contains("notices", F.xxhash64(b["text"]))))
    return parsed.withColumn("host", _host()).join(notices, "host", "left").select(
        "page_id", "url", F.when(F.col("notices").isNull(), F.col("blocks")).otherwise(own).alias("blocks"))


def repeated_runs(parsed: DataFrame, size: int = RUN_WORDS) -> DataFrame:
    """(page_id, version, place) of each word outside articles that a run repeated on another page begins with.

    Places count the words of the page's stream from 0; `version` tells apart different pages with
    the same page_id.
    """
    outside = F.filter("blocks", lambda b: b["kind"] != "article")
    streams = parsed.select(
        "page_id", F.xxhash64("blocks").alias("version"), _host().alias("host"), _content().alias("content"),
        F.exists("blocks", lambda b: b["kind"] == "loose").alias("loose"),
        F.split(F.array_join(F.transform(outside, lambda b: b["text"]), " "), " ").alias("words"))
    # the last words of a stream begin no run of the whole size
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.xxhash64("host", F.slice("words", i, size)))
    suffixes = streams.where(F.size("words") >= size).select(
        "page_id", "version", "host", "content", "loose", F.posexplode(runs).alias("place", "prefix"))
    # only hosts with a block to judge need their runs counted
    judged = streams.where("loose").select("host").distinct()
    pages = streams.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages")).join(judged, "host", "left_semi")
    held = suffixes.select("host", "prefix", "content").distinct().groupBy("host", "prefix").agg(F.count("*").alias("n"))
    shared = held.where(F.col("n") >= LEAST_PAGES).join(pages, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages")).select("prefix")
    return suffixes.where("loose").join(shared, "prefix", "left_semi").select("page_id", "version", "place")


def extract_text(pages: DataFrame, size: int = RUN_WORDS) -> DataFrame:
    """page_id, url and the main text of every page, its blocks joined by blank lines."""
    parsed = without_notices(materialise(parse_pages(pages), "parsed-pages"), size)
    joined = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n")
    loose = F.exists("blocks", lambda b: b["kind"] == "loose")
    settled = parsed.where(~loose).select(
        "page_id", "url", joined(F.filter("blocks", lambda b: b["kind"] == "article")).alias("text"))
    starts = repeated_runs(parsed, size).groupBy("page_id", "version").agg(F.sort_array(F.collect_set("place")).alias("starts"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, begins in zip(batch["blocks"].to_pylist(), batch["starts"].to_pylist(), strict=True):
                covered = {p + k for p in begins or () for k in range(size)}
                kept, place = [], 0
                for block in blocks:
                    if block["kind"] == "article":
                        kept.append(block["text"])
                        continue
                    n = block["text"].count(" ") + 1
                    repeated = sum(p in covered for p in range(place, place + n))
                    place += n
                    if block["kind"] == "loose" and 2 * repeated < n:
                        kept.append(block["text"])
                texts.append("\n\n".join(kept))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    judged = parsed.where(loose).withColumn("version", F.xxhash64("blocks")).join(starts, ["page_id", "version"], "left").mapInArrow(judge, settled.schema)
    return settled.unionByName(judged)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
