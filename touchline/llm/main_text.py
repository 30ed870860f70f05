"""The main text of web pages, with site templates removed.

A page's article is found by its markup: what is marked as an article or as
the main part, else the whole body, without elements whose tag, role or class
says that they are menus, forms, adverts, comments and the like.  Only whole
names count: ``site-footer`` names a footer, while ``comments-open`` or
``has-sidebar`` tells something about a page.  An element that holds the main
part is never dropped for its class.

What markup does not say, repetition does.  Containers in the remaining text
are hashed as whole subtrees and counted for each host; a subtree that stands
on a good share of its host's different pages belongs to the template and is
deleted.  Pages with the same main text are copies and count as one, so an
article does not turn into a template by being served or captured often.

Plain paragraphs of an element marked as the article are the page's own words
and stay however often they are repeated.  So does any stretch that holds most
of a page's prose: copies of an article may differ in a date or a counter.
Links and short lines are no prose, so a menu goes even if it is longer than
the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import write_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>""", re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NOT_TEXT = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog"}
# Classes, ids and roles that name an element which is no part of the article, alone or at the end of a longer name.
NOT_TEXT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "footer", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
COMMENT_NAMES = {"comment", "comments", "replies"}
# Longer names that begin with these words describe what stands around them: has-sidebar, no-ads.
DESCRIBES = {"has", "with", "without", "no", "is"}
ONLY_ALONE = {"widget", "search"}  # a text-widget is as likely a part of the article
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "caption", "tr"}
CONTAINERS = {"div", "section", "article", "main", "header", "ul", "ol", "dl", "table", "tbody", "thead", "figure", "address", "details", "fieldset", "center", "body", "html", "hr"} | NOT_TEXT
PROSE_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "figcaption"}
PROSE_CHARS = 100  # from which on a block of another kind is prose too
CLOSED_BY_BLOCKS = {"p"}
CLOSED_BY_ITSELF = {"li", "dt", "dd", "tr", "option"}
LEAST_PAGES = 10
LEAST_SHARE = 0.05


@dataclass(eq=False)
class Element:
    tag: str
    skipped: bool = False
    region: int = 0  # 0 body, 1 main, 2 article
    counted: bool = False  # whether its subtree may prove to be a template
    first: int = 0  # the first text block inside it
    named: str = ""  # "comment" or "other" if its class says that it is no part of the article


@dataclass
class Page:
    """The text blocks of a page's main part, and the containers around them.

    Each container has its hash, its first block and the one after its last, and the characters of prose before either.
    """

    texts: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    prose: int = 0


def _hash(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode("utf-8", "replace")) - (1 << 63)


def named_as(attributes: str) -> str:
    """Whether an element's classes, id or role name it as a ``comment``, as ``other`` matter beside the article, or not (``""``)."""
    found = ""
    for m in MARKS.finditer(attributes):
        for name in m[1].strip("\"'").lower().split():
            words = re.split("[^a-z]+", name)
            last = words[-1]
            if len(words) > 1 and (words[0] in DESCRIBES or last in ONLY_ALONE):
                continue
            if last in COMMENT_NAMES or words[0] in COMMENT_NAMES and last in ("area", "list", "section", "body", "thread"):
                return "comment"
            if last in NOT_TEXT_NAMES:
                found = "other"
    return found


@dataclass
class Block:
    text: str
    prose: int
    region: int
    inside: list[Element]  # the elements around it whose names say that it is no part of the article


class Parser:
    """One pass over the tags of a page, keeping the open elements and the text blocks found."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[tuple[str, int, int]] = []
        self.open = [Element("")]
        self.main_inside: set[Element] = set()  # named elements that hold the page's main part
        self.words: list[str] = []
        self.in_link, self.link_chars = False, 0

    def text(self, written: str) -> None:
        if not self.open[-1].skipped:
            self.words.append(written)
            self.link_chars += len(written) * self.in_link

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.words)).split())
        if text:
            top, own = self.open[-1], max(0, len(text) - self.link_chars)
            prose = own if top.tag in PROSE_BLOCKS or own >= PROSE_CHARS else 0
            self.blocks.append(Block(text, prose, top.region, [e for e in self.open if e.named]))
        self.words.clear()
        self.link_chars = 0

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            if element.counted and element.first < len(self.blocks):
                self.subtrees.append((element.tag, element.first, len(self.blocks)))

    def end_tag(self, tag: str) -> None:
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if depth:
            self.close(depth)

    def start_block(self, tag: str, attributes: str) -> None:
        top = self.open[-1]
        if top.tag in CLOSED_BY_BLOCKS or top.tag in CLOSED_BY_ITSELF and top.tag == tag:
            self.close(len(self.open) - 1)
            top = self.open[-1]
        named = "" if tag in ("html", "body", "main") else named_as(attributes)
        if tag == "article" and named != "comment":
            named = ""
        is_main = tag == "main" or re.search(r"""\b(?:id|role)\s*=\s*["']?main\b""", attributes, re.IGNORECASE)
        region = max(top.region, 2 if tag == "article" else 1 if is_main else 0)
        if region and not named and not any(e.region for e in self.open) and not self.main_inside:
            self.main_inside = {e for e in self.open if e.named == "other"}
        skipped = top.skipped or tag in NOT_TEXT or tag == "header" and region == 0
        plain = tag in TEXT_BLOCKS and region == 2 or tag in ("html", "body", "main", "article")
        self.open.append(Element(tag, skipped, region, not skipped and not plain, len(self.blocks), named))

    def page(self) -> Page:
        """The blocks of the main part, with the subtrees inside it."""
        kept = [all(e in self.main_inside for e in b.inside) for b in self.blocks]
        if not any(kept):  # names that leave nothing tell nothing
            kept = [all(e.named != "comment" for e in b.inside) for b in self.blocks]
        best = max((b.region for b, k in zip(self.blocks, kept, strict=True) if k), default=0)
        own = [b for b, k in zip(self.blocks, kept, strict=True) if k and b.region == best]
        before = list(accumulate((k and b.region == best for b, k in zip(self.blocks, kept, strict=True)), initial=0))
        prose = list(accumulate((b.prose for b in own), initial=0))
        texts = [b.text for b in own]
        inside = [(tag, before[first], before[end]) for tag, first, end in self.subtrees if before[first] < before[end]]
        return Page(texts, [(_hash([tag, *texts[a:b]]), a, b, prose[a], prose[b]) for tag, a, b in inside], prose[-1])


def parse_page(page: str) -> Page:
    parser, at, end = Parser(), 0, len(page)
    while at < end:
        token = TOKEN.search(page, at)
        upto = token.start() if token else end
        if upto > at:
            parser.text(page[at:upto])
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block:
            parser.end_block()
        elif tag in ("br", "td", "th"):
            parser.text(" ")
        elif tag == "a":
            parser.in_link = not token[1]
        if token[1]:
            parser.end_tag(tag)
        elif tag in RAW:
            if tag == "svg" and token[0].endswith("/>"):
                continue
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else end
        elif is_block and tag not in VOID:
            parser.start_block(tag, token[3])
    parser.end_block()
    parser.close(1)
    return parser.page()


def template_runs(found: list[dict], prose: int) -> list[dict]:
    """Stretches of neighbouring template subtrees, without those that hold most of a page's ``prose`` characters."""
    runs: list[dict] = []
    for part in sorted(found, key=lambda f: (f["first"], -f["end"])):
        if runs and part["first"] <= runs[-1]["end"]:
            if part["end"] > runs[-1]["end"]:
                runs[-1] |= {"end": part["end"], "upto": part["upto"]}
        else:
            runs.append(dict(part))
    return [{"first": r["first"], "end": r["end"]} for r in runs if 2 * (r["upto"] - r["begin"]) <= prose]


def host(url_col: str):
    """The host part of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
) -> DataFrame:
    """(id, url, text) of every page: blocks in page order joined by line breaks.

    A subtree is part of the template if it stands on ``least_share`` of the
    host's different pages and on ``least_pages`` of them at least.  Pages whose
    html is NULL, empty or holds no main text have an empty text.  Pages without
    a URL count as one host.
    """
    places = ("first", "end", "begin", "upto")

    @F.arrow_udf("struct<texts: array<string>, content: long, prose: long, subtrees: array<struct<name: long, first: int, end: int, begin: int, upto: int>>>")
    def parse(pages: pa.Array) -> pa.Array:
        def rows() -> Iterator[dict]:
            for page in pages:
                found = parse_page(page.as_py() or "")
                subtrees = [dict(zip(("name", *places), t, strict=True)) for t in found.subtrees]
                yield {"texts": found.texts, "content": _hash(found.texts), "prose": found.prose, "subtrees": subtrees}

        subtree = pa.struct([("name", pa.int64()), *((p, pa.int32()) for p in places)])
        return pa.array(rows(), pa.struct([("texts", pa.list_(pa.string())), ("content", pa.int64()), ("prose", pa.int64()), ("subtrees", pa.list_(subtree))]))

    @F.arrow_udf("array<struct<first: int, end: int>>")
    def runs(found: pa.Array, prose: pa.Array) -> pa.Array:
        made = [template_runs(f, c) for f, c in zip(found.to_pylist(), prose.to_pylist(), strict=True)]
        return pa.array(made, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))

    spark = pages.sparkSession
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host(url_col).alias("host"), parse(html_col).alias("page"))
    parsed = parsed.select(F.monotonically_increasing_id().alias("row"), "id", "url", "host", "page.*")
    parsed = write_table(spark, parsed, "page-blocks")

    names = parsed.select("host", "content", F.explode("subtrees.name").alias("name")).distinct()
    often = names.groupBy("host", "name").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    hosts = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    templates = often.join(hosts, "host").where(F.col("pages") >= least_share * F.col("all_pages")).select("host", "name")
    placed = parsed.select("row", "host", "prose", F.inline("subtrees")).join(templates, ["host", "name"])
    found = placed.groupBy("row", "prose").agg(F.collect_set(F.struct(*places)).alias("found"))
    # Written first, so that Spark knows its size and moves the texts only if many pages have templates.
    gone = write_table(spark, found.select("row", runs("found", "prose").alias("gone")), "page-templates")

    own = F.filter("texts", lambda _, at: ~F.exists("gone", lambda g: (g["first"] <= at) & (at < g["end"])))
    kept = F.when(F.col("gone").isNull(), F.col("texts")).otherwise(own)
    return parsed.select("row", "id", "url", "texts").join(gone, "row", "left").select("id", "url", F.array_join(kept, "\n").alias("text"))
