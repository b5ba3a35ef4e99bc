"""The main text of web pages, found by how much text lies on each tag path.

A page is cut into blocks of text. Every block has a tag path: the block elements, with
their classes, from the root down to it. Running text has long blocks with many
punctuation marks on few paths; menus and lists of links have short ones without. For
each path, text and punctuation per block are fused into one ratio, which is smoothed over
neighbouring blocks. Paths above a threshold show which part of the page is the article,
and that part is kept whole, with its short lines.

Elements that say themselves that they are no article text are left out before: menus,
forms, notices, adverts, comments of readers and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.sources.tables import load_table

# Weights of a block and its neighbours on both sides.
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])
# Part of the page's average ratio, weighted by text, that a content path reaches.
THRESHOLD = 0.5

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|noembed|noframes|xmp)(?![^\s/>])" + _ATTRIBUTES + r">.*?(?:</(?P=raw)(?![^\s/>])[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>" + _ATTRIBUTES + r")>?"
    r"|<[!?/][^>]*>?",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'<>]+)))?""")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")

_SECTIONS = set("html body main article section div td center details".split())
_BLOCKS = _SECTIONS | set(
    "address aside blockquote caption dd dialog dir dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr"
    " legend li menu nav ol optgroup option p pre search summary table tbody tfoot th thead tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_IN_HEAD = set("base link meta basefont bgsound".split())
# An element of the first kind ends an open one of the second, unless one of the third is between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
# Elements, roles and words of class names or ids that are not article text.
_OTHER_TAGS = set("head nav footer aside form button select datalist dialog menu search svg math canvas object audio video".split())
_OTHER_ROLES = set("navigation banner complementary contentinfo search form dialog alertdialog menu menubar toolbar alert".split())
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal overlay"
    " newsletter subscribe signup login comment comments disqus respond replies sidebar widget menu nav navbar navigation breadcrumb breadcrumbs"
    " footer share sharing social related recommended pagination pager search".split()
)
_HEADER_NAMES = set("header masthead topbar".split())


class Block(NamedTuple):
    text: str
    path: int
    section: int
    article: int
    tag: str


class Page:
    """Blocks of a page and, for each path, its parent (paths are numbered from the root, 0)."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.parents = [0]
        self.tags = [""]


class _Open(NamedTuple):
    tag: str
    path: int
    section: int
    article: int
    skipped: bool


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it isn't article text. An article's own header is part of it."""
    if tag in _OTHER_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes.strip("/ \t\r\n"):
        return False
    found = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values).lower())
    if tag in ("html", "body"):
        return False
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    if hidden or found.get("role") in _OTHER_ROLES:
        return True
    names = f"{found.get('class', '')} {found.get('id', '')}"
    if tag in ("main", "article"):
        return not {"comment", "ad", "related", "sponsored"}.isdisjoint(names.split())
    words = set(re.split(r"[^a-z]+", names))
    return not words.isdisjoint(_OTHER_NAMES) or (not in_article and not words.isdisjoint(_HEADER_NAMES))


def read_page(source: str) -> Page:
    """Cut a page into blocks of text, without those that say they are no article text."""
    page, paths = Page(), {}
    stack, open_tags = [_Open("", 0, 0, 0, False)], Counter()
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            at = next(e for e in reversed(stack) if e.tag in _BLOCKS or not e.tag)
            page.blocks.append(Block(text, at.path, at.section, at.article, at.tag))

    def close(tags: set[str]) -> None:
        while len(stack) > 1:
            last = stack.pop()
            open_tags[last.tag] -= 1
            if last.tag in tags:
                break

    def within(tags: set[str], limits: set[str]) -> bool:
        return any(open_tags[t] > 0 for t in tags) and next((e.tag in tags for e in reversed(stack) if e.tag in tags or e.tag in limits), False)

    done = 0
    for token in _TOKEN.finditer(source):
        if token.start() > done and not stack[-1].skipped:
            parts.append(html.unescape(source[done : token.start()]))
        done = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            end_block()
        if token["end"]:
            if open_tags[tag] > 0:
                close({tag})
            continue
        if tag == "br":
            parts.append(" ")
        if open_tags["head"] > 0 and tag not in _IN_HEAD:
            close({"head"})
        if tag in _EMPTY:
            continue
        if tag in _BLOCKS and open_tags["p"] > 0:
            close({"p"})
        if tag in _ENDS and within(*_ENDS[tag]):
            close(_ENDS[tag][0])
        above = stack[-1]
        skipped = above.skipped or _is_other(tag, token["attributes"], above.article > 0)
        path, section, article = above.path, above.section, above.article
        if tag in _BLOCKS:
            name = next(("".join(v) for n, *v in _ATTRIBUTE.findall(token["attributes"]) if n.lower() == "class"), "")
            path = paths.setdefault((above.path, tag, name), len(page.parents))
            if path == len(page.parents):
                page.parents.append(above.path)
                page.tags.append(tag)
            section = path if tag in _SECTIONS else section
            article = path if tag in ("article", "main") else article
        stack.append(_Open(tag, path, section, article, skipped))
        open_tags[tag] += 1
    if not stack[-1].skipped:
        parts.append(html.unescape(source[done:]))
    end_block()
    return page


def path_ratios(blocks: list[Block], n_paths: int) -> np.ndarray:
    """For each path, its blocks' text and punctuation fused and smoothed over neighbouring blocks."""
    paths = np.array([b.path for b in blocks])
    count = np.maximum(np.bincount(paths, minlength=n_paths), 1)
    chars = np.bincount(paths, [len(b.text) for b in blocks], n_paths) / count
    marks = np.bincount(paths, [len(_PUNCTUATION.findall(b.text)) for b in blocks], n_paths) / count
    fused = np.sqrt(chars * (1 + marks))[paths]
    beside = len(SMOOTHING) // 2
    smooth = np.convolve(np.pad(fused, beside, mode="edge"), SMOOTHING, "valid")
    return np.bincount(paths, smooth, n_paths) / count


def content_blocks(page: Page) -> list[Block]:
    """The blocks of the article, in page order."""
    blocks = page.blocks
    if not blocks:
        return []
    ratios = path_ratios(blocks, len(page.parents))
    chars = np.array([len(b.text) for b in blocks])
    own = ratios[[b.path for b in blocks]]
    if any(b.article for b in blocks):
        weight = np.bincount([b.article for b in blocks], own * chars, len(page.parents))
        weight[0] = 0
        chosen = int(weight.argmax())
        inside = _below(page.parents, {chosen})
        # An article within an article is a reader's comment on it.
        return [b for b in blocks if b.article == chosen or (page.tags[chosen] == "main" and inside[b.article])]
    content = own >= THRESHOLD * np.average(own, weights=chars)
    sections = {b.section for b, c in zip(blocks, content) if c}
    inside = _below(page.parents, sections)
    around = np.zeros(len(page.parents), bool)
    around[list(sections)] = True
    for path in range(len(page.parents) - 1, 0, -1):
        around[page.parents[path]] |= around[path]
    # The headline can stand above the part with the text.
    return [b for b in blocks if inside[b.section] or (b.tag == "h1" and around[b.section])]


def _below(parents: list[int], tops: set[int]) -> list[bool]:
    """For each path, whether it is one of ``tops`` or leads through one."""
    inside = [0 in tops]
    for path in range(1, len(parents)):
        inside.append(path in tops or (inside[parents[path]] and parents[path] != 0))
    return inside


def page_text(source: str | None) -> str:
    """Main text of an HTML page: its blocks joined by a space; empty if there is none."""
    return " ".join(b.text for b in content_blocks(read_page(source or "")))


def main_text(source: Column) -> Column:
    """Main text of a column of HTML pages; never null. See :func:`page_text`."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(p.as_py()) for p in pages], pa.string())

    return of(source)


def texts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
