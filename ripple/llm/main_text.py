"""Main text of web pages by composite text density.

Each element's density is its characters per tag, lowered by the share of linked text.  The main text is the element
whose children have the largest sum of densities, with the article around it.  On pages that mark no article, it is also
what is as dense elsewhere, and the headings.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import slices
from ripple.sources.tables import load

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: An opening tag ends an open element of these names, up to the element that holds both.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_HOLDERS = frozenset("ul ol menu dl table tbody thead tfoot select td th".split())
#: Elements, and words in the class, id or role of elements, that are not part of an article.
_APART = frozenset("nav footer aside form button dialog menu input canvas".split())
_APART_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion recommended related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that may stand beside those in such a name; with any other word (share-price) it names a subject.
_PLACE_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons card cards center col column container content custom dropdown "
    "element entry field fixed foot footer form global group head header icon icons id inner input item items js left "
    "letter link links list lists main media mobile module more news outer overlay page panel plugin post posts primary "
    "right row section secondary site slot small sticky stories sub tabs text title top unit up ups view wrap wrapper "
    "zone".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that say that an article is inside.
_ARTICLE = frozenset(("article", "main", "h1"))


class _Element:
    __slots__ = ("apart", "article", "characters", "density", "items", "link_characters", "link_tags", "parent",
                 "tag", "tags")

    def __init__(self, tag: str, parent: _Element | None, apart: bool = False) -> None:
        self.tag, self.parent, self.apart, self.article = tag, parent, apart, tag in _ARTICLE
        self.items: list[_Element | str] = []
        self.characters = self.tags = self.link_characters = self.link_tags = 0
        self.density = 0.0


def _names_apart(name: str) -> bool:
    """Whether a class, id or role says that its element is not part of an article."""
    words = {x.lower() for x in _WORD.findall(name)}
    return not words.isdisjoint(_APART_WORDS) and words <= _APART_WORDS | _PLACE_WORDS


def _is_apart(tag: str, more: str) -> bool:
    if tag in _APART or tag == "header":
        return True
    if len(more) < 4 or tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(more):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and "true" in value:
            return True
        if name in ("class", "id", "role") and any(map(_names_apart, value.strip("\"'").split())):
            return True
    return False


def _parsed(page: str) -> _Element:
    """The page's elements and texts; unclosed elements end where their parents do."""
    root = here = _Element("html", None)
    opened = Counter(["html"])
    at = 0

    def leave(node: _Element, until: _Element) -> _Element:
        while node is not until:
            opened[node.tag] -= 1
            node = node.parent
        return until

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            here.items.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if opened[tag] > (tag == "html"):
                node = here
                while node.tag != tag:
                    node = node.parent
                here = leave(here, node.parent or root)
            continue
        if tag in _VOID:
            here.items.append("\n" if tag != "hr" else _Element(tag, here))
            continue
        if tag in _BLOCKS and tag != "html":  # a block ends an open paragraph
            node = here
            while node is not None and node.tag not in _BLOCKS:
                node = node.parent
            if node is not None and node.tag == "p":
                here = leave(here, node.parent)
        if tag in _ENDS:
            node = here
            while node is not None and node.tag not in _HOLDERS and node.tag not in _ENDS[tag]:
                node = node.parent
            if node is not None and node.tag in _ENDS[tag]:
                here = leave(here, node.parent)
        element = _Element(tag, here, _is_apart(tag, token["more"]))
        here.items.append(element)
        opened[tag] += 1
        here = element
    here.items.append(page[at:])
    return root


def _in_order(root: _Element) -> list[_Element]:
    """Elements, parents before children."""
    every = [root]
    for node in every:
        every.extend(x for x in node.items if isinstance(x, _Element))
    return every


def _main(root: _Element) -> list[_Element]:
    """The elements that make up the main text, in page order."""
    every = _in_order(root)
    for node in reversed(every):
        node.article |= any(x.article for x in node.items if isinstance(x, _Element))
    # What is set apart has no share in the densities, unless it holds the article itself.
    for node in every:
        node.items = [x for x in node.items if isinstance(x, str) or not x.apart or x.article]
    every = _in_order(root)
    for node in reversed(every):
        for x in node.items:
            if isinstance(x, str):
                node.characters += len(x.strip())
            else:
                node.characters += x.characters
                node.tags += x.tags + 1
                node.link_characters += x.link_characters
                node.link_tags += x.link_tags + (x.tag == "a")
        if node.tag == "a":
            node.link_characters = node.characters
    linked = root.link_characters / max(root.characters, 1)
    for node in every:
        if node.characters:
            plain = max(node.characters - node.link_characters, 1)
            base = math.log(node.characters / plain * node.link_characters + linked * node.characters + math.e)
            ratio = node.characters / max(node.link_characters, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.characters / max(node.tags, 1) * math.log(max(ratio, 1)) / max(math.log(base), 1)
    sums = {node: sum(x.density for x in node.items if isinstance(x, _Element)) for node in every}
    best = max(every, key=sums.get)
    # The body's density is the threshold: an article around the best element that reaches it is taken whole.
    path = [best]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    whole = [x for x in path if x.tag in ("article", "main") and x.density >= path[-1].density]
    return whole[:1] or _dense(root, every, sums, best, min(x.density for x in path))


def _dense(root: _Element, every: list[_Element], sums: dict[_Element, float], best: _Element,
           least: float) -> list[_Element]:
    """``best``, the densest part of each block with a density of ``least`` and more, and the headings of them."""
    densest, kept = {}, {best}
    for node in reversed(every):
        inside = [x for x in node.items if isinstance(x, _Element)]
        densest[node] = max([node, *(densest[x] for x in inside)], key=lambda x: sums[x] or x.density)
        if node.tag in _BLOCKS and node.density >= least and node.density > 0:
            kept.add(densest[node])
    holds = set(kept)
    for node in reversed(every):
        inside = [x for x in node.items if isinstance(x, _Element)]
        if any(x in holds for x in inside):
            holds.add(node)
        # A heading belongs to what follows it; the page's own may stand apart from its text, but is no mere link.
        follows = False
        for x in reversed(inside):
            if x.tag not in _HEADINGS:
                follows = x in holds
            elif x.density > 0 and (follows or x.tag == "h1"):
                kept.add(x)
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node in kept:
            found.append(node)
        else:
            stack.extend(x for x in reversed(node.items) if isinstance(x, _Element))
    return found


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in order, two line breaks between them."""
    if not page:
        return ""
    blocks, words = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append(text)
        words.clear()

    stack: list[_Element | str | None] = [x for part in reversed(_main(_parsed(page))) for x in (None, part)]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            words.append(item)
        else:
            block = item.tag in _BLOCKS
            if block:
                end()
                stack.append(None)
            elif item.tag in ("td", "th"):
                words.append(" ")
            stack.extend(reversed(item.items))
    end()
    return "\n\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.  White
    space within a block becomes one blank, character references are decoded.  NULL, empty and blank pages have an empty
    text.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(found, pa.string()),
                "n_chars": pa.array(map(len, found), pa.int64())})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(load(spark, folder, "pages"))
