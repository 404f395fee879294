"""Main text of web pages by composite text density.

Each page is parsed into its tree. A node's density is its number of characters per tag, raised
where it has little link text and lowered where it has much. The node whose children have the
largest sum of densities is the core of the article. The least dense node on the way from there up
to the body sets a threshold; the densest part of every other branch that reaches it is kept too.
All parts are joined in page order.

Density grows with size, so short parts of an article would miss the threshold. Hence a branch needs
only a share of it, headings before the core are kept, and so is all of the ``<article>`` or
``<main>`` around the core, apart from lists of links.

Parts that are never article text are skipped: scripts, styles, menus, page headers and footers,
sidebars, forms, and elements whose class or id names adverts, notices or comments. Forms and such
names don't count where they wrap the article itself.

Defined cases: a NULL page is empty; a page without text outside such parts has an empty result.
Broken markup is read like browsers do: unclosed elements end with the one around them, and a new
paragraph ends an open one. Rows with equal ids are read one by one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salescast.llm.rows import read, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|template|textarea|svg)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

SKIPPED = frozenset(
    "head nav footer aside button select iframe noscript object dialog menu".split())
NAMES_OF_EXTRAS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter"
    r"|subscribe|comments?|disqus|respond|sidebar|widget|related|share|social|menu|nav|navigation"
    r"|breadcrumbs?|footer|masthead)")
# A whole class or id, or its first part: "sidebar-left", but not "no-sidebar".
SKIPPED_NAMES = re.compile(rf"(?:^|\s){NAMES_OF_EXTRAS}(?=$|[\s_-])", re.I)
# Inside an article, where "related-work" can be a chapter, a further part has to name a list or box.
SKIPPED_IN_ARTICLES = re.compile(
    rf"(?:^|\s){NAMES_OF_EXTRAS}(?:[_-]+(?:{NAMES_OF_EXTRAS}|area|bars?|block|box|buttons?|container"
    r"|form|icons?|inner|items?|left|links?|list|media|posts?|articles?|right|section|slot|stories"
    r"|thread|top|bottom|unit|wrap|wrapper|\d+))*(?=$|\s)", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends open elements of these names, up to the nearest list or table around it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table body".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Share of the threshold that other parts of an article must reach.
PART_DENSITY = 0.5


class Node:
    """An element: counts of all it contains, and the ranges of text pieces and nodes it spans."""

    __slots__ = ("name", "parent", "skipped", "doubtful", "link", "chars", "link_chars", "tags",
                 "link_tags", "articles", "begin", "end", "index", "after", "density",
                 "density_sum", "core")

    def __init__(self, name: str, parent: Node | None, begin: int, index: int):
        self.name, self.parent, self.begin, self.end = name, parent, begin, begin
        self.index, self.after = index, index + 1
        self.skipped = parent is not None and parent.skipped
        self.doubtful = False
        self.link = name == "a" or (parent is not None and parent.link)
        self.chars = self.link_chars = self.link_tags = self.articles = 0
        self.tags = 1
        self.density = self.density_sum = 0.0
        self.core = self

    def mostly_links(self) -> bool:
        return self.link_chars * 2 > self.chars


def is_skipped(name: str, parent: Node) -> bool:
    if name == "header":
        while parent is not None and parent.name not in ARTICLES:
            parent = parent.parent
        return parent is None
    return name in SKIPPED


def is_doubtful(name: str, attributes: str, parent: Node) -> bool:
    """Whether an element is to be skipped unless it turns out to wrap the article."""
    if name == "form":
        return True
    found = ["".join(names) for names in NAMES.findall(attributes)]
    if not any(map(SKIPPED_NAMES.search, found)):
        return False
    while parent is not None and parent.name not in ARTICLES:
        parent = parent.parent
    return parent is None or any(map(SKIPPED_IN_ARTICLES.search, found))


def parse(page: str) -> tuple[list[Node], list[str]]:
    """The nodes, each after its parent, and the pieces of text outside skipped parts."""
    top = Node("body", None, 0, 0)
    nodes, pieces, at = [top], [], 0
    current = top

    def add_text(raw: str) -> None:
        if raw and not current.skipped:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            size = len(text) - text.count(" ")
            current.chars += size
            if current.link:
                current.link_chars += size

    def close(until: Node) -> None:
        """End all open elements inside ``until``, and itself."""
        nonlocal current
        while True:
            ended, current = current, current.parent
            ended.end, ended.after = len(pieces), len(nodes)
            if ended.name in ARTICLES and ended.chars and not ended.doubtful:
                ended.articles += 1
            current.articles += ended.articles
            current.chars += ended.chars
            current.link_chars += ended.link_chars
            current.tags += ended.tags
            current.link_tags += ended.link_tags + (ended.name == "a")
            if ended is until:
                return

    def open_one(names: tuple[str, ...], stop: frozenset[str]) -> Node | None:
        node = current
        while node.parent is not None and node.name not in stop:
            if node.name in names:
                return node
            node = node.parent
        return None

    for tag in MARKUP.finditer(page):
        add_text(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if name not in INLINE and not current.skipped:
            pieces.append(" ")
        if tag[2]:
            found = open_one((name,), frozenset())
            if found is not None:
                close(found)
            continue
        if name in EMPTY:
            current.tags += 1
            continue
        ended = open_one(ENDS[name], CONTAINERS) if name in ENDS else (
            None if name in INLINE else open_one(("p",), CONTAINERS))
        if ended is not None:
            close(ended)
        current = Node(name, current, len(pieces), len(nodes))
        current.skipped = current.skipped or is_skipped(name, current.parent)
        current.doubtful = not current.skipped and is_doubtful(name, tag[4], current.parent)
        nodes.append(current)
    add_text(page[at:])
    if current is not top:
        outer = current
        while outer.parent is not top:
            outer = outer.parent
        close(outer)
    top.end, top.after = len(pieces), len(nodes)
    drop_doubtful(nodes, pieces)
    return nodes, pieces


def ancestors(node: Node) -> Iterator[Node]:
    while node.parent is not None:
        node = node.parent
        yield node


def wraps_article(node: Node, body: Node) -> bool:
    """Whether an element holds an article, or most of the page's text and no article is beside it."""
    if node.articles:
        return True
    if node.chars * 2 <= body.chars or node.mostly_links():
        return False
    home = next((n for n in ancestors(node) if n.name in ARTICLES), body)
    return home.articles == (home.name in ARTICLES and not home.doubtful)


def drop_doubtful(nodes: list[Node], pieces: list[str]) -> None:
    """Take the text of doubtful elements out of the page, unless they wrap the article."""
    dropped, at = [], 0
    while at < len(nodes):
        node = nodes[at]
        at += 1
        if node.doubtful and not wraps_article(node, nodes[0]):
            dropped.append(node)
            at = node.after
    for node in dropped:
        for other in ancestors(node):
            other.chars -= node.chars
            other.link_chars -= node.link_chars
        for inner in nodes[node.index:node.after]:
            inner.chars = inner.link_chars = 0
        pieces[node.begin:node.end] = [" "] * (node.end - node.begin)


def density(node: Node, body: Node) -> float:
    """Characters per tag, adjusted for the share of link text in the node and in the page."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * node.link_chars
               + body.link_chars / body.chars * node.chars + e)
    evidence = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
    return node.chars / node.tags * log(max(evidence, 1.0)) / log(base + e)


def only_headings(node: Node, nodes: list[Node]) -> bool:
    inside = nodes[node.index:node.after]
    return node.chars > 0 and node.chars == sum(n.chars for n in inside if n.name in HEADINGS)


def dense_parts(branch: Node, nodes: list[Node], threshold: float) -> list[Node]:
    """The core of a branch that reaches the threshold, and those of its other branches that do."""
    parts, at = {}, branch.index
    while at < branch.after:
        node = nodes[at]
        if node.density >= threshold:
            parts[node.core.index] = node.core
        at = node.after if node.index in parts or node.density < threshold else at + 1
    return list(parts.values())


def article_ranges(nodes: list[Node]) -> list[tuple[int, int]]:
    """The ranges of text pieces that make up the article."""
    core = nodes[0].core
    path = [core, *ancestors(core)]
    threshold = PART_DENSITY * min(node.density for node in path)
    home = next((i for i, node in enumerate(path) if node.name in ARTICLES), 0)
    ranges = [(core.begin, core.end)]
    for i, (inner, outer) in enumerate(zip(path, path[1:])):
        at, text_from = outer.index + 1, outer.begin
        while at < outer.after:
            branch = nodes[at]
            at = branch.after
            whole = branch is not inner and (
                branch.name in INLINE or not branch.mostly_links() or only_headings(branch, nodes))
            if i < home:
                if not whole:
                    ranges.append((text_from, branch.begin))
                    text_from = branch.end
            elif branch is not inner:
                if branch.end <= core.begin and only_headings(branch, nodes):
                    ranges.append((branch.begin, branch.end))
                else:
                    ranges += [(n.begin, n.end) for n in dense_parts(branch, nodes, threshold)]
        if i < home:
            ranges.append((text_from, outer.end))
    return sorted(ranges)


def main_text(page: str) -> str:
    nodes, pieces = parse(page)
    body = nodes[0]
    for node in reversed(nodes):
        node.density = density(node, body)
        if node.density_sum >= node.core.density_sum:
            node.core = node
        # Bold words or links inside a paragraph are no parts of an article by themselves.
        outer = node.parent
        if outer is not None:
            if node.name not in INLINE:
                outer.density_sum += node.density
            if outer.core is outer or node.core.density_sum >= outer.core.density_sum:
                outer.core = node.core
    text, at = [], 0
    for begin, end in article_ranges(nodes):
        if begin > at:
            text.append(" ")
        text += pieces[begin:end]
        at = end
    return " ".join("".join(text).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``row`` (the page's own columns) and the ``main_text`` of its ``html``."""
    def prepare():
        def compute(texts: pa.Array) -> list:
            return [[main_text(page.decode()) for page in texts.to_pylist()]]

        return compute

    return with_results(
        pages, "html", StructType([StructField("main_text", StringType())]), prepare)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address and its main text."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"),
        F.char_length("main_text").cast("long").alias("n_chars"))
