"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, lowered by the share of its
text that is links.  A node's density sum adds up its children's; the node with
the largest sum holds the article's paragraphs.  From there the result grows
along the path to the body, as long as the next node is denser than the body
as a whole or adds headings only, and never beyond the article element.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import texts

_START = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_IN_TAG = re.compile(r"""[>]|=\s*(["']?)""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_LABELS = {"class", "id", "role", "itemprop"}
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag, elements whose content is not markup, elements that start a new block.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "noscript", "iframe", "noembed", "noframes"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr",
          "ul", "caption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
SPACED = {"br", "td", "th", "img", "option"}

# Elements that never belong to the article, and words that name such elements in class, id or role.
DROPPED = RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "input", "svg", "canvas", "object",
                 "audio", "video", "template", "dialog", "menu", "label"}
DROPPED_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo",
    "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert",
    "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "search", "sidebar",
    "widget", "widgets", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "masthead", "topbar",
    "toolbar", "footer", "copyright", "share", "sharing", "social", "related", "recommended", "comment",
    "comments", "reply", "replies", "respond", "disqus", "discussion", "pagination", "pager", "complementary",
    "contentinfo", "hidden"}
# Of these words, those that name parts of articles too; words that may stand beside a name; words that deny it.
AMBIGUOUS = {"related", "discussion", "notice", "notices", "alert", "banner", "overlay", "widget", "widgets", "search",
             "promotion", "consent", "copyright", "respond", "recommended", "subscription", "notification", "social"}
FRAMES = {"area", "bar", "block", "body", "box", "button", "buttons", "container", "content", "div", "inner", "item", "items",
          "link", "links", "list", "post", "posts", "section", "site", "slot", "thread", "unit", "wrap", "wrapper"}
DENIALS = {"no", "without", "has", "with", "hide", "overflow"}
# Labels of reader comments and of adverts, which also mark article elements and whatever is inside.
COMMENTS = {"comment", "comments", "reply", "replies", "disqus"}
NO_ARTICLES = COMMENTS | {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo"}

# Start tags that end an open element of the same kind, up to the container that bounds them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
# An article inside another is a comment or a teaser if the outer one has text of its own, at least this share of it.
OWN_SHARE = 0.25


class _Node:
    __slots__ = ("tag", "parent", "items", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "doubtful", "foreign", "cleared", "inner")

    def __init__(self, tag: str, parent: "_Node | None", dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.items: list = []
        # Whether it holds comments or adverts, whether it holds an article, and the articles inside an article.
        self.foreign, self.cleared = parent.foreign if parent else False, False
        self.inner: list[_Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _judge(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """What an element counts as, and whether it is dropped, is dropped if it is mostly links, and holds comments or adverts.

    Only a label that as a whole names something outside the article drops an
    element at once.  Ids of headings and sections name their topic and do not count,
    unless they name reader comments.
    """
    if tag in DROPPED:
        return tag, True, False, False
    if not attributes or tag in ("html", "body", "main"):
        return tag, False, False, False
    kind, doubtful = tag, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return tag, True, False, False
        if name == "style":
            if "display:none" in value.replace(" ", "").lower():
                return tag, True, False, False
            continue
        if name not in _LABELS or name == "id" and tag in HEADINGS:
            continue
        for label in value.split():
            words = [word.lower() for word in _LABEL_WORD.findall(label)]
            if not words or words[0] in DENIALS:
                continue
            whole = FRAMES.issuperset(set(words) - DROPPED_LABELS)
            if whole and not NO_ARTICLES.isdisjoint(words):
                return tag, True, False, True
            if tag == "article" or name == "id" and tag == "section":
                continue
            # An element labelled as a header keeps its headings only, as the header element does.
            if tag == "div" and words[-1] == "header":
                kind = "header"
            named = DROPPED_LABELS.intersection(words)
            if named - AMBIGUOUS and whole:
                return tag, True, False, False
            doubtful = doubtful or bool(named)
    return kind, False, doubtful, False


class _Open:
    """The open elements, innermost last, with the depths of each name."""

    def __init__(self, root: _Node):
        self.path = [("", root)]
        self.depths: dict[str, list[int]] = {}
        self.blocks = [0]

    def push(self, tag: str, node: _Node) -> None:
        self.depths.setdefault(tag, []).append(len(self.path))
        if tag in BLOCKS and tag != "p":
            self.blocks.append(len(self.path))
        self.path.append((tag, node))

    def deepest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element of these names, 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        while len(self.path) > depth:
            tag, _ = self.path.pop()
            self.depths[tag].pop()
            if self.blocks[-1] == len(self.path):
                self.blocks.pop()

    def close_before(self, tag: str) -> None:
        """Close what a start tag ends: an open paragraph, or an element of the same kind."""
        if tag in CLOSES:
            ends, bounds = CLOSES[tag]
            end, bound = self.deepest(ends), self.deepest(bounds)
        elif tag in BLOCKS:
            end, bound = self.deepest(("p",)), self.blocks[-1]
        else:
            return
        if end > bound:
            self.close(end)


def _tag_end(html: str, at: int, unclosed: set[str]) -> int:
    """Where the tag that is open at ``at`` ends, -1 if it never does.  Only a quote after = starts a quoted value."""
    while found := _IN_TAG.search(html, at):
        at = found.end()
        if found[0] == ">":
            return at
        if found[1] and found[1] not in unclosed:
            end = html.find(found[1], at)
            if end < 0:
                unclosed.add(found[1])
            else:
                at = end + 1
    return -1


def parse(html: str) -> list[_Node]:
    """All nodes of a page in document order, the root first; unclosed elements end with their parent.

    Every character is read once, however broken the markup is.  A tag that never ends takes the rest of the page.
    """
    root = _Node("html", None)
    nodes, opened, unclosed, at, size = [root], _Open(root), set(), 0, len(html)
    while at < size:
        found = _START.search(html, at)
        if text := html[at:found.start()] if found else html[at:]:
            opened.path[-1][1].items.append(text)
        if not found:
            break
        if found[2] is None:
            comment = found[0] == "<!--"
            end = html.find("-->" if comment else ">", found.end())
            at = size if end < 0 else end + (3 if comment else 1)
            continue
        at = _tag_end(html, found.end(), unclosed)
        if at < 0:
            break
        tag = found[2].lower()
        if found[1]:
            if depth := opened.deepest((tag,)):
                opened.close(depth)
            continue
        if tag == "html":
            continue
        opened.close_before(tag)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            at = (html.find(">", end.end()) + 1 or size) if end else size
            continue
        attributes = html[found.end():at - 1]
        kind, dropped, doubtful, foreign = _judge(tag, attributes)
        parent = opened.path[-1][1]
        new = _Node(kind, parent, dropped, doubtful)
        new.foreign = new.foreign or foreign
        if tag in ("article", "main") and not new.foreign:
            # Labels around an article do not drop it.
            above = parent
            while above and not above.cleared:
                above.dropped, above.doubtful, above.cleared = above.dropped and above.tag in DROPPED, False, True
                above = above.parent
            if tag == "article" and (depth := opened.deepest(("article",))):
                opened.path[depth][1].inner.append(new)
        parent.items.append(new)
        nodes.append(new)
        if tag not in VOID and not attributes.endswith("/"):
            opened.push(tag, new)
    return nodes


def _drop_inner_articles(nodes: list[_Node]) -> None:
    """Drop the articles inside an article that has text of its own."""
    if not any(node.inner for node in nodes):
        return
    sizes: dict[int, int] = {}
    for node in reversed(nodes):
        if node.dropped:
            continue
        size = sizes.get(id(node), 0) + sum(len(x) for x in node.items if isinstance(x, str) and not x.isspace())
        sizes[id(node)] = size
        if node.parent:
            sizes[id(node.parent)] = sizes.get(id(node.parent), 0) + size
    for node in nodes:
        inner = [sizes.get(id(x), 0) for x in node.inner]
        if inner and sizes.get(id(node), 0) - sum(inner) >= OWN_SHARE * max(inner):
            for x in node.inner:
                x.dropped = True


def _measure(nodes: list[_Node]) -> None:
    """Fill in the counts, the composite density and the density sum of every node."""
    for node in reversed(nodes):
        if node.dropped:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        node.chars += sum(len(x) - x.count(" ") for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.doubtful and 2 * node.link_chars > node.chars:
            node.dropped = True
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        if node.parent:
            above = node.parent
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    linked = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        if node.chars and not node.dropped:
            tags, links = max(node.tags, 1), max(node.link_chars, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
                            + linked * node.chars + math.e)
            spread = node.chars / links * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(max(spread, 1.0)) / math.log(base + math.e - 1)
            if node.parent:
                node.parent.total += node.density


def _article(nodes: list[_Node]) -> _Node:
    """The node that holds the main text."""
    alive = {id(nodes[0])}
    best, body = None, nodes[0]
    for node in nodes[1:]:
        if not node.dropped and id(node.parent) in alive:
            alive.add(id(node))
            if node.tag == "body":
                body = node
            if node.total > (best.total if best else 0):
                best = node
    above = best = best or body
    while above:
        if above.tag in ("article", "main"):
            return above
        above = above.parent
    while best.parent and best not in (body, nodes[0]):
        others = [x for x in best.parent.items if x is not best and not (isinstance(x, str) and x.isspace())]
        only_headings = all(isinstance(x, _Node) and (x.dropped or not x.chars or x.tag in HEADINGS) for x in others)
        if not only_headings and best.parent.density <= body.density:
            break
        best = best.parent
    return best


def main_text(html: str) -> str:
    """The article of a page: one line per block, white space inside blocks as single spaces."""
    nodes = parse(html)
    _drop_inner_articles(nodes)
    _measure(nodes)
    top = _article(nodes)
    lines, line, stack = [], [], [iter(top.items)]
    owners = [top]

    def close_line() -> None:
        if shown := " ".join(unescape("".join(line)).split()):
            lines.append(shown)
        line.clear()

    while stack:
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
            if owners.pop().tag in BLOCKS:
                close_line()
        elif isinstance(item, str):
            if not (owners[-1].tag == "header" and len(owners) > 1):
                line.append(item)
        elif not item.dropped and not (owners[-1].tag == "header" and item.tag not in HEADINGS):
            if item.tag in BLOCKS:
                close_line()
            elif item.tag in SPACED:
                line.append(" ")
            stack.append(iter(item.items))
            owners.append(item)
    close_line()
    return "\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(html) for html in texts(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null and empty pages give an empty text; repeated rows stay repeated; columns
    other than page_id, url and html are ignored.
    """
    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return slim.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
