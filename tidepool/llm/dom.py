"""Web pages as trees of blocks, described by numbers.

A node is a block element or a text block: the text between two borders of
block elements. Inline elements belong to the text; white space in it becomes
single spaces. Nodes stand in page order, so a parent precedes its children.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import log1p

#: Elements whose content is characters, not tags, up to their end tag or the end of the page.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Further elements without text of the page; a missing end tag is taken to be before the next block element.
SILENT = {"noscript", "template", "svg", "select", "button", "object"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Element groups that are features of their own.
GROUPS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"article"}, {"main"}, {"section"}, {"div"}, {"p"},
          HEADINGS, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"}, {"blockquote", "pre", "figure"}]
BLOCKS = set().union(*GROUPS) | {"html", "body", "address", "center", "details", "summary", "dialog", "figcaption", "hr", "thead",
                                 "tfoot", "caption", "legend", "hgroup"}
#: An open element that such a start tag ends, unless one of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
#: Words in class, id and role attributes that name parts of a page.
NAMES = [{"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "toolbar", "pagination", "pager", "tabs"},
         {"header", "masthead", "topbar"}, {"footer", "copyright", "legal", "contentinfo"},
         {"sidebar", "aside", "widget", "rail", "complementary", "secondary"},
         {"ad", "ads", "advert", "adverts", "advertisement", "banner", "promo", "promotion", "sponsor", "sponsored", "adsense"},
         {"cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay", "disclaimer"},
         {"comment", "comments", "reply", "replies", "discussion", "disqus", "respond", "reviews"},
         {"related", "recommended", "more", "share", "sharing", "social", "follow", "trending", "popular", "tags"},
         {"newsletter", "subscribe", "signup", "login", "search", "form", "contact"},
         {"article", "content", "main", "post", "entry", "story", "body", "text", "prose", "maincontent"}]
N_FEATURES = 2 * len(GROUPS) + 2 * len(NAMES) + 10

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
MARK = re.compile("""["'>]""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BORDER = re.compile(rf"</?(?:{'|'.join(sorted(BLOCKS))})(?=[\s/>])", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("parent", "tag", "attributes", "text", "words", "linked", "children", "elements")

    def __init__(self, parent: int, tag: str, attributes: str, text: str = "", words: int = 0, linked: int = 0):
        self.parent, self.tag, self.attributes, self.text, self.words, self.linked = parent, tag, attributes, text, words, linked
        self.children = self.elements = 0


class Tags:
    """The tags of a page, found in time that grows with its length, however
    broken they are."""

    def __init__(self, html: str):
        self.html, self.last = html, html.rfind(">") + 1  # no tag ends after that
        self.known: dict[int, int] = {}  # where a tag ends that has a quoted value here

    def end(self, at: int) -> int:
        """The first > from `at` on that is in no quotes, or with unpaired quotes the very first."""
        start, passed, found = at, [], -1
        while mark := MARK.search(self.html, at, self.last):
            i = mark.start()
            if mark[0] == ">" or i in self.known:
                found = self.known.get(i, i)
                break
            passed.append(i)
            at = self.html.find(mark[0], i + 1) + 1
            if not at:
                break
        self.known.update(dict.fromkeys(passed, found))
        return found if found >= 0 else self.html.find(">", start)

    def next(self, at: int) -> tuple[int, int, str, bool, str] | None:
        """(start, end, name, is an end tag, attributes) of the next tag from
        `at` on; comments and declarations have no name."""
        tag = TAG.search(self.html, at, self.last) if at < self.last else None
        if tag is None:
            begun = self.html.find("<!--", at)  # hides all that follows
            return None if begun < 0 else (begun, len(self.html), "", False, "")
        if tag[2] is None:
            end = self.html.find("-->", tag.end()) + 2 if tag[0] == "<!--" else self.html.find(">", tag.end())
            return tag.start(), end + 1 if end > 1 else len(self.html), "", False, ""
        end = self.end(tag.end())
        return tag.start(), end + 1, tag[2].lower(), bool(tag[1]), self.html[tag.end():end]

    def closed(self, name: str) -> dict[int, int]:
        """Where each element of that name ends, by where it begins; without
        those that have no end tag."""
        ends: dict[int, int] = {}
        begun: list[int] = []
        for tag in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I).finditer(self.html, 0, self.last):
            if not tag[1]:
                if not tag[0].endswith("/>"):
                    begun.append(tag.start())
            elif begun:
                ends[begun.pop()] = tag.end()
        return ends


class Open:
    """The open elements, outermost first, as places in the list of nodes."""

    def __init__(self):
        self.nodes, self.names, self.places = [0], ["html"], defaultdict(list)

    def add(self, node: int, name: str) -> None:
        self.places[name].append(len(self.nodes))
        self.nodes.append(node)
        self.names.append(name)

    def innermost(self, names) -> int:
        """How many elements stand around the innermost one of these names; 0 if none is open."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=0)

    def close(self, place: int) -> None:
        """Close an element and all inside it."""
        while len(self.nodes) > place:
            self.nodes.pop()
            self.places[self.names.pop()].pop()


def parse(html: str) -> list[Node]:
    """The nodes of a page; text blocks have an empty tag. Missing and stray
    end tags are mended roughly as browsers do."""
    nodes = [Node(-1, "html", "")]
    tags, open_ = Tags(html), Open()
    pieces: list[str] = []
    linked = in_link = at = 0
    closed: dict[str, dict[int, int]] = {}

    def flush() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            nodes.append(Node(open_.nodes[-1], "", "", " ".join(words), len(words), min(linked, len(words))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if in_link:
                linked += len(text.split())

    while tag := tags.next(at):
        start, end, name, is_end, attributes = tag
        add(html[at:start])
        at = end
        opens = not is_end and not attributes.endswith("/")
        if name in SILENT and opens:
            if name not in closed:
                closed[name] = tags.closed(name)
            if start in closed[name]:
                at = closed[name][start]
            else:
                border = BORDER.search(html, at)
                at = border.start() if border else len(html)
        elif name in RAW and opens:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at, tags.last)
            at = close.end() if close else len(html)
        elif name == "a":
            in_link = not is_end
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = 0
            if is_end:
                if place := open_.innermost([name]):
                    open_.close(place)
                continue
            if open_.names[-1] == "p":
                open_.close(len(open_.nodes) - 1)
            same, outer = ENDS.get(name, ((), ()))
            if (place := open_.innermost(same)) > open_.innermost(outer):
                open_.close(place)
            if name not in ("html", "hr"):
                nodes.append(Node(open_.nodes[-1], name, attributes))
                open_.add(len(nodes) - 1, name)
    add(html[at:])
    flush()
    return nodes


def features(nodes: list[Node]) -> list[list[float]]:
    """A row of numbers for each node: what it and its ancestors are called,
    how much text and how many links it holds, and how it compares with its
    siblings."""
    for n in reversed(nodes[1:]):
        up = nodes[n.parent]
        up.words += n.words
        up.linked += n.linked
        up.elements += n.elements + 1
        up.children += 1
    rows: list[list[float]] = []
    before = [0] * len(nodes)
    depth = [0] * len(nodes)
    memory: dict[str, list[float]] = {}
    for i, n in enumerate(nodes):
        up = nodes[n.parent] if i else n
        if n.tag + n.attributes not in memory:
            parts = {p.lower() for value in NAMED.findall(n.attributes) for p in PART.findall("".join(value))} if n.attributes else ()
            memory[n.tag + n.attributes] = [float(n.tag in g) for g in GROUPS] + [float(any(p in g for p in parts)) for g in NAMES]
        own = memory[n.tag + n.attributes]
        above = rows[n.parent] if i else [0.0] * N_FEATURES
        size = len(own)
        around = [a or b for a, b in zip(above[size:2 * size], above)]
        if i:
            before[n.parent] += 1
            depth[i] = depth[n.parent] + 1
        rows.append(own + around + [
            float(not n.tag), float(depth[i]), log1p(n.words), n.linked / (n.words or 1), log1p(n.elements), n.words / (n.elements + 1),
            n.words / (up.words or 1), log1p(up.children), before[n.parent] / (up.children or 1) if i else 0.0,
            n.text.count(",") + n.text.count(". ") if n.text else 0.0])
    return rows
