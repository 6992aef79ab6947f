"""The main text of a web page, by how text is spread over its lines.

Markup is stripped: every block element gives one line of text. Leaving one or more
containers gives an empty line, and so does entering some, however deep they are
nested. Containers that name themselves as
navigation, adverts, forms, comments and the like are left out, unless they hold
the article or most of the page's text. Over the lines that remain, text lengths
are summed in a sliding window. A stretch begins where the sum surges above
nothing and ends where it dives back; stretches that come near the page's densest
one are the main text.

``article`` and ``main`` elements are hints: a stretch begins and ends with them,
there are no empty lines inside, and their text weighs more. They can mark
teasers, so text outside them wins where it is much denser.

A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, functions as F

WINDOW = 3
# Least share of the densest window that a stretch's densest window has to have.
DENSITY = 0.3
# What a character inside an article or main element counts.
MARKED_WEIGHT = 1.5
# A container that names itself as something else is kept for its text only if it has
# so many times the text of the article outside it.
OUTWEIGHS = 4

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>"
    r"|</?[a-zA-Z!?][^<>]*+>?", re.S)
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select"}
ASIDE = {"nav", "footer", "aside", "dialog", "menu", "button"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr",
          "area", "base", "col", "embed", "input", "link", "meta", "param", "source", "track"}
LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "tr", "hr"}
# Elements whose end tag may be missing, and the tags that end them (of a paragraph, all blocks).
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
# Words in the class, id or role of a container that isn't part of the article.
NOT_MAIN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|overlay"
    r"|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widgets?|related|recommend\w*|comments?|disqus|respon[sd]\w*|replies"
    r"|footer|foot|masthead|header|toolbar|share|sharing|social|subscribe|newsletter|signup|login|search\w*|complementary"
    r"|contentinfo|navigation|alert)(?=$|[\s_-])", re.I)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


HEADINGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


def names_itself_aside(attributes: str, in_article: bool) -> bool:
    """Whether a container's names say that it isn't part of the article. Inside one,
    its own header is part of it, and ids often name what a section is about."""
    for kind, *value in NAMED.findall(attributes):
        words = [m.group().strip(" \t\n_-").lower() for m in NOT_MAIN.finditer("".join(value))]
        if in_article:
            words = [w for w in words if w != "header" and (kind.lower() != "id" or w == "".join(value).lower())]
        if words:
            return True
    return False


class Line(NamedTuple):
    text: str  # '' for an empty line
    marked: bool = False  # inside an article or main element
    title: bool = False


class Element:
    """An open or closed block element, and which lines and characters it has."""

    def __init__(self, name: str, line: int, char: int, named: bool, outer: Element | None, certain: bool) -> None:
        self.name, self.first, self.begin, self.named = name, line, char, named
        self.last = self.end = 0
        self.outer = outer  # the innermost container around it that may be left out
        self.certain = certain  # left out whatever it holds
        self.own = 0  # characters that are in no such container inside it


def left_out(asides: list[Element], marked: list[Element], total: int) -> list[Element]:
    """Those of ``asides`` (inner ones first) that aren't part of the main text."""

    def hidden(e: Element | None) -> bool:
        while e and not e.certain:
            e = e.outer
        return e is not None

    seen = [m for m in marked if m.end > m.begin and not hidden(m.outer)]
    article = max(seen, key=lambda m: (not m.named, m.name == "article", m.end - m.begin), default=None)
    out = []
    for e in asides:
        holds, others = False, 0
        if article:
            holds = e.begin <= article.begin and article.end <= e.end and e.first <= article.first and article.last <= e.last
            within = article.first <= e.first and e.last <= article.last
            others = article.end - article.begin - (e.end - e.begin if within else 0)
        if not e.certain and (holds or 2 * e.own > total and e.own > OUTWEIGHS * others):
            if e.outer:
                e.outer.own += e.own
        else:
            out.append(e)
    return out


def page_lines(html: str) -> list[Line]:
    """A page's lines without those of containers that are left out."""
    lines: list[Line] = []
    text: list[str] = []
    opened: list[Element] = []
    names: Counter[str] = Counter()  # of the open elements
    asides: list[Element] = []
    marked: list[Element] = []
    outer: Element | None = None
    at = total = 0
    direction = 0  # into containers (1) or out of them (-1) since the last text

    def end_line() -> None:
        nonlocal total, direction
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            inside = bool(names["article"] or names["main"])
            lines.append(Line(line, inside, inside and names["h1"] > 0))
            total += len(line)
            direction = 0
            if outer:
                outer.own += len(line)

    def gap(name: str, way: int) -> None:
        nonlocal direction
        if name in MAIN and not names["article"]:
            lines.extend([Line("")] * WINDOW)
        elif name not in LINES and not names["article"] and not names["main"]:
            if way != direction:
                lines.append(Line(""))
            direction = way

    def close() -> None:
        nonlocal outer
        e = opened.pop()
        names[e.name] -= 1
        e.end = total
        if e.name in MAIN:
            e.last = len(lines)
            marked.append(e)
        gap(e.name, -1)
        if e is outer:
            e.last = len(lines)
            asides.append(e)
            outer = e.outer

    while tag := TAG.search(html, at):
        text.append(html[at: tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closing = bool(tag["close"])
        if name in UNSEEN:
            end = None if closing else re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else at
            continue
        if name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        end_line()
        if closing:
            while names[name]:  # whatever is still open inside it ends as well
                last = opened[-1].name
                close()
                if last == name:
                    break
            continue
        while opened and (opened[-1].name == "p" or name in ENDED_BY.get(opened[-1].name, ())):
            close()
        gap(name, 1)
        if name == "hr" or tag["rest"].endswith("/"):
            continue
        named = name not in HEADINGS and names_itself_aside(tag["rest"], bool(names["article"] or names["main"]))
        certain = name in ASIDE or name == "header" and not names["article"] and not names["main"]
        e = Element(name, len(lines), total, named, outer, certain)
        if name not in MAIN and name not in ("html", "body") and (certain or named or name == "form"):
            outer = e
        opened.append(e)
        names[name] += 1
    text.append(html[at:])
    end_line()
    while opened:
        close()
    kept, at = [], len(lines)
    for e in reversed(left_out(asides, marked, total)):  # outer ones first, from the page's end
        if e.last <= at:
            kept.append(lines[e.last: at])
            at = e.first
    return [line for part in reversed([*kept, lines[:at]]) for line in part]


def dense_stretches(lengths: list[float], window: int = WINDOW, density: float = DENSITY) -> list[tuple[int, int]]:
    """First and last line (exclusive) of every stretch between a surge and a dive
    of the text lengths whose densest window is near the densest of all."""
    sums = [sum(lengths[i: i + window]) for i in range(len(lengths))]
    found, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            found.append((start, i))
            start = None
    least = density * max(sums, default=0)
    return [(a, b) for a, b in found if max(sums[a:b]) >= least]


def main_text(html: str | None) -> str:
    lines = page_lines(html or "")
    weights = [len(x.text) * (MARKED_WEIGHT if x.marked else 1) for x in lines]
    dense = set(dense_stretches(weights))
    kept: list[tuple[int, int]] = []
    follows = False
    for a, b in reversed(dense_stretches(weights, density=0)):
        # A title that stands in the main element before the article belongs to it.
        follows = (a, b) in dense or follows and any(x.title for x in lines[a:b])
        if follows:
            kept.append((a, b))
    return "\n".join(x.text for a, b in reversed(kept) for x in lines[a:b] if x.text)


def main_text_of(html: Column) -> Column:
    """The main text of each page, one line for each block."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)
