"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped, which leaves one line for each block of the page. Elements
that name themselves as something else than the article (menus, footers,
adverts, comments and so on) are left out on the way. The lengths of the other
lines, without their links, are summed over windows of `WINDOW` lines. Where the
sums surge to `SURGE` characters the main text begins, and where they dive below
it the text ends; of several such stretches the longest counts. It is then
widened to the whole of the containers that its long lines lie in, so that short
paragraphs at its edges stay. Where a page marks its article, only marked lines
have a length, and the article is one container.

Defined results: a null or empty page has an empty text, and so has a page of
nothing but menus; repeated rows stay; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80

# Elements whose content is not markup, other markup that holds no text, and tags.
TOKEN = re.compile(
    r"<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*+>.*?(?:</(?P=raw)[^>]*+>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Blocks that hold one line; their containers are the blocks around them.
LINES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody td tfoot th thead tr".split())
CONTAINERS = frozenset("address article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup html main menu nav ol section table ul".split())
HEADINGS = frozenset("h1 h2 h3".split())
ARTICLES = frozenset("article main".split())
# Elements and names of elements that are no part of an article.
ASIDE = frozenset("aside button canvas datalist dialog footer menu nav noscript object select svg template".split())
ASIDE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices
    pagination pager popup promo promotion related replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget
""".split())
# First parts of names that tell how a container is laid out, not what it is.
LAYOUT = frozenset("has is no with without".split())


class Line(NamedTuple):
    text: str
    size: int  # characters, without those in links unless the article is marked
    place: int  # container, 0 in a marked article
    heading: bool
    form: int  # number of the form around it, 0 without one


class Open(NamedTuple):
    tag: str
    cut: bool
    link: bool
    place: int


def is_aside(tag: str, rest: str, place: int) -> bool:
    """Whether an element is, by its tag or its names, no part of an article."""
    if tag in ASIDE or tag == "header" and place:
        return True
    if tag in ("html", "body", "main") or "=" not in rest:
        return False
    for found in NAMED.finditer(rest):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = re.split(r"[^a-z0-9]+", name)
            if parts[0] not in LAYOUT and (parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES):
                return True
    return False


def page_lines(page: str) -> list[Line]:
    """The lines of text of a page, without those that are no part of an article."""
    lines: list[Line] = []
    stack, held = [Open("", False, False, 1)], Counter()
    parts: list[str] = []
    linked = form = forms = 0
    places, heading = 1, False
    content_forms = set()

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            place = stack[-1].place
            lines.append(Line(text, max(len(text) - linked, 0) if place else len(text), place, heading, form))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            held[stack.pop().tag] -= 1

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at and not stack[-1].cut:
            text = page[at : token.start()]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if stack[-1].link else 0
        at = token.end()
        if not token["tag"]:
            continue
        tag, ends = token["tag"].lower(), token["end"]
        block = tag in LINES or tag in CONTAINERS
        if block:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if ends:
            if block:
                heading = False
            if held[tag]:
                close(max(i for i in range(len(stack)) if stack[i].tag == tag) if stack[-1].tag != tag else len(stack) - 1)
            form = 0 if tag == "form" else form
            continue
        if tag in EMPTY:
            continue
        if block:
            heading = tag in HEADINGS
            if stack[-1].tag in LINES and (stack[-1].tag == "p" or stack[-1].tag == tag):
                close(len(stack) - 1)
        if tag == "form":
            form = forms = forms + 1
        elif form and (tag == "h1" or tag in ARTICLES):
            content_forms.add(form)
        around = stack[-1]
        cut = around.cut or is_aside(tag, token["rest"], around.place)
        if tag in LINES and not cut:
            continue
        place = around.place
        if place and tag in ARTICLES:
            place = 0
        elif place and tag in CONTAINERS:
            place = places = places + 1
        stack.append(Open(tag, cut, around.link or tag == "a", place))
        held[tag] += 1
    if at < len(page) and not stack[-1].cut:
        parts.append(unescape(page[at:]))
    end_line()
    return [line for line in lines if not line.form or line.form in content_forms]


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block."""
    lines = page_lines(page or "")
    if any(line.place == 0 for line in lines):
        lines = [line for line in lines if line.place == 0]
    if not lines:
        return ""
    sizes = np.array([line.size for line in lines])
    total = np.concatenate([[0], np.cumsum(sizes), np.full(WINDOW - 1, sizes.sum())])
    sums = total[WINDOW:] - total[:-WINDOW]
    dense = np.concatenate([[False], sums >= min(SURGE, sums.max()), [False]])
    surges, dives = np.flatnonzero(~dense[:-1] & dense[1:]), np.flatnonzero(dense[:-1] & ~dense[1:])
    longest = (total[dives] - total[surges]).argmax()
    start, end = surges[longest], dives[longest]
    if not sizes[start:end].any():
        return ""
    long = min(SURGE, sizes[start:end].max())
    places = {line.place for line in lines[start:end] if line.size >= long}
    inside = [i for i, line in enumerate(lines) if line.place in places]
    first, last = inside[0], max(inside[-1], end - 1)
    while first > start and lines[first - 1].heading:
        first -= 1
    return "\n".join(line.text for line in lines[first : last + 1])


def extract_text(pages: DataFrame, html: str | Column = "html") -> DataFrame:
    """`pages` with the main text of each one's `html` in the column `text`."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(html))
