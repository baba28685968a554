"""The main text of web pages, by smoothed text-to-tag ratios.

The parser's events become lines, one per block of text. A line's ratio is its text outside
links over its number of tags. The ratios, smoothed by a Gaussian, fall into two clusters;
the lines of the upper one mark where the content is. An article or main element around them
is the content region as a whole; without one, it is the smallest element that holds them all.
All blocks of the region are kept, short ones too.
Menus, forms, adverts and the like are known by their elements, roles and class names, and
count neither as content nor as text. That is only a hint: what holds most of the page is the
page, whatever its name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = set("script style noscript template head title svg math iframe object canvas audio video".split())
#: Elements that can stand in ``head``; any other one, or text, ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Controls, whose text is never part of the page's.
CONTROLS = set("select button textarea label datalist".split())
#: Elements around an article rather than in it.
AROUND = set("nav footer aside form menu dialog fieldset".split())
#: Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that end when the next one of the kind, or any block for ``p``, begins.
IMPLIED_END = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
#: Words in class names, ids and roles of what surrounds an article.
SURROUNDINGS = set(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)

#: Words that may stand beside them. With any other word, as in "share-price", a name says nothing.
PLACES = set(
    "area articles bar block bottom box button buttons col column container desktop first fixed form global group holder icon icons "
    "inner item items last left link links list lower main message mobile module outer page panel post posts primary right row "
    "secondary section site slot sticky text title top unit upper widget widgets wrap wrapper".split()
)
#: Those that mark an article element itself as something else than the page's article.
NOT_THE_ARTICLE = set("ad ads advert comment comments promo related replies sponsored".split())

SPREAD = 1.0

#: Whether an element's text counts; an article inside ``LEFT_OUT`` counts again, inside ``GONE`` it doesn't.
SHOWN, LEFT_OUT, GONE = range(3)


def _named(attrs: list[tuple[str, str | None]], names: set[str]) -> bool:
    """Whether a class, id or role consists of words ``names``, places and numbers."""
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for one in value.split():
                words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", one).lower()))
                if not names.isdisjoint(words) and words <= names | SURROUNDINGS | PLACES:
                    return True
    return False


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


class _Page(HTMLParser):
    """The tree of a page's elements and its lines of text.

    Element 0 is the page. The lists ``parent``, ``tag``, ``aside``, ``other`` and ``dropped`` tell of each
    element where it is, what it is, and whether it is named as surroundings, named as something else
    than an article, or never shown. A line is its text, its characters outside links, its tags and
    the innermost element around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag = [0], [""]
        self.aside, self.other, self.dropped = [False], [False], [False]
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # name, number, dropped, innermost that isn't
        self.names: Counter[str] = Counter()
        self.links = 0
        self.text: list[str] = []
        self.plain = self.tags = 0

    def feed_page(self, page: str) -> None:
        """Reads a whole page. No tag can end behind the last ``>``, so an open one there is dropped."""
        end = page.rfind(">") + 1
        self.feed(page[:end])
        self.close()
        self.handle_data(unescape(re.split(r"<[a-zA-Z/!?]", page[end:], maxsplit=1)[0]))
        self.end_line()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...]>`` sections, whatever their keyword."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.plain, self.tags, self.open[-1][3]))
        self.text, self.plain, self.tags = [], 0, 0

    def pop(self) -> None:
        self.names[self.open.pop()[0]] -= 1

    def end_head(self) -> None:
        """Closes an open ``head``, whose end tag is optional."""
        if self.open[-1][0] == "head":
            self.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end_line()
            self.links = 0
            if self.open[-1][0] == "p" or tag in IMPLIED_END and self.open[-1][0] == tag:
                self.pop()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        self.tags += 1
        if tag in VOID or tag not in BLOCKS and tag not in HIDDEN and tag not in CONTROLS and tag not in AROUND:
            return
        _, outer, dropped, shown = self.open[-1]
        dropped = dropped or tag in HIDDEN or tag in CONTROLS or tag == "aside" or _hidden(attrs)
        number = len(self.parent)
        self.parent.append(outer)
        self.tag.append(tag)
        self.aside.append(tag not in ("html", "body") and _named(attrs, SURROUNDINGS))
        self.other.append(_named(attrs, NOT_THE_ARTICLE))
        self.dropped.append(dropped)
        self.open.append((tag, number, dropped, shown if dropped else number))
        self.names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = 0
        if not self.names[tag]:
            return
        if tag in BLOCKS:
            self.end_line()
        while self.open[-1][0] != tag:
            self.pop()
        self.pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1][2]:
            self.text.append(data)
            if not self.links:
                self.plain += len(data.strip())

    def within(self, own: list[int], through: set[str] = frozenset()) -> list[int]:
        """Sums of ``own`` over each element and all inside it; nothing counts outside elements ``through``."""
        total = own.copy()
        for i in range(len(total) - 1, 0, -1):
            if self.tag[i] not in through:
                total[self.parent[i]] += total[i]
        return total

    def per_element(self, values: Iterable[tuple[int, int]]) -> list[int]:
        own = [0] * len(self.parent)
        for element, value in values:
            own[element] += value
        return own

    def states(self) -> tuple[list[int], set[int]]:
        """Whether each element's text counts, and the elements that are articles."""
        articles = {i for i, tag in enumerate(self.tag) if tag in ("article", "main") and not self.other[i]}
        plain = self.within(self.per_element((element, plain) for _, plain, _, element in self.lines))
        marks = self.within([int(i in articles or tag == "h1") for i, tag in enumerate(self.tag)], {"header", "nav", "footer", "aside"})
        state, in_article = [SHOWN], [False]
        for i in range(1, len(self.parent)):
            outer, tag = state[self.parent[i]], self.tag[i]
            in_article.append(in_article[self.parent[i]] or i in articles)
            # Most of the text and every heading or article of the page: this is the page itself.
            whole = 2 * plain[i] > plain[0] and marks[i] == marks[0] and (marks[0] or not self.other[i])
            if self.dropped[i] or outer == GONE:
                state.append(GONE)
            elif tag in ("article", "main"):
                state.append(GONE if self.other[i] and not whole else SHOWN)
            elif not whole and (tag in AROUND or self.aside[i] or tag == "header" and not in_article[i]):
                state.append(LEFT_OUT)
            else:
                state.append(outer)
        return state, articles


def _smoothed(ratios: np.ndarray, spread: float) -> np.ndarray:
    reach = max(1, int(3 * spread))
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    weights = np.convolve(np.ones(len(ratios)), bell)[reach:-reach]
    return np.convolve(ratios, bell)[reach:-reach] / weights


def _threshold(values: np.ndarray) -> float:
    """The border between two clusters of numbers: halfway between their means.

    Numbers that don't form two clusters, the means being less than a factor of two apart, all lie above it.
    """
    border, before = values.mean(), None
    while border != before and values.min() < border:
        high, low = values[values >= border].mean(), values[values < border].mean()
        if high < 2 * low:
            return values.min()
        before, border = border, (high + low) / 2
    return border


def main_text(html: str | None, spread: float = SPREAD) -> str:
    """The blocks of a page's content region in page order, two line feeds apart.

    Character references are decoded and white space inside a block becomes one blank. A page
    without text, or a null one, gives an empty text; broken markup is read as browsers do.
    """
    page = _Page()
    page.feed_page(html or "")
    state, articles = page.states()
    lines = [line for line in page.lines if state[line[3]] == SHOWN]
    if not lines:
        return ""
    ratios = np.array([plain / (1 + tags) for _, plain, tags, _ in lines], float)
    smooth = _smoothed(ratios, spread)
    border = _threshold(smooth)
    content = smooth >= border
    # A short line beside an article is in the upper cluster only for its neighbours there.
    alone = content & (ratios >= border)
    elements = [element for _, _, _, element in lines]

    def around(marked: np.ndarray) -> list[int]:
        """The elements that hold all marked lines, from the outside in."""
        held = page.within(page.per_element(zip(elements, marked.astype(int).tolist())))
        return [i for i, n in enumerate(held) if n == held[0]]

    region = next((i for i in around(alone if alone.any() else content) if i in articles), None)
    if region is None:
        # A single paragraph is no region.
        size = page.within(page.per_element((element, 1) for element in elements))
        region = [i for i in around(content) if i == 0 or size[i] > 1][-1]
    inside = [i == region for i in range(len(state))]
    for i in range(region + 1, len(state)):
        inside[i] = inside[page.parent[i]]
    return "\n\n".join(text for text, _, _, element in lines if inside[element])


def extracted(html: Column) -> Column:
    """``main_text`` of an HTML column."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return of(html)
