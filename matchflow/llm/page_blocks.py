"""Reading one web page as blocks of text, with what its tags and names say about them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Tags inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Tags without text of their own, and those whose end says nothing about their content.
EMPTY = frozenset("html head body meta link hr input base col area source track embed param".split())
ASIDE = frozenset("nav header footer aside form menu button dialog".split())
# A new item ends an open one of the same list or table.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = frozenset(("ul", "ol", "dl", "table"))

ADVERT = re.compile(r"(?:ads?|advert\w*|sponsor\w*|promo\w*)$")
BESIDE = re.compile(r"(?:comments?|disqus|replies|cookies?|consent|nav\w*|breadcrumbs?|sidebar|related|recommended"
                    r"|newsletter|footer|contentinfo|complementary)$")
# Words that articles are also about: "login-story" is a story.
TOPICAL = re.compile(r"(?:header|banner|notice|alert|popup|modal|menu|shar(?:e|ing)|social|subscribe|signup|login"
                     r"|search|pagination)$")
PIECES = frozenset("story article essay chapter report".split())
NEGATIONS = frozenset(("no", "has", "with", "without"))


@lru_cache(100_000)
def names_say(attributes: str) -> str:
    """``advert``, ``beside``, ``header`` or nothing, from a tag's class, id and role."""
    found = ""
    for name in " ".join("".join(n) for n in _NAMES.findall(attributes)).split():
        words = re.findall(r"[^\W_]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
        if not words or words[0] in NEGATIONS:
            continue
        if any(map(ADVERT.match, words)):
            return "advert"
        if any(map(BESIDE.match, words)):
            found = "beside"
        elif any(map(TOPICAL.match, words)) and words[-1] not in PIECES:
            found = found or ("header" if "header" in words else "beside")
    return found


@dataclass
class Page:
    """``labels`` are the page's block tags in order, each with its end, and ``#`` for a text."""

    labels: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    inside: list[tuple[int, ...]] = field(default_factory=list)  # of each text: the marked elements around it
    beside: set[int] = field(default_factory=set)                # elements that seem to stand beside the article
    articles: dict[int, tuple[int, ...]] = field(default_factory=dict)  # with the marked elements around each
    linked: set[int] = field(default_factory=set)                # articles that hold a link


def read_page(html: str) -> Page:
    """The blocks of a page, whose missing end tags are filled in as browsers do."""
    page, line = Page(), []
    open_tags: list[str] = []
    marked: list[tuple[int, int]] = []  # (place in open_tags, element) of articles and what seems beside them
    muted: list = []                    # an advert inside a line: its tag, how often it is open, its depth
    elements = 0

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            page.labels.append("#")
            page.texts.append(text)
            page.inside.append(tuple(e for _, e in marked))

    def close(place: int) -> None:
        while len(open_tags) > place:
            page.labels.append("/" + open_tags.pop())
        while marked and marked[-1][0] >= place:
            marked.pop()
        if muted and muted[2] > place:
            muted.clear()

    for match in _TOKEN.finditer(html):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            if not muted:
                line.append(unescape(text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            elif muted:
                if tag == muted[0]:
                    muted[1] += -1 if closing else 1
                    if not muted[1]:
                        muted.clear()
            elif not closing and attributes:
                if names_say(attributes) == "advert":
                    muted[:] = tag, 1, len(open_tags)
                elif tag == "a":
                    page.linked.update(e for _, e in marked if e in page.articles)
            continue
        end_block()
        if tag in EMPTY:
            continue
        if closing:
            place = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k] == tag), None)
            if place is not None:
                close(place)
            continue
        if open_tags and open_tags[-1] == "p":
            close(len(open_tags) - 1)
        if tag in ITEMS:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k] in LISTS:
                    break
                if open_tags[k] in ITEMS[tag]:
                    close(k)
                    break
        hint = names_say(attributes) if attributes else ""
        in_article = any(e in page.articles for _, e in marked)
        seems_beside = hint in ("advert", "beside") or (hint == "header" or tag in ASIDE) and not (
            in_article and (tag == "header" or hint == "header"))
        if seems_beside or tag in MAIN:
            elements += 1
            if tag in MAIN:
                page.articles[elements] = tuple(e for _, e in marked)
            if seems_beside:
                page.beside.add(elements)
            marked.append((len(open_tags), elements))
        open_tags.append(tag)
        page.labels.append(tag)
    end_block()
    close(0)
    return page


def main_slots(page: Page) -> tuple[list[bool], bool]:
    """For each text whether tags and names place it in the page's main text, and whether
    they mark an article.

    The main article is the first that holds at least half as much text as the
    longest one.  What contains it is not beside the text, whatever its name.  Other
    articles count too, unless they are short and link elsewhere.  A page without
    articles has all its text outside menus, notices and the like.
    """
    sizes = dict.fromkeys(page.articles, 0)
    for text, around in zip(page.texts, page.inside):
        for k in range(len(around) - 1, -1, -1):
            if around[k] in sizes:
                sizes[around[k]] += len(text)
            if around[k] in page.beside:
                break
    longest = max((n for e, n in sizes.items() if e not in page.beside), default=0)
    beside, teasers = page.beside, set()
    if longest:
        main = next(e for e, n in sizes.items() if e not in page.beside and 2 * n >= longest)
        beside = page.beside - set(page.articles[main])
        teasers = {e for e, n in sizes.items() if 3 * n < longest and e in page.linked}
    clear = [not beside.intersection(around) and not teasers.intersection(around) for around in page.inside]
    within = [ok and any(e in sizes for e in around) for ok, around in zip(clear, page.inside)]
    return (within, True) if any(within) else (clear, False)
