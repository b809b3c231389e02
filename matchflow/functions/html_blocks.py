"""Match blocks of a results page, found with the standard library's HTML parser.

A block is an ``a`` element whose class attribute holds the token
``game_link``.  Inside it we take the first ``div`` with class token
``status``, and the first ``div`` with token ``ht`` and with token ``at``;
inside each of those, the first ``div`` with token ``name`` and with token
``gls``.  A field's text joins all nested text (entities decoded) and is
trimmed; a missing element gives None.

The parser is a per-page helper: Spark runs it inside an Arrow UDF, one page
at a time, in parallel across the page table.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

# Markup of a results page: a match block is an <a> whose class holds
# "game_link"; inside it a div "status" (day.month, time), a div "ht" (home
# side) and a div "at" (away side), each side with a div "name" and a div "gls".
BLOCK_TAG = "a"
BLOCK_CLASS = "game_link"
FIELD_TAG = "div"
STATUS_CLASS = "status"
HOME_CLASS = "ht"
AWAY_CLASS = "at"
NAME_CLASS = "name"
GOALS_CLASS = "gls"

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

FIELDS = ("status", "home_name", "home_goals", "away_name", "away_goals")
BLOCKS = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
PAGES_AT_ONCE = 64


class _Element:
    __slots__ = ("tag", "roles", "text")

    def __init__(self, tag: str):
        self.tag = tag
        self.roles: list[tuple[_Block, str]] = []
        self.text: list[str] | None = None


class _Block:
    __slots__ = ("fields", "seen", "ht_open", "at_open")

    def __init__(self):
        self.fields: dict[str, str | None] = dict.fromkeys(FIELDS)
        self.seen: set[str] = set()
        self.ht_open = False
        self.at_open = False


class BlockParser(HTMLParser):
    """Collects the five field texts of every match block, in document order.

    Blocks count from their start tag and may stand inside each other, as they do
    when a page leaves one open.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[dict[str, str | None]] = []
        self._stack: list[_Element] = []
        self._open: list[_Block] = []
        self._capturing: list[_Element] = []

    # -- tags --------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        element = _Element(tag)
        classes = set()
        for key, value in attrs:
            if key == "class" and value:
                classes.update(value.split())
        if tag == BLOCK_TAG and BLOCK_CLASS in classes:
            block = _Block()
            self._open.append(block)
            self.blocks.append(block.fields)
            element.roles.append((block, "block"))
        elif tag == FIELD_TAG and classes:
            for block in self._open:
                self._claim(block, element, classes)
        self._stack.append(element)

    def handle_startendtag(self, tag, attrs):
        # A self-closed element has no text, but may still be a wanted div.
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def _claim(self, block: _Block, element: _Element, classes: set[str]) -> None:
        wanted = []
        if STATUS_CLASS in classes and "status" not in block.seen:
            wanted.append("status")
        # name/gls are searched only inside the first ht / at div, not on it.
        if block.ht_open:
            for token, field in ((NAME_CLASS, "home_name"), (GOALS_CLASS, "home_goals")):
                if token in classes and field not in block.seen:
                    wanted.append(field)
        if block.at_open:
            for token, field in ((NAME_CLASS, "away_name"), (GOALS_CLASS, "away_goals")):
                if token in classes and field not in block.seen:
                    wanted.append(field)
        if HOME_CLASS in classes and "ht" not in block.seen:
            block.seen.add("ht")
            block.ht_open = True
            element.roles.append((block, "ht"))
        if AWAY_CLASS in classes and "at" not in block.seen:
            block.seen.add("at")
            block.at_open = True
            element.roles.append((block, "at"))
        if wanted:
            block.seen.update(wanted)
            element.roles.extend((block, field) for field in wanted)
            if element.text is None:
                element.text = []
                self._capturing.append(element)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i].tag == tag:
                while len(self._stack) > i:
                    self._close(self._stack.pop())
                return

    def _close(self, element: _Element) -> None:
        text = None
        if element.text is not None:
            self._capturing.remove(element)
            text = "".join(element.text).strip()
        for block, role in element.roles:
            if role == "block":
                self._open.remove(block)
            elif role == "ht":
                block.ht_open = False
            elif role == "at":
                block.at_open = False
            else:
                block.fields[role] = text

    # -- text --------------------------------------------------------------
    def handle_data(self, data):
        for element in self._capturing:
            element.text.append(data)

    def close(self):
        super().close()
        while self._stack:
            self._close(self._stack.pop())


def page_blocks(html: str | None) -> list[dict[str, str | None]]:
    """The match blocks of one page; no page or no blocks gives an empty list."""
    if not html:
        return []
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def parse_pages(html: pa.Array) -> pa.Array:
    """Arrow batch of pages to an array of their block lists.

    Blocks take far more memory as Python objects than in Arrow, so only those of
    ``PAGES_AT_ONCE`` pages are objects at a time, however large the batch is.
    """
    parts = [pa.array([page_blocks(page.as_py()) for page in html[start:start + PAGES_AT_ONCE]], BLOCKS)
             for start in range(0, len(html), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], BLOCKS)
