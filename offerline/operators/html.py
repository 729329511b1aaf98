"""Reading product cards out of stored listing pages (runs inside Spark tasks).

Pages are parsed with the standard library's ``html.parser`` into a light
element tree: tag and attribute names lower-cased, entities decoded, void
elements never opened, an end tag closing back to its matching open
element, and script, style and comment content never read as markup.  A
start tag cut off by the end of the page stays text.

Selectors are the small CSS subset retailer profiles use: tag names,
``.class``, ``[attr="v"]`` and ``[attr*="v"]`` compounds, the descendant
combinator and comma groups.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
RAW_TEXT_TAGS = frozenset(["script", "style"])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text_parts(self) -> list[str]:
        """Text fragments below this element, skipping script and style."""
        out, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        """Text with white space collapsed, as a reader sees it."""
        return " ".join("".join(self.text_parts()).split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.elements: list[Element] = []

    def _open(self, tag, attrs, push):
        parent = self.stack[-1]
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(node)
        self.elements.append(node)
        if push and tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """(document root, all elements in document order)."""
    b = _TreeBuilder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root, b.elements


_PART = re.compile(r'\s*(?:([A-Za-z][A-Za-z0-9-]*)|\.([-\w]+)|\[\s*([-\w:]+)\s*(\*?=)\s*"([^"]*)"\s*\])')


class Compound:
    __slots__ = ("tag", "classes", "attrs")

    def __init__(self, tag, classes, attrs):
        self.tag, self.classes, self.attrs = tag, classes, attrs

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.classes:
            have = el.attrs.get("class", "").split()
            if any(c not in have for c in self.classes):
                return False
        for name, op, value in self.attrs:
            v = el.attrs.get(name)
            if v is None or (v != value if op == "=" else value not in v):
                return False
        return True


def _parse_compound(text: str) -> Compound:
    pos, tag, classes, attrs = 0, None, [], []
    while pos < len(text):
        m = _PART.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector part: {text[pos:]!r}")
        if m.group(1):
            tag = m.group(1).lower()
        elif m.group(2):
            classes.append(m.group(2))
        else:
            attrs.append((m.group(3).lower(), m.group(4), m.group(5)))
        pos = m.end()
    return Compound(tag, classes, attrs)


def _split_outside_quotes(text: str, sep) -> list[str]:
    out, buf, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if not quoted and sep(ch):
            out.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
    out.append("".join(buf))
    return [p for p in (s.strip() for s in out) if p]


class Selector:
    """A comma group of descendant chains of compounds."""

    def __init__(self, text: str):
        self.text = text
        self.chains = [
            [_parse_compound(c) for c in _split_outside_quotes(group, str.isspace)]
            for group in _split_outside_quotes(text, lambda ch: ch == ",")
        ]

    def matches(self, el: Element, scope: Element | None = None) -> bool:
        """True if ``el`` matches; ancestors for combinators stop at ``scope``."""
        for chain in self.chains:
            if not chain[-1].matches(el):
                continue
            i, node = len(chain) - 2, el.parent
            while i >= 0 and node is not None and node is not scope:
                if chain[i].matches(node):
                    i -= 1
                node = node.parent
            if i < 0:
                return True
        return False

    def select(self, elements, scope: Element | None = None) -> list[Element]:
        return [e for e in elements if self.matches(e, scope)]

    def first(self, scope: Element) -> Element | None:
        for e in scope.descendants():
            if self.matches(e, scope):
                return e
        return None


_SELECTOR_CACHE: dict[str, Selector] = {}


def usable_selectors(texts) -> list[Selector]:
    """The selectors of a profile field; one that cannot be parsed is left out, as if it matched nothing."""
    out = []
    for text in texts or []:
        try:
            out.append(selector(text))
        except ValueError:
            continue
    return out


def selector(text: str) -> Selector:
    s = _SELECTOR_CACHE.get(text)
    if s is None:
        s = _SELECTOR_CACHE[text] = Selector(text)
    return s


def find_cards(elements: list[Element], card_selectors: list[str]):
    """(rank, selector, cards) of the first card selector matching anything."""
    for rank, text in enumerate(card_selectors or [], start=1):
        try:
            cards = selector(text).select(elements)
        except ValueError:
            continue
        if cards:
            return rank, text, cards
    return None, None, []


def _has_digit(text: str) -> bool:
    return any(ch.isdigit() for ch in text)


def ranked_fields(card: Element, title_sel, price_sel, link_sel, compat: bool = False) -> dict:
    """Title, price text and link of a ranked-style card.

    For each field the selectors are tried in priority order and only each
    one's first match is tested: a title must be longer than 3 characters
    once stripped, a price must hold a digit, a link must be non-empty.
    With ``compat`` the collector's quirk is kept: when no candidate passes,
    the last one seen is used anyway.
    """
    title = price = link = None
    for s in usable_selectors(title_sel):
        e = s.first(card)
        if e is not None:
            if len(e.text()) > 3:
                title = e.text()
                break
            if compat:
                title = e.text()
    for s in usable_selectors(price_sel):
        e = s.first(card)
        if e is not None:
            if _has_digit(e.text()):
                price = "".join(e.text_parts())
                break
            if compat:
                price = "".join(e.text_parts())
    for s in usable_selectors(link_sel):
        e = s.first(card)
        if e is not None and e.attrs.get("href"):
            link = e.attrs["href"]
            break
    return {"title": title, "price_text": price, "old_price_text": None, "link": link}


def grouped_fields(card: Element, title_sel, price_sel, old_sel, compat: bool = False) -> dict:
    """Title, link, price and old price of a grouped-style card, in document order.

    The title is the first element matching any title selector, and its
    ``href`` is the link.  The current price is the first price element that
    is not an old price (markup may place the old price first).  With
    ``compat`` the collector's readings are kept instead: the first price
    element is the current price even inside an old-price block, and title
    fragments are stripped and joined without spaces.
    """
    titles, prices, olds = usable_selectors(title_sel), usable_selectors(price_sel), usable_selectors(old_sel)
    title_el = price_el = old_el = None
    for e in card.descendants():
        if title_el is None and any(t.matches(e, card) for t in titles):
            title_el = e
        is_old = any(o.matches(e, card) for o in olds)
        if old_el is None and is_old:
            old_el = e
        skip = not compat and (is_old or _inside(e, old_el, card))
        if price_el is None and not skip and any(p.matches(e, card) for p in prices):
            price_el = e
    if title_el is None:
        title = None
    elif compat:
        title = "".join(part.strip() for part in title_el.text_parts())
    else:
        title = title_el.text()
    return {
        "title": title,
        "price_text": "".join(price_el.text_parts()) if price_el is not None else None,
        "old_price_text": "".join(old_el.text_parts()) if old_el is not None else None,
        "link": title_el.attrs.get("href") if title_el is not None else None,
    }


def _inside(el: Element, container: Element | None, scope: Element) -> bool:
    node = el.parent
    while container is not None and node is not None and node is not scope:
        if node is container:
            return True
        node = node.parent
    return False


def page_cards(html: str | None, card_selectors, examine_cap=None):
    """Winning selector rank/text and the matched cards (first ``examine_cap``)."""
    if html is None:
        return None, None, 0, []
    _, elements = parse_html(html)
    rank, text, cards = find_cards(elements, list(card_selectors or []))
    shown = cards if examine_cap is None else cards[: int(examine_cap)]
    return rank, text, len(cards), shown
