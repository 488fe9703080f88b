"""Parse an HTML page into a tree of hashed elements and extract its main text without template or boilerplate."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches comments, raw-text elements, tags and declarations. Unterminated markup runs to the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|iframe|noscript|noframes)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\b[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits, which already exceeds the Unicode range. Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CONTROL_SPACE = re.compile(r"[\t-\r]")
_SPACES = re.compile("  +")

# HTML tags, grouped by layout and closing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
_BLOCK_TAGS = _TEXT_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup legend main menu "
    "nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "topbar widget".split()
)


class Element:
    """An HTML element that spans the page's text fragments from ``first`` (inclusive) to ``end`` (exclusive).

    ``digest`` hashes its tag, class and id tokens and text, and ``slot`` hashes its DOM path. Character and link
    counts cover the whole subtree.
    """

    digest = end = characters = linked = links = 0
    furniture = suspect = holds_headline = holds_main = False

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.is_main = tag == "main"
        self.content: list[str] = [tag]
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.in_article = parent is not None and (parent.in_article or parent.is_marked)
        self.signature = tag + self._read(attributes) if attributes else tag
        self.furniture |= tag in _BOILERPLATE_TAGS
        self.suspect |= tag == "form" or (tag == "header" and not self.in_article)
        self.slot = parent.slot if parent else 0

    @property
    def is_marked(self) -> bool:
        """Whether the element is marked up as an article or as the main content."""
        return self.is_main or self.tag == "article"

    def _read(self, attributes: str) -> str:
        """Parse the attributes, set the main-content and boilerplate flags, and return the class and id tokens."""
        attrs = {
            name.lower(): "".join(groups)
            for name, *groups in _ATTRIBUTE.findall(attributes)
        }
        tokens = [
            token.lower()
            for token in _NAME_PART.findall(
                f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
        ]
        role = attrs.get("role", "").lower()
        is_hidden = "hidden" in attrs or (
            "style" in attrs and _HIDDEN_STYLE.search(attrs["style"]) is not None
        )
        self.is_main |= role == "main"
        self.furniture = is_hidden or role in _BOILERPLATE_ROLES
        self.suspect = not _BOILERPLATE_NAMES.isdisjoint(tokens) or (
            "header" in tokens and not self.in_article
        )
        return " ".join(["", *tokens])


class Page:
    """A parsed HTML page. Any string is accepted: missing end tags are implied and unmatched ones are ignored."""

    def __init__(self, html: str) -> None:
        self._pieces: list[str] = []
        self._root = self._current = Element("", "", None, 0)
        self._elements = [self._root]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._siblings: Counter[tuple[Element, str]] = Counter()
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_below(0)
        self._root.end = len(self._pieces)

    def subtrees(self) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(slot, digest, is_first_in_slot)`` for each distinct block that contains text."""
        seen_digests, seen_slots = set(), set()
        for element in self._elements[1:]:
            if (
                element.block is element
                and element.characters
                and element.digest not in seen_digests
            ):
                yield element.slot, element.digest, element.slot not in seen_slots
                seen_digests.add(element.digest)
                seen_slots.add(element.slot)

    def main_text(self, template_digests: Container[int]) -> tuple[str, int]:
        """Return the article text, one block per line, and the number of template subtrees removed.

        If removing the template leaves no text, the page is treated as one of many duplicates and keeps its article.
        """
        text, num_removed = self._text_without(template_digests)
        return (
            (text, num_removed) if text or not num_removed else self._text_without(())
        )

    def _text_without(self, template_digests: Container[int]) -> tuple[str, int]:
        fragments, num_removed = list(self._pieces), 0
        remaining_chars = {self._root: self._root.characters}
        for element in self._elements[1:]:
            if element.parent not in remaining_chars:
                continue
            is_template = element.digest in template_digests
            if is_template or self._is_furniture(element):
                num_removed += is_template
                fragments[element.first : element.end] = [""] * (
                    element.end - element.first
                )
                remaining_chars[element.parent] -= element.characters
            else:
                remaining_chars[element] = element.characters
        for element in reversed(remaining_chars):
            if element.parent:
                remaining_chars[element.parent] -= (
                    element.characters - remaining_chars[element]
                )
        article = self._article(remaining_chars)
        lines = _SPACES.sub(" ", "".join(fragments[article.first : article.end])).split(
            "\n"
        )
        return (
            "\n".join(line.strip(" ") for line in lines if line and not line.isspace()),
            num_removed,
        )

    def _is_furniture(self, element: Element) -> bool:
        """Detect boilerplate that frequency counts miss: comments, rotating ads and menus on hosts with few pages."""
        if element.furniture:
            return True
        if element.suspect:
            is_most_of_page = 2 * element.characters > self._root.characters
            return not (
                element.holds_main or (element.holds_headline and is_most_of_page)
            )
        is_menu = (
            element.links > 1
            and 5 * element.linked >= 4 * element.characters
            and element.block is element
        )
        return is_menu and not (
            element.in_article or element.holds_main or element.holds_headline
        )

    def _article(self, char_counts: dict[Element, int]) -> Element:
        """Return the smallest element containing the article, given each element's remaining character count."""
        headlines = [
            element
            for element in char_counts
            if element.tag == "h1" and char_counts[element]
        ]
        marked = [
            element
            for element in char_counts
            if element.is_marked and char_counts[element]
        ]
        titled_articles = [
            element
            for element in marked
            if element.tag == "article" and element.holds_headline
        ]
        main_elements = [element for element in marked if element.is_main]
        large_elements = [
            element
            for element in marked
            if 2 * char_counts[element] >= char_counts[self._root]
        ]
        if candidates := titled_articles or main_elements or large_elements:
            return max(candidates, key=char_counts.get)
        if not headlines:
            return self._root
        container = headlines[-1].parent
        title_chars = char_counts[headlines[-1]]
        while (
            container.parent
            and 2 * (char_counts[container] - title_chars)
            < char_counts[self._root] - title_chars
        ):
            container = container.parent
        return container

    def _add_text(self, raw: str) -> None:
        if "&#" in raw:
            raw = _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw)
        text = _CONTROL_SPACE.sub(" ", unescape(raw))
        self._pieces.append(text)
        if stripped := text.strip():
            self._current.content.append(stripped)
            self._current.characters += len(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append("\n")
            return
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close_below(self._current.block.depth - 1)
            self._pieces.append("\n")
        parent = self._current
        element = self._current = Element(tag, attributes, parent, len(self._pieces))
        if element.block is element:
            # Paragraphs in the same container share a slot. Other blocks are distinguished by sibling index.
            sibling_idx = ""
            if tag not in _TEXT_TAGS:
                self._siblings[parent.block, element.signature] += 1
                sibling_idx = self._siblings[parent.block, element.signature]
            element.slot = _hash(f"{element.signature} {sibling_idx}", parent.slot)
        self._elements.append(element)
        self._open[tag].append(element)
        if tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            self._close_below(parent.depth)

    def _end(self, tag: str) -> None:
        if open_elements := self._open.get(tag):
            element = open_elements[-1]
            # The end tag of an inline formatting element does not close a block opened inside it.
            if (
                element.block is element
                or element.block is self._current.block
                or element.furniture
            ):
                self._close_below(element.depth - 1)
        elif tag in ("p", "br"):
            self._pieces.append("\n")

    def _close_below(self, depth: int) -> None:
        while self._current.depth > depth:
            element = self._current
            parent = self._current.parent
            element.end = len(self._pieces)
            if element.block is element:
                self._pieces.append("\n")
            if element.characters:
                self._pass_up(element, parent)
            self._open[element.tag].pop()
            self._current = parent

    @staticmethod
    def _pass_up(element: Element, parent: Element) -> None:
        element.digest = _hash("\n".join(element.content), element.slot)
        element.holds_headline |= element.tag == "h1"
        element.holds_main |= element.is_main or (
            element.tag == "article" and element.holds_headline
        )
        if element.tag == "a":
            element.linked, element.links = element.characters, 1
        parent.content.append(str(element.digest))
        parent.characters += element.characters
        parent.linked += element.linked
        parent.links += element.links
        parent.holds_headline |= element.holds_headline
        parent.holds_main |= element.holds_main


def _hash(text: str, seed: int) -> int:
    """Return a 63-bit hash, so that the value fits in a signed long column."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1
