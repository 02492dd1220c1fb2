"""Parse a web page into a flat list of tokens: the start and end of each block element, and the text between them.

A token's role is a hash of its path from the root, so the same tag or text at two different paths gives two
distinct tokens. Malformed HTML is handled roughly as a browser would, in time linear in its length.
"""

import re
from collections import Counter
from html import unescape
from itertools import accumulate

from xxhash import xxh64_intdigest

OPEN, CLOSE, TEXT = range(3)

# HTML tag groups: single text blocks, other block elements, void elements (no end tag), and boilerplate elements
# whose content is never part of an article.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "address",
    "caption",
    "figcaption",
    "summary",
    "legend",
}
_BLOCKS = PARAGRAPHS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Each rule pairs the attributes to inspect with the keywords that mark an element as boilerplate.
_ELEMENT_BOILERPLATE_RULE = ("class", "id", "role"), _BOILERPLATE_KEYWORDS
_HEADING_BOILERPLATE_RULE = ("class", "role"), _BOILERPLATE_KEYWORDS - {"header"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# The remainder of a raw text element. In SVG and XHTML these elements may be self-closing.
_RAW_CONTENT = rf"""(?:/>|{_ATTRIBUTES}(?:(?<=[\s"']/)>|.*?(?:</\1\s*>|\Z)))"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_RAW_CONTENT}"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Modifier and taxonomy class names, which describe an element's contents or topic rather than its purpose.
_IGNORED_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A block element spanning page tokens ``first`` to ``last``. ``is_furniture`` marks it as boilerplate."""

    __slots__ = ("tag", "role", "parent", "is_furniture", "first", "last")

    def __init__(
        self,
        tag: str,
        role: int,
        parent: "Element | None",
        is_boilerplate: bool,
        first: int,
    ):
        self.tag = tag
        self.role = role
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.first = self.last = first


class Page:
    """A tokenised page, stored as parallel lists of each token's role, kind, owning element, text and prose length
    (characters outside links and boilerplate). ``elements`` is in document order, starting with the root.
    """

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self.roles: list[int] = []
        self.kinds: list[int] = []
        self.owners: list[Element] = []
        self.texts: list[str] = []
        self.prose: list[int] = []
        self._current: Element | None = None
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_by = ""
        self._muted_depth = 0
        self._muted_in = None
        self._read(html)
        self._mark_replies()
        self._mark_furniture()

    def _read(self, html: str) -> None:
        self._open("body", "", False)
        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            self._pending.append(text)
            self._linked += self._in_link * len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            name, is_boilerplate = (
                _classify_element(tag, attributes) if attributes else ("", False)
            )
            self._open(
                tag,
                name,
                is_boilerplate or tag in _BOILERPLATE_TAGS or self._muted_depth > 0,
            )
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif (
            tag in _BOILERPLATE_TAGS
            or attributes
            and not self._open_tags["pre"]
            and _classify_element(tag, attributes)[1]
        ):
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag] and tag != "body":
            while self._close() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._end_block()

    def _open(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_block()
        role = _hash_role(f"<{tag} {name}", self._current.role if self._current else 0)
        self._current = Element(
            tag, role, self._current, is_boilerplate, len(self.roles)
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        self._add_token(role, OPEN)

    def _close(self) -> str:
        self._end_block()
        element = self._current
        element.last = len(self.roles)
        self._add_token(~element.role, CLOSE)
        self._open_tags[element.tag] -= 1
        self._current, self._in_link = element.parent, False
        if self._muted_depth and self._muted_in is element:
            self._muted_depth = 0
        return element.tag

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add_token(
                    _hash_role(text, self._current.role),
                    TEXT,
                    text,
                    max(0, len(text) - self._linked),
                )
            self._pending, self._linked = [], 0

    def _add_token(
        self, role: int, kind: int, text: str = "", prose_length: int = 0
    ) -> None:
        self.roles.append(role)
        self.kinds.append(kind)
        self.owners.append(self._current)
        self.texts.append(text)
        self.prose.append(prose_length)

    def _mark_replies(self) -> None:
        """Mark reader comments as boilerplate: by HTML convention, nested articles after a paragraph of the outer one."""
        article_by_element = {None: None}
        articles_with_paragraphs = set()
        for element in self.elements:
            outer_article = article_by_element[element.parent]
            article_by_element[element] = (
                element
                if element.tag == "article"
                else None if element.is_furniture else outer_article
            )
            if element.tag == "p" and article_by_element[element]:
                articles_with_paragraphs.add(outer_article)
            element.is_furniture |= (
                element.tag == "article" and outer_article in articles_with_paragraphs
            )

    def _mark_furniture(self) -> None:
        """Whatever lies in furniture is furniture, except the heading in a section's header. But an element that holds
        the title and most of the text is a wrapper, whatever it is called: some sites put whole pages into a form.
        """
        title_position = next(
            (
                element.first
                for element in self.elements
                if element.tag in ("h1", "main")
            ),
            -1,
        )
        prefix_sums = [0, *accumulate(self.prose)]
        for element in self.elements[1:]:
            prose_length = prefix_sums[element.last] - prefix_sums[element.first]
            if (
                element.first <= title_position < element.last
                and 2 * prose_length > prefix_sums[-1]
            ):
                element.is_furniture = element.tag == "header"
            element.is_furniture |= (
                element.parent.is_furniture and not _is_in_section_header(element)
            )
        self.prose = [
            0 if owner.is_furniture else length
            for owner, length in zip(self.owners, self.prose)
        ]


def _is_in_section_header(element: Element) -> bool:
    header = element.parent.parent if element.parent.tag == "hgroup" else element.parent
    if element.tag not in HEADINGS or header.tag != "header":
        return False
    return (
        header.parent.tag in ("article", "section") and not header.parent.is_furniture
    )


def _hash_role(path_segment: str, parent_role: int) -> int:
    return xxh64_intdigest(path_segment.encode(), parent_role) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's name without digits (they vary between pages), and whether it is hidden or boilerplate.

    For headings, ignore the id, which is an anchor derived from the heading text, and the redundant keyword "header".
    """
    name_attributes, keywords = (
        _HEADING_BOILERPLATE_RULE if tag in HEADINGS else _ELEMENT_BOILERPLATE_RULE
    )
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = _IGNORED_NAME.sub(
        "", " ".join(values.get(name, "") for name in name_attributes)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    has_keyword = not keywords.isdisjoint(map(str.lower, _NAME_WORD.findall(names)))
    return (
        "-".join(_NAME_WORD.findall("".join(names.split()[:1]))),
        is_hidden or has_keyword,
    )
