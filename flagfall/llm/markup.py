"""A lenient HTML parser that produces tokens, text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# Elements that can contain a whole article, and all elements that delimit a text block.
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li menu nav ol p pre summary tfoot th thead ul".split()
)
# Void elements, raw text elements (neither parsed as markup nor rendered as page text), and UI controls.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
PAGE = 0

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class TextBlock:
    """A block of text.

    ``token`` is a hash of the text and its path, ``prose`` is the number of non-link characters, and
    ``furniture`` flags the block as boilerplate.
    """

    text: str
    token: int
    prose: int
    tag: str
    furniture: bool = False


@dataclass(slots=True)
class Element:
    """An element spanning ``blocks[first:end]``. ``path`` is a hash of the tags and classes on its DOM path.

    ``token`` also distinguishes sibling containers with the same path, since each may have a different role.
    """

    tag: str
    path: int
    token: int
    first: int
    end: int = 0
    named_furniture: bool = False
    holds_main: bool = False
    containers: list["Element"] = field(default_factory=list)
    twins: dict[int, int] = field(default_factory=dict)


class Page:
    """A parsed page: its tokens in document order, its text blocks, and the container tree under ``root``.

    Start tags, end tags and text become tokens qualified by their DOM path. Unclosed elements end with their
    parent or the page, and unmatched end tags are ignored. Parsing time is linear in the length of the page.
    """

    def __init__(self, html: str):
        self.root = Element("", PAGE, PAGE, 0)
        self.tokens, self.blocks, self.elements = [PAGE], [], [self.root]
        # Stack of open elements: (tag, whether its text is suppressed, innermost block element, innermost container).
        self._open = [("", False, self.root, self.root)]
        self._depths: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = position = 0
        while match := _TAG_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            closing, tag, attributes = match.groups()
            position, tag = match.end(), tag and tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, attributes)
        self._text(html[position:])
        while self._open:
            self._pop()
        self._mark_furniture()

    def _text(self, text: str) -> None:
        if not self._open[-1][1]:
            self._pending.append(
                text := _decode_char_refs(text) if "&" in text else text
            )
            if self._depths["a"]:
                self._linked += len(text)

    def _flush(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                parent = self._open[-1][2]
                token = xxh3_64_intdigest(text.encode(), parent.token)
                self.blocks.append(
                    TextBlock(text, token, max(len(text) - self._linked, 0), parent.tag)
                )
                self.tokens.append(token)
            self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._flush()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._open[-1][2].tag in tags_to_close:
                self._pop()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        path_segment, is_hidden, is_boilerplate = _classify_element(
            tag, attributes, self._depths["article"] + self._depths["main"] > 0
        )
        _, is_suppressed, element, container = self._open[-1]
        if is_block:
            path = xxh3_64_intdigest(path_segment, element.token)
            sibling_index = element.twins[path] = (
                element.twins.get(path, -1) + 1 if tag in CONTAINER_TAGS else 0
            )
            element = Element(
                tag,
                path,
                path ^ sibling_index << 1,
                len(self.blocks),
                named_furniture=is_boilerplate,
            )
            self.elements.append(element)
            self.tokens.append(element.token)
            if tag in CONTAINER_TAGS:
                container.containers.append(element)
                container = element
        self._open.append(
            (
                tag,
                is_suppressed or is_hidden or (is_boilerplate and not is_block),
                element,
                container,
            )
        )
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline formatting tags never close a block element."""
        if depth := self._depths[tag]:
            while self._depths[tag] == depth and (
                tag in BLOCK_TAGS
                or tag in CONTROL_TAGS
                or self._open[-1][0] not in BLOCK_TAGS
            ):
                self._pop()

    def _pop(self) -> None:
        tag, _, element, _ = self._open[-1]
        if tag in BLOCK_TAGS or len(self._open) == 1:
            self._flush()
            element.end = len(self.blocks)
            self.tokens.append(element.token ^ 1)
        self._open.pop()
        self._depths[tag] -= 1
        if self._open and (tag == "main" or element.holds_main):
            self._open[-1][2].holds_main = True

    def _mark_furniture(self) -> None:
        """Flag blocks in boilerplate elements, unless the element wraps ``<main>`` or all titles and most prose."""
        prose_sums = [0, *accumulate(block.prose for block in self.blocks)]
        title_sums = [0, *accumulate(block.tag == "h1" for block in self.blocks)]
        marked_end = 0
        for element in self.elements:
            if element.named_furniture and element.end > marked_end:
                has_most_prose = (
                    2 * (prose_sums[element.end] - prose_sums[element.first])
                    > prose_sums[-1]
                )
                has_all_titles = (
                    0
                    < title_sums[element.end] - title_sums[element.first]
                    == title_sums[-1]
                )
                if not (
                    element.holds_main
                    or (
                        element.tag in CONTAINER_TAGS
                        and has_all_titles
                        and has_most_prose
                    )
                ):
                    marked_end = element.end
                    for block in self.blocks[element.first : element.end]:
                        block.furniture, block.prose = True, 0


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits because Python rejects very long integer
    strings, and eight digits are already outside the Unicode range.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[bytes, bool, bool]:
    """Return an element's path segment, whether it is hidden, and whether its markup indicates boilerplate."""
    if tag in ("html", "body"):
        return f"<{tag}>".encode(), False, False
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = [
        re.findall("[a-z]+", name)
        for name in f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
    ]
    # Names such as "has-sidebar" or "tag-social" describe the page, not the element.
    words = {
        word
        for name in names
        for word in name
        if name[0] not in ("category", "has", "no", "tag", "with")
    }
    is_hidden = (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
        or tag in CONTROL_TAGS
    )
    is_boilerplate = attr_values.get(
        "role"
    ) in BOILERPLATE_ROLES or not BOILERPLATE_WORDS.isdisjoint(words)
    if tag == "header" or "header" in words:
        is_boilerplate |= not in_article and words.isdisjoint(
            ("article", "entry", "post", "story")
        )
    else:
        is_boilerplate |= tag in BOILERPLATE_TAGS
    return (
        f"<{tag} {'-'.join(names[0]) if names else ''}>".encode(),
        is_hidden,
        is_boilerplate and tag != "main",
    )
