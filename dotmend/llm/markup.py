"""Parse possibly malformed HTML into text blocks and the element subtrees that contain them."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

from xxhash import xxh3_64

# HTML tag categories: elements that start a text block, have no end tag, contain raw text rather
# than markup, or never contain article text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = WIDGET_TAGS | frozenset(
    "aside dialog footer menu nav search".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that indicate boilerplate, and values that indicate an article.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)

# Maps a start tag to the tags it implicitly closes and the ancestor tags that bound the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS = re.compile(r"[a-z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{1,8})\d*+")

# How strongly the markup indicates that a block is article content, from weakest to strongest.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

# An element wraps the article if it contains the main element, or both an h1 and a paragraph.
_CONTENT_FLAGS = {"h1": 0b01, "p": 0b10, "main": 0b11}


@dataclass(slots=True)
class Block:
    """Text between block tags, with character references decoded and whitespace collapsed.

    Attributes:
        heading: Tag of the enclosing heading, or '' if there is none.
        linked: Whether all alphanumeric characters are inside links.
        furniture: Whether the markup identifies the block as boilerplate.
    """

    text: str
    mark: int
    heading: str
    linked: bool
    furniture: bool = False


@dataclass(slots=True)
class Subtree:
    """A block element, stored as a hash of its tags and text and its block range ``[first, end)``."""

    hash: int
    first: int
    end: int
    mark: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    first: int
    mark: int
    unseen: bool
    role: str
    content: xxh3_64
    signs: int = 0


class Page:
    """A parsed page, with its text ``blocks`` in document order and its non-empty ``subtrees``.

    Scripts, styles, comments and hidden elements produce no text. Attributes are not hashed, so a
    menu has the same hash regardless of which entry is highlighted.
    """

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_OpenElement("", 0, UNMARKED, False, "", xxh3_64())]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._unlinked = False
        self._dropped = {"furniture": Counter(), "header": Counter()}

        pos = 0
        while token := _TOKEN.search(markup, pos):
            if token.start() > pos:
                self._add_text(markup[pos : token.start()])
            pos, (closing, tag, attributes) = token.end(), token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCK_TAGS and not (
                self._open[-1].unseen and self._depth(WIDGET_TAGS)
            ):
                self._end_block()
                if not closing and tag != "br":
                    self._close_from(self._depth({"p"}))
            if closing:
                if tag not in ("body", "html"):
                    self._close_from(self._depth({tag}))
            elif tag in RAW_TEXT_TAGS:
                pos = _RAW_END[tag].search(markup, pos).end()
            elif tag not in VOID_TAGS and (
                tag in BLOCK_TAGS or tag == "a" or attributes[-1:] != "/"
            ):
                self._start(tag, attributes)
        self._add_text(markup[pos:])
        self._end_block()
        self._close_from(1)
        self._mark_furniture()

    def _depth(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [0, *[depths[-1] for tag in tags if (depths := self._depths.get(tag))]]
        )

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            if "&" in text:
                text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._pieces.append(text)
            if not self._unlinked and not self._depths.get("a"):
                self._unlinked = any(map(str.isalnum, text))

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open[-1]
            parent.content.update(text.encode(errors="replace") + b"\n")
            is_link_only = not self._unlinked and any(map(str.isalnum, text))
            heading = self._open[self._depth(HEADING_TAGS)].tag
            self.blocks.append(Block(text, parent.mark, heading, is_link_only))
        self._pieces, self._unlinked = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        parent = self._open[-1]
        role = _classify_element(tag, attributes)
        element_level = (
            IN_ARTICLE if "article" in (tag, role) else IN_MAIN * (role == "main")
        )
        content_level = max(parent.mark, element_level)
        is_hidden = (
            parent.unseen
            or role == "unseen"
            or (role == "furniture" and tag not in BLOCK_TAGS)
        )
        hasher = xxh3_64(tag.encode()) if tag in BLOCK_TAGS else parent.content
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenElement(tag, len(self.blocks), content_level, is_hidden, role, hasher)
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if (
                self._pieces
                and self._open[-1].tag in BLOCK_TAGS
                and not self._open[-1].unseen
            ):
                self._end_block()
            element = self._open.pop()
            parent = self._open[-1]
            end = len(self.blocks)
            self._depths[element.tag].pop()
            # Keep article wrappers that look like boilerplate, e.g. a sidebar layout or page-wide form.
            is_wrapper = (
                element.signs == _CONTENT_FLAGS["main"] and parent.mark != IN_ARTICLE
            )
            always_drop = element.tag in BOILERPLATE_TAGS or element.tag == "header"
            if element.role in self._dropped and (always_drop or not is_wrapper):
                depth_deltas = self._dropped[
                    element.role if element.mark else "furniture"
                ]
                depth_deltas[element.first] += 1
                depth_deltas[end] -= 1
            else:
                parent.signs |= element.signs | _CONTENT_FLAGS.get(
                    element.role or element.tag, 0
                )
            if element.tag in BLOCK_TAGS and end > element.first:
                digest = element.content.digest()
                parent.content.update(digest)
                subtree_hash = int.from_bytes(digest, signed=True)
                self.subtrees.append(
                    Subtree(subtree_hash, element.first, end, element.mark)
                )

    def _mark_furniture(self) -> None:
        boilerplate_depth = header_depth = 0
        for idx, block in enumerate(self.blocks):
            boilerplate_depth += self._dropped["furniture"].get(idx, 0)
            header_depth += self._dropped["header"].get(idx, 0)
            # Keep only the headings from an article's own header.
            block.furniture = boilerplate_depth > 0 or (
                header_depth > 0 and not block.heading
            )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> str:
    """Return the role: 'unseen' (hidden), 'furniture' (boilerplate), 'header', 'article', 'main' or ''."""
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attr_values or (
        "style" in attr_values and _HIDDEN_STYLE.search(attr_values["style"])
    ):
        return "unseen"
    if tag in ("html", "body"):
        return ""
    if tag == "main" or attr_values.get("role") == "main":
        return "main"
    names = " ".join(
        [attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")]
    ).split()
    # Ignore names such as has-sidebar or tag-cookies, which describe the page rather than the element.
    element_names = [
        n for n in names if not n.startswith(("has", "with", "no-", "tag-", "category"))
    ]
    words = _LETTERS.findall(" ".join(element_names))
    if (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    return "article" if tag == "article" or not ARTICLE_NAMES.isdisjoint(names) else ""
