"""Lenient HTML parser that extracts block-level elements and their text.

Inline text is merged into the enclosing block. Scripts, styles, controls and hidden elements
contribute no text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by layout and parsing behaviour.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as `has-sidebar` describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_WORD_CHARACTER = re.compile(r"\w")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Maximum nesting depth after flattening, similar to the limit in browsers. No text is lost.
_MAX_DEPTH = 128


class Block(NamedTuple):
    """A run of text between block boundaries, numbered in document order.

    `chars` and `link_chars` exclude separator-only text, such as the pipes between menu links.
    """

    number: int
    text: str
    chars: int
    link_chars: int


@dataclass(eq=False)
class Element:
    """A block-level DOM node.

    `label` is the tag plus the words of its first class (falling back to its id), without digits.
    `is_furniture` marks boilerplate such as navigation and ads.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self, stop_at: frozenset[str] = frozenset()) -> Iterator["Element"]:
        """Traverse this subtree in document order without descending into `stop_at` tags."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            if element.tag not in stop_at:
                stack.extend(reversed(element.children))


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    block_depth: int
    in_link: bool
    unseen: bool


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree of unbounded depth under a synthetic `body` root."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _CONTENTLESS_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a":
            continue
        elif tag in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


def flatten(root: Element) -> None:
    """Limit the tree's depth in place so it can be traversed recursively.

    An overly deep branch keeps its top levels (page layout) and bottom levels (content structure).
    Intermediate elements are removed, and their text and children move to the deepest of the top
    levels. Empty wrappers directly below them are also removed, so pages with the same layout keep
    a similar structure regardless of their original depth.
    """
    heights: dict[Element, int] = {}
    for element in reversed(list(root.walk())):
        heights[element] = 1 + max(map(heights.get, element.children), default=0)
    level, half_depth = [root], _MAX_DEPTH // 2
    for _ in range(half_depth - 1):
        level = [child for element in level for child in element.children]
    for element in level:
        stack, element.children = [
            (child, False) for child in reversed(element.children)
        ], []
        while stack:
            node, in_collapsed_chain = stack.pop()
            is_wrapper = len(node.children) == 1 and not node.blocks
            if heights[node] > half_depth or (in_collapsed_chain and is_wrapper):
                element.blocks += node.blocks
                has_single_child = len(node.children) == 1
                stack.extend(
                    (child, has_single_child) for child in reversed(node.children)
                )
            else:
                element.children.append(node)
        element.blocks.sort()


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", "body")
        self._open = [_OpenElement("body", self.root, 0, False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._chars = self._link_chars = 0
        self._n_blocks = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            self._pieces.append(text := _decode_entities(raw_text))
            if _WORD_CHARACTER.search(text):
                self._chars += len(text)
                self._link_chars += len(text) * self._open[-1].in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Block(self._n_blocks, text, max(self._chars, 1), self._link_chars)
            self._open[-1].block.blocks.append(block)
            self._n_blocks += 1
        self._pieces, self._chars, self._link_chars = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        label, is_boilerplate, is_hidden = _describe(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                top := self._open[-1]
            ).block.tag == "p" or top.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(top.block_depth)
        elif tag == "a":
            self.close(tag)
        top = self._open[-1]
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            top.block.children.append(element := Element(tag, label, is_boilerplate))
            skip_text = top.unseen or is_hidden
            self._open.append(
                _OpenElement(tag, element, len(self._open), top.in_link, skip_text)
            )
        else:
            # Inside <pre>, a class such as `comment` is syntax highlighting, not boilerplate.
            is_inline_boilerplate = is_boilerplate and top.block.tag != "pre"
            skip_text = (
                top.unseen or is_hidden or is_inline_boilerplate or tag in _HIDDEN_TAGS
            )
            in_link = top.in_link or (tag == "a" and "href" in attributes.lower())
            self._open.append(
                _OpenElement(tag, top.block, top.block_depth, in_link, skip_text)
            )

    def close(self, tag: str) -> None:
        """Close the innermost open `tag`. Inline elements close only within their own block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        if depths := self._depths.get(tag):
            if (
                tag in _BLOCK_TAGS
                or tag in _HIDDEN_TAGS
                or depths[-1] > self._open[-1].block_depth
            ):
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(re.sub(r"&#[0-9]{99,};?", "\ufffd", raw_text))


def _describe(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return `(label, is_boilerplate, is_hidden)` for an element."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, False
    attrs = {
        name.lower(): value.strip("\"' ")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    names = _MODIFIER_CLASS.sub("", f"{classes} {element_id} {attrs.get('role', '')}")
    keywords = set(map(str.lower, _NAME_PART.findall(names)))
    if tag in HEADING_TAGS or tag in ("th", "tr"):
        keywords.discard("header")
    return (
        ".".join([tag, *_NAME_PART.findall(classes.partition(" ")[0] or element_id)]),
        tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords),
        "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
    )
