"""Wrapper induction: infer the template shared by a site's pages using simple tree matching.

The wrapper is a tree of slots. Each page is aligned with it by Yang's algorithm (1991), which finds
the maximum matching that preserves ancestry and sibling order. Unmatched parts add new slots. A
slot whose text is constant across pages is template, and one whose text varies is content.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from skytally.llm.dom import HEADING_TAGS, Block, Element

PROSE = "prose"
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())

# Above this count, siblings with the same label are collapsed into one repeated part.
_MAX_DISTINCT_SIBLINGS = 8
_PAGES_PER_VARIANT = 4
_MIN_SUPPORT = 4
_TEMPLATE_TEXT_MIN_SHARE = 0.8


@dataclass(eq=False)
class Slot:
    """A node in the site's layout, with frequency counts of its direct text across pages."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    values: Counter = field(default_factory=Counter)
    template: frozenset[str] = frozenset()

    def settle(self, article_body: "Slot | None" = None) -> None:
        """Identify the template text in this slot and its descendants.

        If the slot is constant or has only a few variants, all repeated text is template. Otherwise
        only blocks on nearly all pages are, unless they dominate the slot, as in near-duplicates.
        The largest slot of an `article` is never all template, since repeats there are reprints.
        """
        if article_body is None and self.label.partition(".")[0] == "article":
            article_body = max(self._walk(), key=Slot._chars)
        n_pages, doc_freq = self.values.total(), Counter()
        for value, count in self.values.items():
            doc_freq.update(dict.fromkeys(value, count))
        is_constant = n_pages > 1 and len(self.values) <= max(
            n_pages // _PAGES_PER_VARIANT, 1
        )
        if is_constant and self is not article_body:
            self.template = frozenset(
                text for text, count in doc_freq.items() if count > 1
            )
        else:
            min_count = max(_TEMPLATE_TEXT_MIN_SHARE * n_pages, _MIN_SUPPORT)
            frequent = frozenset(
                text for text, count in doc_freq.items() if count >= min_count
            )
            char_counts = {text: len(text) * count for text, count in doc_freq.items()}
            if 2 * sum(map(char_counts.get, frequent)) <= sum(char_counts.values()):
                self.template = frequent
        for child in self.children:
            child.settle(article_body)

    def _walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child._walk()

    def _chars(self) -> int:
        return sum(
            len(text) * count for value, count in self.values.items() for text in value
        )


@dataclass(eq=False)
class Part:
    """A page element, or a group of `repeats` siblings with the same label, such as paragraphs."""

    label: str
    tag: str
    repeats: int
    blocks: list[Block]
    value: tuple[str, ...]
    children: list["Part"]
    slot: Slot | None = None

    @classmethod
    def of(cls, elements: Sequence[Element]) -> "Part":
        child_elements = [child for element in elements for child in element.children]
        counts = Counter(map(_normalized_label, child_elements))
        groups: dict[str | Element, list[Element]] = {}
        for child in child_elements:
            label = _normalized_label(child)
            is_repeated = (
                len(elements) > 1
                or label == PROSE
                or counts[label] > _MAX_DISTINCT_SIBLINGS
            )
            groups.setdefault(label if is_repeated else child, []).append(child)
        blocks = [block for element in elements for block in element.blocks]
        value = tuple(block.text for block in blocks)
        children = [cls.of(group) for group in groups.values()]
        return cls(
            _normalized_label(elements[0]),
            elements[0].tag,
            len(elements),
            blocks,
            value,
            children,
        )

    def walk(self) -> Iterator["Part"]:
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack.extend(part.children)

    def varying_blocks(self) -> list[Block]:
        """Return this part's direct blocks, excluding template text."""
        return [block for block in self.blocks if block.text not in self.slot.template]


class _Match(NamedTuple):
    """The last entry in a linked list of sibling matches: child `part` at slot index `place`."""

    place: int
    total: int
    part: Part | None
    inner: "_Match | None"
    earlier: "_Match | None"


def induce_wrapper(pages: Sequence[Part]) -> Slot:
    """Assign every part of `pages` to a slot and identify the template text."""
    wrapper = Slot("body")
    for page in pages:
        _merge_into_slot(wrapper, page, match_trees(wrapper, page)[1])
    wrapper.settle()
    return wrapper


def match_trees(slot: Slot, part: Part) -> tuple[int, _Match]:
    """Return the score and last pair of the maximum matching of two trees with equal root labels.

    A pair counts twice if the slot already has its text, which disambiguates unnamed siblings.
    Each dynamic programming row is sparse, storing only the positions where the score increases.
    """
    positions_by_label: dict[str, list[int]] = {}
    for position, child in enumerate(slot.children):
        positions_by_label.setdefault(child.label, []).append(position)
    row = [_Match(-1, 0, None, None, None)]
    for child in part.children:
        for position in reversed(positions_by_label.get(child.label, ())):
            child_score, child_match = match_trees(slot.children[position], child)
            start = bisect_left(row, position, key=attrgetter("place"))
            total = row[start - 1].total + child_score
            stop = bisect_left(row, total + 1, key=attrgetter("total"))
            if (
                start == len(row)
                or row[start].place > position
                or row[start].total < total
            ):
                row[start:stop] = [
                    _Match(position, total, child, child_match, row[start - 1])
                ]
    return 1 + (part.value in slot.values) + row[-1].total, row[-1]


def _merge_into_slot(slot: Slot, part: Part, match: _Match | None) -> None:
    """Merge `part` into `slot`. An unmatched child gets a new slot after its left sibling's."""
    part.slot = slot
    if part.value:
        slot.values[part.value] += 1
    matches = {}
    while match and match.part:
        matches[match.part], match = match, match.earlier
    merged, next_position = [], 0
    for child in part.children:
        if child_match := matches.get(child):
            merged += slot.children[next_position : child_match.place + 1]
            next_position = child_match.place + 1
        else:
            merged.append(Slot(child.label))
        _merge_into_slot(merged[-1], child, child_match and child_match.inner)
    slot.children = merged + slot.children[next_position:]


def _normalized_label(element: Element) -> str:
    return PROSE if element.label in PROSE_TAGS else element.label
