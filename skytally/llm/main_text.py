"""Main text extraction from web pages by comparing pages from the same host.

Each host's pages are hash-partitioned into cohorts of bounded size to spread large sites across
tasks. Wrapper induction runs on all pages in a cohort, and constant content is treated as template.
Among the variable slots, the region with the most text on average is the article. Ads, menus and
comments also vary, so elements marked up as such are removed, along with link lists.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    greatest,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.llm.batches import Batches, slice_batches
from skytally.llm.corpus import coalesce_to_empty
from skytally.llm.dom import HEADING_TAGS, Block, Element, flatten, parse_html
from skytally.llm.staging import attach, materialize
from skytally.llm.wrapper import PROSE, PROSE_TAGS, Part, Slot, induce_wrapper

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*)"
_MAX_LINK_DENSITY = 0.8
# Minimum fraction of a region's text for a child to be selected as the article.
_DOMINANT_SHARE = 0.5
_MIN_SHARE_WITH_HEADLINE = 0.2
# Below a headline, a sibling with this fraction of the dominant child's text is also included.
_MIN_CONTINUATION_SHARE = 0.2


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = 128, cohort_bytes: int = 8 * 2**20
) -> DataFrame:
    """Map each page (`page_id`, `url`, `html`) to a row of `page_id`, `url`, `text` and `n_chars`.

    The text has one line per block, with HTML entities decoded and whitespace collapsed. Null or
    empty HTML gives an empty text; malformed, deeply nested and long HTML is parsed in full. A page
    with no host, or the only page of its host, is extracted using just its own markup. Null and
    duplicate ids are preserved, and pages are deduplicated for wrapper induction. Other columns are
    ignored, and empty input gives an empty result.
    """
    host = regexp_extract(lower(coalesce_to_empty("url")), _HOST_PATTERN, 1).alias(
        "host"
    )
    pages_df = pages.select(
        "page_id", "url", coalesce_to_empty("html").alias("html"), host
    )
    load_factor = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(ceil(load_factor).alias("cohorts"))
        .where("cohorts > 1")
    )
    cohort_id = pmod(xxhash64("page_id", "url", "html"), nvl("cohorts", lit(1)))
    schema = pages_df.selectExpr("page_id", "url", "html AS text").schema

    def extract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        input_rows = (
            page for part in slice_batches(batches, "html") for page in part.to_pylist()
        )
        for output_rows in batched(
            _extract_texts_in_batches(input_rows, 2 * cohort_pages), cohort_pages
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), to_arrow_schema(schema))

    return (
        attach(pages_df, materialize(large_hosts_df, "hosts"), ["host"], "left")
        .select(*pages_df.columns, cohort_id.alias("cohort"))
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "page_id", "html")
        .mapInArrow(extract_partition, schema)
        .withColumn("n_chars", length("text").cast("long"))
    )


def extract_cohort_texts(cohort: Sequence[str]) -> list[str]:
    """Extract the main text of each page in a cohort of HTML pages from one site."""
    keys, unique_pages, headlines = [], {}, {}
    for tree in map(parse_html, cohort):
        _remove_boilerplate(tree)
        headline_blocks = set(_iter_headline_blocks(tree))
        flatten(tree)
        page = Part.of([tree])
        keys.append(key := tuple((part.label, part.value) for part in page.walk()))
        if key not in unique_pages:
            unique_pages[key], headlines[key] = page, headline_blocks
    induce_wrapper(list(unique_pages.values()))
    weights = _TextWeights(unique_pages.values())
    articles = {
        key: _extract_article_blocks(page, headlines[key], weights)
        for key, page in unique_pages.items()
    }
    return ["\n".join(block.text for block in sorted(articles[key])) for key in keys]


def _extract_texts_in_batches(
    pages: Iterator[dict], max_batch_size: int
) -> Iterator[dict]:
    """Extract text in bounded batches, since duplicate rows hash to one cohort and can skew it."""
    for (host, _), group in groupby(pages, itemgetter("host", "cohort")):
        for batch in batched(group, max_batch_size if host else 1):
            for page, text in zip(
                batch, extract_cohort_texts([page.pop("html") for page in batch])
            ):
                yield page | {"text": text}


class _ContentSummary(NamedTuple):
    chars: int
    link_chars: int
    tags: frozenset[str]


def _remove_boilerplate(root: Element) -> None:
    """Remove empty elements, link lists and elements marked up as boilerplate.

    An element that contains the article, such as a form around the whole page, is kept regardless
    of its markup. Headings in the article's own header are also kept.
    """
    summaries: dict[Element, _ContentSummary] = {}

    def summarize(element: Element) -> _ContentSummary:
        child_summaries = [summaries[child] for child in element.children]
        return _ContentSummary(
            sum(item.chars for item in (*element.blocks, *child_summaries)),
            sum(item.link_chars for item in (*element.blocks, *child_summaries)),
            frozenset([element.tag]).union(*(item.tags for item in child_summaries)),
        )

    def prune(element: Element, in_article: bool) -> list[Element]:
        chars, link_chars, tags = summaries[element]
        has_body = "article" in tags or 2 * chars > page_chars
        contains_article = "main" in tags or ("h1" in tags and has_body)
        if element.is_furniture and not contains_article:
            return list(_iter_headings(element)) if in_article and "h1" in tags else []
        is_text_leaf = not element.children and element.tag in (*PROSE_TAGS, "td", "th")
        may_be_menu = not is_text_leaf and tags.isdisjoint(("article", "h1", "main"))
        if not chars or (may_be_menu and link_chars > _MAX_LINK_DENSITY * chars):
            return []
        stack.append((element, in_article or element.tag in ("article", "main")))
        return [element]

    for element in reversed(list(root.walk())):
        summaries[element] = summarize(element)
    page_chars = summaries[root].chars
    stack = [(root, False)]
    while stack:
        element, in_article = stack.pop()
        retained_children = (prune(child, in_article) for child in element.children)
        element.children = list(chain.from_iterable(retained_children))


def _iter_headings(element: Element) -> Iterator[Element]:
    descendants = (
        node for child in element.children for node in child.walk(stop_at=HEADING_TAGS)
    )
    return (node for node in descendants if node.tag in HEADING_TAGS)


def _iter_headline_blocks(root: Element) -> Iterator[Block]:
    return (
        block
        for heading in _iter_headings(root)
        if heading.tag == "h1"
        for block in heading.blocks
    )


class _TextWeights:
    """Tracks the length of non-template text for each part, and the mean for each slot.

    Structured siblings with the same label are treated as records, such as comments or teasers.
    Their weights are averaged rather than summed, and their parent's slot is added to `lists`.
    """

    def __init__(self, pages: Sequence[Part]):
        self.own: dict[Part, float] = {}
        self.lists: set[Slot] = set()
        self._totals: Counter[Slot] = Counter()
        self._pages: Counter[Slot] = Counter()
        for page in pages:
            self._weigh(page)

    def usual(self, part: Part) -> float:
        return self._totals[part.slot] / self._pages[part.slot]

    def _weigh(self, part: Part) -> float:
        records = [child for child in part.children if _is_structured(child)]
        label_counts = Counter(
            child.label for child in records for _ in range(child.repeats)
        )
        weight = sum(len(block.text) for block in part.varying_blocks())
        weight += sum(
            self._weigh(child) / label_counts.get(child.label, 1)
            for child in part.children
        )
        if label_counts.total() > len(label_counts):
            self.lists.add(part.slot)
        self.own[part] = weight
        self._totals[part.slot] += weight
        self._pages[part.slot] += 1
        return weight


def _is_structured(part: Part) -> bool:
    return any(child.label != PROSE for child in part.children)


def _extract_article_blocks(
    page: Part, headlines: set[Block], weights: _TextWeights
) -> set[Block]:
    """Return the dominant region's non-template blocks, plus any preceding headline and lead."""
    headline_parts = [
        part for part in page.walk() if not headlines.isdisjoint(part.varying_blocks())
    ]
    region, skipped_prose = page, []
    while region.tag != "article" and (
        dominant_child := _find_dominant_child(region, headline_parts, weights)
    ):
        skipped_prose += (child for child in region.children if child.tag in PROSE_TAGS)
        region = dominant_child
    blocks = _collect_varying_blocks(region) - _find_trailing_record_blocks(
        region, weights
    )
    if blocks and headlines.isdisjoint(blocks):
        first = min(blocks)
        preceding = {
            line
            for part in headline_parts + skipped_prose
            for line in _collect_varying_blocks(part)
            if line < first
        }
        headline = max(preceding & headlines, default=first)
        blocks.update(block for block in preceding if block >= headline)
    return blocks


def _collect_varying_blocks(region: Part) -> set[Block]:
    return {block for part in region.walk() for block in part.varying_blocks()}


def _find_trailing_record_blocks(region: Part, weights: _TextWeights) -> set[Block]:
    """Return blocks from non-dominant record lists that follow all other content in the region."""
    record_blocks = set().union(
        *(
            _collect_varying_blocks(child)
            for child in region.children
            if child.label != PROSE
            and child.tag != "table"
            and child.slot in weights.lists
            and weights.usual(child) < _DOMINANT_SHARE * weights.usual(region)
        )
    )
    content_end = max(
        (block.number for block in _collect_varying_blocks(region) - record_blocks),
        default=inf,
    )
    return {block for block in record_blocks if block.number > content_end}


def _find_dominant_child(
    region: Part, headline_parts: list[Part], weights: _TextWeights
) -> Part | None:
    """Return the child that contains the article, or None if no single child does."""

    def score_candidate(candidate: Part) -> tuple[bool, bool, float]:
        subtree = set(candidate.walk())
        share = weights.usual(candidate) / weights.usual(region)
        has_content_tag = any(part.tag in ("article", "main") for part in subtree)
        has_headline = not subtree.isdisjoint(headline_parts)
        has_body = (
            sum(len(part.blocks) for part in subtree) > 1
            and share >= _MIN_SHARE_WITH_HEADLINE
        )
        return has_headline and (has_content_tag or has_body), has_content_tag, share

    candidates = [
        child
        for child in region.children
        if child.tag not in PROSE_TAGS and weights.own[child]
    ]
    if not candidates:
        return None
    best = max(candidates, key=score_candidate)
    has_headline, has_content_tag, share = score_candidate(best)
    if has_content_tag and (
        has_headline or not headline_parts or share >= _MIN_SHARE_WITH_HEADLINE
    ):
        return best
    if has_headline or share >= _DOMINANT_SHARE:
        return (
            None
            if _has_text_continuation(region, best, headline_parts, weights)
            else best
        )
    return None


def _has_text_continuation(
    region: Part, best: Part, headline_parts: list[Part], weights: _TextWeights
) -> bool:
    """Return whether the article text in `region` extends beyond its `best` child."""
    siblings = [
        child for child in region.children if weights.own[child] and child is not best
    ]
    headline_siblings = [
        child for child in siblings if not set(child.walk()).isdisjoint(headline_parts)
    ]
    is_generic_container = best.label in ("div", "td", "tr") and best.children
    first_block = min(_collect_varying_blocks(best))

    def is_continuation(sibling: Part) -> bool:
        if sibling.tag in PROSE_TAGS:
            blocks = _collect_varying_blocks(sibling)
            return len(blocks) > 2 or (
                bool(headline_siblings) and max(blocks) > first_block
            )
        if sibling.label == best.label and not is_generic_container:
            return True
        meets_min_share = weights.usual(
            sibling
        ) >= _MIN_CONTINUATION_SHARE * weights.usual(best)
        return (
            bool(headline_siblings)
            and sibling not in headline_siblings
            and meets_min_share
            and not _is_structured(sibling)
        )

    has_unclosed_tag = best.label == region.label and bool(region.varying_blocks())
    return has_unclosed_tag or any(map(is_continuation, siblings))
