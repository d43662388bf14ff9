"""Extract the main text of web pages with a two-pass block classifier (based on Pomikálek's 2011 thesis).

The first pass classifies each block independently. Long blocks with the stop-word density of prose are good.
Link-heavy blocks and long blocks with few stop words are bad. The second pass classifies each undecided block
using the labels of its nearest good or bad neighbours.

Reader comments and cookie notices also look like prose, so markup is used as an additional signal. Blocks marked
as boilerplate are bad. If the markup identifies an article, the rules are relaxed inside it and the rest of the
page is bad. Otherwise, isolated paragraphs outside the main groups of paragraphs are bad.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from trefoil.functions import ColumnOrName
from trefoil.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    Block,
    Element,
    Page,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by can for from had has have he her his i if in is it its not of on or our she "
    "so that the their there they this to was we were what when which who will with would you your "
    "aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht "
    "oder sich sie sind und von war wie wir wird zu "
    "à au aux avec ce dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa "
    "se son sont sur un une vous "
    "al como con del el ha las lo los más no o para pero por su sus una y".split()
)

# Block labels. INSET is boilerplate inside the article and is skipped when finding a block's neighbours.
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"
INSET = "inset"

# Patterns for comment section headings, ad labels and copyright or cookie notices, in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d{1,9} |reader )?(comments?|leave a (reply|comment)|kommentare|commentaires|comentarios)( \(\d{1,9}\))?:?",
    re.IGNORECASE,
)
_ADVERT_LABEL_PATTERN = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|(uses?|verwendet|utilise des|utiliza) cookies",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.04
    high_stop_density: float = 0.15
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`.

    Rows are processed independently, without a shuffle. Duplicates are preserved, and empty input gives empty output.
    """
    return pages.withColumn("text", main_text("html", rules))


def main_text(html: ColumnOrName, rules: BlockRules = BlockRules()) -> Column:
    """Return a column of each page's good blocks, joined in order by spaces, with character references decoded.

    Pages can be any length. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", rules) for page in pages],
            pa.string(),
        )

    return arrow_udf(extract_texts, StringType())(html)


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page. See `main_text`."""
    page = Page(html)
    boilerplate_mask, article_mask = _flag_block_regions(page)
    has_article = any(article_mask)

    def get_initial_label(block: Block, is_boilerplate: bool, in_article: bool) -> str:
        if in_article:
            return INSET if is_boilerplate else classify_block(block, True, rules)
        return (
            BAD
            if is_boilerplate or has_article
            else classify_block(block, False, rules)
        )

    labels = list(map(get_initial_label, page.blocks, boilerplate_mask, article_mask))
    if not has_article:
        labels = _relabel_by_container(page.blocks, labels)
    return " ".join(
        block.text
        for block, keep in zip(
            page.blocks, classify_by_context(page.blocks, labels, article_mask)
        )
        if keep
    )


def classify_block(
    block: Block, in_article: bool, rules: BlockRules = BlockRules()
) -> str:
    """Label a block by its link density, length and stop-word density (first pass)."""
    length = len(block.text)
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.linked > max_link_density * length and not (
        in_article and block.element.tag in HEADINGS
    ):
        return BAD
    if (
        not in_article
        and length < 2 * rules.long_length
        and _NOTICE_PATTERN.search(block.text)
    ):
        return BAD
    if length < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density:
        return GOOD if length >= rules.long_length else LIKELY
    # Tables, code and other languages lack these stop words but can still be part of the surrounding content.
    if stop_density >= rules.low_stop_density or in_article or block.element.tag == "p":
        return LIKELY
    return BAD if length >= rules.long_length else SHORT


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], article_mask: Sequence[bool]
) -> list[bool]:
    """Return a mask of blocks to keep (second pass). If none is good, the longest undecided block is marked good."""
    labels = list(labels)
    undecided_indices = [
        index for index, label in enumerate(labels) if label in (SHORT, LIKELY)
    ]
    if undecided_indices and GOOD not in labels:
        labels[max(undecided_indices, key=lambda index: len(blocks[index].text))] = GOOD
    decided_indices = [
        index if label in (GOOD, BAD) else None for index, label in enumerate(labels)
    ]
    prev_decided = _forward_fill(decided_indices)
    next_decided = _forward_fill(reversed(decided_indices))[::-1]

    def should_keep(index: int) -> bool:
        tag = blocks[index].element.tag
        neighbours = [
            i for i in (prev_decided[index], next_decided[index]) if i is not None
        ]
        good_neighbours = [i for i in neighbours if labels[i] == GOOD]
        bad_neighbours = [i for i in neighbours if labels[i] == BAD]
        if len(good_neighbours) == 2 or (
            tag in HEADINGS and next_decided[index] in good_neighbours
        ):
            return True
        if article_mask[index]:
            # Inside an article, only link lists are bad. Also drop their headings and blocks between their items.
            link_neighbours = [i for i in bad_neighbours if article_mask[i]]
            return tag == "h1" or not (
                index + 1 in link_neighbours
                and (tag in HEADINGS or index - 1 in link_neighbours)
            )
        if not good_neighbours:
            return False
        # Between a good block and a bad block or the page boundary, decide by proximity in the element tree.
        good_element = blocks[good_neighbours[0]].element
        siblings = (good_element.parent or good_element).blocks
        has_bad_sibling = any(i in siblings for i in bad_neighbours)
        return index in siblings and (
            not has_bad_sibling or tag == good_element.tag or labels[index] == LIKELY
        )

    return [
        should_keep(i) if label in (SHORT, LIKELY) else label == GOOD
        for i, label in enumerate(labels)
    ]


def _relabel_by_container(blocks: Sequence[Block], labels: Sequence[str]) -> list[str]:
    """Mark prose in the main content as good and, if it dominates, isolated prose (notices, comments) as bad.

    Main content containers hold multiple prose blocks or the first prose block after a headline. Siblings with
    the same tag and attributes are included if they contain no bad blocks.
    """
    prose_by_container: dict[Element, list[int]] = {}
    headline_containers, after_headline = set(), False
    for index, (block, label) in enumerate(zip(blocks, labels)):
        if label in (GOOD, LIKELY) and block.element.tag != "h1":
            container = block.element.parent or block.element
            prose_by_container.setdefault(container, []).append(index)
            if after_headline:
                headline_containers.add(container)
        after_headline = block.element.tag == "h1" or (
            after_headline and label == SHORT
        )

    get_signature = attrgetter("tag", "attributes", "parent")
    bad_sums = _prefix_sums(label == BAD for label in labels)
    main_containers = {
        container
        for container, indices in prose_by_container.items()
        if len(indices) > 1
    } | headline_containers
    signatures = set(map(get_signature, main_containers))
    matching_containers = {
        container
        for container in prose_by_container
        if get_signature(container) in signatures
        and not _sum_within_element(bad_sums, container)
    }
    content_mask = _coverage_mask(
        (container.blocks for container in main_containers | matching_containers),
        len(blocks),
    )

    content_margin = sum(
        len(blocks[i].text) * (1 if content_mask[i] else -1)
        for indices in prose_by_container.values()
        for i in indices
    )
    if content_margin > 0 or any(
        len(prose_by_container[container]) > 1 for container in headline_containers
    ):
        return [
            (GOOD if in_content else BAD) if label in (GOOD, LIKELY) else label
            for label, in_content in zip(labels, content_mask)
        ]
    return [
        GOOD if label == LIKELY and in_content else label
        for label, in_content in zip(labels, content_mask)
    ]


def _flag_block_regions(page: Page) -> tuple[list[bool], list[bool]]:
    """Return per-block boilerplate and article masks derived from the markup."""
    blocks = page.blocks
    headline_sums = _prefix_sums(block.element.tag == "h1" for block in blocks)
    main_block_sums = _prefix_sums(
        _coverage_mask((e.blocks for e in page.elements if e.role == MAIN), len(blocks))
    )
    non_link_sums = _prefix_sums(len(block.text) - block.linked for block in blocks)

    def is_page_wrapper(element: Element) -> bool:
        """Detect content wrappers, such as a page-wide form or a layout column named after its adjacent sidebar."""
        has_main_content = (
            _sum_within_element(headline_sums, element)
            or _sum_within_element(main_block_sums, element) == main_block_sums[-1] > 0
        )
        return (
            bool(has_main_content)
            and 2 * _sum_within_element(non_link_sums, element) > non_link_sums[-1]
        )

    boilerplate_ranges = [
        element.blocks
        for element in page.elements
        if element.role == FURNITURE and not is_page_wrapper(element)
    ]
    for index, block in enumerate(blocks):
        if (
            block.element.tag in HEADINGS
            and block.element.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            boilerplate_ranges.append(range(index, block.element.parent.end))
        elif block.element.tag == "div" and _ADVERT_LABEL_PATTERN.fullmatch(block.text):
            boilerplate_ranges.append(range(index, index + 1))
    boilerplate_mask = _coverage_mask(boilerplate_ranges, len(blocks))
    header_mask = _coverage_mask(
        (element.blocks for element in page.elements if element.role == HEADER),
        len(blocks),
    )

    prose_sums = _prefix_sums(
        0 if any(exclusion_flags) else len(block.text) - block.linked
        for block, *exclusion_flags in zip(blocks, boilerplate_mask, header_mask)
    )
    article_mask = _coverage_mask(
        (
            element.blocks
            for element in _find_article_elements(page, prose_sums, headline_sums)
        ),
        len(blocks),
    )
    # Treat header blocks as boilerplate, except for headings inside the article.
    for index, block in enumerate(blocks):
        boilerplate_mask[index] |= header_mask[index] and not (
            article_mask[index] and block.element.tag in HEADINGS
        )
    return boilerplate_mask, article_mask


def _find_article_elements(
    page: Page, prose_sums: Sequence[int], headline_sums: Sequence[int]
) -> list[Element]:
    """Return the elements of the highest-priority role that cover enough of the prose, excluding teasers.

    A semantic tag also qualifies if it contains the headline. Class names also appear on titles and single
    paragraphs, so those matches must span multiple blocks and together cover at least half of the prose.
    """
    for role, min_blocks, min_fraction in (
        (ARTICLE, 1, 0.25),
        (MAIN, 1, 0.25),
        (CONTENT, 2, 0.5),
    ):
        candidates = [
            element
            for element in page.elements
            if element.role == role and len(element.blocks) >= min_blocks
        ]
        sized_candidates = [
            (size, element)
            for element in candidates
            if (size := _sum_within_element(prose_sums, element))
        ]
        max_size = max((size for size, _ in sized_candidates), default=0)
        selected = [
            element
            for size, element in sized_candidates
            if 5 * size >= max_size or _sum_within_element(headline_sums, element)
        ]
        qualifies_by_headline = role != CONTENT and any(
            _sum_within_element(headline_sums, element) for element in selected
        )
        if selected and (
            qualifies_by_headline
            or sum(_sum_within_element(prose_sums, element) for element in selected)
            >= min_fraction * prose_sums[-1]
        ):
            return selected
    return []


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))


def _sum_within_element(prefix_sums: Sequence[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _coverage_mask(ranges: Iterable[range], length: int) -> list[bool]:
    deltas = [0] * (length + 1)
    for interval in ranges:
        deltas[interval.start] += 1
        deltas[interval.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _forward_fill(values: Iterable[int | None]) -> list[int | None]:
    """Replace each None with the last preceding non-None value, if any."""
    return list(
        accumulate(values, lambda last, value: last if value is None else value)
    )
