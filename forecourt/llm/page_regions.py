"""Classify a page's lines as content or boilerplate based on its HTML markup."""

from collections.abc import Sequence
from itertools import accumulate

from forecourt.llm.html_lines import ARTICLE, HEADER, HEADLINE, LINKS, MAIN, PROSE, Line

# Line labels: always drop, drop if shared with the neighbouring page, or always keep.
DROP, COMPARE, KEEP = range(3)


def classify_lines_by_markup(lines: Sequence[Line]) -> list[int]:
    """Label each line, dropping boilerplate and lines outside the narrowest marked content region.

    An article may continue outside the element containing its headline, so the remaining lines
    outside that element are labelled COMPARE and checked against the neighbouring page.
    """
    wrapper_count = _count_wrappers(lines)
    line_flags = {
        i: line.place for i, line in enumerate(lines) if line.furniture <= wrapper_count
    }
    content_flags = {flags for flags in line_flags.values() if not flags & LINKS}
    region_masks = (ARTICLE | MAIN, ARTICLE, MAIN)
    region_mask = next(
        (
            mask
            for mask in region_masks
            if any(flags & mask == mask for flags in content_flags)
        ),
        0,
    )
    labels = [
        _classify_line(line_flags[i], region_mask) if i in line_flags else DROP
        for i in range(len(lines))
    ]
    headline_region = _find_headline_region(lines, labels)
    return [
        label if i in headline_region else min(label, COMPARE)
        for i, label in enumerate(labels)
    ]


def _classify_line(flags: int, region_mask: int) -> int:
    if flags & HEADLINE and (flags & (ARTICLE | MAIN) or not flags & HEADER):
        return KEEP if flags & ARTICLE else COMPARE
    if flags & region_mask != region_mask or flags & HEADER:
        return DROP
    if flags & ARTICLE and flags & PROSE:
        return COMPARE if flags & LINKS else KEEP
    return DROP if flags & LINKS else COMPARE


def _count_wrappers(lines: Sequence[Line]) -> int:
    """Count elements that look like boilerplate but wrap the content, such as a page-wide form."""
    headline_mask = ARTICLE | HEADLINE
    content_lines = [
        line
        for line in lines
        if line.place & MAIN or line.place & headline_mask == headline_mask
    ]
    if not content_lines and all(
        line.furniture or line.place & (HEADER | LINKS) for line in lines
    ):
        content_lines = [line for line in lines if line.place & headline_mask]
    return min((line.furniture for line in content_lines), default=0)


def _find_headline_region(lines: Sequence[Line], labels: Sequence[int]) -> range:
    """Return the line range of the smallest element with the headline and at least half the text.

    Fall back to the whole page unless exactly one headline is retained.
    """
    lengths = [
        0 if label == DROP else len(line.text) for line, label in zip(lines, labels)
    ]
    headline_indices = [
        i for i, line in enumerate(lines) if line.place & HEADLINE and lengths[i]
    ]
    if len(headline_indices) != 1:
        return range(len(lines))
    start = headline_indices[0]
    end = headline_indices[0] + 1
    lengths[start] = 0
    prefix_sums = [0, *accumulate(lengths)]
    shared_depths = [-1, *(line.shared_depth for line in lines[1:]), -1]
    while 2 * (prefix_sums[end] - prefix_sums[start]) < prefix_sums[-1]:
        depth = max(shared_depths[start], shared_depths[end])
        while shared_depths[start] >= depth:
            start -= 1
        while shared_depths[end] >= depth:
            end += 1
    return range(start, end)
