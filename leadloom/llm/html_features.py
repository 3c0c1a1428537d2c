"""Compute classifier features for each text block in a page. No feature acts as a filter on its own."""

from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from leadloom.llm.html_blocks import (
    SECTION_BREAK_TAGS,
    HEADING_TAGS,
    MAIN,
    PERIPHERY,
    UNMARKED,
    Block,
    Page,
)

SENTENCE_TERMINATORS = tuple('.!?…。"”')
NO_HEADLINE, BEFORE_HEADLINE, HEADLINE, SAME_RUN, NEXT_RUN, LATER_RUN = range(6)


class BlockFeatures(NamedTuple):
    """Word counts and link densities for a block, its two neighbours and its run, plus markup features."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    run_words: int
    run_link_density: float
    run_share_of_words: float
    run_blocks: int
    heading_level: int
    in_text_tag: bool
    ends_sentence: bool
    landmark: int
    page_has_landmarks: bool
    name_hint: float
    after_headline: int


def extract_block_features(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return `(text, features)` for every block in document order."""
    page = Page(html)
    blocks = page.blocks
    headline_idx = _find_headline_index(page)
    results = []
    padded = [Block("", 0, 0.0), *blocks, Block("", 0, 0.0)]
    page_words = sum(block.words * (1 - block.link_density) for block in blocks)
    has_landmarks = any(
        block.landmark >= MAIN and block.hint.strength < 1 for block in blocks
    )
    relative_position = NO_HEADLINE if headline_idx is None else BEFORE_HEADLINE
    for run in (list(group) for _, group in groupby(blocks, key=attrgetter("run"))):
        run_words = sum(block.words for block in run)
        link_words = sum(block.words * block.link_density for block in run)
        for idx, block in enumerate(run, len(results)):
            prev_block = padded[idx]
            next_block = padded[idx + 2]
            # The class or id of a container enclosing the headline describes the page rather than this block.
            is_page_level_hint = (
                headline_idx is not None and block.hint.start <= headline_idx <= idx
            )
            features = BlockFeatures(
                *(
                    block.words,
                    block.link_density,
                    prev_block.words,
                    prev_block.link_density,
                    next_block.words,
                    next_block.link_density,
                ),
                *(
                    run_words,
                    link_words / run_words,
                    (run_words - link_words) / max(page_words, 1),
                    len(run),
                ),
                heading_level=int(block.tag[1]) if block.tag in HEADING_TAGS else 0,
                in_text_tag=bool(block.tag)
                and block.tag not in SECTION_BREAK_TAGS - {"td"},
                ends_sentence=block.text.endswith(SENTENCE_TERMINATORS),
                landmark=block.landmark,
                page_has_landmarks=has_landmarks,
                name_hint=0.0 if is_page_level_hint else block.hint.strength,
                after_headline=HEADLINE if idx == headline_idx else relative_position,
            )
            results.append((block.text, features))
            relative_position = SAME_RUN if idx == headline_idx else relative_position
        relative_position += SAME_RUN <= relative_position < LATER_RUN
    return results


def _find_headline_index(page: Page) -> int | None:
    """Return the block index of the longest heading found in the page title, falling back to the longest `h1`."""
    candidates = [
        (
            block.words * (block.text in page.title),
            block.tag == "h1",
            block.landmark > UNMARKED,
            block.words,
            -idx,
        )
        for idx, block in enumerate(page.blocks)
        if block.tag in HEADING_TAGS and block.landmark != PERIPHERY
    ]
    title_match_words, is_h1, *_, negated_idx = max(candidates, default=(0, False, 0))
    return -negated_idx if title_match_words or is_h1 else None
