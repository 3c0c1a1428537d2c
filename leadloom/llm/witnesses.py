"""Extract rationales, the word windows that make a text toxic, using only text-level labels."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from leadloom.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    first_occurrence_indices,
    find_run_starts,
    mix64,
)
from leadloom.llm.sentences import NUM_CHAR_CLASSES, MAX_WINDOW_WORDS, Sentences

STEM_LENGTHS = range(3, 8)
# A window or stem is a candidate only if it is at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 20
# By chance, the best of n harmless windows scores about log n, so both thresholds are multiples of log n. The first
# applies to a text's top rationale (n = its candidate count), the second to any single word (n = vocabulary size).
CHIEF_BAR, GENERAL_BAR = 1.5, 0.75
# A key occurrence is packed into one integer: the key's high bits, and the near-duplicate group id in these low bits.
FAMILY_BITS = 20


class HashedBlock(NamedTuple):
    """A block of tokenized texts, with a hash for each word and a near-duplicate group id for each text."""

    text: Sentences
    words: np.ndarray
    families: np.ndarray


KeyExtractor = Callable[[HashedBlock], tuple[np.ndarray, np.ndarray]]


def extract_rationales(
    toxic_blocks: list[Sentences], clean_blocks: list[Sentences]
) -> Counter[bytes]:
    """Count how often each window is selected as a rationale, given blocks of toxic and clean texts.

    Each toxic text contributes its highest-scoring window (the widest on ties) and every word above the global
    significance threshold. Texts with no significant candidate contribute nothing, which guards against label noise.
    """
    toxic_hashed = _group_near_duplicates(toxic_blocks)
    clean_hashed = _group_near_duplicates(clean_blocks)
    block_scores = [
        np.zeros((MAX_WINDOW_WORDS, len(block.words)), np.float32)
        for block in toxic_hashed
    ]
    extractors = [
        (width - 1, partial(_window_keys, width=width))
        for width in range(1, MAX_WINDOW_WORDS + 1)
    ]
    for row, extract_keys in extractors + [
        (0, partial(_stem_keys, length=length)) for length in STEM_LENGTHS
    ]:
        candidate_keys, ratios = _log_likelihood_ratios(
            extract_keys, toxic_hashed, clean_hashed
        )
        for block, scores in zip(toxic_hashed, block_scores):
            starts, keys = extract_keys(block)
            found, positions = find_sorted(candidate_keys, keys >> FAMILY_BITS)
            scores[row, starts[found]] = np.maximum(
                scores[row, starts[found]], ratios[positions]
            )
    vocab_size = len(
        find_run_starts(
            _distinct_keys_per_group(
                partial(_window_keys, width=1), toxic_hashed + clean_hashed
            )
        )
    )
    rationales = map(
        partial(_select_rationales, bar=GENERAL_BAR * np.log1p(vocab_size)),
        toxic_blocks,
        block_scores,
    )
    return Counter(window for windows in rationales for window in windows)


def _select_rationales(text: Sentences, against: np.ndarray, bar: float) -> list[bytes]:
    selected = np.zeros(against.shape, bool)
    selected[0] = against[0] > bar
    for scores in against:
        scores *= (
            scores
            > CHIEF_BAR
            * np.log(np.maximum(np.bincount(text.owners, scores > 0), 1))[text.owners]
        )
    rows, starts = np.nonzero(against)
    order = np.lexsort((-rows, -against[rows, starts], text.owners[starts]))
    best_per_text = order[find_run_starts(text.owners[starts[order]])]
    selected[rows[best_per_text], starts[best_per_text]] = True
    rows, starts = np.nonzero(selected)
    return text.spell(starts, rows + 1)


def _group_near_duplicates(blocks: list[Sentences]) -> list[HashedBlock]:
    """Group texts by the MinHash of their word trigrams, which near-duplicates usually share.

    Each group counts as one text; otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    word_hashes = list(map(_word_hashes, blocks))
    minhashes = []
    for text, hashes in zip(blocks, word_hashes):
        trigrams = np.where(
            text.owners == np.roll(text.owners, -2),
            _ngram_hashes(hashes, 3) >> 1,
            hashes | np.uint64(2**63),
        )
        minhashes.append(np.full(text.owners.max(initial=-1) + 1, 2**64 - 1, np.uint64))
        np.minimum.at(minhashes[-1], text.owners, trigrams)
    group_ids = (
        first_occurrence_indices(
            np.concatenate([np.empty(0, np.uint64), *minhashes])
        ).astype(np.uint64)
        % 2**FAMILY_BITS
    )
    return list(
        map(
            HashedBlock,
            blocks,
            word_hashes,
            np.split(group_ids, np.cumsum(list(map(len, minhashes)), dtype=int)),
        )
    )


def _word_hashes(text: Sentences) -> np.ndarray:
    char_positions = np.arange(text.bounds[-1]) - np.repeat(
        text.bounds[:-1], np.diff(text.bounds)
    )
    char_hashes = mix64(
        (char_positions * NUM_CHAR_CLASSES + text.classes[:-1]).view(np.uint64)
        + GOLDEN_GAMMA
    )
    return np.add.reduceat(char_hashes, text.bounds[:-1]).astype(np.uint32)


def _ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    keys = np.zeros(len(word_hashes), np.uint64)
    for offset in range(width):
        keys = mix64(keys + GOLDEN_GAMMA + np.roll(word_hashes, -offset))
    return keys


def _window_keys(block: HashedBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(block.text.fits(width))
    return starts, _ngram_hashes(block.words, width)[starts]


def _stem_keys(block: HashedBlock, length: int) -> tuple[np.ndarray, np.ndarray]:
    classes, bounds, *_ = block.text
    stems = np.zeros(len(block.words), np.uint64)
    for offset in range(1, length + 1):
        stems = (
            stems * NUM_CHAR_CLASSES
            + classes[np.minimum(bounds[:-1] + offset, bounds[1:])]
        )
    return np.arange(len(stems)), mix64(stems)


def _distinct_keys_per_group(
    extract_keys: KeyExtractor, blocks: list[HashedBlock]
) -> np.ndarray:
    """Return the sorted keys, with one entry for each near-duplicate group that contains the key."""
    occurrences = np.empty(sum(len(block.words) for block in blocks), np.uint64)
    count = 0
    for block in blocks:
        starts, keys = extract_keys(block)
        packed = np.sort(
            keys >> FAMILY_BITS << FAMILY_BITS
            | block.families[block.text.owners[starts]]
        )
        packed = packed[find_run_starts(packed)]
        occurrences[count : count + len(packed)], count = packed, count + len(packed)
    occurrences[:count].sort()
    return occurrences[find_run_starts(occurrences[:count])] >> FAMILY_BITS


def _log_likelihood_ratios(
    extract_keys: KeyExtractor,
    toxic_blocks: list[HashedBlock],
    clean_blocks: list[HashedBlock],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of toxic texts and their log-likelihood ratios, with 0 for keys below `MIN_LIFT`."""
    num_toxic, num_clean = (
        sum(len(block.families) for block in blocks)
        for blocks in (toxic_blocks, clean_blocks)
    )
    prior = (num_toxic + 0.5) / (num_toxic + num_clean + 1)
    toxic_keys = _distinct_keys_per_group(extract_keys, toxic_blocks)
    clean_keys = _distinct_keys_per_group(extract_keys, clean_blocks)
    candidate_keys = toxic_keys[find_run_starts(toxic_keys)]

    def compute_ratios(keys: np.ndarray) -> np.ndarray:
        toxic_counts, clean_counts = (
            class_keys.searchsorted(keys, "right") - class_keys.searchsorted(keys)
            for class_keys in (toxic_keys, clean_keys)
        )
        toxic_rate = np.minimum(toxic_counts / (toxic_counts + clean_counts), 1 - 1e-9)
        ratio = toxic_counts * np.log(toxic_rate / prior) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        return np.where(
            toxic_counts * (1 - prior) >= MIN_LIFT * clean_counts * prior, ratio, 0
        ).astype(np.float32)

    return candidate_keys, np.concatenate(
        list(map(compute_ratios, np.array_split(candidate_keys, 1 + len(toxic_blocks))))
    )
