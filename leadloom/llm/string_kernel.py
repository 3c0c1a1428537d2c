"""Gap-weighted subsequence kernel over character-class strings, with a Nyström approximation.

Similarity is based on shared subsequences of four characters, including spaces. A subsequence may contain gaps,
and its weight decays with each skipped character, so an insertion only slightly reduces similarity (Lodhi et al.,
"Text Classification using String Kernels", 2002). The kernel is normalized by the geometric mean of the two lengths.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

from leadloom.llm.arrays import expand_ranges, find_sorted, find_run_starts
from leadloom.llm.sentences import NUM_CHAR_CLASSES, MAX_WINDOW_WORDS, Sentences

DECAY = 0.6
MAX_SKIPPED = 2
# Allowed gap lengths after the first, second and third characters of a subsequence.
SKIP_PATTERNS = [
    skips
    for skips in product(range(MAX_SKIPPED + 1), repeat=3)
    if sum(skips) <= MAX_SKIPPED
]
NUM_CLASS_PAIRS = NUM_CHAR_CLASSES**2
STRINGS_PER_BLOCK = 1024
FIXED_POINT_SCALE = 2**20


def subsequence_features(
    strings: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kernel's sparse feature vectors in COO format: string indices, subsequence ids and weights."""
    lengths = np.array([len(string) for string in strings], np.int64)
    char_classes = np.frombuffer(b"".join(strings), np.uint8)
    string_indices = np.repeat(np.arange(len(strings)), lengths)
    keys = []
    skip_counts = []
    for skips in SKIP_PATTERNS:
        offsets = np.cumsum([0, *skips]) + np.arange(4)
        start_positions = np.flatnonzero(
            string_indices[: -offsets[-1]] == string_indices[offsets[-1] :]
        )
        key = string_indices[start_positions]
        for offset in offsets:
            key = key * NUM_CHAR_CLASSES + char_classes[start_positions + offset]
        keys.append(key)
        skip_counts.append(np.full(len(key), sum(skips)))
    order = np.argsort(keys := np.concatenate(keys))
    run_starts = find_run_starts(keys[order])
    rows, features = np.divmod(keys[order[run_starts]], NUM_CLASS_PAIRS**2)
    return (
        rows,
        features,
        np.add.reduceat(DECAY ** np.concatenate(skip_counts)[order], run_starts)
        / np.sqrt(lengths[rows]),
    )


class Landmarks:
    """Landmark strings for kernel evaluation, backed by an inverted index of their subsequences."""

    def __init__(self, strings: Sequence[bytes]):
        self.strings = list(strings)
        rows, features, weights = subsequence_features(self.strings)
        order = np.argsort(features, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]
        self._features, self._starts, self._sizes = np.unique(
            features[order], return_index=True, return_counts=True
        )

    def kernel(self, strings: Sequence[bytes]) -> np.ndarray:
        """Compute the kernel matrix between `strings` and the landmarks."""
        matrix = np.empty((len(strings), len(self.strings)))
        for start in range(0, len(strings), STRINGS_PER_BLOCK):
            block = matrix[start : start + STRINGS_PER_BLOCK]
            rows, features, weights = subsequence_features(
                strings[start : start + STRINGS_PER_BLOCK]
            )
            matched, feature_indices = find_sorted(self._features, features)
            match_indices, postings = expand_ranges(
                self._starts[feature_indices], self._sizes[feature_indices]
            )
            flat_indices = (
                rows[matched][match_indices] * len(self.strings) + self._rows[postings]
            )
            block.flat = np.bincount(
                flat_indices,
                weights[matched][match_indices] * self._weights[postings],
                block.size,
            )
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the projection from kernel rows to Nyström features, whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.strings))
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def combined(self, coefficients: np.ndarray, intercept: float) -> "KernelSum":
        weights = np.add.reduceat(
            self._weights * coefficients[self._rows], self._starts
        )
        return KernelSum(self._features, weights, intercept)


class KernelSum:
    """A weighted sum of landmark kernel values plus an intercept, vectorized over all windows of a text.

    The sum is linear in a window's subsequences, so it reduces to one weight per subsequence, stored in a lookup
    table indexed by the first and last character pairs. Each window is then scored as a difference of prefix sums.
    These use integer arithmetic, so a window's score does not depend on the surrounding texts.
    """

    def __init__(self, features: np.ndarray, weights: np.ndarray, intercept: float):
        pairs, pair_indices = np.unique(
            np.divmod(features, NUM_CLASS_PAIRS), return_inverse=True
        )
        self._side = len(pairs) + 1
        self._intercept = intercept
        self._pair_numbers = np.zeros(NUM_CLASS_PAIRS, np.intp)
        self._pair_numbers[pairs] = np.arange(1, self._side)
        self._cells = (pair_indices[0] + 1) * self._side + pair_indices[1] + 1
        self._weights = np.rint(weights * FIXED_POINT_SCALE)
        self._table = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_table": None}

    def window_values(self, text: Sentences) -> np.ndarray:
        """Return window scores indexed by `[width - 1, first word]`, with `-inf` where no window exists."""
        prefix_sums = self._running_totals(text.classes)
        num_words = len(text.owners)
        sums = np.zeros((MAX_WINDOW_WORDS, num_words))
        lengths_by_width = [
            text.bounds[width:] - text.bounds[:-width]
            for width in range(1, MAX_WINDOW_WORDS + 1)
        ]
        for num_skipped, prefix_sum in enumerate(prefix_sums):
            start_sums = prefix_sum.take(text.bounds)
            end_sums = prefix_sum.take(text.bounds - 2 - num_skipped, mode="clip")
            for width, lengths in enumerate(lengths_by_width, 1):
                window_sums = (end_sums[width:] - start_sums[:-width]) * (
                    lengths > 2 + num_skipped
                )
                sums[width - 1, : len(lengths)] += window_sums * (
                    DECAY**num_skipped / FIXED_POINT_SCALE
                )
        scores = np.full((MAX_WINDOW_WORDS, num_words), -np.inf)
        for width, lengths in enumerate(lengths_by_width, 1):
            width_scores = (
                sums[width - 1, : len(lengths)] / np.sqrt(lengths + 1) + self._intercept
            )
            scores[width - 1, : len(lengths)] = np.where(
                text.fits(width), width_scores, -np.inf
            )
        return scores

    def _running_totals(self, char_classes: np.ndarray) -> np.ndarray:
        """Return exclusive prefix sums of subsequence weights by skip count and start position. Sums may wrap around."""
        if self._table is None:
            self._table = np.zeros(self._side**2, np.int32)
            self._table[self._cells] = self._weights
        size = len(char_classes)
        padded = np.append(char_classes, np.zeros(2 * MAX_SKIPPED + 3, np.intp))
        pair_offsets = padded * NUM_CHAR_CLASSES
        last_pairs = [
            self._pair_numbers.take(pair_offsets[: -1 - skip] + padded[1 + skip :])
            for skip in range(MAX_SKIPPED + 1)
        ]
        first_pairs = [pairs[:size] * self._side for pairs in last_pairs]
        totals = np.zeros((MAX_SKIPPED + 1, size + 1), np.int32)
        for first_gap, middle_gap, last_gap in SKIP_PATTERNS:
            flat_indices = (
                first_pairs[first_gap]
                + last_pairs[last_gap][first_gap + middle_gap + 2 :][:size]
            )
            totals[first_gap + middle_gap + last_gap, 1:] += self._table.take(
                flat_indices
            )
        return np.cumsum(totals, axis=1, out=totals)
