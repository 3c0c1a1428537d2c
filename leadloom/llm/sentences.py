"""Encode texts as one array of character classes, with word and sentence boundaries for the string kernel's windows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadloom.llm.arrays import expand_ranges, sizes_to_offsets, find_run_starts

# Class 0 is the word separator, 1-26 are a-z, and all other letters and digits share the remaining classes.
NUM_CHAR_CLASSES = 64
GAP, SENTENCE_END, TEXT_END, STOP, IGNORED = range(
    NUM_CHAR_CLASSES, NUM_CHAR_CLASSES + 5
)
WORD_DELIMITERS = ',;:<>="'
MAX_WINDOW_WORDS = 4
LONG_WORD, LONG_WORD_STEP = 24, 6


def _classify_char(character: str) -> int:
    if character.isalnum():
        code = ord(character.lower()[0])
        return (
            code - ord("a") + 1
            if ord("a") <= code <= ord("z")
            else 27 + code % (NUM_CHAR_CLASSES - 27)
        )
    if character.isspace() or character in WORD_DELIMITERS:
        return SENTENCE_END if character == "\n" else GAP
    return STOP if character in ".!?" else IGNORED


CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)


class Sentences(NamedTuple):
    """Tokenized texts. Word `i` spans `bounds[i]` to `bounds[i + 1]`, including both separators, in text `owners[i]`.

    A window is 1 to `MAX_WINDOW_WORDS` consecutive words with the same sentence id in `sentences`.
    """

    classes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    sentences: np.ndarray

    def fits(self, width: int) -> np.ndarray:
        """Return whether each span of `width` consecutive words lies within a single sentence."""
        return (
            self.sentences[width - 1 :]
            == self.sentences[: max(0, len(self.sentences) - width + 1)]
        )

    def spell(self, starts: np.ndarray, widths: np.ndarray) -> list[bytes]:
        spans = zip(self.bounds[starts], self.bounds[starts + widths])
        return [self.classes[first : last + 1].tobytes() for first, last in spans]


def tokenize_sentences(texts: Sequence[str]) -> Sentences:
    """Split texts into words and sentences, ignoring case and punctuation within words.

    Runs of three or more single letters are merged into one word. Words longer than `LONG_WORD` characters are split
    into short chunks so that windows can slide over them too.
    """
    raw_classes = CHAR_CLASS_TABLE.take(
        np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"),
        mode="clip",
    )
    raw_classes[sizes_to_offsets([len(text) + 1 for text in texts])] = TEXT_END
    raw_classes[1:][
        (raw_classes[:-1] == STOP) & (raw_classes[1:] == GAP)
    ] = SENTENCE_END
    raw_classes = np.frombuffer(
        raw_classes.tobytes().translate(None, bytes([STOP, IGNORED])), np.uint8
    )
    separators = np.flatnonzero(raw_classes >= GAP)
    leading_idx = np.flatnonzero(np.diff(separators) > 1)
    starts = separators[leading_idx]
    lengths = separators[leading_idx + 1] - separators[leading_idx] - 1
    text_idx, sentence_ids = (
        np.cumsum(raw_classes[separators] >= end, dtype=np.int32)[leading_idx] - 1
        for end in (TEXT_END, SENTENCE_END)
    )

    single_letters = np.flatnonzero(lengths == 1)
    run_starts = find_run_starts(
        single_letters - np.arange(len(single_letters)) + sentence_ids[single_letters]
    )
    run_lengths = np.diff(run_starts, append=len(single_letters))
    is_word_start = np.ones(len(starts), bool)
    is_word_start[
        expand_ranges(
            single_letters[run_starts[run_lengths >= 3]] + 1,
            run_lengths[run_lengths >= 3] - 1,
        )[1]
    ] = False
    delimited = raw_classes.copy()
    delimited[starts[is_word_start]] = delimited[-1] = 0
    classes = np.frombuffer(
        delimited.tobytes().translate(None, bytes([GAP, SENTENCE_END, TEXT_END])),
        np.uint8,
    )

    bounds, text_idx, sentence_ids = (
        np.flatnonzero(classes == 0),
        text_idx[is_word_start],
        sentence_ids[is_word_start],
    )
    long_words = np.flatnonzero(np.diff(bounds) > LONG_WORD + 1)
    long_word_idx, chunk_idx = expand_ranges(
        np.ones(len(long_words), np.int64),
        (bounds[long_words + 1] - bounds[long_words]) // LONG_WORD_STEP - 1,
    )
    word_idx = long_words[long_word_idx]
    bounds = np.insert(
        bounds, word_idx + 1, bounds[word_idx] + chunk_idx * LONG_WORD_STEP
    ).astype(np.int32)
    return Sentences(
        classes,
        bounds,
        *(
            np.insert(labels, word_idx, labels[word_idx])
            for labels in (text_idx, sentence_ids)
        )
    )
