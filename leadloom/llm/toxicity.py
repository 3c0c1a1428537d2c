"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM scores every window of up to four words in a sentence, including spaces, so it detects both phrases and
insults obfuscated with gaps. Training uses multiple-instance learning: every window of a clean sentence is negative,
and a toxic sentence has at least one toxic window, its rationale. A text is scored by its highest-margin windows,
regardless of their position.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import null_to_empty
from leadloom.llm.arrays import expand_ranges, positions_in_runs
from leadloom.llm.learning import (
    LinearModel,
    fit_logistic,
    fit_svm,
    stratified_sample,
    uniform,
)
from leadloom.llm.sentences import NUM_CHAR_CLASSES, Sentences, tokenize_sentences
from leadloom.llm.steps import materialize_step
from leadloom.llm.string_kernel import KernelSum, Landmarks
from leadloom.llm.witnesses import extract_rationales
from leadloom.llm.words import text_blocks

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_BYTES = 48 << 10
TOP_K_WINDOWS = 3
MARGIN_COST = 2.0
# The target margin for clean windows is -1. Training continues until no new clean window exceeds this threshold.
VIOLATION_THRESHOLD = -0.6
LONG_RATIONALE_LENGTH = 10
HARD_NEGATIVES_PER_STEP = 1000
# Minimum error rate reduction needed to pool one more window during calibration.
EXTRA_WINDOW_PENALTY = 0.001


class WindowSvm(NamedTuple):
    """A fitted SVM. A window's margin is `decision` applied to its landmark kernel values; above 0 means toxic."""

    landmarks: Landmarks
    decision: LinearModel

    def worst_margins(self, text: Column | str) -> Column:
        """Return a text's `TOP_K_WINDOWS` highest margins from `find_peak_windows`, in descending order.

        Margins are floored at -1 and passed through tanh, so an obfuscated insult weighs nearly as much as a plain one.
        """
        margins = self.landmarks.combined(*self.decision)

        @F.arrow_udf("array<double>")
        def worst_margins(texts: pa.Array) -> pa.Array:
            return pa.array(list(worst_peaks(texts, margins)), pa.list_(pa.float64()))

        return worst_margins(null_to_empty(F.make_valid_utf8(text)))


ALWAYS_NEGATIVE_SVM = WindowSvm(Landmarks([b""]), LinearModel(np.zeros(1), -1.0))


def find_peak_windows(
    sentences: Sentences, margins: KernelSum
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word, width and margin of each peak window, sorted by descending margin.

    A peak has a margin above -1 and is not outranked by any overlapping window (non-maximum suppression).
    """
    values = margins.window_values(sentences)
    rows, starts = np.nonzero(values > -1)
    order = np.argsort(-values[rows, starts], kind="stable")
    rows, starts = rows[order], starts[order]
    ranks, word_indices = expand_ranges(starts, rows + 1)
    best_ranks = np.full(len(sentences.owners), len(order))
    np.minimum.at(best_ranks, word_indices, ranks)
    is_peak = np.bincount(ranks, best_ranks[word_indices] < ranks, len(order)) == 0
    return starts[is_peak], rows[is_peak] + 1, values[rows[is_peak], starts[is_peak]]


def worst_peaks(texts: pa.Array, margins: KernelSum) -> np.ndarray:
    top_margins = np.full((len(texts), TOP_K_WINDOWS), -1.0)
    for block in text_blocks(texts, BLOCK_BYTES):
        sentences = tokenize_sentences(texts[block].to_pylist())
        starts, _, peak_margins = find_peak_windows(sentences, margins)
        order = np.argsort(sentences.owners[starts], kind="stable")
        text_indices = sentences.owners[starts[order]]
        in_top_k = (ranks := positions_in_runs(text_indices)) < TOP_K_WINDOWS
        top_margins[block][text_indices[in_top_k], ranks[in_top_k]] = peak_margins[
            order[in_top_k]
        ]
    return np.tanh(top_margins)


class ToxicityModel(NamedTuple):
    """A window SVM and a linear calibration that maps a text's top margins to the log odds of toxicity."""

    machine: WindowSvm
    calibration: LinearModel

    def score(self, text: Column | str) -> Column:
        margins, (slopes, intercept) = (
            self.machine.worst_margins(text),
            self.calibration,
        )
        terms = F.zip_with(
            margins, F.lit(slopes.tolist()), lambda margin, slope: margin * slope
        )
        return 1 / (
            1
            + F.exp(-F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted`, which is 1 if the score is at least 0.5.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts score the same as
    harmless text, and long texts are not truncated. Existing `score` and `predicted` columns are overwritten; other
    columns pass through. Empty input returns an empty result.
    """
    return docs.withColumn("score", model.score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def fit_toxicity(
    labelled: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    max_landmarks: int = 320,
) -> ToxicityModel:
    """Fit a toxicity model on (`text`, `label`) rows, where 1 is toxic and a text has one or more sentences.

    The score is calibrated on a sample of up to `max_rows` rows. About `max_bytes` of the sampled text is sent to a
    single task, which fits the SVM on all its windows using up to `max_landmarks` landmarks. Rows with a null label
    are ignored and duplicate rows count once. With no toxic examples, the model classifies everything as clean.
    """
    sample = materialize_step(stratified_sample(labelled, max_rows))
    bytes_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    label_bytes = F.when(F.col("label") == 1, bytes_by_label.get(1, 0)).otherwise(
        bytes_by_label.get(0, 0)
    )
    within_budget = (
        F.greatest(uniform("text", "label") * label_bytes, F.octet_length("text"))
        < max_bytes / 2
    )
    svm = _fit_on_executor(sample.filter(within_budget), max_landmarks)
    top_margins = svm.worst_margins("text").alias("worst")
    scored = sorted(
        materialize_step(sample.select(top_margins, "label", "weight")).collect()
    )
    margins, labels, weights = (
        np.array([row[field] for row in scored]) for field in range(3)
    )
    return ToxicityModel(
        svm, calibrate(margins.reshape(-1, TOP_K_WINDOWS), labels == 1, weights)
    )


def _fit_on_executor(sample: DataFrame, max_landmarks: int) -> WindowSvm:
    """Fit the SVM in a single task, collecting only the landmarks and coefficients, not the texts, to the driver."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        basis, (slopes, intercept) = fit_window_svm(
            table["text"], table["label"].to_numpy() == 1, max_landmarks
        )
        return pa.table(
            {"landmarks": [basis.strings], "slopes": [slopes], "intercept": [intercept]}
        )

    schema = "landmarks array<binary>, slopes array<double>, intercept double"
    for strings, slopes, intercept in (
        sample.repartition(1).groupBy().applyInArrow(fit, schema).collect()
    ):
        return WindowSvm(
            Landmarks(map(bytes, strings)), LinearModel(np.array(slopes), intercept)
        )
    return ALWAYS_NEGATIVE_SVM


def fit_window_svm(
    texts: pa.Array, is_toxic: np.ndarray, max_landmarks: int
) -> WindowSvm:
    """Fit an SVM in Nystroem feature space that separates the rationales from all windows of the clean texts.

    Only clean windows that violate the margin affect the solution, so training uses hard negative mining: each
    iteration scans all clean text, adds the worst violators and refits, until no new ones are found. The most
    frequent rationales and the earliest hard negatives serve as landmarks. Those rationales are also augmented with
    noise characters to make the model robust to insertions.
    """
    toxic_blocks, clean_blocks = (
        _tokenize_blocks(texts.filter(mask)) for mask in (is_toxic, ~is_toxic)
    )
    rationales = extract_rationales(toxic_blocks, clean_blocks)
    if not rationales:
        return ALWAYS_NEGATIVE_SVM
    top_rationales = [
        window for window, _ in rationales.most_common(max_landmarks // 2 or 1)
    ]
    examples = {
        (window, True): np.sqrt(count) for window, count in rationales.items()
    } | {(b"", False): 1e6}
    for window in top_rationales:
        examples = {
            (variant, True): np.sqrt(rationales[window]) / len(window)
            for variant in _generate_obfuscations(window)
        } | examples
    hard_negatives = []
    while True:
        windows, labels = zip(*examples)
        basis = Landmarks([*top_rationales, *hard_negatives][:max_landmarks])
        whitening = basis.whitening()
        costs = MARGIN_COST * np.array(list(examples.values()))
        slopes, intercept = fit_svm(
            basis.kernel(windows) @ whitening, np.array(labels), costs
        )
        svm = WindowSvm(basis, LinearModel(whitening @ slopes, min(intercept, -1.0)))
        violators = _mine_hard_negatives(clean_blocks, basis.combined(*svm.decision))
        if not (
            new_negatives := [
                window for window in violators if (window, False) not in examples
            ]
        ):
            return svm
        hard_negatives += new_negatives[:HARD_NEGATIVES_PER_STEP]
        examples |= {
            (window, False): np.sqrt(violators[window])
            for window in new_negatives[:HARD_NEGATIVES_PER_STEP]
        }


def _tokenize_blocks(texts: pa.Array) -> list[Sentences]:
    return [
        tokenize_sentences(texts[block].to_pylist())
        for block in text_blocks(texts, BLOCK_BYTES)
    ]


def _mine_hard_negatives(
    clean_blocks: list[Sentences], margins: KernelSum
) -> Counter[bytes]:
    """Count the peak windows above `VIOLATION_THRESHOLD` in the clean texts, ordered by descending margin."""
    violations = []
    for sentences in clean_blocks:
        starts, widths, peak_margins = find_peak_windows(sentences, margins)
        is_violation = peak_margins > VIOLATION_THRESHOLD
        violations += zip(
            -peak_margins[is_violation],
            sentences.spell(starts[is_violation], widths[is_violation]),
        )
    return Counter(window for _, window in sorted(violations))


def _generate_obfuscations(window: bytes) -> Iterator[bytes]:
    """Yield variants of the window with a space or noise character inserted at each interior position.

    Long windows also get variants with two insertions or one substitution.
    """
    for pos in range(2, len(window) - 1):
        noise_char = bytes([NUM_CHAR_CLASSES - 1 - pos % 32])
        yield from (
            window[:pos] + inserted + window[pos:] for inserted in (b"\0", noise_char)
        )
        if len(window) >= LONG_RATIONALE_LENGTH and pos + 5 < len(window):
            yield noise_char.join(
                [window[:pos], window[pos : pos + 4], window[pos + 4 :]]
            )
        if len(window) >= LONG_RATIONALE_LENGTH and pos + 2 < len(window):
            yield window[:pos] + noise_char + window[pos + 1 :]


def calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> LinearModel:
    """Fit Platt scaling on the mean of each text's top k margins, choosing k by penalized error rate."""
    if (
        is_toxic.all()
        or not is_toxic.any()
        or margins[is_toxic].mean() <= margins[~is_toxic].mean() + 1e-9
    ):
        return LinearModel(4.0 * np.eye(TOP_K_WINDOWS)[0], 0.0)
    candidates = []
    for k in range(1, TOP_K_WINDOWS + 1):
        pooling = (np.arange(TOP_K_WINDOWS) < k) / k
        slope, intercept = fit_logistic(
            margins @ pooling[:, None], is_toxic, weights / weights.mean()
        )
        model = LinearModel(slope * pooling, intercept)
        candidates.append(
            (
                np.average((model(margins) >= 0) != is_toxic, weights=weights)
                + k * EXTRA_WINDOW_PENALTY,
                model,
            )
        )
    return min(candidates, key=lambda pair: pair[0])[1]
