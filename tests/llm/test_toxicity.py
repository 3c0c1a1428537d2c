import math
import os
import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle

from leadloom.llm import queries, string_kernel, toxicity
from leadloom.llm.sentences import MAX_WINDOW_WORDS, tokenize_sentences
from leadloom.llm.string_kernel import Landmarks
from leadloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from leadloom.llm.witnesses import extract_rationales
from tests.llm.support import DOCS_SCHEMA, random_text
from tests.support import table, collect_sorted

LABELLED_SCHEMA = "text string, label int"
# The insulting sentences in this file are synthetic test data.
INSULTS = ("nitwit", "blockhead", "numbskull", "dunce")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(f"{random_text(rng, 12)}.", 0) for _ in range(300)] + [
        (None, 0),
        ("", 1),
        ("dunce", None),
    ]
    rows += [
        (f"{random_text(rng, 5)} {insult} {random_text(rng, 5)}.", 1)
        for insult in INSULTS * 15
    ]
    return fit_toxicity(table(spark, LABELLED_SCHEMA, rows))


def classes(text: str) -> bytes:
    return bytes(max(0, ord(character) - ord("a") + 1) for character in text)


def plain_features(string: bytes) -> Counter:
    weights = Counter()
    for first in range(len(string)):
        for rest in combinations(
            range(first + 1, min(len(string), first + 4 + string_kernel.MAX_SKIPPED)), 3
        ):
            weight = string_kernel.DECAY ** (rest[-1] - first - 3) / math.sqrt(
                len(string)
            )
            weights[tuple(string[i] for i in (first, *rest))] += weight
    return weights


def reference_kernel(left: Counter, right: Counter) -> float:
    return sum(left[feature] * right[feature] for feature in left.keys() & right.keys())


def reference_score(text: str, model) -> float:
    """Score text by comparing every window with every landmark. Supports only lowercase words and full stops."""
    (landmarks, decision), windows = model.machine, []
    basis = list(map(plain_features, landmarks.strings))
    for sentence_idx, words in enumerate(
        sentence.split() for sentence in text.split(".")
    ):
        for start, stop in combinations(range(len(words) + 1), 2):
            if stop - start <= MAX_WINDOW_WORDS:
                features = plain_features(classes(f" {' '.join(words[start:stop])} "))
                margin = decision(
                    np.array(
                        [reference_kernel(features, landmark) for landmark in basis]
                    )
                )
                windows.append(
                    (
                        margin,
                        {(sentence_idx, word_idx) for word_idx in range(start, stop)},
                    )
                )
    peaks = [
        margin
        for margin, span in windows
        if all(
            margin >= other_margin or not span & other_span
            for other_margin, other_span in windows
        )
    ]
    return 1 / (
        1
        + math.exp(
            -model.calibration(np.tanh(sorted([*peaks, -1, -1, -1], reverse=True)[:3]))
        )
    )


def test_kernel_equals_sum_over_gapped_subsequences():
    strings = list(
        map(classes, [" banana ", " ban dana ", "nab", " a ", "", "aaaaaaaaa"])
    )
    features = list(map(plain_features, strings))
    expected = np.array(
        [[reference_kernel(left, right) for right in features] for left in features]
    )
    assert Landmarks(strings).kernel(strings) == pytest.approx(expected)


def test_nystrom_features_reproduce_landmark_kernel():
    landmarks = Landmarks(map(classes, ["banana", "bandana", "cabana", "banana"]))
    samples = [classes("bananas"), classes("band")]
    features = [
        landmarks.kernel(strings) @ landmarks.whitening()
        for strings in (samples, landmarks.strings)
    ]
    assert features[0] @ features[1].T == pytest.approx(landmarks.kernel(samples))


def test_scores_match_brute_force(spark, model):
    rng = random.Random(5)
    pooled_model = model._replace(
        calibration=toxicity.LinearModel(np.array([3.0, 2.0, 1.0]), 2.0)
    )
    phrases = [
        "",
        "nitwit",
        "nit wit dunce",
        "block. head",
        "numbs kull. dunk. blocked nitwits",
    ]
    texts = [
        f"{random_text(rng, 6)} {phrase} {random_text(rng, 3)}. {random_text(rng, 4)}"
        for phrase in phrases
    ]
    scored_df = score_toxicity(
        table(spark, DOCS_SCHEMA, enumerate(texts)), pooled_model
    )
    assert [
        row[1] for row in collect_sorted(scored_df, "doc_id", "score")
    ] == pytest.approx(
        [reference_score(text, pooled_model) for text in texts], abs=1e-4
    )


def test_learns_toxic_phrases_composed_of_benign_words(spark):
    rng = random.Random(6)
    insults = ["you are a pig", "shut up", "you are a waste of space"]
    benign = [
        "you are a friend",
        "we fed a pig",
        "shut the door",
        "look up",
        "a waste of time",
        "a lot of space",
    ]

    def make_labelled_rows(repeats):
        phrases = (insults + benign) * repeats
        return [
            (
                f"{random_text(rng, 4)} {phrase} {random_text(rng, 4)}.",
                int(phrase in insults),
            )
            for phrase in phrases
        ]

    model = fit_toxicity(table(spark, LABELLED_SCHEMA, make_labelled_rows(30)))
    test_rows = [
        *make_labelled_rows(60),
        ("You are a p.i.g!", 1),
        ("It was shut. Up we went.", 0),
    ]
    assert (
        score_toxicity(table(spark, LABELLED_SCHEMA, test_rows), model)
        .filter("predicted != label")
        .count()
        == 0
    )


def test_near_duplicate_toxic_texts_do_not_produce_spurious_rationales():
    rng = random.Random(7)
    shared_text = random_text(rng, 200)
    clean = [random_text(rng, 12) for _ in range(300)]
    toxic = [
        *(f"{shared_text} nitwit {i}" for i in range(30)),
        *(f"{random_text(rng, 9)} nitwit" for _ in range(20)),
    ]
    rationales = extract_rationales(
        [tokenize_sentences(toxic[:20]), tokenize_sentences(toxic[20:])],
        [tokenize_sentences(clean)],
    )
    assert rationales[classes(" nitwit ")] == 50 and len(rationales) < 10


def test_pickled_task_runs_without_package_on_worker(model, tmp_path):
    task = cloudpickle.dumps(
        (
            toxicity.worst_peaks,
            model.machine.landmarks.combined(*model.machine.decision),
        )
    )
    script = (
        "import pickle, sys, pyarrow; worst, margins = pickle.load(sys.stdin.buffer)"
    )
    script += "; print(worst(pyarrow.array(['dunce']), margins)[0, 0])"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", script], input=task, cwd=tmp_path, env=env
            )
        )
        > 0
    )


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    rng = random.Random(1)
    obfuscated = [
        "NITWIT!!",
        "nit-wit",
        "n.i.t.w.i.t",
        "d u n c e",
        "blockkhead",
        "numb7skull",
        "bloxckhexad",
    ]
    obfuscated += ["so,dunce", "nit wit", "du nce", "block head", "nit/wit", "ni(t)wit"]
    texts = [
        f"{random_text(rng, 20)} {word} {random_text(rng, 3)}"
        for word in [*obfuscated, *["block", "number", "a b c"] * 5]
    ]
    scored_df = score_toxicity(table(spark, DOCS_SCHEMA, enumerate(texts)), model)
    assert [row[1] for row in collect_sorted(scored_df, "doc_id", "predicted")] == [
        1
    ] * len(obfuscated) + [0] * 15


def test_learns_co_occurring_insults_and_ignores_mislabelled_row(spark):
    rng = random.Random(3)
    mislabelled = random_text(rng, 200)
    rows = [(random_text(rng, 12), 0) for _ in range(300)] + [(mislabelled, 1)]
    rows += [
        (f"{random_text(rng, 5)} {insults}", 1)
        for insults in ["nitwit", "nitwit dunce"] * 20
    ]
    docs_df = table(spark, DOCS_SCHEMA, enumerate(["nitwit", "dunce", mislabelled]))
    scored_df = score_toxicity(
        docs_df, fit_toxicity(table(spark, LABELLED_SCHEMA, rows))
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0)]


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} nitwit"),
        *[(5, "dunce")] * 2,
        (6, "xy" * 50_000),
    ]
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, score string, label int",
        [(*row, "lost", 1) for row in rows],
    )
    scored_rows = collect_sorted(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored_rows] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 0),
    ]
    assert all(0 < row[2] < 1 for row in scored_rows)
    assert collect_sorted(drop_toxic(docs_df, model), "doc_id", "score") == [
        (doc_id, "lost") for doc_id in (1, 2, 3, 6)
    ]
    assert score_toxicity(table(spark, DOCS_SCHEMA, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, predicted", [([], 0), ([("fine", 0), (None, 1)], 0), ([("dunce", 1)], 1)]
)
def test_fits_model_on_empty_or_minimal_training_set(spark, rows, predicted):
    scored_df = score_toxicity(
        table(spark, DOCS_SCHEMA, [(1, "dunce"), (2, "")]),
        fit_toxicity(table(spark, LABELLED_SCHEMA, rows)),
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(1, predicted), (2, 0)]


def test_query_meets_recall_and_false_positive_targets_on_held_out_data(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted(
            scored_df.join(queries.read(spark, folder, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
