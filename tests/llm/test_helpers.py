import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.llm import arrays
from leadloom.llm.joins import skew_aware_join, iter_bounded_blocks
from leadloom.llm.learning import (
    fit_logistic,
    fit_svm,
    fit_tree,
    sigmoid,
    stratified_sample,
)
from leadloom.llm.steps import materialize_step
from leadloom.llm.words import ALPHANUMERIC_TABLE, LOWERCASE_TABLE, split_words
from tests.llm.support import without_broadcasts
from tests.support import settings as spark_settings
from tests.support import collect_sorted

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, offsets = arrays.encode_varints(np.array(values, np.int64))
    assert arrays.decode_varints(encoded.tobytes()).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]


@hypothesis_settings
@given(st.lists(st.none() | st.text("aB É\t\n\x0b\x1c\xa0.-9_")))
def test_split_words_matches_regex_tokenization(texts):
    for translation_table, pattern in (
        (LOWERCASE_TABLE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(
            pa.array(["left out", *texts], pa.string())[1:], translation_table
        )
        tokens = words.vocabulary.take(words.codes).to_pylist()
        actual = [
            tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
        ]
        assert actual == [
            re.findall(pattern, (text or "").replace("B", "b")) for text in texts
        ]


def test_slices_respect_size_budget():
    slices = arrays.slice_by_budget(np.array([3, 3, 9, 0, 1, 4, 1]), 6)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 7)]


@pytest.mark.parametrize("how, count", [("left", 900), ("inner", 610), ("anti", 290)])
def test_salted_join_matches_broadcast_join_and_splits_hot_key(spark, how, count):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id < 600, 0, id) as key", "1 as salt", "2 as row", "3 as `a.b`"
    )
    lookup_df = spark.range(610).selectExpr("id as key", "-id as details")
    expected = collect_sorted(
        skew_aware_join(skewed_df, lookup_df, "key", how, spread="id")
    )
    with without_broadcasts(), spark_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        salted = (
            skew_aware_join(skewed_df, lookup_df, "key", how, spread="id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(expected) == count
    assert sorted(row[:-1] for row in salted) == expected
    assert np.bincount([row.task for row in salted]).max() < 400


def test_blocks_cover_all_distinct_rows_within_size_limit(spark):
    df = spark.range(200).selectExpr("id % 100 as id")
    blocks = [
        block["id"].to_pylist() for block in iter_bounded_blocks(df, F.lit(1), 40)
    ]
    assert sorted(sum(blocks, [])) == list(range(100))
    assert max(map(len, blocks)) <= 41


def test_stratified_sample_keeps_minority_class_and_reweights_majority(spark):
    label_expr = "case when id < 20 then 1 when id >= 30 then 0 end as label"
    labelled = spark.range(2030).selectExpr("string(id) as text", label_expr)
    counts = {
        row[:2]: row[2]
        for row in stratified_sample(labelled, 200)
        .groupBy("label", "weight")
        .count()
        .collect()
    }
    assert counts == {(1, 1.0): 20, (0, 20.0): pytest.approx(100, abs=30)}


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2.0, -1.0] + 0.5)
    coefficients, intercept = fit_logistic(features, labels, np.ones(20_000))
    assert [*coefficients, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_svm_finds_maximum_margin():
    model = fit_svm(
        np.array([[-9.0], [1.0], [3.0], [4.0]]),
        np.array([False, False, True, True]),
        np.full(4, 1e6),
    )
    assert model(np.array([[1.0], [3.0]])) == pytest.approx([-1, 1], abs=1e-3)


def test_decision_tree_learns_xor():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 3, float)
    tree = fit_tree(features, features.sum(axis=1) == 1, max_depth=2, min_leaf=1)
    assert [tree(row) for row in features[:4]] == [False, True, True, False]


def test_materialize_step_preserves_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    assert materialize_step(spark.range(5).distinct()).count() == 5
    assert dict(spark.conf.getAll) == original_conf
