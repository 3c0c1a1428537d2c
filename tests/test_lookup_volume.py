"""Tests for the shuffle volume of the joins used in name matching."""

from leadloom.operators.combine import lookup
from leadloom.operators.substrings import extract_candidate_substrings
from tests.support import NO_BROADCAST_CONF, measured, settings, table, collect_sorted


def test_lookup_shuffle_size_is_comparable_to_plain_join(spark):
    left_df = spark.range(20_000).selectExpr("1 as one", "id")
    lookup_df = spark.range(10).selectExpr("id", "-id as detail")
    with settings(spark, NO_BROADCAST_CONF):
        with measured(spark) as join_metrics:
            expected = collect_sorted(left_df.join(lookup_df, "id", "left"))
        with measured(spark) as lookup_metrics:
            assert collect_sorted(lookup(left_df, lookup_df, ["id"])) == expected
    assert lookup_metrics.shuffled_bytes < 1.2 * join_metrics.shuffled_bytes


def test_texts_without_matching_name_prefix_are_not_shuffled(spark):
    texts_df = spark.range(5000).selectExpr(
        "concat('a', lpad(string(id), 7, '0'), ' works') as text"
    )
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        candidates = collect_sorted(
            extract_candidate_substrings(
                texts_df, "text", table(spark, "name string", [("a0000042",)])
            )
        )
    assert candidates == [("a0000042", True, False)] and metrics.shuffled_rows < 50
