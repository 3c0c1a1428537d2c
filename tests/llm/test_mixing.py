import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from leadloom.llm import mixing, queries
from leadloom.llm.topics import _embed_documents, with_topics
from tests.support import assert_same_rows, get_executed_plan, table, collect_sorted

CELLS_SCHEMA = "source string, lang string, tokens long"
DOCS_SCHEMA = "doc_id long, text string, source string, lang string, cell string, probability string"


def test_raking_matches_dense_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(1).integers(100, 1000, size=(3, 2, 2))
    shares = [np.array([0.2, 0.3, 0.5]), np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= (
            0.1
            * tokens.sum()
            * np.expand_dims(shares[axis], other_axes)
            / fitted.sum(axis=other_axes, keepdims=True)
        )
    rows = [(*map(str, cell), int(count)) for cell, count in np.ndenumerate(tokens)]
    targets = {
        name: dict(zip("012", share))
        for name, share in zip(("source", "lang", "topic"), shares)
    }
    raked = mixing.rake(
        table(spark, "source string, lang string, topic string, tokens long", rows),
        targets,
        0.1,
    )
    assert [row[-1] for row in collect_sorted(raked)] == pytest.approx(
        (fitted / tokens).ravel(), abs=1e-4
    )


def test_fully_samples_scarce_category_and_excludes_category_without_target(spark):
    cells = table(
        spark,
        CELLS_SCHEMA,
        [("big", "en", 900), (None, "en", 50), ("other", "en", 50), ("empty", "en", 0)],
    )
    raked = mixing.rake(cells, {"source": {"big": 1, None: 1}}, 0.9)
    assert collect_sorted(raked, "source", "probability") == [
        ("big", pytest.approx(850 / 900)),
        ("other", 0.0),
        (None, 1.0),
    ]


def test_redistributes_shortfall_from_scarce_sources(spark):
    cells = table(
        spark,
        CELLS_SCHEMA,
        [("a", "en", 9000), ("b", "en", 400), ("c", "en", 300), ("d", "en", 300)],
    )
    raked = mixing.rake(cells, {"lang": 0.7, "source": 0.5}, 0.5)
    assert [row[-1] for row in collect_sorted(raked)] == pytest.approx(
        [4000 / 9000, 1, 1, 1]
    )


def test_conflicting_targets_warn_and_still_meet_budget(spark):
    cells = table(spark, CELLS_SCHEMA, [("a", "en", 1000), ("b", "fr", 1000)])
    with pytest.warns(mixing.MixtureWarning, match="lang: 30.00%, source: 0.00%"):
        raked = mixing.rake(
            cells, {"lang": {"en": 1, "fr": 1}, "source": {"a": 4, "b": 1}}, 0.5
        )
    assert [row[-1] for row in collect_sorted(raked)] == pytest.approx([0.8, 0.2])


def test_raking_is_consistent_across_cell_count_threshold(spark, monkeypatch):
    cells = table(
        spark,
        CELLS_SCHEMA,
        [("a", "en", 900), ("a", None, 500), (None, "en", 250), (None, None, 300)],
    )
    expected = mixing.rake(cells, {"source": 0.0, "lang": 0.5}, 0.3).toArrow()
    monkeypatch.setattr(mixing, "FEW_CELLS", 3)
    assert_same_rows(mixing.rake(cells, {"source": 0.0, "lang": 0.5}, 0.3), expected)


def test_sample_meets_targets_with_skewed_sources(spark):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id",
        "repeat('word ', 1 + id % 7) as text",
        "if(id % 10 < 6, 'hot', string(id % 10)) as source",
        "if(id % 10 < 3 or id % 11 < 4, 'en', 'fr') as lang",
    )
    mixed = mixing.mix_to_targets(
        docs, {"lang": {"en": 1, "fr": 3}, "source": 0.0}, token_share=0.25
    )
    sample = mixed.where("sampled").toPandas()
    budget = 0.25 * 4 * 30_000
    assert "Python" not in get_executed_plan(mixed)
    assert (sample.groupby("source").n_tokens.sum() / budget).tolist() == pytest.approx(
        [0.2] * 5, abs=0.015
    )
    assert (sample.groupby("lang").n_tokens.sum() / budget).tolist() == pytest.approx(
        [0.25, 0.75], abs=0.025
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", "en"),
        (2, " \n", "a", "en"),
        (3, "x y", None, None),
        (3, "x y", None, None),
    ]
    rows.append((4, "long " * 200_000, "a", "en"))
    mixed = mixing.mix_to_targets(
        table(spark, DOCS_SCHEMA, [(*row, "mine", "lost") for row in rows]),
        {"source": 1.0},
        1.0,
    )
    assert collect_sorted(
        mixed, "doc_id", "cell", "n_tokens", "probability", "sampled"
    ) == [
        (1, "mine", 0, 0.0, False),
        (2, "mine", 0, 0.0, False),
        *[(3, "mine", 2, pytest.approx(1), True)] * 2,
        (4, "mine", 200_000, pytest.approx(1), True),
    ]
    assert (
        mixing.mix_to_targets(
            table(spark, DOCS_SCHEMA, []), {"source": 0.5}, 0.5
        ).count()
        == 0
    )


def test_accepts_precomputed_token_counts_instead_of_text(spark):
    docs = spark.range(300).selectExpr(
        "id as doc_id", "repeat('word ', id % 7) as text", "id % 3 = 0 as source"
    )
    counts = docs.selectExpr(
        "doc_id",
        "source",
        "if(doc_id % 7 > 0, doc_id % 7, if(doc_id > 0, -1, null)) as n_tokens",
    )
    expected = mixing.mix_to_targets(docs, {"source": 0.5}, 0.5).drop("text").toArrow()
    assert_same_rows(
        mixing.mix_to_targets(counts, {"source": 0.5}, 0.5, counted="n_tokens"),
        expected,
    )


def test_embedding_counts_every_hash_bit_of_each_distinct_term(spark):
    rng = random.Random(0)
    terms = {"".join(rng.choices("abcdefghij", k=9)) for _ in range(140_000)}
    docs = table(spark, "key long, text string", [(1, " ".join([*terms] * 2))])
    hashes = np.array(
        [xxh64_intdigest(term.encode(), seed=42) for term in terms], np.uint64
    )
    signed_counts = 2.0 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(
        axis=0
    ) - len(terms)
    vector = (
        _embed_documents(docs.selectExpr("key", "0 as group", "struct(text) as doc"))
        .first()
        .vector
    )
    assert vector == pytest.approx(
        2**20 * signed_counts / np.linalg.norm(signed_counts), abs=1
    )


def test_clustering_recovers_synthetic_topics_without_python_workers(spark):
    rng = random.Random(0)
    common_vocab, *topic_vocabs = (
        ["".join(rng.choices("abcdéü", k=7)) for _ in range(60)] for _ in range(5)
    )
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(common_vocab, k=150)
                + rng.choices(topic_vocabs[doc_id % 4], k=50)
            ),
        )
        for doc_id in range(200)
    ]
    rows += [
        rows[0],
        (200, None),
        (201, ""),
        (202, "a to 42"),
        (203, " ".join(topic_vocabs[3] * 5000)),
    ]
    clustered = with_topics(
        table(spark, "doc_id long, text string, topic string, key string", rows),
        topics=4,
    )
    topics = dict(collect_sorted(clustered, "doc_id", "topic"))
    assert "Python" not in get_executed_plan(clustered) and clustered.count() == len(
        rows
    )
    assert [topics.pop(doc_id) for doc_id in (200, 201, 202)] == [None] * 3
    assert (
        len(set(topics.values()))
        == len({(doc_id % 4, topic) for doc_id, topic in topics.items()})
        == 4
    )


def test_production_mixture_matches_all_target_marginals(spark, data_dir):
    mixed = (
        queries.source_mixture(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .eval("drawn = n_tokens * probability")
    )
    for column, exponent in queries.MIXTURE_TARGETS.items():
        totals = mixed.groupby(column)[["n_tokens", "drawn"]].sum()
        expected = (
            0.5
            * totals.n_tokens.sum()
            * totals.n_tokens**exponent
            / (totals.n_tokens**exponent).sum()
        )
        assert totals.drawn.tolist() == pytest.approx(expected.tolist(), rel=2e-3)
