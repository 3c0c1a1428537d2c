import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadloom.llm import quality, queries
from tests.llm.support import random_text
from tests.support import table, collect_sorted

SCORED_DOCS_SCHEMA = "doc_id long, host string, path string, log_odds double"
DOCS_SCHEMA = "doc_id long, text string, url string, score string, host string"


def test_extracts_features_from_short_text():
    features = quality.extract_text_features(pa.array(["Go go go NOW!! 42 end.", None]))
    assert features[0, :9] * 6 == pytest.approx([1, 1, 1, 1, 1, 4, 1, 5, 6])
    assert not features[1].any()


def test_site_priors_resolve_ambiguous_texts_and_sparse_sites_shrink_to_parent(spark):
    rng = random.Random(0)
    sites = {
        ("good", "a"): 0.95,
        ("good", "b"): 0.9,
        ("bad", "a"): 0.05,
        ("bad", "b"): 0.1,
    }
    sites |= {("mixed", "docs"): 0.8, ("mixed", "tags"): 0.2}
    rows = [
        (None, *site, 4.0 if rng.random() < positive_rate else -4.0)
        for site, positive_rate in sites.items()
        for _ in range(200)
    ]
    test_sites = [
        ("good", "a"),
        ("bad", "a"),
        ("mixed", "docs"),
        ("mixed", "tags"),
        ("good", "new"),
        ("new", "new"),
    ]
    rows += [(doc_id, *site, 0.0) for doc_id, site in enumerate(test_sites)] + [
        (6, "bad", "a", 8.0)
    ]
    pooled = quality.apply_hierarchical_priors(
        table(spark, SCORED_DOCS_SCHEMA, rows)
    ).where("doc_id is not null")
    good_host, bad_host, docs_path, tags_path, new_path, new_host, high_confidence = (
        sorted(pooled.collect())
    )
    assert (
        good_host.score > 0.85 > docs_path.score > 0.7
        and bad_host.score < 0.15 < tags_path.score < 0.3
    )
    assert (
        new_path.path_prior == pytest.approx(new_path.host_prior)
        and new_path.score > 0.85
    )
    assert new_host.score == pytest.approx(new_host.text_score)
    assert high_confidence.predicted == 1


def test_recovers_prior_strengths_from_known_hierarchy(spark, monkeypatch):
    rng, priors = np.random.default_rng(0), []
    host_rates = rng.beta(0.7 * 10, 0.3 * 10, size=(300, 1))
    path_rates = rng.beta(host_rates * 30, (1 - host_rates) * 30, size=(300, 4))
    labels = rng.random((40, 300, 4)) < path_rates
    rows = [
        (0, str(host), str(path), 30.0 if label else -30.0)
        for (_, host, path), label in np.ndenumerate(labels)
    ]
    original_estimate_prior = quality.estimate_prior
    monkeypatch.setattr(
        quality,
        "estimate_prior",
        lambda sites: priors.append(original_estimate_prior(sites)) or priors[0],
    )
    quality.apply_hierarchical_priors(table(spark, SCORED_DOCS_SCHEMA, rows))
    assert priors[0] == pytest.approx((0.7, 10, 33), rel=0.25)


def test_scores_match_leave_one_out_reference(spark, monkeypatch):
    rng = random.Random(2)
    prior = quality.Prior(mean=0.6, host_strength=7.0, path_strength=3.0)
    hosts = [rng.choice(["a", "a", "b", None, str(i)]) for i in range(90)]
    rows = [
        (doc_id, host, rng.choice(["x", None]), rng.gauss(0, 3))
        for doc_id, host in enumerate(hosts)
    ]
    monkeypatch.setattr(quality, "estimate_prior", lambda sites: prior)

    def posterior_mean(other_rows, prior_mean, strength):
        return (
            sum(1 / (1 + np.exp(-row[3])) for row in other_rows) + strength * prior_mean
        ) / (len(other_rows) + strength)

    expected = []
    for doc_id, host, path, log_odds in rows:
        same_host_rows = [row for row in rows if row[0] != doc_id and row[1] == host]
        host_prior = posterior_mean(same_host_rows, prior.mean, prior.host_strength)
        path_prior = posterior_mean(
            [row for row in same_host_rows if row[2] == path],
            host_prior,
            prior.path_strength,
        )
        odds = (
            np.exp(log_odds)
            * path_prior
            / (1 - path_prior)
            / (prior.mean / (1 - prior.mean))
        )
        expected.append(
            pytest.approx((doc_id, host_prior, path_prior, odds / (1 + odds)))
        )
    pooled = quality.apply_hierarchical_priors(table(spark, SCORED_DOCS_SCHEMA, rows))
    assert (
        collect_sorted(pooled, "doc_id", "host_prior", "path_prior", "score")
        == expected
    )


@pytest.mark.parametrize("examples", [0, 60])
def test_handles_edge_case_rows(spark, examples):
    rng = random.Random(1)
    labelled = [
        (random_text(rng, 50 + n), 1) if n % 2 else ("buy $$$ " * (20 + n), 0)
        for n in range(examples)
    ]
    classifier = quality.fit_quality_classifier(
        table(spark, "text string, label int", [*labelled, ("x", None)])
    )
    rows = [
        (1, None, None),
        (2, "", "not a url"),
        *[(3, "buy $$$ " * 30, "http://A.example/x/1")] * 2,
    ]
    rows.append((4, random_text(rng, 100_000), "https://b.example/"))
    scored = quality.score_quality(
        table(spark, DOCS_SCHEMA, rows), classifier, *quality.parse_host_and_path("url")
    )
    actual = collect_sorted(scored, "doc_id", "host", "path", "score")
    expected_sites = [
        (1, None, None),
        (2, None, None),
        (3, "a.example", "x"),
        (3, "a.example", "x"),
        (4, "b.example", ""),
    ]
    assert [row[:3] for row in actual] == expected_sites
    assert all(0 < row[3] < 1 for row in actual)
    assert actual[2][3] < 0.1 if examples else actual[2][3] == pytest.approx(0.5)
    assert (
        quality.score_quality(
            table(spark, DOCS_SCHEMA, []), classifier, F.col("host"), F.col("url")
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scored = queries.quality_scores(spark, folder)
    held_out = (
        scored.where("held_out")
        .join(queries.read(spark, folder, "labels"), "doc_id")
        .toPandas()
    )
    assert scored.count() == queries.read(spark, folder, "documents").count()
    assert (held_out.predicted == held_out.quality).mean() > 0.97
