"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each document's text. That score is combined with a prior from related documents: the fraction
of high-quality documents under the same path, shrunk toward the host mean, which is in turn shrunk toward the corpus
mean. The shrinkage strength at each level is estimated from the between-host and between-path variance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.learning import LinearModel, fit_logistic, stratified_sample
from leadloom.llm.steps import materialize_step
from leadloom.llm.words import IDENTITY_TABLE, split_words, text_blocks
from leadloom.session import materialize

# Each pattern yields one feature: the fraction of a text's words that match it.
WORD_SHAPES = {
    "without letters": r"^\PL+$",
    "with symbols": r"[^\pL\pN.,;:'’()\-]",
    "with digits": r"\pN",
    "in capitals": r"\p{Lu}\p{Lu}",
    "ending a sentence": r"[.?]$",
    "short": r"^\pL{1,3}[.,]?$",
}
REPETITION_NGRAM_SIZES = (1, 4)
NUM_FEATURES = len(WORD_SHAPES) + len(REPETITION_NGRAM_SIZES) + 3
KNOT_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return per-text word shape, adjacent repeat and distinct n-gram ratios, mean log word length and log length."""
    words = split_words(texts, IDENTITY_TABLE)
    text_indices = words.owners()
    word_counts = words.sizes()
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_SHAPES.values()
    )
    match_indices = [
        text_indices[mask.to_numpy(zero_copy_only=False)[words.codes]]
        for mask in shape_masks
    ]
    match_indices.append(
        text_indices[1:][
            (words.codes[1:] == words.codes[:-1])
            & (text_indices[1:] == text_indices[:-1])
        ]
    )
    match_indices += [
        _distinct_ngram_text_indices(words.codes, text_indices, n)
        for n in REPETITION_NGRAM_SIZES
    ]
    totals = [np.bincount(indices, minlength=len(texts)) for indices in match_indices]
    totals.append(
        np.bincount(
            text_indices,
            np.log(pc.utf8_length(words.vocabulary).to_numpy())[words.codes],
            len(texts),
        )
    )
    return np.column_stack(
        [
            *(total / np.maximum(word_counts, 1) for total in totals),
            np.log1p(word_counts),
        ]
    )


def _distinct_ngram_text_indices(
    codes: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return each text's index once per distinct n-gram. N-grams start at every word and truncate at the text's end."""
    codes = codes.astype(np.uint64) + 1
    hashes = codes.copy()
    for shift in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += codes[shift:] * (owners[shift:] == owners[:-shift])
    keys = np.sort(owners << 40 | (mix64(hashes) >> 24).view(np.int64))
    return keys[find_run_starts(keys)] >> 40


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.empty((0, NUM_FEATURES)),
            *(extract_text_features(texts[block]) for block in text_blocks(texts)),
        ]
    )


class QualityClassifier(NamedTuple):
    """Logistic regression on piecewise linear functions of the text features."""

    knots: np.ndarray
    scales: np.ndarray
    linear: LinearModel | None = None

    def basis(self, features: np.ndarray) -> np.ndarray:
        hinges = (np.maximum(features - knot, 0) / self.scales for knot in self.knots)
        return np.hstack([(features - self.knots[0]) / self.scales, *hinges])

    def log_odds(self, text: Column | str) -> Column:
        @F.arrow_udf("double")
        def quality_log_odds(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.linear(self.basis(_build_feature_matrix(texts)))
                .clip(-30, 30)
                .round(9)
            )

        return quality_log_odds(F.make_valid_utf8(text))


def fit_quality_classifier(
    labelled_df: DataFrame, max_rows: int = 20_000
) -> QualityClassifier:
    """Fit the classifier on a stratified sample of up to `max_rows` (`text`, `label`) rows, where 1 is high quality.

    Only the sample's features are collected to the driver. With no labelled rows, every text gets probability 0.5.
    """

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    rows = sorted(
        stratified_sample(labelled_df, max_rows)
        .select(featurize("text"), "label", "weight")
        .collect()
    )
    if not rows:
        return QualityClassifier(
            np.zeros((1, NUM_FEATURES)),
            np.ones(NUM_FEATURES),
            LinearModel(np.zeros(2 * NUM_FEATURES), 0.0),
        )
    features, labels, weights = map(np.array, zip(*rows))
    classifier = QualityClassifier(
        np.quantile(features, KNOT_QUANTILES, axis=0), features.std(axis=0) + 0.01
    )
    return classifier._replace(
        linear=fit_logistic(
            classifier.basis(features), labels == 1, weights / weights.mean()
        )
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory for `score_quality`. Both are null for a malformed URL."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    docs_df: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Score the full text of each (`doc_id`, `text`) row and adjust the scores with `apply_hierarchical_priors`.

    Null and empty texts are scored as having zero words. A null host or path is a valid grouping key. Duplicate
    rows are each counted and scored. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    log_odds = classifier.log_odds("text").alias("log_odds")
    return apply_hierarchical_priors(
        materialize_step(
            docs_df.select("doc_id", host.alias("host"), path.alias("path"), log_odds)
        )
    )


def apply_hierarchical_priors(scored_df: DataFrame) -> DataFrame:
    """Compute each document's probability of being high quality from (`doc_id`, `host`, `path`, `log_odds`) rows.

    `text_score` is the probability from the text alone. `host_prior` and `path_prior` are leave-one-out posterior
    means, which avoids double-counting the document's own evidence. `score` replaces the corpus-wide prior with
    the path prior, and `predicted` is 1 when `score` is at least 0.5.
    """
    text_score = F.col("text_score")
    docs_df = scored_df.withColumns(
        {
            "text_score": 1 / (1 + F.exp(-F.col("log_odds"))),
            "site": F.struct("host", "path"),
        }
    )
    path_stats_df = materialize(
        docs_df.groupBy("site")
        .agg(
            F.count("*").cast("double").alias("size"),
            F.sum(text_score).alias("good"),
            F.sum(text_score * text_score).alias("squares"),
        )
        .withColumn("host_key", F.struct("site.host"))
    )
    host_stats_df = path_stats_df.groupBy("host_key").agg(
        F.sum("size").alias("host_size"), F.sum("good").alias("host_good")
    )
    site_stats_df = materialize(
        skew_aware_join(path_stats_df, host_stats_df, "host_key", spread="site")
    )
    prior = estimate_prior(site_stats_df)
    host_prior = _shrink_to_prior(
        F.col("host_good") - text_score,
        F.col("host_size") - 1,
        F.lit(prior.mean),
        prior.host_strength,
    )
    path_prior = _shrink_to_prior(
        F.col("good") - text_score, F.col("size") - 1, host_prior, prior.path_strength
    )
    positive_weight = text_score * path_prior / prior.mean
    score = positive_weight / (
        positive_weight + (1 - text_score) * (1 - path_prior) / (1 - prior.mean)
    )
    return skew_aware_join(docs_df, site_stats_df, "site", spread="doc_id").select(
        "doc_id",
        "host",
        "path",
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _shrink_to_prior(
    score_sum: Column, size: Column, parent: Column, strength: float
) -> Column:
    return (F.least(F.greatest(score_sum, F.lit(0.0)), size) + strength * parent) / (
        size + strength
    )


class Prior(NamedTuple):
    """The corpus-wide fraction of high-quality documents and the prior strength (pseudo-count) at each level."""

    mean: float
    host_strength: float
    path_strength: float


def estimate_prior(sites: DataFrame) -> Prior:
    """Estimate the prior by nested ANOVA (method of moments). Strength is residual variance / between-site variance."""
    sums = sites.selectExpr(
        "count(*) as paths",
        "round(sum(size / host_size)) as hosts",
        "sum(size) as size",
        "sum(good) as good",
        "sum(squares) as by_document",
        "sum(good * good / size) as by_path",
        "sum(good * host_good / host_size) as by_host",
        "sum(size * size) as path_pairs",
        "sum(size * host_size) as host_pairs",
        "sum(size * size / host_size) as nested_pairs",
    ).first()
    if not sums.paths:
        return Prior(0.5, MAX_STRENGTH, MAX_STRENGTH)
    mean = (sums.good + 0.5) / (sums.size + 1)
    residual_var = _variance(
        sums.by_document - sums.by_path,
        sums.size - sums.paths,
        otherwise=mean * (1 - mean),
    )
    path_var = _variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * residual_var,
        sums.size - sums.nested_pairs,
    )
    explained_sum_sq = (sums.hosts - 1) * residual_var + (
        sums.nested_pairs - sums.path_pairs / sums.size
    ) * path_var
    host_var = _variance(
        sums.by_host - sums.good**2 / sums.size - explained_sum_sq,
        sums.size - sums.host_pairs / sums.size,
    )
    strengths = (
        residual_var / group_var if group_var else MAX_STRENGTH
        for group_var in (host_var, path_var)
    )
    return Prior(
        mean,
        *(min(max(strength, MIN_STRENGTH), MAX_STRENGTH) for strength in strengths),
    )


def _variance(
    sum_sq: float, degrees_of_freedom: float, otherwise: float = 0.0
) -> float:
    return (
        max(0.0, sum_sq / degrees_of_freedom) if degrees_of_freedom > 0.5 else otherwise
    )
