"""Extract main text from HTML using a decision tree that classifies text blocks as content or boilerplate.

Features include the word count and link density of each block and its neighbours (Kohlschütter et al., "Boilerplate
Detection using Shallow Text Features", 2010), plus a few markup features. The classifier is the only filter, and
each block is kept or dropped in full.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.html_examples import generate_training_blocks
from leadloom.llm.html_features import BlockFeatures, extract_block_features
from leadloom.llm.learning import DecisionTree, fit_tree

# High-cardinality features can separate a few samples by chance, so upweight these features when choosing a split.
FEATURE_GAIN_WEIGHTS = {
    "link_density": 30,
    "name_hint": 30,
    "landmark": 30,
    "after_headline": 10,
    "previous_link_density": 3,
}


def label_blocks(html: str, main_text: str) -> Iterator[tuple[BlockFeatures, bool]]:
    """Build labelled training samples from a page and its ground-truth `main_text` (one block per line)."""
    content_lines = set(main_text.split("\n"))
    return (
        (features, text in content_lines)
        for text, features in extract_block_features(html)
    )


def fit_block_classifier(
    samples: Iterable[tuple[BlockFeatures, bool]],
    max_depth: int = 20,
    min_leaf: int = 4,
) -> DecisionTree:
    matrix = np.array(
        [(*features, label) for features, label in samples], float
    ).reshape(-1, len(BlockFeatures._fields) + 1)
    gain_weights = np.array(
        [FEATURE_GAIN_WEIGHTS.get(name, 1) for name in BlockFeatures._fields]
    )
    return fit_tree(matrix[:, :-1], matrix[:, -1], max_depth, min_leaf, gain_weights)


def get_main_text(html: str | None, classifier: DecisionTree) -> str:
    return "\n".join(
        text
        for text, features in extract_block_features(html or "")
        if classifier(features)
    )


def extract_main_text(
    pages_df: DataFrame, classifier: DecisionTree | None = None
) -> DataFrame:
    """Replace the `html` column with a `text` column of main text, one block per line in document order.

    Character references are decoded and whitespace within each block is collapsed. Pages are parsed in full and in
    linear time, even if malformed. Null, empty and boilerplate-only HTML produce empty text. Duplicate rows are
    preserved. Other columns pass through, but an existing `text` column is overwritten. Empty input returns an
    empty DataFrame. If `classifier` is omitted, one is trained on the built-in synthetic examples.
    """
    tree = classifier or fit_block_classifier(generate_training_blocks())

    @F.arrow_udf("string")
    def extract_text_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            (get_main_text(html.as_py(), tree) for html in documents),
            pa.string(),
            size=len(documents),
        )

    return pages_df.withColumn(
        "text", extract_text_udf(F.make_valid_utf8("html"))
    ).drop("html")
