"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.joins import skew_aware_join
from leadloom.llm.near_words import find_one_edit_pairs
from leadloom.llm.steps import materialize_step
from leadloom.operators.ranking import with_global_rank
from leadloom.session import materialize

LATIN_1_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = LATIN_1_WORD_PATTERN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for every match of `pattern` in the full `text`, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows are each counted, and other columns are ignored.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    counts: DataFrame, min_ratio: float = 2, cell_words: int = 8192
) -> DataFrame:
    """Group (`word`, `n`) rows into spelling variants, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbors if they differ by exactly one code point insertion, deletion or substitution. A word's
    `form` is its most frequent neighbor, with ties broken by code point order, or null if no neighbor is at least
    `min_ratio` times as frequent. Its `root` is the last word in the chain of forms. `cell_words` controls the task
    size in `find_one_edit_pairs`.

    Rows with a null word or without a positive count are dropped, and counts for duplicate words are summed. Words
    may be empty or of any length. Other columns are ignored. Empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more common than its variants, so the ratio must be above 1"
        )
    valid_counts = counts.filter("word is not null and n > 0")
    totals = materialize_step(
        valid_counts.groupBy(F.make_valid_utf8("word").alias("word")).agg(
            F.sum("n").alias("n")
        )
    )
    # Rank by descending frequency so that the most frequent neighbor has the smallest id.
    words = materialize(with_global_rank(totals, [F.desc("n"), F.asc("word")], "id"))
    edges = find_one_edit_pairs(words, cell_words).selectExpr(
        "stack(2, left, right, right, left) as (id, other)"
    )
    neighbor_stats = edges.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min("other").alias("best")
    )
    top_neighbors = neighbor_stats.join(
        words.selectExpr("id as best", "struct(word, n) as rival"), "best"
    )
    form = F.when(F.col("rival.n") >= min_ratio * F.col("n"), F.col("rival"))
    word_forms = materialize_step(
        words.join(top_neighbors, "id", "left").select(
            "word", "n", "n_near", form.word.alias("form"), form.n.alias("form_n")
        )
    )
    roots = _resolve_root_forms(
        word_forms.filter("form is not null").selectExpr("word", "form as root")
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) as root",
        "n",
        "coalesce(n_near, 0) as n_near",
        "form_n",
    )


def _resolve_root_forms(edges: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer doubling. Counts increase at every hop, so chains are short and acyclic."""
    while True:
        joined = materialize(
            skew_aware_join(
                edges,
                edges.selectExpr("word as root", "root as further"),
                "root",
                spread="word",
            )
        )
        if joined.filter("further is not null").isEmpty():
            return edges
        edges = joined.selectExpr("word", "coalesce(further, root) as root")
