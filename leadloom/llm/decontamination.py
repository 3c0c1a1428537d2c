"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.joins import skew_aware_join
from leadloom.llm.postings import PositionalIndex
from leadloom.session import new_scratch_path


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each indexed document.

    A word counts as a hit if it lies within a match of any window of any benchmark item; see `PositionalIndex.search`.
    `item_ids` lists the matching items, sorted as strings. A document is contaminated if it has hits and they make
    up at least `min_percent` of its words.

    Null and empty texts have no words, in both documents and items. Duplicate documents are each measured on their
    own text, and duplicate items count once. An item with a null id adds hits but is not listed. Long texts are
    indexed and searched without truncation. Other columns are ignored. An empty benchmark contaminates nothing, and
    an empty corpus gives an empty result.
    """
    preceding = (
        Window.partitionBy("segment", "slot")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding)), F.lit(0)
    )
    hits = (
        index.search(benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy("segment", "slot")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index.documents()
        .join(hits, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Drop rows with a contaminated `doc_id`, keeping all columns. Writes the index to the shared scratch folder."""
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))
    contamination = measure_contamination(index, benchmark, window, slop, min_percent)
    return skew_aware_join(
        docs, contamination.filter("contaminated").select("doc_id"), "doc_id", "anti"
    )
