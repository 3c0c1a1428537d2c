"""Training corpus pipeline: toxicity filtering, boilerplate removal, deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages process
texts without truncation, pass through extra columns regardless of their names, and return an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.decontamination import drop_contaminated
from leadloom.llm.line_dedup import remove_boilerplate_lines
from leadloom.llm.queries import (
    MIXTURE_TARGETS,
    build_mixture,
    read,
    train_toxicity_model,
)
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.llm.steps import materialize_step
from leadloom.llm.toxicity import drop_toxic

NEAR_DUPLICATE_THRESHOLD = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are kept. Documents scoring exactly 0.5 are dropped. Duplicate rows get the same result.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and update `n_chars`.

    All rows are kept, including duplicates. Null text stays null, and null sources are grouped together. Pages made
    up almost entirely of repeated lines are near-duplicates and are excluded from the line counts, so they reach
    the next stage intact.
    """
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    cleaned = remove_boilerplate_lines(
        packed, host="source", max_loss=NEAR_DUPLICATE_THRESHOLD
    )
    return cleaned.select(updated_doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, adding the `topic`, `n_tokens` and `probability` columns if missing.

    An existing `topic` column takes precedence. Null and empty texts are dropped. Duplicate rows are sampled together.
    """
    input_cols = [
        name for name in ("doc_id", "text", *MIXTURE_TARGETS) if name in docs.columns
    ]
    new_cols = [
        name
        for name in ("topic", "n_tokens", "probability")
        if name not in docs.columns
    ]
    return (
        build_mixture(docs.select(F.struct("*").alias("whole"), *input_cols))
        .filter("sampled")
        .select("whole.*", *new_cols)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs
