"""Corpus operators with production settings. Each query takes a Spark session and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.clock import REPORTING_TIME
from leadloom.functions.text import null_to_empty
from leadloom.llm.capture_index import CaptureIndex
from leadloom.llm.conversations import repair_conversations, get_repaired_turns
from leadloom.llm.decontamination import measure_contamination
from leadloom.llm.html_extraction import extract_main_text
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.language_model import score_texts, train_language_model
from leadloom.llm.line_dedup import remove_boilerplate_lines
from leadloom.llm.mixing import mix_to_targets, token_count
from leadloom.llm.postings import PositionalIndex
from leadloom.llm.quality import fit_quality_classifier, score_quality
from leadloom.llm.simhash import near_duplicate_groups
from leadloom.llm.spelling import count_words, group_variants, word_occurrences
from leadloom.llm.substring_dedup import remove_repeated_passages
from leadloom.llm.topics import with_topics
from leadloom.llm.topk import top_k_inner_products
from leadloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from leadloom.llm.warc import payload_digest, read_records, target_uri, write_archives
from leadloom.session import materialize, new_scratch_path

# Smoothing exponents for the observed token distribution (strongest for source), and the fraction of tokens to keep.
MIXTURE_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.5


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold. The five folds are assigned by hashing `doc_id` only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load `text` and `label` for labelled documents, excluding fold 0, which is held out for evaluation."""
    labels_df = (
        read(spark, folder, "labels")
        .filter(~is_in_fold(0))
        .select("doc_id", F.col(label_col).alias("label"))
    )
    return skew_aware_join(
        read(spark, folder, "documents").select("doc_id", "text"),
        labels_df,
        "doc_id",
        "inner",
    ).drop("doc_id")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(load_training_labels(spark, folder, "toxic"))


def ensure_topics(docs_df: DataFrame) -> DataFrame:
    return (
        docs_df if "topic" in docs_df.columns else with_topics(docs_df, within="lang")
    )


def build_mixture(docs_df: DataFrame, counted: str | None = None) -> DataFrame:
    """Build the production mixture from documents with a source and language, clustering them if `topic` is missing."""
    return mix_to_targets(
        ensure_topics(docs_df), MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE, counted=counted
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled into the training mixture.

    Token counts are computed once and materialized without the text, so raking and sampling do not reread it.
    """
    docs_df = ensure_topics(
        read(spark, folder, "documents").withColumn("n_tokens", token_count("text"))
    )
    mixture_df = build_mixture(
        materialize(docs_df.select("doc_id", *MIXTURE_TARGETS, "n_tokens")),
        counted="n_tokens",
    )
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and return metadata for the record read back."""
    pages_df = read(spark, folder, "pages")
    archive_path = new_scratch_path(spark, "archive")
    index = CaptureIndex.build(
        write_archives(pages_df, f"{archive_path}/warc", REPORTING_TIME),
        f"{archive_path}/index",
    )
    captures_df = index.find_urls(
        pages_df.select(target_uri("page_id", "url").alias("url"))
    )
    return read_records(captures_df, f"{archive_path}/warc").select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scored_df = score_toxicity(
        read(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_in_fold(0).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector."""
    embeddings_df = read(spark, folder, "embeddings")
    return top_k_inner_products(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k=5
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, dropping the surrounding boilerplate."""
    extracted_df = extract_main_text(read(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, using `source` as the host and `lang` as the path."""
    classifier = fit_quality_classifier(load_training_labels(spark, folder, "quality"))
    scored_df = score_quality(
        read(spark, folder, "documents"),
        classifier,
        host=F.col("source"),
        path=F.col("lang"),
    )
    return scored_df.withColumn("held_out", is_in_fold(0))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the boilerplate lines that repeat within its source."""
    cleaned_df = remove_boilerplate_lines(
        read(spark, folder, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_removed")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on the documents outside fold 1."""
    docs_df = read(spark, folder, "documents")
    model = train_language_model(docs_df.filter(~is_in_fold(1)))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with benchmark text and a checksum of the matching item ids."""
    index = PositionalIndex.build(
        read(spark, folder, "documents"), new_scratch_path(spark, "postings")
    )
    return measure_contamination(index, read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages against earlier documents and return removed word counts and remaining-text checksums."""
    deduplicated_df = remove_repeated_passages(
        read(spark, folder, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each common word in the documents to the more frequent spelling it is a variant of."""
    return group_variants(
        count_words(word_occurrences(read(spark, folder, "documents")))
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant alternate."""
    return get_repaired_turns(
        repair_conversations(read(spark, folder, "conversations"))
    )
