"""Clean and filter the warehouse query history into cost entries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.parsing import finite_or_null
from leadloom.functions.text import contains_any, or_default, strip
from leadloom.functions.times import timestamp_lit
from leadloom.operators.ranking import top_ranked

# Transformation layer -> (model path substrings, query tag substrings), in order of precedence.
LAYER_MARKERS = {
    "staging": (("staging",), ("stg_",)),
    "intermediate": (("intermediate",), ("int_",)),
    "marts": (("marts",), ("fct_", "dim_")),
    "utils": (("utils", "macro"), ()),
}


def transformation_layer(model_path: Column, tag: Column) -> Column:
    path, tag = F.lower(model_path), F.lower(tag)
    cases = (
        (contains_any(path, path_markers) | contains_any(tag, tag_markers), layer)
        for layer, (path_markers, tag_markers) in LAYER_MARKERS.items()
    )
    return first_match(cases, "unknown")


def clean_history(history: DataFrame) -> DataFrame:
    """Return one cost entry per query with non-null query text.

    Fills missing labels with defaults and clamps elapsed time, bytes and credits at zero. Supports streaming input.
    """
    credit_cols = ("credits_used_compute", "credits_used_cloud_services")
    compute_credits, cloud_credits = (
        F.coalesce(finite_or_null(F.col(name)), F.lit(0.0)) for name in credit_cols
    )
    return history.filter("query_text is not null").select(
        "query_id",
        or_default(strip("query_tag"), "un-tagged").alias("query_tag"),
        or_default(strip("warehouse_name"), "unknown").alias("warehouse_name"),
        or_default("user_name", "unknown").alias("user_name"),
        "environment",
        transformation_layer(F.col("model_path"), F.col("query_tag")).alias(
            "transformation_layer"
        ),
        "start_time",
        (F.greatest("total_elapsed_time", F.lit(0)) / 1000).alias("elapsed_seconds"),
        F.greatest("bytes_scanned", F.lit(0)).alias("bytes_scanned"),
        "rows_produced",
        F.greatest(compute_credits + cloud_credits, F.lit(0.0)).alias("credits_used"),
    )


def select_entries(
    entries: DataFrame,
    now: datetime,
    lookback_hours: float | None = None,
    tag_prefix: str | None = None,
) -> DataFrame:
    """Filter entries by an optional lookback window (bounds inclusive) and an optional literal tag prefix."""
    if lookback_hours is not None:
        entries = entries.filter(
            F.col("start_time").between(
                timestamp_lit(now - timedelta(hours=lookback_hours)), timestamp_lit(now)
            )
        )
    if tag_prefix:
        entries = entries.filter(F.col("query_tag").startswith(tag_prefix))
    return entries


def get_latest_entries(
    entries: DataFrame,
    now: datetime,
    lookback_hours: float = 24,
    limit: int = 2000,
    tag_prefix: str | None = None,
) -> DataFrame:
    """Return the latest `limit` entries in the lookback window."""
    order_by = [F.desc("start_time"), F.asc("query_id")]
    return top_ranked(
        select_entries(entries, now, lookback_hours, tag_prefix),
        order_by,
        limit,
        "recency_rank",
    ).select(
        "query_id",
        "recency_rank",
        "start_time",
        "query_tag",
        "warehouse_name",
        "user_name",
        "elapsed_seconds",
        "bytes_scanned",
        "credits_used",
    )


def get_most_expensive_entries(entries: DataFrame, limit: int = 20) -> DataFrame:
    order_by = [F.desc("credits_used"), F.desc("elapsed_seconds"), F.asc("query_id")]
    return top_ranked(entries, order_by, limit, "cost_rank")
