"""Find query optimization candidates: likely full scans, peer outliers and join-heavy queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.cost.entries import get_most_expensive_entries
from leadloom.functions.logic import round_for_comparison
from leadloom.functions.text import count_occurrences
from leadloom.operators.combine import lookup
from leadloom.operators.quantiles import exact_median
from leadloom.operators.ranking import with_global_rank
from leadloom.outcome import Outcome
from leadloom.sources.reports import publish

# A likely full scan meets both the credit and byte thresholds, or exceeds the bytes-per-row threshold.
FULL_SCAN_CREDITS = 15
FULL_SCAN_BYTES = 100_000
FULL_SCAN_BYTES_PER_ROW = 1_000_000
# Planning assumptions for fixing a full scan.
ASSUMED_ROW_BYTES = 100
SAVINGS_RATIO = 0.5
EFFORT_HOURS = 2.0

JOIN_TYPES = ("inner", "left", "right", "full", "cross")


def _is_costly_scan() -> Column:
    return (F.col("credits_used") >= FULL_SCAN_CREDITS) & (
        F.col("bytes_scanned") >= FULL_SCAN_BYTES
    )


def detect_full_scans(entries: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most expensive queries, flagging likely full scans."""
    estimated_rows = F.greatest(
        F.expr(f"bytes_scanned div {ASSUMED_ROW_BYTES}"), F.lit(1)
    )
    bytes_per_row = F.col("bytes_scanned") / estimated_rows
    is_likely_full_scan = (bytes_per_row > FULL_SCAN_BYTES_PER_ROW) | _is_costly_scan()
    return get_most_expensive_entries(entries, limit).select(
        "query_id",
        "cost_rank",
        "query_tag",
        "bytes_scanned",
        "elapsed_seconds",
        "credits_used",
        estimated_rows.alias("estimated_rows"),
        bytes_per_row.alias("bytes_per_row"),
        is_likely_full_scan.alias("has_hint"),
        F.when(is_likely_full_scan, F.col("credits_used") * SAVINGS_RATIO).alias(
            "estimated_credits_saved"
        ),
    )


def build_backlog(entries: DataFrame, approval_required: bool = False) -> DataFrame:
    """Create a backlog item for each costly scan, ranked by expected credits saved per hour of effort."""
    savings = F.col("credits_used") * SAVINGS_RATIO
    backlog = entries.filter(_is_costly_scan()).select(
        "query_id",
        "query_tag",
        savings.alias("expected_savings"),
        F.lit(EFFORT_HOURS).alias("effort_hours"),
        (savings / EFFORT_HOURS).alias("roi"),
    )
    ranked = with_global_rank(backlog, [F.desc("roi"), F.asc("query_id")], "roi_rank")
    return ranked.withColumns(
        {
            "status": F.lit("ready-for-review" if approval_required else "draft"),
            "total_potential_savings": ranked.agg(F.sum("expected_savings")).scalar(),
        }
    )


def report_backlog(backlog: DataFrame, folder: str) -> Outcome:
    total = F.coalesce(F.max("total_potential_savings"), F.lit(0.0))
    return publish(
        backlog.orderBy("roi_rank"), folder, "backlog", total_potential_savings=total
    )


def find_peer_outliers(entries: DataFrame, sigma_threshold: float = 3.0) -> DataFrame:
    """Find queries that scan far more bytes per output row than the median for their tag.

    One sigma is defined as 20% of that median, with a minimum of one byte.
    """
    scans = entries.filter("rows_produced > 0").select(
        "query_id",
        "query_tag",
        F.try_divide("bytes_scanned", "rows_produced").alias("bytes_per_row"),
    )
    medians = exact_median(scans, ["query_tag"], "bytes_per_row", "peer_median")
    median = F.col("peer_median")
    deviation_sigma = (F.col("bytes_per_row") - median) / F.greatest(
        0.2 * median, F.lit(1.0)
    )
    return (
        lookup(scans, medians, ["query_tag"])
        .filter(round_for_comparison(deviation_sigma) > sigma_threshold)
        .select(
            *scans.columns,
            median,
            deviation_sigma.alias("deviation_sigma"),
            F.least(10 * (deviation_sigma - 2), F.lit(70.0)).alias(
                "estimated_savings_pct"
            ),
        )
    )


def count_joins(history: DataFrame) -> DataFrame:
    """Count joins by type using substring matches on the full query text, as a proxy for query complexity."""
    join_counts = {
        f"{join_type}_joins": count_occurrences(F.col("text"), f"{join_type} join")
        for join_type in JOIN_TYPES
    }
    return (
        history.filter("query_text is not null")
        .select("query_id", F.lower("query_text").alias("text"))
        .withColumns(join_counts)
        .withColumn("join_count", sum(map(F.col, join_counts)))
        .drop("text")
    )
