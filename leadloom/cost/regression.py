"""Cost regression gate: block a release when cost growth exceeds a threshold or new tags appear."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.cost.attribution import read_attribution
from leadloom.functions.logic import round_for_comparison, snap_to_zero
from leadloom.functions.statistics import percent_change
from leadloom.functions.times import timestamp_lit
from leadloom.operators.combine import explode_rows
from leadloom.outcome import Outcome
from leadloom.session import checkpoint
from leadloom.sources.reports import report_skipped, write_report

# Maximum allowed percentage increase over the baseline for each metric.
THRESHOLDS = {"credits_used": 20.0, "elapsed_seconds": 25.0}
SCOPE_KEYS = ["scope", "scope_key"]


def with_baseline(
    current: DataFrame, baseline: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join baseline totals to the current totals per scope as a `baseline` struct, null for new keys."""
    join_keys = [*extra_keys, *SCOPE_KEYS]
    return current.join(
        baseline.select(*join_keys, F.struct(*THRESHOLDS).alias("baseline")),
        join_keys,
        "left",
    )


def measure_changes(
    comparison: DataFrame,
    thresholds: Mapping[str, float] = THRESHOLDS,
    *extra_cols: str,
) -> DataFrame:
    """Return the percent change and a regression flag, one row per key and metric with a positive baseline."""
    metrics = explode_rows(
        {
            "metric": name,
            "baseline_value": F.col("baseline")[name],
            "current_value": F.col(name),
            "limit": float(threshold),
        }
        for name, threshold in thresholds.items()
    )
    change_pct = snap_to_zero(
        percent_change(F.col("current_value"), F.col("baseline_value"))
    )
    threshold = F.col("limit")
    severity = (
        F.when(change_pct <= 0, 0.0)
        .when(change_pct >= threshold, 100.0)
        .otherwise(100 * change_pct / threshold)
    )
    return (
        comparison.select(*extra_cols, *SCOPE_KEYS, metrics)
        .filter("baseline_value > 0")
        .withColumns(
            {
                "change_pct": change_pct,
                "threshold_pct": threshold,
                "is_regression": round_for_comparison(change_pct) > threshold,
                "severity_pct": severity,
            }
        )
        .drop("limit")
    )


def filter_new_tags(comparison: DataFrame) -> DataFrame:
    return comparison.filter("scope = 'query_tag' and baseline is null").drop(
        "baseline"
    )


def find_new_tags_since(entries: DataFrame, period_start: datetime) -> DataFrame:
    """Return the tags first seen at or after `period_start`, with their cost totals."""
    return (
        entries.groupBy("query_tag")
        .agg(
            F.min("start_time").alias("first_seen_at"),
            F.count("*").alias("query_count"),
            F.sum("credits_used").alias("credits_used"),
            F.sum("elapsed_seconds").alias("elapsed_seconds"),
        )
        .filter(F.col("first_seen_at") >= timestamp_lit(period_start))
    )


def check_new_tags(
    entries: DataFrame, period_start: datetime, max_new_tags: int = 0
) -> Outcome:
    """Return a blocked outcome if the number of new tags exceeds `max_new_tags`."""
    new_tags = checkpoint(find_new_tags_since(entries, period_start))
    count = new_tags.count()
    return Outcome(
        new_tags,
        count <= max_new_tags,
        "ok" if count <= max_new_tags else "blocked",
        f"{count} new tags",
    )


def check_regressions(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    folder: str,
    thresholds: Mapping[str, float] = THRESHOLDS,
    max_new_tags: int = 0,
    strict: bool = False,
) -> Outcome:
    """Compare two persisted attribution reports and write the status, regressions and new tags to `folder`."""
    baseline = read_attribution(spark, baseline_path)
    current = read_attribution(spark, current_path)
    if baseline is None or current is None:
        reason = (
            f"There is no usable {'baseline' if baseline is None else 'current'} report"
        )
        return report_skipped(spark, folder, reason, strict)
    comparison = checkpoint(with_baseline(current, baseline))
    changes = measure_changes(comparison, thresholds)
    regressions = changes.filter("is_regression")
    new_tags = filter_new_tags(comparison)
    regression_count = regressions.count()
    new_tag_count = new_tags.count()
    blocked = regression_count > 0 or new_tag_count > max_new_tags
    status = "blocked" if blocked else "ok"
    summary = {
        "status": status,
        "regression_count": regression_count,
        "new_tag_count": new_tag_count,
    }
    write_report(spark, folder, summary, regressions=regressions, new_tags=new_tags)
    message = f"{regression_count} regressions, {new_tag_count} new tags"
    return Outcome(
        changes.withColumn("blocked", F.lit(blocked)), not blocked, status, message
    )
