"""Parity checks on key metrics between the primary warehouse and a replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.funnel.metrics import compute_metric_values
from leadloom.operators.combine import aggregate_to_rows, union_all
from leadloom.outcome import Outcome
from leadloom.session import checkpoint
from leadloom.sources.reports import report_skipped, write_report

PARITY_METRICS = ("win_rate", "leakage_ratio", "avg_cycle_days")
TOLERANCE = 0.02


def compare_metrics(
    primary: DataFrame, replica: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare two fact tables and return one row per metric. Null on both sides passes; null on only one fails."""
    facts = {"primary": primary, "replica": replica}
    metrics_df = union_all(
        compute_metric_values(fact).withColumn("copy", F.lit(name))
        for name, fact in facts.items()
    )
    comparison = aggregate_to_rows(
        metrics_df,
        (
            {"metric_name": metric}
            | {
                f"{name}_value": F.max(F.when(F.col("copy") == name, F.col(metric)))
                for name in facts
            }
            for metric in PARITY_METRICS
        ),
    )
    delta = F.abs(F.col("primary_value") - F.col("replica_value"))
    both_null = F.expr("primary_value is null and replica_value is null")
    return comparison.withColumns(
        {
            "delta": delta,
            "passed": F.coalesce(delta <= tolerance, both_null),
            "passed_strict": F.coalesce(delta == 0, both_null),
        }
    )


def check_parity(
    primary: DataFrame,
    replica: DataFrame | None,
    folder: str,
    tolerance: float = TOLERANCE,
    strict: bool = False,
) -> Outcome:
    """Compare metrics and write a parity report. Strict mode fails on any difference or a missing replica."""
    spark = primary.sparkSession
    if replica is None:
        return report_skipped(spark, folder, "The replica is unavailable", strict)
    comparison = checkpoint(compare_metrics(primary, replica, tolerance))
    metrics = comparison.take(len(PARITY_METRICS))
    failed = [
        row.metric_name
        for row in metrics
        if not (row.passed_strict if strict else row.passed)
    ]
    outcome = Outcome.of_failures(comparison, failed)
    sections = {
        section: {row.metric_name: row[column] for row in metrics}
        for section, column in (
            ("primary", "primary_value"),
            ("replica", "replica_value"),
            ("deltas", "delta"),
        )
    }
    write_report(
        spark,
        folder,
        {
            "status": outcome.status,
            "strict": strict,
            "failed_metrics": failed,
            **sections,
        },
    )
    return outcome
