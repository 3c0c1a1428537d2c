"""KPI anomaly detection: compare each office's latest month with its historical baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import round_for_comparison, first_match
from leadloom.functions.text import or_default
from leadloom.outcome import Outcome
from leadloom.session import checkpoint
from leadloom.sources import files
from leadloom.sources.reports import write_report
from leadloom.sources.schemas import require_columns

MONITORED_METRICS = ["win_rate", "leakage_ratio", "avg_cycle_days"]
MIN_MONTHS = 4
# Minimum relative change for each severity level.
SEVERITY_THRESHOLDS = {"critical": 0.5, "high": 0.3, "medium": 0.2}
MAX_ALERT_LINES = 5


def find_anomalies(overview: DataFrame, sensitivity: float = 2.0) -> DataFrame:
    """Compare the latest value per office and metric with the mean and standard deviation of earlier values.

    The z-score threshold is `sensitivity` for medium severity and 1.5 times that for high. A change from a constant
    baseline has no finite z-score, so it is reported as critical with a null `z_score`.
    """
    require_columns(
        "overview",
        overview.columns,
        ["regional_office", "metric_month", *MONITORED_METRICS],
    )
    mean = F.col("baseline_mean")
    stddev = F.col("baseline_std")
    delta = F.col("latest_value") - mean
    is_unchanged = round_for_comparison(delta) == 0
    scored = _compute_baselines(overview).withColumns(
        {
            "z_score": first_match(
                [
                    (round_for_comparison(stddev) != 0, F.abs(delta) / stddev),
                    (is_unchanged, 0.0),
                ]
            ),
            "change_pct": first_match(
                [
                    (round_for_comparison(mean) != 0, delta / F.abs(mean)),
                    (is_unchanged, 0.0),
                ],
                1.0,
            ),
        }
    )
    z_score = round_for_comparison("z_score")
    abs_change = round_for_comparison(F.abs("change_pct"))
    severity = first_match(
        [
            (
                z_score.isNull() | (abs_change >= SEVERITY_THRESHOLDS["critical"]),
                "critical",
            ),
            (
                (z_score >= 1.5 * sensitivity)
                | (abs_change >= SEVERITY_THRESHOLDS["high"]),
                "high",
            ),
            (
                (z_score >= sensitivity)
                | (abs_change >= SEVERITY_THRESHOLDS["medium"]),
                "medium",
            ),
        ]
    )
    direction = F.when(round_for_comparison(delta) < 0, "decrease").otherwise(
        "increase"
    )
    rank_window = Window.orderBy(
        F.desc("severity"), F.desc("regional_office"), F.desc("metric_name")
    )
    return (
        scored.withColumns({"severity": severity, "direction": direction})
        .filter("severity is not null")
        .withColumn("finding_rank", F.row_number().over(rank_window))
    )


def _compute_baselines(overview: DataFrame) -> DataFrame:
    series_keys = ["regional_office", "metric_name"]
    points = overview.unpivot(
        ["regional_office", "metric_month"], MONITORED_METRICS, "metric_name", "value"
    ).dropna()
    prior_value = F.when(F.col("metric_month") < F.col("latest_month"), F.col("value"))
    is_constant = F.min(prior_value) == F.max(prior_value)
    return (
        points.withColumn(
            "latest_month", F.max("metric_month").over(Window.partitionBy(*series_keys))
        )
        .groupBy(*series_keys, "latest_month")
        .agg(
            F.max_by("value", "metric_month").alias("latest_value"),
            F.when(is_constant, F.min(prior_value))
            .otherwise(F.avg(prior_value))
            .alias("baseline_mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop(prior_value))
            .alias("baseline_std"),
            F.count("*").alias("months"),
        )
        .filter(F.col("months") >= MIN_MONTHS)
        .drop("months")
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return a single-row alert summary with counts, affected offices and metrics, and the top findings as text."""

    def collect_top_findings(text: Column) -> Column:
        rank = F.col("finding_rank")
        return F.array_sort(
            F.collect_list(
                F.when(rank <= MAX_ALERT_LINES, F.struct(rank, text.alias("text")))
            )
        ).text

    title = F.format_string(
        "%s / %s: %s", "regional_office", "metric_name", "direction"
    )
    z_text = F.coalesce(F.round("z_score", 2).cast("string"), F.lit("infinite"))
    alert_line = F.format_string(
        "%s to %.4f from a baseline of %.4f (z %s, %s)",
        title,
        "latest_value",
        "baseline_mean",
        z_text,
        "severity",
    )
    return findings.agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col("severity").isin("high", "critical")).alias("severe_count"),
        F.sort_array(F.collect_set("regional_office")).alias("offices"),
        F.sort_array(F.collect_set("metric_name")).alias("metrics"),
        collect_top_findings(title).alias("top_findings"),
        or_default(
            F.array_join(collect_top_findings(alert_line), "\n"),
            "No anomalies were found.",
        ).alias("alert_message"),
    )


def count_findings(findings: DataFrame) -> DataFrame:
    """Count findings per office and metric for charting."""
    return findings.groupBy("regional_office", "metric_name").agg(
        F.count("*").alias("findings")
    )


def run_monitor(overview: DataFrame, folder: str, sensitivity: float = 2.0) -> Outcome:
    """Detect anomalies and write them as JSON, chart data and Markdown. High or critical findings fail the run."""
    spark = overview.sparkSession
    findings = checkpoint(find_anomalies(overview, sensitivity))
    summary = summarize_findings(findings).first()
    status = "alert" if summary.severe_count else "ok"
    report = {"status": status, "sensitivity": sensitivity, **summary.asDict()}
    write_report(
        spark, folder, report, findings=findings, chart_data=count_findings(findings)
    )
    headline = f"{summary.anomaly_count} findings, {summary.severe_count} of them high or critical."
    bullets = "".join(f"- {line}\n" for line in summary.alert_message.splitlines())
    files.write_text(
        spark, f"{folder}/summary.md", f"# KPI anomalies\n\n{headline}\n\n{bullets}"
    )
    return Outcome(findings, not summary.severe_count, status, summary.alert_message)
