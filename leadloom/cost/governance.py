"""Run the cost reports as a single job and build a scorecard per query tag."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.cost import attribution, forecast, optimization, regression
from leadloom.cost.entries import clean_history
from leadloom.outcome import Outcome
from leadloom.session import checkpoint, materialize
from leadloom.sources.reports import read_section, write_report


def run_governance(
    history: DataFrame,
    folder: str,
    period_start: datetime,
    last_day: date,
    production_cost: float,
    thresholds: Mapping[str, float] = regression.THRESHOLDS,
) -> Outcome:
    """Write all cost reports as one report version and return scorecards built from the persisted output.

    The current period begins at `period_start`, and `last_day` is the last full day of data in the forecast month.
    `production_cost` is the current monthly production cost. The outcome is a failure if any scope has a
    regression or any tag is new; all reports are written either way.
    """
    spark = history.sparkSession
    entries = materialize(clean_history(history))
    baseline, current = attribution.sum_by_period(entries, period_start)
    reports = {
        "attribution": attribution.compute_attribution(entries),
        "regression": regression.measure_changes(
            regression.with_baseline(current, baseline), thresholds
        ),
        "new_tags": checkpoint(regression.find_new_tags_since(entries, period_start)),
        "budget_forecast": forecast.forecast_budget(entries, last_day),
        "patterns": optimization.detect_full_scans(entries),
        "environment_forecast": forecast.estimate_production_cost(
            entries, production_cost=production_cost
        ),
        "backlog": optimization.build_backlog(entries),
    }
    regression_count = reports["regression"].filter("is_regression").count()
    new_tag_count = reports["new_tags"].count()
    blocked = regression_count + new_tag_count > 0
    summary = {
        "status": "blocked" if blocked else "ok",
        "regression_count": regression_count,
        "new_tag_count": new_tag_count,
    }
    write_report(spark, folder, summary, **reports)
    persisted_reports = {
        name: read_section(spark, folder, name, df.schema)
        for name, df in reports.items()
    }
    scorecards = _build_scorecards(persisted_reports, blocked, last_day.replace(day=1))
    return Outcome(
        scorecards,
        not blocked,
        summary["status"],
        f"{regression_count} regressions, {new_tag_count} new tags",
    )


def _build_scorecards(
    reports: Mapping[str, DataFrame], blocked: bool, month: date
) -> DataFrame:
    def select_tag_scope(name: str) -> DataFrame:
        return (
            reports[name]
            .filter("scope = 'query_tag'")
            .withColumnRenamed("scope_key", "query_tag")
        )

    regression_flags = (
        select_tag_scope("regression")
        .groupBy("query_tag")
        .agg(F.bool_or("is_regression").alias("is_regression"))
    )
    backlog = (
        reports["backlog"]
        .groupBy("query_tag")
        .agg(
            F.count("*").alias("backlog_items"),
            F.sum("expected_savings").alias("expected_savings"),
        )
    )
    staging_forecast = (
        reports["environment_forecast"]
        .filter("environment = 'staging'")
        .filter(F.col("cost_month") == month)
    )
    return (
        select_tag_scope("attribution")
        .join(regression_flags, "query_tag", "left")
        .join(
            reports["new_tags"].selectExpr("query_tag", "true as is_new_tag"),
            "query_tag",
            "left",
        )
        .join(reports["budget_forecast"], "query_tag", "left")
        .join(backlog, "query_tag", "left")
        .fillna(
            {
                "is_regression": False,
                "is_new_tag": False,
                "backlog_items": 0,
                "expected_savings": 0.0,
            }
        )
        .select(
            "query_tag",
            "credits_used",
            "is_regression",
            "is_new_tag",
            "team_owner",
            "forecast_end_of_month",
            "allocation_alert",
            "backlog_items",
            "expected_savings",
            F.lit(blocked).alias("blocked"),
            staging_forecast.select("forecast_impact")
            .scalar()
            .alias("production_impact"),
        )
    )
