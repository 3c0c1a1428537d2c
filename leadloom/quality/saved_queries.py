"""Validation of saved dashboard queries against the marts."""

from collections.abc import Mapping
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from leadloom.outcome import Outcome

RESULT_SCHEMA = (
    "statement_name string, status string, has_rows boolean, error_message string"
)


def dashboard_statements(today: date) -> dict[str, str]:
    """Return the SQL statements used by the standard executive dashboards."""

    def lookback_query(months: int) -> str:
        start = f"add_months(date '{today.replace(day=1)}', -{months})"
        return f"select * from executive_overview where metric_month >= {start}"

    return {
        "executive_view": f"{lookback_query(12)} order by metric_month desc, regional_office",
        "top_leakage": f"{lookback_query(6)} order by metric_month desc, leakage_ratio desc",
        "win_rate_by_office": f"{lookback_query(6)} order by metric_month desc, win_rate desc",
        "prolonged_stage_age": f"{lookback_query(6)} and avg_stage_age_days > 10 order by avg_stage_age_days desc",
    }


def as_read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Wrap a saved statement in a subquery so that any attempt to modify data raises an error."""
    return spark.sql(f"select * from (\n{statement.strip().rstrip(';')}\n)")


def validate_statements(
    spark: SparkSession, statements: Mapping[str, str], marts: Mapping[str, DataFrame]
) -> Outcome:
    """Run each statement against temp views of the marts. Validation fails if any errors or none are given."""
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)
    results = []
    failures = [] if statements else ["There are no statements to validate"]
    for name, statement in statements.items():
        try:
            first_row = as_read_only_query(spark, statement).take(1)
            results.append((name, "ok", bool(first_row), None))
        except PySparkException as error:
            results.append((name, "failed", False, str(error).strip()))
            failures.append(name)
    return Outcome.of_failures(spark.createDataFrame(results, RESULT_SCHEMA), failures)
