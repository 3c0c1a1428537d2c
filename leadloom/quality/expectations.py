"""Data quality expectations for enriched opportunities, with audit logging of violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import timestamp_lit
from leadloom.operators.combine import aggregate_to_rows
from leadloom.outcome import Outcome
from leadloom.quality.column_tests import pass_status
from leadloom.quality.suites import MAX_DEAL_VALUE
from leadloom.session import checkpoint
from leadloom.sources.tables import AppendedTable

HAS_ID = "opportunity_id is not null"
VALUE_IN_BOUNDS = f"close_value between 0 and {MAX_DEAL_VALUE}"
CLOSED_AFTER_ENGAGED = "close_date >= engage_date"


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that at least `required_share` of rows must meet. Rows where it is null are excluded."""

    name: str
    condition: str
    required_share: float = 1.0


OPPORTUNITY_EXPECTATIONS = (
    Expectation("id_not_null", HAS_ID),
    Expectation("close_value_between", VALUE_IN_BOUNDS),
    Expectation("close_not_before_engage", CLOSED_AFTER_ENGAGED),
)
# The same conditions, with the check names used in the audit table.
AUDITED_CHECKS = (
    Expectation("int_opportunity_enriched_opportunity_id_not_null", HAS_ID),
    Expectation(
        "int_opportunity_enriched_close_value_between_0_and_1m", VALUE_IN_BOUNDS
    ),
    Expectation("int_opportunity_enriched_close_after_engage", CLOSED_AFTER_ENGAGED),
)


def evaluate_expectations(
    table: DataFrame, expectations: Sequence[Expectation] = OPPORTUNITY_EXPECTATIONS
) -> DataFrame:
    """Return one result row per expectation, computed in a single scan."""
    rows = []
    for expectation in expectations:
        condition = F.expr(expectation.condition)
        pass_ratio = F.try_divide(F.count_if(condition), F.count(condition))
        rows.append(
            {
                "expectation": expectation.name,
                "element_count": F.count("*"),
                "evaluated_count": F.count(condition),
                "unexpected_count": F.count_if(~condition),
                "pass_ratio": pass_ratio,
                "success": pass_ratio.isNull()
                | (pass_ratio >= expectation.required_share),
            }
        )
    return aggregate_to_rows(table, rows)


def run_expectations(
    table: DataFrame, expectations: Sequence[Expectation] = OPPORTUNITY_EXPECTATIONS
) -> Outcome:
    """Evaluate all expectations and return an outcome listing any that failed."""
    return Outcome.of_checks(
        checkpoint(evaluate_expectations(table, expectations)),
        "not success",
        "expectation",
    )


def run_audit(
    table: DataFrame,
    audit: AppendedTable,
    now: datetime,
    checks: Sequence[Expectation] = AUDITED_CHECKS,
) -> Outcome:
    """Append one row per check to the audit table, then return a failed outcome if any check found violations."""
    audit_df = audit.write(
        evaluate_expectations(table, checks).select(
            F.col("expectation").alias("check_name"),
            timestamp_lit(now).alias("checked_at"),
            F.col("unexpected_count").alias("failed_rows"),
            pass_status(F.col("unexpected_count")).alias("status"),
        )
    )
    return Outcome.of_checks(audit_df, "failed_rows > 0", "check_name")
