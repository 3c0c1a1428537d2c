"""Business rule checks that report violations by record key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import all_matches, is_true
from leadloom.funnel.marts import UNKNOWN_OFFICE
from leadloom.funnel.matching import confidence_band
from leadloom.funnel.models import FunnelModels
from leadloom.operators.combine import union_all
from leadloom.outcome import Outcome
from leadloom.quality.expectations import CLOSED_AFTER_ENGAGED, VALUE_IN_BOUNDS
from leadloom.session import checkpoint


def evaluate_rules(df: DataFrame, key: str, **violations: Column) -> DataFrame:
    """Return one row per record and rule whose violation condition is true, computed in a single scan."""
    violated_rules = all_matches(
        (condition, name) for name, condition in violations.items()
    )
    return df.select(
        F.explode(violated_rules).alias("rule_name"), F.col(key).alias("record_key")
    )


def find_violations(models: FunnelModels) -> DataFrame:
    """Evaluate the nine business rules on a built warehouse."""

    def is_invalid_ratio(name: str) -> Column:
        return ~is_true(F.col(name).between(0, 1))

    office_leakage = (
        models.funnel_fact.fillna(UNKNOWN_OFFICE, ["regional_office"])
        .groupBy("regional_office")
        .agg(F.avg(F.col("is_leakage_point").cast("int")).alias("leakage_ratio"))
    )
    office_violations = union_all(
        [
            evaluate_rules(
                models.executive_overview,
                "regional_office",
                executive_win_rate=is_invalid_ratio("win_rate"),
            ),
            evaluate_rules(
                models.public_sector_overview,
                "regional_office",
                public_sector_win_rate=is_invalid_ratio("win_rate"),
            ),
            evaluate_rules(
                office_leakage,
                "regional_office",
                office_leakage_ratio=is_invalid_ratio("leakage_ratio"),
            ),
        ]
    )
    record_violations = [
        evaluate_rules(
            models.enriched_opportunities,
            "opportunity_id",
            close_before_engage=~F.expr(CLOSED_AFTER_ENGAGED),
            deal_value_bounds=~F.expr(VALUE_IN_BOUNDS),
            terminal_without_close_date=F.expr(
                "deal_stage in ('Won', 'Lost') and close_date is null"
            ),
        ),
        evaluate_rules(
            models.funnel_velocity,
            "lead_id",
            negative_velocity=F.least(
                "lead_to_engage_days", "engage_to_close_days", "total_cycle_days"
            )
            < 0,
        ),
        evaluate_rules(
            models.lead_opportunity_stitch,
            "lead_id",
            negative_days_to_engage=F.col("days_to_engage") < 0,
        ),
        evaluate_rules(
            models.resolved_lead_accounts,
            "lead_id",
            confidence_band_mismatch=F.col("match_confidence_band")
            != confidence_band(F.col("match_confidence")),
        ),
    ]
    return union_all([*record_violations, office_violations.distinct()])


def run_rules(models: FunnelModels) -> Outcome:
    """Evaluate the business rules and return an outcome listing any that failed."""
    violations = checkpoint(find_violations(models))
    return Outcome.of_failures(
        violations, violations.agg(F.sort_array(F.collect_set("rule_name"))).first()[0]
    )
