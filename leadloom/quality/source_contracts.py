"""Data contract checks for the raw feeds, using the same parsers as staging."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.parsing import parse_date, parse_int, parse_moment, parse_number
from leadloom.functions.text import empty_to_null
from leadloom.funnel.opportunities import DEAL_STAGES
from leadloom.operators.combine import aggregate_to_rows, union_all
from leadloom.quality.column_tests import pass_status
from leadloom.sources.schemas import CRM_COLUMNS, require_columns

KEY_RULE = "key_present"


def _parse_deal_stage(column: str) -> Column:
    return F.when(F.col(column).isin(*DEAL_STAGES), F.col(column))


# (column, rule name, parser) tuples per table. Each parser returns null for an invalid value.
CELL_RULES = {
    "crm_accounts": [
        ("account", KEY_RULE, empty_to_null),
        ("year_established", "number_casts", parse_int),
        ("revenue", "number_casts", parse_number),
        ("employees", "number_casts", parse_int),
    ],
    "crm_products": [
        ("product", KEY_RULE, empty_to_null),
        ("sales_price", "number_casts", parse_number),
    ],
    "crm_sales_teams": [("sales_agent", KEY_RULE, empty_to_null)],
    "crm_opportunities": [
        ("opportunity_id", KEY_RULE, empty_to_null),
        ("deal_stage", "stage_allowed", _parse_deal_stage),
        ("engage_date", "date_parses", parse_date),
        ("close_date", "date_parses", parse_date),
        ("close_value", "number_casts", parse_number),
    ],
    "lead_events": [
        ("lead_id", KEY_RULE, empty_to_null),
        ("created_at", "date_parses", parse_moment),
    ],
}
REQUIRED_COLUMNS = {
    **CRM_COLUMNS,
    "lead_events": (
        "lead_id",
        "company_name",
        "email",
        "utm_source",
        "utm_campaign",
        "country",
        "created_at",
    ),
}


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the raw tables with inferred schemas, since an explicit schema would hide missing columns."""
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in CELL_RULES}


def count_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per rule in one scan per source. Missing columns raise; invalid values are only counted."""
    for name, required in REQUIRED_COLUMNS.items():
        require_columns(name, sources[name].columns, required)
    reports = []
    for name, rules in CELL_RULES.items():
        rows = []
        for column, rule, parse in rules:
            should_check = F.lit(True) if rule == KEY_RULE else F.col(column) != ""
            rows.append(
                {
                    "table_name": name,
                    "column_name": column,
                    "rule_name": rule,
                    "checked_rows": F.count_if(should_check),
                    "failed_rows": F.count_if(should_check & parse(column).isNull()),
                }
            )
        reports.append(aggregate_to_rows(sources[name], rows))
    return union_all(reports).withColumn("status", pass_status(F.col("failed_rows")))
