"""Enrich opportunities with the account, product and sales team dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match, is_true

# CRM deal stages ranked by funnel position; any other stage ranks 0.
STAGE_RANKS = {"Prospecting": 1, "Engaging": 2, "Won": 3, "Lost": 3}
DEAL_STAGES = tuple(STAGE_RANKS)
CLOSED_STAGES = ("Won", "Lost")


def deal_stage_rank(stage: Column) -> Column:
    return first_match(((stage == name, rank) for name, rank in STAGE_RANKS.items()), 0)


def enrich_opportunities(
    opportunities: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    sales_teams: DataFrame,
    *passthrough_cols: str
) -> DataFrame:
    """Return one row per staged opportunity with `passthrough_cols` and its dimension attributes (null if unmatched).

    The joins have no hints: Spark broadcasts a dimension only when it is small enough, and otherwise
    splits partitions that are skewed by a hot account, product or agent key.
    """
    stage = F.col("deal_stage")
    return (
        opportunities.join(accounts, "account", "left")
        .join(products, "product", "left")
        .join(sales_teams, "sales_agent", "left")
        .select(
            "opportunity_id",
            "sales_agent",
            "manager",
            "regional_office",
            "product",
            F.col("series").alias("product_series"),
            "sales_price",
            "account",
            "sector",
            "office_location",
            "employees",
            "deal_stage",
            deal_stage_rank(stage).alias("deal_stage_rank"),
            "engage_date",
            "close_date",
            "close_value",
            (~is_true(stage.isin(*CLOSED_STAGES))).alias("is_open"),
            F.datediff("close_date", "engage_date").alias("cycle_days"),
            *passthrough_cols,
        )
    )
