"""Staging models that cast and clean the raw feeds. All are projections and filters, so none shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.parsing import date_sql, int_sql, number_sql, parse_moment
from leadloom.functions.text import empty_to_null, pseudonymize

# SQL column expressions for the CRM models, shared by the DataFrames and the published views.
ACCOUNTS = (
    "account",
    "lower(trim(sector)) as sector",
    f"{int_sql('year_established')} as year_established",
    f"{number_sql('revenue')} as revenue_musd",
    f"{int_sql('employees')} as employees",
    "office_location",
    "nullif(trim(subsidiary_of), '') as subsidiary_of",
)
PRODUCTS = ("product", "series", f"{number_sql('sales_price')} as sales_price")
SALES_TEAMS = ("sales_agent", "manager", "regional_office")
OPPORTUNITIES = (
    "opportunity_id",
    "sales_agent",
    "replace(product, 'GTXPro', 'GTX Pro') as product",
    "nullif(trim(account), '') as account",
    "deal_stage",
    f"{date_sql('engage_date')} as engage_date",
    f"{date_sql('close_date')} as close_date",
    f"{number_sql('close_value')} as close_value",
)


def stage_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(*ACCOUNTS)


def stage_products(products: DataFrame) -> DataFrame:
    return products.selectExpr(*PRODUCTS)


def stage_sales_teams(sales_teams: DataFrame) -> DataFrame:
    return sales_teams.selectExpr(*SALES_TEAMS)


def stage_opportunities(opportunities: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast the opportunity columns and fix the one product name the CRM misspells, keeping `passthrough_cols`."""
    return opportunities.selectExpr(*OPPORTUNITIES, *passthrough_cols)


def stage_leads(events: DataFrame) -> DataFrame:
    """Keep events with an id and a valid timestamp, hash emails, and fill missing company names from the email domain.

    Also works on streaming DataFrames. Events are not deduplicated.
    """
    email_domain = F.regexp_extract("email", "@([^.]*)", 1)
    # Exploding a one-element array blocks predicate pushdown, so the timestamp is parsed only once.
    created_at = F.explode(F.array(parse_moment("created_at")))
    return events.select(
        "lead_id",
        F.coalesce(empty_to_null("company_name"), empty_to_null(email_domain)).alias(
            "company_name"
        ),
        pseudonymize("email").alias("email_hash"),
        "utm_source",
        "utm_campaign",
        "country",
        created_at.alias("created_at"),
        "ingested_at",
    ).filter("lead_id != '' and created_at is not null")


def pseudonymize_sales_teams(sales_teams: DataFrame) -> DataFrame:
    """Replace people's names with deterministic hashes so that the table can be shared."""
    return sales_teams.select(
        pseudonymize("sales_agent").alias("sales_agent_hash"),
        pseudonymize("manager").alias("manager_hash"),
        "regional_office",
    )
