"""Reconcile won revenue between the CRM and the funnel, which counts a deal once per linked lead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.funnel.journeys import ENGAGEMENT_WINDOW_DAYS
from leadloom.funnel.marts import UNKNOWN_OFFICE
from leadloom.operators.asof import join_next_within
from leadloom.operators.combine import lookup


def link_won_deals(
    opportunities: DataFrame, fact: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each won deal with its `linked_leads` count and a `link_status` that gives the reason if it has none.

    A forward as-of join from the start of the deal's engagement window to the account's next lead checks whether
    any lead was eligible. This avoids a many-to-many join on accounts with many leads and deals.
    """
    lead_counts = (
        fact.filter("opportunity_id is not null")
        .groupBy("opportunity_id")
        .agg(F.count("*").alias("linked_leads"))
    )
    lead_dates = fact.select(
        "account", F.col("lead_created_at").cast("date").alias("lead_day")
    )
    won_deals = (
        opportunities.filter("deal_stage = 'Won'")
        .join(lead_counts, "opportunity_id", "left")
        .fillna(0, ["linked_leads"])
    )
    with_account_flag = lookup(
        won_deals,
        accounts.select("account", F.lit(True).alias("known")).distinct(),
        ["account"],
    )
    window_start = F.col("engage_date") - ENGAGEMENT_WINDOW_DAYS
    with_next_lead = join_next_within(
        with_account_flag,
        lead_dates,
        "account",
        window_start,
        "lead_day",
        ENGAGEMENT_WINDOW_DAYS,
        "lead_day",
    )
    status_rules = [
        (F.col("linked_leads") > 1, "several_leads"),
        (F.col("linked_leads") == 1, "one_lead"),
        (F.isnull("known"), "unknown_account"),
        (F.isnull("engage_date"), "no_engage_date"),
        (F.isnotnull("lead_day"), "other_deal_first"),
    ]
    status = first_match(status_rules, "no_lead_in_window")
    return with_next_lead.select(
        *opportunities.columns, "linked_leads", status.alias("link_status")
    )


def reconcile_revenue(won_deals: DataFrame) -> DataFrame:
    """Sum won value by office, close month and link status, both once per deal (CRM) and once per lead (funnel)."""
    close_value = F.coalesce("close_value", F.lit(0.0))
    return won_deals.groupBy(
        F.coalesce("regional_office", F.lit(UNKNOWN_OFFICE)).alias("regional_office"),
        F.trunc("close_date", "month").alias("close_month"),
        "link_status",
    ).agg(
        F.count("*").alias("deals"),
        F.sum("linked_leads").alias("linked_leads"),
        F.sum(close_value).alias("crm_value"),
        F.sum(close_value * F.col("linked_leads")).alias("funnel_value"),
    )
