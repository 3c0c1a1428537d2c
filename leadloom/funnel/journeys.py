"""Lead journeys: lead-to-opportunity stitching, stage events and funnel velocity.

A journey is a single row with at most three dates, so events, adjacent stages and durations are projections of
that row. No window, self-join or shuffle is needed after stitching.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import is_true
from leadloom.operators.asof import join_next_within

ENGAGEMENT_WINDOW_DAYS = 120
STALLED_AFTER_DAYS = 10
SLOW_CLOSE_AFTER_DAYS = 30

MATCH_COLUMNS = ("match_strategy", "match_confidence", "match_confidence_band")
DEAL_COLUMNS = (
    "opportunity_id",
    "engage_date",
    "close_date",
    "deal_stage",
    "close_value",
)
DEAL_CONTEXT_COLUMNS = (
    "sales_agent",
    "manager",
    "regional_office",
    "sector",
    "office_location",
    "product",
    "product_series",
)
DIMENSIONS = (
    "lead_id",
    "opportunity_id",
    "account",
    *DEAL_CONTEXT_COLUMNS,
    "utm_source",
    "utm_campaign",
    *MATCH_COLUMNS,
)


def stitch_leads(
    resolved_leads: DataFrame,
    opportunities: DataFrame,
    days: int = ENGAGEMENT_WINDOW_DAYS,
    carry: tuple[str, ...] = (),
    stored: bool = False,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Join each lead to its account's first opportunity engaged within `days`, keeping unmatched leads.

    `carry` lists extra opportunity columns to include. Set `stored` if `resolved_leads` is materialized: it is then
    read twice so that leads with a null account skip the shuffle. For `scope`, see `join_next_within`.
    """
    leads = resolved_leads.select(
        "lead_id",
        F.col("created_at").alias("lead_created_at"),
        "utm_source",
        "utm_campaign",
        "account",
        "match_type",
        *MATCH_COLUMNS,
        *scope,
    )
    deals = opportunities.select("account", *DEAL_COLUMNS, *carry, *scope)
    created_date = F.col("lead_created_at").cast("date")
    leads_to_join = leads.filter("account is not null") if stored else leads
    stitched = join_next_within(
        leads_to_join,
        deals,
        "account",
        created_date,
        "engage_date",
        days,
        "opportunity_id",
        scope,
    )
    if stored:
        stitched = stitched.unionByName(
            leads.filter("account is null"), allowMissingColumns=True
        )
    return stitched.withColumn(
        "days_to_engage", F.datediff("engage_date", created_date)
    )


def lead_journeys(
    resolved_leads: DataFrame,
    enriched_opportunities: DataFrame,
    stored: bool = False,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Stitch leads to opportunities, adding the deal context columns in the same join."""
    return stitch_leads(
        resolved_leads,
        enriched_opportunities,
        carry=(*DEAL_CONTEXT_COLUMNS, "is_open"),
        stored=stored,
        scope=scope,
    )


def drop_deal_context(journeys: DataFrame) -> DataFrame:
    """Drop the deal context columns, leaving the base `stitch_leads` output."""
    return journeys.drop(*DEAL_CONTEXT_COLUMNS, "is_open")


def build_stage_events(journeys: DataFrame) -> DataFrame:
    """Return one row per stage a lead reached, with the previous and next stages and the gap to each in days."""

    def build_event(stage: str, time_col: str) -> Column:
        event_ts = F.col(time_col).cast("timestamp_ntz")
        return F.when(
            event_ts.isNotNull(),
            F.struct(F.lit(stage).alias("stage"), event_ts.alias("at")),
        )

    timeline = journeys.withColumns(
        {
            "created": build_event("lead_created", "lead_created_at"),
            "engaged": build_event("opportunity_engaged", "engage_date"),
            "closed": build_event("opportunity_closed", "close_date"),
        }
    )
    stage_events = timeline.selectExpr(
        "*",
        """stack(3,
            1, null, created, coalesce(engaged, closed),
            2, created, engaged, closed,
            3, coalesce(engaged, created), closed, null
        ) as (stage_order, before, step, after)""",
    )
    return stage_events.filter("step is not null").selectExpr(
        *DIMENSIONS,
        "deal_stage",
        "close_value",
        "is_open",
        "stage_order",
        "step.stage as stage_event",
        "step.at as event_ts",
        "before.stage as prev_stage_event",
        "before.at as prev_event_ts",
        "after.stage as next_stage_event",
        "after.at as next_event_ts",
        "datediff(step.at, before.at) as days_since_prev_event",
        "datediff(after.at, step.at) as days_to_next_event",
    )


def velocity(journeys: DataFrame, today: date | Column) -> DataFrame:
    """Compute calendar days between each lead's stages, and flag deals that are stalled or were slow to close."""
    is_open = is_true(F.col("is_open"))
    days_to_close = F.datediff("close_date", "engage_date")
    stage_age_days = F.when(is_open, F.datediff(F.lit(today), "engage_date"))
    return journeys.select(
        *DIMENSIONS,
        F.col("deal_stage").alias("current_deal_stage"),
        "close_value",
        is_open.alias("is_open"),
        "lead_created_at",
        F.col("engage_date").cast("timestamp_ntz").alias("engaged_at"),
        F.col("close_date").cast("timestamp_ntz").alias("closed_at"),
        F.col("days_to_engage").alias("lead_to_engage_days"),
        days_to_close.alias("engage_to_close_days"),
        (F.col("days_to_engage") + days_to_close).alias("total_cycle_days"),
        stage_age_days.alias("current_stage_age_days"),
        is_true(stage_age_days > STALLED_AFTER_DAYS).alias("is_mid_funnel_stalled"),
        is_true(~is_open & (days_to_close > SLOW_CLOSE_AFTER_DAYS)).alias(
            "was_slow_closed"
        ),
    )
