"""Named warehouse models and their dependency graph, starting from the Bronze tables."""

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadloom.clock import REPORTING_DATE
from leadloom.funnel import journeys, marts, matching, metrics, staging
from leadloom.funnel.opportunities import enrich_opportunities
from leadloom.session import materialize
from leadloom.sources.feeds import read_table

LEADS_TABLE = "marketing_leads"

# View definition for each staging model: its Bronze source table and column expressions.
STAGING_VIEWS = {
    "staged_accounts": ("crm_accounts", staging.ACCOUNTS),
    "staged_products": ("crm_products", staging.PRODUCTS),
    "staged_sales_teams": ("crm_sales_teams", staging.SALES_TEAMS),
    "staged_opportunities": ("crm_opportunities", staging.OPPORTUNITIES),
    "staged_leads": (LEADS_TABLE, ("* except (load_run)",)),
}
# Models by layer, in dependency order.
LAYERS = {
    "staging": tuple(STAGING_VIEWS),
    "intermediate": (
        "enriched_opportunities",
        "exact_account_matches",
        "resolved_lead_accounts",
        "fuzzy_account_matches",
        "lead_opportunity_stitch",
        "funnel_stage_events",
        "funnel_velocity",
    ),
    "marts": (
        "funnel_fact",
        "sales_team_rollup",
        "metric_contract_report",
        "executive_overview",
        "public_sector_overview",
    ),
}


class RawTables(dict[str, DataFrame]):
    """Bronze tables loaded on first access from a folder of raw Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark, self.folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        table = (
            staging.stage_leads(self["lead_events"])
            if name == LEADS_TABLE
            else read_table(self.spark, self.folder, name)
        )
        return self.setdefault(name, table)


@dataclass
class FunnelModels:
    """All models as lazy DataFrames built from `bronze`, which holds the four CRM tables and the cleaned leads.

    Assigning a persisted DataFrame to a model makes downstream models read from it.
    """

    bronze: dict[str, DataFrame]
    today: date
    _stored: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of_date: date = REPORTING_DATE
    ) -> "FunnelModels":
        return cls(RawTables(spark, folder), as_of_date)

    def by_name(self, name: str) -> DataFrame:
        return getattr(self, name)

    def layer(self, layer: str) -> dict[str, DataFrame]:
        return {name: self.by_name(name) for name in LAYERS[layer]}

    def keep(self, *names: str) -> "FunnelModels":
        """Materialize the given models so that downstream models do not recompute them."""
        for name in names:
            setattr(self, name, materialize(self.by_name(name), compact=True))
        return self

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Replace a model with a copy just persisted from this instance, so match models can reuse each other's output."""
        setattr(self, name, df)
        self._stored[name] = df

    @cached_property
    def staged_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.bronze["crm_accounts"])

    @cached_property
    def staged_products(self) -> DataFrame:
        return staging.stage_products(self.bronze["crm_products"])

    @cached_property
    def staged_sales_teams(self) -> DataFrame:
        return staging.stage_sales_teams(self.bronze["crm_sales_teams"])

    @cached_property
    def staged_opportunities(self) -> DataFrame:
        return staging.stage_opportunities(self.bronze["crm_opportunities"])

    @cached_property
    def staged_leads(self) -> DataFrame:
        return self.bronze[LEADS_TABLE].drop("load_run")

    @cached_property
    def enriched_opportunities(self) -> DataFrame:
        return self.enrich(self.staged_opportunities)

    @cached_property
    def exact_account_matches(self) -> DataFrame:
        return matching.match_exactly(self.staged_leads, self.staged_accounts)

    @cached_property
    def name_matches(self) -> DataFrame:
        return matching.match_names(
            self.staged_leads, matching.index_accounts(self.staged_accounts)
        )

    @cached_property
    def resolved_lead_accounts(self) -> DataFrame:
        return matching.resolve_leads(
            self.staged_leads,
            self.name_matches,
            self._stored.get("exact_account_matches"),
        )

    @cached_property
    def fuzzy_account_matches(self) -> DataFrame:
        exact_matches, resolved_matches = map(
            self._stored.get, ("exact_account_matches", "resolved_lead_accounts")
        )
        return matching.match_fuzzily(
            self.staged_leads, self.name_matches, exact_matches, resolved_matches
        )

    @cached_property
    def lead_opportunity_stitch(self) -> DataFrame:
        return journeys.stitch_leads(
            self.resolved_lead_accounts, self.staged_opportunities
        )

    @cached_property
    def lead_journeys(self) -> DataFrame:
        is_stored = "resolved_lead_accounts" in self._stored
        return journeys.lead_journeys(
            self.resolved_lead_accounts, self.enriched_opportunities, is_stored
        )

    @cached_property
    def funnel_stage_events(self) -> DataFrame:
        return journeys.build_stage_events(self.lead_journeys)

    @cached_property
    def funnel_velocity(self) -> DataFrame:
        return journeys.velocity(self.lead_journeys, self.today)

    @cached_property
    def funnel_fact(self) -> DataFrame:
        return marts.classify_leakage(self.funnel_velocity)

    @cached_property
    def sales_team_rollup(self) -> DataFrame:
        return marts.roll_up_sales_teams(self.enriched_opportunities)

    @cached_property
    def metric_contract_report(self) -> DataFrame:
        return metrics.build_metric_contracts(self.funnel_fact)

    @cached_property
    def executive_overview(self) -> DataFrame:
        return marts.build_office_month_overview(self.funnel_fact)

    @cached_property
    def public_sector_overview(self) -> DataFrame:
        return marts.build_office_month_overview(
            self.funnel_fact.filter(marts.is_public_sector())
        )

    def enrich(self, opportunities: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Join any staged opportunities export to the staged dimensions, preserving `passthrough_cols`."""
        dimensions = (
            self.staged_accounts,
            self.staged_products,
            self.staged_sales_teams,
        )
        return enrich_opportunities(opportunities, *dimensions, *passthrough_cols)
