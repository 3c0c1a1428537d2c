"""Building the warehouse models and updating their history tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.funnel.journeys import drop_deal_context
from leadloom.funnel.models import LAYERS, FunnelModels
from leadloom.operators.combine import union_all
from leadloom.plans.warehouse import Warehouse
from leadloom.session import run_concurrently

# Materialized models in build order. Models in a step depend only on earlier steps and are written concurrently.
BUILD_STEPS = (
    ("enriched_opportunities", "exact_account_matches"),
    ("resolved_lead_accounts",),
    (
        "fuzzy_account_matches",
        "lead_opportunity_stitch",
        "funnel_stage_events",
        "funnel_velocity",
    ),
    ("funnel_fact", "sales_team_rollup"),
    ("metric_contract_report", "executive_overview", "public_sector_overview"),
)


def build_models(
    warehouse: Warehouse, models: FunnelModels, layers: Collection[str] = tuple(LAYERS)
) -> DataFrame:
    """Expose staging as views, overwrite the tables of the other `layers`, and return each model's row count.

    Unselected layers are read from their existing tables. Name matching and lead stitching run once for all
    dependent models. Afterwards `models` reads from the stored tables.
    """
    selected_models = {name: layer for layer in layers for name in LAYERS[layer]}

    def build_model(name: str) -> None:
        table = warehouse.models[name]
        if name in selected_models:
            models.use_stored(name, table.write(models.by_name(name)))
        elif table.exists():
            setattr(models, name, table.read())

    for step in BUILD_STEPS:
        if "intermediate" in layers and "resolved_lead_accounts" in step:
            models.keep("name_matches")
        if "intermediate" in layers and "lead_opportunity_stitch" in step:
            models.lead_opportunity_stitch = drop_deal_context(
                models.keep("lead_journeys").lead_journeys
            )
        run_concurrently(warehouse.spark, build_model, step)
    for name in selected_models:
        models.by_name(name).createOrReplaceTempView(name)
    warehouse.publish("bronze", *layers)
    return union_all(
        models.by_name(name).select(
            F.lit(name).alias("model_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name, layer in selected_models.items()
    )


def snapshot_opportunities(
    warehouse: Warehouse, enriched: DataFrame, as_of: date
) -> None:
    warehouse.opportunity_history.apply(
        enriched.drop("sales_price", "employees"), as_of
    )


def snapshot_resolutions(
    warehouse: Warehouse, resolved: DataFrame, as_of: date
) -> None:
    warehouse.resolution_history.apply(resolved, as_of)


def update_histories(warehouse: Warehouse, models: FunnelModels) -> None:
    """Merge today's opportunities and lead matches into their history tables."""
    snapshot_tasks = [
        partial(snapshot_opportunities, warehouse, models.enriched_opportunities),
        partial(snapshot_resolutions, warehouse, models.resolved_lead_accounts),
    ]
    run_concurrently(warehouse.spark, lambda task: task(models.today), snapshot_tasks)
    warehouse.publish("history")
