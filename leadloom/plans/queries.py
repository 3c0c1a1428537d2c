"""Predefined warehouse jobs over a folder of raw Parquet tables. Each builds in the shared scratch folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.clock import REPORTING_DATE
from leadloom.funnel.models import FunnelModels, RawTables
from leadloom.funnel.movements import compute_stage_movements
from leadloom.funnel.point_in_time import build_funnel_snapshots
from leadloom.plans import backfill, bronze, build
from leadloom.plans.warehouse import Warehouse
from leadloom.quality.profiles import profile_values
from leadloom.session import run_concurrently, new_scratch_path
from leadloom.sources.feeds import read_table

EARLIER_SNAPSHOTS = [REPORTING_DATE - timedelta(weeks=weeks) for weeks in (3, 2, 1)]


def bronze_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sanitised Bronze datasets and profile the written files."""
    return profile_values(
        bronze.export_bronze(
            RawTables(spark, folder), new_scratch_path(spark, "export")
        )
    )


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models by layer and return each model's row count."""
    return build.build_models(
        _create_scratch_warehouse(spark), FunnelModels.from_folder(spark, folder)
    )


def opportunity_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 opportunity history from the weekly extracts, including deletions and reinsertions."""
    extracts = read_table(spark, folder, "crm_opportunity_extracts")
    return backfill.replay_opportunities(
        _create_scratch_warehouse(spark),
        FunnelModels.from_folder(spark, folder),
        extracts,
    )


def deal_stage_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stage entries, exits and transitions of deals and their value between consecutive weekly extracts."""
    warehouse = _create_scratch_warehouse(spark)
    extracts = read_table(spark, folder, "crm_opportunity_extracts")
    history = backfill.replay_opportunities(
        warehouse, FunnelModels.from_folder(spark, folder), extracts
    )
    return compute_stage_movements(history, warehouse.opportunity_history.dates())


def lead_resolution_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each lead's account match from weekly snapshots."""
    models = FunnelModels.from_folder(spark, folder)
    return backfill.replay_resolutions(
        _create_scratch_warehouse(spark), models, EARLIER_SNAPSHOTS
    )


def point_in_time_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each office's monthly metrics as of every weekly snapshot, including leads added and removed."""
    backfill_jobs = (lead_resolution_snapshot, opportunity_history_snapshot)
    histories = run_concurrently(spark, lambda job: job(spark, folder), backfill_jobs)
    return build_funnel_snapshots(*histories, [*EARLIER_SNAPSHOTS, REPORTING_DATE])


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
