"""CLI commands that load and build the warehouse."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from leadloom.funnel.models import LAYERS
from leadloom.outcome import Outcome
from leadloom.plans import bronze
from leadloom.plans.build import build_models, update_histories
from leadloom.plans.daily import run_daily
from leadloom.plans.refresh import describe_names, refresh_warehouse
from leadloom.plans.warehouse import Schemas, Warehouse
from leadloom.quality.profiles import profile_values


def load_crm(spark: SparkSession, crm: str, warehouse: str, now: datetime) -> Outcome:
    """Overwrite the Bronze CRM tables from their CSV exports."""
    return Outcome(bronze.load_crm(Warehouse(spark, warehouse), crm, now))


def load_leads(
    spark: SparkSession, leads: str, warehouse: str, now: datetime
) -> Outcome:
    """Append lead events from the landing folder that are not already in Bronze."""
    return Outcome(bronze.load_leads(Warehouse(spark, warehouse), leads, now))


def export_bronze(spark: SparkSession, warehouse: str, export: str) -> Outcome:
    """Export Bronze as Parquet without plaintext team names or emails."""
    return Outcome(
        profile_values(
            bronze.export_bronze(Warehouse(spark, warehouse).bronze(), export)
        )
    )


def hourly(
    spark: SparkSession,
    crm: str,
    leads: str,
    warehouse: str,
    export: str,
    now: datetime,
) -> Outcome:
    """Load CRM files and new leads, export Bronze and check freshness."""
    return bronze.run_hourly(Warehouse(spark, warehouse), crm, leads, export, now)


def build(
    spark: SparkSession,
    warehouse: str,
    now: datetime,
    layers: Sequence[str] = tuple(LAYERS),
) -> Outcome:
    """Build the models in the selected layers from Bronze."""
    target = Warehouse(spark, warehouse)
    return Outcome(build_models(target, target.from_bronze(now.date()), layers))


def snapshot(
    spark: SparkSession, warehouse: str, now: datetime, buckets: int | None = None
) -> Outcome:
    """Merge the built opportunities and lead matches into their history tables."""
    target = Warehouse(spark, warehouse, buckets)
    update_histories(target, target.as_built(now.date()))
    return Outcome(None)


def daily(
    spark: SparkSession,
    crm: str,
    leads: str,
    warehouse: str,
    export: str,
    report: str,
    now: datetime,
) -> Outcome:
    """Load, build, snapshot and validate the warehouse, then evaluate the release gate."""
    return run_daily(Warehouse(spark, warehouse), crm, leads, export, report, now)


def _schemas(warehouse: Warehouse, overrides: Sequence[str]) -> Schemas:
    return replace(
        warehouse.schemas() or Schemas(),
        **dict(pair.split("=", 1) for pair in overrides)
    )


def refresh(
    spark: SparkSession,
    crm: str,
    leads: str,
    warehouse: str,
    now: datetime,
    schemas: Sequence[str] = (),
) -> Outcome:
    """Load, build and snapshot the warehouse, then register all tables and views in the catalog."""
    target = Warehouse(spark, warehouse)
    return Outcome(
        refresh_warehouse(target, crm, leads, now, _schemas(target, schemas))
    )


def publish(
    spark: SparkSession, warehouse: str, schemas: Sequence[str] = ()
) -> Outcome:
    """Register the stored datasets in the catalog. Subsequent jobs keep the catalog entries up to date."""
    target = Warehouse(spark, warehouse)
    target.use_schemas(_schemas(target, schemas))
    published_names = target.publish()
    return Outcome(describe_names(spark, published_names) if published_names else None)


def sql(spark: SparkSession, warehouse: str, statement: str) -> Outcome:
    """Run SQL against a published warehouse, re-registering its tables in case the catalog is session-scoped."""
    Warehouse(spark, warehouse).publish()
    return Outcome(spark.sql(statement))


JOBS = (
    load_crm,
    load_leads,
    export_bronze,
    hourly,
    build,
    snapshot,
    daily,
    refresh,
    publish,
    sql,
)
