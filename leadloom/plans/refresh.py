"""Refresh job for SQL and BI users: load, build and snapshot the warehouse, then publish it to the catalog."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.combine import union_all
from leadloom.plans.bronze import load_crm, load_leads
from leadloom.plans.build import build_models, update_histories
from leadloom.plans.warehouse import Schemas, Warehouse
from leadloom.session import checkpoint
from leadloom.sources.catalog import quote_identifier


def refresh_warehouse(
    warehouse: Warehouse,
    crm_folder: str,
    lead_folder: str,
    now: datetime,
    schemas: Schemas = Schemas(),
) -> DataFrame:
    """Run all refresh steps and return the post-refresh `describe_names` output with a `run_date` column.

    CRM tables and models are overwritten, while leads, history versions and audit rows accumulate. Rerun the job
    to resume an interrupted run.
    """
    warehouse.use_schemas(schemas)
    load_crm(warehouse, crm_folder, now)
    load_leads(warehouse, lead_folder, now)
    models = warehouse.from_bronze(now.date())
    build_models(warehouse, models)
    update_histories(warehouse, models)
    summary_df = describe_names(warehouse.spark, warehouse.publish())
    return checkpoint(summary_df.select(F.lit(now.date()).alias("run_date"), "*"))


def describe_names(
    spark: SparkSession, identifiers: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the type (table or view) and SQL row count of each (schema, name) identifier."""

    def describe_table(schema: str, name: str) -> DataFrame:
        table_type = (
            "view"
            if spark.catalog.getTable(quote_identifier(schema, name)).tableType
            == "VIEW"
            else "table"
        )
        columns = (
            "? as schema_name, ? as table_name, ? as table_type, count(*) as row_count"
        )
        return spark.sql(
            f"select {columns} from {quote_identifier(schema, name)}",
            [schema, name, table_type],
        )

    return union_all(describe_table(*identifier) for identifier in identifiers)
