"""Loading landed files into the Bronze layer, and exporting it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import null_to_empty
from leadloom.functions.times import timestamp_lit
from leadloom.funnel.models import LEADS_TABLE
from leadloom.funnel.staging import pseudonymize_sales_teams, stage_leads
from leadloom.operators.combine import union_all
from leadloom.operators.key_filter import bloom_split, bloom_anti_join
from leadloom.outcome import Outcome
from leadloom.plans.warehouse import Warehouse
from leadloom.quality.freshness import check_load_freshness
from leadloom.session import checkpoint, materialize, run_concurrently
from leadloom.sources import files
from leadloom.sources.feeds import ParseErrorCounter, read_crm_export, read_lead_lines
from leadloom.sources.reports import new_version_name, write_report
from leadloom.sources.tables import AppendedTable

LEAD_KEY = ["lead_id", "created_at", "campaign_key"]
# Maps each Bronze table to its exported dataset name.
DATASETS = {
    "crm_accounts": "accounts",
    "crm_products": "products",
    "crm_sales_teams": "sales_teams_sanitized",
    "crm_opportunities": "opportunities",
    LEADS_TABLE: "marketing_leads",
}


def build_audit_row(
    source: str, written: DataFrame, now: datetime, details: str
) -> DataFrame:
    """Build the audit row for a completed load, counting the rows that were written."""
    return written.select(
        F.lit(source).alias("source_name"),
        timestamp_lit(now).alias("loaded_at"),
        F.count("*").alias("row_count"),
        F.lit("success").alias("status"),
        F.lit(details).alias("details"),
    )


def load_crm(warehouse: Warehouse, source_folder: str, now: datetime) -> DataFrame:
    """Overwrite the four CRM tables from their CSV exports and return the audit rows.

    All headers are validated before any table is written.
    """
    spark = warehouse.spark
    names = list(warehouse.crm)
    exports = dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: read_crm_export(spark, source_folder, name), names
            ),
        )
    )

    def load_table(name: str) -> DataFrame:
        return build_audit_row(
            name,
            warehouse.crm[name].write(exports[name]),
            now,
            f"Read {source_folder}/{name}.csv",
        )

    audit = warehouse.ingestion_audit
    audit_rows = audit.write(
        union_all(run_concurrently(spark, load_table, names)), audit.next_number() | 1
    )
    warehouse.publish("bronze", "observability")
    return audit_rows


def with_campaign_key(leads: DataFrame) -> DataFrame:
    return leads.withColumn("campaign_key", null_to_empty("utm_campaign"))


def stage_landed_leads(lines: DataFrame) -> tuple[DataFrame, str]:
    """Parse landed lead lines once; return the materialized valid events and a text summary of the line counts."""
    error_counter = ParseErrorCounter(lines)
    return materialize(stage_leads(error_counter.lines)), error_counter.describe()


def filter_new_leads(leads: DataFrame, table: AppendedTable) -> DataFrame:
    """Return events whose id, creation time and campaign are not yet in `table`, which is scanned but not shuffled."""
    if not table.exists():
        return leads
    return bloom_anti_join(
        with_campaign_key(leads), with_campaign_key(table.read()), LEAD_KEY
    ).select(*leads.columns)


def prefilter_new_leads(leads: DataFrame, table: AppendedTable) -> DataFrame:
    """Return the `filter_new_leads` rows plus a few false positives, shuffling only keys. `leads` is computed once.

    A full re-read of the landing folder yields mostly existing events, so this avoids shuffling their wide rows.
    """
    if not table.exists():
        return leads
    incoming = with_campaign_key(materialize(leads, compact=True))
    existing_keys, _ = bloom_split(
        with_campaign_key(table.read()).select(*LEAD_KEY), incoming, LEAD_KEY
    )
    flagged_keys = incoming.select(*LEAD_KEY, F.lit(True).alias("new")).union(
        existing_keys.withColumn("new", F.lit(False))
    )
    new_keys = (
        flagged_keys.groupBy(*LEAD_KEY).agg(F.every("new").alias("new")).filter("new")
    )
    return bloom_split(incoming, new_keys, LEAD_KEY)[0].select(*leads.columns)


def load_leads(warehouse: Warehouse, landing_folder: str, now: datetime) -> DataFrame:
    """Append new landed lead events to Bronze, cleaned and with hashed emails; return the audit row.

    Duplicates within a run are kept. Each run commits atomically, so an interrupted run is safe to retry.
    Even write numbers in the audit table are reserved for these runs, one each. A missing number means a run was
    interrupted before writing its audit row; the next run then backfills that row first.
    """
    leads = warehouse.leads
    audit = warehouse.ingestion_audit
    run_id = leads.next_number()
    if run_id > 1 and not audit.folders(2 * (run_id - 1)):
        audit.write(
            build_audit_row(
                LEADS_TABLE,
                leads.read_writes([run_id - 1]),
                now,
                f"Stored by run {run_id - 1}",
            ),
            2 * (run_id - 1),
        )
    error_counter = ParseErrorCounter(read_lead_lines(warehouse.spark, landing_folder))
    staged = prefilter_new_leads(stage_leads(error_counter.lines), leads)
    written = leads.write(
        filter_new_leads(staged, leads).withColumn("load_run", F.lit(run_id)), run_id
    )
    audit_row = audit.write(
        build_audit_row(
            LEADS_TABLE,
            written,
            now,
            f"Read {landing_folder}: {error_counter.describe()}",
        ),
        2 * run_id,
    )
    warehouse.publish("bronze", "observability")
    return audit_row


def export_bronze(bronze: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Export Bronze as Parquet datasets with sales team names and all emails hashed, and return them as written.

    Each export is a new `<folder>/<version>` with one plain Parquet folder per dataset. All five datasets replace
    the previous export atomically when `summary.json` is updated to point to the new folders.
    """
    tables = {name: bronze[name] for name in DATASETS}
    tables["crm_sales_teams"] = pseudonymize_sales_teams(tables["crm_sales_teams"])
    tables["crm_opportunities"] = tables["crm_opportunities"].withColumn(
        "currency_iso", F.lit("USD")
    )
    tables[LEADS_TABLE] = tables[LEADS_TABLE].drop("load_run")
    spark = tables[LEADS_TABLE].sparkSession
    version_path = f"{files.qualify_path(spark, folder)}/{new_version_name()}"
    paths = {dataset: f"{version_path}/{dataset}" for dataset in DATASETS.values()}
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(
            paths[DATASETS[name]], compression="zstd"
        ),
        DATASETS,
    )
    write_report(spark, folder, {"datasets": paths})
    return {
        dataset: spark.read.schema(tables[name].schema).parquet(paths[dataset])
        for name, dataset in DATASETS.items()
    }


def run_hourly(
    warehouse: Warehouse,
    crm_folder: str,
    lead_folder: str,
    export_folder: str,
    now: datetime,
) -> Outcome:
    """Load CRM files and new leads, export Bronze once both have succeeded, then check freshness."""
    audit_rows = load_crm(warehouse, crm_folder, now).unionByName(
        load_leads(warehouse, lead_folder, now)
    )
    datasets = export_bronze(warehouse.bronze(), export_folder)
    export_counts = union_all(
        datasets[dataset].select(
            F.lit(source).alias("source_name"), F.count("*").alias("exported_rows")
        )
        for source, dataset in DATASETS.items()
    )
    freshness = check_load_freshness(warehouse.ingestion_audit.read(), now)
    summary = (
        audit_rows.join(export_counts, "source_name")
        .join(freshness.rows, "source_name")
        .selectExpr(
            "loaded_at as run_at",
            "source_name",
            "row_count as loaded_rows",
            "exported_rows",
            "status",
            "verdict as freshness",
        )
    )
    return Outcome(
        checkpoint(summary), freshness.ok, freshness.status, freshness.message
    )
