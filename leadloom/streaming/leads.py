"""Streaming jobs over raw lead events. Events are never dropped for arriving late."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.functions.text import normalize_name
from leadloom.funnel.matching import (
    index_accounts,
    match_names,
    resolve_leads,
    select_best_match,
)
from leadloom.funnel.models import LEADS_TABLE
from leadloom.funnel.staging import stage_leads
from leadloom.operators.key_filter import bloom_anti_join
from leadloom.operators.ranking import asc_nulls_last, first_per_key
from leadloom.plans.bronze import (
    LEAD_KEY,
    build_audit_row,
    stage_landed_leads,
    with_campaign_key,
)
from leadloom.session import materialize
from leadloom.sources.tables import AppendedTable, StreamTable
from leadloom.streaming import sinks
from leadloom.streaming.bursts import BurstTable


def lead_table(spark: SparkSession, path: str) -> StreamTable:
    """Return a table of lead events partitioned by creation date."""
    return StreamTable(spark, path, partition=F.col("created_at").cast("date"))


def ingest_leads(
    events_df: DataFrame,
    bronze_table: StreamTable,
    audit_table: AppendedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Write the first delivery of each lead event to a `lead_table`, with one audit row per batch.

    Events are deduplicated against the table itself, so duplicates are dropped however late they arrive. Each batch
    reads only the partitions for its events' creation dates and shuffles only the keys that may match.
    """
    dedup_order = asc_nulls_last(
        "ingested_at",
        "company_name",
        "email_hash",
        "utm_source",
        "utm_campaign",
        "country",
    )

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        staged_df, count_summary = stage_landed_leads(raw_df)
        batch_df = with_campaign_key(staged_df)
        partition_sizes = bronze_table.partitions_of(batch_df)
        if bronze_table.exists():
            batch_df = bloom_anti_join(
                batch_df, bronze_table.read(partition_sizes), LEAD_KEY
            )
        stored_df = bronze_table.add(
            first_per_key(batch_df, LEAD_KEY, dedup_order), batch_id, partition_sizes
        )
        audit_table.write(
            build_audit_row(
                LEADS_TABLE,
                stored_df,
                datetime.now(timezone.utc),
                f"Stream batch {batch_id}: {count_summary}",
            ),
            batch_id,
        )

    return sinks.start(events_df, bronze_table.path, write_batch, every)


def start_burst_stream(
    events_df: DataFrame, table: BurstTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates a `BurstTable`. A late delivery can extend a burst or merge two."""
    deliveries_df = with_campaign_key(stage_leads(events_df)).selectExpr(
        *LEAD_KEY,
        "ingested_at as first_ingested_at",
        "ingested_at as last_ingested_at",
        "1L as deliveries",
    )
    return sinks.start(deliveries_df, table.path, table.add, every)


def resolution_table(spark: SparkSession, path: str) -> StreamTable:
    """Return a table of the best account match for each lead."""
    return StreamTable(
        spark,
        path,
        lambda matches_df: select_best_match(
            matches_df, F.length(normalize_name("account"))
        ),
    )


def start_resolution_stream(
    events_df: DataFrame,
    accounts_df: DataFrame,
    table: StreamTable,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into a `resolution_table`, replacing a stored match only with a better one.

    Accounts are indexed once, when the stream starts.
    """
    account_index = materialize(index_accounts(accounts_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            resolve_leads(batch_df, match_names(batch_df, account_index)), batch_id
        )

    return sinks.start(stage_leads(events_df), table.path, write_batch, every)
