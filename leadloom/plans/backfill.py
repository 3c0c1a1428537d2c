"""Backfilling the history tables from data that predates them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import is_true
from leadloom.functions.times import timestamp_lit
from leadloom.funnel.matching import (
    LEAD_COLUMNS,
    matched_account_length,
    resolve_leads,
    select_best_match,
)
from leadloom.funnel.models import FunnelModels
from leadloom.funnel.staging import stage_opportunities
from leadloom.plans.build import snapshot_opportunities, snapshot_resolutions
from leadloom.plans.warehouse import Warehouse
from leadloom.session import materialize, new_scratch_path


def replay_opportunities(
    warehouse: Warehouse, models: FunnelModels, extracts: DataFrame
) -> DataFrame:
    """Apply each earlier full extract in date order, then today's staged opportunities; return the history.

    Full extracts repeat every unchanged deal, so each distinct row is enriched once and stored with its extract dates.
    The rows are bucketed like the history table, so every extract is merged without another shuffle.
    """
    extract_date = F.col("extract_date")
    history = warehouse.opportunity_history
    past_extracts = stage_opportunities(
        extracts.filter(extract_date < F.lit(models.today)), "extract_date"
    )
    dates = past_extracts.agg(F.sort_array(F.collect_set(extract_date))).first()[0]
    all_extracts = past_extracts.unionByName(
        models.staged_opportunities.withColumn("extract_date", F.lit(models.today))
    )
    # Grouping by the numeric value would normalise -0.0 to 0.0.
    group_cols = [
        *all_extracts.drop("extract_date", "close_value").columns,
        F.col("close_value").cast("string").alias("value"),
    ]
    deduplicated = all_extracts.groupBy(*group_cols).agg(
        F.first("close_value").alias("close_value"),
        F.collect_list(extract_date).alias("dates"),
    )
    enriched = models.enrich(deduplicated, "dates")
    scratch_path = new_scratch_path(warehouse.spark, "exports")
    history.write_aligned(enriched.repartition(history.key), scratch_path)
    snapshots = history.read_aligned(scratch_path, enriched.schema).withColumn(
        "extract_date", F.explode("dates")
    )
    for day in [*dates, models.today]:
        snapshot_opportunities(
            warehouse,
            snapshots.filter(extract_date == F.lit(day)).drop("dates", "extract_date"),
            day,
        )
    warehouse.publish("history")
    return warehouse.opportunity_history.read()


def replay_resolutions(
    warehouse: Warehouse, models: FunnelModels, backfill_dates: Iterable[date]
) -> DataFrame:
    """Resolve the leads ingested before each date, then all leads as of today; return the history.

    The accounts are the same for every date, so company names are matched only once, and each event is resolved for
    the first snapshot that includes it. The results are bucketed like the history table, so each date's full snapshot
    is derived from them and merged without another shuffle.
    """
    leads = materialize(
        models.staged_leads.select(*LEAD_COLUMNS, "ingested_at"), compact=True
    )
    matches = materialize(models.name_matches, compact=True)
    history = warehouse.resolution_history
    cutoffs = [
        (day, is_true(F.col("ingested_at") < timestamp_lit(day)))
        for day in sorted(backfill_dates)
    ]
    scratch_path = new_scratch_path(warehouse.spark, "resolutions")
    is_processed = F.lit(False)
    for batch_id, (day, is_ingested) in enumerate(
        [*cutoffs, (models.today, F.lit(True))]
    ):
        resolved_batch = resolve_leads(
            leads.filter(is_ingested & ~is_processed), matches
        )
        history.write_aligned(resolved_batch, f"{scratch_path}/{batch_id}")
        snapshot_resolutions(
            warehouse,
            select_best_match(
                history.read_aligned(scratch_path, resolved_batch.schema),
                matched_account_length(),
            ),
            day,
        )
        is_processed = is_ingested
    warehouse.publish("history")
    return warehouse.resolution_history.read()
