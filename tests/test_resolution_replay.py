"""Tests for backfilling the lead match history. All companies and leads are synthetic."""

from datetime import date, datetime

from leadloom.funnel.models import FunnelModels
from leadloom.plans.backfill import replay_resolutions
from leadloom.plans.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    measured,
    settings,
    collect_sorted,
    write_raw_tables,
)
from tests.test_warehouse_jobs import CRM_ROWS, make_lead


def test_events_are_shuffled_at_most_twice_regardless_of_snapshot_count(
    spark, tmp_path
):
    dates = [date(2026, 6, day) for day in (2, 4, 6)]
    events = [make_lead(str(i), ingested_at=datetime(2026, 6, 1)) for i in range(2000)]
    events += [
        make_lead("at midnight", ingested_at=datetime(2026, 6, 4)),
        make_lead("undated", ingested_at=None),
    ]
    models = FunnelModels.from_folder(
        spark, write_raw_tables(tmp_path, lead_events=events, **CRM_ROWS)
    )
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        history_df = replay_resolutions(
            Warehouse(spark, f"{tmp_path}/warehouse"), models, dates
        )
    assert metrics.shuffled_rows < 2 * len(events) + 100
    version_counts_df = history_df.groupBy("valid_from", "valid_to").count()
    assert collect_sorted(version_counts_df) == [
        (dates[0], None, 2000),
        (dates[2], None, 1),
        (models.today, None, 1),
    ]
