"""Tests for deriving match models from materialized upstream models. All companies and leads are synthetic."""

from datetime import date

import pytest

from leadloom.funnel.models import FunnelModels
from leadloom.plans.warehouse import Warehouse
from leadloom.sources.tables import HistoryTable, SnapshotTable
from tests.support import assert_same_rows, measured, collect_sorted, write_raw_tables

ACCOUNTS = [("Acme",), ("ACME!",), ("Zenith Works",)]
COMPANIES = {
    "two exact": ["acme", "Zenith Works"],
    "exact and fuzzy": ["Acme", "Zenith"],
    "two fuzzy": ["Acme West", "Zenith"],
    "repeated": ["Acme West", "Acme West", "Nobody"],
    "unmatched": ["Nobody", None, "?"],
}


def test_stored_matches_equal_lazy_matches_and_update_history_without_shuffle(
    spark, tmp_path
):
    events = [
        {"lead_id": lead_id, "company_name": name, "created_at": "2026-05-01"}
        for lead_id, names in COMPANIES.items()
        for name in names
    ]
    input_dir = write_raw_tables(tmp_path, lead_events=events, crm_accounts=ACCOUNTS)
    lazy_models, models = (FunnelModels.from_folder(spark, input_dir) for _ in range(2))
    models.name_matches, warehouse = lazy_models.keep(
        "name_matches"
    ).name_matches, Warehouse(spark, f"{input_dir}/warehouse")
    for name in (
        "exact_account_matches",
        "resolved_lead_accounts",
        "fuzzy_account_matches",
    ):
        models.use_stored(name, warehouse.models[name].write(models.by_name(name)))
        assert_same_rows(models.by_name(name), lazy_models.by_name(name))
    assert ("two exact", "ACME!") in collect_sorted(
        models.resolved_lead_accounts, "lead_id", "account"
    )
    assert ("two exact", "Zenith Works") in collect_sorted(
        models.fuzzy_account_matches, "lead_id", "account"
    )
    with measured(spark) as metrics:
        for day in (1, 2):
            warehouse.resolution_history.apply(
                models.resolved_lead_accounts, date(2026, 6, day)
            )
    assert (metrics.shuffled_rows, warehouse.resolution_history.read().count()) == (
        0,
        len(COMPANIES),
    )


@pytest.mark.parametrize("buckets", [3, 11])
def test_snapshot_table_uses_history_table_bucketing(spark, tmp_path, buckets):
    history = HistoryTable(spark, f"{tmp_path}/history", "id", ["count"], buckets)
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/table", history)
    for day in (1, 2):
        snapshot_df = snapshot_table.write(
            spark.range(day, 200 + day).groupBy("id").count()
        )
        with measured(spark) as metrics:
            history.apply(snapshot_df, date(2026, 6, day))
        assert (metrics.shuffled_rows, len(snapshot_df.inputFiles())) == (0, buckets)
    assert (
        history.read().count(),
        collect_sorted(history.read().filter("valid_to is not null"), "id"),
    ) == (201, [(1,)])
