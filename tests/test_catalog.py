"""Tests for publishing warehouse tables to the SQL catalog. All people, companies and emails are synthetic."""

import uuid
from dataclasses import astuple
from datetime import date, timedelta

import pytest

from leadloom.funnel.models import LAYERS
from leadloom.plans import bronze
from leadloom.plans.refresh import refresh_warehouse
from leadloom.plans.warehouse import Schemas, Warehouse
from leadloom.sources.catalog import NameInUseError
from leadloom.sources.tables import HistoryTable, ReplacedTable
from tests.support import (
    assert_same_rows,
    write_landing_file,
    get_executed_plan,
    table,
    collect_sorted,
)
from tests.test_warehouse_jobs import (
    CRM_ROWS,
    NOW,
    failing,
    make_lead,
    run_cli,
    write_crm,
)

SCHEMAS = Schemas("raw", "staging", "intermediate", "marts", "history", "audits")
EARLIER = NOW - timedelta(days=7)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Refresh twice, with a deal won and a lead added in between. The second run fails before its last step and is retried."""
    root = tmp_path_factory.mktemp("catalog")
    warehouse = Warehouse(spark, str(root / "o'clock warehouse"))
    open_deal_crm = {
        **CRM_ROWS,
        "crm_opportunities": [
            (*CRM_ROWS["crm_opportunities"][0][:4], "Engaging", "2026-05-10", "", "")
        ],
    }
    feeds = write_crm(root / "crm", open_deal_crm), write_landing_file(
        root / "leads", "1", [make_lead("a")]
    )
    first_report_df = refresh_warehouse(warehouse, *feeds, EARLIER, SCHEMAS)
    assert collect_sorted(
        spark.table("marts.funnel_fact"), "lead_id", "deal_stage"
    ) == [("a", "Engaging")]
    feeds = write_crm(root / "crm"), write_landing_file(
        root / "leads", "2", [make_lead("b")]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.resolution_history, "apply", lambda *args: 1 / 0)
        refresh_warehouse(warehouse, *feeds, NOW, SCHEMAS)
    return (
        warehouse,
        first_report_df,
        refresh_warehouse(warehouse, *feeds, NOW, SCHEMAS),
    )


@pytest.fixture
def name():
    return f"published_{uuid.uuid4().hex}"


def test_refresh_reports_row_counts_and_retry_adds_no_duplicates(refreshed):
    first_counts, second_counts = (
        dict(collect_sorted(report_df, "table_name", "row_count"))
        for report_df in refreshed[1:]
    )
    assert len(first_counts) == len(second_counts) == 25
    growing_tables = (
        "marketing_leads",
        "staged_leads",
        "funnel_fact",
        "opportunity_history_snapshot",
    )
    assert {
        (first_counts[name], second_counts[name])
        for name in (*growing_tables, "lead_resolution_snapshot")
    } == {(1, 2)}
    assert (
        second_counts["crm_opportunities"],
        first_counts["ingestion_audit"],
        second_counts["ingestion_audit"],
    ) == (1, 5, 15)
    assert set(
        collect_sorted(refreshed[2].filter("table_type = 'view'"), "schema_name")
    ) == {("staging",)}


def test_published_tables_match_current_rows_and_schema(spark, refreshed):
    warehouse = refreshed[0]
    models = warehouse.as_built(NOW.date())
    expected = {
        **{f"raw.{name}": df for name, df in warehouse.bronze().items()},
        **{
            f"{layer}.{name}": df
            for layer in LAYERS
            for name, df in models.layer(layer).items()
        },
        "history.opportunity_history_snapshot": warehouse.opportunity_history.read(),
        "history.lead_resolution_snapshot": warehouse.resolution_history.read(),
        "audits.ingestion_audit": warehouse.ingestion_audit.read(),
    }
    for name, expected_df in expected.items():
        published_df = spark.sql(f"select * from {name}")
        assert sorted(published_df.dtypes) == sorted(expected_df.dtypes)
        assert_same_rows(published_df.select(*expected_df.columns), expected_df)


def test_cli_commands_update_catalog_and_restore_dropped_schemas(
    spark, refreshed, tmp_path
):
    root = refreshed[0].root
    assert (
        run_cli(
            "load-leads",
            leads=write_landing_file(tmp_path / "leads", "3", [make_lead("c")]),
            warehouse=root,
        )
        == 0
    )
    assert [
        spark.table(name).count()
        for name in ("staging.staged_leads", "marts.funnel_fact")
    ] == [3, 2]
    assert run_cli("build", warehouse=root, now=NOW) == 0
    assert spark.table("marts.funnel_fact").count() == 3
    for schema in astuple(SCHEMAS):
        spark.sql(f"drop schema {schema} cascade")
    assert (
        run_cli("sql", warehouse=root, statement="select * from marts.funnel_fact") == 0
    )
    assert spark.table("staging.staged_leads").count() == 3


def test_warehouse_without_schemas_publishes_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bronze.load_leads(warehouse, write_landing_file(tmp_path / "leads", "1", []), NOW)
    assert warehouse.publish() == []


def test_published_table_reflects_schema_changes_and_ignores_failed_write(
    spark, tmp_path, name
):
    stored_table = ReplacedTable(spark, str(tmp_path))
    for df in (
        spark.range(2),
        spark.range(0),
        spark.range(3).selectExpr("id", "'x' as added"),
    ):
        stored_table.write(df)
        with pytest.raises(Exception, match="stopped midway"):
            stored_table.write(failing(spark.range(5)))
        stored_table.publish(name)
        assert collect_sorted(spark.table(name)) == collect_sorted(df)


def test_published_history_reflects_same_day_reruns_and_empty_snapshot(
    spark, tmp_path, name
):
    history, (first_day, second_day, third_day) = HistoryTable(
        spark, str(tmp_path), "id", ["value"]
    ), range(1, 4)
    for day, rows in [
        (first_day, [(1, 1), (2, 1)]),
        (second_day, [(1, 2), (2, 1)]),
        (second_day, [(1, 3), (2, 2)]),
        (third_day, []),
    ]:
        history.apply(table(spark, "id int, value int", rows), date(2026, 1, day))
        history.publish(name)
        assert_same_rows(
            spark.table(name).select(*history.read().columns), history.read()
        )
    versions_df = spark.sql(
        f"select id, value, day(valid_from), day(valid_to) from {name}"
    )
    assert collect_sorted(versions_df) == [
        (1, 1, first_day, second_day),
        (1, 3, second_day, third_day),
        (2, 1, first_day, second_day),
        (2, 2, second_day, third_day),
    ]
    assert "PartitionFilters: [isnull(valid_to" in get_executed_plan(
        spark.table(name).filter("valid_to is null")
    )


def test_publish_does_not_overwrite_unrelated_table(spark, tmp_path, name):
    spark.range(4).write.saveAsTable(name)
    stored_table = ReplacedTable(spark, str(tmp_path))
    stored_table.write(spark.range(1))
    with pytest.raises(NameInUseError, match=name):
        stored_table.publish(name)
    assert spark.table(name).count() == 4
