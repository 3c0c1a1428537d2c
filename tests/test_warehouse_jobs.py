"""End-to-end tests for loads, builds and history tables. All people, companies, emails and prompts are synthetic."""

import csv
import gzip
import hashlib
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadloom.analytics.audit_log import AuditLog
from leadloom.analytics.packs import run_pack
from leadloom.cli import main
from leadloom.definitions import definition
from leadloom.funnel import journeys
from leadloom.funnel.models import FunnelModels, RawTables
from leadloom.plans import backfill, bronze
from leadloom.plans.build import build_models
from leadloom.plans.queries import lead_resolution_snapshot
from leadloom.plans.warehouse import TRACKED_MATCH_COLUMNS, Warehouse
from leadloom.sources.feeds import read_crm_export
from leadloom.sources.schemas import CRM_COLUMNS, MissingColumnsError
from leadloom.sources.tables import HistoryTable, ReplacedTable
from tests.support import (
    assert_same_rows,
    write_landing_file,
    get_executed_plan,
    run_sql,
    read_report_section,
    read_report_summary,
    table,
    collect_sorted,
    write_raw_tables,
)

NOW = datetime(2026, 6, 16)
SPECIAL_CHARS_CELL = ' "Quoted", back\\slash\r\nsecond line é '
CRM_ROWS = {
    "crm_accounts": [
        ("Acme", "Government", "1990", "1.5", "10", SPECIAL_CHARS_CELL, "")
    ],
    "crm_products": [("GTX Pro", "GTX", "100")],
    "crm_sales_teams": [("Ann Example", "Max Example", "O'Hare")],
    "crm_opportunities": [
        (
            "deal",
            "Ann Example",
            "GTXPro",
            "Acme",
            "Won",
            "2026-05-10",
            "2026-05-20",
            "90",
        )
    ],
}


def make_lead(lead_id, created_at="2026-05-01", **fields) -> dict:
    return {
        "lead_id": lead_id,
        "email": " Pat@Acme.example",
        "created_at": created_at,
        "ingested_at": NOW,
        **fields,
    }


def write_crm(
    folder, rows_by_table=CRM_ROWS, headers=CRM_COLUMNS, line_terminator="\n"
) -> str:
    folder.mkdir(exist_ok=True)
    for name in rows_by_table:
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_terminator).writerows(
                [headers[name], *rows_by_table[name]]
            )
    return str(folder)


def run_cli(job: str, *flags: str, **options) -> int:
    return main(
        [
            "--show=0",
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
            *flags,
        ]
    )


def read_csv_rows(report_dir, template: str) -> list[dict]:
    part_files = (
        report_dir / read_report_summary(report_dir)["tables"][template]
    ).glob("*.csv")
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def failing(df):
    return df.filter(F.raise_error("stopped midway").isNull())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run the daily job twice on the same valid input and return the warehouse, root directory and exit codes."""
    root = tmp_path_factory.mktemp("daily")
    feeds = {
        "crm": write_crm(root / "crm"),
        "leads": write_landing_file(
            root / "leads", "poll", [make_lead("a"), make_lead("b", email=None)]
        ),
    }
    output_dirs = {name: root / name for name in ("warehouse", "export", "report")}
    exit_codes = [run_cli("daily", now=NOW, **feeds, **output_dirs) for _ in range(2)]
    return Warehouse(spark, str(root / "warehouse")), root, exit_codes


def test_crm_load_preserves_special_characters_and_overwrites_tables(
    warehouse, tmp_path
):
    bronze.load_crm(warehouse, write_crm(tmp_path / "crm"), NOW)
    reordered_headers = {
        **CRM_COLUMNS,
        "crm_products": ("extra", "sales_price", "series", "product"),
    }
    bronze.load_crm(
        warehouse,
        write_crm(
            tmp_path / "crm",
            {**CRM_ROWS, "crm_products": [("x", "5", "S", "New")]},
            reordered_headers,
        ),
        NOW,
    )
    assert collect_sorted(
        warehouse.crm["crm_accounts"].read(), "office_location", "subsidiary_of"
    ) == [(SPECIAL_CHARS_CELL, None)]
    assert collect_sorted(warehouse.crm["crm_products"].read()) == [("New", "S", "5")]
    assert collect_sorted(
        warehouse.ingestion_audit.read(), "loaded_at", "row_count", "status"
    ) == 8 * [(NOW, 1, "success")]


def test_multiline_cells_are_preserved_across_files_with_different_line_endings(
    spark, tmp_path
):
    cells = ["x\r\ny", "x\ny", "x\ry", SPECIAL_CHARS_CELL]
    csv_dir = tmp_path / "crm_products.csv"
    csv_dir.mkdir()
    for name, line_terminator in {
        "lf.csv": "\n",
        "cr lf.csv": "\r\n",
        "zipped.csv.gz": "\r\n",
    }.items():
        with (gzip.open if name.endswith("gz") else open)(
            csv_dir / name, "wt", newline="", encoding="utf-8"
        ) as file:
            file.write(f"product,series,sales_price{line_terminator}")
            csv.writer(
                file, lineterminator=line_terminator, quoting=csv.QUOTE_STRINGS
            ).writerows((c, c, 1) for c in cells)
    assert collect_sorted(
        read_crm_export(spark, str(tmp_path), "crm_products")
    ) == sorted((c, c, "1") for c in 3 * cells)


def test_crm_load_raises_on_missing_files_and_columns_before_writing(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="crm_products"):
        bronze.load_crm(
            warehouse, write_crm(tmp_path / "few", {"crm_accounts": []}), NOW
        )
    with pytest.raises(MissingColumnsError, match="sales_price"):
        bronze.load_crm(
            warehouse,
            write_crm(
                tmp_path / "thin",
                CRM_ROWS,
                {**CRM_COLUMNS, "crm_products": ("product", "series")},
            ),
            NOW,
        )
    assert not warehouse.crm["crm_accounts"].exists()


def test_lead_load_appends_only_new_keys_and_hashes_emails(warehouse, tmp_path):
    landing_dir = tmp_path / "leads"
    bronze.load_leads(
        warehouse,
        write_landing_file(
            landing_dir,
            "1",
            [make_lead("a"), make_lead("a"), make_lead(""), make_lead("b", "soon"), {}],
        ),
        NOW,
    )
    duplicate_lead = make_lead("a", "2026-05-01T02:00:00+02:00", utm_campaign="")
    bronze.load_leads(
        warehouse,
        write_landing_file(
            landing_dir, "2", [duplicate_lead, make_lead("a", utm_campaign="spring")]
        ),
        NOW,
    )
    bronze.load_leads(warehouse, str(landing_dir), NOW)
    email_hash = hashlib.sha256(b"pat@acme.example").hexdigest()
    leads_df = warehouse.leads.read()
    assert collect_sorted(leads_df, "load_run", "company_name", "email_hash") == [
        (run, "Acme", email_hash) for run in (1, 1, 2)
    ]
    assert "email" not in leads_df.columns
    assert collect_sorted(warehouse.ingestion_audit.read(), "row_count") == [
        (0,),
        (1,),
        (2,),
    ]


def test_lead_load_normalizes_timestamps_to_utc_and_counts_malformed_records(
    warehouse, tmp_path
):
    timestamps = [
        "2026-06-01T10:00:00Z",
        "2026-06-01T10:00:00.000000+00:00",
        "2026-06-01T12:00:00+02:00",
        "noon",
    ]
    landing_dir = write_landing_file(
        tmp_path / "leads",
        "1",
        [make_lead(str(i), ingested_at=ts) for i, ts in enumerate(timestamps)],
    )
    (tmp_path / "leads" / "2.jsonl").write_text('{"lead_id": "cut sho\n')
    (audit_row,) = bronze.load_leads(warehouse, landing_dir, NOW).collect()
    assert collect_sorted(warehouse.leads.read(), "ingested_at") == [
        (datetime(2026, 6, 1, 10),)
    ] * 3 + [(None,)]
    assert audit_row.details.endswith("5 lines, 1 broken, 1 with an unreadable time")


def test_audit_counts_reconcile_after_failure_between_data_and_audit_writes(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = write_landing_file(
        tmp_path / "leads", "1", [make_lead("a"), make_lead("b"), make_lead("c")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.ingestion_audit, "write", lambda *args: 1 / 0)
        bronze.load_leads(warehouse, landing_dir, NOW)
    restarted_warehouse = Warehouse(warehouse.spark, warehouse.root)
    bronze.load_crm(restarted_warehouse, write_crm(tmp_path / "crm"), NOW)
    bronze.load_leads(restarted_warehouse, landing_dir, NOW)
    audit_df = restarted_warehouse.ingestion_audit.read().filter(
        "source_name = 'marketing_leads'"
    )
    assert collect_sorted(audit_df, "row_count") == [(0,), (3,)]


def test_export_writes_plain_parquet_and_replaces_previous_export(spark, tmp_path):
    for accounts in ([("First",), ("Second",)], [("Third",)]):
        (folder := tmp_path / accounts[0][0]).mkdir()
        bronze.export_bronze(
            RawTables(spark, write_raw_tables(folder, crm_accounts=accounts)),
            f"{tmp_path}/export",
        )
    exported_df = spark.read.parquet(
        read_report_summary(tmp_path / "export")["datasets"]["accounts"]
    )
    assert (tuple(exported_df.columns), collect_sorted(exported_df, "account")) == (
        CRM_COLUMNS["crm_accounts"],
        [("Third",)],
    )
    assert not (tmp_path / "export" / "accounts").exists()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    target = ReplacedTable(spark, str(tmp_path))
    target.write(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        target.write(failing(spark.range(5)))
    assert target.read().count() == 2
    target.write(target.read().union(target.read()))
    assert ReplacedTable(spark, str(tmp_path)).read().count() == 4


def test_scd2_history_tracks_updates_deletes_and_reinserts(spark, tmp_path):
    def make_snapshot(*rows):
        return table(spark, "id string, watched string, other int", rows)

    first_date, second_date, third_date = (date(2026, 1, day) for day in (1, 2, 3))
    history = HistoryTable(spark, str(tmp_path), "id", ["watched"])
    history.apply(
        make_snapshot(("changes", "x", 1), ("returns", "x", 1), ("stays", None, 1)),
        first_date,
    )
    history.apply(make_snapshot(("changes", None, 2), ("stays", None, 2)), second_date)
    latest_df = make_snapshot(
        ("changes", None, 3), ("returns", "x", 3), ("stays", None, 3)
    )
    history.apply(latest_df, third_date)
    history.apply(latest_df, third_date)
    with pytest.raises(Exception, match="stopped midway"):
        history.apply(failing(latest_df), date(2026, 1, 4))
    with pytest.raises(ValueError, match="later"):
        history.apply(latest_df, first_date)
    assert collect_sorted(history.read()) == [
        ("changes", first_date, second_date, "x", 1),
        ("changes", second_date, None, None, 2),
        ("returns", first_date, second_date, "x", 1),
        ("returns", third_date, None, "x", 3),
        ("stays", first_date, None, None, 1),
    ]


def test_history_read_does_not_scan_superseded_snapshots(spark, tmp_path):
    for day in range(10):
        snapshot_df = spark.range(50 if day else 0).selectExpr(
            "id", f"id < {day} as watched"
        )
        HistoryTable(spark, str(tmp_path), "id", ["watched"]).apply(
            snapshot_df, date(2026, 1, day + 1)
        )
    history = HistoryTable(spark, str(tmp_path), "id", ["watched"])
    versions_df = history.read()
    assert (len(history.dates()), len(versions_df.collect())) == (10, 50 + 8)
    scans = versions_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert [
        scans.apply(i).metrics().apply("numOutputRows").value() for i in (0, 1)
    ] == [8, 50]


def test_resolution_history_adds_version_when_better_match_arrives(
    spark, warehouse, tmp_path
):
    first_date = date(2026, 6, 2)
    second_date = date(2026, 6, 9)
    events = [
        make_lead("a", company_name="Nobody", ingested_at=datetime(2026, 6, 1)),
        make_lead("a", company_name="Acme West", ingested_at=datetime(2026, 6, 2)),
        make_lead(
            "a",
            "2026-04-01",
            company_name="Acme East",
            ingested_at=datetime(2026, 6, 10),
        ),
        make_lead("b", ingested_at=datetime(2026, 7, 1)),
    ]
    models = FunnelModels.from_folder(
        spark, write_raw_tables(tmp_path, lead_events=events, **CRM_ROWS)
    )
    history_df = backfill.replay_resolutions(
        warehouse, models, [second_date, first_date]
    )
    assert collect_sorted(
        history_df,
        "lead_id",
        "valid_from",
        "valid_to",
        "company_name",
        "match_strategy",
    ) == [
        ("a", first_date, second_date, "Nobody", "unmatched"),
        ("a", second_date, None, "Acme West", "fuzzy"),
        ("b", NOW.date(), None, "Acme", "deterministic"),
    ]


def test_resolution_history_matches_weekly_full_recompute(spark, odd_folder):
    versions, current_by_lead = [], {}
    for snapshot_date in (
        date(2026, 5, 26),
        date(2026, 6, 2),
        date(2026, 6, 9),
        NOW.date(),
    ):
        as_of_filter = (
            "true"
            if snapshot_date == NOW.date()
            else f"ingested_at < '{snapshot_date}'"
        )
        events_cte = (
            f"lead_events as (select * from main.lead_events where {as_of_filter})"
        )
        resolved = run_sql(
            f"with {events_cte} select * from ({definition('resolved_lead_accounts')})",
            odd_folder,
        )
        for row in resolved.to_pylist():
            previous = current_by_lead.get(row["lead_id"], {})
            if not previous or any(
                previous[column] != row[column] for column in TRACKED_MATCH_COLUMNS
            ):
                previous["valid_to"] = snapshot_date
                current_by_lead[row["lead_id"]] = {
                    "lead_id": row["lead_id"],
                    "valid_from": snapshot_date,
                    "valid_to": None,
                    **row,
                }
                versions.append(current_by_lead[row["lead_id"]])
    assert any(version["valid_to"] for version in versions)
    assert_same_rows(
        lead_resolution_snapshot(spark, odd_folder), pa.Table.from_pylist(versions)
    )


def test_daily_job_releases_valid_data_and_reruns_without_duplicates(spark, built):
    warehouse, root, exit_codes = built
    assert exit_codes == [0, 0]
    assert read_report_summary(root / "report")["released"]
    assert len(read_report_section(root / "report", "model_tests")) == 20
    overview = collect_sorted(
        warehouse.read("executive_overview"),
        "regional_office",
        "total_opportunities",
        "avg_cycle_days",
    )
    assert overview == [("O'Hare", 1, 19.0), ("Unknown", 1, None)]
    assert [
        warehouse.opportunity_history.read().count(),
        warehouse.resolution_history.read().count(),
    ] == [1, 2]
    (team,) = spark.read.parquet(
        read_report_summary(root / "export")["datasets"]["sales_teams_sanitized"]
    ).collect()
    assert "Example" not in str(team)


def test_single_layer_can_be_rebuilt_independently(built):
    warehouse = built[0]
    initial_write_counts = {
        name: len(warehouse.models[name].writes())
        for name in ("funnel_velocity", "funnel_fact")
    }
    assert run_cli("build", warehouse=warehouse.root, now=NOW, layers="marts") == 0
    assert [
        len(warehouse.models[name].writes()) - count
        for name, count in initial_write_counts.items()
    ] == [0, 1]


def test_build_runs_as_of_join_once(built, monkeypatch):
    join_calls = []
    original_join = journeys.join_next_within
    monkeypatch.setattr(
        journeys,
        "join_next_within",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    models = built[0].from_bronze(NOW.date())
    build_models(built[0], models, ["intermediate"])
    assert join_calls == [1] and "Join" not in get_executed_plan(models.lead_journeys)


def test_prompts_are_answered_logged_and_traceable(built, tmp_path):
    requests = [
        (1, "s", NOW, "how are we doing"),
        (2, "s", NOW, "best agent in o'hare"),
        (3, "s", NOW, "one too many"),
    ]
    reply = '{"template_key": "Pipeline Velocity", "explanation": "Asks about pace."}'
    tables_dir = write_raw_tables(
        tmp_path, prompt_requests=requests, prompt_model_replies=[(1, "m", "ok", reply)]
    )
    path_options = {
        "tables": tables_dir,
        "warehouse": built[0].root,
        "log": tmp_path / "log",
        "report": tmp_path / "out",
    }
    assert (
        run_cli(
            "answer-prompts",
            "--recorded-replies",
            per_minute=2,
            row_cap=1,
            **path_options,
        )
        == 0
    )
    log_df = AuditLog(built[0].spark, str(tmp_path / "log")).read()
    assert collect_sorted(log_df, "request_id", "routing_mode", "explanation") == [
        (1, "llm", "Asks about pace."),
        (2, "heuristic", "Resolved using deterministic fallback keyword routing."),
    ]
    assert [
        row["request_id"]
        for row in read_csv_rows(tmp_path / "out", "Pipeline Velocity")
    ] == ["1"]
    (agent,) = read_csv_rows(tmp_path / "out", "Sales Team Performance")
    assert (agent["request_id"], agent["sales_agent"], agent["max_close_value"]) == (
        "2",
        "Ann Example",
        "90.0",
    )


def test_released_pack_runs_without_source_files(built, tmp_path):
    assert (
        run_cli(
            "pack-release",
            pack=tmp_path / "queries",
            warehouse=built[0].root,
            report=tmp_path,
            now=NOW,
        )
        == 0
    )
    (tmp_path / "queries" / "templates.sql").write_text("broken")
    results_df = run_pack(
        built[0].spark,
        str(tmp_path / "pack.json"),
        built[0].as_built(NOW.date()).layer("marts"),
    )
    assert collect_sorted(
        results_df.filter("sha256 = sha2(sql_text, 256)"),
        "audience",
        "statement_number",
        "result_rows",
    ) == [
        *(
            ("analytics-engineering", statement_number, row_count)
            for statement_number, row_count in ((1, 0), (2, 2), (3, 2))
        ),
        ("executive", 1, 2),
        ("public-sector", 1, 1),
    ]


def test_freshness_command_reports_stale_and_missing_sources(built, tmp_path, capsys):
    assert (
        run_cli(
            "check-freshness", warehouse=built[0].root, now="2026-06-16T04:00:00+02:00"
        )
        == 0
    )
    assert (
        run_cli("check-freshness", warehouse=built[0].root, now="2026-06-16T02:00:01")
        == 1
    )
    assert (
        "crm_opportunities is stale; marketing_leads is stale"
        in capsys.readouterr().out
    )
    assert run_cli("check-freshness", warehouse=tmp_path) == 1
    assert "crm_opportunities is missing" in capsys.readouterr().out


def test_parity_command_skips_a_missing_replica_unless_strict(built, tmp_path):
    options = {"warehouse": built[0].root, "report": tmp_path}
    assert run_cli("check-parity", "--strict", replica=built[0].root, **options) == 0
    assert read_report_summary(tmp_path)["deltas"] == {
        "win_rate": 0,
        "leakage_ratio": 0,
        "avg_cycle_days": 0,
    }
    assert run_cli("check-parity", replica=tmp_path / "nowhere", **options) == 0
    assert read_report_summary(tmp_path)["status"] == "skipped"
    assert (
        run_cli("check-parity", "--strict", replica=tmp_path / "nowhere", **options)
        == 1
    )


def test_template_command_writes_csv_and_can_be_rerun(built, tmp_path):
    for office in ("Unknown", "O'Hare"):
        assert (
            run_cli(
                "template",
                warehouse=built[0].root,
                report=tmp_path,
                offices=office,
                start="2026-05-01",
            )
            == 0
        )
        assert [
            row["regional_office"]
            for row in read_csv_rows(tmp_path, "Executive Monthly Overview")
        ] == [office]


@pytest.mark.parametrize(
    "job, flags, code",
    [
        ("check-models", ["--with-structure"], 0),
        ("check-rules", [], 0),
        ("check-expectations", [], 0),
        ("audit-quality", [], 0),
        ("check-backfill", [], 1),
        ("check-lead-feed", ["--now=2026-05-02"], 0),
        ("check-lead-feed", ["--now=2026-05-06"], 1),
    ],
)
def test_check_commands_return_expected_exit_code(built, job, flags, code):
    assert run_cli(job, *flags, warehouse=built[0].root) == code


def test_individual_steps_run_as_cli_commands(warehouse, tmp_path):
    assert (
        run_cli("load-crm", crm=write_crm(tmp_path / "crm"), warehouse=warehouse.root)
        == 0
    )
    assert (
        run_cli(
            "load-leads",
            leads=write_landing_file(tmp_path / "leads", "poll", [make_lead("a")]),
            warehouse=warehouse.root,
        )
        == 0
    )
    assert (
        run_cli("export-bronze", export=tmp_path / "export", warehouse=warehouse.root)
        == 0
    )
    assert run_cli("check-freshness", warehouse=warehouse.root) == 0
    assert len(read_report_summary(tmp_path / "export")["datasets"]) == 5


@pytest.mark.parametrize(
    "job, flags, section, rows",
    [
        ("brief", [], "offices", 2),
        ("monitor-kpis", [], "findings", 0),
        ("deal-movements", [], "movements", 0),
        ("funnel-history", [], "funnel", 2),
        ("tie-out-revenue", [], "revenue", 1),
        ("score-deals", ["--train-before=2026-06-01"], "scores", 1),
        ("score-leads", ["--train-before=2026-01-01", f"--now={NOW}"], "scores", 2),
    ],
)
def test_report_commands_write_their_section(
    built, tmp_path, job, flags, section, rows
):
    assert run_cli(job, *flags, warehouse=built[0].root, report=tmp_path) == 0
    assert len(read_report_section(tmp_path, section)) == rows


def test_saved_query_check_fails_on_invalid_sql_file(built, tmp_path):
    (tmp_path / "broken.sql").write_text("select missing_column from funnel_fact")
    assert (
        run_cli(
            "check-saved-queries",
            warehouse=built[0].root,
            files=tmp_path / "broken.sql",
        )
        == 1
    )
