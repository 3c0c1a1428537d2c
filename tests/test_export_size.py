"""Tests for the on-disk size of exports. All leads and emails are synthetic."""

from leadloom.funnel.models import RawTables
from leadloom.plans.bronze import export_bronze
from tests.support import write_raw_tables
from tests.test_warehouse_jobs import make_lead


def test_exported_lead_is_smaller_than_its_hex_encoded_email_hash(spark, tmp_path):
    events = [make_lead(str(i), email=f"pat{i}@acme.example") for i in range(5000)]
    exported = export_bronze(
        RawTables(spark, write_raw_tables(tmp_path, lead_events=events)),
        f"{tmp_path}/export",
    )
    total_bytes = sum(
        part_file.stat().st_size
        for part_file in tmp_path.glob("export/*/marketing_leads/*.parquet")
    )
    assert exported["marketing_leads"].count() == len(events)
    assert 32 < total_bytes / len(events) < 48
